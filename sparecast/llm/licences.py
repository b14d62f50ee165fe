"""Licence detection by the digest of a text's canonical form, using only DataFrame functions.

The canonical form follows the SPDX matching guidelines: it ignores case, whitespace, punctuation, comment markers,
list numbers, copyright statements, the copyright holder's name and spelling variants. Any other change of wording
is significant.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import product
from operator import or_
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    explode_outer,
    inline,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from sparecast.llm.corpus import select_texts
from sparecast.operators.joins import broadcast_if_small
from sparecast.session import materialize, single_row

TEXT_FOLDER = Path(__file__).parent / "licence_texts"

# Maps spelling variants found in licences, or their stems, to the canonical spelling.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# The prefixes and suffixes, in canonical form, that enclose the copyright holder's name in short licences.
HOLDER_DELIMITERS = {
    "neitherthenameof": "northenamesof",
    "softwareisprovidedby": "asis",
    "innoeventshall": "beliable",
}

# The generic words that the published texts use between those delimiters.
HOLDER_WORDS = (
    "and",
    "authors?",
    "contributors?",
    "copyright",
    "holders?",
    "its",
    "or",
    "regents",
    "the",
)

# Published variants of short licences, as (original, replacement) pairs.
ALTERNATIVE_WORDINGS = {
    "ISC": ("and/or distribute", "and distribute"),
    "MIT": ("permission notice", "permission notice (including the next paragraph)"),
}

# The `canonical_sha256` of the published texts of long licences. Apache is listed with and without its appendix.
LONG_LICENCE_DIGESTS = (
    ("Apache-2.0", "f60f8d2e92e99fe178d9276783a2fd857f8a3f6edf37446a099e0483cebce6d2"),
    ("Apache-2.0", "e5973be2bfbeb124ea99d765ba259a425d123f4b33b3acb078ceb3a802d757fa"),
    ("CC0-1.0", "adb25dc8d6e34f9bcaa2b17100b978782d6f5df74fee9c6f0c335bb8d43c4fdf"),
    ("GFDL-1.2", "a52ade75e42029c853f718f5ffdc321c3101f428e723035dd126c8c1248ca8f9"),
    ("GFDL-1.3", "45858bdb704677188cab58efff17aad91bb01b805d8084b20f2dadf451fa4103"),
    ("GPL-1.0", "841e66f7614bf678ee540fc193654edc5fe67379e7645340d6e08b56e246b926"),
    ("GPL-2.0", "8e82fba5a143a26bc28aa8637f3d6d50d4e1a5f2148954b0cd670a0b2e1632ae"),
    ("GPL-3.0", "641b2023c60a052ec3762c30d16f4e5f507e697afdb8891519fab474289672d6"),
    ("LGPL-2.0", "9c605ac1baafe7fecfa5992647a430501a3e1d758205af8d28443f7b487d6cd4"),
    ("LGPL-2.1", "c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce"),
    ("LGPL-3.0", "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98"),
    ("MPL-1.1", "d2c0620f3da5f8181335afc3fb633b9e18cb7d6c146a4a0864cd484228aebabf"),
    ("MPL-2.0", "8634c42508452655a2ebcde0805ce2f94498dba6c0d3d4c998a10575633b395d"),
)

# The licence names used in one-line notices, and the sentence fragments from which those notices are generated.
LICENCE_NAMES = {
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "AGPLv3"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0"),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0 International License",),
    "CC-BY-NC-4.0": (
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "GPL-2.0": ("GNU General Public License, version 2", "GPLv2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GPLv3"),
    "ISC": ("ISC License",),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "LGPLv3"),
    "MIT": ("MIT License",),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"),
}
NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This file is",
    "This project is",
    "This software is",
)
NOTICE_VERBS = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
)
NOTICE_ARTICLES = ("", "the", "a")

# A full stop does not end a copyright statement if it follows a title or precedes a name continuation.
TITLES = ("dr", "mr", "mrs", "ms", "prof", "st")
NAME_CONTINUATIONS = (
    "and",
    "co",
    "corp",
    "et al",
    "gmbh",
    "inc",
    "kg",
    "llc",
    "ltd",
    "or its",
)

RESERVED_ID = "LicenseRef-All-Rights-Reserved"
RESERVED_NOTICE = "allrightsreserved"

# Patterns matched at the start of a lowercased line. A copyright statement needs a symbol, a year or its own paragraph,
# which avoids false positives on wrapped sentences. It runs to the end of the sentence or the start of a notice.
LEADING_MARKS = r"[^\p{L}\p{N}\n©(]*+"
COPYRIGHT_MARK = (
    r"copyright[ \t:]*+(?:©|\(c\)|\d{4}|[<\[{](?:year|yyyy))|©|\(c\) *+\d{4}"
)
COPYRIGHT_PARAGRAPH = r"(?<![^\r\n]\r?\n)[ \t]*+copyright[ \t:]++(?!holder|owner|notice|law)(?=.*+\n[ \t\r]*+\n)"
SENTENCE_END = (
    rf"(?<![^\p{{L}}](?:\p{{L}}|{'|'.join(TITLES)}))[.;!][ \t]++"
    rf"(?!(?:{'|'.join(NAME_CONTINUATIONS)})\b|[&<\d]|\(?(?:http|\S{{1,64}}@)|{COPYRIGHT_MARK})"
)
STATEMENT_REST = (
    f"(?:(?!{SENTENCE_END}|all rights reserved|spdx-|{'|'.join(NOTICE_VERBS)}).)*+"
)
COPYRIGHT_STATEMENT = (
    f"(?:{COPYRIGHT_PARAGRAPH}|{LEADING_MARKS}(?:{COPYRIGHT_MARK})){STATEMENT_REST}"
)
LIST_NUMBER = r"\(?(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)](?=[ \t]+\S)"
NON_ALPHANUMERIC = r"[^a-z\p{L}\p{N}\n]++"


def _normalise_wording(text: Column) -> Column:
    text = regexp_replace(replace(text, lit("&"), lit("and")), NON_ALPHANUMERIC, "")
    for variant, spelling in EQUIVALENT_SPELLINGS.items():
        text = replace(text, lit(variant), lit(spelling))
    return regexp_replace(text, r"copyright(\n?)owner", "copyright$1holder")


def canonicalise_lines(text: Column) -> Column:
    """Convert `text` to its canonical alphanumeric form, preserving line breaks."""
    ignore_pattern = f"(?md)^(?:{COPYRIGHT_STATEMENT}|{LEADING_MARKS}{LIST_NUMBER})"
    return _normalise_wording(
        regexp_replace(lower(coalesce(text, lit(""))), ignore_pattern, "")
    )


def extract_copyright_holders(text: Column) -> Column:
    """Extract the normalised copyright statements from `text`, one per line."""
    statements = regexp_extract_all(lower(text), lit(f"(?md)^{COPYRIGHT_STATEMENT}"), 0)
    return _normalise_wording(array_join(statements, "\n"))


def _contains_any(wording: Column, phrases: Iterable[str]) -> Column:
    return reduce(or_, map(wording.contains, phrases))


def wording_digest(lines: Column, holders: Column) -> Column:
    """Compute the SHA-256 of `canonicalise_lines` output, ignoring line breaks.

    "All rights reserved" is removed unless it is the entire text. Text between `HOLDER_DELIMITERS` is removed only
    if it consists of `HOLDER_WORDS` around a name from `holders`.
    """
    wording = without_holders = replace(lines, lit("\n"))
    generic_words = f"(?:{'|'.join(HOLDER_WORDS)}){{0,9}}"
    for prefix, suffix in HOLDER_DELIMITERS.items():
        pattern = f"^(?>.*?{prefix})({generic_words}+(.*?){generic_words}){suffix}"
        holder_phrase, name = (
            regexp_extract(wording, pattern, group) for group in (1, 2)
        )
        clause = concat(
            lit(prefix),
            when(holders.contains(name), holder_phrase).otherwise(""),
            lit(suffix),
        )
        without_holders = replace(without_holders, clause, lit(prefix + suffix))
    stripped = regexp_replace(
        without_holders, f"{RESERVED_NOTICE}(?:(?=.)|(?<=.{RESERVED_NOTICE}))", ""
    )
    # Very few passages contain these phrases, and a substring check is much cheaper than evaluating the regexes.
    return sha2(
        when(
            _contains_any(wording, (*HOLDER_DELIMITERS, RESERVED_NOTICE)), stripped
        ).otherwise(wording),
        256,
    )


def _canonicalise_texts(df: DataFrame) -> DataFrame:
    """Replace `text` with its canonical `lines`, and extract `holders` where the lines contain a holder prefix."""
    # Exploding a single-element array stops Spark from inlining the expensive expression at every reference.
    df = df.withColumn("lines", array(canonicalise_lines(col("text"))))
    df = df.withColumn("lines", explode_outer("lines"))
    has_holder_prefix = _contains_any(replace("lines", lit("\n")), HOLDER_DELIMITERS)
    return df.withColumn(
        "holders", when(has_holder_prefix, extract_copyright_holders(col("text")))
    ).drop("text")


def _create_licence_df(
    spark: SparkSession, rows: Iterable[tuple[str, str]], column: str
) -> DataFrame:
    entries = (
        struct(lit(licence).alias("licence_id"), lit(value).alias(column))
        for licence, value in rows
    )
    return single_row(spark).select(inline(array(*entries)))


def _iter_short_licences() -> Iterator[tuple[str, str]]:
    """Yield (licence ID, text) for every variant of the licences in `TEXT_FOLDER`, with and without a title."""
    for path in sorted(TEXT_FOLDER.glob("*.txt")):
        licence = path.stem.removesuffix(".header")
        bodies = [path.read_text(encoding="utf-8")]
        if licence in ALTERNATIVE_WORDINGS:
            bodies.append(bodies[0].replace(*ALTERNATIVE_WORDINGS[licence]))
        name = LICENCE_NAMES[licence][0]
        for title, body in product(
            ("", name, f"The {name}", f"The {name} ({licence})"), bodies
        ):
            yield licence, f"{title}\n{body}"


def load_standard_licences(spark: SparkSession) -> DataFrame:
    """Load a catalogue with the `text` of short licences and one-line notices, and the `digest` of long licences."""
    texts = [(RESERVED_ID, "All rights reserved."), *_iter_short_licences()]
    texts += [
        (licence, f"SPDX-License-Identifier: {licence}") for licence in LICENCE_NAMES
    ]
    names = (
        (licence, name)
        for licence, names in LICENCE_NAMES.items()
        for name in (licence, *names)
    )
    notices = _create_licence_df(spark, names, "name")
    for column, values in (
        ("subject", NOTICE_SUBJECTS),
        ("verb", NOTICE_VERBS),
        ("article", NOTICE_ARTICLES),
    ):
        notices = notices.withColumn(column, explode(lit(list(values))))
    notices = notices.select(
        "licence_id", concat_ws(" ", "subject", "verb", "article", "name")
    )
    digests = _create_licence_df(spark, LONG_LICENCE_DIGESTS, "digest")
    return (
        _create_licence_df(spark, texts, "text")
        .union(notices)
        .unionByName(digests, allowMissingColumns=True)
    )


def read_licences(spark: SparkSession, directory: str) -> DataFrame:
    """Read a catalogue from a directory with one text file per licence, named by its ID, such as the SPDX list."""
    files = spark.read.text(directory, wholetext=True)
    licence = regexp_replace("_metadata.file_name", r"\.txt$", "")
    return files.select(licence.alias("licence_id"), col("value").alias("text"))


def _build_digest_lookup(catalogue: DataFrame) -> DataFrame:
    precomputed = (
        col("digest").cast("string") if "digest" in catalogue.columns else lit(None)
    )
    entries = _canonicalise_texts(
        catalogue.select(
            "licence_id", "text", when(col("text").isNull(), precomputed).alias("given")
        )
    )
    digest = coalesce("given", wording_digest(col("lines"), col("holders")))
    entries = entries.select("licence_id", digest.alias("digest"))
    is_valid = col("licence_id").isNotNull() & (col("digest") != sha2(lit(""), 256))
    return broadcast_if_small(
        materialize(entries.distinct(), "licence-digests").filter(is_valid)
    )


def scan_licences(
    documents: DataFrame, catalogue: DataFrame | None = None
) -> DataFrame:
    """Match each document against a `catalogue` (`licence_id`, `text`), which defaults to `load_standard_licences`.

    A catalogue entry with a null text may provide a precomputed `digest` instead, as reported in `canonical_sha256`.

    Each paragraph and line is matched as well as the full text, which detects notices embedded in other text.
    Returns `doc_id`, the text's `canonical_sha256`, the `licence_id` matching the full text (the first by name if
    several match), all matched `licence_ids`, and the widest match `scope`: `text`, `passage` or null.

    A null text is treated as empty and matches nothing. Texts are never truncated. Rows are deduplicated by ID and
    text, and a null ID is treated like any other. Catalogue entries with no ID or no wording are ignored.
    """
    digest_lookup = _build_digest_lookup(
        load_standard_licences(documents.sparkSession)
        if catalogue is None
        else catalogue
    )
    lines = col("lines")
    paragraphs = when(lines.contains("\n\n"), split(lines, "\n\n")).otherwise(array())
    canonical = _canonicalise_texts(
        select_texts(documents).withColumn("version", xxhash64("text"))
    )
    segments = posexplode(concat(array(lines), paragraphs, split(lines, "\n"))).alias(
        "place", "unit"
    )
    digest = wording_digest(col("unit"), col("holders")).alias("digest")
    digests = canonical.select("*", segments).select(
        "doc_id", "version", (col("place") == 0).alias("entire"), digest
    )
    matches = digests.join(digest_lookup, "digest", "left").filter(
        col("entire") | col("licence_id").isNotNull()
    )
    doc_matches = matches.groupBy("doc_id", "version").agg(
        F.min(when(col("entire"), col("digest"))).alias("canonical_sha256"),
        F.min(when(col("entire"), col("licence_id"))).alias("licence_id"),
        sort_array(collect_set("licence_id")).alias("licence_ids"),
    )
    scope = when(col("licence_id").isNotNull(), "text").when(
        size("licence_ids") > 0, "passage"
    )
    # Within a licence, "All rights reserved" is part of the copyright statement rather than a separate match.
    filtered_ids = when(
        col("licence_id") != RESERVED_ID, array_remove("licence_ids", RESERVED_ID)
    )
    return doc_matches.drop("version").withColumns(
        {"licence_ids": coalesce(filtered_ids, "licence_ids"), "scope": scope}
    )
