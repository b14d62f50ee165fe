"""Mask PII, and terms that could re-identify it, using only built-in DataFrame functions.

The protected entities are addresses and numbers detected by regex. Following the C-sanitisation model of Sanchez and
Batet (2016), the disclosure ratio of a term t for an entity c is PMI(c; t) / IC(c), where the pointwise mutual
information and the information content are estimated from document frequencies over the whole corpus. The ratio is
1 for a term that only appears in texts with the entity, and 0 for a term that is independent of it.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_union,
    arrays_zip,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    forall,
    greatest,
    isnotnull,
    length,
    lit,
    log,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    sha2,
    size,
    some,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_divide,
    unhex,
    upper,
    when,
    xxhash64,
)

from sparecast.functions.numbers import zero_if_null
from sparecast.llm.corpus import select_texts
from sparecast.operators.joins import broadcast_if_small, materialize_lookup
from sparecast.session import materialize

TERM_KIND = "term"
TERM_PATTERN = r"[\p{L}\p{N}\p{M}]++"

# Every valid PII match contains this pattern, so texts without it can be skipped.
PREFILTER_PATTERN = (
    r"[@+0-9](?:(?<=@)|(?<=\+)[0-9]|\.[0-9]++\.[0-9]|(?:[ -]?[0-9]){15})"
)

# Match offsets, in code points for reporting findings and in bytes for slicing the text.
OFFSET_COLUMNS = ("start", "end", "byte_start", "byte_end")

# A text with more entities than this is treated as a list, and its terms are not paired with individual entities.
MAX_PAIRED_ENTITIES = 8

FINDINGS_TYPE = "array<struct<start: int, end: int, kind: string, replacement: string>>"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    """Check that the value has 16 to 19 digits and passes the Luhn check."""
    reversed_digits = regexp_extract_all(reverse(value), lit("[0-9]"), 0).cast(
        "array<int>"
    )
    weighted = transform(reversed_digits, lambda digit, i: digit * (1 + i % 2))
    checksum = aggregate(
        weighted, lit(0), lambda acc, x: acc + when(x > 9, x - 9).otherwise(x)
    )
    return length(_extract_digits(value)).between(16, 19) & (checksum % 10 == 0)


@dataclass(frozen=True)
class PiiKind:
    """A kind of PII, defined by a regex, a match validator and a function returning a match's canonical form."""

    pattern: str
    is_valid: Callable[[Column], Column]
    identity: Callable[[Column], Column]


# Possessive quantifiers and lookbehinds do not change the matches. On long runs they keep matching linear in time
# and prevent JVM stack overflows.
PII_KINDS = {
    "email": PiiKind(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
        lower,
    ),
    "ip": PiiKind(
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address, lower
    ),
    "card": PiiKind(r"[0-9](?:[ -]?[0-9])++", _is_card_number, _extract_digits),
    "phone": PiiKind(
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(8, 15),
        _extract_digits,
    ),
}


@dataclass(frozen=True)
class DisclosureSettings:
    """Thresholds for deciding whether a term discloses an entity.

    A term and an entity co-occur if they appear anywhere in the same text. In every text that mentions the entity, the
    term is replaced by its class label once the disclosure ratio reaches `generalise_at`, and removed at `remove_at`.

    A single text is not enough to distinguish a name from other rare words, which would all appear fully disclosing.
    A pair therefore counts only if it occurs in at least `min_texts` distinct texts.
    """

    min_texts: int = 2
    generalise_at: float = 0.85
    remove_at: float = 1.0


def _find_matches(texts: DataFrame, pattern: str) -> DataFrame:
    """Return `text_key`, `value` and `OFFSET_COLUMNS` for the leftmost non-overlapping matches in each text."""
    segments = texts.select(
        "text_key",
        regexp_extract_all("text", lit(pattern), 0).alias("value"),
        split("text", pattern).alias("before"),
    )
    matches = segments.select(
        "text_key", posexplode(arrays_zip("value", "before")).alias("place", "piece")
    )
    matches = matches.select("text_key", "place", "piece.*").filter(
        col("value").isNotNull()
    )
    matches = matches.select(
        "text_key",
        "place",
        "value",
        (length("before") + length("value")).alias("advance"),
        (octet_length("before") + octet_length("value")).alias("byte_advance"),
    )
    running_window = Window.partitionBy("text_key").orderBy("place")
    end, byte_end = (
        F.sum(name).over(running_window).cast("int")
        for name in ("advance", "byte_advance")
    )
    offsets = end - length("value"), end, byte_end - octet_length("value"), byte_end
    return matches.select(
        "text_key",
        "value",
        *(offset.alias(name) for offset, name in zip(offsets, OFFSET_COLUMNS)),
    )


def _find_mentions(texts: DataFrame) -> DataFrame:
    """Return the valid matches for all `PII_KINDS`, each with its `kind` and hashed `entity` key."""
    mentions_by_kind = (
        _find_matches(texts, kind.pattern)
        .filter(kind.is_valid(col("value")))
        .withColumns(
            {
                "kind": lit(name),
                "entity": _key(concat(lit(name), kind.identity(col("value")))),
            }
        )
        .drop("value")
        for name, kind in PII_KINDS.items()
    )
    return reduce(DataFrame.unionByName, mentions_by_kind)


def _key(text: Column) -> Column:
    return unhex(sha2(coalesce(text, lit("")), 256))


def _extract_terms(text: Column) -> Column:
    return regexp_extract_all(text, lit(TERM_PATTERN), 0)


def _split_at_mentions(texts: DataFrame, mentions: DataFrame) -> DataFrame:
    """Return the texts that contain mentions, with their distinct `entities` and their segments as `pieces`.

    Every segment but the last ends with a mention replaced by spaces. Mentions are ASCII, so offsets are preserved.
    """
    sort_columns = "byte_start", "byte_end", "entity"
    preceding_window = (
        Window.partitionBy("text_key")
        .orderBy(*sort_columns)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = mentions.withColumn(
        "done_to", coalesce(F.max("byte_end").over(preceding_window), lit(0))
    )
    spans = spans.groupBy("text_key").agg(
        sort_array(collect_list(struct(*sort_columns, "done_to"))).alias("cuts"),
        F.max("byte_end").alias("last_end"),
    )

    def split_text(text_bytes: Column) -> Column:
        def build_segment(span: Column) -> Column:
            start = greatest(span.byte_start, span.done_to)
            prefix = substr(text_bytes, span.done_to + 1, start - span.done_to)
            return concat(
                prefix.cast("string"), repeat(lit(" "), span.byte_end - start)
            )

        return array_append(
            transform("cuts", build_segment),
            substr(text_bytes, col("last_end") + 1).cast("string"),
        )

    segments = transform(array(col("text").cast("binary")), split_text)[0]
    split_texts = texts.join(materialize_lookup(spans, "cuts"), "text_key").select(
        "text_key",
        "copies",
        "text",
        array_distinct("cuts.entity").alias("entities"),
        segments.alias("pieces"),
    )
    return split_texts.withColumn("is_list", size("entities") > MAX_PAIRED_ENTITIES)


def _terms_outside_mentions() -> Column:
    """Return the lowercased terms outside a split text's mentions, in order."""
    return transform(_extract_terms(array_join("pieces", "")), lambda term: lower(term))


def _distinct_terms() -> Column:
    """Return the distinct terms of a split text, both inside and outside its mentions."""
    return array_union(_extract_terms(lower("text")), _terms_outside_mentions())


def _list_fingerprint() -> Column:
    """Return a hash for list texts and null otherwise. The XOR of these hashes identifies a set of lists."""
    return when(col("is_list"), xxhash64("text_key"))


def _find_recurring_terms(
    corpus: DataFrame, split_texts: DataFrame, min_texts: int
) -> DataFrame:
    """Return each `term` that occurs in at least `min_texts` split texts.

    `n_term` is its document frequency and `term_lists` is the fingerprint of the lists that contain it. Terms that
    only occur inside mentions are excluded, since they are masked along with the mention.
    """
    terms = _extract_terms(lower("text"))
    outside_terms = _terms_outside_mentions()

    def explode_terms(
        df: DataFrame, term_array: Column, **columns: Column
    ) -> DataFrame:
        return df.select(
            explode(term_array).alias("term"),
            *(column.alias(name) for name, column in columns.items()),
        )

    split_columns = {"n_texts": lit(1), "mark": _list_fingerprint()}
    occurrences = (
        explode_terms(corpus, array_distinct(terms), n_term=lit(1)),
        explode_terms(split_texts, array_except(terms, outside_terms), **split_columns),
        explode_terms(
            split_texts,
            array_intersect(terms, outside_terms),
            **split_columns,
            is_free=lit(True),
        ),
        # A word directly adjacent to a mention only becomes a separate term after the text is split.
        explode_terms(
            split_texts,
            array_except(outside_terms, terms),
            **split_columns,
            is_free=lit(True),
            n_term=col("copies"),
        ),
    )
    by_term = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), occurrences
    ).groupBy("term")
    is_eligible = (F.sum("n_texts") >= min_texts) & some("is_free")
    term_stats = by_term.agg(F.sum("n_term"), bit_xor("mark"), is_eligible).toDF(
        "term", "n_term", "term_lists", "wanted"
    )
    return term_stats.filter("wanted").drop("wanted")


def _find_recurring_mentions(split_texts: DataFrame, min_texts: int) -> DataFrame:
    """Return one row per text and `entity`, for entities that occur in at least `min_texts` texts.

    `n_entity` is the entity's document frequency and `entity_lists` is the fingerprint of the lists that contain it.
    """
    text_entities = split_texts.select(
        "text_key", "copies", "is_list", explode("entities").alias("entity")
    )
    entity_stats = text_entities.groupBy("entity").agg(
        F.sum("copies").alias("n_entity"),
        bit_xor(_list_fingerprint()).alias("entity_lists"),
        count("*").alias("n_texts"),
    )
    recurring = materialize_lookup(
        entity_stats.filter(col("n_texts") >= min_texts).drop("n_texts"), "entities"
    )
    return materialize(
        text_entities.join(recurring, "entity").drop("copies"), "recurring-mentions"
    )


def _disclosure_ratio(
    n_documents: int, n_both_col: str, n_entity_col: str = "n_entity"
) -> Column:
    """Compute the disclosure ratio of a term with document frequency `n_term`.

    The ratio increases with the co-occurrence count and decreases with the entity's document frequency.
    """
    # PMI(c; t) = IC(c) - IC(c | t). An entity that appears in every document has no information to disclose.
    return 1 - try_divide(
        log(col("n_term") / col(n_both_col)), log(n_documents / col(n_entity_col))
    )


def _may_disclose(n_documents: int, settings: DisclosureSettings) -> Column:
    """Check whether a term would disclose an entity if it occurred in all of that entity's documents."""
    return _disclosure_ratio(n_documents, "n_entity") >= settings.generalise_at


def _find_candidate_terms(
    split_texts: DataFrame,
    text_entities: DataFrame,
    terms: DataFrame,
    n_documents: int,
    settings: DisclosureSettings,
) -> DataFrame:
    """Return each text's recurring `terms` that may disclose an entity, using its most frequent as an upper bound."""
    entities_by_text = text_entities.filter(col("n_entity") < n_documents).groupBy(
        "text_key"
    )
    candidates = split_texts.join(
        broadcast_if_small(entities_by_text.agg(F.max("n_entity").alias("n_entity"))),
        "text_key",
    )
    candidates = candidates.select(
        "text_key",
        "copies",
        "is_list",
        "n_entity",
        explode(_distinct_terms()).alias("term"),
    )
    candidates = candidates.join(materialize_lookup(terms, "recurring-terms"), "term")
    return materialize(
        candidates.filter(_may_disclose(n_documents, settings)).drop("n_entity"),
        "suspect-terms",
    )


def _compute_disclosure_risks(
    candidates: DataFrame,
    text_entities: DataFrame,
    n_documents: int,
    settings: DisclosureSettings,
) -> DataFrame:
    """Return `text_key`, `term` and the maximum `disclosed` ratio for terms that disclose an entity in their text.

    Regular texts have few entities, so every term is paired with every entity. List texts only pair equivalence
    classes, grouping terms and entities by the set of lists they occur in. Each entity class is represented by its
    rarest entity, which has the highest disclosure ratio.
    """
    class_keys = ["entity_lists", "term_lists"]
    is_list = col("is_list")
    ratio = _disclosure_ratio(n_documents, "n_both").alias("disclosed")
    is_risky = col("disclosed") >= settings.generalise_at

    rarest_entities = (
        text_entities.filter(is_list)
        .groupBy("text_key", "entity_lists")
        .agg(F.min("n_entity").alias("n_entity"))
    )
    class_pairs = (
        candidates.filter(is_list).select("text_key", "copies", "term_lists").distinct()
    )
    class_pairs = class_pairs.join(broadcast_if_small(rarest_entities), "text_key")
    list_counts = class_pairs.groupBy(class_keys).agg(
        F.sum("copies").alias("n_listed"), count("*").alias("n_lists")
    )
    class_stats = class_pairs.join(
        list_counts.filter(col("n_lists") >= settings.min_texts), class_keys
    )
    class_stats = class_stats.groupBy(
        "text_key", "term_lists", col("n_listed").alias("n_both")
    )
    class_stats = materialize_lookup(
        class_stats.agg(F.min("n_entity").alias("n_entity")), "list-overlaps"
    )
    list_risks = candidates.join(class_stats, ["text_key", "term_lists"]).select(
        "text_key", "term", ratio
    )

    pairs = candidates.join(
        broadcast_if_small(text_entities.filter(~is_list)), "text_key"
    ).filter(_may_disclose(n_documents, settings))
    pairs = pairs.groupBy("entity", "term", "n_entity", "n_term", *class_keys)
    pairs = pairs.agg(F.sum("copies").alias("n_both"), count("*").alias("n_texts"))
    pairs = pairs.join(list_counts.hint("rebalance"), class_keys, "left")
    pairs = pairs.filter(col("n_texts") + zero_if_null("n_lists") >= settings.min_texts)
    pairs = pairs.withColumn("n_both", col("n_both") + zero_if_null("n_listed")).select(
        "entity", "term", ratio
    )
    pair_risks = candidates.join(
        materialize_lookup(pairs.filter(is_risky), "risks"), "term"
    )
    pair_risks = pair_risks.join(
        broadcast_if_small(text_entities), ["text_key", "entity"], "left_semi"
    )

    risks = pair_risks.select("text_key", "term", "disclosed").union(
        list_risks.filter(is_risky)
    )
    return materialize(
        risks.groupBy("text_key", "term").agg(F.max("disclosed").alias("disclosed")),
        "risky-terms",
    )


def _generalise_term(term: Column) -> Column:
    return (
        when(term.rlike(r"^\p{N}+$"), "[NUMBER]")
        .when(term.rlike(r"\p{N}"), "[CODE]")
        .when(term.rlike(r"^\p{Lu}"), "[NAME]")
        .otherwise("[WORD]")
    )


def _find_disclosing_terms(
    corpus: DataFrame,
    texts: DataFrame,
    mentions: DataFrame,
    settings: DisclosureSettings,
) -> DataFrame:
    """Return the spans, outside mentions, of every term that discloses an entity in the same text."""
    split_texts = materialize(_split_at_mentions(texts, mentions), "split-texts")
    text_entities = _find_recurring_mentions(split_texts, settings.min_texts)
    n_documents = corpus.count()
    candidates = _find_candidate_terms(
        split_texts,
        text_entities,
        _find_recurring_terms(corpus, split_texts, settings.min_texts),
        n_documents,
        settings,
    )
    risky_terms = _compute_disclosure_risks(
        candidates, text_entities, n_documents, settings
    )
    affected_texts = split_texts.join(
        broadcast_if_small(risky_terms.select("text_key").distinct()),
        "text_key",
        "left_semi",
    )
    affected_texts = affected_texts.select(
        "text_key", array_join("pieces", "").alias("text")
    )
    occurrences = _find_matches(affected_texts, TERM_PATTERN).withColumn(
        "term", lower("value")
    )
    replacement = when(col("disclosed") >= settings.remove_at, "").otherwise(
        _generalise_term(col("value"))
    )
    return occurrences.join(
        broadcast_if_small(risky_terms), ["text_key", "term"]
    ).select(
        "text_key",
        *OFFSET_COLUMNS,
        lit(TERM_KIND).alias("kind"),
        replacement.alias("replacement"),
    )


def _build_edits_by_text(spans: DataFrame) -> DataFrame:
    """Collect each text's `findings` and the `edits` that mask them. Overlapping spans use the first replacement."""
    span_window = Window.partitionBy("text_key").orderBy("start", desc("end"), "kind")
    masked_to = coalesce(
        F.max("byte_end").over(span_window.rowsBetween(Window.unboundedPreceding, -1)),
        lit(0),
    )
    edit = when(
        col("byte_start") >= col("masked_to"),
        struct("masked_to", "byte_start", "replacement"),
    )
    return (
        spans.withColumn("masked_to", masked_to)
        .groupBy("text_key")
        .agg(
            sort_array(
                collect_list(struct("start", "end", "kind", "replacement"))
            ).alias("findings"),
            sort_array(collect_list(edit)).alias("edits"),
            F.max("byte_end").alias("last_end"),
        )
    )


def _mask_text(text: Column, edits: Column, last_end: Column) -> Column:
    """Apply `edits` to a text, slicing by byte because locating a code point requires a scan from the start."""

    def apply_edits(text_bytes: Column) -> Column:
        def build_segment(edit: Column) -> Column:
            unchanged = substr(
                text_bytes, edit.masked_to + 1, edit.byte_start - edit.masked_to
            )
            return concat(unchanged.cast("string"), edit.replacement)

        return concat(
            array_join(transform(edits, build_segment), ""),
            substr(text_bytes, last_end + 1).cast("string"),
        )

    # Wrap the bytes in a single-element array so they are copied once rather than once per edit.
    return when(edits.isNull(), text).otherwise(
        transform(array(text.cast("binary")), apply_edits)[0]
    )


def sanitise(
    documents: DataFrame,
    settings: DisclosureSettings = DisclosureSettings(),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Mask email addresses, IP addresses, card and phone numbers, and the terms that disclose them.

    Returns one row per input row with `doc_id`, the `carry` columns, the sanitised `text` and `findings`, a sorted
    array of `start`, `end` (code point offsets in the input), `kind` and `replacement`. Findings of different kinds
    may overlap. Texts that mention no entity are unchanged, regardless of the terms they contain.

    Null and empty texts are unchanged and have no findings. Long texts are scanned in full. Duplicate texts are
    scanned once: every copy counts towards document frequencies, but they count as one text towards `min_texts`.
    IDs are only passed through, so they may be null or duplicated. Thresholds are inclusive.

    Cost is linear in the size of the texts, even for long address lists and their near-duplicates. The exception is
    many lists with distinct overlaps, where run time, but not the stored row count, is quadratic in their entities.
    """
    corpus = select_texts(documents, carry)
    candidate_texts = (
        corpus.filter(col("text").rlike(PREFILTER_PATTERN))
        .groupBy("text")
        .agg(count("*").alias("copies"))
    )
    texts = materialize(
        candidate_texts.withColumn("text_key", _key(col("text"))), "suspect-texts"
    )
    mentions = materialize(_find_mentions(texts), "mentions")
    label = concat(lit("["), upper("kind"), lit("]"))
    spans = mentions.select(
        "text_key", *OFFSET_COLUMNS, "kind", label.alias("replacement")
    )
    spans = spans.unionByName(_find_disclosing_terms(corpus, texts, mentions, settings))
    edits = materialize_lookup(_build_edits_by_text(spans), "edits")
    return corpus.join(edits, _key(corpus["text"]) == edits["text_key"], "left").select(
        "doc_id",
        *(corpus[name] for name in carry if name.lower() != "findings"),
        _mask_text(corpus["text"], edits["edits"], edits["last_end"]).alias("text"),
        coalesce(edits["findings"], array().cast(FINDINGS_TYPE)).alias("findings"),
    )
