"""Quality rules based on tokeniser fertility: text that published vocabularies encode unusually is rarely good prose.

Symbol-heavy text and broken encodings need many tokens or trigger byte fallback, and repetitive text has low token
entropy. Typical values vary by language, so the tolerance bands are estimated from the corpus itself.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    create_map,
    explode,
    greatest,
    lit,
    percentile,
    size,
    when,
)

from sparecast.llm import arrays, vocabularies
from sparecast.llm.corpus import annotate, select_texts
from sparecast.llm.vocabularies import TOKEN_IDS, TokenCache
from sparecast.llm.words import NON_NEWLINE_MASK, TokenizedTexts
from sparecast.operators.joins import broadcast_if_small
from sparecast.session import materialize

SCRIPTS = (
    "Latin",
    "Greek",
    "Cyrillic",
    "Hebrew",
    "Arabic",
    "Devanagari",
    "Thai",
    "Hangul",
    "Han",
    "Hiragana",
)
SCRIPT_NAMES = ("None", "Other", *SCRIPTS)

MIN_WORDS = 50
REPEAT_WINDOW = 3
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"

# Entropy is normalised by its maximum for the token count, capped at this count, so it depends little on text length.
ENTROPY_TOKENS = 256

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class ToleranceBand:
    """The allowed deviation of a metric `below` and `above` its per-language median. None means unbounded.

    Each side is widened to `spreads` times the interquartile range if that is larger. If there are too few
    documents to estimate a median, the metric must lie within `fallback`.
    """

    below: float | None
    above: float | None
    fallback: tuple[float, float]
    spreads: float = 3.5


TOLERANCE_BANDS = {
    "chars_per_token": ToleranceBand(below=0.5, above=1.5, fallback=(0.3, 8.0)),
    "fallback_share": ToleranceBand(below=None, above=0.1, fallback=(0.0, 1.0)),
    "entropy": ToleranceBand(below=0.1, above=None, fallback=(0.4, 4.0)),
}


class Vocabulary(Protocol):
    """A published tokenizer that can be serialised and sent to tasks."""

    is_fallback: np.ndarray

    def encode(self, words: Sequence[str]) -> pa.ListArray:
        """Return the token IDs of each word, encoded with a leading space."""


class SentencePieceVocabulary:
    """A SentencePiece model whose fallback tokens are the bytes of out-of-vocabulary characters."""

    def __init__(self, path: Path | str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        self.is_fallback = np.array(
            [self.model.is_byte(token) for token in range(len(self.model))]
        )

    def encode(self, words: Sequence[str]) -> pa.ListArray:
        return pa.array(self.model.encode(words, num_threads=1), TOKEN_IDS)


class ByteBpeVocabulary:
    """A byte-level BPE vocabulary loaded from a rank file. Tokens containing a partial character count as fallback."""

    def __init__(self, path: Path | str):
        self.ranks = vocabularies.read_ranks(path)
        self.is_fallback = np.zeros(max(self.ranks.values()) + 1, bool)
        for token, rank in self.ranks.items():
            self.is_fallback[rank] = token.decode(errors="ignore").encode() != token

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        pattern = vocabularies.SPLIT_PATTERN
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={}
        )

    def encode(self, words: Sequence[str]) -> pa.ListArray:
        return pa.array(
            [self._encoding.encode_ordinary(" " + word) for word in words], TOKEN_IDS
        )


def load_standard_vocabularies(directory: str | None = None) -> dict[str, Vocabulary]:
    """Load a SentencePiece model and a multilingual byte-level vocabulary from `directory` (default `TOKENIZER_DIR`)."""
    return {
        "pieces": SentencePieceVocabulary(
            vocabularies.resolve_vocabulary_path(
                vocabularies.SENTENCEPIECE_MODEL_FILE, directory
            )
        ),
        "bytes": ByteBpeVocabulary(
            vocabularies.resolve_vocabulary_path(
                vocabularies.MULTILINGUAL_RANKS_FILE, directory
            )
        ),
    }


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = TokenizedTexts(texts, NON_NEWLINE_MASK)
    has_word = pc.match_substring_regex(lines.vocabulary, r"[^\x20\x09-\x0D]").to_numpy(
        zero_copy_only=False
    )
    line_keys, counts = arrays.count_values(
        (lines.rows << 32 | lines.ids)[has_word[lines.ids]]
    )
    return arrays.list_sums(
        counts - 1, arrays.offsets_from_parent_indices(line_keys >> 32, len(texts))
    )


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    starts, hashes = words.windows(REPEAT_WINDOW)
    keys = hashes + words.rows[starts].astype(np.uint64)
    order = np.argsort(keys)
    counts = np.diff(arrays.find_run_offsets(keys[order]))
    repeated_starts = starts[order[np.repeat(counts > 1, counts)]]
    is_repeated = np.zeros(len(words), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeated_starts + offset] = True
    return arrays.list_sums(is_repeated, words.bounds)


def _count_symbols(words: TokenizedTexts) -> np.ndarray:
    is_symbol = words.data.tobytes().translate(
        bytes(byte in SYMBOLS for byte in range(256))
    )
    return np.diff(
        np.searchsorted(
            np.flatnonzero(np.frombuffer(is_symbol, bool)), words.text_bounds
        )
    )


def _detect_dominant_scripts(texts: pa.Array) -> pa.Array:
    """Return the most frequent script among each text's letters, breaking ties by `SCRIPT_NAMES` order."""
    script_pattern = regex.compile(
        "|".join(rf"(?P<{name}>\p{{{name}}})" for name in SCRIPTS) + "|(?P<Other>.)"
    )
    code_points = np.frombuffer(
        arrays.flatten_bytes(texts)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    script_lookup = np.zeros(code_points.max(initial=0) + 1, np.int8)
    for letter in filter(
        str.isalpha, map(chr, np.flatnonzero(np.bincount(code_points)))
    ):
        script_lookup[ord(letter)] = SCRIPT_NAMES.index(
            script_pattern.match(letter).lastgroup
        )
    row_offsets = np.repeat(
        np.arange(len(texts)) * len(SCRIPT_NAMES), pc.utf8_length(texts).fill_null(0)
    )
    n_letters = np.bincount(
        row_offsets + script_lookup[code_points],
        minlength=len(texts) * len(SCRIPT_NAMES),
    ).reshape(len(texts), -1)
    n_letters[:, 0] = 0
    return pa.array(SCRIPT_NAMES).take(n_letters.argmax(axis=1))


def _compute_token_metrics(
    words: TokenizedTexts,
    n_chars: np.ndarray,
    tokens: pa.ListArray,
    is_fallback: np.ndarray,
) -> list:
    """Compute the metrics named in `TOLERANCE_BANDS` from the `tokens` of each distinct word."""
    ids, offsets = arrays.flatten_lists(tokens.take(words.ids))
    offsets = offsets[words.bounds]
    n_texts = len(words.texts)
    pairs, counts = arrays.count_values(
        arrays.parent_indices_from_offsets(offsets) << 32 | ids.to_numpy()
    )
    rows = pairs >> 32
    n_tokens = np.maximum(np.diff(offsets), 1)
    probabilities = counts / n_tokens[rows]
    fallback_share = (
        np.bincount(rows, counts * is_fallback[pairs & 0xFFFFFFFF], n_texts) / n_tokens
    )
    entropy = np.bincount(
        rows, -probabilities * np.log2(probabilities), n_texts
    ) / np.log2(n_tokens.clip(2, ENTROPY_TOKENS))
    return [
        pa.array(values, mask=words.counts == 0)
        for values in (n_chars / n_tokens, fallback_share, entropy)
    ]


def compute_metrics(
    documents: DataFrame,
    vocabularies: Mapping[str, Vocabulary],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return `doc_id`, `COUNT_COLUMNS`, the dominant `script` and `<vocabulary>_<metric>` for all `TOLERANCE_BANDS`."""
    caches = {
        name: TokenCache(vocabulary.encode) for name, vocabulary in vocabularies.items()
    }

    def compute_chunk_metrics(chunk: pa.RecordBatch) -> list:
        words = TokenizedTexts(chunk["text"])
        lengths = pc.utf8_length(words.vocabulary).to_numpy()
        n_chars = arrays.list_sums(lengths[words.ids], words.bounds)
        columns = [
            words.counts,
            n_chars,
            _count_symbols(words),
            _count_duplicate_lines(chunk["text"]),
            _count_repeated_words(words),
        ]
        columns.append(_detect_dominant_scripts(chunk["text"]))
        for name, vocabulary in vocabularies.items():
            columns += _compute_token_metrics(
                words, n_chars, caches[name](words.vocabulary), vocabulary.is_fallback
            )
        return columns

    metric_fields = (
        f"{name}_{metric} double" for name in vocabularies for metric in TOLERANCE_BANDS
    )
    added_ddl = ", ".join(
        [
            *(f"{column} long" for column in COUNT_COLUMNS),
            "script string",
            *metric_fields,
        ]
    )
    return annotate(
        select_texts(documents, carry), compute_chunk_metrics, added_ddl, drops=["text"]
    )


def estimate_bands(
    metrics_df: DataFrame, bands: Mapping[str, ToleranceBand], min_documents: int
) -> DataFrame:
    """Estimate a map of `limits` by metric for each `script` and `lang`. Rows with a null `lang` cover a whole script.

    Exact quartiles are computed on metrics rounded to two decimals, so the aggregation state stays small regardless
    of the number of documents in a group.
    """
    lang_keys = array_distinct(array("lang", lit(None).cast("string")))
    quartiles = (
        percentile(F.round(name, 2), [0.25, 0.5, 0.75]).alias(name) for name in bands
    )
    groups = metrics_df.withColumn("lang", explode(lang_keys)).groupBy("script", "lang")
    groups = groups.agg(count("*").alias("n_documents"), *quartiles).filter(
        col("n_documents") >= min_documents
    )
    limits = []
    for name, band in bands.items():
        median, scaled_iqr = col(name)[1], band.spreads * (col(name)[2] - col(name)[0])
        below, above = (
            greatest(scaled_iqr, lit(np.inf if tolerance is None else tolerance))
            for tolerance in (band.below, band.above)
        )
        limits += [lit(name), array(median - below, median + above)]
    return groups.select(
        "script", "lang", "n_documents", create_map(*limits).alias("limits")
    )


def apply_rules(
    documents: DataFrame,
    vocabularies: Mapping[str, Vocabulary],
    bands: Mapping[str, ToleranceBand] = TOLERANCE_BANDS,
    min_documents: int = 30,
) -> DataFrame:
    """Evaluate `documents` (`doc_id`, `text`, `lang`), returning each row's metrics, `base_failed`, `reasons` and `kept`.

    A text fails the base rules if it has fewer than 50 words, or if more than half of its words are in repeated
    trigrams. `reasons` lists the metrics outside their band; bounds are inclusive. Bands are estimated from the
    documents that pass the base rules: those with the same language and script if there are at least
    `min_documents`, otherwise those with the same script. If there are still too few, the band's fallback is used.

    Null and empty texts have zero counts and null metrics, and fail the base rules. Rows with a null language use
    their script's bands. Long texts are never truncated. Duplicate rows are preserved and each counts towards the bands.
    """
    rules = {
        f"{name}_{metric}": band
        for name in vocabularies
        for metric, band in bands.items()
    }
    base_failed = (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )
    metrics_df = compute_metrics(
        documents.withColumn("lang", col("lang").cast("string")), vocabularies, ["lang"]
    )
    metrics_df = materialize(
        metrics_df.withColumn("base_failed", base_failed), "fertility"
    )
    limits = materialize(
        estimate_bands(metrics_df.filter(~col("base_failed")), rules, min_documents),
        "bands",
    )
    language_limits = limits.select(
        "script", "lang", col("limits").alias("of_language")
    )
    script_limits = limits.filter(col("lang").isNull()).select(
        "script", col("limits").alias("of_script")
    )
    result_df = metrics_df.join(
        broadcast_if_small(language_limits), ["script", "lang"], "left"
    )
    result_df = result_df.join(broadcast_if_small(script_limits), "script", "left")
    violations = []
    for name, band in rules.items():
        bounds = coalesce(
            col("of_language")[name], col("of_script")[name], lit(list(band.fallback))
        )
        violations.append(when(~col(name).between(bounds[0], bounds[1]), name))
    result_df = result_df.select(
        *metrics_df.columns, array_compact(array(*violations)).alias("reasons")
    )
    return result_df.withColumn("kept", ~col("base_failed") & (size("reasons") == 0))
