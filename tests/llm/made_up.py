"""Synthetic test documents and pure-Python text processing helpers."""

import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.test_task_failures import failing_once

# Column names that collide with the operators' own columns or require quoting.
CLASHING_NAMES = (
    "score kept n_words spans version group id shard home digest lines term item_ids token_ids script a.b Findings"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "One one ONE",
    "nul\x00byte",
    "no\xa0break 𝔘ni 漢字 é É",
    "\n\nend\n",
]


def generate_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate random words of up to three syllables with a skewed frequency distribution."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdklmnprst" for vowel in "aeiou"]
    word_ids = (int(vocab_size ** rng.random()) for _ in range(n_words))
    return " ".join(
        "".join(syllables[word_id // 50**k % 50] for k in range(3) if word_id >= 50**k)
        for word_id in word_ids
    )


def generate_unique_words(start: int, end: int) -> str:
    """Return distinct space-separated words, one for each integer in [start, end)."""
    return " ".join(f"w{word_id}" for word_id in range(start, end))


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.select("*", *(lit("unrelated").alias(name) for name in CLASHING_NAMES))


def create_documents_df(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    n_partitions: int = 3,
) -> DataFrame:
    """Create a DataFrame of `doc_id` and `text`, plus clashing columns that must not affect any operator."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_clashing_columns(spark.createDataFrame(table).repartition(n_partitions))


def inject_task_failures(rows: DataFrame) -> DataFrame:
    """Make each task that reads the documents fail once, after emitting its rows."""
    return with_clashing_columns(failing_once(rows.select("doc_id", "text")))


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(words: list[str], size: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def remove_spans(text: str | None, spans: Iterable[tuple[int, int]]) -> str | None:
    """Remove the given [start, end) code point spans from `text`."""
    removed_positions = {
        position for start, end in spans for position in range(start, end)
    }
    return text and "".join(
        character
        for position, character in enumerate(text)
        if position not in removed_positions
    )


def sort_rows(rows: Iterable) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
