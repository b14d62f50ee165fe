"""Detect and remove benchmark passages that have leaked into training documents.

Each task builds an FM-index for every shard of text that it reads, and searches it for all benchmark n-grams.
The search does not shuffle documents, and words are compared exactly rather than by hash.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    length,
    pmod,
    sha2,
    size,
    struct,
    xxhash64,
)

from sparecast.llm import arrays
from sparecast.llm.corpus import (
    CHUNK_BYTES,
    SPANS_TYPE,
    annotate,
    compute_shard_count,
    select_texts,
)
from sparecast.llm.fm_index import FmIndex
from sparecast.llm.words import ALPHANUMERIC_MASK, TokenizedTexts
from sparecast.operators.joins import materialize_lookup
from sparecast.session import new_scratch_path

# FM-index symbols: a document separator, which no n-gram contains, followed by the word symbols.
DOCUMENT_END, FIRST_WORD = 1, 2

HITS_SCHEMA = f"word_spans {SPANS_TYPE}, item_ids array<string>"
RESULT_SCHEMA = (
    f"n_words long, n_hit long, item_ids array<string>, spans {SPANS_TYPE}, text string"
)


def _tokenize_words(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(texts, ALPHANUMERIC_MASK, fold_case=True)


class BenchmarkNgrams:
    """The distinct n-grams of a set of benchmark items, stored as ranges of `words`, and the items containing each."""

    def __init__(self, items: pa.Table, window: int):
        self.item_ids = items["item_id"].combine_chunks()
        self.words = words = _tokenize_words(items["text"].combine_chunks())
        sizes = np.minimum(words.counts, window)
        ngram_counts = np.where(sizes > 0, words.counts - sizes + 1, 0)
        starts = arrays.concat_ranges(
            words.bounds[:-1], words.bounds[:-1] + ngram_counts
        )
        sizes = np.repeat(sizes, ngram_counts)
        word_id_columns = [
            np.where(offset < sizes, words.ids.take(starts + offset, mode="clip"), -1)
            for offset in range(window)
        ]
        order = np.lexsort(word_id_columns)
        self.item_bounds = arrays.find_run_offsets(
            *(column[order] for column in word_id_columns)
        )
        self.items = words.rows[starts[order]]
        distinct_indices = order[self.item_bounds[:-1]]
        self.starts = starts[distinct_indices]
        self.ends = starts[distinct_indices] + sizes[distinct_indices]

    def occurrences(
        self, shard: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the n-gram index, text index and starting word offset within the text for every match in a shard."""
        index = FmIndex(
            np.insert(shard.ids + FIRST_WORD, shard.bounds[1:], DOCUMENT_END)
        )
        symbols = (
            pc.add(pc.index_in(self.words.vocabulary, shard.vocabulary), FIRST_WORD)
            .fill_null(-1)
            .to_numpy()
        )
        low, high = index.search(symbols[self.words.ids], self.starts, self.ends)
        positions = index.locate(arrays.concat_ranges(low, high))
        text_starts = shard.bounds + np.arange(len(shard.bounds))
        rows = np.searchsorted(text_starts, positions, "right") - 1
        return (
            np.repeat(np.arange(len(low)), high - low),
            rows,
            positions - text_starts[rows],
        )

    def items_by_text(
        self, ngram_indices: np.ndarray, rows: np.ndarray, n_texts: int
    ) -> list[list[str]]:
        """Return the IDs of the benchmark items whose n-grams occur in each text."""
        pairs = np.unique(rows << 32 | ngram_indices)
        starts = self.item_bounds[pairs & 0xFFFFFFFF]
        ends = self.item_bounds[(pairs & 0xFFFFFFFF) + 1]
        pairs = np.unique(
            np.repeat(pairs >> 32, ends - starts) << 32
            | self.items[arrays.concat_ranges(starts, ends)]
        )
        return arrays.to_list_array(
            self.item_ids.take(pairs & 0xFFFFFFFF),
            arrays.offsets_from_parent_indices(pairs >> 32, n_texts),
        ).to_pylist()


@dataclass
class BlockSearcher:
    """Searches shards for one broadcast block of the benchmark, merging its hits with those of earlier blocks."""

    block: Broadcast
    window: int

    @cached_property
    def phrases(self) -> BenchmarkNgrams:
        """The block's n-grams, built once per task."""
        return BenchmarkNgrams(self.block.value, self.window)

    def _search(
        self, shard: pa.RecordBatch
    ) -> tuple[TokenizedTexts, tuple[np.ndarray, ...], list[list[str]]]:
        words = _tokenize_words(shard["text"])
        ngram_indices, rows, starts = self.phrases.occurrences(words)
        new_spans = (
            rows,
            starts,
            starts
            + self.phrases.ends[ngram_indices]
            - self.phrases.starts[ngram_indices],
        )
        merged_spans = arrays.merge_ranges_by_group(
            *map(
                np.concatenate,
                zip(new_spans, arrays.flatten_spans(shard["word_spans"])),
            )
        )
        item_id_lists = zip(
            shard["item_ids"].to_pylist(),
            self.phrases.items_by_text(ngram_indices, rows, len(shard)),
        )
        return (
            words,
            merged_spans,
            [
                sorted({*prior_ids, *new_ids} - {None})
                for prior_ids, new_ids in item_id_lists
            ],
        )

    def hits(self, shard: pa.RecordBatch) -> tuple:
        """Search a shard and return the `HITS_SCHEMA` columns."""
        _, (rows, starts, ends), item_ids = self._search(shard)
        return (
            arrays.to_span_lists(
                starts, ends, arrays.offsets_from_parent_indices(rows, len(shard))
            ),
            item_ids,
        )

    def outcome(self, shard: pa.RecordBatch) -> tuple:
        """Search a shard, remove the matched spans and return the `RESULT_SCHEMA` columns."""
        words, merged_spans, item_ids = self._search(shard)
        rows, starts, ends = merged_spans
        n_hit = arrays.list_sums(
            ends - starts, arrays.offsets_from_parent_indices(rows, len(shard))
        )
        return (
            words.counts,
            n_hit,
            item_ids,
            words.character_spans(*merged_spans),
            words.without(*merged_spans),
        )


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> Iterator[DataFrame]:
    items = benchmark.select(
        col("item_id").cast("string"), col("text").cast("string")
    ).filter(length("text") > 0)
    n_blocks = compute_shard_count(
        items.select(concat_ws(" ", "item_id", "text").alias("text")), block_bytes
    )
    for block_index in range(n_blocks):
        yield items.filter(
            pmod(xxhash64("item_id", "text"), n_blocks) == block_index
        ).distinct()


def _find_prior_hits(
    df: DataFrame, blocks: Sequence[DataFrame], window: int, shard_bytes: int
) -> DataFrame:
    """Return the hits for `blocks` as a `_hits` struct (`HITS_SCHEMA`) per matching `_text_key`. No text is stored."""
    spark = df.sparkSession
    path = new_scratch_path(df.sparkSession, "benchmark-hits")
    texts = df.select(
        sha2("text", 256).alias("_text_key"), "text", "word_spans", "item_ids"
    )
    for block in blocks:
        searcher = BlockSearcher(spark.sparkContext.broadcast(block.toArrow()), window)
        hits = annotate(
            texts, searcher.hits, HITS_SCHEMA, drops=["text"], limit=shard_bytes
        )
        hits.filter(size("word_spans") > 0).distinct().write.parquet(
            path, mode="append"
        )
        searcher.block.unpersist()
    merged_columns = (
        flatten(collect_list(name)).alias(name) for name in ("word_spans", "item_ids")
    )
    return (
        spark.read.parquet(path)
        .groupBy("_text_key")
        .agg(struct(*merged_columns).alias("_hits"))
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    carry: Sequence[str] = (),
    shard_bytes: int = CHUNK_BYTES,
    block_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Remove from `documents` every n-gram of `window` words that occurs in a `benchmark` item (`item_id`, `text`).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. An item shorter than
    `window` counts as one n-gram. The result has one row per input row: `doc_id`, the `carry` columns, `n_words`,
    `n_hit` (words inside a match), the sorted `item_ids` that matched, the merged code point `spans` that were
    removed, and the remaining `text`.

    A benchmark larger than `block_bytes` is broadcast in blocks of about that size, with one pass per block. Only
    the hits are persisted between passes, and they are joined to the documents before the final pass.

    Null and empty texts have no words and are returned unchanged; long texts are indexed in full. Duplicate rows and
    null IDs get no special handling. An item without words matches nothing, items that share an ID count once, and
    matches for an item with a null ID are removed but not listed. There is no ranking, so no tie-breaking is needed.
    """
    spark_context = documents.sparkSession.sparkContext
    empty_hits = {
        "word_spans": array().cast(SPANS_TYPE),
        "item_ids": array().cast("array<string>"),
    }
    df = select_texts(documents, carry).withColumns(empty_hits)
    *prior_blocks, last_block = _split_benchmark(benchmark, block_bytes)
    if prior_blocks:
        hits = materialize_lookup(
            _find_prior_hits(df, prior_blocks, window, shard_bytes), "earlier-hits"
        )
        df = df.join(hits, sha2("text", 256) == col("_text_key"), "left")
        df = df.withColumns(
            {name: coalesce(f"_hits.{name}", name) for name in empty_hits}
        ).drop(*hits.columns)
    searcher = BlockSearcher(spark_context.broadcast(last_block.toArrow()), window)
    return annotate(
        df, searcher.outcome, RESULT_SCHEMA, drops=["word_spans"], limit=shard_bytes
    )
