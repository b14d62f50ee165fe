"""Spelling variant grouping: map each rare spelling to a much more frequent word at edit distance 1.

Words of each length are indexed by a k-d tree over their letter counts. The upper levels partition the words into
cells, and each cell's task builds the lower levels. A word is routed to the cells, for its own length and the next
shorter one, whose bounding boxes are within one edit. This distributes each length across tasks without missing a match.
"""

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    struct,
    translate,
    when,
    xxhash64,
)

from sparecast.llm.corpus import annotate, make_batch_builder, select_texts
from sparecast.llm.kd_tree import KdTree, SearchRadius
from sparecast.llm.word_index import (
    N_DIMENSIONS,
    SEARCH_RADIUS_BY_LENGTH_DIFF,
    WordIndex,
    group_by_length,
    count_letters,
)
from sparecast.operators.joins import broadcast_if_small, materialize_lookup
from sparecast.session import materialize, get_task_count

LATIN_LETTER = r"[A-Za-zÀ-ÿ]"

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_TO_UPPER = str.maketrans(string.ascii_lowercase, string.ascii_uppercase)

# Maximum number of query words per task, as a multiple of the number of words it may index.
QUERIES_PER_WORD = 8

CELL_QUERIES_SCHEMA = "word string, n long, length int, cell int, at_home boolean"
PAIRS_SCHEMA = "word string, n long, near string, near_n long"


@dataclass(frozen=True)
class CellSettings:
    """Settings for partitioning words across tasks. They never affect the result.

    Each task indexes up to about `max_letters` letters. The upper tree levels are built from the letter counts of at
    most `max_sample` words. Oversized cells, such as those containing many anagrams, are split by hash.
    """

    max_letters: int = 400_000
    max_sample: int = 100_000


def extract_words(
    documents: DataFrame, min_length: int = 1, letter: str = LATIN_LETTER
) -> DataFrame:
    """Return `doc_id` and `word` for each maximal sequence of at least `min_length` letters, with A-Z lowercased.

    Null and empty texts produce no rows, long texts are not truncated, and duplicate rows produce duplicate words.
    """
    tokens = regexp_extract_all("text", lit(f"{letter}{{{min_length},}}+"), 0)
    token = col("run")
    # Only A-Z may be lowercased. For ASCII-only tokens, `lower` is equivalent to `translate` and much faster.
    ascii_lowered = translate(token, string.ascii_uppercase, string.ascii_lowercase)
    word = when(octet_length(token) == F.length(token), lower(token)).otherwise(
        ascii_lowered
    )
    return (
        select_texts(documents)
        .select("doc_id", explode(tokens).alias("run"))
        .select("doc_id", word.alias("word"))
    )


def count_words(
    occurrences: DataFrame, min_length: int = 6, min_count: int = 5
) -> DataFrame:
    """Return each `word` with at least `min_length` code points and `min_count` occurrences, and its count `n`."""
    words = occurrences.select("word").filter(F.length("word") >= max(min_length, 1))
    return (
        words.groupBy("word").agg(count("*").alias("n")).filter(col("n") >= min_count)
    )


def _build_partition_trees(
    vocabulary: DataFrame, cells: CellSettings
) -> dict[int, KdTree]:
    """Build a k-d tree for each word length in a vocabulary sample. Its leaves define the cells."""
    sample_fraction = min(1.0, cells.max_sample / max(vocabulary.count(), 1))
    schema = "length int, counts binary"
    build_batch = make_batch_builder(schema)

    def compute_letter_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words in group_by_length(batch["word"].to_pylist()):
                yield build_batch(
                    np.full(len(words), words.shape[1]),
                    list(map(bytes, count_letters(words))),
                )

    sampled_words = vocabulary.select("word").filter(
        pmod(xxhash64("word"), 2**40) < sample_fraction * 2**40
    )
    sample = (
        sampled_words.mapInArrow(compute_letter_counts, schema)
        .limit(cells.max_sample)
        .toArrow()
    )
    lengths = sample["length"].to_numpy()
    sampled_letters = sample_fraction * cells.max_letters
    vectors = np.frombuffer(b"".join(sample["counts"].to_pylist()), np.int8).reshape(
        -1, N_DIMENSIONS
    )
    return {
        length: KdTree.build(
            vectors[lengths == length],
            math.ceil(sampled_letters / length),
            cover_space=True,
        )
        for length in np.unique(lengths).tolist()
    }


def _build_cell_queries(vocabulary: DataFrame, cells: CellSettings) -> DataFrame:
    """Return each word with the `length` and `cell` of every cell it queries; `at_home` marks the word's own cell.

    For two neighbouring words of equal length, only the one in the lower-numbered cell queries for the other.
    """
    trees = _build_partition_trees(vocabulary, cells)
    build_batch = make_batch_builder(CELL_QUERIES_SCHEMA)
    fallback_tree = KdTree.build(
        np.empty((0, N_DIMENSIONS), np.int8), 1, cover_space=True
    )

    def route_to_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_indices, words in group_by_length(batch["word"].to_pylist()):
                counts = count_letters(words)
                length = words.shape[1]
                query_indices, leaves = trees.get(length, fallback_tree).leaves_within(
                    counts, SearchRadius(lost=0, gained=0)
                )
                home_cells = leaves[np.argsort(query_indices)]
                for length_diff, radius in SEARCH_RADIUS_BY_LENGTH_DIFF.items():
                    query_indices, leaves = trees.get(
                        length - length_diff, fallback_tree
                    ).leaves_within(counts, radius)
                    should_search = (length_diff > 0) | (
                        leaves >= home_cells[query_indices]
                    )
                    query_indices = query_indices[should_search]
                    leaves = leaves[should_search]
                    rows = batch.take(row_indices[query_indices])
                    is_home_cell = (length_diff == 0) & (
                        leaves == home_cells[query_indices]
                    )
                    yield build_batch(
                        rows["word"],
                        rows["n"],
                        np.full(len(rows), length - length_diff),
                        leaves,
                        is_home_cell,
                    )

    return materialize(
        vocabulary.select("word", "n").mapInArrow(route_to_cells, CELL_QUERIES_SCHEMA),
        "cell-visits",
    )


def _search_tile(rows: pa.Table) -> pa.Table:
    """Return `PAIRS_SCHEMA` rows for a tile's query words and `indexed` words that are one edit apart."""
    index_rows = rows.filter(rows["indexed"])
    query_rows = rows.filter(pc.invert(rows["indexed"]))
    matches = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for _, words in group_by_length(index_rows["word"].to_pylist()):
        index = WordIndex(words)
        for row_indices, queries in group_by_length(query_rows["word"].to_pylist()):
            matches += [
                (row_indices[left], right)
                for left, right in index.one_edit_from(queries)
            ]
    left, right = (
        side.take(np.concatenate(row_indices))
        for side, row_indices in zip((query_rows, index_rows), zip(*matches))
    )
    pairs = pa.table(
        {
            "word": left["word"],
            "n": left["n"],
            "near": right["word"],
            "near_n": right["n"],
        }
    )
    # Words in the same cell match in both directions, so keep only one of the two pairs.
    return pairs.filter(
        pc.or_(pc.invert(left["at_home"]), pc.less(left["word"], right["word"]))
    )


def _group_into_tiles(cell_queries: DataFrame, cells: CellSettings) -> GroupedData:
    """Split each cell into size-bounded index buckets (`part`) and query buckets (`party`), with a tile per combination."""

    def count_buckets(is_member: Column, max_letters: int) -> Column:
        return least(
            count_if(is_member), ceil(count_if(is_member) * col("length") / max_letters)
        )

    def bucket_and_replicate(
        rows: DataFrame, bucket_col: str, replica_col: str
    ) -> DataFrame:
        rows = rows.withColumns(
            {
                bucket_col: pmod(xxhash64("word"), f"n_{bucket_col}"),
                "indexed": lit(bucket_col == "part"),
            }
        )
        return rows.withColumn(
            replica_col, explode(sequence(lit(0), col(f"n_{replica_col}") - 1))
        )

    cell_keys = ["length", "cell"]
    tile_keys = ["length", "cell", "part", "party"]
    bucket_counts = cell_queries.groupBy(cell_keys).agg(
        count_buckets(col("at_home"), cells.max_letters).alias("n_part"),
        count_buckets(lit(True), QUERIES_PER_WORD * cells.max_letters).alias("n_party"),
    )
    cell_queries = cell_queries.join(
        materialize_lookup(bucket_counts.filter("n_part > 0"), "cell-sizes"), cell_keys
    )
    rows = bucket_and_replicate(
        cell_queries.filter("at_home"), "part", "party"
    ).unionByName(bucket_and_replicate(cell_queries, "party", "part"))
    return (
        rows.drop("n_part", "n_party")
        .repartition(get_task_count(cell_queries.sparkSession), *tile_keys)
        .groupBy(tile_keys)
    )


def find_near_pairs(
    vocabulary: DataFrame, cells: CellSettings = CellSettings()
) -> DataFrame:
    """Return `word`, `n`, `near` and `near_n` once for each word pair at Levenshtein distance 1, measured in code points.

    `vocabulary` is the output of `count_words` and is scanned three times.
    """
    return _group_into_tiles(
        _build_cell_queries(vocabulary, cells), cells
    ).applyInArrow(_search_tile, PAIRS_SCHEMA)


def _add_roots(words: DataFrame) -> DataFrame:
    """Add the `root` at the end of each word's `form` chain, using pointer jumping."""
    words = words.withColumn("root", coalesce("form", "word"))
    while True:
        pointers = words.filter(col("form").isNotNull()).select(
            col("word").alias("root"), col("root").alias("next")
        )
        joined = words.join(broadcast_if_small(pointers), "root", "left")
        if joined.filter(col("next").isNotNull()).isEmpty():
            return words
        words = materialize(
            joined.withColumn("root", coalesce("next", "root")).drop("next"),
            "word-roots",
        )


def group_variants(
    occurrences: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    dominance: float = 5,
    cells: CellSettings = CellSettings(),
) -> DataFrame:
    """Group the spelling variants in `occurrences`, which has one row per `word` occurrence, as from `extract_words`.

    Returns one row per word from `count_words`: `word`, `form`, `root`, `n`, `n_near` and `form_n`. `n_near` counts the
    neighbours at edit distance 1. The most frequent neighbour, with ties broken by code point order, is the `form` if
    it is at least `dominance` times as frequent; otherwise `form` and `form_n` are null. `root` is the end of the
    `form` chain, or the word itself if it has no form. Null and empty words are ignored, words are never truncated,
    and duplicate rows count as additional occurrences.
    """
    if dominance <= 1:
        raise ValueError(
            "dominance must be above 1, or two words could be each other's form"
        )
    vocabulary = materialize(
        count_words(occurrences, min_length, min_count), "vocabulary"
    )
    column_orders = (("word", "n", "near", "near_n"), ("near", "near_n", "word", "n"))
    symmetric_pairs = array(
        *(struct(*cols).cast(f"struct<{PAIRS_SCHEMA}>") for cols in column_orders)
    )
    neighbours = find_near_pairs(vocabulary, cells).select(inline(symmetric_pairs))
    top_neighbour = F.min(
        when(col("near").isNotNull(), struct(-col("near_n"), "near", "near_n"))
    )
    words = neighbours.unionByName(vocabulary, allowMissingColumns=True).groupBy(
        "word", "n"
    )
    words = words.agg(count("near").alias("n_near"), top_neighbour.alias("best"))
    form = when(col("best.near_n") >= dominance * col("n"), col("best"))
    words = words.select(
        "word",
        "n",
        "n_near",
        form["near"].alias("form"),
        form["near_n"].alias("form_n"),
    )
    return _add_roots(materialize(words, "word-forms")).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def _match_case(token: str, root: str) -> str:
    """Apply the casing of `token` (uppercase, capitalised or lowercase) to the ASCII letters of its replacement `root`."""
    if token == token.translate(_TO_UPPER) != token.translate(_TO_LOWER):
        return root.translate(_TO_UPPER)
    return root[:1].translate(_TO_UPPER) + root[1:] if token[0].isupper() else root


def normalise_spelling(
    documents: DataFrame,
    variants: DataFrame,
    letter: str = LATIN_LETTER,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Replace each word in `documents` with its root from `variants`, the full or filtered output of `group_variants`.

    Returns `doc_id`, the passthrough columns in `carry`, the new `text` and the replacement count `n_respelled` per row.
    Capitalisation and all other text are preserved. Null texts stay null, long texts are not truncated, and duplicate
    rows and null IDs are treated like any other row. If a word has several roots other than itself, the first in code
    point order is used. `variants` can be any size, since each row is joined only with the variants in its own text.
    """
    roots = (
        variants.filter(col("word") != col("root"))
        .groupBy("word")
        .agg(F.min("root").alias("root"))
    )
    rows = materialize(
        select_texts(documents, carry).withColumn(
            "_row", monotonically_increasing_id()
        ),
        "numbered-texts",
    )
    occurrences = extract_words(
        rows.select(col("_row").alias("doc_id"), "text"), letter=letter
    )
    occurrences = occurrences.join(
        materialize_lookup(roots, "variant-roots"), "word"
    ).groupBy(col("doc_id").alias("_row"))
    replacements = materialize_lookup(
        occurrences.agg(collect_set(array("word", "root")).alias("_roots")),
        "respellings",
    )
    word_pattern = regex.compile(f"({letter}+)")

    def normalise_text(
        text: str | None, word_root_pairs: list[list[str]] | None
    ) -> tuple[str | None, int]:
        if not word_root_pairs:
            return text, 0
        root_by_word = dict(word_root_pairs)
        segments = word_pattern.split(text)
        n_respelled = 0
        for i in range(1, len(segments), 2):
            if (word := segments[i].translate(_TO_LOWER)) in root_by_word:
                segments[i], n_respelled = (
                    _match_case(segments[i], root_by_word[word]),
                    n_respelled + 1,
                )
        return "".join(segments), n_respelled

    def normalise_chunk(chunk: pa.RecordBatch) -> list[tuple]:
        return list(
            zip(
                *map(
                    normalise_text,
                    chunk["text"].to_pylist(),
                    chunk["_roots"].to_pylist(),
                )
            )
        )

    return annotate(
        rows.join(replacements, "_row", "left"),
        normalise_chunk,
        "text string, n_respelled long",
        ["_row", "_roots"],
    )
