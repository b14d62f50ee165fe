"""Find CSV record boundaries in parallel, even when quoted fields span multiple lines.

Whether a line break ends a record depends on the preceding quotes. An even-length run of quotes leaves the quote state
unchanged. An odd-length run after a comma or line break toggles it. Any other odd-length run, such as a closing quote
or the one in `5" bolt`, resets the state to unquoted.

Each split is read once and parsed speculatively for both initial states: outside and inside quotes. A prefix scan over
a file's splits then resolves each split's actual initial state and the number of preceding records. Only record
fragments need to be shuffled for reassembly.

In both UTF-8 and GB18030, the bytes for quotes, commas and line breaks never occur inside another character.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    contains,
    count_if,
    explode,
    flatten,
    lag,
    length,
    lit,
    max_by,
    regexp_count,
    regexp_replace,
    replace,
    sort_array,
    startswith,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from sparecast.operators.joins import materialize_lookup
from sparecast.session import materialize, option_set

QUOTE, COMMA, LINE_FEED, RETURN = b'",\n\r'
_NON_WHITESPACE_MASK = np.array([not bytes([code]).isspace() for code in range(256)])

# Kinds of segment within a split: a complete record, a record fragment, or a blank line between records.
WHOLE, FRAGMENT, BLANK = range(3)

# Approximate size of a bundle: adjacent segments stored together because they are handled alike in each initial state.
BUNDLE_BYTES = 4096

# Parse state at a bundle's last segment, for one initial state. `number` counts records started so far in the split.
_PARSE_STATE_SCHEMA = "struct<kind: byte, number: long, ends_quoted: boolean>"
_BUNDLE_SCHEMA = f"file long, start long, place long, pieces array<binary>, if_outside {_PARSE_STATE_SCHEMA}, if_inside {_PARSE_STATE_SCHEMA}"


def _get_conf_bytes(spark: SparkSession, option: str) -> int:
    size, unit = re.fullmatch(
        r"(\d+)([kmgtp]?)b?", spark.conf.get(option).strip().lower()
    ).groups()
    return int(size) * 1024 ** " kmgtp".index(unit or " ")


def has_large_file(spark: SparkSession, path: str) -> bool:
    """Return whether any file exceeds the maximum split size. Only the file listing is read."""
    files = spark.read.format("binaryFile").load(path)
    max_bytes, total_bytes = (
        files.agg(F.max("length"), F.sum("length")).fillna(0).first()
    )
    split_bytes = max(
        total_bytes / spark.sparkContext.defaultParallelism,
        _get_conf_bytes(spark, "spark.sql.files.openCostInBytes"),
    )
    return max_bytes > min(
        split_bytes, _get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes")
    )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, lineSep="\n").select(
        xxhash64("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("start"),
        col("value").alias("line"),
    )


def is_line_splittable(spark: SparkSession, path: str, bom: bytes) -> bool:
    """Return whether Spark's line-based reader would find the correct records, stopping at the first unsafe line.

    Besides breaking multiline records, that reader ends a record at a quoted carriage return and strips a byte-order
    mark (`bom`) from the start of a line.
    """
    line = col("line")
    data = col("line").cast("binary")
    quote = lit('"')
    after_last_reset = regexp_replace(replace(line, lit('""')), '(?s)^.*[^,]"', "")
    ends_quoted = contains(line, quote) & (
        regexp_count(after_last_reset, quote) % 2 == 1
    )
    has_embedded_cr = contains(substring(data, 1, length(data) - 1), lit(b"\r"))
    unsafe_lines = _read_lines(spark, path).filter(
        ends_quoted | has_embedded_cr | startswith(data, lit(bom))
    )
    with option_set(
        spark,
        "spark.sql.limit.initialNumPartitions",
        str(spark.sparkContext.defaultParallelism),
    ):
        return unsafe_lines.isEmpty()


def _iter_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], bytes]]:
    """Yield blocks of consecutive whole lines as raw bytes, keyed by file and split start offset."""
    for batch in batches:
        files = batch["file"].to_numpy()
        starts = batch["start"].to_numpy()
        boundaries = (
            np.flatnonzero((files[1:] != files[:-1]) | (starts[1:] != starts[:-1])) + 1
        )
        for first, end in pairwise([0, *boundaries, len(batch)]):
            lines = pa.ListArray.from_arrays([0, end - first], batch["line"][first:end])
            yield (files[first], starts[first]), pc.binary_join(lines, b"\n")[
                0
            ].as_py() + b"\n"


def _is_quoted(
    data: np.ndarray, offsets: np.ndarray, begins_quoted: np.ndarray
) -> np.ndarray:
    """Return a mask of which `offsets` in a block are inside quotes, with one row per initial state."""
    quotes = np.flatnonzero(data == QUOTE)
    run_starts = np.flatnonzero(np.diff(quotes, prepend=-2) > 1)
    odd_runs = quotes[run_starts[np.diff(run_starts, append=len(quotes)) % 2 == 1]]
    # For a run at offset 0, index -1 wraps to the block's trailing line feed, correctly treating it as a line start.
    toggles = np.isin(data[odd_runs - 1], [COMMA, LINE_FEED, RETURN])
    last_reset = np.maximum.accumulate(
        np.r_[0, np.where(toggles, 0, np.arange(1, len(toggles) + 1))]
    )
    n_runs = np.searchsorted(odd_runs, offsets)
    return ((n_runs - last_reset[n_runs]) % 2 == 1) ^ (
        begins_quoted & (last_reset[n_runs] == 0)
    )


def _bundle_fragments(
    block: bytes, bounds: np.ndarray, **state_fields: np.ndarray
) -> list[pa.Array]:
    """Bundle the segments of `block` delimited by `bounds`.

    Returns the bundles, followed by their parse states (`_PARSE_STATE_SCHEMA`) for both initial states.
    """
    kinds = state_fields["kind"]
    numbers = state_fields["number"]
    # Group fragments by record, and keep the first record of a split separate because it may be a header.
    group_keys = np.vstack(
        [
            kinds,
            np.where(kinds == FRAGMENT, numbers, numbers > 1),
            bounds[:-1] // BUNDLE_BYTES,
        ]
    )
    last_indices = np.flatnonzero(np.diff(group_keys, append=-1).any(axis=0))
    segments = pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(block)]
    )
    parse_states = zip(*(values[:, last_indices] for values in state_fields.values()))
    bundles = pa.ListArray.from_arrays(np.r_[0, last_indices + 1], segments)
    return [
        bundles,
        *(
            pa.StructArray.from_arrays(state, list(state_fields))
            for state in parse_states
        ),
    ]


def _split_blocks(blocks: Iterable[bytes]) -> Iterator[list[pa.Array]]:
    """Segment one split's blocks wherever a record ends in either initial state, and bundle the segments."""
    quoted, n_records = np.array([[False], [True]]), 0
    for block in blocks:
        data = np.frombuffer(block, np.uint8)
        is_line_feed = data == LINE_FEED
        line_breaks = np.flatnonzero(
            is_line_feed | (data == RETURN) & ~np.roll(is_line_feed, -1)
        )
        ends_quoted = _is_quoted(data, line_breaks, quoted)
        is_boundary = ~ends_quoted.all(axis=0) | (line_breaks == line_breaks[-1])
        bounds = np.r_[0, line_breaks[is_boundary] + 1].astype(np.int32)
        ends_quoted = ends_quoted[:, is_boundary]
        begins_quoted = np.c_[quoted, ends_quoted[:, :-1]]
        has_text = np.logical_or.reduceat(_NON_WHITESPACE_MASK[data], bounds[:-1])
        kinds = np.select(
            [begins_quoted | ends_quoted, has_text], [FRAGMENT, WHOLE], BLANK
        ).astype(np.int8)
        record_numbers = n_records + np.cumsum(has_text & ~begins_quoted, axis=1)
        yield _bundle_fragments(
            block, bounds, kind=kinds, number=record_numbers, ends_quoted=ends_quoted
        )
        quoted = ends_quoted[:, -1:]
        n_records = record_numbers[:, -1:]


def _build_bundles(lines: DataFrame, bom: bytes) -> DataFrame:
    column_names = StructType.fromDDL(_BUNDLE_SCHEMA).names

    def parse_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_emitted = 0
        for (file, start), group in groupby(
            _iter_blocks(batches), lambda keyed_block: keyed_block[0]
        ):
            blocks = (
                block if start or index else block.removeprefix(bom)
                for index, (_, block) in enumerate(group)
            )
            for bundles, *parse_states in _split_blocks(blocks):
                keys = (
                    np.full(len(bundles), file),
                    np.full(len(bundles), start),
                    n_emitted + np.arange(len(bundles)),
                )
                yield pa.record_batch([*keys, bundles, *parse_states], column_names)
                n_emitted += len(bundles)

    bundles_df = lines.withColumn("line", col("line").cast("binary")).mapInArrow(
        parse_splits, _BUNDLE_SCHEMA
    )
    return materialize(bundles_df, "csv-bundles")


def _resolve_parse_state(field: str) -> Column:
    return when(col("begins_quoted"), col(f"if_inside.{field}")).otherwise(
        col(f"if_outside.{field}")
    )


def _compute_split_states(bundles: DataFrame) -> DataFrame:
    """Compute each split's `begins_quoted` flag and `n_before`, the number of records starting earlier in its file."""
    final_states = (
        max_by(state_col, "place").alias(state_col)
        for state_col in ("if_outside", "if_inside")
    )
    splits = bundles.groupBy("file", "start").agg(*final_states)
    file_window = Window.partitionBy("file").orderBy("start")
    end_if_outside = col("if_outside.ends_quoted")
    # If both initial states lead to the same end state, earlier splits are irrelevant. Other splits keep or toggle it.
    splits = splits.withColumn(
        "stretch",
        count_if(end_if_outside == col("if_inside.ends_quoted")).over(file_window),
    )
    n_toggles = count_if(end_if_outside).over(
        Window.partitionBy("file", "stretch").orderBy("start")
    )
    splits = splits.withColumn("ends_quoted", n_toggles % 2 == 1)
    splits = splits.withColumn(
        "begins_quoted", lag("ends_quoted", default=False).over(file_window)
    )
    n_before = F.sum(_resolve_parse_state("number")).over(
        file_window
    ) - _resolve_parse_state("number")
    return splits.select("file", "start", "begins_quoted", n_before.alias("n_before"))


def find_records(spark: SparkSession, path: str, bom: bytes) -> DataFrame:
    """Return each non-header `record` in the files at `path` as bytes, including its line ending.

    `bom` is the byte-order mark in the files' encoding. Blank lines between records are skipped. The files are read
    once and materialized in the shared directory.
    """
    bundles = _build_bundles(_read_lines(spark, path), bom)
    bundles = bundles.join(
        materialize_lookup(_compute_split_states(bundles), "csv-splits"),
        ["file", "start"],
    )
    body = bundles.withColumn(
        "number", col("n_before") + _resolve_parse_state("number")
    ).filter("number > 1")
    complete_records = body.filter(_resolve_parse_state("kind") == WHOLE).select(
        explode("pieces").alias("record")
    )
    sorted_fragments = flatten(
        sort_array(collect_list(struct("start", "place", "pieces")))["pieces"]
    )
    # Casting between binary and string is lossless, and strings can be concatenated in linear time.
    reassembled_record = (
        array_join(sorted_fragments.cast("array<string>"), "")
        .cast("binary")
        .alias("record")
    )
    fragments_by_record = body.filter(_resolve_parse_state("kind") == FRAGMENT).groupBy(
        "file", "number"
    )
    return complete_records.union(
        fragments_by_record.agg(reassembled_record).select("record")
    )
