"""Filters that restrict a job to a part list of any size."""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import islice
from operator import or_
from os.path import commonprefix
from typing import TypeVar

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    is_valid_utf8,
    octet_length,
    regexp_extract,
    substring,
    when,
)

from sparecast.operators.groups import GroupedRows
from sparecast.operators.joins import semi_join
from sparecast.session import materialize

PartList = DataFrame | Iterable[str]
Rows = TypeVar("Rows", DataFrame, GroupedRows)

# Number of parts fetched to the driver at a time for inlining into queries.
PARTS_PER_FETCH = 100_000

# Maximum list length and part ID size for an IN filter.
MAX_PARTS_IN_FILTER = 1000
MAX_PART_BYTES = 1024

# Longer lists are pushed down as at most this many prefixes. Every scanned row is compared with each prefix.
MAX_PREFIXES_IN_FILTER = 32
MAX_PREFIX_LENGTH = 16

# A prefix ends before invalid UTF-8 bytes and before any character that a database may treat as a wildcard.
_PREFIX = rf"^[^%_\[\\\uFFFD]{{0,{MAX_PREFIX_LENGTH}}}"


def to_part_table(spark: SparkSession, parts: PartList) -> DataFrame:
    """Convert a part list to a DataFrame with a `part_id` column. A DataFrame is returned unchanged."""
    if isinstance(parts, DataFrame):
        return parts
    if isinstance(parts, str):
        raise TypeError("give a single part as a list of one")
    return spark.createDataFrame([(part,) for part in parts], "part_id string")


def collect_parts_if_small(parts: DataFrame) -> list[str] | None:
    """Collect the sorted, distinct, non-null part IDs, or return None if they cannot be inlined in an IN filter."""
    inlinable_id = when(
        (octet_length("part_id") <= MAX_PART_BYTES) & is_valid_utf8("part_id"),
        col("part_id"),
    )
    limited = (
        parts.select("part_id")
        .dropna()
        .select(inlinable_id)
        .distinct()
        .limit(MAX_PARTS_IN_FILTER + 1)
    )
    part_ids = [part for [part] in limited.collect()]
    return (
        None
        if len(part_ids) > MAX_PARTS_IN_FILTER or None in part_ids
        else sorted(part_ids)
    )


def is_in_parts(parts: list[str]) -> Column:
    """Return an IN filter on `part_id` for a small list, which lets scans prune partitions, buckets and row groups."""
    # The first predicate is pushed down to databases, which may ignore case or spaces, so Spark also compares bytes.
    return col("part_id").isin(parts) & F.hex("part_id").isin(
        [part.encode().hex().upper() for part in parts]
    )


def find_covering_prefixes(parts: DataFrame) -> list[str]:
    """Return up to `MAX_PREFIXES_IN_FILTER` prefixes, as long as possible, that cover every non-empty part ID."""
    prefix = regexp_extract("part_id", _PREFIX, 0).alias("head")
    prefixes = parts.filter(col("part_id") != "").select(prefix).distinct()
    prefix_by_length = [
        substring("head", 1, length) for length in range(MAX_PREFIX_LENGTH + 1)
    ]
    distinct_counts = prefixes.agg(*map(count_distinct, prefix_by_length[1:])).first()
    longest_prefix = prefix_by_length[
        sum(count <= MAX_PREFIXES_IN_FILTER for count in distinct_counts)
    ]
    groups = (
        prefixes.groupBy(longest_prefix).agg(F.min("head"), F.max("head")).collect()
    )
    return sorted(commonprefix(bounds) for _, *bounds in groups)


def _matches_part_prefix(parts: DataFrame) -> Column:
    part_id = col("part_id")
    return reduce(
        or_, map(part_id.startswith, find_covering_prefixes(parts)), part_id == ""
    )


def build_pushdown_filter(parts: DataFrame) -> Column:
    """Build a pushdown filter for a join with `parts`. It is exact for small lists and keeps a superset otherwise."""
    part_ids = collect_parts_if_small(parts)
    return _matches_part_prefix(parts) if part_ids is None else is_in_parts(part_ids)


def build_part_filter(
    spark: SparkSession, parts: PartList | None
) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that keeps the rows of the given parts, or all rows if `parts` is None.

    A small list becomes a pushed-down IN filter. A larger one becomes a semi join, with the prefixes from
    `find_covering_prefixes` pushed down to enable data skipping in files sorted by part. Null IDs never match.
    """
    if parts is None:
        return lambda df: df
    parts_df = to_part_table(spark, parts)
    if (part_ids := collect_parts_if_small(parts_df)) is not None:
        return lambda df: df.filter(is_in_parts(part_ids))
    parts_df = materialize(parts_df.select("part_id").distinct(), "listed-parts")
    matches_prefix = _matches_part_prefix(parts_df)
    return lambda df: semi_join(df.filter(matches_prefix), parts_df, ["part_id"])


def filter_by_parts(rows: Rows, parts: PartList | None) -> Rows:
    """Apply the filter from `build_part_filter` to a DataFrame or to `GroupedRows` keyed by part."""
    df = rows.ordinary if isinstance(rows, GroupedRows) else rows
    return rows.transform(build_part_filter(df.sparkSession, parts))


def iter_part_batches(
    parts: DataFrame, batch_size: int, batches_per_chunk: int
) -> Iterator[dict[int, list[Row]]]:
    """Split `parts`, sorted by `part_id`, into batches numbered from 1 and yield `batches_per_chunk` at a time."""
    parts = materialize(parts, "part-list")
    n_partitions = max(1, math.ceil(parts.count() / PARTS_PER_FETCH))
    rows = (
        parts.repartitionByRange(n_partitions, "part_id")
        .sortWithinPartitions("part_id")
        .toLocalIterator()
    )
    batches = enumerate(iter(lambda: list(islice(rows, batch_size)), []), 1)
    while chunk := dict(islice(batches, batches_per_chunk)):
        yield chunk
