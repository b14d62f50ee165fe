"""Skew-resistant window computations that stay parallel when one key holds a large share of the rows.

A window partitioned by key sends all rows of a key to one task. `GroupedRows` first counts the rows per key.
Ordinary groups then use plain windows, which share a single shuffle whose partition count scales with the
row count. Oversized groups produce the same results with different strategies:

* Totals are aggregated and joined back.
* Running aggregates are computed per range partition (slice) and combined with the aggregate of preceding slices.
* Lags are computed in blocks of numbered rows, each of which overlaps the preceding rows by the lookback.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from sparecast.operators.joins import materialize_lookup_if_nonempty, materialize_lookup
from sparecast.session import materialize, get_task_count

MAX_GROUP_ROWS_KEY = "spark.sparecast.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 50_000

ROWS_PER_TASK_KEY = "spark.sparecast.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000

Transform = Callable[[DataFrame], DataFrame]
SortOrder = Sequence[Column | str]
WindowColumns = Callable[[WindowSpec], dict[str, Column]]


class _RunningAggregate(NamedTuple):
    """An aggregate function and a function that merges two partial results, either of which may be null."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


_SUM = _RunningAggregate(F.sum, lambda left, right: coalesce(left + right, left, right))
_MAX = _RunningAggregate(F.max, greatest)


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows of one key that a single task may process."""
    return int(spark.conf.get(MAX_GROUP_ROWS_KEY, str(DEFAULT_MAX_GROUP_ROWS)))


def estimate_sort_tasks(spark: SparkSession, n_rows: int) -> int:
    """Estimate the number of tasks needed to sort `n_rows` rows in bounded memory."""
    return math.ceil(
        n_rows / int(spark.conf.get(ROWS_PER_TASK_KEY, str(DEFAULT_ROWS_PER_TASK)))
    )


def repartition_if_large(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition `df` by `keys` into `estimate_sort_tasks` partitions if that exceeds the default parallelism.

    Spark sizes tasks by compressed bytes and never exceeds its configured partition count, whereas a window sort
    holds all of a task's rows uncompressed. Downstream windows and aggregations by `keys` reuse the partitioning.
    """
    n_tasks = estimate_sort_tasks(df.sparkSession, n_rows)
    return (
        df.repartition(n_tasks, *keys)
        if n_tasks > df.sparkSession.sparkContext.defaultParallelism
        else df
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, n: int = 1
) -> DataFrame:
    """Return the first `n` rows per key, with their 1-based row number in `place`.

    Spark also applies the limit before the shuffle, so each task emits at most `n` rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


@dataclass(frozen=True)
class GroupedRows:
    """Rows grouped by non-null keys, with any oversized groups held in a separate DataFrame."""

    keys: tuple[str, ...]
    ordinary: DataFrame
    oversized: DataFrame | None = None

    @classmethod
    def of(cls, df: DataFrame, *keys: str) -> Self:
        """Group `df` by `keys`. This eagerly runs an aggregation over the key columns."""
        is_oversized = col("_size") > get_max_group_rows(df.sparkSession)
        observation = Observation()
        sizes = df.groupBy(*keys).agg(count("*").alias("_size"))
        sizes = sizes.observe(
            observation, F.sum(when(~is_oversized, col("_size"))).alias("n_ordinary")
        )
        skewed_keys = materialize_lookup_if_nonempty(
            sizes.filter(is_oversized).drop("_size"), "oversized-keys"
        )
        ordinary, oversized = df, None
        if skewed_keys is not None:
            ordinary = df.join(skewed_keys, [*keys], "anti")
            oversized = df.join(skewed_keys, [*keys], "semi")
        return cls(
            keys,
            repartition_if_large(ordinary, observation.get["n_ordinary"] or 0, *keys),
            oversized,
        )

    def rows(self) -> DataFrame:
        """Return all rows as one DataFrame, including the columns added so far."""
        return (
            self.ordinary
            if self.oversized is None
            else self.ordinary.unionByName(self.oversized)
        )

    def transform(self, func: Transform) -> Self:
        """Apply a projection or filter that preserves the key columns."""
        return self._apply(func, func)

    def with_totals(self, **aggregates: Column) -> Self:
        """Add group-level aggregates to every row."""

        def add_via_window(df: DataFrame) -> DataFrame:
            window = Window.partitionBy(*self.keys)
            return df.withColumns(
                {name: expr.over(window) for name, expr in aggregates.items()}
            )

        def add_via_join(df: DataFrame) -> DataFrame:
            totals = df.groupBy(*self.keys).agg(
                *(expr.alias(name) for name, expr in aggregates.items())
            )
            return df.join(materialize_lookup(totals, "group-totals"), [*self.keys])

        return self._apply(add_via_window, add_via_join)

    def with_running_sums(self, order_by: SortOrder, **values: Column) -> Self:
        """Add running sums that include the current row. `order_by` must not have ties within a group."""
        return self._with_running(_SUM, order_by, values)

    def with_running_maxima(self, order_by: SortOrder, **values: Column) -> Self:
        """Add running maxima that include the current row. `order_by` must not have ties within a group."""
        return self._with_running(_MAX, order_by, values)

    def numbered(
        self,
        order_by: SortOrder,
        columns: WindowColumns = lambda window: {},
        lookback: int = 0,
    ) -> Self:
        """Add a 1-based `position` and window `columns` that read at most `lookback` preceding rows.

        Only exact duplicates may tie in `order_by`.
        """

        def add_via_window(df: DataFrame) -> DataFrame:
            window = Window.partitionBy(*self.keys).orderBy(*order_by)
            return df.withColumns(
                {
                    "position": F.row_number().over(window).cast("long"),
                    **columns(window),
                }
            )

        def add_via_blocks(df: DataFrame) -> DataFrame:
            # Range partitioning cannot split duplicates, so collapse them into one row with a count.
            row_counts = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
            runs = _compute_running_by_slice(
                row_counts, self.keys, _SUM, order_by, {"_last": col("_copies")}
            )
            window = Window.partitionBy(*self.keys, "_block").orderBy("position")
            blocks = _expand_into_blocks(runs, self.keys, lookback).withColumns(
                columns(window)
            )
            return blocks.filter(~col("_borrowed")).drop("_block", "_borrowed")

        return self._apply(add_via_window, add_via_blocks)

    def _apply(self, ordinary_func: Transform, oversized_func: Transform) -> Self:
        oversized = None if self.oversized is None else oversized_func(self.oversized)
        return replace(self, ordinary=ordinary_func(self.ordinary), oversized=oversized)

    def _with_running(
        self,
        running_agg: _RunningAggregate,
        order_by: SortOrder,
        values: Mapping[str, Column],
    ) -> Self:
        window = _cumulative_window(self.keys, order_by)
        window_columns = {
            name: running_agg.aggregate(value).over(window)
            for name, value in values.items()
        }
        return self._apply(
            lambda df: df.withColumns(window_columns),
            lambda df: _compute_running_by_slice(
                df, self.keys, running_agg, order_by, values
            ),
        )


def _cumulative_window(
    keys: Sequence[str], order_by: SortOrder, last: int = Window.currentRow
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, last)
    )


def _compute_running_by_slice(
    df: DataFrame,
    keys: Sequence[str],
    running_agg: _RunningAggregate,
    order_by: SortOrder,
    values: Mapping[str, Column],
) -> DataFrame:
    """Compute running aggregates within each slice and combine them with the aggregate of all preceding slices."""
    n_tasks = get_task_count(df.sparkSession)
    slice_keys = [*keys, "_slice"]
    range_partitioned = df.repartitionByRange(n_tasks, *keys, *order_by)
    # Range bounds are sampled, so materialize the slices to keep them consistent across both reads.
    sliced = materialize(
        range_partitioned.withColumn("_slice", spark_partition_id()), "slices"
    )

    preceding_window = _cumulative_window(keys, ["_slice"], last=-1)
    carry = struct(
        *(
            running_agg.aggregate(col(name)).over(preceding_window).alias(name)
            for name in values
        )
    )
    slice_totals = sliced.groupBy(slice_keys).agg(
        *(running_agg.aggregate(value).alias(name) for name, value in values.items())
    )
    carry_lookup = materialize_lookup(
        slice_totals.select(*slice_keys, carry.alias("_carry")), "slice-totals"
    )

    slice_window = _cumulative_window(slice_keys, order_by)
    running_columns = {
        name: running_agg.combine(
            col("_carry")[name], running_agg.aggregate(value).over(slice_window)
        )
        for name, value in values.items()
    }
    # Repartition explicitly: rows of one key compress so well that Spark would coalesce their slices into one task.
    repartitioned = sliced.join(carry_lookup, slice_keys).repartitionById(
        n_tasks, "_slice"
    )
    return repartitioned.withColumns(running_columns).drop("_slice", "_carry")


def _expand_into_blocks(
    runs: DataFrame, keys: Sequence[str], lookback: int
) -> DataFrame:
    """Expand runs of `_copies` duplicates ending at position `_last` into numbered rows in fixed-size blocks.

    Each block also includes the preceding `lookback` rows, flagged as `_borrowed`, so its windows need no other block.
    """
    block_size = get_max_group_rows(runs.sparkSession)
    run_end = col("_last")
    run_start = run_end - col("_copies") + 1
    offset = col("_block") * block_size
    block_ids = sequence(
        floor((run_start - 1) / block_size),
        floor((run_end - 1 + lookback) / block_size),
    )
    positions = sequence(
        greatest(run_start, offset + 1 - lookback), least(run_end, offset + block_size)
    )
    return (
        runs.withColumn("_block", explode(block_ids))
        .repartition(get_task_count(runs.sparkSession), *keys, "_block")
        .withColumn("position", explode(positions))
        .withColumn("_borrowed", col("position") <= offset)
        .drop("_copies", "_last")
    )
