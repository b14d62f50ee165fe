"""Exact and approximate summary statistics for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    ceil,
    col,
    explode,
    expr,
    floor,
    lit,
    log2,
    percentile_approx,
    sequence,
    sqrt,
    try_divide,
    when,
)

from sparecast.functions.numbers import interpolate
from sparecast.operators.groups import GroupedRows
from sparecast.session import materialize

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# An approximate quantile has a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000

# Weighted estimates sample each sketch at this many ranks, which adds 1 / (2 * SKETCH_POINTS) of rank error.
SKETCH_POINTS = 500


def with_global_aggregates(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Add table-level aggregates to every row, using scalar subqueries to avoid a single-partition window."""
    return df.withColumns(
        {name: df.agg(aggregate).scalar() for name, aggregate in aggregates.items()}
    )


def describe(
    df: DataFrame, keys: Sequence[str], column: str, weight: Column | int = 1
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of non-null values per group.

    Spark's exact percentile collects a group's distinct values in one task. This function counts and ranks them
    in parallel and derives the quartiles from the cumulative count. Keys must not be null, and each row counts
    `weight` times.
    """
    value, count = col(column), col("count")
    non_null_count = F.sum(when(value.isNotNull(), weight).otherwise(0)).alias("count")
    value_counts = materialize(
        df.groupBy(*keys, column).agg(non_null_count), "value-counts"
    )
    ranked = (
        GroupedRows.of(value_counts, *keys)
        .with_totals(n=F.sum(count), total=F.sum(value * count))
        .with_running_sums([column], up_to=count)
        .rows()
        .withColumn("mean", try_divide("total", "n"))
    )
    n = F.max("n")

    def quantile(probability: float) -> Column:
        rank = (col("n") - 1) * probability
        lower, upper = (
            F.min(when(col("up_to") > round_func(rank), value))
            for round_func in (floor, ceil)
        )
        return interpolate(lower, upper, (n - 1) * probability)

    return ranked.groupBy(*keys).agg(
        n.alias("n"),
        F.max("mean").alias("mean"),
        sqrt(try_divide(F.sum(F.pow(value - col("mean"), 2) * count), n - 1)).alias(
            "std"
        ),
        F.min(value).alias("min_value"),
        *(quantile(probability).alias(name) for name, probability in QUARTILES.items()),
        F.max(value).alias("max_value"),
    )


def estimate_weighted_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    weight_column: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return the exact count `n` and approximate quantiles per group, weighting each row by `weight_column`.

    Spark's sketch does not support weights, so each row is added to one sketch per set bit of its weight.
    A group's sketches (at most 63) are then merged by sampling each at evenly spaced ranks.
    """
    max_bit = floor(log2(weight_column)).cast("int") + 1
    midpoints = ", ".join(
        f"{(index + 0.5) / SKETCH_POINTS}D" for index in range(SKETCH_POINTS)
    )
    sketch = percentile_approx(column, expr(f"array({midpoints})"), SKETCH_ACCURACY)
    window = Window.partitionBy(*keys)
    sketches = (
        df.withColumn("digit", explode(sequence(lit(0), max_bit)))
        .filter(bit_get(weight_column, "digit") == 1)
        .groupBy(*keys, "digit")
        .agg(expr("shiftleft(count(*), digit)").alias("mass"), sketch.alias("points"))
        .withColumn("n", F.sum("mass").over(window))
    )
    point_weight = col("mass") / col("n") / SKETCH_POINTS
    cdf = F.sum(point_weight).over(window.orderBy("point"))
    points = sketches.select(
        *keys, "n", "mass", explode("points").alias("point")
    ).withColumn("reached", cdf)
    estimates = (
        F.min(when(col("reached") >= probability, col("point"))).alias(name)
        for name, probability in probabilities.items()
    )
    return points.groupBy(*keys, "n").agg(*estimates)
