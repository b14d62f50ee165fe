"""Many-to-many joins of actuals and forecasts.

Every actual row matches every forecast row with the same key, so a key with a million rows on each side
yields a trillion pairs. Summaries avoid materializing these by using weighted rows, each of which represents
a range of the key's sorted forecasts. The number of weighted rows grows only with the number of actuals.

For example, against an actual of 10, the forecasts 11.5, 12 and 12.5 all over-forecast by 10% to 30%. One row
with forecast 12 and weight 3 has the same count, bucket and total error as those three pairs.

In this module, `actuals` and `forecasts` are long-format tables with non-null `keys` and a non-null `actual` or
`forecast`. Any other columns of `actuals` are passed through.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    ceil,
    col,
    explode,
    floor,
    greatest,
    lead,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    sequence,
    struct,
    when,
    xxhash64,
)

from sparecast.functions.errors import BUCKET_EDGES, error_bucket, percentage_error
from sparecast.functions.numbers import zero_if_null
from sparecast.operators.groups import GroupedRows, get_max_group_rows
from sparecast.operators.joins import materialize_lookup
from sparecast.session import materialize, get_task_count

# `pair_with_quantiles` shifts the rank of an error by at most 2 / QUANTILE_SLICES of the key's pairs.
QUANTILE_SLICES = 1000

# Conservative bound on the relative floating-point error of a computed percentage error.
_ROUNDING_MARGIN = 4e-15


def _count_duplicates(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def _repartition_distinct_actuals(actuals: DataFrame) -> DataFrame:
    """Return the distinct actuals with a `copies` count, repartitioned across all cores ahead of the fan-out."""
    return _count_duplicates(actuals).repartition(get_task_count(actuals.sparkSession))


def _bisect_lower_bound(
    predicate: Callable[[Column], Column], estimate: Column, margin: Column
) -> Column:
    """Use bisection to find the lowest double within `margin` of `estimate` that satisfies a monotonic `predicate`."""

    def make_interval(low: Column, high: Column) -> Column:
        return struct(low.alias("low"), high.alias("high"))

    def bisect(bounds: Column, _: Column) -> Column:
        mid = (bounds["low"] + bounds["high"]) / 2
        return when(predicate(mid), make_interval(bounds["low"], mid)).otherwise(
            make_interval(mid, bounds["high"])
        )

    return aggregate(
        sequence(lit(1), lit(64)),
        make_interval(estimate - margin, estimate + margin),
        bisect,
    )["high"]


def _find_range_boundaries(actual: Column) -> Column:
    """Return the ascending forecast values at which the error against `actual` changes bucket or sign.

    The search uses floating-point arithmetic, so a forecast on a boundary gets the same bucket as if scored directly.
    """

    def abs_pct_error(forecast: Column) -> Column:
        return F.abs(percentage_error(actual, forecast))

    def find_boundary(offset: float, predicate: Callable[[Column], Column]) -> Column:
        scale = F.abs(actual)
        return _bisect_lower_bound(
            predicate,
            actual + scale * offset,
            scale * ((1 + abs(offset)) * _ROUNDING_MARGIN),
        )

    edges = BUCKET_EDGES[1:]
    below = [
        find_boundary(-edge, lambda value, edge=edge: abs_pct_error(value) < edge)
        for edge in reversed(edges)
    ]
    above = [
        find_boundary(edge, lambda value, edge=edge: abs_pct_error(value) >= edge)
        for edge in edges
    ]
    just_above = find_boundary(0.0, lambda value: value > actual)
    return array(lit(-math.inf), *below, actual, just_above, *above, lit(math.inf))


def pair_with_ranges(
    actuals: DataFrame, forecasts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return weighted pairs that exactly reproduce the counts, sums and `bucket` shares of all pairs.

    An actual's error is linear in the forecast between the boundaries where it changes bucket or sign.
    All forecasts between two boundaries are therefore replaced by their mean, with their count as
    `weight`. Both are derived from differences of running totals over the key's sorted forecasts.
    """
    actual_struct = struct(
        *(name for name in actuals.columns if name not in keys), "copies"
    ).alias("asker")
    probes = _repartition_distinct_actuals(actuals).select(
        *keys,
        actual_struct,
        posexplode_outer(_find_range_boundaries(col("actual"))).alias(
            "probe", "forecast"
        ),
    )
    combined = materialize(
        probes.unionByName(_count_duplicates(forecasts), allowMissingColumns=True),
        "probes",
    )
    copies = zero_if_null("copies")
    # A probe (range boundary) sorts before forecasts of equal value, so its totals cover only strictly lower ones.
    running_totals = GroupedRows.of(combined, *keys).with_running_sums(
        ["forecast", asc_nulls_last("probe"), "asker"],
        n_lower=copies,
        sum_lower=when(copies > 0, col("forecast") * copies).otherwise(0.0),
    )
    probe_window = Window.partitionBy(*keys, "asker").orderBy("probe")
    count, total = (
        lead(name).over(probe_window) - col(name) for name in ("n_lower", "sum_lower")
    )
    return (
        running_totals.rows()
        .filter(col("probe").isNotNull())
        .select(
            *keys,
            "asker.*",
            col("forecast").alias("start"),
            count.alias("count"),
            total.alias("total"),
        )
        .filter(col("count") > 0)
        .select(
            *actuals.columns,
            (col("total") / col("count")).alias("forecast"),
            (col("count") * col("copies")).alias("weight"),
            error_bucket(percentage_error(col("actual"), col("start"))).alias("bucket"),
        )
    )


def pair_with_quantiles(
    actuals: DataFrame, forecasts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return weighted pairs that approximate the error distribution of all pairs and preserve their exact count.

    A key's sorted forecasts are split into at most `QUANTILE_SLICES` slices of equal weight, each of which
    is represented by its minimum.
    """
    ranked = (
        GroupedRows.of(
            materialize(_count_duplicates(forecasts), "forecast-counts"), *keys
        )
        .with_totals(n=F.sum("copies"))
        .with_running_sums(["forecast"], up_to=col("copies"))
        .rows()
    )
    slices = ranked.groupBy(
        *keys, floor((col("up_to") - 1) / col("n") * QUANTILE_SLICES).alias("slice")
    )
    quantiles = slices.agg(
        F.min("forecast").alias("forecast"), F.sum("copies").alias("count")
    )
    return (
        _repartition_distinct_actuals(actuals)
        .join(materialize_lookup(quantiles, "forecast-quantiles"), list(keys))
        .select(
            *actuals.columns, "forecast", (col("count") * col("copies")).alias("weight")
        )
        .withColumn(
            "bucket", error_bucket(percentage_error(col("actual"), col("forecast")))
        )
    )


def join_in_tiles(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join on a skewed key, salting both sides to spread the output evenly across tasks.

    Both sides must include the per-key row counts `n_left` and `n_right`. A key's cross product is split into
    tiles of bounded size. Each row gets one salt for its own side and is replicated for every salt of the other.
    """
    tile_size = max(math.isqrt(get_max_group_rows(left.sparkSession)), 1)
    n_tiles = {
        side: greatest(ceil(col(f"n_{side}") / tile_size), lit(1))
        for side in ("left", "right")
    }

    def salt_and_replicate(df: DataFrame, side: str, other_side: str) -> DataFrame:
        # Duplicates need different salts, so hash the row IDs and materialize the salts to keep them stable on retry.
        salt = pmod(xxhash64(monotonically_increasing_id()), n_tiles[side])
        salted = materialize(df.withColumn(f"{side}_tile", salt), "salted")
        replicated = salted.withColumn(
            f"{other_side}_tile", explode(sequence(lit(0), n_tiles[other_side] - 1))
        )
        return replicated.drop("n_left", "n_right").repartition(
            get_task_count(df.sparkSession), *join_keys
        )

    join_keys = [key, "left_tile", "right_tile"]
    joined = salt_and_replicate(left, "left", "right").join(
        salt_and_replicate(right, "right", "left"), join_keys
    )
    return joined.drop("left_tile", "right_tile")
