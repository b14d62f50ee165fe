"""Monthly demand per part, trimmed so that each part's series starts with its first demand.

Leading zeros before a part's launch carry no demand information and would bias every statistic downward.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, when

from sparecast.functions.numbers import finite
from sparecast.operators.groups import GroupedRows
from sparecast.operators.joins import materialize_lookup
from sparecast.schemas import PART_DEMAND

# Attributes that define a part's segment and are used as features.
SEGMENT_KEYS = ("freq_class", "price_class", "qty_class", "has_substitute", "assembly")


def filter_monthly_rows(part_demand: DataFrame) -> DataFrame:
    """Return the monthly rows, replacing non-finite `qty` values with null."""
    return part_demand.filter(col("period_type") == "month").withColumn(
        "qty", finite("qty")
    )


def placed_rows(part_demand: DataFrame) -> DataFrame:
    """Return the monthly rows with a non-null `part_id` and `period_start`."""
    has_keys = col("part_id").isNotNull() & col("period_start").isNotNull()
    return filter_monthly_rows(part_demand).filter(has_keys).drop("period_type")


def period_sort_order() -> list[Column]:
    """Return a sort order by period, with the other columns as deterministic tie-breakers for restated periods."""
    return [
        asc_nulls_last(name)
        for name in PART_DEMAND.names
        if name not in ("part_id", "period_type")
    ]


def has_demand() -> Column:
    """Return a predicate for rows that can start a series. Negative (returned) and null quantities count as demand."""
    return ~col("qty").eqNullSafe(0)


def is_on_or_after_first_period() -> Column:
    """Return a predicate for the rows that trimming retains: those on or after their part's `first_period`."""
    return col("period_start") >= col("first_period")


def get_first_demand_periods(monthly: DataFrame) -> DataFrame:
    """Return each part's `first_period` with demand from the output of `placed_rows`, omitting parts with none."""
    return (
        monthly.filter(has_demand())
        .groupBy("part_id")
        .agg(F.min("period_start").alias("first_period"))
    )


def trim_leading_zeros(part_demand: DataFrame) -> DataFrame:
    """Drop each part's leading zeros and return the remaining rows unordered, for reports that aggregate them.

    Only zeros can be trimmed, so all other rows reach the aggregation without a join or a shuffle.
    """
    monthly = placed_rows(part_demand)
    zeros = monthly.filter(~has_demand()).join(
        materialize_lookup(get_first_demand_periods(monthly), "first-periods"),
        "part_id",
    )
    return monthly.filter(has_demand()).unionByName(
        zeros.filter(is_on_or_after_first_period()).drop("first_period")
    )


def group_trimmed_rows(
    part_demand: DataFrame | GroupedRows, **totals_before_trimming: Column
) -> GroupedRows:
    """Group the trimmed rows by part, for plans that sort them. Input already grouped by part needs no shuffle."""
    if isinstance(part_demand, GroupedRows):
        grouped = part_demand.transform(placed_rows)
    else:
        grouped = GroupedRows.of(placed_rows(part_demand), "part_id")
    grouped = grouped.with_totals(
        first_period=F.min(when(has_demand(), col("period_start")))
    )
    if totals_before_trimming:
        grouped = grouped.with_totals(**totals_before_trimming)
    return grouped.transform(
        lambda df: df.filter(is_on_or_after_first_period()).drop("first_period")
    )
