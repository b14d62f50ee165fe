"""Clamp a series to a quantile band computed from its recent values."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count_if, desc, percentile, when

from sparecast.functions.numbers import clamp


@dataclass(frozen=True)
class QuantileBand:
    """The range between the `low` and `high` quantiles of a series' latest `size` values."""

    size: int = 6
    low: float = 0.15
    high: float = 0.85


DEFAULT_BAND = QuantileBand()


def clamp_from_anchor(
    daily_df: DataFrame, key: str, anchor: date, band: QuantileBand = DEFAULT_BAND
) -> DataFrame:
    """Add the band computed from days before `anchor`, and `clamped_qty`: `qty` clamped to it from `anchor` on.

    `daily_df` has one row per key and date `ds`, so window partition size is bounded by the date range. A series
    with no values before the anchor has a null band and is not clamped.
    """
    window = Window.partitionBy(key).orderBy(desc("ds"))
    is_before_anchor = col("ds") < anchor
    days_back = count_if(is_before_anchor).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    bounds = percentile(
        when(col("days_back").between(1, band.size), col("qty")), [band.low, band.high]
    )
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    low, high = col("bounds")[0], col("bounds")[1]
    return (
        daily_df.withColumn("days_back", days_back)
        .withColumn("bounds", bounds.over(unbounded_window))
        .select(
            *daily_df.columns,
            low.alias("band_low"),
            high.alias("band_high"),
            when(is_before_anchor, col("qty"))
            .otherwise(clamp(col("qty"), low, high))
            .alias("clamped_qty"),
        )
    )
