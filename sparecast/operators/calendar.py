"""Aggregate rows to a daily grain and fill in missing dates.

Gap filling expects one row per key and date `ds`, so window partition size is bounded by the date range. Each row
is exploded into the dates up to the next row, which avoids a calendar join and a shuffle of the generated rows.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    lag,
    lead,
    lit,
    sequence,
    when,
)

from sparecast.functions.numbers import finite


def aggregate_daily(df: DataFrame, key: str, value_cols: Sequence[str]) -> DataFrame:
    """Sum each column's finite values per key and day, returning null if there are none.

    Rows with a null `ds` and exact duplicates are dropped first.
    """
    deduplicated_df = df.filter(col("ds").isNotNull()).distinct()
    return deduplicated_df.groupBy(key, "ds").agg(
        *(F.sum(finite(name)).alias(name) for name in value_cols)
    )


def fill_calendar(
    daily_df: DataFrame,
    keys: Sequence[str],
    date_range: tuple[date, date] | None = None,
    fill: float | None = None,
) -> DataFrame:
    """Add rows for missing dates, with all value columns set to `fill` and `is_gap` set to true.

    Each key is filled over the inclusive `date_range`, which must cover all rows and defaults to the key's own range.
    """
    window = Window.partitionBy(*keys).orderBy("ds")
    day = col("ds")
    start_date, end_date = map(lit, date_range) if date_range else (day, day)
    intervals_df = daily_df.withColumns(
        {
            "covers_from": when(lag(day).over(window).isNull(), start_date).otherwise(
                day
            ),
            "covers_to": coalesce(date_sub(lead(day).over(window), 1), end_date),
        }
    )
    offsets = sequence(datediff("covers_from", day), datediff("covers_to", day))
    is_gap = col("offset") != 0
    value_cols = (name for name in daily_df.columns if name not in (*keys, "ds"))
    return intervals_df.withColumn("offset", explode(offsets)).select(
        *keys,
        date_add(day, col("offset")).alias("ds"),
        *(when(is_gap, fill).otherwise(col(name)).alias(name) for name in value_cols),
        is_gap.alias("is_gap"),
    )
