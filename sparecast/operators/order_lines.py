"""Validation of order lines for forecasting, and their aggregation by series and day."""

import operator
from collections.abc import Sequence
from datetime import date
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    datediff,
    lit,
    struct,
    trunc,
    when,
)

from sparecast.functions.dates import is_valid_date_key, parse_date_key
from sparecast.functions.numbers import finite, zero_if_null
from sparecast.schemas import DEMAND_HISTORY, SERIES_KEYS
from sparecast.settings import date_key, month_starts

# Statuses that indicate a data quality failure rather than an intentional exclusion.
INVALID_STATUSES = ("bad_date", "missing_key")


def is_recent(start: date) -> Column:
    """Return a predicate for `date_key` being numerically after `start`. The key need not be a valid date."""
    return col("date_key") > date_key(start)


def _validation_rules(start: date) -> dict[str, Column]:
    """Return the conditions a usable line must meet, in order of precedence, keyed by failure status."""
    has_part, has_warehouse, has_stream = (col(key).isNotNull() for key in SERIES_KEYS)
    return {
        "not_flagged": col("forecast_flag").eqNullSafe("Y"),
        "bad_date": is_valid_date_key(col("date_key")),
        "missing_key": has_part & has_warehouse & has_stream,
        "too_early": is_recent(start),
    }


def with_status(history: DataFrame, start: date) -> DataFrame:
    """Add `status`: the first validation rule that the line fails, or 'usable'."""
    failures = (
        when(~condition, status)
        for status, condition in _validation_rules(start).items()
    )
    return history.withColumn("status", coalesce(*failures, lit("usable")))


def filter_usable_lines(history: DataFrame, start: date) -> DataFrame:
    """Return flagged lines with all series keys and a valid date `ds` after `start`. A missing `qty` becomes 0."""
    usable = history.filter(reduce(operator.and_, _validation_rules(start).values()))
    return usable.withColumns(
        {"ds": parse_date_key(col("date_key")), "qty": zero_if_null(finite("qty"))}
    )


def deduplicate_arrivals(arrivals: DataFrame) -> DataFrame:
    """Deduplicate bookings by `entry_id`. No watermark is set, so a stream accepts arbitrarily late data."""
    return arrivals.dropDuplicates(["entry_id"])


def append_arrivals(history: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Append the deduplicated new bookings to the history."""
    return history.unionByName(
        deduplicate_arrivals(arrivals).select(*DEMAND_HISTORY.names)
    )


def sum_by_day(lines: DataFrame, end: date | None = None) -> DataFrame:
    """Sum usable lines by series and day, leaving each series with at most one row per calendar day.

    A series' lines on or after `end` collapse into one row with a null `ds`, so that a series which only starts
    later still appears in the output.
    """
    day = when(col("ds") < end, col("ds")).alias("ds") if end else "ds"
    return lines.groupBy(*SERIES_KEYS, day).agg(F.sum("qty").alias("qty"))


def pack_days(daily_totals: DataFrame, start: date, end: date) -> DataFrame:
    """Pack the output of `sum_by_day` into one row per series, with a `days` array of the days before `end`.

    Each entry holds a `day` offset from `start` and its `qty`, so the date range bounds the array size regardless
    of the line count. Days without lines are zero-filled in the model's task and are never shuffled.
    """
    entry = struct(datediff("ds", lit(start)).alias("day"), "qty")
    days = collect_list(when(col("ds") < end, entry))
    # A series' days are spread across all partitions, so partial aggregation before the shuffle would save nothing.
    return (
        daily_totals.repartition(*SERIES_KEYS)
        .groupBy(*SERIES_KEYS)
        .agg(days.alias("days"))
    )


def pack_series(history: DataFrame, start: date, end: date) -> DataFrame:
    """Sum the usable lines of `history` by day and pack them with `pack_days`."""
    return pack_days(sum_by_day(filter_usable_lines(history, start), end), start, end)


def unpack_days(days: pa.ListArray, n_days: int) -> np.ndarray:
    """Convert a batch of packed series to a zero-filled matrix of their first `n_days` days. Runs on executors."""
    entries = days.flatten()
    series_index = np.repeat(np.arange(len(days)), days.value_lengths())
    day_index = entries.field("day").to_numpy()
    qty = entries.field("qty").to_numpy()
    in_range = day_index < n_days
    daily_qty = np.zeros((len(days), n_days))
    daily_qty[series_index[in_range], day_index[in_range]] = qty[in_range]
    return daily_qty


def sum_by_month(
    lines: DataFrame, keys: Sequence[str], start: date, end: date
) -> DataFrame:
    """Return one row per key with a `months` array of monthly totals over `[start, end)`, 0 for empty months."""
    with_month = lines.withColumn(
        "month_start", when(col("ds") < end, trunc("ds", "month"))
    )
    monthly_sums = (
        F.sum(when(col("month_start") == month, col("qty")).otherwise(0.0))
        for month in month_starts(start, end)
    )
    return with_month.groupBy(*keys).agg(array(*monthly_sums).alias("months"))
