"""Order-line history transformations: zero-filled demand, demand patterns, stream pivots and launch curves."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_position,
    col,
    get,
    lit,
    posexplode_outer,
    size,
    transform,
    when,
)

from sparecast.functions import intermittent
from sparecast.functions.dates import year_and_month
from sparecast.functions.numbers import array_mean
from sparecast.operators.calendar import fill_calendar
from sparecast.operators.order_lines import (
    sum_by_day,
    sum_by_month,
    filter_usable_lines,
)
from sparecast.plans.forecast import sigma_cap
from sparecast.schemas import LAUNCH_KEYS, LAUNCH_MONTH_COLUMNS, SERIES_KEYS
from sparecast.settings import DEFAULT_SETTINGS, ForecastSettings

# Demand streams that are pivoted into their own columns.
STREAMS = ("regular", "urgent", "warranty", "campaign", "direct_ship", "contract")


def zero_fill_daily_demand(
    history: DataFrame, start: date, last_day: date
) -> DataFrame:
    """Return daily demand per series from `start` through `last_day`, filling days without order lines with 0."""
    is_in_range = col("ds") <= last_day
    # Move lines after `last_day` to `start` with a quantity of 0, so their series still appear in the output.
    lines = filter_usable_lines(history, start).withColumns(
        {
            "ds": when(is_in_range, col("ds")).otherwise(start),
            "qty": when(is_in_range, col("qty")).otherwise(0.0),
        }
    )
    return fill_calendar(
        sum_by_day(lines), SERIES_KEYS, (start, last_day), fill=0.0
    ).drop("is_gap")


def build_monthly_history_with_cap(
    history: DataFrame, cutoff: date, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each series' zero-filled monthly demand before `cutoff`, with the forecast cap derived from it."""
    start = settings.history_start
    return (
        sum_by_month(filter_usable_lines(history, start), SERIES_KEYS, start, cutoff)
        .withColumn("cap", sigma_cap(col("months"), settings))
        .select(*SERIES_KEYS, "cap", posexplode_outer("months").alias("index", "qty"))
        .select(
            *SERIES_KEYS,
            *year_and_month(add_months(lit(start), col("index"))),
            "qty",
            "cap",
        )
    )


def with_demand_pattern(series: DataFrame, months_col: str) -> DataFrame:
    """Add the demand `sizes`, `intervals` and `pattern`, derived from an array of zero-filled monthly demand."""
    demand_cols = {
        "sizes": intermittent.demand_sizes(months_col),
        "intervals": intermittent.demand_intervals(months_col),
    }
    metric_cols = {
        "mean_interval": array_mean("intervals"),
        "size_variation": intermittent.size_cv_squared(col("sizes")),
    }
    pattern = intermittent.demand_pattern(col("mean_interval"), col("size_variation"))
    return (
        series.withColumns(demand_cols)
        .withColumns(metric_cols)
        .withColumn("pattern", pattern)
    )


def classify_demand_patterns(
    history: DataFrame, start: date, cutoff: date
) -> DataFrame:
    """Classify each series by the frequency and size variability of its monthly demand before `cutoff`."""
    series = with_demand_pattern(
        sum_by_month(filter_usable_lines(history, start), SERIES_KEYS, start, cutoff),
        "months",
    )
    n_demand_months = size("sizes").alias("n_demand_months")
    return series.select(
        *SERIES_KEYS, n_demand_months, "mean_interval", "size_variation", "pattern"
    )


def pivot_by_stream(
    history: DataFrame, start: date, streams: Sequence[str] = STREAMS
) -> DataFrame:
    """Pivot daily demand per part and warehouse into a column for each of `streams` and one for all others."""
    stream = col("stream_id")
    conditions = {name: stream == name for name in streams} | {
        "other_streams": ~stream.isin(*streams)
    }
    agg_exprs = (
        F.sum(when(condition, col("qty")).otherwise(0.0)).alias(name)
        for name, condition in conditions.items()
    )
    return (
        filter_usable_lines(history, start).groupBy(*LAUNCH_KEYS, "ds").agg(*agg_exprs)
    )


def build_launch_curves(history: DataFrame, start: date, cutoff: date) -> DataFrame:
    """Return six months of demand per part and warehouse, starting at the first month with non-zero demand.

    Months from `cutoff` onward are null.
    """
    first_demand_index = (
        array_position(transform("months", lambda qty: qty != 0), True).cast("int") - 1
    )
    year, month = year_and_month(add_months(lit(start), col("first")))
    return (
        sum_by_month(filter_usable_lines(history, start), LAUNCH_KEYS, start, cutoff)
        .withColumn("first", first_demand_index)
        .filter(col("first") >= 0)
        .select(
            *LAUNCH_KEYS,
            (year * 100 + month).alias("launch_month"),
            *(
                get("months", col("first") + index).alias(name)
                for index, name in enumerate(LAUNCH_MONTH_COLUMNS)
            ),
        )
    )
