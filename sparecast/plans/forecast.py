"""The monthly demand forecast and the reports derived from it for planners and suppliers.

A forecast is first computed as one row per series, with monthly values in arrays. Every report starts from
that compact form, so history, cap, forecast and actuals never have to be joined back together.

The arrays are never empty, but are still exploded with outer generators: for a non-outer generator, Spark
adds a non-empty filter that evaluates the array a second time.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    get,
    lit,
    posexplode_outer,
    reverse,
    size,
    sort_array,
    transform,
)

from sparecast.functions.dates import year_and_month
from sparecast.functions.numbers import (
    array_stddev,
    array_sum,
    cap_at,
    clamp,
    finite,
    round_half_even,
    sorted_quantile,
)
from sparecast.models import ridge
from sparecast.operators.band import DEFAULT_BAND, QuantileBand
from sparecast.operators.order_lines import pack_series, append_arrivals
from sparecast.schemas import (
    LAUNCH_KEYS,
    LAUNCH_MONTH_COLUMNS,
    SERIES_KEYS,
    SERIES_MONTH_KEYS,
)
from sparecast.settings import DEFAULT_SETTINGS, ForecastSettings, add_months


def sigma_cap(monthly_history: Column, settings: ForecastSettings) -> Column:
    """Return the upper bound for a monthly forecast: `cap_sigmas` standard deviations of the monthly history."""
    return settings.cap_sigmas * array_stddev(monthly_history)


def forecast_packed(
    series: DataFrame, cutoffs: Sequence[date], end: date, settings: ForecastSettings
) -> DataFrame:
    """Forecast series packed up to `end`, returning one row per series and cutoff.

    `history`, `forecast` and `actual` (the months from the cutoff to `end`) are rounded to the published precision.
    `cap`, `uncapped`, `capped` and `n_floored_days` are intermediate values kept for diagnostics.
    """

    def round_array(col_name: str) -> Column:
        return transform(col_name, lambda qty: round_half_even(qty))

    return (
        ridge.forecast_months(series, cutoffs, end, settings)
        .withColumn("cap", sigma_cap(col("history"), settings))
        .withColumn(
            "capped", transform("uncapped", lambda qty: cap_at(qty, col("cap")))
        )
        .withColumns(
            {
                "history": round_array("history"),
                "forecast": round_array("capped"),
                "actual": round_array("actual"),
            }
        )
    )


def forecast_series(
    history: DataFrame, cutoff: date, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forecast every series in the order-line history from `cutoff`. See `forecast_packed` for the output schema."""
    return forecast_packed(
        pack_series(history, settings.history_start, cutoff), [cutoff], cutoff, settings
    )


def forecast_months(forecast: DataFrame) -> DataFrame:
    """Explode the forecast to one row per series and month, adding `horizon`, `year`, `month` and `qty`."""
    months = forecast.select("*", posexplode_outer("forecast").alias("ahead", "qty"))
    month_start = F.add_months("cutoff", col("ahead"))
    return months.select(
        "*", (col("ahead") + 1).alias("horizon"), *year_and_month(month_start)
    ).drop("ahead")


def build_forecast_table(forecast: DataFrame) -> DataFrame:
    """Build the published table, with one row per series for each history and forecast month."""
    months = forecast.select(
        *SERIES_KEYS,
        F.add_months("cutoff", -size("history")).alias("first_month"),
        concat("history", "forecast").alias("months"),
    ).select(
        *SERIES_KEYS, "first_month", posexplode_outer("months").alias("index", "qty")
    )
    return months.select(
        *SERIES_KEYS, *year_and_month(F.add_months("first_month", col("index"))), "qty"
    )


def floor_and_cap_impact(forecast: DataFrame) -> DataFrame:
    """Count floored days and capped months per series, and flag forecasts zeroed out by a cap of 0."""
    n_capped = size(F.filter("uncapped", lambda qty: qty > col("cap")))
    return forecast.select(
        *SERIES_KEYS,
        "n_floored_days",
        "cap",
        n_capped.alias("n_capped_months"),
        finite(array_sum("uncapped")).alias("uncapped_qty"),
        array_sum("capped").alias("capped_qty"),
        ((col("cap") == 0) & (n_capped > 0)).alias("wiped_out"),
    )


def with_recent_band(
    forecast: DataFrame, band: QuantileBand = DEFAULT_BAND
) -> DataFrame:
    """Add `band_low` and `band_high`, computed as quantiles of each series' recent monthly history."""
    recent = col("recent")
    bounds = {
        "band_low": sorted_quantile(recent, band.low),
        "band_high": sorted_quantile(recent, band.high),
    }
    latest_months = sort_array(F.slice(reverse("history"), 1, band.size))
    return (
        forecast.withColumn("recent", latest_months).withColumns(bounds).drop("recent")
    )


def clamp_to_recent_months(
    forecast: DataFrame, band: QuantileBand = DEFAULT_BAND
) -> DataFrame:
    """Clamp each monthly forecast to the quantile band of the series' recent monthly history."""
    months = forecast_months(with_recent_band(forecast, band))
    clamped = clamp(col("qty"), col("band_low"), col("band_high"))
    return months.select(
        *SERIES_MONTH_KEYS, "qty", "band_low", "band_high", clamped.alias("clamped_qty")
    )


def year_earlier(horizon: Column) -> Column:
    """Return the series' demand twelve months before a forecast month, or null if the history is too short."""
    first_forecast_index = size("history")
    return get("history", first_forecast_index + (horizon - 1) - 12)


def compute_network_totals(forecast: DataFrame) -> DataFrame:
    """Sum the monthly forecast and prior-year demand at the part, warehouse, stream and network levels."""
    months = forecast_months(forecast).select(
        "year",
        "month",
        "qty",
        year_earlier(col("horizon")).alias("prior_year_qty"),
        col("part_id").alias("part"),
        col("warehouse_id").alias("warehouse"),
        col("stream_id").alias("stream"),
        lit("all").alias("network"),
    )
    return (
        months.unpivot(
            ["year", "month", "qty", "prior_year_qty"], None, "level", "member"
        )
        .groupBy("level", "member", "year", "month")
        .agg(
            count("*").alias("n_series"),
            round_half_even(F.sum("qty")).alias("qty"),
            round_half_even(F.sum("prior_year_qty")).alias("prior_year_qty"),
        )
    )


def pivot_for_suppliers(forecast: DataFrame) -> DataFrame:
    """Pivot to one row per part and warehouse, with a column for each forecast month, summed across streams."""
    month_totals = (
        round_half_even(F.sum(get("forecast", index))).alias(name)
        for index, name in enumerate(LAUNCH_MONTH_COLUMNS)
    )
    return forecast.groupBy(*LAUNCH_KEYS).agg(*month_totals)


def compute_forecast_revision(
    history: DataFrame,
    arrivals: DataFrame,
    cutoff: date,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute the change in the forecast from `cutoff` when it is rerun a month later with `arrivals` included."""
    old_forecast = forecast_series(history, cutoff, settings).select(
        *SERIES_KEYS, col("forecast").alias("old")
    )
    new_forecast = forecast_series(
        append_arrivals(history, arrivals), add_months(cutoff, 1), settings
    )
    old_qty = get("old", col("horizon"))
    return (
        forecast_months(new_forecast.join(old_forecast, [*SERIES_KEYS], "left"))
        .filter(col("horizon") < len(settings.forecast_months(cutoff)))
        .select(
            *SERIES_MONTH_KEYS,
            old_qty.alias("old_qty"),
            col("qty").alias("new_qty"),
            round_half_even(col("qty") - old_qty).alias("revision"),
        )
    )
