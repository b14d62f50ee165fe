"""Comparison of supplier launch forecasts with point-in-time forecasts from the production model."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, count, datediff, get, lit, when

from sparecast.functions.dates import is_valid_date_key, parse_date_key
from sparecast.functions.numbers import cap_at, round_half_even
from sparecast.models import ridge
from sparecast.operators.joins import semi_join, materialize_lookup
from sparecast.operators.launches import OBSERVED, SCORED_MONTHS, scored_pairs
from sparecast.operators.order_lines import pack_series
from sparecast.plans.forecast import sigma_cap
from sparecast.schemas import LAUNCH_KEYS
from sparecast.session import materialize
from sparecast.settings import DEFAULT_SETTINGS, ForecastSettings, add_months

# Errors that differ by no more than this are a tie.
TIE_TOLERANCE = 1e-6

_DATED_LAUNCH_KEYS = [*LAUNCH_KEYS, "launch_month"]


def _get_comparable_pairs(
    actuals: DataFrame,
    forecasts: DataFrame,
    last_cutoff: date,
    settings: ForecastSettings,
) -> DataFrame:
    """Return the observed actual/forecast pairs for launches that the model can forecast.

    A launch's `cutoff` is the end of its first month. It must leave enough history and not exceed `last_cutoff`.
    """
    launch_date_key = col("launch_month").cast("long") * 100 + 1
    is_valid_month = when(
        col("launch_month").between(0, 999912), is_valid_date_key(launch_date_key)
    )
    pairs = scored_pairs(actuals, forecasts, OBSERVED).select(
        "launch.*",
        "launch_month",
        when(is_valid_month, F.add_months(parse_date_key(launch_date_key), 1)).alias(
            "cutoff"
        ),
        "month_no",
        "actual",
        "forecast",
        "weight",
    )
    # The model needs more days of history than lags, and the cap needs at least two months of history.
    has_enough_days = datediff("cutoff", lit(settings.history_start)) > settings.lags
    return pairs.filter(
        has_enough_days
        & col("cutoff").between(add_months(settings.history_start, 2), last_cutoff)
    )


def _forecast_launches(
    history: DataFrame,
    launches: DataFrame,
    last_cutoff: date,
    settings: ForecastSettings,
) -> DataFrame:
    """Forecast each launch from its own cutoff.

    `n_series` counts the series with demand before the cutoff, and `figures` holds their summed monthly forecasts.
    """
    start = settings.history_start
    series = pack_series(
        semi_join(history, launches, LAUNCH_KEYS), start, last_cutoff
    ).join(launches, [*LAUNCH_KEYS])
    series_with_history = series.filter(
        array_min("days.day") < datediff("cutoff", lit(start))
    )
    forecasts = ridge.forecast_from_series_cutoffs(
        series_with_history.sortWithinPartitions("cutoff"), settings
    )
    capped_qtys = (
        round_half_even(cap_at(get("uncapped", index), col("cap")))
        for index in range(len(SCORED_MONTHS))
    )
    month_totals = array(*(round_half_even(F.sum(qty)) for qty in capped_qtys)).alias(
        "figures"
    )
    forecasts_with_cap = forecasts.withColumn(
        "cap", sigma_cap(col("history"), settings)
    )
    return forecasts_with_cap.groupBy(_DATED_LAUNCH_KEYS).agg(
        count("*").cast("int").alias("n_series"), month_totals
    )


def compare_model_with_supplier(
    history: DataFrame,
    actuals: DataFrame,
    forecasts: DataFrame,
    last_cutoff: date,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute total absolute model and supplier errors and the `winner` for each launch up to `last_cutoff`.

    The history is scanned once for all cutoffs, and only the launched parts' lines are shuffled.
    """
    pairs = materialize(
        _get_comparable_pairs(actuals, forecasts, last_cutoff, settings),
        "launch-comparisons",
    )
    model_forecasts = _forecast_launches(
        history,
        pairs.select(*_DATED_LAUNCH_KEYS, "cutoff").distinct(),
        last_cutoff,
        settings,
    )
    actual, weight = col("actual"), col("weight")
    model_qty = get("figures", col("month_no") - SCORED_MONTHS[0])
    error_diff = col("supplier_error") - col("model_error")
    return (
        pairs.join(
            materialize_lookup(model_forecasts, "model-figures"), _DATED_LAUNCH_KEYS
        )
        .groupBy(*_DATED_LAUNCH_KEYS, "n_series")
        .agg(
            F.sum(weight).alias("n_compared"),
            F.sum(actual * weight).alias("actual_qty"),
            F.sum(F.abs(model_qty - actual) * weight).alias("model_error"),
            F.sum(F.abs(col("forecast") - actual) * weight).alias("supplier_error"),
        )
        .withColumn(
            "winner",
            when(error_diff > TIE_TOLERANCE, "model")
            .when(-error_diff > TIE_TOLERANCE, "supplier")
            .otherwise("tie"),
        )
    )
