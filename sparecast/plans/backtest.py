"""Backtests that evaluate forecasts from past cutoffs against actual demand."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    get,
    grouping,
    lit,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from sparecast.functions import errors
from sparecast.functions.numbers import array_sum, finite, round_half_even
from sparecast.models import ridge
from sparecast.operators.groups import top_n_per_key
from sparecast.operators.order_lines import pack_series, filter_usable_lines
from sparecast.operators.splits import draw_condition
from sparecast.operators.statistics import with_global_aggregates
from sparecast.plans.forecast import forecast_packed
from sparecast.schemas import SERIES_KEYS
from sparecast.session import materialize
from sparecast.settings import DEFAULT_SETTINGS, ForecastSettings, add_months

GRID_LAGS = (7, 14, 24)
GRID_PENALTIES = (1, 10, 100)


def _get_evaluation_end(cutoff: date, settings: ForecastSettings) -> date:
    """Return the exclusive end date of the last forecast month.

    Actuals cover full months, even if the forecast horizon ends mid-month.
    """
    return add_months(settings.forecast_months(cutoff)[-1], 1)


def holdout(
    history: DataFrame, cutoff: date, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per series with its `forecast` from a past `cutoff` and the `actual` for the same months."""
    end = _get_evaluation_end(cutoff, settings)
    return forecast_packed(
        pack_series(history, settings.history_start, end), [cutoff], end, settings
    )


def _explode_month_pairs(forecasts: DataFrame) -> DataFrame:
    pairs = forecasts.select(
        "cutoff", "actual", posexplode_outer("forecast").alias("ahead", "forecast")
    )
    return pairs.withColumns(
        {"horizon": col("ahead") + 1, "actual": get("actual", col("ahead"))}
    )


def _total_absolute_error(forecasts: Column | str, actuals: Column | str) -> Column:
    """Sum |forecast - actual| over the months where both are non-null."""
    return array_sum(
        zip_with(forecasts, actuals, lambda forecast, actual: F.abs(forecast - actual))
    )


def _compute_series_totals(forecasts: DataFrame) -> DataFrame:
    return forecasts.select(
        *SERIES_KEYS,
        array_sum("forecast").alias("forecast_qty"),
        array_sum("actual").alias("actual_qty"),
        _total_absolute_error("forecast", "actual").alias("abs_error"),
        array_sum(transform("actual", F.abs)).alias("abs_actual"),
    )


def accuracy_by_horizon(forecasts: DataFrame) -> DataFrame:
    """Compute MAPE, WMAPE, MSE and error bucket shares per horizon month from a `holdout` result."""
    actual = col("actual")
    forecast = col("forecast")
    error = col("error")
    return (
        _explode_month_pairs(forecasts)
        .withColumn("error", errors.percentage_error(actual, forecast))
        .withColumn("bucket", errors.error_bucket(error))
        .groupBy("horizon")
        .agg(
            count("*").alias("n_series"),
            count_if(actual == 0).alias("n_zero_actual"),
            errors.mape(error).alias("mape"),
            errors.wmape(actual, forecast).alias("wmape"),
            errors.mse(actual, forecast).alias("mse"),
            *errors.bucket_shares(col("bucket")),
        )
    )


def get_latest_classes(history: DataFrame, start: date) -> DataFrame:
    """Return `qty_class` and `price_class` from each series' latest usable line, breaking ties by lowest class."""
    class_cols = ("qty_class", "price_class")
    last_seen = (
        filter_usable_lines(history, start)
        .groupBy(*SERIES_KEYS, *class_cols)
        .agg(F.max("date_key").alias("date_key"))
    )
    order_by = [desc("date_key"), *map(asc_nulls_last, class_cols)]
    return top_n_per_key(last_seen, SERIES_KEYS, order_by).select(
        *SERIES_KEYS, *class_cols
    )


def accuracy_by_class(forecasts: DataFrame, classes: DataFrame) -> DataFrame:
    """Compute the WMAPE of a `holdout` result per quantity and price class, per quantity class and overall."""
    level = when(grouping("qty_class") == 1, "all").when(
        grouping("price_class") == 1, "qty_class"
    )
    return (
        _compute_series_totals(forecasts)
        .join(classes, [*SERIES_KEYS])
        .rollup("qty_class", "price_class")
        .agg(
            level.otherwise("pair").alias("level"),
            count("*").alias("n_series"),
            F.sum("forecast_qty").alias("forecast_qty"),
            F.sum("actual_qty").alias("actual_qty"),
            try_divide(F.sum("abs_error"), F.sum("abs_actual")).alias("wmape"),
        )
        .select(
            "level",
            "qty_class",
            "price_class",
            "n_series",
            "forecast_qty",
            "actual_qty",
            "wmape",
        )
    )


def find_worst_series(forecasts: DataFrame, per_warehouse: int = 10) -> DataFrame:
    """Return the series with the largest absolute `holdout` error in each warehouse."""
    total_cols = ("forecast_qty", "actual_qty", "abs_error")
    rounded = _compute_series_totals(forecasts).withColumns(
        {name: round_half_even(col(name)) for name in total_cols}
    )
    worst_series = top_n_per_key(
        rounded,
        ["warehouse_id"],
        [desc("abs_error"), "part_id", "stream_id"],
        per_warehouse,
    )
    return worst_series.select(
        "warehouse_id", "place", "part_id", "stream_id", *total_cols
    )


def _aggregate_standing_forecasts(
    standing: DataFrame, months: Sequence[date]
) -> DataFrame:
    """Return one row per series with a standing forecast in any of `months`.

    The `standing` array holds the maximum planned quantity for each month, or null if there is none.
    """
    month_key = col("plan_year").cast("long") * 100 + col("plan_month")
    month_keys = [month.year * 100 + month.month for month in months]
    valid_forecasts = standing.filter(
        col("plan_month").between(1, 12)
        & month_key.isin(month_keys)
        & finite("plan_qty").isNotNull()
    )
    max_qty_exprs = (
        F.max(when(month_key == key, col("plan_qty"))) for key in month_keys
    )
    return valid_forecasts.groupBy(*SERIES_KEYS).agg(
        array(*max_qty_exprs).alias("standing")
    )


def compare_with_standing(
    history: DataFrame,
    standing: DataFrame,
    cutoff: date,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compare the absolute errors of the holdout and standing forecasts per series, over the months both cover."""
    comparable_actuals = zip_with(
        "standing",
        "actual",
        lambda plan_qty, actual: when(plan_qty.isNotNull(), actual),
    )
    model_error = col("model_error")
    standing_error = col("standing_error")
    winner = when(model_error < standing_error, "model").when(
        standing_error < model_error, "standing"
    )
    end = _get_evaluation_end(cutoff, settings)
    standing_by_series = _aggregate_standing_forecasts(
        standing, settings.forecast_months(cutoff)
    )
    # Join first to avoid fitting series that have no standing forecast.
    series = pack_series(history, settings.history_start, end).join(
        standing_by_series, [*SERIES_KEYS]
    )
    return (
        forecast_packed(series, [cutoff], end, settings)
        .withColumn("compared", comparable_actuals)
        .select(
            *SERIES_KEYS,
            size(array_compact("compared")).alias("n_months"),
            round_half_even(array_sum("compared")).alias("actual_qty"),
            round_half_even(_total_absolute_error("forecast", "compared")).alias(
                "model_error"
            ),
            round_half_even(_total_absolute_error("standing", "compared")).alias(
                "standing_error"
            ),
        )
        .withColumn("winner", winner.otherwise("tie"))
    )


def estimate_win_rate(
    history: DataFrame,
    standing: DataFrame,
    cutoff: date,
    downsample_factor: int = 10,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Estimate the model's win rate from a random sample of one in `downsample_factor` comparable parts.

    Errors from `compare_with_standing` are summed per part. The sample is applied as a filter on both scans,
    so lines of unsampled parts are not shuffled or fitted.
    """
    series = (
        filter_usable_lines(history, settings.history_start)
        .select(*SERIES_KEYS)
        .distinct()
    )
    standing_by_series = _aggregate_standing_forecasts(
        standing, settings.forecast_months(cutoff)
    )
    comparable_series = series.join(standing_by_series, [*SERIES_KEYS], "semi")
    is_sampled = draw_condition(
        comparable_series,
        "part_id",
        lambda n_parts: math.ceil(n_parts / downsample_factor),
    )
    part_errors = (
        compare_with_standing(
            history.filter(is_sampled), standing.filter(is_sampled), cutoff, settings
        )
        .groupBy("part_id")
        .agg(
            count("*").alias("n_series"),
            round_half_even(F.sum("model_error")).alias("model_error"),
            round_half_even(F.sum("standing_error")).alias("standing_error"),
        )
        .withColumn("model_wins", col("model_error") < col("standing_error"))
    )
    return with_global_aggregates(
        materialize(part_errors, "drawn-parts"),
        win_rate=avg(col("model_wins").cast("int")),
    )


def backtest_rolling_origin(
    history: DataFrame,
    cutoffs: Sequence[date],
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute errors per cutoff and horizon for the series known at each cutoff, scanning the history once."""
    start = settings.history_start
    end = _get_evaluation_end(max(cutoffs), settings)
    series = pack_series(history, start, end).withColumn(
        "first_day", array_min("days.day")
    )
    forecasts = forecast_packed(series, cutoffs, end, settings)
    actual = col("actual")
    forecast = col("forecast")
    return (
        _explode_month_pairs(
            forecasts.filter(col("first_day") < datediff("cutoff", lit(start)))
        )
        .groupBy("cutoff", "horizon")
        .agg(
            count("*").alias("n_series"),
            F.sum(forecast).alias("forecast_qty"),
            F.sum(actual).alias("actual_qty"),
            errors.mae(actual, forecast).alias("mae"),
            errors.wmape(actual, forecast).alias("wmape"),
        )
    )


def grid_search(
    history: DataFrame,
    cutoff: date,
    lags: Sequence[int] = GRID_LAGS,
    penalties: Sequence[float] = GRID_PENALTIES,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute each series' daily MAE after `cutoff` for every combination of `lags` and `penalties`.

    `is_best` flags the lowest MAE. Ties go to the simplest model: fewest lags, then highest penalty.
    """
    series = pack_series(history, settings.history_start, settings.horizon_end(cutoff))

    def with_sort_key(trial: Column) -> Column:
        # The error of a diverging model can be finite and still overflow when it is scaled for rounding.
        mae = coalesce(finite(round_half_even(trial["mae"], 6)), finite(trial["mae"]))
        sort_key = struct(
            coalesce(mae, lit(math.inf)), trial["n_lags"], -trial["penalty"]
        )
        return struct(
            sort_key.alias("order"), trial.withField("mae", mae).alias("trial")
        )

    sorted_trials = sort_array(transform("trials", with_sort_key))
    return (
        ridge.compute_grid_errors(series, cutoff, lags, penalties, settings)
        .select(*SERIES_KEYS, posexplode_outer(sorted_trials).alias("rank", "ranked"))
        .select(*SERIES_KEYS, "ranked.trial.*", (col("rank") == 0).alias("is_best"))
    )
