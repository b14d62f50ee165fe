"""Holdout evaluation of alternative capping rules and baseline forecasts.

The functions take the holdout output of `backtest`, which has one row per series. Each alternative is a column
expression over that row, so evaluating all of them takes a single scan and a single model fit.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_repeat,
    coalesce,
    col,
    count_if,
    element_at,
    get,
    greatest,
    lit,
    posexplode_outer,
    reverse,
    size,
    transform,
)

from sparecast.functions import errors
from sparecast.functions.intermittent import croston_rate
from sparecast.functions.numbers import array_mean, cap_at, clamp
from sparecast.plans.forecast import with_recent_band, year_earlier
from sparecast.plans.history import with_demand_pattern

RECENT_MONTHS = 6


def _scores(
    holdout: DataFrame,
    label_column: str,
    alternatives: Mapping[str, Column],
    *keys: str
) -> DataFrame:
    """Compute error metrics for each alternative array of monthly forecasts, grouped by `keys`."""
    actual = col("actual")
    forecast = col("forecast")
    return (
        holdout.select(
            *keys,
            "actual",
            *(months.alias(label) for label, months in alternatives.items())
        )
        .unpivot([*keys, "actual"], list(alternatives), label_column, "months")
        .select(
            *keys,
            label_column,
            "actual",
            posexplode_outer("months").alias("ahead", "forecast")
        )
        .withColumn("actual", get("actual", col("ahead")))
        .groupBy(*keys, label_column)
        .agg(
            count_if(col("ahead") == 0).alias("n_series"),
            F.sum(forecast).alias("forecast_qty"),
            F.sum(actual).alias("actual_qty"),
            errors.wmape(actual, forecast).alias("wmape"),
            errors.bias(actual, forecast).alias("bias"),
        )
    )


def evaluate_capping_rules(holdout: DataFrame) -> DataFrame:
    """Compare the error and bias of the same monthly predictions under four capping rules.

    'sigma' is the published cap, which under-forecasts steady demand. 'mean_plus_sigma' adds the series' mean
    to that cap, 'peak' caps at the series' highest month, and 'recent_band' clamps to its recent percentiles.
    """

    def apply_cap(cap_column: str) -> Column:
        return transform(
            "uncapped", lambda qty: cap_at(qty, greatest(cap_column, lit(0.0)))
        )

    caps = {
        "raised_cap": array_mean("history") + col("cap"),
        "peak_cap": array_max("history"),
    }
    rules = {
        "sigma": apply_cap("cap"),
        "mean_plus_sigma": apply_cap("raised_cap"),
        "peak": apply_cap("peak_cap"),
        "recent_band": transform(
            "uncapped", lambda qty: clamp(qty, col("band_low"), col("band_high"))
        ),
    }
    return _scores(with_recent_band(holdout).withColumns(caps), "rule", rules)


def evaluate_baseline_forecasts(holdout: DataFrame) -> DataFrame:
    """Compare the error and bias of the model with those of four baseline forecasts, per demand pattern."""

    def build_flat_forecast(level_column: str) -> Column:
        return array_repeat(level_column, size("actual"))

    levels = {
        "last_level": element_at("history", -1),
        "recent_level": array_mean(F.slice(reverse("history"), 1, RECENT_MONTHS)),
        "croston_level": croston_rate(col("sizes"), col("intervals")),
    }
    methods = {
        "model": col("forecast"),
        "last_month": build_flat_forecast("last_level"),
        "recent_mean": build_flat_forecast("recent_level"),
        "croston": build_flat_forecast("croston_level"),
        "year_earlier": transform(
            "actual", lambda _, index: coalesce(year_earlier(index + 1), "last_level")
        ),
    }
    return _scores(
        with_demand_pattern(holdout, "history").withColumns(levels),
        "method",
        methods,
        "pattern",
    )
