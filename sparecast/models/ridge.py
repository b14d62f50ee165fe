"""Ridge autoregression with a separate model per daily series.

Spark aggregates the order lines and packs each series into one sparse row (`pack_series`). Each task then fills
in the missing days and fits a few hundred series at once, avoiding per-series Python call overhead.
"""

from collections.abc import Iterator, Sequence
from dataclasses import replace
from datetime import date
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    element_at,
    lit,
    posexplode,
    struct,
    transform,
)

from sparecast.functions.numbers import array_sum, finite, replace_below
from sparecast.models import autoregression
from sparecast.operators.batches import map_batches, to_numpy
from sparecast.operators.order_lines import unpack_days
from sparecast.schemas import SERIES_KEYS
from sparecast.settings import ForecastSettings, month_starts

# Large enough to amortise NumPy's call overhead, and small enough for a batch to fit in the CPU cache.
SERIES_PER_BATCH = 256


def _sum_by_month(daily: np.ndarray, start: date, end: date) -> np.ndarray:
    """Aggregate a matrix of daily values covering `[start, end)` into monthly totals."""
    return np.add.reduceat(
        daily,
        [max((month - start).days, 0) for month in month_starts(start, end)],
        axis=1,
    )


def _forecast_days(
    daily: np.ndarray, lags: int, penalties: Sequence[float], steps: int
) -> Iterator[np.ndarray]:
    """For each penalty, fit every series and forecast the next `steps` days."""
    moments = autoregression.moments(daily, lags)
    latest_lags = autoregression.get_latest_lags(daily, lags)
    for penalty in penalties:
        yield autoregression.predict(
            *autoregression.solve_ridge(*moments, penalty), latest_lags, steps
        )


def forecast_months(
    series_df: DataFrame, cutoffs: Sequence[date], end: date, settings: ForecastSettings
) -> DataFrame:
    """Fit and forecast each packed series from each cutoff in a single pass.

    Replaces `days` with `cutoff`, `n_floored_days` and three arrays of monthly totals: `history` before the
    cutoff, `actual` for the forecast months before `end`, and `uncapped` for the floored predictions.
    """
    start = settings.history_start
    training_days = {cutoff: settings.training_days(cutoff) for cutoff in cutoffs}

    def forecast_batch(days: pa.ListArray) -> Iterator[tuple]:
        daily = unpack_days(days, (end - start).days)
        monthly_demand = _sum_by_month(daily, start, end)
        for cutoff, n_days in training_days.items():
            [raw] = _forecast_days(
                daily[:, :n_days],
                settings.lags,
                [settings.penalty],
                settings.horizon_days,
            )
            is_floored = raw < settings.daily_floor
            uncapped = _sum_by_month(
                np.where(is_floored, 0.0, raw), cutoff, settings.horizon_end(cutoff)
            )
            history, actual = np.hsplit(
                monthly_demand, [len(month_starts(start, cutoff))]
            )
            cutoff_dates = np.full(len(daily), np.datetime64(cutoff))
            yield cutoff_dates, is_floored.sum(axis=1, dtype=np.int32), history, actual[
                :, : uncapped.shape[1]
            ], uncapped

    output_ddl = "cutoff date, n_floored_days int, history array<double>, actual array<double>, uncapped array<double>"
    return map_batches(
        series_df, forecast_batch, ["days"], output_ddl, SERIES_PER_BATCH
    )


def forecast_from_series_cutoffs(
    series_df: DataFrame, settings: ForecastSettings
) -> DataFrame:
    """Forecast each packed series from its own `cutoff`, replacing `days` with `history` and `uncapped` arrays."""
    start = settings.history_start

    def forecast_batch(days: pa.ListArray, cutoffs: pa.Array) -> Iterator[tuple]:
        totals_by_row = {}
        for cutoff in cutoffs.unique().to_pylist():
            row_indices = np.flatnonzero(
                cutoffs.to_numpy(zero_copy_only=False) == np.datetime64(cutoff)
            )
            daily = unpack_days(days.take(row_indices), settings.training_days(cutoff))
            [raw] = _forecast_days(
                daily, settings.lags, [settings.penalty], settings.horizon_days
            )
            uncapped = _sum_by_month(
                np.where(raw < settings.daily_floor, 0.0, raw),
                cutoff,
                settings.horizon_end(cutoff),
            )
            totals_by_row.update(
                zip(row_indices, zip(_sum_by_month(daily, start, cutoff), uncapped))
            )
        yield tuple(zip(*(totals_by_row[row] for row in range(len(days)))))

    output_ddl = "history array<double>, uncapped array<double>"
    series_df = series_df.withColumn("origin", col("cutoff"))
    return map_batches(
        series_df, forecast_batch, ["days", "origin"], output_ddl, SERIES_PER_BATCH
    )


def fit_models(
    series_df: DataFrame, cutoff: date, settings: ForecastSettings
) -> DataFrame:
    """Fit each series and return the model table with its `intercept`, `weights`, `recent` values and `cutoff`.

    Index k of both arrays corresponds to lag k + 1.
    """
    n_days = settings.training_days(cutoff)

    def fit_batch(days: pa.ListArray) -> Iterator[tuple]:
        daily = unpack_days(days, n_days)
        model = autoregression.solve_ridge(
            *autoregression.moments(daily, settings.lags), settings.penalty
        )
        yield *model, autoregression.get_latest_lags(daily, settings.lags)

    output_ddl = "intercept double, weights array<double>, recent array<double>"
    return map_batches(
        series_df, fit_batch, ["days"], output_ddl, SERIES_PER_BATCH
    ).withColumn("cutoff", lit(cutoff))


def forecast_days(models_df: DataFrame, settings: ForecastSettings) -> DataFrame:
    """Return one row per model and forecast day. The floor is applied last, so it doesn't affect later steps."""

    def predict_batch(*model_columns: pa.Array) -> Iterator[tuple]:
        yield (
            autoregression.predict(
                *map(to_numpy, model_columns), settings.horizon_days
            ),
        )

    input_cols = ["intercept", "weights", "recent"]
    return (
        map_batches(
            models_df,
            predict_batch,
            input_cols,
            "predictions array<double>",
            SERIES_PER_BATCH,
        )
        .select(
            *SERIES_KEYS, "cutoff", posexplode("predictions").alias("offset", "raw")
        )
        .select(
            *SERIES_KEYS,
            (col("offset") + 1).alias("step"),
            date_add("cutoff", col("offset")).alias("ds"),
            replace_below(finite("raw"), settings.daily_floor, 0.0).alias("qty"),
        )
    )


def predict_next_day(latest_lags: Column, settings: ForecastSettings) -> Column:
    """Return a model row's floored prediction from an array of (`lag`, `qty`) structs. Missing lags count as 0."""
    terms = transform(
        latest_lags, lambda day: element_at("weights", day["lag"]) * day["qty"]
    )
    return replace_below(
        finite(col("intercept") + array_sum(terms)), settings.daily_floor, 0.0
    )


def compute_grid_errors(
    series_df: DataFrame,
    cutoff: date,
    lags: Sequence[int],
    penalties: Sequence[float],
    settings: ForecastSettings,
) -> DataFrame:
    """Replace `days` with `trials`, the daily forecast `mae` for each combination of `n_lags` and `penalty`."""
    n_days = replace(settings, lags=max(lags)).training_days(cutoff)

    def compute_mae(raw: np.ndarray, actual: np.ndarray) -> np.ndarray:
        return np.abs(np.where(raw < settings.daily_floor, 0.0, raw) - actual).mean(
            axis=1
        )

    def evaluate_batch(days: pa.ListArray) -> Iterator[tuple]:
        training, actual = np.hsplit(
            unpack_days(days, n_days + settings.horizon_days), [n_days]
        )
        forecasts = (
            raw
            for n_lags in lags
            for raw in _forecast_days(
                training, n_lags, penalties, settings.horizon_days
            )
        )
        yield (np.column_stack([compute_mae(raw, actual) for raw in forecasts]),)

    trials = (
        struct(
            lit(n_lags).alias("n_lags"),
            lit(penalty).alias("penalty"),
            col("errors")[index].alias("mae"),
        )
        for index, (n_lags, penalty) in enumerate(product(lags, penalties))
    )
    errors_df = map_batches(
        series_df, evaluate_batch, ["days"], "errors array<double>", SERIES_PER_BATCH
    )
    return errors_df.withColumn("trials", array(*trials)).drop("errors")
