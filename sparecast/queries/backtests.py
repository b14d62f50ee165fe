"""Queries that backtest the daily model's forecast accuracy."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sparecast.plans import alternatives, backtest
from sparecast.queries.defaults import HISTORY_START, RUN_DATE
from sparecast.settings import DEFAULT_SETTINGS, add_months
from sparecast.sources.datasets import load_table

ROLLING_CUTOFFS = 6


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "demand_history")


def _run_holdout(spark: SparkSession, data_dir: str, run_date: date) -> DataFrame:
    return backtest.holdout(
        _history(spark, data_dir), DEFAULT_SETTINGS.holdout_cutoff(run_date)
    )


def holdout_accuracy_by_month(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute holdout error metrics and error buckets for each monthly horizon.

    Returns one row per `horizon`. Percentage error is undefined for months without demand, so they are included
    in `wmape` and `mse` but excluded from `mape` and the bucket shares.
    """
    return backtest.accuracy_by_horizon(_run_holdout(spark, data_dir, run_date))


def holdout_accuracy_by_class(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute the weighted holdout error by quantity and price class, with subtotals.

    Shows which kinds of part the model forecasts well. Each series takes the classes of its latest order line,
    and `level` distinguishes subtotals from null classes.
    """
    history = _history(spark, data_dir)
    forecasts = backtest.holdout(history, DEFAULT_SETTINGS.holdout_cutoff(run_date))
    return backtest.accuracy_by_class(
        forecasts, backtest.get_latest_classes(history, HISTORY_START)
    )


def holdout_worst_series(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the ten series per warehouse with the largest absolute holdout error.

    This is the planners' review list. `abs_error` sums the monthly absolute errors, so over-forecasts and
    under-forecasts do not cancel out.
    """
    return backtest.find_worst_series(_run_holdout(spark, data_dir, run_date))


def holdout_limit_rules(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare holdout error and bias under the published cap and three alternative capping rules.

    Shows how much accuracy the cap costs. Returns one row per `rule` in `alternatives.evaluate_capping_rules`.
    A negative `bias` indicates under-forecasting.
    """
    return alternatives.evaluate_capping_rules(_run_holdout(spark, data_dir, run_date))


def holdout_vs_simple_forecasts(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare the model with the last-month, recent-mean, last-year and Croston baselines by demand pattern.

    Returns one row per `pattern` and `method`. Patterns and forecasts use only months before the holdout cutoff.
    """
    return alternatives.evaluate_baseline_forecasts(
        _run_holdout(spark, data_dir, run_date)
    )


def holdout_vs_standing_forecast(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare the holdout error of the model and the legacy planning system for each series.

    Only months with a standing forecast are compared, and series without any are excluded. `winner` is 'model',
    'standing' or 'tie'.
    """
    standing_forecasts = load_table(spark, data_dir, "standing_forecasts")
    return backtest.compare_with_standing(
        _history(spark, data_dir),
        standing_forecasts,
        DEFAULT_SETTINGS.holdout_cutoff(run_date),
    )


def sampled_forecast_win_rate(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Estimate the model's win rate against the legacy planning system from a 10% random sample of parts.

    Only sampled parts are fitted. Returns one row per sampled part with its total errors; `win_rate` is the same
    on every row.
    """
    standing_forecasts = load_table(spark, data_dir, "standing_forecasts")
    return backtest.estimate_win_rate(
        _history(spark, data_dir),
        standing_forecasts,
        DEFAULT_SETTINGS.holdout_cutoff(run_date),
    )


def rolling_origin_backtest(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute forecast error by horizon for the six monthly cutoffs ending at the holdout cutoff.

    Multiple cutoffs smooth out the noise of a single holdout. Returns one row per `cutoff` and `horizon`,
    covering the series with order lines before that cutoff.
    """
    latest_cutoff = DEFAULT_SETTINGS.holdout_cutoff(run_date)
    cutoffs = [
        add_months(latest_cutoff, -months_back)
        for months_back in range(ROLLING_CUTOFFS)
    ]
    return backtest.backtest_rolling_origin(_history(spark, data_dir), cutoffs)


def ridge_grid_search(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute each series' daily holdout error for nine combinations of lags and penalty, and flag the best.

    Returns one row per series and combination; `mae` is null where the model diverged. Each series has exactly
    one `is_best` row, with ties broken by fewer lags, then by higher penalty.
    """
    return backtest.grid_search(
        _history(spark, data_dir), DEFAULT_SETTINGS.holdout_cutoff(run_date)
    )
