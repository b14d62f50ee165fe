"""Queries that evaluate a supplier's forecasts for newly launched parts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sparecast.operators.launches import IMPUTED, OBSERVED, coverage
from sparecast.plans import launch, launch_replay
from sparecast.queries.defaults import RUN_DATE
from sparecast.session import new_scratch_path
from sparecast.settings import DEFAULT_SETTINGS
from sparecast.sources.datasets import load_table
from sparecast.sources.tables import store


def _load_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "launch_actuals"), load_table(
        spark, data_dir, "launch_forecasts"
    )


def _load_and_audit_inputs(
    spark: SparkSession, data_dir: str, output: str
) -> tuple[DataFrame, DataFrame]:
    """Load actuals and forecasts, and report invalid launch months without dropping their rows."""
    actuals, forecasts = _load_inputs(spark, data_dir)
    store(
        launch.find_invalid_launch_months(actuals), f"{output}/impossible_launch_months"
    )
    return actuals, forecasts


def launch_long_table(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Unpivot actuals and forecasts and store them as one long table, aligned by month since launch.

    Returns one row per finite monthly value, with `source` set to 'actual' or 'forecast'. Invalid launch months
    are reported in the `impossible_launch_months` table.
    """
    output = output or new_scratch_path(spark, "launch")
    return store(
        launch.unpivot_launches(*_load_and_audit_inputs(spark, data_dir, output)),
        f"{output}/launch_values",
    )


def launch_accuracy_imputed(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Score supplier forecasts for months 2 to 6, imputing 1 for missing actuals and missing or very small forecasts.

    Returns one row per month, with the mean percentage error and the share of each error bucket. Only new parts
    are included, and launches without any forecast are not scored.
    """
    inputs = _load_and_audit_inputs(
        spark, data_dir, output or new_scratch_path(spark, "launch")
    )
    return launch.compute_accuracy(*inputs, IMPUTED)


def launch_accuracy_observed(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Score supplier forecasts for months 2 to 6 against observed actuals only, imputing 1 for missing forecasts.

    The output has the same layout as `launch_accuracy_imputed`. Here, launches without any forecast count against
    the supplier, and very small forecasts are left unchanged.
    """
    inputs = _load_and_audit_inputs(
        spark, data_dir, output or new_scratch_path(spark, "launch")
    )
    return launch.compute_accuracy(*inputs, OBSERVED)


def launch_errors_by_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each new part's monthly error and error bucket under both missing-value policies, side by side.

    Use this to drill down from the accuracy reports to individual launches. Each actuals row joins to every
    forecast row with the same key, so duplicate join keys fan out.
    """
    return launch.errors_by_part(*_load_inputs(spark, data_dir))


def launch_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct rows of `launch_errors_by_part` with their `n_pairs`, for launches whose rows are often repeated."""
    return launch.count_errors(*_load_inputs(spark, data_dir))


def launch_model_vs_supplier(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare supplier forecasts for months 2 to 6 with the production model run as of the end of the launch month.

    Returns one row per launch up to the run date's month that has observed actuals and a series with prior demand.
    Errors are sums of absolute differences over the actual/forecast pairs in `launch_accuracy_observed`.
    """
    history = load_table(spark, data_dir, "demand_history")
    return launch_replay.compare_model_with_supplier(
        history, *_load_inputs(spark, data_dir), DEFAULT_SETTINGS.cutoff(run_date)
    )


def launch_wmape_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the supplier's demand-weighted error (WMAPE) by launch month and month since launch.

    Unlike MAPE, this is not dominated by low-volume parts. Only observed actuals are included, and invalid
    launch months are grouped into the 'unknown' cohort.
    """
    return launch.wmape_by_cohort(*_load_inputs(spark, data_dir))


def approx_launch_error_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of the supplier's errors, which are robust to a few outliers.

    Returns one row per month with errors, scored as in `launch_accuracy_observed`. `n` is exact, and each
    estimate has a rank error of at most 0.5%.
    """
    return launch.estimate_error_percentiles(*_load_inputs(spark, data_dir))


def launch_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag launches without a forecast, forecasts without a launch, and duplicate keys that inflate the reports.

    Returns one row per part and warehouse in either table. `n_pairs` is its weight in the imputed report, and
    `status` is 'no_forecast', 'no_actual', 'repeated' or 'matched'.
    """
    return coverage(*_load_inputs(spark, data_dir))
