"""Accuracy reports for supplier forecasts of months 2 to 6 of newly launched parts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    posexplode,
    when,
)

from sparecast.functions import errors
from sparecast.functions.dates import month_key_label
from sparecast.functions.numbers import finite
from sparecast.operators.launches import (
    IMPUTED,
    OBSERVED,
    SCORED_MONTHS,
    Policy,
    distinct_pairs,
    every_pair,
    scored_pairs,
)
from sparecast.operators.pairs import pair_with_quantiles
from sparecast.operators.statistics import estimate_weighted_quantiles
from sparecast.schemas import LAUNCH_KEYS, LAUNCH_MONTH_COLUMNS
from sparecast.session import single_row

ERROR_PERCENTILES = {"p50": 0.5, "p85": 0.85, "p99": 0.99}


def compute_accuracy(
    actuals: DataFrame, forecasts: DataFrame, policy: Policy
) -> DataFrame:
    """Compute MAPE and error bucket shares for each of months 2 to 6.

    Pairs with zero actual demand would make the mean infinite, so they are excluded and counted separately.
    """
    error, weight = col("error"), col("weight")
    # Null placeholder rows keep months without pairs in the report and do not affect the aggregates.
    month_spine = single_row(actuals.sparkSession).select(
        explode(lit(list(SCORED_MONTHS))).alias("month_no")
    )
    return (
        scored_pairs(actuals, forecasts, policy)
        .unionByName(month_spine, allowMissingColumns=True)
        .groupBy("month_no")
        .agg(
            errors.count_pairs(error.isNotNull(), weight).alias("n_scored"),
            errors.count_pairs(col("actual") == 0, weight).alias("n_zero_actual"),
            errors.mape(error, weight).alias("mape"),
            *errors.bucket_shares(col("bucket"), weight),
        )
    )


def wmape_by_cohort(actuals: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Compute WMAPE on observed actuals per launch-month cohort and month since launch."""
    actual = col("actual")
    forecast = col("forecast")
    weight = col("weight")
    cohort = coalesce(month_key_label(col("launch_month")), lit("unknown"))
    return (
        scored_pairs(actuals, forecasts, OBSERVED)
        .groupBy(cohort.alias("cohort"), "month_no")
        .agg(
            F.sum(weight).alias("n_pairs"),
            F.sum(actual * weight).alias("actual_qty"),
            F.sum(forecast * weight).alias("forecast_qty"),
            errors.wmape(actual, forecast, weight).alias("wmape"),
        )
    )


def estimate_error_percentiles(actuals: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Estimate the median and tail percentiles of the percentage error on observed actuals, per month."""
    pairs = scored_pairs(actuals, forecasts, OBSERVED, pair_with_quantiles).filter(
        col("error").isNotNull()
    )
    return estimate_weighted_quantiles(
        pairs, ["month_no"], "error", "weight", ERROR_PERCENTILES
    )


def errors_by_part(actuals: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Return each pair and month with its values before imputation, and its error and bucket under both policies."""
    return _with_errors(every_pair(actuals, forecasts))


def count_errors(actuals: DataFrame, forecasts: DataFrame) -> DataFrame:
    """The distinct rows of `errors_by_part`, each with its `n_pairs`."""
    return _with_errors(distinct_pairs(actuals, forecasts))


def _with_errors(pairs: DataFrame) -> DataFrame:
    def compute_error(policy: Policy) -> Column:
        pct_error = errors.percentage_error(
            policy.actual(col("actual")), policy.forecast(col("forecast"))
        )
        return when(policy.scores(col("is_matched")), pct_error)

    policies = {"imputed": IMPUTED, "observed": OBSERVED}
    return (
        pairs.withColumns(
            {
                f"{name}_error": compute_error(policy)
                for name, policy in policies.items()
            }
        )
        .withColumns(
            {
                f"{name}_bucket": errors.error_bucket(col(f"{name}_error"))
                for name in policies
            }
        )
        .drop("is_matched")
    )


def unpivot_launches(actuals: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Unpivot actuals and forecasts to one row per finite value, aligned by month since launch."""

    def unpivot(df: DataFrame, source: str, first_month: int) -> DataFrame:
        exploded = df.select(
            "*", posexplode(array(*LAUNCH_MONTH_COLUMNS)).alias("index", "qty")
        )
        return exploded.withColumns(
            {"source": lit(source), "month_no": col("index") + first_month}
        )

    labelled_actuals = actuals.withColumn(
        "launch_label", month_key_label(col("launch_month"))
    )
    return (
        unpivot(labelled_actuals, "actual", 1)
        .unionByName(unpivot(forecasts, "forecast", 2), allowMissingColumns=True)
        .filter(finite("qty").isNotNull())
        .select("source", *LAUNCH_KEYS, "lifecycle", "launch_label", "month_no", "qty")
    )


def find_invalid_launch_months(actuals: DataFrame) -> DataFrame:
    """Return the `launch_month` values that are null or not a valid yyyyMM, with their row counts."""
    invalid_rows = actuals.filter(month_key_label(col("launch_month")).isNull())
    return invalid_rows.groupBy("launch_month").agg(count("*").alias("n_rows"))
