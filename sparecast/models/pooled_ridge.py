"""Pooled ridge autoregression: a single model fitted across many standardised daily series.

Each task computes a partial Gram matrix and Spark sums them, so the driver only solves one small system.
"""

import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, datediff, lit, stddev_pop, when

from sparecast.functions import errors
from sparecast.models import autoregression
from sparecast.operators.batches import to_numpy


@dataclass(frozen=True)
class PooledModel:
    """The fitted intercept and the weights for lags 1, 2, and so on."""

    intercept: float
    weights: tuple[float, ...]


def standardise(
    daily_df: DataFrame, keys: Sequence[str], test_start: date
) -> DataFrame:
    """Add `standard`, the z-score of `qty` based on the series' `mean` and `scale`.

    Both statistics use only the days before `test_start`, and series without such days are dropped. `daily_df`
    has one non-null `qty` per key and day, so window partition size is bounded by the date range.
    """
    series_window = (
        Window.partitionBy(*keys)
        .orderBy("ds")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    training_qty = when(col("ds") < test_start, col("qty"))
    mean = avg(training_qty).over(series_window)
    stddev = stddev_pop(training_qty).over(series_window)
    return (
        daily_df.withColumns({"mean": mean, "scale": stddev})
        .filter(col("mean").isNotNull())
        .replace(0.0, 1.0, "scale")
        .withColumn("standard", (col("qty") - col("mean")) / col("scale"))
    )


def build_lagged_samples(
    standardised_df: DataFrame, keys: Sequence[str], lags: int
) -> DataFrame:
    """Keep rows preceded by `lags` consecutive days and add `values`, an array of `standard` and its lags."""
    window = Window.partitionBy(*keys).orderBy("ds")
    values = array(
        "standard", *(F.lag("standard", lag).over(window) for lag in range(1, lags + 1))
    )
    has_no_gap = datediff("ds", F.lag("ds", lags).over(window)) == lags
    return standardised_df.withColumns(
        {"values": values, "has_no_gap": has_no_gap}
    ).filter("has_no_gap")


def fit(samples_df: DataFrame, lags: int, penalty: float) -> PooledModel:
    """Fit the pooled model. If there are no samples, it predicts each series' mean."""
    size = lags + 2

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((size, size))
        for batch in batches:
            # Prepend a column of ones so the first row of the Gram matrix holds the count and the sums.
            values = np.insert(to_numpy(batch["values"]), 0, 1.0, axis=1)
            gram += values.T @ values
        yield pa.record_batch({"cell": np.arange(gram.size), "product": gram.ravel()})

    partial_gram_df = samples_df.select("values").mapInArrow(
        compute_partial_gram, "cell long, product double"
    )
    gram = np.zeros((size, size))
    for cell, product in partial_gram_df.groupBy("cell").sum("product").collect():
        gram.flat[cell] = product
    count, sums = max(gram[0, 0], 1), gram[0, 1:]
    scatter = gram[1:, 1:] - np.outer(sums, sums) / count
    [intercept], [weights] = autoregression.solve_ridge(
        sums[np.newaxis] / count, scatter[np.newaxis], penalty
    )
    return PooledModel(float(intercept), tuple(weights.tolist()))


def backtest(
    daily_df: DataFrame,
    keys: Sequence[str],
    test_start: date,
    lags: int = 24,
    penalty: float = 1.0,
) -> DataFrame:
    """Fit on the days before `test_start` and make one-step-ahead predictions from actuals for the rest."""
    training_df = standardise(daily_df.filter(col("ds") < test_start), keys, test_start)
    model = fit(build_lagged_samples(training_df, keys, lags), lags, penalty)
    # Include `lags` days of lookback so that `test_start` is the first day that can have a full set of lags.
    test_input_df = standardise(daily_df, keys, test_start).filter(
        col("ds") >= test_start - timedelta(days=lags)
    )
    terms = (col("values")[lag] * weight for lag, weight in enumerate(model.weights, 1))
    prediction = reduce(operator.add, terms, lit(model.intercept)) * col("scale") + col(
        "mean"
    )
    test_samples_df = build_lagged_samples(test_input_df, keys, lags)
    return test_samples_df.select(
        *keys, "ds", col("qty").alias("actual"), prediction.alias("prediction")
    )


def compute_series_errors(predictions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the number of test days and the mean absolute error per series from `backtest` output."""
    mae = errors.mae(col("actual"), col("prediction"))
    return predictions_df.groupBy(*keys).agg(
        F.count("*").alias("n_days"), mae.alias("mae")
    )
