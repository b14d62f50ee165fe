"""Row-level forecast errors and aggregate accuracy metrics.

Where an aggregate accepts `weight`, it is the number of (actual, forecast) pairs that the row represents.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, try_divide, when

from sparecast.functions.numbers import zero_if_null

# Edges, labels and report columns of the left-closed percentage error buckets.
BUCKET_EDGES = (0.0, 0.1, 0.3, 0.5, 1.0, 100000.0)
BUCKET_LABELS = ("0-10%", "10%-30%", "30%-50%", "50%-100%", ">100%")
SHARE_COLUMNS = (
    "share_0_10",
    "share_10_30",
    "share_30_50",
    "share_50_100",
    "share_over_100",
)


def percentage_error(actual: Column, forecast: Column) -> Column:
    """Return |forecast - actual| / actual as a fraction: negative for net returns, null for zero demand."""
    return try_divide(F.abs(forecast - actual), actual)


def error_bucket(error: Column) -> Column:
    """Return the error's bucket label, or null if it falls outside all buckets."""
    bucket = when(error < BUCKET_EDGES[0], None)
    for upper_edge, label in zip(BUCKET_EDGES[1:], BUCKET_LABELS):
        bucket = bucket.when(error < upper_edge, label)
    return bucket


def count_pairs(condition: Column, weight: Column | int = 1) -> Column:
    """Count the (actual, forecast) pairs that satisfy `condition`."""
    return zero_if_null(F.sum(when(condition, weight)))


def mape(error: Column, weight: Column | int = 1) -> Column:
    """Return the mean of the non-null percentage errors."""
    return try_divide(F.sum(error * weight), count_pairs(error.isNotNull(), weight))


def wmape(actual: Column, forecast: Column, weight: Column | int = 1) -> Column:
    """Return total absolute error divided by total absolute demand, or null if there is no demand."""
    return try_divide(
        F.sum(F.abs(forecast - actual) * weight), F.sum(F.abs(actual) * weight)
    )


def bias(actual: Column, forecast: Column) -> Column:
    """Return total error divided by total absolute demand: positive for over-forecasts, null if there is no demand."""
    return try_divide(F.sum(forecast - actual), F.sum(F.abs(actual)))


def mse(actual: Column, forecast: Column) -> Column:
    """Return the mean squared error over rows where both values are non-null."""
    return avg((forecast - actual) * (forecast - actual))


def mae(actual: Column, forecast: Column) -> Column:
    """Return the mean absolute error over rows where both values are non-null."""
    return avg(F.abs(forecast - actual))


def bucket_shares(bucket: Column, weight: Column | int = 1) -> list[Column]:
    """Return each bucket's share of the pairs with a non-null bucket, aliased to `SHARE_COLUMNS`."""
    n_bucketed = count_pairs(bucket.isNotNull(), weight)
    return [
        try_divide(count_pairs(bucket == label, weight), n_bucketed).alias(name)
        for label, name in zip(BUCKET_LABELS, SHARE_COLUMNS)
    ]
