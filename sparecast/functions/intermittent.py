"""Intermittent demand classification and forecasting over arrays of consecutive periods."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_prepend,
    get,
    transform,
    when,
    zip_with,
)

from sparecast.functions.numbers import (
    array_mean,
    array_stddev,
    zero_if_null,
    round_half_even,
)

# Inclusive thresholds for infrequent and highly variable demand, respectively (Syntetos, Boylan and Croston 2005).
ADI_THRESHOLD = 1.32
CV_SQUARED_THRESHOLD = 0.49

# The weight of the latest demand in Croston's smoothing.
CROSTON_SMOOTHING = 0.1


def demand_sizes(periods: Column | str) -> Column:
    """Return the quantities of the periods with positive demand. Net returns do not count as demand."""
    return F.filter(periods, lambda qty: qty > 0)


def demand_intervals(periods: Column | str) -> Column:
    """Return the inter-demand intervals in periods. The first is measured from the start of the series."""
    positions = array_compact(
        transform(periods, lambda qty, index: when(qty > 0, index + 1))
    )
    return array_compact(
        zip_with(positions, array_prepend(positions, 0), lambda curr, prev: curr - prev)
    )


def size_cv_squared(sizes: Column) -> Column:
    """Return the squared coefficient of variation of `demand_sizes`, or null for fewer than two values.

    The result is rounded so that floating-point error cannot misclassify integer quantities whose value lies exactly
    on a threshold.
    """
    return round_half_even(F.pow(array_stddev(sizes) / array_mean(sizes), 2), 9)


def demand_pattern(mean_interval: Column, cv_squared: Column) -> Column:
    """Classify demand as 'smooth', 'erratic' (variable), 'intermittent' (infrequent) or 'lumpy' (both).

    Returns 'rare' if `cv_squared` is null.
    """
    is_infrequent = mean_interval >= ADI_THRESHOLD
    is_variable = cv_squared >= CV_SQUARED_THRESHOLD
    return (
        when(cv_squared.isNull(), "rare")
        .when(is_infrequent & is_variable, "lumpy")
        .when(is_infrequent, "intermittent")
        .when(is_variable, "erratic")
        .otherwise("smooth")
    )


def croston_rate(
    sizes: Column, intervals: Column, smoothing: float = CROSTON_SMOOTHING
) -> Column:
    """Estimate demand per period as smoothed size / smoothed interval (Croston 1972), or 0 if there is no demand.

    Applies the Syntetos and Boylan (2005) correction for the ratio's upward bias.
    """

    def smooth(values: Column) -> Column:
        initial_level = get(values, 0).cast("double")
        return aggregate(
            values,
            initial_level,
            lambda level, value: level + smoothing * (value - level),
        )

    return zero_if_null((1 - smoothing / 2) * smooth(sizes) / smooth(intervals))
