"""Column expressions for cleaning, clamping, rounding and aggregating numeric values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    floor,
    get,
    lit,
    rint,
    size,
    sqrt,
    try_divide,
    when,
)


def finite(value: Column | str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    value = col(value) if isinstance(value, str) else value
    return when(F.abs(value) < math.inf, value)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def round_half_even(value: Column, digits: int = 2) -> Column:
    """Round the binary floating-point value as NumPy does: 1.015 gives 1.01, whereas `bround` gives 1.02."""
    scale = 10.0**digits
    # Adding zero turns -0.0 into 0.0.
    return rint(value * scale) / scale + 0.0


def replace_below(value: Column, threshold: float, replacement: float) -> Column:
    """Replace values below `threshold` with `replacement`, preserving nulls."""
    return when(value < threshold, replacement).otherwise(value)


def cap_at(value: Column, cap: Column) -> Column:
    """Limit `value` to at most `cap`, including NaN and infinity. A null cap is ignored."""
    return when(value > cap, cap).otherwise(value)


def clamp(value: Column, low: Column, high: Column) -> Column:
    """Clamp `value` to `[low, high]`. Null values are preserved and null bounds are ignored."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def interpolate(lower: Column, upper: Column, rank: Column) -> Column:
    """Linearly interpolate at a fractional `rank` between the values at the adjacent integer ranks."""
    return lower + (upper - lower) * (rank - floor(rank))


def sorted_quantile(values: Column, quantile: float) -> Column:
    """Return the linearly interpolated quantile of an ascending array without nulls, or null if it is empty."""
    rank = (size(values) - 1) * quantile
    lower, upper = (
        get(values, round_fn(rank).cast("int")) for round_fn in (floor, ceil)
    )
    return interpolate(lower, upper, rank)


def array_sum(values: Column | str) -> Column:
    """Return the sum of an array's non-null values, or 0 if there are none."""
    return aggregate(values, lit(0.0), lambda acc, value: acc + zero_if_null(value))


def array_mean(values: Column | str) -> Column:
    """Return the mean of an array without nulls, or null if it is empty."""
    return try_divide(array_sum(values), size(values))


def array_stddev(values: Column) -> Column:
    """Return the sample standard deviation of an array without nulls, or null for fewer than two values.

    Values are shifted by the first element so that a constant array gives exactly 0.
    """
    first, count = get(values, 0), size(values)
    total = aggregate(values, lit(0.0), lambda acc, value: acc + (value - first))
    sum_squares = aggregate(
        values, lit(0.0), lambda acc, value: acc + (value - first) * (value - first)
    )
    return sqrt(try_divide(sum_squares - try_divide(total * total, count), count - 1))
