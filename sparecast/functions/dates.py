"""Numeric date keys and calendar fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    dayofmonth,
    dayofyear,
    make_date,
    quarter,
    weekday,
    weekofyear,
    when,
)

# Monday is day 0 of the week, and weeks are ISO weeks.
CALENDAR_FIELDS = {
    "day_of_month": dayofmonth,
    "day_of_year": dayofyear,
    "day_of_week": weekday,
    "month": F.month,
    "week": weekofyear,
    "quarter": quarter,
}


def _split_date_key(date_key: Column) -> tuple[Column, Column, Column]:
    """Extract year, month and day arithmetically to avoid string formatting and parsing in the largest scan."""
    return (
        (date_key / 10000).cast("int"),
        (date_key / 100).cast("int") % 100,
        date_key % 100,
    )


def is_valid_date_key(date_key: Column) -> Column:
    """Check whether a number is a valid eight-digit yyyyMMdd date. Returns false for null."""
    year, month, day = _split_date_key(date_key)
    is_leap_year = (year % 4 == 0) & ((year % 100 != 0) | (year % 400 == 0))
    last_day = (
        when(month == 2, 28 + is_leap_year.cast("int"))
        .when(month.isin(4, 6, 9, 11), 30)
        .otherwise(31)
    )
    return (
        date_key.isNotNull()
        & year.between(1000, 9999)
        & month.between(1, 12)
        & day.between(1, last_day)
    )


def parse_date_key(date_key: Column) -> Column:
    """Convert a yyyyMMdd number to a date. The key must have passed `is_valid_date_key`."""
    return make_date(*_split_date_key(date_key))


def month_key_label(month_key: Column) -> Column:
    """Format a yyyyMM number as yyyy-MM, or return null if it is not a valid six-digit month key."""
    is_valid = month_key.between(100001, 999912) & (month_key % 100).between(1, 12)
    digits = month_key.cast("string")
    return when(is_valid, concat_ws("-", digits.substr(1, 4), digits.substr(5, 2)))


def year_and_month(date_col: Column | str) -> tuple[Column, Column]:
    """Extract the `year` and `month` columns from a date."""
    return F.year(date_col).alias("year"), F.month(date_col).alias("month")


def calendar_fields(date_col: Column | str) -> dict[str, Column]:
    """Extract the `CALENDAR_FIELDS` from a date or timestamp, keyed by name."""
    return {name: extract(date_col) for name, extract in CALENDAR_FIELDS.items()}
