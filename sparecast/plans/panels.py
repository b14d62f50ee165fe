"""Calendar filling, time-based splits and unpivoting for the wide daily sales panel of each site."""

import operator
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from sparecast.functions.dates import year_and_month
from sparecast.operators.calendar import aggregate_daily, fill_calendar
from sparecast.operators.splits import split_by_time
from sparecast.schemas import ITEM_COLUMNS


def regularize(item_sales: DataFrame) -> DataFrame:
    """Return one row per day from each site's first date to its last. Missing days get nulls rather than 0."""
    return fill_calendar(
        aggregate_daily(item_sales, "site_id", ITEM_COLUMNS), ["site_id"]
    )


def split_panel(item_sales: DataFrame, test_start: date) -> DataFrame:
    """Regularize the panels and label each day with its time-based `split`."""
    return regularize(item_sales).withColumn(
        "split", split_by_time(col("ds"), test_start)
    )


def summarise_splits(panel: DataFrame) -> DataFrame:
    """Return the date range and counts of days, gaps and nulls per site and split of a `split_panel` result."""
    null_count = reduce(
        operator.add, (count_if(col(item).isNull()) for item in ITEM_COLUMNS)
    )
    return panel.groupBy("site_id", "split").agg(
        F.min("ds").alias("first_ds"),
        F.max("ds").alias("last_ds"),
        count("*").alias("n_days"),
        count_if("is_gap").alias("n_gap_days"),
        null_count.alias("n_missing_cells"),
    )


def irregular_days(item_sales: DataFrame) -> DataFrame:
    """Return each site's null and duplicate dates, with their row counts."""
    is_null_date = col("ds").isNull()
    counts = item_sales.groupBy("site_id", "ds").agg(count("*").alias("n_rows"))
    issue = when(is_null_date, "no_day").otherwise("repeated_day")
    return counts.filter(is_null_date | (col("n_rows") > 1)).withColumn("issue", issue)


def unpivot_items(item_sales: DataFrame) -> DataFrame:
    """Unpivot the panels to long format: one row per site, `item` and day with a non-null `qty`."""
    unpivoted = aggregate_daily(item_sales, "site_id", ITEM_COLUMNS).unpivot(
        ["site_id", "ds"], [*ITEM_COLUMNS], "item", "qty"
    )
    return unpivoted.filter(col("qty").isNotNull())


def compute_monthly_totals(item_sales: DataFrame) -> DataFrame:
    """Compute the total quantity and number of days with data per site, item and month."""
    grouped = unpivot_items(item_sales).groupBy(
        "site_id", "item", *year_and_month("ds")
    )
    return grouped.agg(
        F.sum("qty").alias("qty"), count("*").cast("int").alias("n_days")
    )
