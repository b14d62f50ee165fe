"""Queries for daily panels and series: date gap filling, train/test splits, a pooled model and percentile clamping."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sparecast.models import pooled_ridge
from sparecast.operators.band import clamp_from_anchor
from sparecast.operators.calendar import aggregate_daily
from sparecast.plans import panels
from sparecast.queries.defaults import CLAMP_ANCHOR, PANEL_TEST_FROM
from sparecast.session import new_scratch_path
from sparecast.sources.datasets import load_table
from sparecast.sources.tables import store


def daily_panel_regularized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each site's sales panel to one row per calendar day, with null values for missing days.

    Each site's calendar spans its own first to last date, and `is_gap` flags the inserted days. Exact duplicates
    are dropped, and distinct rows for the same day are summed.
    """
    return panels.regularize(load_table(spark, data_dir, "item_sales"))


def daily_panel_split(
    spark: SparkSession,
    data_dir: str,
    *,
    test_from: date = PANEL_TEST_FROM,
    output: str | None = None,
) -> DataFrame:
    """Split each site's daily panel by date into train and test sets, and summarise both.

    Daily rows are written to the `panel` table, partitioned by split, for charting. Missing and duplicate dates
    in the input rows are reported in the `irregular_days` table.
    """
    output = output or new_scratch_path(spark, "panel")
    item_sales = load_table(spark, data_dir, "item_sales")
    store(panels.irregular_days(item_sales), f"{output}/irregular_days")
    panel = store(
        panels.split_panel(item_sales, test_from),
        f"{output}/panel",
        partition_by=["split"],
    )
    return panels.summarise_splits(panel)


def panel_monthly_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide daily panels into a long table of monthly totals per site and item.

    `n_days` counts the days with an observed value, which distinguishes low sales from incomplete data. Months
    with no observed values are omitted.
    """
    return panels.compute_monthly_totals(load_table(spark, data_dir, "item_sales"))


def pooled_ridge_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    test_from: date = PANEL_TEST_FROM,
    output: str | None = None,
) -> DataFrame:
    """Fit one autoregressive model across all item series and backtest it one day ahead over the test period.

    Series are standardised so that one model fits all scales. Returns one row per test day preceded by 24 observed
    days, in original units. Each series' mean absolute error is written to the `series_errors` table.
    """
    output = output or new_scratch_path(spark, "pooled-ridge")
    keys = ["site_id", "item"]
    daily_sales = panels.unpivot_items(load_table(spark, data_dir, "item_sales"))
    predictions = store(
        pooled_ridge.backtest(daily_sales, keys, test_from), f"{output}/predictions"
    )
    store(
        pooled_ridge.compute_series_errors(predictions, keys), f"{output}/series_errors"
    )
    return predictions


def percentile_band_clamp(
    spark: SparkSession, data_dir: str, *, anchor: date = CLAMP_ANCHOR
) -> DataFrame:
    """Clamp each series from `anchor` onward between the 15th and 85th percentiles of the six days before `anchor`.

    This limits extreme values. Returns one row per series and day in the input; `qty` is unchanged for earlier
    days and for series with no values before the anchor.
    """
    daily_series = aggregate_daily(
        load_table(spark, data_dir, "clamp_series"), "series_id", ["qty"]
    )
    return clamp_from_anchor(daily_series, "series_id", anchor)
