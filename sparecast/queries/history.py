"""Queries that validate, profile and reshape the order-line history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sparecast.jobs.ingest import validate_history
from sparecast.jobs.part_lookup import look_up_parts, store_history
from sparecast.operators.launches import most_launched_parts
from sparecast.operators.part_lists import PartList
from sparecast.operators.splits import split_by_time
from sparecast.plans import history, history_profile, wide_panel
from sparecast.queries.defaults import HISTORY_START, RUN_DATE
from sparecast.session import new_scratch_path
from sparecast.settings import DEFAULT_SETTINGS
from sparecast.sources.datasets import load_table
from sparecast.sources.tables import FileTable


def _load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "demand_history")


def history_validation(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Split order lines into clean and quarantine tables, and count them by warehouse and status.

    A line's `status` is the first match among 'not_flagged', 'bad_date', 'missing_key' and 'too_early', or
    'usable' if none applies. `n_repeats` counts exact duplicates.
    """
    return validate_history(
        _load_history(spark, data_dir),
        HISTORY_START,
        output or new_scratch_path(spark, "validation"),
    )


def history_part_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per part, for sizing and partitioning a forecast run.

    Includes both flagged and unflagged lines, and treats null as a single part. A line is recent if its date key
    is greater than the history start, even if the key is not a valid date.
    """
    return history_profile.count_rows_by_part(
        _load_history(spark, data_dir), HISTORY_START
    )


def history_part_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    parts: PartList | None = None,
    output: str | None = None,
) -> DataFrame:
    """Store the full history for lookups by part, then read back the recent order lines for `parts`.

    Defaults to the two parts with the most new launches. Lines with a date key greater than the history start are
    returned unchanged, flagged or not. Use `look_up_parts` on `history_by_part` for further lookups.
    """
    path = f"{output or new_scratch_path(spark, 'lookup')}/history_by_part"
    store_history(_load_history(spark, data_dir), path)
    parts = (
        most_launched_parts(load_table(spark, data_dir, "launch_actuals"), 2)
        if parts is None
        else parts
    )
    return look_up_parts(spark, path, parts, HISTORY_START)


def approx_heavy_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter parts that account for at least 0.1% of recent order lines.

    These parts skew any workload partitioned by part. A sketch identifies them, and their `estimated_rows` are
    then counted exactly.
    """
    return history_profile.find_heavy_hitter_parts(
        _load_history(spark, data_dir), HISTORY_START
    )


def approx_demand_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order-line quantity quartiles per quantity class and demand stream.

    Includes every line with a finite quantity, regardless of flag or date. Count, minimum and maximum are exact.
    """
    return history_profile.estimate_line_size_quartiles(_load_history(spark, data_dir))


def approx_active_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of active parts and series per warehouse and month, with totals.

    Useful for sizing a run with a single scan; estimates are usually within 2% of the exact counts. A null
    warehouse or month marks a total across that dimension.
    """
    return history_profile.estimate_active_counts(
        _load_history(spark, data_dir), HISTORY_START
    )


def demand_sparsity_profile(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Profile the sparsity of each daily series to show where a daily model has little training signal.

    A demand day is a day before the cutoff with a nonzero total. Returns each series' demand day count, first and
    last demand date, mean demand size, mean demand interval and longest run of zero-demand days.
    """
    return history_profile.compute_sparsity(
        _load_history(spark, data_dir), HISTORY_START, DEFAULT_SETTINGS.cutoff(run_date)
    )


def demand_pattern_classes(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Classify each series as smooth, erratic, intermittent, lumpy or rare to guide model selection.

    `pattern` is derived from the average demand interval in months and the squared coefficient of variation of
    demand sizes. A series with demand in fewer than two months is 'rare'.
    """
    return history.classify_demand_patterns(
        _load_history(spark, data_dir), HISTORY_START, DEFAULT_SETTINGS.cutoff(run_date)
    )


def series_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each series' underscore-delimited label for round-trip failures and collisions.

    Downstream tools split these labels on underscores. `round_trips` is false if that does not recover the
    original keys, and `n_same_label` is greater than 1 if labels collide.
    """
    return history_profile.audit_labels(_load_history(spark, data_dir), HISTORY_START)


def key_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that differ from a more frequent key only in case, character width or whitespace.

    Such variants split a series' demand. Returns one row per `key` column and variant `spelling`, with its
    `usual_spelling`. Keys are not merged; the report is for correcting the source data.
    """
    return history_profile.find_key_variants(
        _load_history(spark, data_dir), HISTORY_START
    )


def late_arrival_restatement(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Measure how late-arriving order lines change each warehouse's monthly demand in the training period.

    Returns one row per warehouse and closed month with late arrivals, after deduplicating bookings. `change` is
    the late quantity as a fraction of the original quantity.
    """
    arrivals = load_table(spark, data_dir, "demand_arrivals")
    cutoff = DEFAULT_SETTINGS.cutoff(run_date)
    return history_profile.compute_restatement(
        _load_history(spark, data_dir), arrivals, HISTORY_START, cutoff
    )


def daily_demand_zero_filled(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each series' zero-filled daily demand through the cutoff, labelled with a train/test split.

    All series share one calendar, even those with only later order lines. `split` is 'test' from the holdout
    cutoff onward.
    """
    cutoff = DEFAULT_SETTINGS.cutoff(run_date)
    test_from = DEFAULT_SETTINGS.holdout_cutoff(run_date)
    daily_demand = history.zero_fill_daily_demand(
        _load_history(spark, data_dir), HISTORY_START, cutoff
    )
    return daily_demand.withColumn("split", split_by_time(col("ds"), test_from))


def monthly_demand_history(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each series' zero-filled monthly demand before the cutoff, with its forecast cap.

    Months without order lines are 0, and values are not rounded. `cap` is three standard deviations of the
    series' monthly demand; the mean is not added.
    """
    return history.build_monthly_history_with_cap(
        _load_history(spark, data_dir), DEFAULT_SETTINGS.cutoff(run_date)
    )


def demand_stream_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot daily demand per part and warehouse to one column per demand stream.

    Only days with order lines are included. Streams with an unrecognised name or spelling are summed into
    `other_streams`, so no demand is dropped.
    """
    return history.pivot_by_stream(_load_history(spark, data_dir), HISTORY_START)


def launch_curves_from_history(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Derive the first six months of demand per part and warehouse from the order lines.

    `launch_month` is the first month with a nonzero total across streams, and `m1` is that month's demand.
    Months from the cutoff onward are null.
    """
    return history.build_launch_curves(
        _load_history(spark, data_dir), HISTORY_START, DEFAULT_SETTINGS.cutoff(run_date)
    )


def series_wide_panel(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Export zero-filled daily demand as CSV sheets with one row per day and one named column per series.

    Returns one row per sheet and day, with the sheet's column labels and quantities as arrays.
    To get a few selected series as separate DataFrame columns, use `wide_panel.pivot_by_series`.
    """
    output = output or new_scratch_path(spark, "wide-panel")
    sheets = wide_panel.SeriesSheets.deal(
        _load_history(spark, data_dir), HISTORY_START, DEFAULT_SETTINGS.cutoff(run_date)
    )
    FileTable(spark, f"{output}/sheets").replace(sheets.csv_files())
    return sheets.day_rows()
