"""Views and profiles of the monthly demand per part."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_repeat,
    bool_or,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    inline,
    lead,
    lit,
    months_between,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    trunc,
    when,
)

from sparecast.functions.numbers import finite, zero_if_null
from sparecast.operators.groups import GroupedRows
from sparecast.operators.joins import broadcast_if_small
from sparecast.operators.monthly import (
    SEGMENT_KEYS,
    get_first_demand_periods,
    has_demand,
    is_on_or_after_first_period,
    filter_monthly_rows,
    placed_rows,
    period_sort_order,
    group_trimmed_rows,
    trim_leading_zeros,
)
from sparecast.operators.statistics import describe
from sparecast.session import single_row

CLASS_COLUMNS = (
    "freq_class",
    "price_class",
    "qty_class",
    "is_slow_mover",
    "has_substitute",
)


def build_trimmed_series(part_demand: DataFrame | GroupedRows) -> DataFrame:
    """Return each part's rows from its first demand onward, numbered from 1. `n_trimmed` counts the dropped rows."""
    numbered = (
        group_trimmed_rows(
            part_demand, n_trimmed=count_if(~is_on_or_after_first_period())
        )
        .numbered(period_sort_order())
        .rows()
    )
    position = col("position").cast("int")
    n_trimmed = col("n_trimmed").cast("int")
    return numbered.select(
        "part_id", position, "period_start", "qty", *SEGMENT_KEYS, n_trimmed
    )


def preview(part_demand: DataFrame, n_rows: int = 5) -> DataFrame:
    """Return the first `n_rows` trimmed rows, ordered by part and period. They span at most `n_rows` parts."""
    valid_rows = placed_rows(part_demand)
    sort_order = ["part_id", *period_sort_order()]
    first_parts = broadcast(
        get_first_demand_periods(valid_rows).orderBy("part_id").limit(n_rows)
    )
    first_rows = (
        valid_rows.join(first_parts, "part_id")
        .filter(is_on_or_after_first_period())
        .orderBy(*sort_order)
        .limit(n_rows)
    )
    row_no = row_number().over(Window.orderBy(*sort_order))
    return first_rows.select(
        row_no.alias("row_no"), "part_id", "period_start", "qty", *SEGMENT_KEYS
    )


def repeated_periods(part_demand: DataFrame | GroupedRows) -> DataFrame:
    """Find duplicate periods per part. Lags are row-based, so each duplicate shifts them."""
    if isinstance(part_demand, GroupedRows):
        return part_demand.transform(repeated_periods).rows()
    counts = (
        placed_rows(part_demand)
        .groupBy("part_id", "period_start")
        .agg(count("*").alias("n_rows"))
    )
    return counts.filter(col("n_rows") > 1)


def find_missing_months(part_demand: DataFrame) -> DataFrame:
    """Find each run of missing months in a part's trimmed series. Lags are row-based, so each gap shifts them."""
    month = col("month")
    months = (
        trim_leading_zeros(part_demand)
        .select("part_id", trunc("period_start", "month").alias("month"))
        .distinct()
    )
    next_observed_month = lead(month).over(Window.partitionBy("part_id").orderBy(month))
    n_missing = months_between(next_observed_month, month).cast("int") - 1
    gaps = months.select(
        "part_id",
        add_months(month, 1).alias("first_missing"),
        n_missing.alias("n_missing"),
    )
    return gaps.filter(col("n_missing") > 0)


def summarise_parts(part_demand: DataFrame) -> DataFrame:
    """Compute per part, including null: `n_rows`, whether any row `is_monthly`, and the `first_period` with monthly demand."""
    is_monthly = col("period_type") == "month"
    by_part = part_demand.withColumn("qty", finite("qty")).groupBy("part_id")
    return by_part.agg(
        count("*").alias("n_rows"),
        bool_or(is_monthly).alias("is_monthly"),
        F.min(when(is_monthly & has_demand(), col("period_start"))).alias(
            "first_period"
        ),
    )


def input_counts(summaries: DataFrame) -> DataFrame:
    """Aggregate `summarise_parts` to one row of total `n_rows` and distinct `n_monthly_parts`, counting null as one part."""
    return summaries.agg(
        zero_if_null(F.sum("n_rows")).alias("n_rows"),
        count_if("is_monthly").alias("n_monthly_parts"),
    )


def profile_demand(part_demand: DataFrame, summaries: DataFrame) -> DataFrame:
    """Compute summary statistics for demand by quantity class and substitution flag, and for part history lengths.

    The quantity class section uses all monthly rows; the other sections use the trimmed rows. Given the output
    of `summarise_parts`, all three are aggregated in a single pass.
    """
    qty = col("qty")
    n_known = col("n_known")
    is_history_length = col("section") == "history_length"

    def build_entry(section: str, label: Column, value: Column) -> Column:
        return struct(
            lit(section).alias("section"), label.alias("label"), value.alias("value")
        )

    entries = array(
        build_entry("qty_class", col("qty_class"), qty),
        build_entry(
            "has_substitute",
            when(is_on_or_after_first_period(), col("has_substitute")),
            qty,
        ),
        build_entry(
            "history_length",
            when(is_on_or_after_first_period(), col("part_id")),
            lit(None),
        ),
    )
    first_periods = broadcast_if_small(summaries.select("part_id", "first_period"))
    rows = (
        filter_monthly_rows(part_demand)
        .join(first_periods, "part_id", "left")
        .select(qty, inline(entries))
    )
    counts = (
        rows.dropna(subset="label")
        .groupBy("section", "label", "value")
        .agg(count(qty).alias("n_known"))
    )
    weighted_values = counts.select(
        "section",
        when(is_history_length, "all").otherwise(col("label")).alias("label"),
        when(is_history_length, n_known).otherwise(col("value")).alias("value"),
        when(is_history_length, 1).otherwise(n_known).alias("weight"),
    )
    # The null placeholder doesn't affect the statistics, but keeps the section in the report when no part has history.
    placeholder_row = single_row(part_demand.sparkSession).select(
        *map(lit, ("history_length", "all", None, 0))
    )
    return describe(
        weighted_values.union(placeholder_row),
        ["section", "label"],
        "value",
        col("weight"),
    )


def count_class_values(part_demand: DataFrame) -> DataFrame:
    """Count the trimmed rows and their parts for each value of each class column."""
    return (
        trim_leading_zeros(part_demand)
        .groupBy("part_id", *CLASS_COLUMNS)
        .agg(count("*").alias("n_rows"))
        .withColumn("non_slow", col("is_slow_mover") == "n")
        .unpivot(
            ["part_id", "n_rows", "non_slow"], [*CLASS_COLUMNS], "attribute", "label"
        )
        .groupBy("attribute", "label", "part_id")
        .agg(F.sum("n_rows").alias("n_rows"), bool_or("non_slow").alias("non_slow"))
        .groupBy("attribute", "label")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_parts"),
            count_if("non_slow").alias("n_non_slow_parts"),
        )
    )


def get_segment_parts(part_demand: DataFrame) -> DataFrame:
    """Return distinct (segment, part) pairs. A part whose classes changed appears in multiple segments."""
    return (
        trim_leading_zeros(part_demand)
        .select(*SEGMENT_KEYS, "part_id")
        .dropna()
        .distinct()
    )


def collect_parts_by_segment(part_demand: DataFrame) -> DataFrame:
    """Collect each segment's part IDs into an array. Use `get_segment_parts` if that would be too large for one row."""
    part_ids = sort_array(collect_list("part_id")).alias("part_ids")
    return (
        get_segment_parts(part_demand)
        .groupBy(*SEGMENT_KEYS)
        .agg(part_ids, count("*").alias("n_parts"))
    )


def count_class_points(part_demand: DataFrame, qty_class: str) -> DataFrame:
    """Count the trimmed rows of one quantity class by part, period and quantity, as `copies`."""
    class_rows = trim_leading_zeros(part_demand).filter(col("qty_class") == qty_class)
    return class_rows.groupBy("part_id", "period_start", "qty").agg(
        count("*").alias("copies")
    )


def collect_class_series(part_demand: DataFrame, qty_class: str) -> DataFrame:
    """Collect `count_class_points` into time-ordered arrays for charting. Duplicates are expanded only in the result."""
    point = struct(
        "period_start", col("qty").isNull().alias("nulls_last"), "qty", "copies"
    )
    points = transform(
        sort_array(collect_list(point)), lambda x: array_repeat(x, x.copies.cast("int"))
    )
    return (
        count_class_points(part_demand, qty_class)
        .groupBy("part_id")
        .agg(flatten(points).alias("points"))
        .select(
            "part_id",
            size("points").alias("n_points"),
            col("points.period_start").alias("periods"),
            col("points.qty").alias("quantities"),
        )
    )
