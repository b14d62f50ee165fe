"""Audits and profiles of the order-line history, used to assess data quality and size a run."""

from datetime import date

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    first,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    lit,
    percentile_approx,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from sparecast.functions.dates import month_key_label, year_and_month
from sparecast.functions.labels import split_label, normal_form, series_label
from sparecast.functions.numbers import finite, zero_if_null
from sparecast.operators.order_lines import (
    sum_by_day,
    deduplicate_arrivals,
    is_recent,
    filter_usable_lines,
)
from sparecast.operators.statistics import QUARTILES, SKETCH_ACCURACY
from sparecast.schemas import DEMAND_HISTORY, SERIES_KEYS
from sparecast.session import coalesce_to_task_count
from sparecast.settings import date_key

# 2**14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
DISTINCT_SKETCH_BITS = 14


def count_by_status(lines: DataFrame) -> DataFrame:
    """Count rows, duplicates and missing or negative quantities per warehouse and `status`.

    See `order_lines.with_status` for the status values.
    """
    qty, row_count = finite("qty"), col("copies")
    return (
        lines.groupBy(*DEMAND_HISTORY.names, "status")
        .agg(count("*").alias("copies"))
        .groupBy("warehouse_id", "status")
        .agg(
            F.sum(row_count).alias("n_rows"),
            F.sum(row_count - 1).alias("n_repeats"),
            zero_if_null(F.sum(when(qty.isNull(), row_count))).alias("n_missing_qty"),
            zero_if_null(F.sum(when(qty < 0, row_count))).alias("n_negative_qty"),
            zero_if_null(F.sum(qty * row_count)).alias("qty"),
        )
    )


def count_rows_by_part(history: DataFrame, start: date) -> DataFrame:
    """Return each part's total row count, row count after `start`, and share of all rows after `start`."""
    counts = history.groupBy("part_id").agg(
        count("*").alias("n_rows"), count_if(is_recent(start)).alias("n_recent_rows")
    )
    share = try_divide(
        "n_recent_rows", history.filter(is_recent(start)).agg(count("*")).scalar()
    )
    return counts.withColumn("recent_share", share)


def find_heavy_hitter_parts(
    history: DataFrame, start: date, min_share: float = 0.001
) -> DataFrame:
    """Return the parts that account for at least `min_share` of the rows after `start`.

    A frequent-items sketch yields at most 2 / `min_share` candidates, with no false negatives. Only the
    candidates are counted individually, so the long tail of parts is never shuffled.
    """
    parts = history.filter(is_recent(start) & col("part_id").isNotNull()).select(
        "part_id"
    )
    sketch = coalesce_to_task_count(parts).freqItems(["part_id"], min_share / 2)
    candidates = sketch.select(explode("part_id_freqItems").alias("candidate"))
    # Non-candidate parts are grouped under a null key, so the counts sum to the total row count.
    counts = (
        parts.join(broadcast(candidates), col("part_id") == col("candidate"), "left")
        .groupBy(col("candidate").alias("part_id"))
        .agg(count("*").alias("estimated_rows"))
    )
    return (
        counts.agg(
            collect_list(struct("*")).alias("counts"),
            F.sum("estimated_rows").alias("total_rows"),
        )
        .select(inline("counts"), "total_rows")
        .filter(
            col("part_id").isNotNull()
            & (col("estimated_rows") / col("total_rows") >= min_share)
        )
    )


def estimate_line_size_quartiles(history: DataFrame) -> DataFrame:
    """Compute approximate quartiles and the exact min and max of line quantities per quantity class and stream."""
    quartiles = percentile_approx("qty", list(QUARTILES.values()), SKETCH_ACCURACY)
    return (
        coalesce_to_task_count(history.filter(finite("qty").isNotNull()))
        .groupBy("qty_class", "stream_id")
        .agg(
            count("*").alias("n"),
            F.min("qty").alias("min_qty"),
            *(quartiles[index].alias(name) for index, name in enumerate(QUARTILES)),
            F.max("qty").alias("max_qty"),
        )
    )


def estimate_active_counts(history: DataFrame, start: date) -> DataFrame:
    """Estimate distinct part and series counts per warehouse and month, per warehouse, per month and overall.

    Each line is added to a single pair of HyperLogLog sketches, which are then merged to compute the totals.
    """
    key_hashes = {"n_parts": xxhash64("part_id"), "n_series": xxhash64(*SERIES_KEYS)}
    return (
        filter_usable_lines(history, start)
        .groupBy("warehouse_id", floor(col("date_key") / 100).alias("month_key"))
        .agg(
            *(
                hll_sketch_agg(key_hash, DISTINCT_SKETCH_BITS).alias(name)
                for name, key_hash in key_hashes.items()
            )
        )
        .withColumn("month_label", month_key_label(col("month_key")))
        .cube("warehouse_id", "month_label")
        .agg(
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in key_hashes
            )
        )
    )


def compute_sparsity(history: DataFrame, start: date, cutoff: date) -> DataFrame:
    """Compute intermittency metrics for each series' daily demand before `cutoff`."""
    demand_day = col("demand_day")
    prev_demand_day = lag(demand_day).over(
        Window.partitionBy(*SERIES_KEYS).orderBy(demand_day)
    )
    zeros_before = datediff(
        demand_day, coalesce(date_add(prev_demand_day, 1), lit(start))
    )
    n_days = count(demand_day)
    first_day = F.min(demand_day)
    last_day = F.max(demand_day)
    trailing_zeros = datediff(lit(cutoff), coalesce(date_add(last_day, 1), lit(start)))
    return (
        sum_by_day(filter_usable_lines(history, start), cutoff)
        .withColumn("demand_day", when(col("qty") != 0, col("ds")))
        .withColumn("zeros_before", zeros_before)
        .groupBy(*SERIES_KEYS)
        .agg(
            n_days.cast("int").alias("n_demand_days"),
            first_day.alias("first_ds"),
            last_day.alias("last_ds"),
            avg(when(demand_day.isNotNull(), col("qty"))).alias("mean_size"),
            try_divide(datediff(last_day, first_day), n_days - 1).alias(
                "mean_interval"
            ),
            greatest(F.max("zeros_before"), trailing_zeros).alias("longest_zero_run"),
        )
    )


def audit_labels(history: DataFrame, start: date) -> DataFrame:
    """Check whether each series' label parses back to its keys, and count the series that share the label."""
    tokens = split_label("label")
    parsed_cols = ("parsed_part", "parsed_warehouse", "parsed_stream")
    return (
        filter_usable_lines(history, start)
        .select(*SERIES_KEYS)
        .distinct()
        .withColumn("label", series_label(*SERIES_KEYS))
        .select(
            "*",
            size(tokens).alias("n_pieces"),
            *(tokens[index].alias(name) for index, name in enumerate(parsed_cols)),
            (F.slice(tokens, 1, len(SERIES_KEYS)) == array(*SERIES_KEYS)).alias(
                "round_trips"
            ),
            count("*").over(Window.partitionBy("label")).alias("n_same_label"),
        )
    )


def find_key_variants(history: DataFrame, start: date) -> DataFrame:
    """Return series key spellings that share a `normal_form` with a more frequent spelling, with line counts."""
    variant_window = Window.partitionBy("key", "normal_form").orderBy(
        desc("n_lines"), "spelling"
    )
    return (
        filter_usable_lines(history, start)
        .groupBy(*SERIES_KEYS)
        .agg(count("*").alias("n_lines"))
        .unpivot("n_lines", [*SERIES_KEYS], "key", "spelling")
        .groupBy("key", "spelling")
        .agg(count("*").alias("n_series"), F.sum("n_lines").alias("n_lines"))
        .withColumn("normal_form", normal_form("spelling"))
        .select(
            "key",
            "spelling",
            first("spelling").over(variant_window).alias("usual_spelling"),
            "n_series",
            "n_lines",
            first("n_lines").over(variant_window).alias("n_usual_lines"),
        )
        .filter(col("spelling") != col("usual_spelling"))
    )


def compute_restatement(
    history: DataFrame, arrivals: DataFrame, start: date, cutoff: date
) -> DataFrame:
    """Compute how much late-arriving lines change each warehouse's monthly totals before `cutoff`."""

    def group_by_closed_month(lines: DataFrame) -> GroupedData:
        closed_month_lines = filter_usable_lines(lines, start).filter(
            col("date_key") < date_key(cutoff)
        )
        return closed_month_lines.groupBy("warehouse_id", *year_and_month("ds"))

    join_keys = ["warehouse_id", "year", "month"]
    late_totals = group_by_closed_month(deduplicate_arrivals(arrivals)).agg(
        count("*").alias("n_entries"),
        count_distinct("part_id", "stream_id").alias("n_series"),
        F.sum("qty").alias("late_qty"),
        F.max(datediff("posted_at", "ds")).alias("max_delay_days"),
    )
    history_totals = group_by_closed_month(history).agg(
        F.sum("qty").alias("history_qty")
    )
    return late_totals.join(history_totals, join_keys, "left").select(
        *join_keys,
        "n_entries",
        "n_series",
        "late_qty",
        zero_if_null("history_qty").alias("history_qty"),
        try_divide("late_qty", "history_qty").alias("change"),
        "max_delay_days",
    )
