"""Regression tests for the physical plan properties needed to scale on a large cluster."""

import re
import sys
from datetime import date

import pytest
from pyspark.sql.functions import col, repeat, spark_partition_id

from sparecast.operators import joins
from sparecast.operators.groups import MAX_GROUP_ROWS_KEY, GroupedRows
from sparecast.plans.forecast import forecast_series, build_forecast_table
from sparecast.queries.catalog import QUERIES
from sparecast.sources.datasets import TABLE_SCHEMAS, load_table
from tests.made_up import make_order_line, table


@pytest.fixture
def plan_of(capsys, session_conf):
    """Disable automatic broadcast joins and return a function that captures a DataFrame's physical plan."""
    session_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    session_conf("spark.sql.maxMetadataStringLength", 10_000)

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_forecast_scans_once_with_column_pruning_and_predicate_pushdown(
    spark, sample_dir, plan_of
):
    plan = plan_of(
        build_forecast_table(
            forecast_series(
                load_table(spark, sample_dir, "demand_history"), date(2023, 9, 1)
            )
        )
    )
    [(pushed_filters, read_schema)] = re.findall(
        r"PushedFilters: \[(.*)\], ReadSchema: struct<(.*)>", plan
    )
    assert "GreaterThan(date_key,20220101)" in pushed_filters
    assert "(forecast_flag,Y)" in pushed_filters
    assert len(read_schema.split(",")) == 6
    assert [
        plan.count(node) for node in ("Exchange", "MapInArrow", "Join", "Filter (")
    ] == [2, 1, 0, 1]


def test_partitioned_history_is_pruned_and_preserves_string_keys(
    spark, tmp_path, plan_of
):
    lines = [
        make_order_line(day=day, warehouse=warehouse)
        for day in (20211231, 20230105)
        for warehouse in ("001", "01")
    ]
    history = table(spark, "demand_history", lines)
    history.write.parquet(
        f"{tmp_path}/demand_history", partitionBy=["date_key", "warehouse_id"]
    )
    forecast = forecast_series(
        load_table(spark, str(tmp_path), "demand_history"), date(2023, 9, 1)
    )
    assert re.search(r"PartitionFilters: \[[^]]*> 20220101", plan_of(forecast))
    assert sorted(row.warehouse_id for row in forecast.collect()) == ["001", "01"]


@pytest.mark.parametrize(
    ("name", "shuffles", "python_steps"),
    [
        ("monthly_demand_history", 1, 0),
        ("demand_pattern_classes", 1, 0),
        ("demand_stream_pivot", 1, 0),
        ("demand_feature_table", 1, 0),
        ("trimmed_monthly_demand", 1, 0),
        ("launch_coverage_audit", 1, 0),
        ("daily_demand_zero_filled", 2, 0),
        ("demand_sparsity_profile", 2, 0),
        ("ridge_grid_search", 2, 1),
        ("forecast_band_clamp", 2, 1),
        ("holdout_accuracy_by_month", 3, 1),
        ("holdout_worst_series", 3, 1),
        ("holdout_limit_rules", 3, 1),
        ("holdout_vs_simple_forecasts", 3, 1),
        ("rolling_origin_backtest", 3, 1),
    ],
)
def test_plan_has_expected_shuffle_and_python_operator_counts(
    spark, sample_dir, plan_of, name, shuffles, python_steps
):
    plan = plan_of(QUERIES[name](spark, sample_dir))
    assert (
        plan.count("Exchange"),
        len(re.findall("InArrow|InPandas|EvalPython", plan)),
    ) == (shuffles, python_steps)
    assert not re.search("SinglePartition|Join|Cartesian", plan)


@pytest.mark.parametrize(
    ("n_keys", "key_length", "is_small"),
    [(100, 1, True), (1000, 1, False), (1, 20_000, False)],
)
def test_semi_join_broadcasts_only_within_byte_threshold(
    spark, plan_of, session_conf, n_keys, key_length, is_small
):
    session_conf(joins.MAX_BROADCAST_BYTES_KEY, 10_000)
    keys_df = spark.range(n_keys).select(
        repeat(col("id").cast("string"), key_length).alias("key")
    )
    assert (
        "Broadcast" in plan_of(joins.semi_join(keys_df, keys_df, ["key"]))
    ) == is_small


@pytest.mark.parametrize(
    ("name", "source"),
    [
        ("monthly_demand_profile", "part_demand"),
        ("demand_forecast_refresh", "demand_history"),
        ("demand_forecast_holdout", "demand_history"),
        ("history_validation", "demand_history"),
    ],
)
def test_query_scans_source_at_most_twice_across_all_jobs(
    spark, awkward_dir, monkeypatch, name, source
):
    source_df = load_table(spark, awkward_dir, source)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    query_module = sys.modules[QUERIES[name].__module__]
    monkeypatch.setattr(
        query_module,
        "load_table",
        lambda *_: source_df.mapInArrow(count_rows, TABLE_SCHEMAS[source]),
    )
    QUERIES[name](spark, awkward_dir).collect()
    assert 0 < rows_read.value <= 2 * source_df.count()


def test_non_broadcast_semi_join_splits_skewed_key_in_default_session(
    spark, sample_dir
):
    spark = spark.newSession()
    assert spark.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "false"
    load_table(spark, sample_dir, "demand_history")
    spark.conf.set(joins.MAX_BROADCAST_BYTES_KEY, 0)
    spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "50k")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = spark.range(0, 200_000, 1, 16).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    keys_df = spark.range(200_000).selectExpr("id AS key")
    result_pdf = (
        joins.semi_join(skewed_df, keys_df, ["key"])
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert len(result_pdf) == 200_000
    assert result_pdf.task.value_counts().max() < 200_000 / 4


@pytest.mark.parametrize("value", ["id", "0"], ids=["distinct rows", "copies"])
def test_oversized_group_is_split_across_partitions(spark, session_conf, value):
    session_conf(MAX_GROUP_ROWS_KEY, 100)
    skewed_df = spark.range(20_000).selectExpr("'hot' AS key", f"{value} AS value")
    numbered = GroupedRows.of(skewed_df, "key").numbered(["value"])
    for groups in (
        numbered,
        numbered.with_running_maxima(["position"], peak=col("value")),
    ):
        result_pdf = groups.rows().withColumn("task", spark_partition_id()).toPandas()
        assert sorted(result_pdf.position) == list(range(1, 20_001))
        assert result_pdf.task.value_counts().max() < 20_000 / 4
