"""Tests that sketch- and sample-based estimates stay within their stated error bounds."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when
from sparecast.operators.statistics import describe, estimate_weighted_quantiles
from sparecast.plans import history_profile
from sparecast.queries.backtests import sampled_forecast_win_rate
from sparecast.queries.defaults import HISTORY_START
from sparecast.queries.history import approx_active_counts, approx_demand_quartiles
from sparecast.queries.launches import approx_launch_error_percentiles
from sparecast.queries.statements import load_statement
from tests.comparison import (
    assert_quantiles_within_rank_tolerance,
    assert_rows_match,
    run_sql,
)


@pytest.fixture(params=["larger_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_values(sql: str, data_dir: str) -> dict:
    """Run the SQL and return its last column, keyed by a tuple of the other columns."""
    rows = (tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist())
    return {row[:-1]: row[-1] for row in rows}


def test_approx_demand_quartiles_within_tolerance(spark, data_dir):
    sql = "SELECT qty_class, stream_id, list(qty) FROM demand_history WHERE isfinite(qty) GROUP BY ALL"
    groups = query_exact_values(sql, data_dir)
    for row in approx_demand_quartiles(spark, data_dir).collect():
        values = groups.pop((row.qty_class, row.stream_id))
        assert (row.n, row.min_qty, row.max_qty) == (
            len(values),
            min(values),
            max(values),
        )
        assert_quantiles_within_rank_tolerance(
            {0.25: row.q25, 0.5: row.q50, 0.75: row.q75}, values, 0.01
        )
    assert not groups


def test_approx_launch_error_percentiles_within_tolerance(spark, data_dir):
    pairs_sql = f"({load_statement('launch_pairs')}) WHERE observed_error IS NOT NULL"
    groups = query_exact_values(
        f"SELECT month_no, list(observed_error) FROM {pairs_sql} GROUP BY ALL", data_dir
    )
    for row in approx_launch_error_percentiles(spark, data_dir).collect():
        values = groups.pop((row.month_no,))
        assert row.n == len(values)
        assert_quantiles_within_rank_tolerance(
            {0.5: row.p50, 0.85: row.p85, 0.99: row.p99}, values, 0.005
        )
    assert not groups


def test_approx_active_counts_within_tolerance(spark, data_dir):
    sql = f"""
        SELECT warehouse_id, strftime(ds, '%Y-%m') AS month,
               [count(DISTINCT part_id), count(DISTINCT (part_id, warehouse_id, stream_id))]
        FROM ({load_statement("usable_history")}) GROUP BY CUBE (warehouse_id, month) HAVING count(*) > 0
    """
    groups = query_exact_values(sql, data_dir)
    for row in approx_active_counts(spark, data_dir).collect():
        exact_counts = groups.pop((row.warehouse_id, row.month_label))
        assert [row.n_parts, row.n_series] == pytest.approx(
            exact_counts, rel=0.05, abs=2
        )
    assert not groups


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    part_id = (
        when(row_id % 3 == 0, "third")
        .when(row_id % 3000 < 6, "just heavy")
        .otherwise(row_id.cast("string"))
    )
    history = spark.range(300_000).select(
        part_id.alias("part_id"), lit(20230101).alias("date_key")
    )
    expected = [("third", 100_000, 300_000), ("just heavy", 400, 300_000)]
    assert_rows_match(
        history_profile.find_heavy_hitter_parts(history, HISTORY_START), expected
    )


def test_sampled_win_rate_within_tolerance(spark, data_dir):
    totals_sql = "[count(*), round(sum(model_error), 2), round(sum(standing_error), 2)]"
    part_totals = query_exact_values(
        f"SELECT part_id, {totals_sql} FROM ({load_statement('holdout_vs_standing_forecast')}) GROUP BY 1",
        data_dir,
    )
    sample = sampled_forecast_win_rate(spark, data_dir).collect()
    assert (
        len({row.part_id for row in sample})
        == len(sample)
        == math.ceil(len(part_totals) / 10)
    )
    for row in sample:
        assert [row.n_series, row.model_error, row.standing_error] == pytest.approx(
            part_totals[(row.part_id,)]
        )
        assert row.win_rate == pytest.approx(
            np.mean([other.model_error < other.standing_error for other in sample])
        )
        true_rate = np.mean(
            [
                model_error < standing_error
                for _, model_error, standing_error in part_totals.values()
            ]
        )
        assert abs(row.win_rate - true_rate) <= 2 / math.sqrt(len(sample))


def test_weighted_quantiles_respect_row_weights(spark):
    rng = np.random.default_rng(0)
    values = rng.normal(size=3000)
    weights = rng.integers(1, 300, 3000)
    weights[0] = 2**18
    df = spark.createDataFrame(
        pd.DataFrame({"key": "k", "value": values, "weight": weights})
    )
    probabilities = {"low": 0.1, "middle": 0.5, "high": 0.99}
    [row] = estimate_weighted_quantiles(
        df, ["key"], "value", "weight", probabilities
    ).collect()
    assert row.n == weights.sum()
    assert_quantiles_within_rank_tolerance(
        {p: row[name] for name, p in probabilities.items()},
        np.repeat(values, weights),
        0.002,
    )


def test_describe_is_exact_for_groups_with_zero_one_or_many_values(spark, tiny_groups):
    values = np.random.default_rng(0).normal(1e6, 1, 500).round(2)
    rows = [
        ("none", None),
        ("one", 3.0),
        ("many", None),
        *(("many", value) for value in values.tolist()),
    ]
    expected = [
        ("none", 0, *[None] * 7),
        ("one", 1, 3.0, None, *[3.0] * 5),
        (
            "many",
            500,
            values.mean(),
            values.std(ddof=1),
            *np.percentile(values, [0, 25, 50, 75, 100]),
        ),
    ]
    assert_rows_match(
        describe(
            spark.createDataFrame(rows, "key string, value double"), ["key"], "value"
        ),
        expected,
    )
