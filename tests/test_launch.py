"""Tests for launch scoring with invalid or missing launch months and skewed keys with too many pairs to materialize."""

import numpy as np
import pytest

from sparecast.functions.errors import BUCKET_EDGES
from sparecast.plans import launch
from sparecast.queries.launches import launch_accuracy_observed
from sparecast.sources.tables import read_parquet_table
from tests.comparison import assert_quantiles_within_rank_tolerance, assert_rows_match
from tests.made_up import table, write_data_dir


def make_actual_row(part, month_2, launch_month=202101) -> tuple:
    return part, "W", launch_month, "new", 99.0, month_2, None, None, None, None


def make_forecast_row(part, month_2) -> tuple:
    return part, "W", month_2, None, None, None, None, 99.0


def create_launch_dfs(spark, actuals, forecasts):
    return (
        table(spark, "launch_actuals", [make_actual_row(*row) for row in actuals]),
        table(
            spark, "launch_forecasts", [make_forecast_row(*row) for row in forecasts]
        ),
    )


def test_invalid_launch_months_are_reported_and_still_scored(spark, tmp_path):
    rows = [
        make_actual_row("a", 1.0, month) for month in (202101, 202113, 202113, None)
    ]
    scores = launch_accuracy_observed(
        spark, write_data_dir(tmp_path, launch_actuals=rows), output=f"{tmp_path}/out"
    )
    assert scores.filter("month_no = 2").first().n_scored == 4
    assert_rows_match(
        read_parquet_table(spark, f"{tmp_path}/out/impossible_launch_months"),
        [(202113, 2), (None, 1)],
    )


@pytest.fixture(scope="module")
def crowded_key():
    """Return actuals, forecasts and pairwise errors for a skewed key, with forecasts at each bucket edge and +/- 1 ULP."""
    rng = np.random.default_rng(0)
    actuals = np.append(rng.gamma(2, 5, 1500).round(2), [-3.0, -0.7, 1e-6])
    factors = 1 + np.outer([-1, 1], BUCKET_EDGES).ravel()
    edges = np.outer(actuals[-40:], factors).ravel()
    near_edges = [
        edges,
        np.nextafter(edges, np.inf),
        np.nextafter(edges, -np.inf),
        [1e-17, 1e-16, 1e-15],
    ]
    forecasts = np.concatenate([rng.gamma(2, 5, 1500), *near_edges])
    return (
        actuals,
        forecasts,
        (np.abs(forecasts - actuals[:, np.newaxis]) / actuals[:, np.newaxis]).ravel(),
    )


def test_skewed_key_error_percentiles_within_tolerance(spark, crowded_key):
    actuals, forecasts, errors = crowded_key
    input_dfs = create_launch_dfs(
        spark,
        [("hot", value) for value in actuals],
        [("hot", value) for value in forecasts],
    )
    [row] = launch.estimate_error_percentiles(*input_dfs).collect()
    assert row.n == len(errors)
    assert_quantiles_within_rank_tolerance(
        {0.5: row.p50, 0.85: row.p85, 0.99: row.p99}, errors, 0.005
    )
