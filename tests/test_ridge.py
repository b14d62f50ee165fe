"""Test the per-series and pooled autoregressions against a least-squares reference implementation."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sparecast.models import autoregression
from sparecast.plans.backtest import grid_search
from sparecast.plans.forecast import (
    floor_and_cap_impact,
    forecast_series,
    build_forecast_table,
)
from sparecast.queries.panels import pooled_ridge_forecast
from sparecast.schemas import ITEM_COLUMNS
from sparecast.settings import ForecastSettings, date_key
from sparecast.sources.tables import read_parquet_table
from tests.comparison import assert_rows_match
from tests.made_up import make_order_line, table, write_data_dir

START, CUTOFF = date(2022, 1, 1), date(2023, 9, 1)


def reference_ridge_fit(
    samples: np.ndarray, penalty: float = 1.0
) -> tuple[float, np.ndarray]:
    """Regress column 0 on the other columns by least squares, augmenting the design matrix with ridge penalty rows."""
    centred = samples - samples.mean(axis=0)
    lags = samples.shape[1] - 1
    design_matrix = np.vstack([centred[:, 1:], np.sqrt(penalty) * np.eye(lags)])
    weights = np.linalg.lstsq(design_matrix, np.append(centred[:, 0], np.zeros(lags)))[
        0
    ]
    return samples[:, 0].mean() - samples[:, 1:].mean(axis=0) @ weights, weights


def assert_fit_matches_reference(
    daily_qty: np.ndarray, lags: int, tolerance: float = 1e-7
) -> None:
    samples = np.array(
        [daily_qty[day - lags : day + 1][::-1] for day in range(lags, len(daily_qty))]
    )
    [intercept], [weights] = autoregression.solve_ridge(
        *autoregression.moments(daily_qty[np.newaxis], lags), 1.0
    )
    expected_intercept, expected_weights = reference_ridge_fit(samples)
    assert weights == pytest.approx(expected_weights, rel=tolerance, abs=tolerance)
    assert intercept == pytest.approx(
        expected_intercept, rel=tolerance, abs=100 * tolerance
    )


def make_daily_order_lines(quantities, part="P") -> list[tuple]:
    return [
        make_order_line(part, date_key(START + timedelta(day)), float(qty))
        for day, qty in enumerate(quantities)
    ]


@settings(derandomize=True, database=None, deadline=None)
@given(st.lists(st.integers(-40, 400), min_size=25, max_size=120), st.integers(1, 24))
def test_ridge_fit_matches_least_squares_reference(quarter_units, lags):
    assert_fit_matches_reference(np.array(quarter_units) / 4, lags)


@pytest.mark.parametrize("day", [0, 10, 300, -30, -10, -1])
def test_fit_is_numerically_stable_with_large_outlier(day):
    daily_qty = np.random.default_rng(0).poisson(2, 608) * 0.1
    daily_qty[day] = 1e9
    assert_fit_matches_reference(daily_qty, 24, tolerance=1e-5)


def test_fit_is_numerically_stable_with_large_mean():
    assert_fit_matches_reference(
        1e8 + np.random.default_rng(0).normal(size=608), 24, tolerance=1e-5
    )


def test_constant_demand_yields_constant_forecast():
    daily_qty = np.full((1, 100), 5.0)
    intercepts, weights = autoregression.solve_ridge(
        *autoregression.moments(daily_qty, 24), 1.0
    )
    assert not weights.any()
    assert (
        autoregression.predict(
            intercepts, weights, autoregression.get_latest_lags(daily_qty, 24), 180
        )
        == 5
    ).all()


def test_multi_step_prediction_is_recursive():
    predictions = autoregression.predict(
        np.array([1.0]), np.array([[2.0, -1.0]]), np.array([[3.0, 1.0]]), 3
    )
    assert predictions.tolist() == [[6, 10, 15]]


def test_constant_monthly_demand_caps_forecast_at_zero(spark):
    lines = [
        make_order_line(day=date_key(date(2022 + n // 12, n % 12 + 1, 9)), qty=30.1)
        for n in range(20)
    ]
    [impact] = floor_and_cap_impact(
        forecast_series(table(spark, "demand_history", lines), CUTOFF)
    ).collect()
    assert (impact.cap, impact.capped_qty, impact.wiped_out) == (0, 0, True)
    assert impact.uncapped_qty > 100


def test_cap_is_null_with_one_month_of_history(spark):
    [series] = forecast_series(
        table(spark, "demand_history", make_daily_order_lines([5] * 31)),
        date(2022, 2, 1),
    ).collect()
    assert series.cap is None
    assert series.forecast == [140, 155, 150, 155, 150, 150]


def test_diverging_and_singular_series_have_finite_forecasts(spark):
    diverging_lines = make_daily_order_lines(
        [0] * 604 + [1e2, 1e5, 1e8, 1e11], "exploding"
    )
    periodic_lines = make_daily_order_lines([0, 2.0**40] * 304, "periodic")
    forecast_df = forecast_series(
        table(spark, "demand_history", diverging_lines + periodic_lines), CUTOFF
    )
    assert np.isfinite(
        [row.qty for row in build_forecast_table(forecast_df).collect()]
    ).all()
    [impact] = (
        floor_and_cap_impact(forecast_df).where("part_id = 'exploding'").collect()
    )
    assert (impact.uncapped_qty, impact.n_capped_months) == (None, 6)


def test_grid_search_errors_are_finite_or_null_for_diverging_models(spark):
    lines = [
        line
        for n in range(40, 65)
        for line in make_daily_order_lines([0] * 57 + [1e3, n * 1e3], f"times {n}")
    ]
    trials = grid_search(
        table(spark, "demand_history", lines), date(2022, 3, 1), lags=[7], penalties=[1]
    ).collect()
    errors = [trial.mae for trial in trials if trial.mae is not None]
    assert 1e303 < max(errors) < np.inf
    assert len(errors) < len(trials) == sum(trial.is_best for trial in trials)


def test_custom_settings_change_date_range(spark):
    custom_settings = ForecastSettings(
        history_start=date(2022, 1, 20), lags=7, horizon_days=40
    )
    history_df = table(spark, "demand_history", make_daily_order_lines([1] * 90))
    forecast_df = build_forecast_table(
        forecast_series(history_df, date(2022, 4, 1), custom_settings)
    )
    qty_by_month = {row.month: row.qty for row in forecast_df.collect()}
    assert [qty_by_month[month] for month in (1, 2, 3)] == [11, 28, 31]
    assert sorted(qty_by_month) == [1, 2, 3, 4, 5]


def reference_pooled_forecast(data_dir: str) -> list[tuple]:
    sales = (
        pd.read_parquet(f"{data_dir}/item_sales.parquet")
        .dropna(subset="ds")
        .drop_duplicates()
    )
    sales = sales.assign(ds=pd.to_datetime(sales["ds"])).replace(
        [np.inf, -np.inf], np.nan
    )
    train_samples, test_samples = [], []
    for site, site_sales in sales.groupby("site_id"):
        for item, series in (
            site_sales.groupby("ds")[list(ITEM_COLUMNS)]
            .sum(min_count=1)
            .asfreq("D")
            .items()
        ):
            train_values = series[:"2014-07-15"].dropna()
            mean, scale = train_values.mean(), (
                train_values.std(ddof=0) if train_values.nunique() > 1 else 1.0
            )
            samples = pd.concat(
                [(series.shift(lag) - mean) / scale for lag in range(25)], axis=1
            ).dropna()
            train_samples += samples[:"2014-07-15"].to_numpy().tolist()
            for day, sample in samples["2014-07-16":].iterrows():
                test_samples.append(
                    (
                        (site, item, day.date(), series[day]),
                        sample.to_numpy()[1:],
                        mean,
                        scale,
                    )
                )
    intercept, weights = reference_ridge_fit(np.array(train_samples))
    return [
        (*row, (intercept + lag_features @ weights) * scale + mean)
        for row, lag_features, mean, scale in test_samples
    ]


def test_pooled_model_matches_reference(spark, larger_dir, tmp_path):
    expected = reference_pooled_forecast(larger_dir)
    assert_rows_match(
        pooled_ridge_forecast(spark, larger_dir, output=str(tmp_path)), expected
    )
    abs_errors = pd.DataFrame(
        [
            (site, item, abs(actual - predicted))
            for site, item, _, actual, predicted in expected
        ]
    ).groupby([0, 1])[2]
    expected_errors = (
        abs_errors.agg(["size", "mean"]).reset_index().itertuples(index=False)
    )
    assert_rows_match(
        read_parquet_table(spark, f"{tmp_path}/series_errors"), expected_errors
    )


def test_pooled_model_handles_gaps_duplicates_and_constant_or_late_series(
    spark, tmp_path
):
    noise = np.random.default_rng(0).normal(size=200).tolist()
    days = [date(2014, 3, 1) + timedelta(day) for day in range(200)]
    rows = [
        (1, day, 10 + noise[n], 0.1, np.inf if n == 150 else n)
        for n, day in enumerate(days)
        if n != 60
    ]
    rows += [(2, day, 5.0 + n, None, None) for n, day in enumerate(days[140:])]
    data_dir = write_data_dir(
        tmp_path, item_sales=[*rows, *rows[:50], (1, None, 1.0, 1.0, 1.0)]
    )
    assert_rows_match(
        pooled_ridge_forecast(spark, data_dir), reference_pooled_forecast(data_dir)
    )
