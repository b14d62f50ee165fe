"""Test reports against hand-calculated expected values.

A series with constant daily demand of 1 is forecast to stay constant, and each forecast month is then capped. Its
monthly totals are 30, 28, 31, 30, ... units, since the first day is always excluded. Three standard deviations of these
totals are 2.92 before October 2022, 3.15 before March 2023, 2.80 before September and 2.74 before October.
"""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, explode, inline, lit, sequence

from sparecast.queries.catalog import QUERIES
from sparecast.settings import date_key
from tests.comparison import assert_rows_match
from tests.made_up import NAN, make_part_demand_row, make_order_line, write_data_dir

NULL_SHARES = (None,) * 5


def make_steady_order_lines(
    end_date: date, start_date: date = date(2022, 1, 1), **keys: str
) -> list[tuple]:
    return [
        make_order_line("steady", date_key(start_date + timedelta(n)), **keys)
        for n in range((end_date - start_date).days + 1)
    ]


def month(offset: int) -> datetime:
    return datetime(2020, offset + 1, 1)


@pytest.fixture(scope="module")
def holdout(spark, tmp_path_factory):
    """Return a query runner where "steady" has demand 3, 6.3, 0, -1, 0, 0 from March on and "new" has 4 in August."""
    holdout_demand = [
        (20230301, 1.5),
        (20230301, 1.5),
        (20230430, 6.3),
        (20230515, None),
        (20230601, -1.0),
        (20230901, 50.0),
    ]
    unclassified_line = (
        "new",
        "W",
        20230831,
        "regular",
        4.0,
        None,
        None,
        None,
        "4",
        None,
        "Y",
    )
    plans = [("steady", 3, qty) for qty in (2.0, 2.85, 2.85, None)]
    plans += [("steady", 4, NAN), ("new", 8, 3.0), ("new", 9, 1.0)]
    launch_row = ("steady", "W", 202302, "new", 9.0, 3.0, None, 0.0, None, None)
    data_dir = write_data_dir(
        tmp_path_factory.mktemp("holdout"),
        demand_history=[
            *make_steady_order_lines(date(2023, 2, 28)),
            *(make_order_line("steady", day, qty) for day, qty in holdout_demand),
            unclassified_line,
            make_order_line(None, 20230301, 99.0),
        ],
        standing_forecasts=[
            (part, "W", "regular", 2023, month_num, qty)
            for part, month_num, qty in plans
        ],
        launch_actuals=[
            *[launch_row] * 2,
            *(
                ("steady", "W", launch_month, "new", None, 2.0, *[None] * 4)
                for launch_month in (202209, 202201, 202309, 202213, None)
            ),
            *(
                ("new", "W", launch_month, "new", None, 0.5, *[None] * 4)
                for launch_month in (202307, 202308)
            ),
        ],
        launch_forecasts=[("steady", "W", 4.0, 7.0, None, 7.0, 7.0, 7.0)],
    )
    return lambda name: QUERIES[name](spark, data_dir)


@pytest.fixture(scope="module")
def production(spark, tmp_path_factory):
    """Return a query runner where warehouse W sells 1 a day, and V's lines and W's September arrivals are duplicated."""
    history = make_steady_order_lines(date(2023, 8, 31)) + 2 * make_steady_order_lines(
        date(2023, 8, 31), warehouse="V"
    )
    arrival_lines = [
        *make_steady_order_lines(date(2023, 9, 30), date(2023, 9, 1)),
        make_order_line("fresh", 20231001),
    ]
    data_dir = write_data_dir(
        tmp_path_factory.mktemp("production"),
        demand_history=[
            *history,
            make_order_line("idle", 20230105, None),
            make_order_line(warehouse=None),
        ],
        demand_arrivals=2
        * [
            (entry_id, datetime(2023, 10, 1), *line)
            for entry_id, line in enumerate(arrival_lines)
        ],
    )
    return lambda name: QUERIES[name](spark, data_dir)


def test_holdout_accuracy_by_month(holdout):
    expected = [
        (1, 2, 1, 0.05, 0.05, 0.01125, 1, 0, 0, 0, 0),
        (2, 2, 1, 0.5, 0.5, 4.96125, 0, 0, 0, 1, 0),
        (3, 2, 2, None, None, 4.96125, *NULL_SHARES),
        (4, 2, 1, -4.15, 4.15, 8.61125, *NULL_SHARES),
        (5, 2, 2, None, None, 4.96125, *NULL_SHARES),
        (6, 2, 1, 1, 1.7875, 12.96125, 0, 0, 0, 0, 1),
    ]
    assert_rows_match(holdout("holdout_accuracy_by_month"), expected)


def test_holdout_accuracy_by_class(holdout):
    steady_metrics = (1, 18.9, 8.3, 16.9 / 10.3)
    new_metrics = (1, 0, 4, 1)
    expected = [
        ("pair", "FAST", "B", *steady_metrics),
        ("qty_class", "FAST", None, *steady_metrics),
    ]
    expected += [
        ("pair", None, None, *new_metrics),
        ("qty_class", None, None, *new_metrics),
    ]
    assert_rows_match(
        holdout("holdout_accuracy_by_class"),
        [*expected, ("all", None, None, 2, 18.9, 12.3, 20.9 / 14.3)],
    )


def test_holdout_worst_series(holdout):
    expected = [
        ("W", 1, "steady", "regular", 18.9, 8.3, 16.9),
        ("W", 2, "new", "regular", 0, 4, 4),
    ]
    assert_rows_match(holdout("holdout_worst_series"), expected)


def test_holdout_vs_standing_forecast(holdout):
    expected = [
        ("steady", "W", "regular", 1, 3, 0.15, 0.15, "tie"),
        ("new", "W", "regular", 1, 4, 4, 1, "standing"),
    ]
    assert_rows_match(holdout("holdout_vs_standing_forecast"), expected)


def test_holdout_limit_rules(holdout):
    totals_df = holdout("holdout_limit_rules").select(
        "rule", "n_series", F.round("forecast_qty", 2), "actual_qty"
    )
    expected = {
        "sigma": 18.92,
        "mean_plus_sigma": 180,
        "peak": 180,
        "recent_band": 182.5,
    }
    assert_rows_match(
        totals_df, [(rule, 2, qty, 12.3) for rule, qty in expected.items()]
    )


def test_holdout_vs_simple_forecasts(holdout):
    totals_df = holdout("holdout_vs_simple_forecasts").filter("method != 'croston'")
    steady_forecasts = {
        "model": 18.9,
        "last_month": 168,
        "recent_mean": 181,
        "year_earlier": 184,
    }
    expected = [
        row
        for method, qty in steady_forecasts.items()
        for row in (("smooth", method, qty), ("rare", method, 0))
    ]
    assert_rows_match(totals_df.select("pattern", "method", "forecast_qty"), expected)


def test_rolling_origin_backtest(holdout):
    boundary_df = holdout("rolling_origin_backtest").filter(
        "month(cutoff) IN (10, 3) AND horizon IN (1, 6)"
    )
    expected = [
        (date(2022, 10, 1), 1, 1, 2.92, 31, 28.08, 28.08 / 31),
        (date(2022, 10, 1), 6, 1, 2.92, 3, 0.08, 0.08 / 3),
        (date(2023, 3, 1), 1, 1, 3.15, 3, 0.15, 0.05),
        (date(2023, 3, 1), 6, 1, 3.15, 0, 3.15, None),
    ]
    assert_rows_match(boundary_df, expected)


def test_launch_model_vs_supplier(holdout):
    expected = [
        ("steady", "W", 202302, 1, 4, 6, 6.6, 4, "supplier"),
        ("steady", "W", 202209, 1, 1, 2, 0.92, 2, "model"),
        ("new", "W", 202308, 1, 1, 0.5, 0.5, 0.5, "tie"),
    ]
    assert_rows_match(holdout("launch_model_vs_supplier"), expected)


def test_launch_wmape_by_cohort(holdout):
    cohorts_df = holdout("launch_wmape_by_cohort").filter(
        "cohort IN ('2023-02', '2023-08', 'unknown')"
    )
    expected = [
        ("2023-02", 2, 2, 6, 8, 1 / 3),
        ("2023-02", 4, 2, 0, 2, None),
        ("2023-08", 2, 1, 0.5, 1, 1),
    ]
    assert_rows_match(cohorts_df, [*expected, ("unknown", 2, 2, 4, 8, 1)])


def test_forecast_network_totals(production):
    expected = [
        ("part", "steady", 2, 8.4, 84),
        ("part", "idle", 1, 0, 0),
        ("warehouse", "W", 2, 2.8, 28),
        ("warehouse", "V", 1, 5.6, 56),
        ("stream", "regular", 3, 8.4, 84),
        ("network", "all", 3, 8.4, 84),
    ]
    assert_rows_match(
        production("forecast_network_totals")
        .filter("year = 2024 AND month = 2")
        .drop("year", "month"),
        expected,
    )


def test_forecast_band_clamp(production):
    september_df = (
        production("forecast_band_clamp")
        .filter("month = 9")
        .drop("stream_id", "year", "month")
    )
    expected = [
        ("steady", "W", 2.8, 30, 31, 30),
        ("steady", "V", 5.6, 60, 62, 60),
        ("idle", "W", 0, 0, 0, 0),
    ]
    assert_rows_match(september_df, expected)


def test_forecast_revision(production):
    revised_df = (
        production("forecast_revision")
        .filter("warehouse_id = 'W'")
        .drop("warehouse_id", "stream_id", "year")
    )
    expected_by_part = {
        "steady": (2.8, 2.74, -0.06),
        "idle": (0, 0, 0),
        "fresh": (None, 0, None),
    }
    assert_rows_match(
        revised_df,
        [
            (part, month_num, *values)
            for part, values in expected_by_part.items()
            for month_num in (10, 11, 12, 1, 2)
        ],
    )


def test_late_arrival_restatement(spark, tmp_path):
    history = [make_order_line("P", 20230801, 4.0)] * 2 + [
        make_order_line("Q", 20230820, None)
    ]
    lines = [
        make_order_line("P", 20230831, 2.0),
        make_order_line("R", 20230801, None),
        make_order_line("P", 20230731, 1.0),
    ]
    lines += [make_order_line("P", 20230901, 9.0), make_order_line(None, 20230815, 9.0)]
    arrivals = [
        (entry_id, datetime(2023, 9, 10, 23), *line)
        for entry_id, line in enumerate(lines)
    ] * 2
    data_dir = write_data_dir(
        tmp_path, demand_history=history, demand_arrivals=arrivals
    )
    report_df = QUERIES["late_arrival_restatement"](spark, data_dir)
    assert_rows_match(
        report_df,
        [("W", 2023, 8, 2, 2, 2, 8, 0.25, 40), ("W", 2023, 7, 1, 1, 1, 0, None, 41)],
    )


def test_sparsity_and_launch_curves(spark, tmp_path):
    lines = [
        ("P", 20220101, 9.0),
        ("P", 20230215, 5.0),
        ("P", 20230215, -5.0),
        *[("P", 20230601, 1.0)] * 2,
    ]
    lines += [("P", 20230715, None), ("P", 20230831, -1.0), ("late", 20230901, 1.0)]
    data_dir = write_data_dir(
        tmp_path, demand_history=[make_order_line(*line) for line in lines]
    )
    sparsity_df = QUERIES["demand_sparsity_profile"](spark, data_dir).drop(
        "warehouse_id", "stream_id"
    )
    assert_rows_match(
        sparsity_df,
        [
            ("P", 2, date(2023, 6, 1), date(2023, 8, 31), 0.5, 91, 516),
            ("late", 0, *[None] * 4, 608),
        ],
    )
    curves_df = QUERIES["launch_curves_from_history"](spark, data_dir)
    assert_rows_match(curves_df, [("P", "W", 202306, 2, 0, -1, None, None, None)])


def test_monthly_demand_segments_series_and_profile(spark, tmp_path):
    rows = [
        make_part_demand_row("b", 0, 0.0),
        make_part_demand_row("b", 1, None),
        *[make_part_demand_row("b", 1, 2.0)] * 2,
        make_part_demand_row("b", 2, 0.0),
    ]
    rows += [
        make_part_demand_row("B", 0, 6.0),
        make_part_demand_row("unsold", 0, 0.0),
        make_part_demand_row(None, 0, 4.0),
    ]
    rows += [("unclassed", month(0), "month", 1.0, "A", "B", None, "n", None, 1)]
    data_dir = write_data_dir(tmp_path, part_demand=rows)
    assert_rows_match(
        QUERIES["segment_members"](spark, data_dir),
        [("A", "B", "FAST", "n", 1, ["B", "b"], 2)],
    )
    expected_series = [
        ("b", 4, [month(1), month(1), month(1), month(2)], [2, 2, None, 0]),
        ("B", 1, [month(0)], [6]),
    ]
    assert_rows_match(QUERIES["fast_mover_series"](spark, data_dir), expected_series)
    expected_profile = [
        ("qty_class", "FAST", 7, 2, (32 / 6) ** 0.5, 0, 0, 2, 3, 6),
        ("has_substitute", "n", 4, 2.5, (19 / 3) ** 0.5, 0, 1.5, 2, 3, 6),
        ("history_length", "all", 3, 5 / 3, (4 / 3) ** 0.5, 1, 1, 1, 2, 3),
    ]
    assert_rows_match(
        QUERIES["monthly_demand_profile"](spark, data_dir), expected_profile
    )


def test_feature_export_adds_prior_peak_fills_lags_and_drops_featureless_rows(
    spark, tmp_path
):
    quantities = [(0, None), (1, 9.0), (2, None), (3, 2.0), (3, 2.0), (4, 20.0)]
    rows = [
        *(make_part_demand_row("P", *row) for row in quantities),
        make_part_demand_row("Q", 0, 50.0),
        make_part_demand_row("Q", 1, 1.0),
    ]
    exported_df = QUERIES["feature_table_export"](
        spark, write_data_dir(tmp_path, part_demand=rows), since=date(2020, 2, 1)
    )
    expected = [
        ("P", 3, 9, None, None, 9),
        ("P", 4, 9, 9, None, 9),
        ("P", 5, 2, 9, 9, 9),
        ("P", 6, 2, 2, 9, 9),
    ]
    actual_df = exported_df.select(
        "part_id", "position", "lag_1", "lag_2", "lag_3", "prev_peak"
    )
    assert_rows_match(actual_df, [*expected, ("Q", 2, 50, None, None, 50)])


def test_exploded_count_reports_match_full_reports(spark, awkward_dir):
    def explode_by_count(query_name: str, count_col: str):
        return (
            QUERIES[query_name](spark, awkward_dir)
            .withColumn(count_col, explode(sequence(lit(1), count_col)))
            .drop(count_col)
        )

    assert_rows_match(
        explode_by_count("launch_error_counts", "n_pairs"),
        QUERIES["launch_errors_by_part"](spark, awkward_dir),
    )
    series_df = QUERIES["fast_mover_series"](spark, awkward_dir)
    points_df = series_df.select("part_id", inline(arrays_zip("periods", "quantities")))
    assert_rows_match(
        explode_by_count("fast_mover_points", "copies"),
        points_df.toDF("part_id", "period_start", "qty"),
    )
