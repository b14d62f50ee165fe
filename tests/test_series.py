"""Hand-calculated test cases for trimming, features, calendars, samples, clamping and wide panels."""

from datetime import date, datetime

import pandas as pd
from sparecast.operators.band import clamp_from_anchor
from sparecast.plans import part_profile, wide_panel
from sparecast.queries.history import history_validation, series_wide_panel
from sparecast.queries.panels import daily_panel_split
from sparecast.queries.parts import demand_feature_table, monthly_demand_profile
from sparecast.queries.statements import load_statement
from sparecast.schemas import SERIES_KEYS
from sparecast.sources.tables import read_parquet_table
from tests.comparison import assert_rows_match, run_sql
from tests.made_up import make_part_demand_row, make_order_line, table, write_data_dir

START_DATE = date(2022, 1, 1)


def create_monthly_demand_df(spark, **series_by_part):
    rows = [
        make_part_demand_row(part, month, qty)
        for part, series in series_by_part.items()
        for month, qty in enumerate(series)
    ]
    return table(spark, "part_demand", rows)


def test_only_leading_zeros_are_trimmed(spark):
    trimmed_df = part_profile.build_trimmed_series(
        create_monthly_demand_df(spark, a=[0, 0, 3, 0, 5], b=[0, 0], c=[0, None, 0, 2])
    )
    expected = [
        ("a", 1, 3, 2),
        ("a", 2, 0, 2),
        ("a", 3, 5, 2),
        ("c", 1, None, 1),
        ("c", 2, 0, 1),
        ("c", 3, 2, 1),
    ]
    assert_rows_match(
        trimmed_df.select("part_id", "position", "qty", "n_trimmed"), expected
    )


def test_clamping_starts_at_anchor_date(spark):
    values = [99, 22, 23, 24, 30, 35, 38, 20, 30, 55, None]
    daily_df = table(
        spark,
        "clamp_series",
        [("S", date(2023, 8, 8 + n), qty) for n, qty in enumerate(values)],
    )
    clamped_rows = (
        clamp_from_anchor(daily_df, "series_id", date(2023, 8, 15))
        .orderBy("ds")
        .collect()
    )
    assert [row.clamped_qty for row in clamped_rows] == [
        *values[:7],
        22.75,
        30,
        35.75,
        None,
    ]


def test_wide_sheets_match_zero_filled_daily_demand(spark, awkward_dir, tmp_path):
    result_pdf = series_wide_panel(spark, awkward_dir, output=str(tmp_path)).toPandas()
    daily_pdf = run_sql(
        load_statement("daily_demand_zero_filled"), awkward_dir
    ).to_pandas()
    escaped_keys = [
        daily_pdf[key].str.replace("%", "%25").str.replace("_", "%5F")
        for key in SERIES_KEYS
    ]
    daily_pdf["label"] = escaped_keys[0].str.cat(escaped_keys[1:], sep="_")
    expected = daily_pdf.pivot(index="ds", columns="label", values="qty")

    sheets_pdf = pd.concat(
        [pd.read_csv(file, index_col="ds") for file in tmp_path.rglob("sheet-*.csv")],
        axis=1,
    )
    pivoted_pdf = result_pdf.explode(["labels", "quantities"]).pivot(
        index="ds", columns="labels", values="quantities"
    )
    for actual in (sheets_pdf.sort_index(axis=1), pivoted_pdf):
        assert list(actual.columns) == list(expected.columns)
        assert list(map(str, actual.index)) == list(map(str, expected.index))
        assert (actual.to_numpy() == expected.to_numpy()).all()


def test_series_of_one_part_are_distributed_across_sheets(spark):
    history_df = table(
        spark, "demand_history", [make_order_line(warehouse=f"W{n}") for n in range(40)]
    )
    sheets = (
        wide_panel.SeriesSheets.deal(
            history_df, START_DATE, START_DATE, series_per_sheet=5
        )
        .day_rows()
        .collect()
    )
    assert len(sheets) > 4
    assert sorted(label for sheet in sheets for label in sheet.labels) == sorted(
        f"P_W{n}_regular" for n in range(40)
    )


def test_pivots_selected_series_to_named_columns(spark):
    history_df = table(
        spark,
        "demand_history",
        [make_order_line(f"P{n}", 20220102, float(n)) for n in range(40)],
    )
    pivoted_df = wide_panel.pivot_by_series(
        history_df, ["P7_W_regular", "P30_W_regular"], START_DATE, date(2022, 1, 2)
    )
    assert pivoted_df.columns == ["ds", "P7_W_regular", "P30_W_regular"]
    assert_rows_match(pivoted_df, [(START_DATE, 0, 0), (date(2022, 1, 2), 7, 30)])


def test_queries_write_data_quality_reports(spark, tmp_path):
    train_date = date(2014, 7, 15)
    test_date = date(2014, 7, 17)
    weekly_row = ("w", datetime(2020, 1, 6), "week", 1.0, "A", "B", "FAST", "n", "n", 1)
    data_dir = write_data_dir(
        tmp_path,
        demand_history=[
            make_order_line(),
            make_order_line(),
            make_order_line(day=0),
            make_order_line(flag="N"),
            make_order_line(day=20211231),
        ],
        part_demand=[
            make_part_demand_row("a", 0, 1.0),
            make_part_demand_row("a", 0, 2.0),
            make_part_demand_row(None, 0, 1.0),
            weekly_row,
        ],
        item_sales=[
            (1, train_date, 1, 1, 1),
            (1, train_date, 2, 2, 2),
            (1, None, 1, 1, 1),
            (1, test_date, 5, 5, 5),
        ],
    )
    for query in (
        history_validation,
        demand_feature_table,
        monthly_demand_profile,
        daily_panel_split,
    ):
        query(spark, data_dir, output=f"{tmp_path}/out")

    def read_output(name):
        return read_parquet_table(spark, f"{tmp_path}/out/{name}")

    assert_rows_match(read_output("clean"), [make_order_line()] * 2)
    assert_rows_match(
        read_output("quarantine"), [(*make_order_line(day=0), "bad_date")]
    )
    assert_rows_match(read_output("repeated_periods"), [("a", datetime(2020, 1, 1), 2)])
    assert_rows_match(read_output("input_counts"), [(4, 2)])
    assert_rows_match(
        read_output("irregular_days"),
        [(1, train_date, 2, "repeated_day"), (1, None, 1, "no_day")],
    )
    assert_rows_match(
        read_output("panel").select("split", "item_1"),
        [("train", 3), ("test", None), ("test", 5)],
    )
