"""End-to-end tests for the CLI commands, from arguments to output tables."""

from pathlib import Path

import pytest
from sparecast.cli import STREAMS, main
from sparecast.queries.catalog import QUERIES
from sparecast.queries.statements import load_statement
from sparecast.sources.tables import read_parquet_table
from tests.comparison import assert_rows_match, run_sql
from tests.made_up import (
    make_extract_bytes,
    make_part_demand_row,
    make_order_line,
    write_parquet_file,
    write_data_dir,
)


@pytest.mark.parametrize(
    ("command", "names"), [("query", QUERIES), ("stream", STREAMS)]
)
def test_help_and_readme_list_all_queries_and_streams(capsys, command, names):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert set(names) <= set(capsys.readouterr().out.split())
    assert set(names) <= set(
        (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8").split("`")
    )


@pytest.mark.parametrize(
    "command", [["forecast"], ["batched-forecast", "--run-id=august", "--batches=2"]]
)
def test_both_forecast_commands_publish_the_same_table(
    spark, sample_dir, tmp_path, command
):
    main(
        [
            *command,
            f"--history={sample_dir}/demand_history.parquet",
            "--run-date=2023-08-15",
            f"--output={tmp_path}",
        ]
    )
    assert_rows_match(
        read_parquet_table(spark, f"{tmp_path}/forecast"),
        run_sql(load_statement("demand_forecast_refresh"), sample_dir),
    )


def test_forecast_reads_part_ids_as_strings_and_accepts_setting_options(
    spark, tmp_path
):
    write_parquet_file(
        tmp_path / "lines.parquet",
        "demand_history",
        [make_order_line("0123"), make_order_line("123")],
    )
    (tmp_path / "parts.txt").write_bytes(b"0123\r\nunknown\r\n")
    input_args = [
        f"--history={tmp_path}/lines.parquet",
        f"--parts={tmp_path}/parts.txt",
    ]
    main(
        [
            "forecast",
            *input_args,
            "--holdout",
            "--horizon-days=61",
            "--run-date=2023-08-15",
            f"--output={tmp_path}",
        ]
    )
    assert_rows_match(
        read_parquet_table(spark, f"{tmp_path}/forecast").groupBy("part_id").count(),
        [("0123", 14 + 2)],
    )


def test_query_accepts_date_options(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path, demand_history=[make_order_line(day=20220105, qty=4.0)]
    )
    main(
        [
            "query",
            "monthly_demand_history",
            f"--data={data_dir}",
            "--run-date=2022-02-10",
            f"--output={tmp_path}",
        ]
    )
    assert_rows_match(
        read_parquet_table(spark, f"{tmp_path}/monthly_demand_history").select(
            "month", "qty"
        ),
        [(1, 4), (2, 0)],
    )


def test_ingested_extracts_can_be_queried(spark, tmp_path):
    # Synthetic extract with one deliberately malformed line.
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "a.csv").write_bytes(
        make_extract_bytes(["P,2020-02-01 00:00:00,month,4,C,A,SLOW,n,n,5", "?"])
    )
    main(["ingest", f"--landing={tmp_path}/landing", f"--output={tmp_path}/data"])
    main(
        [
            "query",
            "trimmed_monthly_demand",
            f"--data={tmp_path}/data",
            f"--output={tmp_path}",
        ]
    )
    assert_rows_match(
        read_parquet_table(spark, f"{tmp_path}/trimmed_monthly_demand").select(
            "part_id", "qty"
        ),
        [("P", 4)],
    )


def test_stream_processes_available_data_and_exits(spark, tmp_path):
    write_parquet_file(
        tmp_path / "feed" / "first.parquet",
        "part_demand",
        [make_part_demand_row("P", 0, 3.0)],
    )
    main(
        [
            "stream",
            "latest-features",
            f"--feed={tmp_path}/feed",
            f"--output={tmp_path}/job",
        ]
    )
    assert_rows_match(
        read_parquet_table(spark, f"{tmp_path}/job/features").select(
            "part_id", "lag_1"
        ),
        [("P", 3)],
    )


def test_arrange_history_output_supports_lookup_and_forecast(spark, tmp_path):
    write_parquet_file(
        tmp_path / "lines.parquet",
        "demand_history",
        [make_order_line("0123"), make_order_line("123")],
    )
    (tmp_path / "parts.txt").write_text("0123\n")
    table_path = f"{tmp_path}/arranged"
    parts_arg = f"--parts={tmp_path}/parts.txt"
    for mode_args in ([], ["--append"]):
        main(
            [
                "arrange-history",
                f"--history={tmp_path}/lines.parquet",
                f"--table={table_path}",
                *mode_args,
            ]
        )
    main(["lookup", f"--table={table_path}", parts_arg, f"--output={tmp_path}/found"])
    assert_rows_match(
        read_parquet_table(spark, f"{tmp_path}/found"), [make_order_line("0123")] * 2
    )
    main(
        [
            "forecast",
            f"--history={table_path}",
            parts_arg,
            "--run-date=2023-08-15",
            f"--output={tmp_path}",
        ]
    )
    january_df = read_parquet_table(spark, f"{tmp_path}/forecast").filter(
        "year = 2023 AND month = 1"
    )
    assert_rows_match(january_df.select("part_id", "qty"), [("0123", 2)])


def test_bucket_demand_appends_new_months(spark, tmp_path):
    for month, mode_args in enumerate(([], [], ["--append"])):
        write_parquet_file(
            tmp_path / str(month) / "part_demand.parquet",
            "part_demand",
            [make_part_demand_row("P", month, month + 1.0)],
        )
        main(
            [
                "bucket-demand",
                f"--data={tmp_path}/{month}",
                f"--output={tmp_path}/data",
                *mode_args,
            ]
        )
    features_df = QUERIES["demand_feature_table"](spark, f"{tmp_path}/data")
    assert_rows_match(features_df.select("qty", "lag_1"), [(2, None), (3, 2)])
