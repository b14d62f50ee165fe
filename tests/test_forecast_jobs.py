"""Tests for forecast job output, progress reporting and failure recovery."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, raise_error

from sparecast.jobs.batched_forecast import forecast_in_batches
from sparecast.jobs.merge import refresh_affected_series, upsert_forecast
from sparecast.plans.forecast import forecast_series, build_forecast_table
from sparecast.queries.statements import load_statement
from sparecast.schemas import FORECAST
from sparecast.settings import ForecastSettings
from sparecast.sources.datasets import load_table
from sparecast.sources.tables import ParquetTable
from tests.comparison import assert_rows_match, run_sql
from tests.made_up import make_order_line, table

RUN_DATE = date(2023, 8, 15)
OLD_ROW = ("old", "W", "regular", 2023, 9, 7.0)
ORDER_LINES = [
    make_order_line("P"),
    make_order_line("P", 20230410, 2.0),
    make_order_line("Q"),
    make_order_line("Q", 20211231),
    make_order_line("unflagged", 20230229, flag="N"),
    make_order_line("P", 20230229),
    make_order_line(None),
]


@pytest.fixture
def history(spark):
    return table(spark, "demand_history", ORDER_LINES)


@pytest.fixture
def target(spark, tmp_path):
    forecast_table = ParquetTable(spark, f"{tmp_path}/forecast", FORECAST)
    forecast_table.replace(spark.createDataFrame([OLD_ROW], FORECAST))
    return forecast_table


def read_part_ids(target) -> set[str]:
    return {row.part_id for row in target.read().collect()}


def test_upsert_is_idempotent_and_atomic(spark, target):
    new_rows = [
        ("old", "W", "regular", 2023, 10, 0.0),
        ("new", "W", "regular", 2023, 9, 1.0),
    ]
    forecast = spark.createDataFrame(new_rows, FORECAST)
    for _ in range(2):
        upsert_forecast(target, forecast)
        assert_rows_match(target.read(), [OLD_ROW, *new_rows])
    with pytest.raises(Exception, match="lost midway"):
        upsert_forecast(
            target,
            forecast.withColumn("qty", raise_error("lost midway").cast("double")),
        )
    assert_rows_match(target.read(), [OLD_ROW, *new_rows])


def test_refresh_refits_only_affected_series(spark, history, target):
    published_df = build_forecast_table(forecast_series(history, date(2023, 9, 1)))
    target.replace(published_df.withColumn("qty", lit(-1.0)))
    lines = [
        make_order_line("P", 20230820, 4.0),
        make_order_line("Q", 20230920),
        make_order_line("R", 20230920),
    ]
    arrivals = table(
        spark, "demand_arrivals", [(i, None, *line) for i, line in enumerate(lines)] * 2
    )

    assert refresh_affected_series(history, arrivals, target, RUN_DATE) == 2
    first_refresh_df = target.read()
    assert {row.part_id for row in first_refresh_df.filter("qty = -1").collect()} == {
        "Q"
    }
    assert (
        first_refresh_df.filter("part_id = 'P' AND year = 2023 AND month = 8")
        .first()
        .qty
        == 4
    )
    refresh_affected_series(history, arrivals, target, RUN_DATE)
    assert_rows_match(target.read(), first_refresh_df)


def test_interrupted_batched_run_resumes_on_restart(spark, awkward_dir, tmp_path):
    history = load_table(spark, awkward_dir, "demand_history")
    target = ParquetTable(
        spark, f"{tmp_path}/forecast", f"{FORECAST.toDDL()}, attempt int"
    )
    target.replace(spark.createDataFrame([(*OLD_ROW, 0)], target.schema))
    run_args = (target, RUN_DATE, str(tmp_path), "august")

    interrupted_run = forecast_in_batches(history, *run_args)
    first_batch = next(interrupted_run)
    second_batch = next(interrupted_run)
    # Simulate a failure after the second batch is written but before it is committed.
    Path(target.current()[-1], "_SUCCESS").unlink()
    committed_df = target.read()
    # Pass an empty source so the restart has to use the data staged by the first attempt.
    resumed_batches = list(forecast_in_batches(history.limit(0), *run_args))

    assert [
        (progress.batch, progress.attempt)
        for progress in (first_batch, *resumed_batches)
    ] == [(1, 1), (2, 2), (3, 2), (4, 2)]
    assert (
        first_batch.rows_to_do
        > second_batch.rows_to_do
        == resumed_batches[0].rows_to_do
        > resumed_batches[-1].rows_to_do
        == 0
    )
    assert_rows_match(target.read().filter("attempt = 1"), committed_df)
    assert_rows_match(
        target.read().drop("attempt"),
        run_sql(load_statement("demand_forecast_refresh"), awkward_dir),
    )
    assert target.read().select("part_id", "attempt").distinct().count() == len(
        read_part_ids(target)
    )

    files_before = sorted(tmp_path.rglob("*"))
    assert list(forecast_in_batches(history, *run_args)) == []
    assert sorted(tmp_path.rglob("*")) == files_before


def test_batched_run_cannot_resume_with_different_settings(history, target, tmp_path):
    run_args = (history, target, RUN_DATE, str(tmp_path), "august")
    next(forecast_in_batches(*run_args))
    with pytest.raises(ValueError, match="other settings"):
        next(forecast_in_batches(*run_args, settings=ForecastSettings(lags=7)))
    assert len(read_part_ids(target)) == 1


@pytest.mark.parametrize("parts", [[], ["P"], ["P", "Q"]])
def test_small_input_runs_one_batch_per_part(spark, target, tmp_path, parts):
    history = table(spark, "demand_history", [make_order_line(part) for part in parts])
    assert len(
        list(forecast_in_batches(history, target, RUN_DATE, str(tmp_path), "august"))
    ) == len(parts)
    assert read_part_ids(target) == set(parts)
