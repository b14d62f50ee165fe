"""Test streaming jobs under redelivery, late-arriving data, restarts and crashes."""

import uuid
from contextlib import contextmanager
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from sparecast.schemas import SERIES_DDL
from sparecast.settings import ForecastSettings
from sparecast.streaming import tables
from sparecast.streaming.alerts import PlanOverrunAlerts
from sparecast.streaming.demand import DailyDemand, MonthlyDemand
from sparecast.streaming.extracts import ExtractLoader
from sparecast.streaming.features import LatestFeatures
from sparecast.streaming.launch import LaunchAccuracy
from sparecast.streaming.next_day import NextDayForecast
from sparecast.streaming.state import N_BUCKETS
from tests.comparison import assert_rows_match
from tests.made_up import (
    make_extract_bytes,
    make_part_demand_row,
    make_order_line,
    table,
    write_parquet_file,
)


def make_booking(
    entry_id: int, qty: float, day: int = 20230910, part: str | None = "P"
) -> tuple:
    """Build a booking row posted `entry_id` minutes after midnight on 10 September 2023."""
    return (
        entry_id,
        datetime(2023, 9, 10, 0, entry_id),
        *make_order_line(part, day, qty),
    )


@pytest.fixture
def feed(spark, tmp_path):
    """Return a factory for runners that write input rows, process them with a new job instance and return that job."""

    def make_runner(job_cls, table_name, *job_args):
        def run_job(*rows):
            write_parquet_file(
                tmp_path / "feed" / f"{uuid.uuid4().hex}.parquet",
                table_name,
                list(rows),
            )
            job = job_cls(spark, f"{tmp_path}/job", *job_args)
            job.catch_up(f"{tmp_path}/feed")
            return job

        return run_job

    return make_runner


def test_deduplicates_redelivered_bookings(feed):
    run_job = feed(DailyDemand, "demand_arrivals")
    invalid_rows = make_booking(8, 1.0, day=20230931), make_booking(9, 1.0, part=None)
    assert_rows_match(
        run_job(make_booking(2, 5.0), make_booking(2, 5.0), *invalid_rows)
        .result()
        .select("qty", "n_entries"),
        [(5, 1)],
    )
    job = run_job(make_booking(2, 5.0), make_booking(1, 5.0), *invalid_rows)
    assert_rows_match(
        job.result(),
        [("P", "W", "regular", date(2023, 9, 10), 10, 2, datetime(2023, 9, 10, 0, 2))],
    )
    assert_rows_match(
        job.quarantine.read().select("entry_id", "status"),
        [(8, "bad_date"), (9, "missing_key")],
    )


def test_most_duplicates_are_dropped_before_state_store(spark, tmp_path):
    write_parquet_file(
        tmp_path / "feed" / "flood.parquet",
        "demand_arrivals",
        [make_booking(1, 5.0)] * 30_000 + [make_booking(2, 1.0)],
    )
    job = DailyDemand(spark, f"{tmp_path}/job")
    query = job.start(f"{tmp_path}/feed")
    query.awaitTermination()
    assert_rows_match(job.result().select("qty", "n_entries"), [(6, 2)])
    [state] = query.lastProgress.stateOperators
    assert state.customMetrics["numDroppedDuplicateRows"] < 10


def test_running_job_processes_new_files(spark, tmp_path):
    job = DailyDemand(spark, f"{tmp_path}/job")
    (tmp_path / "feed").mkdir()
    query = job.start(f"{tmp_path}/feed", every="100 milliseconds")
    try:
        for entry_id in (1, 2):
            arrivals_df = table(
                spark,
                "demand_arrivals",
                [make_booking(1, 5.0), make_booking(entry_id, 5.0)],
            )
            arrivals_df.coalesce(1).write.parquet(f"{tmp_path}/feed", mode="append")
            query.processAllAvailable()
            assert_rows_match(
                job.result().select("qty", "n_entries"), [(5 * entry_id, entry_id)]
            )
    finally:
        query.stop()


def test_batch_replay_after_crash_is_idempotent(spark, feed):
    class CrashingJob(MonthlyDemand):
        def apply_batch(self, batch, batch_id):
            super().apply_batch(batch, batch_id)
            raise RuntimeError("stopped before the checkpoint")

    history_df = table(
        spark, "demand_history", [make_order_line("P", 20230805, 3.0)] * 2
    )
    with pytest.raises(StreamingQueryException, match="before the checkpoint"):
        feed(CrashingJob, "demand_arrivals", history_df)(
            make_booking(1, 1.0, day=20230820)
        )
    job = feed(MonthlyDemand, "demand_arrivals", history_df)(
        make_booking(1, 1.0, day=20230820), make_booking(2, 4.0)
    )
    assert_rows_match(
        job.result().select("month", "qty", "arrived_qty", "n_entries"),
        [(8, 7, 1, 1), (9, 4, 4, 1)],
    )


def test_late_entry_updates_or_retracts_alert(spark, feed):
    history_df = table(spark, "demand_history", [make_order_line("P", 20230902, 4.0)])
    standing_df = table(
        spark,
        "standing_forecasts",
        [("P", "W", "regular", 2023, 9, qty) for qty in (10.0, 3.0, None)],
    )
    run_job = feed(PlanOverrunAlerts, "demand_arrivals", history_df, standing_df)
    for entries, expected_alerts in (
        (
            [
                make_booking(20, 6.0),
                make_booking(30, 1.0),
                make_booking(40, -9.0),
                make_booking(50, 99.0, part="unplanned"),
            ],
            [(30, 11)],
        ),
        ([make_booking(10, 1.0)], [(20, 11)]),
        ([make_booking(5, -2.0)], []),
    ):
        assert_rows_match(
            run_job(*entries).result().select("entry_id", "running_qty"),
            expected_alerts,
        )


def test_month_starting_above_plan_alerts_only_after_returning_within_plan(
    spark, feed, tiny_groups
):
    history_df = table(spark, "demand_history", [make_order_line("P", 20230902, 20.0)])
    standing_df = table(
        spark, "standing_forecasts", [("P", "W", "regular", 2023, 9, 10.0)]
    )
    entries = [
        make_booking(entry_id, -20.0 if entry_id == 5 else 1.0)
        for entry_id in range(1, 20)
    ]
    job = feed(PlanOverrunAlerts, "demand_arrivals", history_df, standing_df)(*entries)
    assert_rows_match(job.result().select("entry_id", "running_qty"), [(12, 11)])


def test_next_day_forecast_targets_day_after_latest_booking(spark, feed):
    history_df = table(
        spark,
        "demand_history",
        [make_order_line("P", 20230906, 100.0), make_order_line("P", 20230908, 8.0)],
    )
    schema = f"{SERIES_DDL}, intercept double, weights array<double>"
    models_df = spark.createDataFrame([("P", "W", "regular", 1.0, [0.5, 0.25])], schema)
    run_job = feed(
        NextDayForecast,
        "demand_arrivals",
        history_df,
        models_df,
        ForecastSettings(lags=2),
    )
    for entries, expected_forecast in (
        (
            [
                make_booking(1, 2.0, 20230907),
                make_booking(2, 9.0, 20230911),
                make_booking(3, 9.0, part="new"),
            ],
            (date(2023, 9, 8), 102, 27),
        ),
        ([make_booking(4, 4.0, 20230909)], (date(2023, 9, 10), 12, 5)),
        ([make_booking(5, -40.0, 20230908)], (date(2023, 9, 10), -28, 0)),
    ):
        assert_rows_match(
            run_job(*entries).result().select("ds", "window_qty", "qty"),
            [expected_forecast],
        )


def test_series_sharing_state_bucket_keep_separate_daily_totals(spark, tmp_path):
    part_ids, (_, posted_at, *_) = range(2 * N_BUCKETS), make_booking(1, 1.0)
    key_exprs = (
        "string(id) AS part_id",
        "'W' AS warehouse_id",
        "'regular' AS stream_id",
    )
    models_df = spark.range(len(part_ids)).selectExpr(
        *key_exprs, "0d AS intercept", "array(1d, 1d) AS weights"
    )
    history_df = table(spark, "demand_history", [])
    job = NextDayForecast(
        spark, f"{tmp_path}/job", history_df, models_df, ForecastSettings(lags=2)
    )
    for step in (1, 3):
        lines = [
            (
                step * 100_000 + n,
                posted_at,
                *make_order_line(str(n), 20230910, float(n)),
            )
            for n in part_ids[::step]
        ]
        write_parquet_file(
            tmp_path / "feed" / f"{step}.parquet", "demand_arrivals", lines
        )
        query = job.start(f"{tmp_path}/feed")
        query.awaitTermination()
    assert_rows_match(
        job.result().select("part_id", "window_qty"),
        [(str(n), n if n % 3 else 2 * n) for n in part_ids],
    )
    state_row_counts = {
        state.operatorName: state.numRowsTotal
        for state in query.lastProgress.stateOperators
    }
    assert state_row_counts["applyInPandasWithState"] <= N_BUCKETS


def test_scores_accumulate_over_batches(spark, feed):
    forecasts_df = table(
        spark,
        "launch_forecasts",
        [("P", None, qty, *[None] * 5) for qty in (12.0, 14.0)],
    )
    run_job = feed(LaunchAccuracy, "launch_actuals", forecasts_df)
    run_job(("P", None, 202101, "new", None, 10.0, *[None] * 4))
    job = run_job(("Q", None, 202101, "new", None, 10.0, 0.0, *[None] * 3))
    assert_rows_match(job.result(), [(None, 2, 3, 0, 0.5), (None, 3, 0, 1, None)])


def test_late_arriving_first_demand_restores_trimmed_zeros(feed):
    run_job = feed(LatestFeatures, "part_demand")
    last_period = datetime(2021, 9, 1)
    for rows, expected_features in (
        ([make_part_demand_row("P", month, 0.0) for month in range(1, 20)], []),
        (
            [make_part_demand_row("P", 20, None), make_part_demand_row("P", 20, 6.0)],
            [(last_period, None, 6, None, None, 6)],
        ),
        ([make_part_demand_row("P", 0, 1.0)], [(last_period, None, 6, 0, 0, 1.2)]),
        ([make_part_demand_row("P", 3, 0.0)], [(last_period, None, 6, 0, 0, 1.2)]),
    ):
        actual_df = (
            run_job(*rows)
            .result()
            .select("last_period", "lag_1", "lag_2", "lag_3", "lag_11", "prev_mean")
        )
        assert_rows_match(actual_df, expected_features)


def test_each_extract_is_loaded_once_and_recorded_in_ledger(spark, tmp_path):
    # Synthetic extract files with a deliberately malformed line.
    content = make_extract_bytes(
        [f"P,2020-0{month}-01 00:00:00,month,4,C,A,SLOW,n,n,5" for month in (1, 2)]
        + ["broken"]
    )
    (tmp_path / "landing").mkdir()
    for files in (
        {"a b.csv": content, "nothing.csv": b""},
        {"again.csv": content, "header.csv": make_extract_bytes([])},
    ):
        for name, data in files.items():
            (tmp_path / "landing" / name).write_bytes(data)
        job = ExtractLoader(spark, f"{tmp_path}/job")
        job.catch_up(f"{tmp_path}/landing", max_files=1)
    loaded_stats = (2, 1, 1, 8, datetime(2020, 1, 1), datetime(2020, 2, 1))
    empty_stats = (0, 0, 0, 0, None, None)
    expected = [
        ("a b.csv", *loaded_stats),
        ("again.csv", *loaded_stats),
        ("nothing.csv", *empty_stats),
        ("header.csv", *empty_stats),
    ]
    assert_rows_match(job.result(), expected)
    assert_rows_match(
        job.quarantine.read(), [("a b.csv", "broken"), ("again.csv", "broken")]
    )
    assert job.part_demand.read().count() == 4


def test_batch_table_rejects_writes_after_checkpoint_loss(spark, tmp_path):
    batch_table = tables.BatchTable(spark, str(tmp_path), "id long")
    for batch_id in (0, 1):
        batch_table.add(spark.range(1), batch_id)
    with pytest.raises(RuntimeError, match="ahead of the stream's checkpoint"):
        batch_table.add(spark.range(1), 0)


def test_batch_table_is_readable_as_parquet_after_replays_and_failures(spark, tmp_path):
    batch_table = tables.BatchTable(spark, str(tmp_path), "id long, qty long", ["id"])
    assert batch_table.read().isEmpty()
    with pytest.raises(Exception, match="lost"):
        batch_table.add(
            spark.range(8).selectExpr(
                "id", "if(id < 7, 1L, raise_error('lost')) AS qty"
            ),
            0,
        )
    for batch_id in (0, 1, 1, 2, 2, 3, 4):
        batch_table.add(
            spark.range(2 if batch_id < 2 else 1).selectExpr(
                "id", f"{batch_id + 1}L AS qty"
            ),
            batch_id,
        )
    assert_rows_match(batch_table.latest(["id"]), [(0, 5), (1, 2)])
    assert_rows_match(
        batch_table.read(), [(0, 1), (1, 1), (0, 2), (1, 2), (0, 3), (0, 4), (0, 5)]
    )
    assert_rows_match(
        spark.read.parquet(str(tmp_path)).groupBy("id").sum("qty"), [(0, 15), (1, 3)]
    )


@pytest.fixture
def unreadable(tmp_path):
    """Return a context manager that temporarily corrupts a job's Parquet files so that scanning them fails.

    Files whose path contains any of the given substrings are left intact.
    """

    @contextmanager
    def corrupt_files_except(*path_substrings: str):
        files = (
            file
            for file in (tmp_path / "job").rglob("*.parquet")
            if not any(map(str(file).count, path_substrings))
        )
        original_contents = {file: file.read_bytes() for file in files}
        assert original_contents
        for file in original_contents:
            file.write_bytes(b"corrupted for the test")
        yield
        for file, content in original_contents.items():
            file.write_bytes(content)

    return corrupt_files_except


def test_alerts_read_only_month_partitions_in_batch(spark, feed, unreadable):
    standing_df = table(
        spark,
        "standing_forecasts",
        [("P", "W", "regular", 2023, month, 1.0) for month in range(1, 13)],
    )
    run_job = feed(
        PlanOverrunAlerts,
        "demand_arrivals",
        table(spark, "demand_history", []),
        standing_df,
    )
    run_job(make_booking(1, 2.0, day=20230310))
    with unreadable("month=9"):
        job = run_job(make_booking(2, 2.0))
    assert_rows_match(job.result().select("month", "entry_id"), [(3, 1), (9, 2)])


def test_next_day_forecast_reads_only_month_partitions_in_lag_window(
    spark, feed, unreadable
):
    history_df = table(
        spark,
        "demand_history",
        [make_order_line("P", 20230020 + 100 * month) for month in range(1, 9)],
    )
    schema = f"{SERIES_DDL}, intercept double, weights array<double>"
    models_df = spark.createDataFrame([("P", "W", "regular", 0.0, [1.0] * 24)], schema)
    run_job = feed(NextDayForecast, "demand_arrivals", history_df, models_df)
    assert_rows_match(run_job(make_booking(1, 2.0)).result().select("qty"), [(3,)])
    with unreadable("month=8", "month=9"):
        job = run_job(
            *((entry_id, *make_booking(2, 1.0)[1:]) for entry_id in range(2, 202))
        )
    assert_rows_match(job.result().select("qty"), [(203,)])


def test_features_avoid_table_scan_when_batch_updates_every_part(feed, unreadable):
    run_job = feed(LatestFeatures, "part_demand")
    run_job(*(make_part_demand_row(f"P{n}", 0, 1.0) for n in range(100)))
    hot_key_rows = (
        make_part_demand_row("P7", month, float(month)) for month in range(2, 500)
    )
    with unreadable():
        job = run_job(
            *(make_part_demand_row(f"P{n}", 1, 2.0) for n in range(100)), *hot_key_rows
        )
    assert_rows_match(
        job.result().groupBy("lag_1", "lag_2").count(), [(2, 1, 99), (499, 498, 1)]
    )


def test_running_loader_records_empty_files_in_ledger(spark, tmp_path, session_conf):
    session_conf("spark.sql.streaming.fileSource.log.compactInterval", 2)
    (tmp_path / "landing").mkdir()
    job = ExtractLoader(spark, f"{tmp_path}/job")
    names = ["a b+%41.csv", "需求.csv", "third.csv"]
    query = job.start(f"{tmp_path}/landing", every="100 milliseconds")
    try:
        for name in names:
            (tmp_path / "landing" / name).touch()
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_match(job.result(), [(name, 0, 0, 0, 0, None, None) for name in names])


def test_stream_uses_rocksdb_state_store_in_default_session(spark, tmp_path):
    write_parquet_file(
        tmp_path / "feed" / "first.parquet", "demand_arrivals", [make_booking(1, 5.0)]
    )
    query = DailyDemand(spark.newSession(), f"{tmp_path}/job").start(f"{tmp_path}/feed")
    query.awaitTermination()
    [state] = query.lastProgress.stateOperators
    assert "rocksdbPutCount" in state.customMetrics
