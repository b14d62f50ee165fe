"""Test that jobs produce the same result when tasks fail after emitting their output and are retried."""

from pyspark import TaskContext
from pyspark.sql import DataFrame
from sparecast.plans import launch
from sparecast.queries.statements import load_statement
from sparecast.schemas import FILES
from sparecast.sources.datasets import load_table
from sparecast.sources.tables import FileTable
from tests.comparison import assert_rows_match, run_sql


def failing_once(rows: DataFrame) -> DataFrame:
    """Wrap `rows` so that each task reading it fails on its first attempt, after yielding all of its batches."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("this attempt is lost")

    return rows.mapInArrow(yield_then_fail_once, rows.schema)


def test_salted_joins_do_not_drop_or_duplicate_rows_on_retry(spark, awkward_dir):
    inputs = (
        failing_once(load_table(spark, awkward_dir, name))
        for name in ("launch_actuals", "launch_forecasts")
    )
    assert_rows_match(
        launch.errors_by_part(*inputs),
        run_sql(load_statement("launch_errors_by_part"), awkward_dir),
    )


def test_file_writes_are_idempotent_on_retry(spark, tmp_path):
    files = [(f"{n}.csv", b"x" * n) for n in range(1, 20)]
    table = FileTable(spark, str(tmp_path))
    table.replace(failing_once(spark.createDataFrame(files, FILES)))
    assert_rows_match(table.read(), files)
