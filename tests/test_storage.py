"""Test directory-backed tables, CSV I/O and the shared scratch directory."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import (
    col,
    concat,
    get,
    lit,
    raise_error,
    spark_partition_id,
    when,
)

from sparecast.session import materialize, new_scratch_path, scratch_scope
from sparecast.sources.csv_files import BOM, GB18030, UTF8, read_csv, write_csv
from sparecast.sources.datasets import CSV_ENCODINGS, TABLE_SCHEMAS, load_table
from sparecast.sources.tables import CsvTable, FileTable, ParquetTable, store
from sparecast.sources.whole_files import write_files
from tests.comparison import assert_rows_match
from tests.made_up import EDGE_CASE_STRINGS, INF, NAN


@pytest.mark.parametrize("kind", [ParquetTable, CsvTable])
def test_table_reads_latest_replacement_and_subsequent_appends(spark, tmp_path, kind):
    table = kind(spark, str(tmp_path), "id long")
    assert table.read().isEmpty()
    table.append(spark.range(5))
    snapshot_df = table.read()
    table.replace(spark.range(10, 12))
    table.append(spark.range(1), label="once")
    table.append(spark.range(1), label="once")
    assert_rows_match(table.read(), [(10,), (11,), (0,)])
    assert (snapshot_df.count(), len(table.superseded()), table.labels()) == (
        5,
        1,
        {"once"},
    )


def test_file_export_replaces_previous_export(spark, tmp_path):
    table = FileTable(spark, str(tmp_path))
    for files in ([("a.csv", b"1"), ("b.csv", b"2")], [("a b+%.csv", b"3")]):
        table.replace(spark.createDataFrame(files, table.schema))
        assert_rows_match(table.read(), files)


def test_failed_job_leaves_no_partial_output_and_preserves_existing_files(
    spark, tmp_path
):
    (tmp_path / "0.csv").write_text("earlier")
    name_col = when(col("id") < 39, concat("id", lit(".csv"))).otherwise(
        raise_error("lost")
    )
    files_df = spark.range(0, 40, 1, 20).select(
        name_col.alias("file_name"), lit(b"later").alias("file_bytes")
    )
    with pytest.raises(Exception, match="lost"):
        write_files(files_df, str(tmp_path))
    assert {path.name: path.read_text() for path in tmp_path.rglob("*.csv")} == {
        "0.csv": "earlier"
    }


def test_write_commits_with_spark_success_marker_disabled(
    spark, tmp_path, session_conf
):
    session_conf("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    assert store(spark.range(3), str(tmp_path)).count() == 3


def test_failed_write_commits_no_rows_and_can_be_retried(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path), "id long")
    table.replace(spark.range(1))
    failing_df = spark.range(0, 8, 1, 4).select(
        when(col("id") < 7, col("id")).otherwise(raise_error("lost"))
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df.toDF("id"), label="load")
    assert_rows_match(table.read(), [(0,)])
    table.replace(spark.range(8), label="load")
    assert table.read().count() == 8


def test_replace_preserves_unrelated_files_in_table_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    ParquetTable(spark, str(tmp_path), "id long").replace(spark.range(1))
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_rejects_path_traversal_in_labels_and_file_names(spark, tmp_path):
    with pytest.raises(ValueError, match="label"):
        ParquetTable(spark, str(tmp_path), "id long").append(
            spark.range(1), label="../other"
        )
    with pytest.raises(Exception, match="visible file"):
        write_files(
            spark.createDataFrame(
                [("../other", b"")], "file_name string, file_bytes binary"
            ),
            str(tmp_path),
        )


@pytest.mark.parametrize("encoding", [UTF8, GB18030])
def test_csv_round_trip_preserves_values(spark, tmp_path, encoding):
    texts = [*EDGE_CASE_STRINGS, None, " ", '"', "\\", '\\"', "#", "a\r\nb", "null"]
    rows = [
        (text, 0.1 + 0.2, datetime(2023, 3, 26, 2, 30, 0, 123456)) for text in texts
    ]
    rows += [(None, number, None) for number in (None, NAN, INF, -1e-300)]
    table = CsvTable(
        spark,
        str(tmp_path),
        "text string, number double, moment timestamp_ntz",
        encoding,
    )
    table.replace(spark.createDataFrame(rows, table.schema))
    assert_rows_match(table.read(), rows)
    assert any(
        "零件𠀀".encode(encoding) in file.read_bytes()
        for file in tmp_path.rglob("*.csv")
    )


@pytest.mark.parametrize(
    ("encoding", "odd_text"),
    [(UTF8, "\x00"), (GB18030, "\x00"), (UTF8, "a\rb"), (UTF8, BOM), (GB18030, BOM)],
)
def test_large_csv_with_special_characters_is_splittable(
    spark, tmp_path, session_conf, encoding, odd_text
):
    texts = [
        *(text for text in EDGE_CASE_STRINGS if "\n" not in text),
        None,
        " ",
        '"',
        "\\",
        "#",
        odd_text,
    ]
    input_df = spark.createDataFrame(
        [(text, n) for text in texts for n in (None, *range(200))], "text string, n int"
    )
    write_csv(input_df.coalesce(1), f"{tmp_path}/one_file", encoding)
    session_conf("spark.sql.files.maxPartitionBytes", 5000)
    actual_df = read_csv(spark, f"{tmp_path}/one_file", input_df.schema, encoding)
    assert actual_df.select(spark_partition_id()).distinct().count() > 3
    assert_rows_match(actual_df, input_df)


@pytest.mark.parametrize(
    "name", [name for name in TABLE_SCHEMAS if name != "demand_exports"]
)
def test_loads_input_tables_from_csv(spark, awkward_dir, tmp_path, name):
    original_df = load_table(spark, awkward_dir, name)
    write_csv(original_df, f"{tmp_path}/{name}.csv", CSV_ENCODINGS.get(name, UTF8))
    assert_rows_match(load_table(spark, str(tmp_path), name), original_df)


def test_reads_part_demand_from_gb18030_with_chinese_header(spark, tmp_path):
    header = "零件,期间,类型,数量,频次,价格,数量级,慢流,替代,总成"
    line = '0123,2020-02-01 00:00:00,month,"",未分类,A,FAST,n,y,5'
    (tmp_path / "part_demand.csv").write_bytes(
        f"{header}\r\n{line}\r\n".encode(GB18030)
    )
    expected = (
        "0123",
        datetime(2020, 2, 1),
        "month",
        None,
        "未分类",
        "A",
        "FAST",
        "n",
        "y",
        5,
    )
    assert_rows_match(load_table(spark, str(tmp_path), "part_demand"), [expected])


@pytest.mark.parametrize(
    "line", ["S,2023-08-01,many", "S,2023-08-01", "S,2023-08-01,1,2"]
)
def test_read_fails_on_malformed_csv_line(spark, tmp_path, line):
    (tmp_path / "clamp_series.csv").write_text(f"series_id,ds,qty\n{line}\n")
    with pytest.raises(Exception, match="MALFORMED|CAST_INVALID_INPUT"):
        load_table(spark, str(tmp_path), "clamp_series").collect()


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    [file] = materialize(spark.range(1).coalesce(1), "example").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_scratch_scope_deletes_only_paths_created_in_scope(spark):
    existing_df = materialize(spark.range(3), "before")
    with scratch_scope(spark):
        scoped_path = new_scratch_path(spark, "inside")
        spark.range(1).write.parquet(scoped_path)
    assert not Path(scoped_path).exists()
    assert existing_df.count() == 3


@pytest.mark.parametrize(
    "names", [["a.csv", "earlier.csv", "b.csv"], ["a.csv", "b.csv", "a.csv"]]
)
@pytest.mark.parametrize("n_tasks", [1, 3])
def test_file_name_collision_fails_job_before_any_file_is_committed(
    spark, tmp_path, names, n_tasks
):
    (tmp_path / "earlier.csv").write_text("earlier")
    name_col = get(lit(names), col("id").cast("int")).alias("file_name")
    files_df = spark.range(0, 3, 1, n_tasks).select(
        name_col, lit(b"later").alias("file_bytes")
    )
    with pytest.raises(Exception, match="given twice"):
        write_files(files_df, str(tmp_path))
    assert {path.name: path.read_text() for path in tmp_path.iterdir()} == {
        "earlier.csv": "earlier"
    }
