"""Tests for raw extract ingestion. All file contents, including the corrupt records, are synthetic."""

import csv
from datetime import datetime

import pyarrow.parquet as pq
from sparecast.queries.parts import demand_export_ingest
from sparecast.sources.tables import read_parquet_table
from tests.comparison import assert_rows_match
from tests.made_up import make_extract_bytes, write_data_dir

LINE = "0123,2020-02-01 00:00:00,month,4,C,A,SLOW,n,n,5"
RECORD = ("0123", datetime(2020, 2, 1), "month", 4.0, "C", "A", "SLOW", "n", "n", 5)
NULL_RECORD = (None,) * 10


def replace_field(index: int, text: str) -> str:
    return ",".join(
        text if i == index else field for i, field in enumerate(LINE.split(","))
    )


def test_well_formed_fields_keep_their_values(spark, tmp_path):
    cases = [
        *[
            (0, text, text)
            for text in (" a ", "零件𠀀", "#1", "a\\", "a\rb", "x" * 50_000)
        ],
        *[(index, empty, None) for index in (0, 1, 3, 9) for empty in ("", '""')],
        (4, '"B,待复核"', "B,待复核"),
        (5, '"C ""暂定"""', 'C "暂定"'),
        (5, '""""', '"'),
        (3, '"-1.5e2"', -150.0),
        (3, ".5", 0.5),
        (9, "-2147483648", -(2**31)),
    ]
    data_dir = write_data_dir(
        tmp_path,
        demand_exports=[
            ("f", make_extract_bytes(replace_field(i, t) for i, t, _ in cases))
        ],
    )
    expected = [
        ("f", True, *RECORD[:index], value, *RECORD[index + 1 :])
        for index, _, value in cases
    ]
    assert_rows_match(demand_export_ingest(spark, data_dir), expected)


def test_malformed_lines_are_quarantined_with_raw_text(spark, tmp_path):
    malformed_lines = [
        *[" ", "a,b", f"{LINE},", LINE[5:]],
        *[replace_field(0, text) for text in ('"open', '"a"b', 'a"b')],
        *[
            replace_field(1, text)
            for text in (
                "2020/6/1",
                "2020-02-01",
                "2021-02-29 00:00:00",
                "2020-02-01 24:00:00",
            )
        ],
        *[
            replace_field(3, text)
            for text in ("缺货", '"1,250"', "NaN", "Infinity", "1e999", "1d", "４")
        ],
        *[replace_field(9, text) for text in ("4号", "4.0", "2147483648")],
    ]
    undecodable = b"\xff" + LINE.encode()
    data_dir = write_data_dir(
        tmp_path,
        demand_exports=[
            ("f", make_extract_bytes([LINE, *malformed_lines]) + undecodable)
        ],
    )
    result_df = demand_export_ingest(spark, data_dir, output=f"{tmp_path}/out")
    assert_rows_match(
        result_df,
        [("f", True, *RECORD)]
        + [("f", False, *NULL_RECORD)] * (len(malformed_lines) + 1),
    )
    assert_rows_match(
        read_parquet_table(spark, f"{tmp_path}/out/part_demand"), [("f", *RECORD)]
    )
    quarantine_df = read_parquet_table(spark, f"{tmp_path}/out/quarantine")
    assert_rows_match(
        quarantine_df, [("f", text) for text in (*malformed_lines, f"\\xff{LINE}")]
    )


def test_skips_only_header_and_empty_lines_regardless_of_file_name(spark, tmp_path):
    names = [
        "plain.csv",
        "a b+%41[1]*.csv",
        "需求:1.csv",
        "_hidden",
        ".hidden",
        "../outside",
        "x.gz",
        "x._COPYING_",
    ]
    files = [(name, f"{LINE}\r\n\r\n{LINE}\n\n{LINE}".encode()) for name in names]
    files += [
        ("no bytes", b""),
        ("header only", make_extract_bytes([])),
        ("empty header", f"\n{LINE}\n".encode()),
    ]
    result_df = demand_export_ingest(
        spark, write_data_dir(tmp_path, demand_exports=files)
    )
    assert_rows_match(
        result_df, [(name, True, *RECORD) for name in (*names, *names, "empty header")]
    )


def reference_parse_record(line: str) -> tuple:
    try:
        [fields] = csv.reader([line], strict=True)
        (
            part,
            period,
            period_type,
            qty,
            freq,
            price,
            size,
            slow,
            substitute,
            assembly,
        ) = (field or None for field in fields)
        period = period and datetime.strptime(period, "%Y-%m-%d %H:%M:%S")
        qty, assembly = qty and float(qty), assembly and int(assembly)
        return (
            True,
            part,
            period,
            period_type,
            qty,
            freq,
            price,
            size,
            slow,
            substitute,
            assembly,
        )
    except (ValueError, csv.Error):
        return False, *NULL_RECORD


def test_sample_extract_ingestion_matches_csv_module(spark, larger_dir):
    files = pq.read_table(f"{larger_dir}/demand_exports.parquet").to_pylist()
    expected = [
        (file["file_name"], *reference_parse_record(line))
        for file in files
        for line in file["file_bytes"].decode("gb18030").splitlines()[1:]
        if line
    ]
    assert_rows_match(demand_export_ingest(spark, larger_dir), expected)
