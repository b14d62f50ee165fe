"""Tests for filtering by part: predicate pushdown, covering prefixes for data skipping, and invalid UTF-8 IDs."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from sparecast.operators import part_lists
from sparecast.operators.part_lists import (
    find_covering_prefixes,
    filter_by_parts,
    to_part_table,
)
from sparecast.schemas import DEMAND_HISTORY, PART_DEMAND
from sparecast.sources.datasets import load_table
from tests.comparison import assert_rows_match


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_scan_metrics(df) -> dict[str, int]:
    """Run the query and return the number of files opened and rows read after Parquet data skipping."""
    df.collect()
    metrics = df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics()
    return {name: metrics.apply(name).value() for name in ("numFiles", "numOutputRows")}


def test_short_part_list_is_pushed_down_to_parquet_scan(
    spark, sample_dir, session_conf
):
    session_conf("spark.sql.maxMetadataStringLength", 10_000)
    for parts in (
        ["b", "a"],
        spark.createDataFrame([("a",), ("b",), ("a",)], "part_id string"),
    ):
        plan = get_executed_plan(
            filter_by_parts(load_table(spark, sample_dir, "demand_history"), parts)
        )
        assert re.search(r"PushedFilters: \[.*In\(part_id, \[a,b\]\)", plan)
        assert "Join" not in plan


def test_finds_longest_covering_prefixes_within_count_limit(spark, monkeypatch):
    parts = to_part_table(
        spark, ["ax11", "ax12", "ay", "零件1", "零件2", "b_1", "c" * 5000, "", None]
    )
    truncated_prefix = "c" * part_lists.MAX_PREFIX_LENGTH
    for max_prefixes, expected in (
        (5, ["ax1", "ay", "b", truncated_prefix, "零件"]),
        (4, ["a", "b", truncated_prefix, "零件"]),
        (3, [""]),
    ):
        monkeypatch.setattr(part_lists, "MAX_PREFIXES_IN_FILTER", max_prefixes)
        assert find_covering_prefixes(parts) == expected


def test_filter_matches_part_ids_with_invalid_utf8(spark, tmp_path):
    # These malformed part IDs are synthetic.
    codes_df = spark.createDataFrame(
        [(b"a\xff",), (b"a\xfe",), (b"\xe4a",), (b"a",)], "code binary"
    )
    codes_df.withColumn("part_id", col("code").cast("string")).write.parquet(
        f"{tmp_path}/parts"
    )
    parts_df = spark.read.parquet(f"{tmp_path}/parts")
    for code in (b"a\xff", b"\xe4a"):
        assert_rows_match(
            filter_by_parts(parts_df, parts_df.filter(col("code") == code)).select(
                "code"
            ),
            [(code,)],
        )
