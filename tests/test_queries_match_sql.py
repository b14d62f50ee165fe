"""Tests that each query with a reference SQL statement returns the same rows as that statement in DuckDB."""

import pytest

from sparecast.operators.joins import MAX_BROADCAST_BYTES_KEY
from sparecast.queries import parts
from sparecast.queries.catalog import QUERIES
from sparecast.queries.statements import SQL_DIR, load_statement
from tests.comparison import assert_rows_match, run_sql

SQL_QUERY_NAMES = sorted(path.stem for path in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    assert_rows_match(
        QUERIES[name](spark, data_dir), run_sql(load_statement(name), data_dir)
    )


@pytest.mark.parametrize(
    "name",
    [
        "late_arrival_refresh",
        "class_value_inventory",
        "feature_table_export",
        "launch_errors_by_part",
    ],
)
def test_query_matches_reference_sql_with_broadcast_disabled(
    spark, awkward_dir, tiny_groups, session_conf, name
):
    session_conf(MAX_BROADCAST_BYTES_KEY, 0)
    assert_rows_match(
        QUERIES[name](spark, awkward_dir), run_sql(load_statement(name), awkward_dir)
    )


@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(SQL_QUERY_NAMES)))
def test_query_without_reference_sql_returns_no_rows_for_empty_input(
    spark, empty_dir, name
):
    assert QUERIES[name](spark, empty_dir).isEmpty()
