"""Assertion helpers that ignore row order and tolerate floating-point error."""

from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from sparecast.sources.datasets import TABLE_SCHEMAS


def _in_order(table: pa.Table) -> pa.Table:
    scalar_columns = [
        column for column in table.columns if not pa.types.is_nested(column.type)
    ]
    non_float_columns = [
        column for column in scalar_columns if not pa.types.is_floating(column.type)
    ]
    sort_keys = non_float_columns + [
        pc.round(column, 5)
        for column in scalar_columns
        if pa.types.is_floating(column.type)
    ]
    keys_by_name = {str(index): key for index, key in enumerate(sort_keys)}
    return table.take(
        pc.sort_indices(
            pa.table(keys_by_name), [(name, "ascending") for name in keys_by_name]
        )
    )


def _find_mismatch_indices(
    actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> np.ndarray:
    """Return the row indices at which two columns differ."""
    if pa.types.is_list(actual.type):
        length_mismatches = _find_mismatch_indices(
            pc.list_value_length(actual), pc.list_value_length(expected)
        )
        if len(length_mismatches):
            return length_mismatches
        element_mismatches = _find_mismatch_indices(
            pc.list_flatten(actual), pc.list_flatten(expected)
        )
        return pc.list_parent_indices(actual).to_numpy()[element_mismatches]
    if pa.types.is_floating(actual.type):
        matches = np.isclose(
            actual.to_numpy(), expected.to_numpy(), rtol=1e-8, atol=1e-9, equal_nan=True
        )
    else:
        matches = pc.equal(actual, expected).fill_null(True).to_numpy()
    return np.flatnonzero(
        ~matches | (actual.is_null().to_numpy() != expected.is_null().to_numpy())
    )


def assert_rows_match(
    actual: DataFrame, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    actual = _in_order(actual.toArrow())
    if isinstance(expected, DataFrame):
        expected = expected.toArrow()
    if not isinstance(expected, pa.Table):
        records = [dict(zip(actual.column_names, row, strict=True)) for row in expected]
        expected = pa.Table.from_pylist(
            records, pa.schema(field.with_nullable(True) for field in actual.schema)
        )
    expected = _in_order(expected)
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"found {actual.num_rows} rows: {actual[:9].to_pylist()}"
    for name in actual.column_names if actual.num_rows else ():
        mismatches = _find_mismatch_indices(actual[name], expected[name])
        examples = (
            actual.take(mismatches[:2]).to_pylist(),
            expected.take(mismatches[:2]).to_pylist(),
        )
        assert not len(
            mismatches
        ), f"{name} differs in {len(mismatches)} rows; found and expected: {examples}"


def assert_quantiles_within_rank_tolerance(
    estimates: dict[float, float], values: Iterable[float], tolerance: float
) -> None:
    """Assert that quantile estimates are non-decreasing and within `tolerance` of their target rank in `values`."""
    values = np.asarray(values)
    assert list(estimates.values()) == sorted(estimates.values())
    for fraction, estimate in estimates.items():
        assert values.min() <= estimate <= values.max()
        assert (values < estimate).sum() <= (fraction + tolerance) * len(values) + 1
        assert (values <= estimate).sum() >= (fraction - tolerance) * len(values) - 1


def run_sql(sql: str, data_dir: Path | str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))
