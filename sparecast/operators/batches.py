"""Handing batches of rows to NumPy inside a task."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Just below the largest allocation by which glibc adjusts how much freed memory it keeps.
RETAINED_ALLOCATION_BYTES = 30 * 2**20


def enable_memory_reuse() -> None:
    """Let this process reuse the memory of short-lived arrays, instead of getting new pages for them every time.

    glibc keeps up to twice as much as the largest allocation that was freed. This one is never touched, so it costs
    nothing, and other allocators ignore it.
    """
    np.empty(RETAINED_ALLOCATION_BYTES, np.uint8)


def to_numpy(column: pa.Array) -> np.ndarray:
    """A non-empty column of numbers, or of nested lists of equal lengths, with one axis per level."""
    shape = [len(column)]
    while pa.types.is_list(column.type):
        shape.append(len(column[0]))
        column = column.flatten()
    return column.to_numpy(zero_copy_only=False).reshape(shape)


def to_arrow(values: np.ndarray | Sequence) -> pa.Array:
    """A column with one row per entry of `values`; further axes of an array become nested lists."""
    if not isinstance(values, np.ndarray):
        return pa.array(values)
    column = pa.array(values.ravel())
    for axis in reversed(range(1, values.ndim)):
        offsets = (
            np.arange(np.prod(values.shape[:axis]) + 1, dtype=np.int32)
            * values.shape[axis]
        )
        column = pa.ListArray.from_arrays(offsets, column)
    return column


def map_batches(
    rows: DataFrame,
    compute: Callable[..., Iterator[tuple]],
    reads: Sequence[str],
    adds: str,
    batch_rows: int,
) -> DataFrame:
    """Replace the columns `reads` by the columns that the DDL text `adds` declares.

    `compute` gets the Arrow columns of at most `batch_rows` rows, which bounds a task's memory. Every
    tuple of columns that it yields gives one output row per input row.
    """
    kept = [field for field in rows.schema if field.name not in reads]
    schema = StructType([*kept, *StructType.fromDDL(adds)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, batch_rows):
                chunk = batch.slice(offset, batch_rows)
                # A diverging model overflows. That is an outcome which the plans handle, not a fault.
                with np.errstate(over="ignore", invalid="ignore"):
                    results = list(compute(*(chunk[name] for name in reads)))
                for added in results:
                    columns = [
                        *(chunk[field.name] for field in kept),
                        *map(to_arrow, added),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, schema.names)

    return rows.mapInArrow(run, schema)
