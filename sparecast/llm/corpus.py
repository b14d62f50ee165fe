"""Helpers for selecting the input columns of a document table and processing its texts in size-bounded chunks."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from sparecast.llm.arrays import find_run_offsets
from sparecast.session import apply_defaults

# Bytes of text that a task processes at a time. Documents are never split, so a long one can exceed this size.
CHUNK_BYTES = 2 * 2**20

# Zero-based, half-open ranges within a text.
SPANS_TYPE = "array<struct<start: int, end: int>>"


def select_texts(
    documents: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Select `doc_id`, `text` and `passthrough_columns`, and apply the library's defaults to the session."""
    apply_defaults(documents.sparkSession)
    return documents.select(
        col("doc_id").cast("long"), col("text").cast("string"), *passthrough_columns
    )


def compute_shard_count(df: DataFrame, shard_bytes: int) -> int:
    """Return the number of shards needed to hold the `text` column with at most `shard_bytes` per shard."""
    [n_bytes] = df.agg(F.sum(octet_length("text"))).first()
    return max(1, math.ceil((n_bytes or 0) / shard_bytes))


def iter_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES, by: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of whole rows, each with about `limit` bytes or list elements in column `by`."""
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[by].type)
            else pc.binary_length
        )
        cumulative_sizes = np.cumsum(
            length_fn(batch[by]).fill_null(0).to_numpy(), dtype=np.int64
        )
        if len(cumulative_sizes):
            chunk_size = cumulative_sizes[-1] // (cumulative_sizes[-1] // limit + 1) + 1
            yield from (
                batch[start:end]
                for start, end in pairwise(
                    find_run_offsets(cumulative_sizes // chunk_size).tolist()
                )
            )


def make_batch_builder(schema: str) -> Callable[..., pa.RecordBatch]:
    """Return a function that builds an Arrow batch with the DDL `schema` from NumPy arrays, Arrow arrays or lists."""
    arrow_schema = pa.schema(
        (field.name, to_arrow_type(field.dataType))
        for field in StructType.fromDDL(schema)
    )

    def build_batch(*columns: Sequence) -> pa.RecordBatch:
        typed_columns = [
            (
                column.cast(data_type)
                if isinstance(column, pa.Array)
                else pa.array(column, data_type)
            )
            for column, data_type in zip(columns, arrow_schema.types, strict=True)
        ]
        return pa.RecordBatch.from_arrays(typed_columns, schema=arrow_schema)

    return build_batch


def annotate(
    df: DataFrame,
    compute_columns: Callable[[pa.RecordBatch], Sequence],
    added_ddl: str,
    drops: Sequence[str] = (),
    limit: int = CHUNK_BYTES,
    by: str = "text",
) -> DataFrame:
    """Add the columns declared in `added_ddl` to `df` by calling `compute_columns` on each chunk from `iter_chunks`.

    New columns replace existing ones of the same name. Columns in `drops` are not serialised back from Python.
    """
    added_schema = StructType.fromDDL(added_ddl)
    build_batch = make_batch_builder(added_ddl)
    retained_fields = [
        field
        for field in df.schema
        if field.name.lower() not in (*added_schema.names, *drops)
    ]
    output_schema = StructType([*retained_fields, *added_schema])

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, limit, by):
            columns = [
                *(chunk[field.name] for field in retained_fields),
                *build_batch(*compute_columns(chunk)).columns,
            ]
            yield pa.RecordBatch.from_arrays(columns, output_schema.names)
        # The Python worker outlives its task, so release freed buffers to make the memory available to later stages.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, output_schema)
