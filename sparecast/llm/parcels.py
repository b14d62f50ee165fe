"""Shuffle one small record per word of a corpus by packing the records into binary columns.

One row per n-gram would take several times the space of the text. Instead, all of a chunk's records for one shard are
packed into a blob (the `parcel` column) and compressed by byte plane, so little more than their hashes is shuffled.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import spark_partition_id

from sparecast.llm import arrays
from sparecast.llm.corpus import iter_chunks

PACKED_RECORDS_SCHEMA = "shard long, parcel binary"

# Approximate number of uncompressed bytes that an intermediate shuffle stage unpacks at a time.
RELAY_BYTES = 16 * 2**20


def assign_shards(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Range-partition 64-bit hashes into equal-width shards, so shard order follows hash order."""
    return ((hashes >> 32) * np.uint64(n_shards) >> 32).astype(np.int64)


def make_records(dtype: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array from field values. The first field must be an array, as it sets the length."""
    records = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def _batch_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Group blobs into tables, flushing each as soon as its uncompressed size reaches `target_bytes`."""
    buffer, n_bytes = [], 0
    for batch in batches:
        for blob in batch["parcel"].to_pylist():
            buffer.append(blob)
            n_bytes += zstandard.frame_content_size(blob)
            if n_bytes >= target_bytes:
                yield pa.table({"parcel": buffer})
                buffer, n_bytes = [], 0
    if buffer:
        yield pa.table({"parcel": buffer})


@dataclass(frozen=True)
class Route:
    """Shuffles records of dtype `layout` to the shards assigned by the partition function `address`.

    With very many shards, a chunk would have only a record or two per shard. Each task therefore writes to at most
    `fan_out` targets. Beyond that, records are first shuffled to shard ranges, where `combine` can pre-aggregate them.
    Ranges are as narrow as `fan_out` allows, and intermediate stages process their input in batches of `relay_bytes`.
    """

    layout: np.dtype
    n_shards: int
    address: Callable[[np.ndarray], np.ndarray]
    combine: Callable[[np.ndarray], np.ndarray] = np.asarray
    fan_out: int = 1024
    relay_bytes: int = RELAY_BYTES

    @property
    def widths(self) -> list[int]:
        """The number of shards per target range at each shuffle stage."""
        widths = [math.ceil(self.n_shards / self.fan_out)]
        while widths[-1] > 1:
            widths.append(math.ceil(widths[-1] / self.fan_out))
        return widths

    def pack(self, records: np.ndarray, width: int | None = None) -> pa.Table:
        """Pack records into one compressed blob per range of `width` shards, defaulting to the first stage's width."""
        targets = self.address(records) // (width or self.widths[0])
        offsets = targets - targets.min(initial=self.n_shards)
        order = np.argsort(
            offsets.astype(np.min_scalar_type(offsets.max(initial=0))), kind="stable"
        )
        targets = targets[order]
        record_bytes = (
            records.take(order).view(np.uint8).reshape(-1, self.layout.itemsize)
        )
        run_offsets = arrays.find_run_offsets(targets)
        compressor = zstandard.ZstdCompressor(level=1)
        blobs = [
            compressor.compress(record_bytes[start:end].T.tobytes())
            for start, end in pairwise(run_offsets.tolist())
        ]
        return pa.table(
            {"shard": targets[run_offsets[:-1]], "parcel": pa.array(blobs, pa.binary())}
        )

    def unpack(self, packed: pa.Table) -> np.ndarray:
        """Decompress a table of blobs into a single record array."""
        decompressor = zstandard.ZstdDecompressor()
        record_size = self.layout.itemsize
        buffers = (
            decompressor.decompress(blob) for blob in packed["parcel"].to_pylist()
        )
        planes = [
            np.frombuffer(buffer, np.uint8).reshape(record_size, -1).T
            for buffer in (b"", *buffers)
        ]
        record_bytes = np.concatenate(
            planes, out=np.empty((sum(map(len, planes)), record_size), np.uint8)
        )
        return record_bytes.ravel().view(self.layout)

    def relayed(self, packed: DataFrame) -> DataFrame:
        """Shuffle and repack first-stage blobs until each one targets a single final shard."""
        for width, next_width in pairwise(self.widths):
            # A retried task may pack its records differently, but they are all routed the same way as before.
            grouped = packed.withColumn("part", spark_partition_id() % width).groupBy(
                "shard", "part"
            )
            packed = grouped.applyInArrow(
                self._relay(next_width), PACKED_RECORDS_SCHEMA
            )
        return packed

    def deliver(self, packed: DataFrame) -> GroupedData:
        """Run first-stage blobs through any intermediate stages and group them by final shard."""
        return self.relayed(packed).groupBy("shard")

    def _relay(
        self, width: int
    ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def repack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for packed in _batch_by_size(batches, self.relay_bytes):
                yield from self.pack(
                    self.combine(self.unpack(packed)), width
                ).to_batches()

        return repack

    def send(
        self, texts: DataFrame, extract_records: Callable[[pa.RecordBatch], np.ndarray]
    ) -> GroupedData:
        """Apply `extract_records` to each chunk of `texts` and return the packed records grouped by shard."""

        def pack_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in iter_chunks(batches):
                yield from self.pack(extract_records(chunk)).to_batches()

        return self.deliver(texts.mapInArrow(pack_chunks, PACKED_RECORDS_SCHEMA))
