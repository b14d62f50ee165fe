"""Heavy-hitter detection with a count-min sketch (Cormode and Muthukrishnan 2005), without shuffling the input.

Each key increments one cell in every row of the sketch, so its count is never underestimated. Each task emits one
fixed-size sketch regardless of key cardinality. Spark's built-in sketch cannot be probed from within a query.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, shiftright, substring, xxhash64

from sparecast.session import coalesce_to_task_count

# Each sketch row uses a different 16 bits of the key's 64-bit hash as its cell index.
DEPTH, CELL_BITS = 4, 16
SKETCH_WIDTH = 2**CELL_BITS

# Number of tasks that merge the partial sketches. Only their results are collected to the driver.
N_MERGE_TASKS = 4

# Allowance for random collision noise in a cell, in standard deviations.
NOISE_STDDEVS = 6


def _build_partial_sketch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    cells = np.zeros((DEPTH, SKETCH_WIDTH), np.int64)
    for batch in batches:
        for row in range(DEPTH):
            np.add.at(
                cells[row],
                batch["hash"].to_numpy() >> row * CELL_BITS & SKETCH_WIDTH - 1,
                1,
            )
    yield pa.record_batch({"cells": [cells.tobytes()]})


def _sum_sketches(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    sketches = (
        np.frombuffer(cells.as_buffer(), np.int64)
        for batch in batches
        for cells in batch["cells"]
    )
    return sum(sketches, np.zeros(DEPTH * SKETCH_WIDTH, np.int64)).reshape(
        DEPTH, SKETCH_WIDTH
    )


def _merge_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield pa.record_batch({"cells": [_sum_sketches(batches).tobytes()]})


@dataclass(frozen=True)
class CountMinSketch:
    """A count-min sketch of key frequencies, with counters in `cells` indexed by `key_hash`."""

    key_hash: Column
    cells: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, *keys: str) -> Self:
        """Build a sketch of the row count per key in a single scan of the `keys` columns."""
        key_hash = xxhash64(*keys)
        sketches = coalesce_to_task_count(df.select(key_hash.alias("hash"))).mapInArrow(
            _build_partial_sketch, "cells binary"
        )
        merged = sketches.repartition(N_MERGE_TASKS).mapInArrow(
            _merge_sketches, "cells binary"
        )
        return cls(key_hash, _sum_sketches(merged.toArrow().to_batches()))

    def may_exceed(self, threshold: int) -> Column | None:
        """Return a filter for keys with more than `threshold` rows, or None if no such keys are detected.

        The filter may match a few false positives. Once a table has more keys than the sketch has cells, a key must
        also exceed the collision noise. That takes about sqrt(n) / 20 rows in a table of n rows, so a missed key
        produces fewer than n / 400 pairs.
        """
        noise_floor = np.median(self.cells)
        is_heavy = self.cells > max(
            threshold, noise_floor + NOISE_STDDEVS * np.sqrt(noise_floor)
        )
        if not is_heavy.any(axis=1).all():
            return None

        def is_in_heavy_cell(row: int) -> Column:
            cell_index = (
                shiftright(self.key_hash, row * CELL_BITS)
                .bitwiseAND(SKETCH_WIDTH - 1)
                .cast("int")
            )
            return substring(lit(is_heavy[row].tobytes()), cell_index + 1, 1) == lit(
                b"\x01"
            )

        return reduce(and_, map(is_in_heavy_cell, range(DEPTH)))
