"""Stateful reduction that keeps a few readings per key in Spark's state store, so batches need not reread a table."""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

# Reduces one key's moments and quantities to the few readings that may still be needed, regardless of later arrivals.
Reduction = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

# Hot keys with more rows than this in one Arrow batch are reduced before the shuffle.
MAX_UNREDUCED_ROWS = 64

# Transferring a state entry to Python costs far more than reducing a key's readings, so keys are hashed into buckets
# with one entry each. Changing the bucket count invalidates existing checkpoints.
N_BUCKETS = 4096

_READINGS_DDL = "moments array<long>, quantities array<double>"
_STATE_DDL = "keys array<array<string>>, moments array<array<long>>, quantities array<array<double>>"


def reduce_readings_by_key(
    stream: DataFrame, keys: Sequence[str], reduction: Reduction
) -> DataFrame:
    """For each key in a batch, apply `reduction` to its readings so far and emit the `moments` and `quantities`.

    `stream` must have non-null string `keys`, an integer or timestamp `moment`, and a non-null `qty`.
    """
    keys, schema = list(keys), StructType.fromDDL(
        "".join(f"{key} string, " for key in keys) + _READINGS_DDL
    )
    arrow_schema = pa.schema(
        {**dict.fromkeys(keys, pa.string()), "moment": pa.int64(), "qty": pa.float64()}
    )

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_key = pa.table(batch.cast(arrow_schema)).group_by(
                keys, use_threads=False
            )
            aggregated = by_key.aggregate(
                [("moment", "list"), ("qty", "list")]
            ).rename_columns(schema.names)
            is_hot_key = pc.greater(
                pc.list_value_length(aggregated["moments"]), MAX_UNREDUCED_ROWS
            )
            hot_key_rows = aggregated.filter(is_hot_key).to_pylist()
            for row in hot_key_rows:
                row["moments"], row["quantities"] = reduction(
                    np.array(row["moments"]), np.array(row["quantities"])
                )
            yield from aggregated.filter(pc.invert(is_hot_key)).to_batches()
            yield pa.RecordBatch.from_pylist(hot_key_rows, aggregated.schema)

    def update_state(
        bucket: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        state_by_key = (
            {tuple(key): readings for key, *readings in zip(*state.get)}
            if state.exists
            else {}
        )
        updates = {}
        for pdf in pdf_iter:
            new_readings = defaultdict(list)
            for *key, moments, quantities in zip(
                *(pdf[name].tolist() for name in schema.names)
            ):
                new_readings[tuple(key)].append((moments, quantities))
            for key, readings in new_readings.items():
                moments, quantities = state_by_key.get(key, ((), ()))
                merged_readings = map(
                    np.concatenate,
                    zip((np.array(moments, np.int64), quantities), *readings),
                )
                state_by_key[key] = updates[key] = [
                    values.tolist() for values in reduction(*merged_readings)
                ]
        state.update((list(state_by_key), *zip(*state_by_key.values())))
        yield pd.DataFrame(
            [(*key, *readings) for key, readings in updates.items()],
            columns=schema.names,
            dtype=object,
        )

    pre_aggregated = stream.select(*arrow_schema.names).mapInArrow(
        pre_aggregate, schema
    )
    buckets = pre_aggregated.withColumn(
        "_bucket", pmod(xxhash64(*keys), lit(N_BUCKETS))
    ).groupBy("_bucket")
    return buckets.applyInPandasWithState(
        update_state, schema, _STATE_DDL, "append", GroupStateTimeout.NoTimeout
    )
