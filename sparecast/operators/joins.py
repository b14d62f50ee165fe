"""Lookup joins that choose a join strategy from the measured size of the lookup table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, broadcast, lit, octet_length, struct
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from sparecast.functions.numbers import zero_if_null
from sparecast.session import materialize

MAX_BROADCAST_BYTES_KEY = "spark.sparecast.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 64 * 2**20

# Per-row overhead in a join's hash table.
ROW_OVERHEAD_BYTES = 32

# Size of a field in Spark's row format, which holds a number or a pointer to a variable-length value.
FIELD_BYTES = 8


def _estimate_value_bytes(value: Column, dtype: DataType) -> Column:
    if isinstance(dtype, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in dtype
            ),
            lit(FIELD_BYTES),
        )
    if isinstance(dtype, ArrayType):
        zero = lit(0).cast("long")
        payload_bytes = aggregate(
            value,
            zero,
            lambda acc, x: acc + _estimate_value_bytes(x, dtype.elementType),
        )
    elif isinstance(dtype, StringType | BinaryType):
        payload_bytes = octet_length(value)
    else:
        return lit(FIELD_BYTES)
    return zero_if_null(payload_bytes) + FIELD_BYTES


def total_bytes(df: DataFrame) -> Column:
    """Return an aggregate that estimates the memory `df` uses in a join, including string and array contents."""
    return zero_if_null(
        F.sum(_estimate_value_bytes(struct("*"), df.schema) + ROW_OVERHEAD_BYTES)
    )


def is_small(df: DataFrame, n_bytes: int | None = None) -> bool:
    """Return whether `df` is within the broadcast threshold, computing `total_bytes` unless `n_bytes` is given."""
    if n_bytes is None:
        [n_bytes] = df.agg(total_bytes(df)).first()
    return n_bytes <= int(
        df.sparkSession.conf.get(
            MAX_BROADCAST_BYTES_KEY, str(DEFAULT_MAX_BROADCAST_BYTES)
        )
    )


def broadcast_if_small(df: DataFrame, n_bytes: int | None = None) -> DataFrame:
    """Add a broadcast hint to `df` if it passes `is_small`.

    Above the threshold, a sort-merge join shuffles both sides and adaptive query execution splits skewed partitions.
    Spark only does so when both sides come directly from a shuffle, which the rebalance hint ensures.
    """
    return (
        broadcast(df) if is_small(df, n_bytes) else df.hint("rebalance").hint("merge")
    )


def materialize_lookup(df: DataFrame, name: str) -> DataFrame:
    """Materialize `df` and apply `broadcast_if_small`, avoiding recomputation for the size check and each join."""
    return broadcast_if_small(materialize(df, name))


def materialize_lookup_if_nonempty(df: DataFrame, name: str) -> DataFrame | None:
    """Like `materialize_lookup`, but measure and materialize `df` in a single job and return None if it is empty."""
    metrics = Observation()
    materialized = materialize(
        df.observe(metrics, total_bytes(df).alias("n_bytes")), name
    )
    return (
        broadcast_if_small(materialized, metrics.get["n_bytes"])
        if metrics.get["n_bytes"]
        else None
    )


def semi_join(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `df` whose join keys occur in `lookup`, which may be of any size. Null keys never match."""
    return df.join(
        broadcast_if_small(lookup.select(*keys).distinct()), list(keys), "left_semi"
    )
