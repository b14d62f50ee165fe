"""Next-month features for each part, updated incrementally from monthly demand that may arrive out of order.

Regardless of later arrivals, a part's features depend only on its first period with demand and its latest
`len(LAGS)` rows. Both are kept in the state store, so batches do not need to read any table.
"""

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrays_zip,
    col,
    get,
    lit,
    timestamp_add,
    to_timestamp_ntz,
)
from pyspark.sql.streaming import DataStreamReader

from sparecast.functions.numbers import finite
from sparecast.operators.monthly import placed_rows
from sparecast.plans.features import LAGS, RECENT_STATISTICS, with_recent_statistics
from sparecast.schemas import PART_DEMAND
from sparecast.streaming.job import StreamJob
from sparecast.streaming.state import reduce_readings_by_key
from sparecast.streaming.tables import BatchTable

_FEATURES_DDL = ", ".join(f"{name} double" for name in (*LAGS, *RECENT_STATISTICS))

# Sentinel for an unknown quantity, which counts as demand and sorts last within its period.
_UNKNOWN_SENTINEL = math.inf


def _select_latest_and_first_demand(
    periods: np.ndarray, quantities: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a part's latest rows, newest first, followed by its first row with demand if not already included."""
    newest_first = np.lexsort((quantities, periods))[::-1]
    latest_indices, older_indices = np.split(newest_first, [len(LAGS)])
    selected_indices = np.append(
        latest_indices, older_indices[quantities[older_indices] != 0][-1:]
    )
    return periods[selected_indices], quantities[selected_indices]


def _with_features(parts: DataFrame) -> DataFrame:
    """Compute features from each part's retained rows, dropping parts that have never had demand."""
    readings = arrays_zip("moments", "quantities")
    parts = parts.withColumn(
        "first_period",
        array_min(F.filter(readings, lambda row: row.quantities != 0)["moments"]),
    )
    lag_quantities = F.filter(readings, lambda row: row.moments >= col("first_period"))[
        "quantities"
    ]
    last_period = timestamp_add(
        "MICROSECOND", get("moments", 0), to_timestamp_ntz(lit("1970-01-01"))
    )
    parts = parts.withColumns({"last_period": last_period, "lags": lag_quantities})
    lags = {name: finite(get("lags", index)) for index, name in enumerate(LAGS)}
    return with_recent_statistics(
        parts.filter(col("first_period").isNotNull()).withColumns(lags)
    )


class LatestFeatures(StreamJob):
    """Maintains the latest period and the next period's lags and recent statistics for each part with demand."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema_ddl = f"part_id string, last_period timestamp_ntz, {_FEATURES_DDL}"
        self._parts = BatchTable(spark, f"{folder}/features", schema_ddl)

    def read(self, reader: DataStreamReader, source_path: str) -> DataFrame:
        demand = placed_rows(reader.schema(PART_DEMAND).parquet(source_path)).fillna(
            _UNKNOWN_SENTINEL, ["qty"]
        )
        return reduce_readings_by_key(
            demand.withColumnRenamed("period_start", "moment"),
            ["part_id"],
            _select_latest_and_first_demand,
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._parts.add(_with_features(batch), batch_id)

    def result(self) -> DataFrame:
        return self._parts.latest(["part_id"])
