"""Daily and monthly demand totals, updated incrementally from the stream of booked order lines."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamReader

from sparecast.functions.dates import year_and_month
from sparecast.operators.order_lines import (
    INVALID_STATUSES,
    deduplicate_arrivals,
    filter_usable_lines,
    with_status,
)
from sparecast.schemas import (
    DEMAND_ARRIVALS,
    SERIES_KEYS,
    SERIES_DDL,
    SERIES_MONTH_KEYS,
)
from sparecast.settings import DEFAULT_SETTINGS, ForecastSettings
from sparecast.streaming.job import StreamJob
from sparecast.streaming.tables import MONTH_COLUMNS, INITIAL_BATCH_ID, BatchTable


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, first_indices = np.unique(batch["entry_id"].to_numpy(), return_index=True)
        yield batch.take(first_indices)


class DeduplicatedBookingsJob(StreamJob):
    """A streaming job that deduplicates bookings across batches.

    There is no watermark, because a duplicate may arrive at any time. The state store therefore grows by one
    `entry_id` per booking.
    """

    columns = (
        "entry_id",
        "posted_at",
        *SERIES_KEYS,
        "date_key",
        "qty",
        "forecast_flag",
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: ForecastSettings = DEFAULT_SETTINGS,
    ):
        super().__init__(spark, folder)
        self.settings = settings

    def read(self, reader: DataStreamReader, source_path: str) -> DataFrame:
        arrivals = (
            reader.schema(DEMAND_ARRIVALS).parquet(source_path).select(*self.columns)
        )
        # Spark does no map-side deduplication on streams, so a heavily duplicated entry would skew the shuffle.
        return deduplicate_arrivals(
            arrivals.mapInArrow(_deduplicate_within_batches, arrivals.schema)
        )

    def usable(self, lines: DataFrame) -> DataFrame:
        """Return the usable order lines with `year` and `month` derived from `ds`."""
        return filter_usable_lines(lines, self.settings.history_start).select(
            "*", *year_and_month("ds")
        )


class DailyDemand(DeduplicatedBookingsJob):
    """Aggregates booked demand per series and day. Bookings with a null key or an invalid date go to `quarantine`."""

    columns = tuple(DEMAND_ARRIVALS.names)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: ForecastSettings = DEFAULT_SETTINGS,
    ):
        super().__init__(spark, folder, settings)
        self.quarantine = BatchTable(
            spark, f"{folder}/quarantine", f"{DEMAND_ARRIVALS.toDDL()}, status string"
        )
        totals_ddl = f"{SERIES_DDL}, ds date, qty double, n_entries long, last_posted_at timestamp_ntz"
        self._days = BatchTable(
            spark, f"{folder}/days", f"{totals_ddl}, year int, month int", MONTH_COLUMNS
        )

    @staticmethod
    def _totals(df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("qty", "n_entries"))
        return df.groupBy(*SERIES_KEYS, "ds", *MONTH_COLUMNS).agg(
            *sums, F.max("last_posted_at").alias("last_posted_at")
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        lines_with_status = with_status(batch, self.settings.history_start)
        self.quarantine.add(
            lines_with_status.filter(col("status").isin(*INVALID_STATUSES)), batch_id
        )
        entries = self.usable(batch).withColumns(
            {"n_entries": lit(1), "last_posted_at": col("posted_at")}
        )
        self._days.add(self._totals(entries), batch_id)

    def result(self) -> DataFrame:
        return self._totals(self._days.read()).drop(*MONTH_COLUMNS)


class MonthlyDemand(DeduplicatedBookingsJob):
    """Aggregates demand per series and month, seeded from `history`. Late-arriving bookings update closed months."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history: DataFrame,
        settings: ForecastSettings = DEFAULT_SETTINGS,
    ):
        super().__init__(spark, folder, settings)
        totals_ddl = f"{SERIES_DDL}, year int, month int, qty double, arrived_qty double, n_entries long"
        self._months = BatchTable(spark, f"{folder}/months", totals_ddl, MONTH_COLUMNS)
        if not self._months.has(INITIAL_BATCH_ID):
            history_lines = self.usable(history).withColumns(
                {"arrived_qty": lit(0.0), "n_entries": lit(0)}
            )
            self._months.add(self._totals(history_lines), INITIAL_BATCH_ID)

    @staticmethod
    def _totals(df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("qty", "arrived_qty", "n_entries"))
        return df.groupBy(*SERIES_MONTH_KEYS).agg(*sums)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        entries = self.usable(batch).withColumns(
            {"arrived_qty": col("qty"), "n_entries": lit(1)}
        )
        self._months.add(self._totals(entries), batch_id)

    def result(self) -> DataFrame:
        return self._totals(self._months.read())
