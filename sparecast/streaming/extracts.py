"""Exactly-once ingestion of demand extracts from a landing folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, substring_index
from pyspark.sql.streaming import DataStreamReader

from sparecast.functions.numbers import zero_if_null
from sparecast.schemas import PART_DEMAND
from sparecast.sources import extracts, folders
from sparecast.streaming.job import StreamJob
from sparecast.streaming.tables import BatchTable

_LEDGER_DDL = (
    "file_name string, n_accepted long, n_rejected long, n_parts long, qty double,"
    " first_period timestamp_ntz, last_period timestamp_ntz"
)


class ExtractLoader(StreamJob):
    """Appends accepted lines to `part_demand` and rejected ones to `quarantine`, and keeps a per-file audit ledger."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.part_demand = BatchTable(
            spark, f"{folder}/part_demand", f"file_name string, {PART_DEMAND.toDDL()}"
        )
        self.quarantine = BatchTable(
            spark, f"{folder}/quarantine", "file_name string, raw_text string"
        )
        self._ledger = BatchTable(spark, f"{folder}/ledger", _LEDGER_DDL)

    def read(self, reader: DataStreamReader, source_path: str) -> DataFrame:
        return extracts.read_extract_lines(reader, source_path)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.part_demand.add(extracts.filter_accepted_lines(batch), batch_id)
        self.quarantine.add(extracts.filter_rejected_lines(batch), batch_id)
        # Empty files produce no rows, so add a placeholder row per file that does not affect the aggregates.
        file_name = folders.decode_file_name(substring_index("path", "/", -1)).alias(
            "file_name"
        )
        lines = batch.unionByName(
            self.batch_files(batch_id).select(file_name), allowMissingColumns=True
        )
        file_stats = lines.groupBy("file_name").agg(
            count_if(col("status") == extracts.ACCEPTED).alias("n_accepted"),
            count_if(col("status") == extracts.REJECTED).alias("n_rejected"),
            count_distinct("part_id").alias("n_parts"),
            zero_if_null(F.sum("qty")).alias("qty"),
            F.min("period_start").alias("first_period"),
            F.max("period_start").alias("last_period"),
        )
        self._ledger.add(file_stats, batch_id)

    def result(self) -> DataFrame:
        return self._ledger.read()
