"""Streaming sink tables, stored as plain Parquet partitioned by batch ID and readable by any Spark job."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc
from pyspark.sql.types import StructType

from sparecast.operators.groups import top_n_per_key
from sparecast.sources import folders

# The `batch_id` of the seed rows written before the first micro-batch.
INITIAL_BATCH_ID = -1

MONTH_COLUMNS = ("year", "month")


class BatchTable:
    """A table with idempotent writes per batch ID, so that replaying a batch is a no-op.

    Each batch is written to a hidden staging folder and then renamed, so it becomes visible to readers atomically.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.partition_by = list(partition_by)
        self.schema = StructType.fromDDL(schema)
        folders.create_folder(spark, path)

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return folders.exists(self.spark, f"{self.path}/batch_id={batch_id}")

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Append `df`, conformed to the table's schema, unless this batch is already committed."""
        # Spark replays only its last batch. An earlier ID is a new batch that would be wrongly skipped as a replay.
        if self.has(batch_id + 1):
            raise RuntimeError(
                f"{self.path} is ahead of the stream's checkpoint; start in a new folder"
            )
        if self.has(batch_id):
            return
        df = df.select(*self.schema.names).to(self.schema)
        staging_path = f"{self.path}/_{uuid.uuid4().hex}"
        if self.partition_by:
            df = df.hint("rebalance", *self.partition_by)
        df.write.parquet(staging_path, partitionBy=self.partition_by)
        folders.rename(self.spark, staging_path, f"{self.path}/batch_id={batch_id}")

    def _with_batch_id(self) -> DataFrame:
        return self.spark.read.schema(f"{self.schema.toDDL()}, batch_id long").parquet(
            self.path
        )

    def read(self) -> DataFrame:
        """Return the rows of all committed batches."""
        return self._with_batch_id().select(*self.schema.names)

    def latest(self, keys: Sequence[str]) -> DataFrame:
        """Return the latest row for each key, by batch ID."""
        return top_n_per_key(self._with_batch_id(), keys, [desc("batch_id")]).select(
            *self.schema.names
        )


def filter_to_matching_months(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Filter `df` to the `year` and `month` pairs in `reference_df`, with a predicate that allows partition pruning."""
    month_key = col("year").cast("long") * 100 + col("month")
    return df.filter(
        month_key.isin(
            [key for [key] in reference_df.select(month_key).distinct().collect()]
        )
    )
