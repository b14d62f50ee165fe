"""Base class for streaming jobs with a file source, a checkpoint and idempotent micro-batches."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from sparecast.session import apply_defaults, new_scratch_path, scratch_scope
from sparecast.sources import folders

# Limits the batch size when processing a backlog, which also bounds the rows a single key can send to one task.
MAX_BYTES_PER_BATCH = 8 * 2**30


class StreamJob(ABC):
    """A job that streams files from a source folder and updates tables in `folder` on each micro-batch.

    The checkpoint is stored alongside the tables, so a new instance on the same folder resumes where the last one
    stopped. Spark may replay the last batch on restart; table writes are idempotent per batch ID.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = apply_defaults(spark)
        self.folder = folder

    @abstractmethod
    def read(self, reader: DataStreamReader, source_path: str) -> DataFrame:
        """Build the job's streaming DataFrame, including any stateful operators."""

    @abstractmethod
    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main table as of the last batch."""

    def start(
        self,
        source_path: str,
        *,
        every: str | None = None,
        max_files: int | None = None,
    ) -> StreamingQuery:
        """Start the query with trigger interval `every` (e.g. '5 minutes'), or process available files and stop.

        Each batch is limited to `max_files` files if given, otherwise to `MAX_BYTES_PER_BATCH`.
        """
        rate_limit = (
            {"maxFilesPerTrigger": max_files}
            if max_files
            else {"maxBytesPerTrigger": MAX_BYTES_PER_BATCH}
        )
        # By default Spark ignores files modified more than a week before the newest one it has seen.
        stream = self.read(
            self.spark.readStream.options(maxFileAge="36500d", **rate_limit),
            source_path,
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = stream.writeStream.foreachBatch(self._run_batch).trigger(**trigger)
        return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def catch_up(self, source_path: str, *, max_files: int | None = None) -> None:
        """Process the files that have landed since the last call, blocking until done."""
        self.start(source_path, max_files=max_files).awaitTermination()

    def batch_files(self, batch_id: int) -> DataFrame:
        """Read the percent-encoded `path` of each file in a batch, including empty ones, from the checkpoint log."""
        log_path = f"{self.folder}/checkpoint/sources/0/{batch_id}"
        log_path = (
            log_path if folders.exists(self.spark, log_path) else f"{log_path}.compact"
        )
        entries = self.spark.read.schema("path string, batchId long").json(log_path)
        return entries.filter(entries["batchId"] == batch_id).select("path")

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Materialize the batch so that state is updated only once, however often the job reads the rows. Read it
        # back through the job's own session, because the streaming session has adaptive query execution disabled.
        with scratch_scope(self.spark):
            path = new_scratch_path(self.spark, "batch")
            batch.write.parquet(path)
            self.apply_batch(
                self.spark.read.schema(batch.schema).parquet(path), batch_id
            )
