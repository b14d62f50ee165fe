"""Spark session setup and the shared scratch directory for intermediate results."""

import atexit
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from sparecast.sources import folders

# Options that can only be set at session startup.
STARTUP_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression makes plans much slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SQL_DEFAULTS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Otherwise a stream launches one listing task per file in a batch, up to 10,000.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # Streaming state holds every booking seen so far, so it must not be limited by heap size.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Send wide rows to Python in small Arrow batches to bound worker memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

# Makes Spark delete a query's shuffle files when the query ends instead of waiting for garbage collection.
SHUFFLE_CLEANUP_OPTION = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Parquet checks the page size only every 100 rows, and Spark reads up to a whole row group at once. With megabyte-sized
# rows, either uses hundreds of megabytes per task, much of it off-heap.
LARGE_ROW_OPTIONS = {
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "16",
}

_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_app_dirs: dict[str, str] = {}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults; `conf` overrides them."""
    builder = SparkSession.builder.appName("sparecast").config(
        map={**STARTUP_OPTIONS, **(conf or {})}
    )
    return apply_defaults((builder.master(master) if master else builder).getOrCreate())


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply any `SQL_DEFAULTS` not already set by the cluster or the user."""
    current_conf = spark.conf.getAll
    for option, value in SQL_DEFAULTS.items():
        if option not in current_conf:
            spark.conf.set(option, value)
    return spark


@contextmanager
def option_set(spark: SparkSession, option: str, value: str) -> Iterator[None]:
    """Override a Spark SQL option for the duration of a `with` block."""
    previous_value = spark.conf.get(option)
    spark.conf.set(option, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(option)
        else:
            spark.conf.set(option, previous_value)


def get_shared_dir(spark: SparkSession) -> str:
    """This application's own folder under `spark.checkpoint.dir`, which every executor can reach, until it ends.

    Only a session on a single machine may leave that option unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or _get_process_temp_dir())
    parent_dir = f"{(configured_dir or sc.getCheckpointDir()).rstrip('/')}/sparecast"
    if parent_dir not in _app_dirs:
        _app_dirs[parent_dir] = folders.create_temp_folder(spark, parent_dir)
    return _app_dirs[parent_dir]


def _get_process_temp_dir() -> str:
    temp_dir = tempfile.TemporaryDirectory(
        prefix="sparecast-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared directory."""
    parent_dir = _scratch_scope.get() or get_shared_dir(spark)
    return f"{parent_dir}/{name}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the intermediate results of a `with` block to a new directory that is deleted on exit.

    DataFrames built inside the block must not be used outside it.
    """
    with folders.temporary_folder(spark, get_shared_dir(spark)) as scratch_dir:
        token = _scratch_scope.set(scratch_dir)
        try:
            yield
        finally:
            _scratch_scope.reset(token)


def materialize(df: DataFrame, name: str, large_rows: bool = False) -> DataFrame:
    """Write `df` to the shared directory and read it back, so executor loss cannot change the result.

    Upstream shuffle files are no longer needed after the write and are deleted to free disk space. Set
    `large_rows` to write and read only a few rows at a time.
    """
    path = new_scratch_path(df.sparkSession, name)
    with option_set(df.sparkSession, SHUFFLE_CLEANUP_OPTION, "true"):
        df.write.options(**(LARGE_ROW_OPTIONS if large_rows else {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Checkpoint `df`. Like `materialize`, but preserves partitioning and row order within each partition."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def single_row(spark: SparkSession) -> DataFrame:
    """Return a single-row, single-partition DataFrame for selecting literals."""
    return spark.range(1, numPartitions=1)


def get_task_count(spark: SparkSession) -> int:
    """Return the number of tasks for a stage whose cost Spark cannot estimate from its input size."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def coalesce_to_task_count(df: DataFrame) -> DataFrame:
    """Coalesce `df` to at most `get_task_count` partitions to limit per-task overhead, such as a file or sketch."""
    return df.coalesce(get_task_count(df.sparkSession))
