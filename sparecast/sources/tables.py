"""Persistent tables that support append and replace writes."""

import logging
import re
import uuid
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from sparecast.schemas import FILES
from sparecast.sources import folders
from sparecast.sources.csv_files import UTF8, read_csv, write_csv
from sparecast.sources.whole_files import write_files

logger = logging.getLogger(__name__)

_WRITE_FOLDER_PATTERN = re.compile(
    r"(?P<number>\d+)\.(?P<mode>append|replace)\.(?P<label>[\w-]*)\.\w+"
)


class Table(Protocol):
    """Storage interface for a job's output."""

    def read(self) -> DataFrame:
        """Return the current rows."""

    def append(self, df: DataFrame) -> None:
        """Append `df`, leaving existing rows unchanged."""

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with `df`."""


class FolderTable(ABC):
    """A table that stores each write in a new numbered folder, which becomes visible once committed.

    A failed write therefore leaves the table unchanged, and a job can replace a table with data
    derived from that same table. Writes with a `label` are idempotent, so they are safe to retry.
    Nothing is deleted; `superseded` lists what a retention policy may remove. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    @abstractmethod
    def _read_folders(self, paths: list[str]) -> DataFrame: ...

    @abstractmethod
    def _write_folder(self, df: DataFrame, path: str) -> None: ...

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        paths = self.current()
        return self._read_folders(paths) if paths else self.empty()

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return self.spark.range(0).select(
            *(lit(None).cast(f.dataType).alias(f.name) for f in self.schema)
        )

    def append(self, df: DataFrame, label: str = "") -> None:
        """Append `df`, conformed to the table's schema."""
        self._write(df, "append", label)

    def replace(self, df: DataFrame, label: str = "") -> None:
        """Replace the table's contents with `df`, conformed to the table's schema."""
        self._write(df, "replace", label)

    def labels(self) -> set[str]:
        """Return the labels of all committed writes."""
        return {write["label"] for write in self._writes()} - {""}

    def current(self) -> list[str]:
        """Return the active folders: the last replacement and all subsequent appends."""
        return self._split_at_last_replacement()[1]

    def superseded(self) -> list[str]:
        """Return the folders made obsolete by a later replacement."""
        return self._split_at_last_replacement()[0]

    def _writes(self) -> list[re.Match]:
        folder_names = folders.list_committed_folders(self.spark, self.path)
        return [
            write
            for write in map(_WRITE_FOLDER_PATTERN.fullmatch, folder_names)
            if write
        ]

    def _split_at_last_replacement(self) -> tuple[list[str], list[str]]:
        writes = self._writes()
        split_index = max(
            (index for index, write in enumerate(writes) if write["mode"] == "replace"),
            default=0,
        )
        paths = [f"{self.path}/{write.string}" for write in writes]
        return paths[:split_index], paths[split_index:]

    def _write(self, df: DataFrame, mode: str, label: str) -> None:
        writes = self._writes()
        if label and any(write["label"] == label for write in writes):
            return
        version = int(writes[-1]["number"]) + 1 if writes else 1
        # The random suffix prevents a retry from reusing the folder left by a failed attempt.
        folder_name = f"{version:010d}.{mode}.{label}.{uuid.uuid4().hex[:8]}"
        if not _WRITE_FOLDER_PATTERN.fullmatch(folder_name):
            raise ValueError(
                f"a label may hold only letters, digits, '_' and '-': {label!r}"
            )
        folder = f"{self.path}/{folder_name}"
        self._write_folder(df.select(*self.schema.names).to(self.schema), folder)
        folders.write_success_marker(self.spark, folder)
        logger.info("wrote %s", folder)


class ParquetTable(FolderTable):
    """A `FolderTable` of Parquet files. Filters on the `partition_by` columns enable partition pruning."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema)
        self.partition_by = list(partition_by)

    def _read_folders(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        if not self.partition_by:
            return reader.parquet(*paths)
        # Spark's partition discovery supports only one root path per read.
        return reduce(DataFrame.unionByName, map(reader.parquet, paths)).select(
            *self.schema.names
        )

    def _write_folder(self, df: DataFrame, path: str) -> None:
        df.write.parquet(path, partitionBy=self.partition_by)


class CsvTable(FolderTable):
    """A `FolderTable` of CSV files with a header, for exports."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        encoding: str = UTF8,
    ):
        super().__init__(spark, path, schema)
        self.encoding = encoding

    def _read_folders(self, paths: list[str]) -> DataFrame:
        # Each file was written by a single task, so it can be read without splitting.
        dfs = (
            read_csv(self.spark, path, self.schema, self.encoding, split=False)
            for path in paths
        )
        return reduce(DataFrame.unionByName, dfs)

    def _write_folder(self, df: DataFrame, path: str) -> None:
        write_csv(df, path, self.encoding)


class FileTable(FolderTable):
    """A `FolderTable` with one row per file, for exports in which each file has its own layout."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, FILES)

    def _read_folders(self, paths: list[str]) -> DataFrame:
        files = self.spark.read.format("binaryFile").load(paths)
        return files.select(
            folders.decode_file_name(col("_metadata.file_name")), "content"
        ).toDF(*FILES.names)

    def _write_folder(self, df: DataFrame, path: str) -> None:
        write_files(df, path)


def store(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the Parquet table at `path` with `df` and read it back."""
    table = ParquetTable(df.sparkSession, path, df.schema, partition_by)
    table.replace(df)
    return table.read()


def read_parquet_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the `ParquetTable` at `path` with an inferred schema, falling back to plain Parquet files."""
    return spark.read.parquet(
        *(ParquetTable(spark, path, StructType()).current() or [path])
    )
