"""A Spark data source that writes each row as a whole file, and publishes the files only if the job succeeds.

Tasks use PyArrow because the Hadoop API is not available in Python workers.
"""

import re
import uuid
from collections import Counter
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from sparecast.sources import folders

# Number of task outputs to move concurrently during the commit.
COMMIT_THREADS = 32


@dataclass
class _TaskAttempt(WriterCommitMessage):
    """Commit message holding the staging folder of one task attempt."""

    folder: str


def _is_visible(name: str | None) -> bool:
    """Return whether `name` is a plain file name with no path separator that Spark does not treat as hidden."""
    return bool(name) and name[0] not in "._" and "/" not in name


class _FileWriter(DataSourceArrowWriter):
    """Stages files in a dedicated hidden folder and never deletes anything outside it."""

    def __init__(self, uri: str):
        self.file_system, self.root = FileSystem.from_uri(uri)
        self.staging = f"{self.root}/_staging-{uuid.uuid4().hex}"
        self.file_system.create_dir(self.staging)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _TaskAttempt:
        attempt = _TaskAttempt(f"{self.staging}/{uuid.uuid4().hex}")
        # A task that outlives an aborted job must fail rather than recreate the staging folder.
        self.file_system.create_dir(attempt.folder, recursive=False)
        written_names = set()
        for batch in iterator:
            for name, content in zip(
                batch["file_name"].to_pylist(), batch["file_bytes"]
            ):
                if not _is_visible(name):
                    raise ValueError(
                        f"{name!r} is not the name of a visible file in the folder"
                    )
                if name in written_names:
                    raise FileExistsError(f"the name {name!r} is given twice")
                written_names.add(name)
                with self.file_system.open_output_stream(
                    f"{attempt.folder}/{name}", compression=None
                ) as output:
                    output.write(content.as_buffer())
        return attempt

    def _names_in(self, folder: str) -> list[str]:
        return [
            file.base_name
            for file in self.file_system.get_file_info(FileSelector(folder))
        ]

    def _publish(self, attempt: _TaskAttempt, names: list[str]) -> None:
        for name in names:
            self.file_system.move(f"{attempt.folder}/{name}", f"{self.root}/{name}")

    def commit(self, messages: list[_TaskAttempt]) -> None:
        """Publish the one successful attempt Spark reports per task. The rest are deleted with the staging folder."""
        with ThreadPoolExecutor(COMMIT_THREADS) as pool:
            names_by_attempt = list(
                pool.map(self._names_in, (attempt.folder for attempt in messages))
            )
            name_counts = Counter(chain(self._names_in(self.root), *names_by_attempt))
            if conflicts := [name for name, count in name_counts.items() if count > 1]:
                raise FileExistsError(
                    f"{len(conflicts)} names are taken or given twice in {self.root}: {min(conflicts)!r}"
                )
            list(pool.map(self._publish, messages, names_by_attempt))
        self.file_system.delete_dir(self.staging)

    def abort(self, messages: list[_TaskAttempt | None]) -> None:
        self.file_system.delete_dir(self.staging)


class WholeFilesDataSource(DataSource):
    """The custom data source used by `write_files`."""

    @classmethod
    def name(cls) -> str:
        return "sparecast_files"

    def writer(self, schema: StructType, overwrite: bool) -> _FileWriter:
        if overwrite:
            raise ValueError("whole files can only be added to a folder")
        return _FileWriter(self.options["uri"])


def write_files(files: DataFrame, folder: str) -> None:
    """Write each row's `file_bytes` to its `file_name` in `folder`, on the executors.

    Files are published only after all tasks finish, so a failed job leaves none and readers never see a partial file.
    Files are never overwritten: the job fails if a name already exists in the folder or is duplicated in `files`.
    """
    spark = files.sparkSession
    spark.dataSource.register(WholeFilesDataSource)
    uri = re.sub("^s3a:", "s3:", folders.to_uri(spark, folder))
    files.select("file_name", "file_bytes").write.save(
        format=WholeFilesDataSource.name(), mode="append", uri=uri
    )
