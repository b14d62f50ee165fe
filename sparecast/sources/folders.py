"""Folder utilities for the cluster's shared file system, built on the Hadoop FileSystem API."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, replace, url_decode

# Spark writes this file to the output folder once all tasks have committed.
SUCCESS_MARKER = "_SUCCESS"


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path for `path`, resolved the same way as by Spark's readers and writers."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` fully qualified with the scheme and root that the session's readers and writers would use."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as a percent-encoded URI."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def decode_file_name(encoded_name: Column) -> Column:
    """Decode a percent-encoded file name from Spark's file metadata."""
    return url_decode(replace(encoded_name, lit("+"), lit("%2B")))


def write_success_marker(spark: SparkSession, folder: str) -> None:
    """Mark `folder` as committed for `list_committed_folders`, even if Spark's own success marker is disabled."""
    file_system, marker_path = _resolve_hadoop_path(spark, f"{folder}/{SUCCESS_MARKER}")
    file_system.createNewFile(marker_path)


def list_committed_folders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the folders in `path` that contain a success marker."""
    file_system, marker_glob = _resolve_hadoop_path(spark, f"{path}/*/{SUCCESS_MARKER}")
    return sorted(
        marker.getPath().getParent().getName()
        for marker in file_system.globStatus(marker_glob) or ()
    )


def glob_relative_paths(spark: SparkSession, path: str, pattern: str) -> list[str]:
    """Return the sorted paths that match the glob `pattern`, relative to the folder `path`."""
    file_system, glob = _resolve_hadoop_path(spark, f"{path}/{pattern}")
    matches = (
        status.getPath().toString().split("/")
        for status in file_system.globStatus(glob) or ()
    )
    return sorted(
        "/".join(segments[-len(pattern.split("/")) :]) for segments in matches
    )


def create_folder(spark: SparkSession, path: str) -> None:
    """Create the folder `path` if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a folder, raising `OSError` if `new_path` already exists or the rename fails."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if exists(spark, new_path) or not file_system.rename(
        hadoop_path, _resolve_hadoop_path(spark, new_path)[1]
    ):
        raise OSError(f"{path} could not be renamed to {new_path}")


def create_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder in `parent` that is deleted when the application exits."""
    temp_folder = f"{parent}/session-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, temp_folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return temp_folder


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder in `parent` and delete it when the `with` block exits."""
    temp_folder = f"{parent}/temporary-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, temp_folder)
    file_system.mkdirs(hadoop_path)
    try:
        yield temp_folder
    finally:
        file_system.delete(hadoop_path, True)
