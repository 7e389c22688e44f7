"""File and folder helpers that work on any Hadoop-compatible file system."""

import contextlib
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob(spark: SparkSession, pattern: str):
    filesystem, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return filesystem.globStatus(hadoop_path) or ()


def list_matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted full paths of the files and folders that match a glob pattern."""
    return sorted(status.getPath().toString() for status in _glob(spark, pattern))


def count_matches(spark: SparkSession, pattern: str) -> int:
    """Count the files and folders that match a glob pattern."""
    return len(_glob(spark, pattern))


def contains_only(spark: SparkSession, path: str, pattern: str) -> bool:
    """Return True if every entry in the folder `path` matches a glob pattern, or if `path` does not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return True
    glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    return len(filesystem.listStatus(hadoop_path, glob_filter)) == len(
        filesystem.listStatus(hadoop_path)
    )


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file, failing if it already exists."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    with contextlib.closing(filesystem.create(hadoop_path, False)) as stream:
        stream.write(content)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    create_file(spark, path, b"")


def _create_folder(spark: SparkSession, parent: str, prefix: str):
    path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)
    return path, filesystem, hadoop_path


def create_temp_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder under `parent` that is deleted when the application exits."""
    path, filesystem, hadoop_path = _create_folder(spark, parent, prefix)
    filesystem.deleteOnExit(hadoop_path)
    return path


@contextlib.contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a uniquely named folder under `parent` and delete it when the context exits."""
    path, filesystem, hadoop_path = _create_folder(spark, parent, prefix)
    try:
        yield path
    finally:
        filesystem.delete(hadoop_path, True)
