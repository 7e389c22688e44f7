"""Atomic publishing of multi-table artifacts, such as models."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from installcast.sources.versioned import CommitLog


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a new version folder under `path` and publish it if the block exits without an error."""
    version = f"version-{uuid.uuid4().hex}"
    yield f"{path}/{version}"
    _open_commit_log(spark, path).record(version)


def resolve_published_path(spark: SparkSession, path: str) -> str:
    """Return the latest published version folder under `path`, or `path` itself if it has no versions."""
    versions = _open_commit_log(spark, path).entries()
    return resolve_published_path(spark, f"{path}/{versions[-1]}") if versions else path


def _open_commit_log(spark: SparkSession, path: str) -> CommitLog:
    return CommitLog(spark, f"{path}/_ledger")
