"""Stage intermediate results on shared storage so that they survive executor loss.

All data is written to a library-owned folder under the session's `spark.checkpoint.dir`. That folder
is deleted when the application exits; data written in a `scratch_scope` is deleted when the scope exits.
"""

import functools
import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from installcast.sources.folders import create_temp_folder, temporary_folder
from installcast.sources.tables import write_table

CHECKPOINT_DIR = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared folder for intermediate results. It must be configured unless in local mode."""
    spark_context = spark.sparkContext
    if root := spark.conf.get(CHECKPOINT_DIR, None) or spark_context.getCheckpointDir():
        return root
    if not re.fullmatch(r"local(\[.*\])?", spark_context.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


@functools.lru_cache(maxsize=16)
def _get_app_folder(spark: SparkSession, root: str) -> str:
    return create_temp_folder(spark, root, "installcast")


def app_scoped_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path whose contents are kept until the application exits."""
    return f"{_get_app_folder(spark, get_scratch_root(spark))}/{purpose}-{uuid.uuid4().hex}"


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path that is deleted with the active `scratch_scope`, or else an `app_scoped_path`."""
    scope = _scope.get()
    return (
        f"{scope}/{purpose}-{uuid.uuid4().hex}"
        if scope
        else app_scoped_path(spark, purpose)
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate results staged in this context on exit. They must not be read afterwards."""
    with temporary_folder(
        spark, _get_app_folder(spark, get_scratch_root(spark)), "scope"
    ) as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def stage(rows: DataFrame, purpose: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize a DataFrame as a scratch table, truncating its lineage."""
    return write_table(rows, scratch_path(rows.sparkSession, purpose), partition_by)


def stage_measured(
    rows: DataFrame, purpose: str, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Stage a DataFrame and return it with the values of `aggregates`, observed during the write.

    The metrics are collected in the job's final stage, where Spark counts each task once even if it is retried.
    """
    observation = Observation()
    names = [f"value_{index}" for index in range(len(aggregates))]
    metric_exprs = (
        aggregate.alias(name) for aggregate, name in zip(aggregates, names, strict=True)
    )
    staged = stage(rows.observe(observation, *metric_exprs), purpose)
    metrics = observation.get
    return staged, [metrics[name] for name in names]
