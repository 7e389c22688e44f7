"""Helpers for running Python functions on Arrow batches in Spark tasks, in chunks of a few megabytes."""

import functools
import io
import itertools
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib import resources
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from installcast.llm.documents import null_to_empty
from installcast.sources.folders import create_file
from installcast.sources.scratch import app_scoped_path

# Intermediate arrays can be up to 30x the size of the input text, so this determines Python worker memory.
CHUNK_BYTES = 2 * 1024 * 1024

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_Rows = TypeVar("_Rows", pa.Array, pa.RecordBatch)


def sanitize_utf8(text: Column | str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD, so Python can decode the text."""
    return make_valid_utf8(null_to_empty(text))


def iter_chunks(rows: _Rows, row_sizes: np.ndarray) -> Iterator[_Rows]:
    """Yield consecutive chunks of rows by size. Only a chunk's last row can push it over `CHUNK_BYTES`."""
    chunk_ids = (np.cumsum(row_sizes, dtype=np.int64) - row_sizes) // CHUNK_BYTES
    for start, end in itertools.pairwise(group_offsets(chunk_ids)):
        yield rows.slice(start, end - start)
        # Workers are reused, and Arrow's memory pool would otherwise retain its peak allocation across tasks.
        pa.default_memory_pool().release_unused()


def group_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the total length."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def byte_lengths(strings: pa.Array) -> np.ndarray:
    return pc.binary_length(strings).to_numpy()


def apply_to_chunks(
    func: Callable[[pa.Array], pa.Array], return_type: str, strings: Column
) -> Column:
    """Apply `func` to chunks of a non-null string column in an Arrow UDF, yielding each result immediately."""
    _configure_arrow_batch_size(SparkSession.active())

    def process_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_chunks(batch, byte_lengths(batch)))

    return arrow_udf(process_partition, return_type)(strings)


def apply_to_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Clean `text` with `sanitize_utf8`, then apply `func` with `apply_to_chunks`."""
    return apply_to_chunks(
        lambda texts: func(texts.cast(pa.string())), return_type, sanitize_utf8(text)
    )


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Clean the `text` column with `sanitize_utf8`, then flat-map `func` over chunks of rows."""
    _configure_arrow_batch_size(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch, byte_lengths(batch["text"])):
                yield from func(chunk)

    return df.withColumn("text", sanitize_utf8()).mapInArrow(process_partition, schema)


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Ship the package and cap Arrow batches at `CHUNK_BYTES`, unless the session already sets a limit.

    Spark's default 64 MB batch is buffered several times, off-heap and in each worker. The setting is not
    restored, because it is read at query execution time.
    """
    ship_package(spark.sparkContext)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, CHUNK_BYTES)


@functools.lru_cache(maxsize=1)
def ship_package(context: SparkContext) -> None:
    """Distribute this package as a zip file so executors can import it without installing it."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        folders = [("installcast", resources.files("installcast"))]
        while folders:
            prefix, folder = folders.pop()
            for entry in folder.iterdir():
                if entry.is_dir():
                    folders.append((f"{prefix}/{entry.name}", entry))
                elif entry.name.endswith(".py"):
                    archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
    spark = SparkSession.active()
    path = app_scoped_path(spark, "library") + ".zip"
    create_file(spark, path, buffer.getvalue())
    context.addPyFile(path)
