"""Session settings for tuning broadcasts, skew handling and parallelism. None of them affects results."""

import math

from pyspark.sql import SparkSession

# Lookup tables with a measured size of up to this many bytes are broadcast; larger ones are shuffled.
BROADCAST_BYTES = "spark.installcast.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# A key with fewer rows than this fits in a single task, so it is never treated as a hot key.
HOT_KEY_ROWS = "spark.installcast.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

# Target number of rows per task when shuffling a large table.
TASK_ROWS = "spark.installcast.taskRows"
DEFAULT_TASK_ROWS = 500_000

MIN_SLICES = 16
MAX_SLICES = 16_384


def broadcast_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_BYTES, str(DEFAULT_BROADCAST_BYTES)))


def hot_key_rows(spark: SparkSession) -> int:
    return max(1, int(spark.conf.get(HOT_KEY_ROWS, str(DEFAULT_HOT_KEY_ROWS))))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def min_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the minimum number of tasks for `n_rows` rows, regardless of the shuffle partition setting."""
    return math.ceil(
        n_rows / max(1, int(spark.conf.get(TASK_ROWS, str(DEFAULT_TASK_ROWS))))
    )


def task_count(spark: SparkSession, n_rows: int) -> int:
    """Return `min_task_count`, raised if needed to use as many cores as the session's own shuffles do."""
    n_cores = min(spark.sparkContext.defaultParallelism, shuffle_partitions(spark))
    return max(min_task_count(spark, n_rows), n_cores)


def slice_count(spark: SparkSession, n_rows: int = 0) -> int:
    """Return the number of slices to split a table into so that each is a reasonable size for one task.

    This also bounds the statistics collected for a table: its hot keys, slice boundaries and slice sizes.
    """
    n_tasks = max(shuffle_partitions(spark), min_task_count(spark, n_rows))
    return min(max(2 * n_tasks, MIN_SLICES), MAX_SLICES)
