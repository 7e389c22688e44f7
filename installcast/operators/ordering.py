"""Distributed row numbering and running totals for data too large to sort in one task.

The sort order is range-partitioned into slices. Each slice is sorted independently, and only the
per-slice totals are combined to compute each slice's starting offset.
"""

import itertools
import math
from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    lit,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from installcast import settings
from installcast.sources.scratch import stage

# Temporary column holding the 0-based slice ID. IDs follow the sort order.
SLICE = "_slice"

# With this many sampled values per slice, slice sizes vary by about 10%.
_SAMPLES_PER_SLICE = 100

# Sorting fewer rows than this takes less time than starting a task.
_MIN_ROWS_PER_TASK = 20_000


def estimate_slice_boundaries(
    rows: DataFrame, column: str, n_rows: int | None = None
) -> list[float]:
    """Estimate boundaries that split a numeric column into slices of roughly equal size.

    Boundaries affect balance only, not correctness. They come from a sample whose size is proportional
    to the number of slices, which is bounded.
    """
    n_rows = rows.count() if n_rows is None else n_rows
    n_samples = _SAMPLES_PER_SLICE * settings.slice_count(rows.sparkSession, n_rows)
    sample_df = rows.select(column).sample(
        fraction=n_samples / max(n_rows, n_samples), seed=0
    )
    values = sorted(sample_df.toArrow()[0].to_pylist())
    return [float(value) for value in values[_SAMPLES_PER_SLICE::_SAMPLES_PER_SLICE]]


def slice_by_value(
    rows: DataFrame, column: str, boundaries: Sequence[float] | None = None
) -> DataFrame:
    """Add a slice ID by bucketing `column`, which must not contain null or NaN.

    Equal values land in the same slice, so they should be pre-aggregated. If `boundaries` is omitted,
    the input is staged and split into slices of roughly equal size.
    """
    if boundaries is None:
        rows = stage(rows, "values")
        boundaries = estimate_slice_boundaries(rows, column)
    splits = sorted({-math.inf, 0.0, *boundaries, math.inf})
    sliced_df = Bucketizer(splits=splits, inputCol=column, outputCol=SLICE).transform(
        rows
    )
    return sliced_df.withColumn(SLICE, col(SLICE).cast("int"))


def deal_by_value(
    rows: DataFrame, column: str, merge: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Assign balanced slices with `slice_by_value` and repartition so per-slice work needs no further shuffle.

    The input is scanned several times, so it should be materialized. Rows whose value is frequent enough
    to fill whole slices are pre-aggregated with `merge` before the shuffle.
    """
    n_rows = rows.count()
    boundaries = estimate_slice_boundaries(rows, column, n_rows)
    if hot_values := {
        lower for lower, upper in itertools.pairwise(boundaries) if lower == upper
    }:
        is_hot = col(column).isin(hot_values)
        rows = rows.filter(~is_hot).unionByName(merge(rows.filter(is_hot)))
    return _repartition_slices(slice_by_value(rows, column, boundaries), n_rows)


def _repartition_slices(sliced_df: DataFrame, n_rows: int) -> DataFrame:
    """Distribute whole slices evenly across tasks, which hash partitioning would not do."""
    spark = sliced_df.sparkSession
    max_useful_tasks = max(n_rows // _MIN_ROWS_PER_TASK, settings.MIN_SLICES)
    n_tasks = max(
        min(max_useful_tasks, settings.shuffle_partitions(spark)),
        settings.min_task_count(spark, n_rows),
    )
    return sliced_df.repartitionById(n_tasks, SLICE)


def running_totals(
    sliced_df: DataFrame, by: Sequence[str], order_by: str, weights: Sequence[str]
) -> DataFrame:
    """Add the inclusive cumulative sum `<weight>_running` and the total `<weight>_total` per `by` group.

    The input must come from `slice_by_value` on the `order_by` column, which must be unique within a group.
    """
    # Joining on a struct makes the join null-safe for the group keys.
    join_key = struct(*by, SLICE).alias("_place")
    group_window = Window.partitionBy(*by)
    preceding_slices = group_window.orderBy(SLICE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    totals_df = sliced_df.groupBy(*by, SLICE).agg(
        *(F.sum(name).alias(name) for name in weights)
    )
    offsets_df = totals_df.select(
        join_key,
        *(
            zeroifnull(F.sum(name).over(preceding_slices)).alias(f"{name}_before")
            for name in weights
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in weights),
    )

    # The window is partitioned by the join key, so the rows are shuffled only once.
    slice_window = (
        Window.partitionBy("_place")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        f"{name}_running": col(f"{name}_before") + F.sum(name).over(slice_window)
        for name in weights
    }
    return (
        sliced_df.select("*", join_key)
        .join(offsets_df.hint("merge"), "_place")
        .withColumns(running_sums)
        .drop("_place", SLICE, *(f"{name}_before" for name in weights))
    )


def number_sliced_rows(
    sliced_df: DataFrame, order_by: Sequence[str | Column], output: str
) -> DataFrame:
    """Add a global 1-based row number, ordered by slice and then by `order_by`."""
    # Counting and numbering are separate passes, so stage the input to keep slice assignments stable.
    staged_df = stage(sliced_df, "slices")
    sizes = dict(staged_df.groupBy(SLICE).count().collect())
    ordered_sizes = (
        sizes.get(slice_id, 0) for slice_id in range(max(sizes, default=0))
    )
    offsets = lit(list(itertools.accumulate(ordered_sizes, initial=0))).cast(
        "array<bigint>"
    )
    rn = row_number().over(Window.partitionBy(SLICE).orderBy(*order_by))
    return (
        _repartition_slices(staged_df, sum(sizes.values()))
        .withColumn(output, get(offsets, SLICE) + rn)
        .drop(SLICE)
    )


def number_rows(
    rows: DataFrame, order_by: Sequence[str | Column], output: str
) -> DataFrame:
    """Add a global 1-based row number ordered by `order_by`, which should have no ties."""
    partitioned_df = rows.repartitionByRange(*order_by)
    return number_sliced_rows(
        partitioned_df.withColumn(SLICE, spark_partition_id()), order_by, output
    )


def top_per_group(
    rows: DataFrame, by: Sequence[str], order_by: Sequence[str | Column], k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with their rank in `place`.

    Spark also applies the limit before the shuffle, so each task emits at most `k` rows per group.
    """
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return rows.withColumn("place", rank).filter(col("place") <= k)
