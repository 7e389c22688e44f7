"""Approximate aggregations using bounded-size sketches, for when exact results would need a large shuffle."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_bigint,
    kll_merge_agg_double,
    kll_sketch_agg_bigint,
    kll_sketch_agg_double,
    kll_sketch_get_n_bigint,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_bigint,
    kll_sketch_get_quantile_double,
    lit,
    pmod,
    size,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from installcast.functions.columns import all_not_null, explode_records
from installcast.functions.timeparts import date_of
from installcast.operators.metrics import is_evaluable
from installcast.operators.profiling import QUARTILES
from installcast.schema import CLICK_DATE, LABEL, PROBABILITY

# HyperLogLog with 2^14 registers: a standard error of 0.8% in 8 KB.
_HLL_LOG_REGISTERS = 14

# KLL sketch size parameter: rank error is below 0.04% with 99% confidence.
_KLL_K = 8192

# The frequent-items sketch's count error is below this factor times (rows / counters).
_FREQUENT_ITEMS_ERROR = 3.5

_MERGE_BUCKETS = 1024


def _group_by_merge_bucket(df: DataFrame, *keys: str) -> GroupedData:
    """Group rows for a two-stage merge, so that no task receives a sketch from every other task."""
    return df.withColumn("_lane", pmod(spark_partition_id(), _MERGE_BUCKETS)).groupBy(
        *keys, "_lane"
    )


def estimate_quartiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact count and approximate quartiles of integer columns. Quartiles are observed values."""
    partial_df = _group_by_merge_bucket(df).agg(
        *(kll_sketch_agg_bigint(name, _KLL_K).alias(name) for name in columns)
    )
    records = [
        {"column_name": name, "sketch": kll_merge_agg_bigint(name, _KLL_K)}
        for name in columns
    ]
    n_values = kll_sketch_get_n_bigint("sketch")
    quartiles = [
        when(
            n_values > 0, kll_sketch_get_quantile_bigint("sketch", lit(probability))
        ).alias(name)
        for name, probability in QUARTILES.items()
    ]
    return partial_df.agg(explode_records(records)).select(
        "column_name", n_values.alias("n_values"), *quartiles
    )


def estimate_group_counts(
    df: DataFrame, key_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the exact row count and approximate group count per `key_set`, excluding rows with a null key."""
    partial_aggs, records = [], []
    for index, (name, keys) in enumerate(key_sets.items()):
        keys_not_null = all_not_null(*keys)
        count_column = f"n_rows_{index}"
        sketch_column = f"sketch_{index}"
        partial_aggs += [
            count_if(keys_not_null).alias(count_column),
            hll_sketch_agg(
                when(keys_not_null, xxhash64(*keys)), _HLL_LOG_REGISTERS
            ).alias(sketch_column),
        ]
        n_groups = hll_sketch_estimate(hll_union_agg(sketch_column))
        records.append(
            {
                "key_set": name,
                "n_rows": zeroifnull(F.sum(count_column)),
                "approx_groups": n_groups,
            }
        )
    return _group_by_merge_bucket(df).agg(*partial_aggs).agg(explode_records(records))


def find_heavy_hitters(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return values that make up at least `min_share` of a column's `n_total` values, with their `approx_rows`.

    There are no false negatives, and no value with less than half that share is reported. The count
    error is below `min_share / 4` times the total.
    """
    if not 0.0001 <= min_share <= 1:
        raise ValueError(f"min_share must lie from 0.0001 to 1, got {min_share}")
    error = min_share / 4
    n_counters = lit(int(_FREQUENT_ITEMS_ERROR / error))
    n_candidates = lit(int(2 / min_share))
    partial_df = _group_by_merge_bucket(df.filter(isnotnull(column))).agg(
        call_function("approx_top_k_accumulate", column, n_counters).alias("sketch"),
        count("*").alias("n_rows"),
    )
    merged_sketch = call_function("approx_top_k_combine", "sketch", n_counters)
    # Group by a constant: without a grouping key, Spark fails to combine sketches on an empty partition.
    merged_df = partial_df.groupBy(lit(True)).agg(
        call_function("approx_top_k_estimate", merged_sketch, n_candidates).alias(
            "top"
        ),
        F.sum("n_rows").alias("n_total"),
    )
    candidates_df = merged_df.select(
        inline("top").alias(column, "approx_rows"), "n_total"
    )
    return candidates_df.filter(
        col("approx_rows") >= (min_share - error) * col("n_total")
    )


def build_daily_reach_sketches(
    df: DataFrame, key: str, value_column: str, time_column: str
) -> DataFrame:
    """Compute `n_clicks` and a mergeable HLL `sketch` of distinct `value_column` values per `key` and date."""
    grouped = df.filter(all_not_null(key, value_column, time_column)).groupBy(
        key, date_of(time_column).alias(CLICK_DATE)
    )
    sketch = hll_sketch_agg(value_column, _HLL_LOG_REGISTERS)
    return grouped.agg(count("*").alias("n_clicks"), sketch.alias("sketch"))


def estimate_reach(sketches_df: DataFrame, key: str) -> DataFrame:
    """Estimate daily and cumulative distinct counts from the output of `build_daily_reach_sketches`."""
    cumulative_window = (
        Window.partitionBy(key)
        .orderBy(CLICK_DATE)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    estimates = {
        "reach": hll_sketch_estimate("sketch"),
        "reach_to_date": hll_sketch_estimate(
            hll_union_agg("sketch").over(cumulative_window)
        ),
    }
    return sketches_df.withColumns(estimates).drop("sketch")


def estimate_auc(
    scored_df: DataFrame, by: Sequence[str] = (), n_points: int = 1000
) -> DataFrame:
    """Estimate ROC AUC per group in one pass, using a curve of `n_points` points.

    Each class is approximated by half the points, placed at its evenly spaced quantiles. The error in
    each class's CDF is at most 1 / `n_points` plus the sketch's 0.04%, so the AUC error is at most
    twice that, regardless of class imbalance or tied scores.
    """
    if n_points < 2:
        raise ValueError(f"a curve needs at least two points, got {n_points}")
    points_per_class = n_points // 2
    classes = {"positive": 1, "negative": 0}
    quantile_levels = lit((np.arange(points_per_class) + 0.5) / points_per_class)
    scores = {
        name: when(col(LABEL) == label, col(PROBABILITY))
        for name, label in classes.items()
    }
    class_counts = {f"n_{name}": kll_sketch_get_n_double(name) for name in classes}
    class_quantiles = {
        name: when(
            col(f"n_{name}") > 0, kll_sketch_get_quantile_double(name, quantile_levels)
        )
        for name in classes
    }
    return (
        _group_by_merge_bucket(scored_df.filter(is_evaluable()), *by)
        .agg(
            *(
                kll_sketch_agg_double(scores[name], _KLL_K).alias(name)
                for name in classes
            )
        )
        .groupBy(*by)
        .agg(*(kll_merge_agg_double(name, _KLL_K).alias(name) for name in classes))
        .withColumns(class_counts)
        .withColumns(class_quantiles)
        .select(
            *by,
            *class_counts,
            (_mann_whitney_u("positive", "negative") / points_per_class**2).alias(
                "approx_auc"
            ),
        )
    )


def _mann_whitney_u(positives: str, negatives: str) -> Column:
    """Count the pairs from two array columns where the positive outscores the negative. Ties count as 0.5."""

    def count_negatives_below(score: Column) -> Column:
        n_below = size(F.filter(negatives, lambda x: x < score))
        n_at_or_below = size(F.filter(negatives, lambda x: x <= score))
        return (n_below + n_at_or_below) / 2

    u_statistic = aggregate(
        positives, lit(0.0), lambda acc, score: acc + count_negatives_below(score)
    )
    return when(isnotnull(negatives), u_statistic)
