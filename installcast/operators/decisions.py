"""Threshold-based classification metrics, overall or grouped by `by`, computed without sorting scores.

As in `metrics`, rows that cannot be evaluated are excluded, and a row is predicted positive if its
score is strictly above the threshold.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    posexplode,
    rint,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from installcast.functions.columns import sum_if
from installcast.operators.metrics import DEFAULT_THRESHOLD, is_evaluable
from installcast.schema import CLICK_ID, LABEL, PROBABILITY


def confusion_counts(
    scored_df: DataFrame, by: Sequence[str] = (), threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute `tp`, `fp`, `tn`, `fn`, `n_unusable` and `accuracy`. Supports streaming DataFrames."""
    evaluable = is_evaluable()
    predicted_positive = col(PROBABILITY) > threshold
    actual_positive = col(LABEL) == 1
    return scored_df.groupBy(*by).agg(
        count_if(evaluable & predicted_positive & actual_positive).alias("tp"),
        count_if(evaluable & predicted_positive & ~actual_positive).alias("fp"),
        count_if(evaluable & ~predicted_positive & ~actual_positive).alias("tn"),
        count_if(evaluable & ~predicted_positive & actual_positive).alias("fn"),
        count_if(~evaluable).alias("n_unusable"),
        try_divide(
            count_if(evaluable & (predicted_positive == actual_positive)),
            count_if(evaluable),
        ).alias("accuracy"),
    )


def sweep_thresholds(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute confusion counts, precision and recall at each threshold from 1% to 99%."""
    bin_window = Window.partitionBy(*by).orderBy("bin")
    above_threshold = bin_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    below_threshold = bin_window.rowsBetween(Window.unboundedPreceding, -1)
    confusion_df = _aggregate_score_bins(
        scored_df, by, n_bins=100, edge_goes_up=False
    ).select(
        *by,
        col("bin").alias("threshold_pct"),
        F.sum("n_positive").over(above_threshold).alias("tp"),
        F.sum("n_negative").over(above_threshold).alias("fp"),
        F.sum("n_negative").over(below_threshold).alias("tn"),
        F.sum("n_positive").over(below_threshold).alias("fn"),
    )
    return confusion_df.filter(col("threshold_pct") > 0).withColumns(
        {
            "precision": zeroifnull(try_divide("tp", col("tp") + col("fp"))),
            "recall": try_divide("tp", col("tp") + col("fn")),
        }
    )


def calibration(
    scored_df: DataFrame, by: Sequence[str] = (), n_bins: int = 10
) -> DataFrame:
    """Compute the mean score and observed positive rate in equal-width bins from 0 to 1."""
    n_rows = col("n_positive") + col("n_negative")
    return _aggregate_score_bins(scored_df, by, n_bins, edge_goes_up=True).select(
        *by,
        "bin",
        n_rows.alias("n_rows"),
        try_divide("score_sum", n_rows).alias("mean_probability"),
        try_divide("n_positive", n_rows).alias("positive_share"),
    )


def compare_runs(
    scored_df: DataFrame,
    run_col: str,
    item_col: str = CLICK_ID,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """For each pair of runs, count how often both, one or neither is correct on the items both scored.

    Duplicate scores count once. Each item is reduced to a correctness pattern with one entry per run,
    and identical patterns are counted. Runs are paired only after that aggregation, never per item.
    """
    is_correct = (col(PROBABILITY) > threshold) == (col(LABEL) == 1)
    pattern = sort_array(
        collect_set(struct(col(run_col).alias("run"), is_correct.alias("is_right")))
    )
    pattern_counts_df = (
        scored_df.filter(is_evaluable())
        .groupBy(item_col)
        .agg(pattern.alias("pattern"))
        .groupBy("pattern")
        .count()
    )

    exploded_df = pattern_counts_df.select(
        "*", posexplode("pattern").alias("place", "a")
    )
    pairs_df = exploded_df.withColumn(
        "b", explode(F.slice("pattern", col("place") + 2, size("pattern")))
    )
    a_correct = col("a.is_right")
    b_correct = col("b.is_right")
    return pairs_df.groupBy(
        col("a.run").alias("run_a"), col("b.run").alias("run_b")
    ).agg(
        F.sum("count").alias("n_clicks"),
        sum_if(a_correct & b_correct, "count").alias("both_right"),
        sum_if(a_correct & ~b_correct, "count").alias("only_a_right"),
        sum_if(~a_correct & b_correct, "count").alias("only_b_right"),
        sum_if(~a_correct & ~b_correct, "count").alias("both_wrong"),
    )


def _aggregate_score_bins(
    scored_df: DataFrame, by: Sequence[str], n_bins: int, edge_goes_up: bool
) -> DataFrame:
    """Compute class counts and `score_sum` per group and zero-based `bin`, filling empty bins with 0."""
    totals = struct(
        count_if(col(LABEL) == 1).alias("n_positive"),
        count_if(col(LABEL) == 0).alias("n_negative"),
        F.sum(PROBABILITY).alias("score_sum"),
    )
    return (
        scored_df.filter(is_evaluable())
        .groupBy(*by, _bin_index(col(PROBABILITY), n_bins, edge_goes_up).alias("bin"))
        .agg(totals.alias("totals"))
        .groupBy(*by)
        .agg(map_from_entries(collect_list(struct("bin", "totals"))).alias("filled"))
        .withColumn("bin", explode(sequence(lit(0), lit(n_bins - 1))))
        .withColumn("totals", try_element_at("filled", "bin"))
        .select(*by, "bin", "totals.*")
        .fillna(0, ["n_positive", "n_negative", "score_sum"])
    )


def _bin_index(score: Column, n_bins: int, edge_goes_up: bool) -> Column:
    """Return the zero-based bin index of a score.

    Floating-point multiplication can push a score across a bin edge, so the score is compared
    directly with the nearest edge.
    """
    edge_index = rint(score * n_bins).cast("int")
    edge = edge_index / n_bins
    unclamped_index = when(
        score >= edge if edge_goes_up else score > edge, edge_index
    ).otherwise(edge_index - 1)
    return least(greatest(unclamped_index, lit(0)), lit(n_bins - 1))
