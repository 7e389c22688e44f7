"""Exact binary classification metrics, overall or grouped by `by`.

Rows with a null label, or a null or NaN score, are excluded. A row is predicted positive if its
score is strictly above the threshold. Tied scores are merged before sorting, and each group's
sort is distributed rather than run in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    greatest,
    isnotnull,
    lit,
    ln,
    sort_array,
    struct,
    try_divide,
    zeroifnull,
)

from installcast.functions.columns import is_number, explode_records, sum_if
from installcast.operators.ordering import (
    SLICE,
    deal_by_value,
    running_totals,
    slice_by_value,
)
from installcast.schema import CLICK_ID, LABEL, PROBABILITY
from installcast.sources.scratch import stage

DEFAULT_THRESHOLD = 0.5

# Likelihoods are clipped to this minimum so that one confident error cannot make the log loss infinite.
_LEAST_LIKELIHOOD = 1e-15


def is_evaluable(label: str = LABEL, score: str = PROBABILITY) -> Column:
    """Return whether a row has both a label and a valid score. The result is never null."""
    return isnotnull(label) & is_number(score)


def to_outcome_counts(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    label: str = LABEL,
    score: str = PROBABILITY,
) -> DataFrame:
    """Convert scored rows to the metrics input schema: `by`, `score`, `n_positive` and `n_negative`.

    A table that already has label counts per score can be passed to the metric functions directly.
    """
    # Count non-evaluable rows as 0. A filter would be pushed down and make Spark compute scores twice.
    evaluable = is_evaluable(label, score)
    return scored_df.select(
        *by,
        col(score).cast("double").alias("score"),
        (evaluable & (col(label) == 1)).cast("int").alias("n_positive"),
        (evaluable & (col(label) == 0)).cast("int").alias("n_negative"),
    )


def summarize(
    counts_df: DataFrame, by: Sequence[str] = (), threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute row counts, `tp`, `fp`, `tn`, `fn`, `accuracy`, `log_loss` and `auc` per group.

    Takes the output of `to_outcome_counts`. ROC AUC is the fraction of positive-negative pairs in which
    the positive scores higher, with ties counting half. Pairs are never materialized: a positive outranks
    the lower-scored negatives in its own score slice, and all negatives in lower slices.
    """
    positives = col("n_positive")
    negatives = col("n_negative")
    # The array is bounded: a group has at most `settings.slice_count` slices, regardless of its size.
    sorted_slices = sort_array(collect_list(struct(SLICE, positives, negatives)))
    totals_df = (
        _slice_totals(counts_df, by, threshold)
        .groupBy(*by)
        .agg(
            *_sums("n_positive", "n_negative", "tp", "fp", "loss"),
            (F.sum("wins_within") + _cross_slice_concordant_pairs(sorted_slices)).alias(
                "wins"
            ),
        )
        .withColumns(
            {
                "n_rows": positives + negatives,
                "tn": negatives - col("fp"),
                "fn": positives - col("tp"),
            }
        )
    )
    return totals_df.select(
        *by,
        *("n_rows", "n_positive", "n_negative", "tp", "fp", "tn", "fn"),
        try_divide(col("tp") + col("tn"), "n_rows").alias("accuracy"),
        try_divide("loss", "n_rows").alias("log_loss"),
        try_divide("wins", positives.cast("double") * negatives).alias("auc"),
    )


def label_report(
    counts_df: DataFrame, by: Sequence[str] = (), threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute one-vs-rest metrics per group and label present in the output of `to_outcome_counts`."""

    def build_label_metrics(
        label: int, support: str, true_pos: str, other_support: str, false_pos: str
    ) -> dict[str, object]:
        return {
            "label": label,
            "n_rows": col(support),
            "n_correct": col(true_pos),
            "precision": zeroifnull(
                try_divide(true_pos, col(true_pos) + col(false_pos))
            ),
            "recall": try_divide(true_pos, support),
            "false_positive_rate": try_divide(false_pos, other_support),
            "true_positive_rate": try_divide(true_pos, support),
        }

    label_metrics = [
        build_label_metrics(
            0,
            support="n_negative",
            true_pos="tn",
            other_support="n_positive",
            false_pos="fn",
        ),
        build_label_metrics(
            1,
            support="n_positive",
            true_pos="tp",
            other_support="n_negative",
            false_pos="fp",
        ),
    ]
    report_df = summarize(counts_df, by, threshold).select(
        *by, explode_records(label_metrics), "accuracy", "auc"
    )
    return report_df.filter(col("n_rows") > 0)


def roc_points(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute one ROC point per group and distinct score in the output of `to_outcome_counts`.

    Each point counts the rows at or above its score as predicted positive.
    """
    sliced = slice_by_value(_merge_ties(counts_df, by), "score")
    cumulative_df = running_totals(sliced, by, "score", ["n_positive", "n_negative"])
    tp = col("n_positive_total") - col("n_positive_running") + col("n_positive")
    fp = col("n_negative_total") - col("n_negative_running") + col("n_negative")
    return cumulative_df.select(
        *by,
        col("score").alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        try_divide(tp, "n_positive_total").alias("true_positive_rate"),
        try_divide(fp, "n_negative_total").alias("false_positive_rate"),
    )


def summarize_segments(
    scored_df: DataFrame, clicks: DataFrame, segment_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Run `summarize` on scored rows, grouped by `by` and the `segment_col` column of `clicks`.

    Scores with no matching click, or with a null segment, are excluded. Duplicates are aggregated on both
    sides before the join, so a heavily duplicated click causes neither join fan-out nor skew.
    """
    segments_df = (
        clicks.filter(isnotnull(segment_col))
        .groupBy(CLICK_ID)
        .agg(F.max(segment_col).alias(segment_col))
    )
    per_click_df = _merge_ties(
        to_outcome_counts(scored_df, [CLICK_ID, *by]), [CLICK_ID, *by]
    )
    return summarize(per_click_df.join(segments_df, CLICK_ID), [*by, segment_col])


def _sums(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _merge_ties(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    merged_df = counts_df.groupBy(*by, "score").agg(*_sums("n_positive", "n_negative"))
    return merged_df.filter(col("n_positive") + col("n_negative") > 0)


def _merge_ties_in_slices(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Partition scores into slices, then merge the ties within each slice.

    Model scores are mostly distinct, so merging before slicing would hold them all in memory.
    """
    # Adding 0 normalizes -0.0 to 0.0, so that both fall in the same slice.
    score = (col("score") + 0.0).alias("score")
    staged_df = stage(
        counts_df.select(*by, score, "n_positive", "n_negative"), "scores"
    )
    evaluable_df = staged_df.filter(col("n_positive") + col("n_negative") > 0)
    return _merge_ties(
        deal_by_value(evaluable_df, "score", lambda tied_df: _merge_ties(tied_df, by)),
        [*by, SLICE],
    )


def _slice_totals(
    counts_df: DataFrame, by: Sequence[str], threshold: float
) -> DataFrame:
    score = col("score")
    positives = col("n_positive")
    negatives = col("n_negative")
    cumulative_window = (
        Window.partitionBy(SLICE, *by)
        .orderBy(score)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        _merge_ties_in_slices(counts_df, by)
        .withColumn("beaten", F.sum(negatives).over(cumulative_window) - negatives / 2)
        .groupBy(*by, SLICE)
        .agg(
            *_sums("n_positive", "n_negative"),
            sum_if(score > threshold, "n_positive").alias("tp"),
            sum_if(score > threshold, "n_negative").alias("fp"),
            F.sum(
                positives * _negative_log_likelihood(score)
                + negatives * _negative_log_likelihood(1 - score)
            ).alias("loss"),
            F.sum(positives * col("beaten")).alias("wins_within"),
        )
    )


def _negative_log_likelihood(likelihood: Column) -> Column:
    return -ln(greatest(likelihood, lit(_LEAST_LIKELIHOOD)))


def _cross_slice_concordant_pairs(sorted_slices: Column) -> Column:
    """Count pairs of a positive and a negative in a lower slice, given a sorted array of slice totals."""

    def make_accumulator(concordant_pairs: Column, negatives_below: Column) -> Column:
        return struct(concordant_pairs.alias("wins"), negatives_below.alias("below"))

    def merge_slice(acc: Column, totals: Column) -> Column:
        return make_accumulator(
            acc["wins"] + totals["n_positive"] * acc["below"],
            acc["below"] + totals["n_negative"],
        )

    return aggregate(sorted_slices, make_accumulator(lit(0.0), lit(0.0)), merge_slice)[
        "wins"
    ]
