import math

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from installcast.operators.decisions import sweep_thresholds
from installcast.operators.metrics import (
    label_report,
    to_outcome_counts,
    roc_points,
    summarize,
)
from tests.brute_force import pairwise_auc

SCORED_SCHEMA = "is_attributed int, probability double"
SCORE_COUNTS_SCHEMA = "score double, n_positive bigint, n_negative bigint"


@pytest.mark.parametrize(
    ("tn", "fp", "fn", "tp"), [(99_751, 22, 192, 35), (252, 8, 35, 192)]
)
def test_label_report_matches_confusion_matrix(table, tn, fp, fn, tp):
    neg, pos = sorted(
        label_report(
            table(SCORE_COUNTS_SCHEMA, [(0.0, fn, tn), (1.0, tp, fp)])
        ).collect()
    )
    assert neg.accuracy == pos.accuracy == (tp + tn) / (tn + fp + fn + tp)
    assert (neg.precision, pos.precision) == (tn / (tn + fn), tp / (tp + fp))
    assert (neg.recall, pos.recall) == (tn / (tn + fp), tp / (tp + fn))
    assert (neg.true_positive_rate, pos.true_positive_rate) == (neg.recall, pos.recall)
    assert (neg.false_positive_rate, pos.false_positive_rate) == (
        fn / (tp + fn),
        fp / (tn + fp),
    )


@pytest.mark.parametrize("decimals", [1, 12])
def test_auc_is_exact_with_and_without_ties(table, decimals):
    rng = np.random.default_rng(3)
    scores = rng.uniform(0.06, 0.94, 1500).round(decimals)
    labels = (rng.random(1500) < scores**2).astype(int)
    scored_df = table(SCORED_SCHEMA, zip(labels.tolist(), scores.tolist(), strict=True))
    summary = summarize(to_outcome_counts(scored_df)).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="is_attributed", numBins=0
    )
    assert summary.auc == pytest.approx(pairwise_auc(labels, scores), abs=1e-12)
    assert summary.auc == pytest.approx(evaluator.evaluate(scored_df), abs=1e-12)
    assert summary.log_loss == pytest.approx(
        -np.mean(np.log(np.where(labels, scores, 1 - scores)))
    )


def test_auc_does_not_overflow_with_trillions_of_rows(table):
    counts_df = table(
        SCORE_COUNTS_SCHEMA, [(0.1, 10**12, 3 * 10**12), (0.9, 3 * 10**12, 10**12)]
    )
    assert summarize(counts_df).first().auc == pytest.approx(0.75)


def test_single_class_has_null_auc_and_invalid_rows_are_ignored(table):
    scored_df = table(
        SCORED_SCHEMA, [(1, 0.5), (1, 0.2), (0, None), (0, math.nan), (None, 0.9)]
    )
    (row,) = label_report(to_outcome_counts(scored_df)).collect()
    assert tuple(row) == (1, 2, 0, 0.0, 0.0, None, 0.0, 0.0, None)
    assert (
        label_report(to_outcome_counts(scored_df), threshold=0.4).first().n_correct == 1
    )


def test_empty_input_returns_empty_report_and_roc_curve(table):
    empty_counts_df = to_outcome_counts(table(SCORED_SCHEMA))
    assert (
        label_report(empty_counts_df).count()
        == roc_points(empty_counts_df).count()
        == 0
    )


def test_score_equal_to_threshold_is_predicted_negative(table):
    thresholds = [percent / 100 for percent in range(101)]
    scored_df = table(
        SCORED_SCHEMA,
        [(0, t) for t in thresholds] + [(1, math.nextafter(t, 2)) for t in thresholds],
    )
    sweep_df = sweep_thresholds(scored_df).select("threshold_pct", "tp", "fp")
    assert sorted(sweep_df.collect()) == [
        (percent, 101 - percent, 100 - percent) for percent in range(1, 100)
    ]
