"""Queries that evaluate the scores of model runs."""

from pyspark.sql import DataFrame, SparkSession

from installcast.operators import decisions, metrics
from installcast.schema import RUN_NAME
from installcast.sources.tables import read_table

USABLE_SCORES_SQL = """
SELECT click_id, run_name, is_attributed AS label, probability, (probability > 0.5)::INT AS prediction
FROM click_scores WHERE is_attributed IS NOT NULL AND NOT isnan(probability)
"""


def _auc_sql(scores_table: str, keys: str) -> str:
    """Build DuckDB SQL for ROC AUC per group from the rank sum of positives, averaging tied ranks."""
    return f"""
        SELECT {keys}, (sum(label * mean_rank) - sum(label) * (sum(label) + 1) / 2)
                       / nullif(sum(label) * sum(1 - label), 0) AS auc
        FROM (SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY probability)
                        + (count(*) OVER (PARTITION BY {keys}, probability) - 1) / 2 AS mean_rank
              FROM {scores_table})
        GROUP BY ALL"""


def _run_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.to_outcome_counts(
        read_table(spark, tables_dir, "click_scores"), [RUN_NAME]
    )


def metric_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each run's per-label precision, recall and error rates, plus accuracy and exact ROC AUC."""
    return metrics.label_report(_run_outcomes(spark, tables_dir), [RUN_NAME])


METRIC_REPORT_SQL = f"""
WITH scores AS ({USABLE_SCORES_SQL}),
     sides AS (SELECT DISTINCT run_name, label AS side FROM scores)
SELECT run_name, side AS label, count(*) FILTER (s.label = side) AS n_rows,
       count(*) FILTER (s.label = side AND prediction = side) AS n_correct,
       coalesce(avg((s.label = side)::INT) FILTER (prediction = side), 0) AS precision,
       avg((prediction = side)::INT) FILTER (s.label = side) AS recall,
       avg((prediction = side)::INT) FILTER (s.label <> side) AS false_positive_rate,
       avg((prediction = side)::INT) FILTER (s.label = side) AS true_positive_rate,
       avg((prediction = s.label)::INT) AS accuracy, auc
FROM scores s JOIN sides USING (run_name) JOIN ({_auc_sql("scores", "run_name")}) USING (run_name)
GROUP BY run_name, side, auc
"""


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each run's confusion matrix, accuracy and count of rows excluded from the other reports."""
    return decisions.confusion_counts(
        read_table(spark, tables_dir, "click_scores"), [RUN_NAME]
    )


def confusion_counts_sql(group_exprs: str) -> str:
    """Build DuckDB SQL for the confusion counts of `click_scores`, grouped by `group_exprs`."""
    return f"""
        SELECT {group_exprs},
               count(*) FILTER (alarm AND is_attributed = 1) AS tp,
               count(*) FILTER (alarm AND is_attributed = 0) AS fp,
               count(*) FILTER (NOT alarm AND is_attributed = 0) AS tn,
               count(*) FILTER (NOT alarm AND is_attributed = 1) AS fn,
               count(*) FILTER (alarm IS NULL OR is_attributed IS NULL) AS n_unusable,
               avg((alarm::INT = is_attributed)::INT) AS accuracy
        FROM (SELECT *, if(isnan(probability), NULL, probability > 0.5) AS alarm FROM click_scores)
        GROUP BY ALL"""


CONFUSION_MATRIX_SQL = confusion_counts_sql("run_name")


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each run's full ROC curve, with one point per distinct score."""
    return metrics.roc_points(_run_outcomes(spark, tables_dir), [RUN_NAME])


ROC_CURVE_SQL = f"""
SELECT DISTINCT run_name, probability AS threshold,
       (sum(label) OVER higher)::BIGINT AS tp, (sum(1 - label) OVER higher)::BIGINT AS fp,
       tp / nullif(sum(label) OVER whole, 0) AS true_positive_rate,
       fp / nullif(sum(1 - label) OVER whole, 0) AS false_positive_rate
FROM ({USABLE_SCORES_SQL})
WINDOW whole AS (PARTITION BY run_name), higher AS (PARTITION BY run_name ORDER BY probability DESC)
"""


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each run's confusion counts, precision and recall at thresholds from 1% to 99%."""
    return decisions.sweep_thresholds(
        read_table(spark, tables_dir, "click_scores"), [RUN_NAME]
    )


THRESHOLD_SWEEP_SQL = f"""
SELECT run_name, threshold_pct,
       count(*) FILTER (alarm AND label = 1) AS tp, count(*) FILTER (alarm AND label = 0) AS fp,
       count(*) FILTER (NOT alarm AND label = 0) AS tn, count(*) FILTER (NOT alarm AND label = 1) AS fn,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision, tp / nullif(tp + fn, 0) AS recall
FROM (SELECT *, probability > threshold_pct::DOUBLE / 100 AS alarm
      FROM (SELECT *, unnest(range(1, 100))::INT AS threshold_pct FROM ({USABLE_SCORES_SQL})))
GROUP BY run_name, threshold_pct
"""


def score_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each run's mean score with the observed install rate in ten bins to show calibration bias."""
    return decisions.calibration(
        read_table(spark, tables_dir, "click_scores"), [RUN_NAME]
    )


SCORE_CALIBRATION_SQL = f"""
WITH scores AS ({USABLE_SCORES_SQL}),
     bins AS (SELECT run_name, unnest(range(10))::INT AS bin FROM (SELECT DISTINCT run_name FROM scores))
SELECT b.run_name, bin, count(label) AS n_rows, avg(probability) AS mean_probability,
       avg(label) AS positive_share
FROM bins b LEFT JOIN scores s
  ON s.run_name = b.run_name AND probability >= bin::DOUBLE / 10
 AND (bin = 9 OR probability < (bin + 1)::DOUBLE / 10)
GROUP BY ALL
"""


def metrics_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each run's accuracy and ROC AUC per channel to find where it underperforms."""
    scores, clicks = (
        read_table(spark, tables_dir, name) for name in ("click_scores", "click_log")
    )
    summary = metrics.summarize_segments(scores, clicks, "channel", [RUN_NAME])
    return summary.select(
        RUN_NAME, "channel", "n_rows", "n_positive", "accuracy", "auc"
    )


METRICS_BY_CHANNEL_SQL = f"""
WITH scores AS (
    SELECT * FROM ({USABLE_SCORES_SQL})
    JOIN (SELECT DISTINCT click_id, channel FROM click_log WHERE channel IS NOT NULL) USING (click_id))
SELECT run_name, channel, count(*) AS n_rows, sum(label)::BIGINT AS n_positive,
       avg((prediction = label)::INT) AS accuracy, auc
FROM scores JOIN ({_auc_sql("scores", "run_name, channel")}) USING (run_name, channel)
GROUP BY ALL
"""


def run_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare prediction correctness for each pair of runs on the clicks that both scored."""
    return decisions.compare_runs(
        read_table(spark, tables_dir, "click_scores"), RUN_NAME
    )


RUN_COMPARISON_SQL = f"""
WITH verdicts AS (SELECT DISTINCT click_id, run_name, prediction = label AS ok FROM ({USABLE_SCORES_SQL}))
SELECT a.run_name AS run_a, b.run_name AS run_b, count(*) AS n_clicks,
       count(*) FILTER (a.ok AND b.ok) AS both_right, count(*) FILTER (a.ok AND NOT b.ok) AS only_a_right,
       count(*) FILTER (NOT a.ok AND b.ok) AS only_b_right,
       count(*) FILTER (NOT a.ok AND NOT b.ok) AS both_wrong
FROM verdicts a JOIN verdicts b ON a.click_id = b.click_id AND a.run_name < b.run_name
GROUP BY ALL
"""
