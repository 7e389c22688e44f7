"""Queries that count, split, shuffle, sample and balance the click log. All randomized queries use seed 42."""

from pyspark.sql import DataFrame, SparkSession

from installcast.jobs.export import export_classes
from installcast.operators import sampling
from installcast.operators.balancing import balance, class_shares
from installcast.sources.scratch import scratch_path
from installcast.sources.tables import read_table


def class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count clicks per label and compute the positive-to-negative ratio used for class balancing."""
    return class_shares(read_table(spark, tables_dir, "click_log"))


CLASS_COUNTS_SQL = """
SELECT is_attributed, count(*) AS n_rows, count(*) / (SELECT count(*) FROM click_log) AS share,
       (SELECT count(*) FILTER (is_attributed = 1) / nullif(count(*) FILTER (is_attributed = 0), 0)
        FROM click_log) AS class_ratio
FROM click_log GROUP BY is_attributed
"""


def split_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write positive and negative clicks to separate directories and read them back as one table."""
    return export_classes(
        read_table(spark, tables_dir, "click_log"), scratch_path(spark, "classes")
    )


SPLIT_BY_LABEL_SQL = """
SELECT 'positive' AS class_name, * FROM click_log WHERE is_attributed = 1
UNION ALL
SELECT 'negative', * FROM click_log WHERE is_attributed = 0
"""


def shuffle_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each click with its position in a reproducible random order."""
    return sampling.shuffle(read_table(spark, tables_dir, "click_log"))


def sample_with_replacement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a reproducible sample with replacement, 1.5 times the size of the click log."""
    return sampling.sample_with_replacement(
        read_table(spark, tables_dir, "click_log"), fraction=1.5
    )


def balance_downsample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep all positive clicks and downsample negatives with replacement to about the same count."""
    return balance(read_table(spark, tables_dir, "click_log"), "downsample")


def balance_upsample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep all negative clicks and upsample positives with replacement to about the same count."""
    return balance(read_table(spark, tables_dir, "click_log"), "upsample")
