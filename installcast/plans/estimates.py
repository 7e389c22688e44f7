"""Approximate queries that accept a small, documented error for a single pass with bounded memory."""

from pyspark.sql import DataFrame, SparkSession

from installcast.functions.timeparts import calendar_parts
from installcast.jobs.export import export_reach_sketches
from installcast.ml.feature_set import GROUP_STATS
from installcast.operators import sketches
from installcast.schema import (
    CATEGORY_COLUMNS,
    CLICK_TIME,
    IP,
    NUMERIC_COLUMNS,
    RUN_NAME,
)
from installcast.sources.scratch import scratch_path
from installcast.sources.tables import read_table

# Minimum share of all clicks for an IP to count as a heavy hitter.
HEAVY_HITTER_MIN_SHARE = 0.002


def approx_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the quartiles of each numeric click log column, with at most 0.1% rank error."""
    return sketches.estimate_quartiles(
        read_table(spark, tables_dir, "click_log"), NUMERIC_COLUMNS
    )


def approx_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the cardinality of each set of feature grouping keys, to size a full run in advance."""
    key_sets = [
        *((key,) for key in CATEGORY_COLUMNS),
        *(spec.keys for spec in GROUP_STATS),
    ]
    key_sets_by_name = {
        ",".join(key.removeprefix("dt_") for key in keys): keys for keys in key_sets
    }
    clicks = read_table(spark, tables_dir, "click_log").withColumns(
        calendar_parts(CLICK_TIME)
    )
    return sketches.estimate_group_counts(clicks, key_sets_by_name)


def approx_app_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct IPs per app from stored daily sketches."""
    daily_sketches = export_reach_sketches(
        read_table(spark, tables_dir, "click_log"), scratch_path(spark, "sketches")
    )
    reach = sketches.estimate_reach(daily_sketches, "app")
    return reach.withColumnsRenamed(
        {"reach": "approx_ips", "reach_to_date": "approx_ips_to_date"}
    )


def approx_heavy_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find IPs that account for at least 0.2% of all clicks, without keeping a count for every IP."""
    heavy_hitters = sketches.find_heavy_hitters(
        read_table(spark, tables_dir, "click_log"), IP, HEAVY_HITTER_MIN_SHARE
    )
    return heavy_hitters.withColumnRenamed("approx_rows", "approx_clicks")


def approx_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate each run's ROC AUC to within 0.003, using a 1,000-point curve."""
    return sketches.estimate_auc(
        read_table(spark, tables_dir, "click_scores"), [RUN_NAME]
    )
