"""Queries that incrementally update a stored table and return it."""

from pyspark.sql import DataFrame, SparkSession

from installcast.jobs.deliveries import (
    DailyFeatureTable,
    HourStatsTable,
    apply_deliveries,
)
from installcast.jobs.labels import LabelledClickTable
from installcast.schema import REPORT_TIME
from installcast.sources.scratch import scratch_path
from installcast.sources.tables import read_table


def group_stats_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert click-hour statistics per (ip, app, os) from the click log's daily batches."""
    table = HourStatsTable(spark, scratch_path(spark, "hour-stats"))
    return apply_deliveries(table, read_table(spark, tables_dir, "click_log"))


GROUP_STATS_UPSERT_SQL = """
SELECT ip, app, os, count(*) AS hour_count, avg(hour(click_time)) AS hour_mean,
       coalesce(var_samp(hour(click_time)), 0) AS hour_var, count(DISTINCT hour(click_time)) AS hour_distinct,
       max(received_time)::DATE AS last_delivery
FROM click_log WHERE COLUMNS(['ip', 'app', 'os', 'click_time']) IS NOT NULL GROUP BY ALL
"""


def daily_feature_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each click's daily IP features, refreshed for the dates affected by each daily batch."""
    table = DailyFeatureTable(spark, scratch_path(spark, "daily-features"))
    return apply_deliveries(table, read_table(spark, tables_dir, "click_log"))


DAILY_FEATURE_REFRESH_SQL = """
SELECT click_id, click_date, count(*) OVER ip_day AS ip_day_count,
       count(DISTINCT hour(click_time)) OVER ip_day AS ip_day_distinct,
       max(received_time::DATE) OVER (PARTITION BY click_date) AS refreshed_on
FROM (SELECT *, click_time::DATE AS click_date FROM click_log WHERE ip IS NOT NULL AND click_time IS NOT NULL)
WINDOW ip_day AS (PARTITION BY ip, click_date)
"""


def _build_upserted_label_table(
    spark: SparkSession, tables_dir: str
) -> LabelledClickTable:
    table = LabelledClickTable(spark, scratch_path(spark, "labels"))
    table.store(read_table(spark, tables_dir, "click_log"))
    table.merge(read_table(spark, tables_dir, "label_reports"))
    return table


def label_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge late-arriving label reports into the stored click log so that retraining uses current labels."""
    return _build_upserted_label_table(spark, tables_dir).read().drop(REPORT_TIME)


LABEL_UPSERT_SQL = """
SELECT c.* REPLACE (coalesce(w.is_attributed, c.is_attributed) AS is_attributed), w.report_id
FROM click_log c
LEFT JOIN (SELECT * FROM label_reports WHERE is_attributed IS NOT NULL
           QUALIFY row_number() OVER (
               PARTITION BY click_id ORDER BY report_time DESC NULLS LAST, report_id DESC) = 1) w
  ON w.click_id = c.click_id
"""


def unmatched_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the deduplicated label reports that matched no logged click during the merge."""
    return _build_upserted_label_table(spark, tables_dir).unmatched()


UNMATCHED_REPORTS_SQL = """
SELECT DISTINCT * FROM label_reports ANTI JOIN click_log USING (click_id) WHERE is_attributed IS NOT NULL
"""
