"""Queries for confidence-weighted attribution rates."""

from pyspark.sql import DataFrame, SparkSession

from installcast.jobs.export import export_rates
from installcast.ml.blocks import rates_block
from installcast.ml.diagnostics import rate_baselines
from installcast.ml.feature_set import RATE_FEATURES
from installcast.operators.rates import attach_group_rate, compute_prior_rates
from installcast.operators.traffic import rank_top_channels, rank_apps
from installcast.schema import CATEGORY_COLUMNS, CLICK_ID, LABEL
from installcast.sources.scratch import scratch_path
from installcast.sources.tables import read_table

CONFIDENCE_SQL = "CASE WHEN n_labels > 0 THEN least(1, ln(n_labels) / ln(100000)) END"
WEIGHTED_RATE_SQL = (
    f"CAST(n_positive / nullif(n_labels, 0) * {CONFIDENCE_SQL} AS FLOAT)"
)
LABEL_COUNTS_SQL = "count(is_attributed) AS n_labels, count(*) FILTER (is_attributed = 1) AS n_positive"


def clicks_with_rates_sql(clicks_table: str, fit_table: str) -> str:
    """Build DuckDB SQL that left-joins `clicks_table` to the four category rates computed from `fit_table`."""
    joins = "\n".join(
        f"""LEFT JOIN (SELECT {key}, {WEIGHTED_RATE_SQL} AS cond_{key}
                       FROM (SELECT {key}, {LABEL_COUNTS_SQL} FROM {fit_table} GROUP BY {key})) USING ({key})"""
        for key in CATEGORY_COLUMNS
    )
    return f"SELECT * FROM {clicks_table} {joins}"


def rate_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export and return the label counts, confidence and rate for each app, device, OS and channel."""
    return export_rates(
        read_table(spark, tables_dir, "click_log"), scratch_path(spark, "rates")
    )


RATE_TABLES_SQL = f"""
SELECT *, {CONFIDENCE_SQL} AS confidence, {WEIGHTED_RATE_SQL} AS rate
FROM (SELECT key_name, code, {LABEL_COUNTS_SQL}
      FROM click_log UNPIVOT (code FOR key_name IN (app, device, os, channel))
      GROUP BY ALL)
"""


def rate_block(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the four rate features per click, dropping clicks that are missing any of them."""
    return rates_block(read_table(spark, tables_dir, "click_log")).select(
        CLICK_ID, *RATE_FEATURES
    )


RATE_BLOCK_SQL = f"""
SELECT click_id, cond_app, cond_device, cond_os, cond_channel
FROM ({clicks_with_rates_sql("click_log", "click_log")})
WHERE cond_app + cond_device + cond_os + cond_channel IS NOT NULL
"""


def rate_by_ip_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each click with the rate for its (ip, app) pair, a skewed, high-cardinality key."""
    keys = ("ip", "app")
    clicks = read_table(spark, tables_dir, "click_log").select(CLICK_ID, *keys, LABEL)
    return attach_group_rate(clicks, LABEL, keys, "cond_ip_app", colocate_by=keys).drop(
        LABEL
    )


RATE_BY_IP_APP_SQL = f"""
SELECT click_id, ip, app, {WEIGHTED_RATE_SQL} AS cond_ip_app
FROM click_log LEFT JOIN (SELECT ip, app, {LABEL_COUNTS_SQL} FROM click_log GROUP BY ALL) USING (ip, app)
"""


def rate_history_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each app's rate per day from earlier days only, to avoid label leakage."""
    return compute_prior_rates(read_table(spark, tables_dir, "click_log"), "app")


RATE_HISTORY_BY_DAY_SQL = f"""
WITH days AS (
    SELECT app, click_time::DATE AS click_date, count(*) AS n_clicks, {LABEL_COUNTS_SQL}
    FROM click_log WHERE app IS NOT NULL AND click_time IS NOT NULL GROUP BY ALL)
SELECT *, {WEIGHTED_RATE_SQL} AS prior_rate
FROM (SELECT d.app, d.click_date, d.n_clicks,
             coalesce(sum(e.n_labels), 0)::BIGINT AS n_labels,
             coalesce(sum(e.n_positive), 0)::BIGINT AS n_positive
      FROM days d LEFT JOIN days e ON e.app = d.app AND e.click_date < d.click_date
      GROUP BY ALL)
"""


def rate_feature_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the ROC AUC of each rate feature on its own, as a baseline for trained models."""
    return rate_baselines(read_table(spark, tables_dir, "click_log"))


RATE_FEATURE_AUC_SQL = f"""
WITH rates AS (SELECT *, n_labels - n_positive AS n_negative FROM ({RATE_TABLES_SQL}) WHERE n_labels > 0)
SELECT key_name,
       (SELECT coalesce(sum(n_labels), 0)::BIGINT FROM rates WHERE key_name = k.key_name) AS n_rows,
       (SELECT sum(p.n_positive * n.n_negative * (sign(p.rate::DOUBLE - n.rate) + 1) / 2)
               / nullif(sum(p.n_positive * n.n_negative), 0)
        FROM rates p JOIN rates n USING (key_name) WHERE p.key_name = k.key_name) AS auc
FROM unnest(['app', 'device', 'os', 'channel']) k(key_name)
"""


def app_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank apps by confidence-weighted attribution rate, which discounts small samples."""
    return rank_apps(read_table(spark, tables_dir, "click_log"))


APP_RANKING_SQL = f"""
SELECT app, row_number() OVER (ORDER BY {WEIGHTED_RATE_SQL} DESC, app)::INT AS place,
       n_clicks, n_labels, n_positive, n_channels, {WEIGHTED_RATE_SQL} AS rate
FROM (SELECT app, count(*) AS n_clicks, {LABEL_COUNTS_SQL}, count(DISTINCT channel) AS n_channels
      FROM click_log WHERE app IS NOT NULL GROUP BY app)
WHERE n_labels > 0
"""


def top_channels_per_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each app's top three channels by weighted attribution rate."""
    return rank_top_channels(read_table(spark, tables_dir, "click_log"), k=3)


TOP_CHANNELS_PER_APP_SQL = f"""
SELECT app, row_number() OVER (PARTITION BY app ORDER BY {WEIGHTED_RATE_SQL} DESC, channel)::INT AS place,
       channel, n_labels, n_positive, {WEIGHTED_RATE_SQL} AS rate
FROM (SELECT app, channel, {LABEL_COUNTS_SQL} FROM click_log
      WHERE app IS NOT NULL AND channel IS NOT NULL AND is_attributed IS NOT NULL GROUP BY ALL)
QUALIFY place <= 3
"""
