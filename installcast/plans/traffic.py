"""IP and channel queries for click-fraud review and pre-scoring checks."""

from pyspark.sql import DataFrame, SparkSession

from installcast.operators import traffic
from installcast.schema import CODE_COLUMNS
from installcast.sources.tables import read_table


def ip_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the click count, install count, distinct code counts and active period of each IP."""
    return traffic.build_ip_profiles(read_table(spark, tables_dir, "click_log"))


IP_PROFILE_SQL = """
SELECT ip, count(*) AS n_clicks, count(*) FILTER (is_attributed = 1) AS n_positive,
       count(DISTINCT app) AS n_apps, count(DISTINCT device) AS n_devices, count(DISTINCT os) AS n_os,
       count(DISTINCT channel) AS n_channels,
       count(DISTINCT (device, os)) FILTER (device IS NOT NULL AND os IS NOT NULL) AS n_handsets,
       min(click_time) AS first_click, max(click_time) AS last_click
FROM click_log WHERE ip IS NOT NULL GROUP BY ip
"""


def suspect_ip_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each day's top 20 IPs by click count among those with no installs."""
    return traffic.find_suspicious_ips(read_table(spark, tables_dir, "click_log"), k=20)


SUSPECT_IP_DAYS_SQL = """
SELECT click_date, row_number() OVER (PARTITION BY click_date ORDER BY count(*) DESC, ip)::INT AS place,
       ip, count(*) AS n_clicks, count(DISTINCT hour(click_time)) AS n_hours,
       count(DISTINCT app) AS n_apps, count(DISTINCT device) AS n_devices
FROM (SELECT *, click_time::DATE AS click_date FROM click_log WHERE ip IS NOT NULL AND click_time IS NOT NULL)
GROUP BY click_date, ip
HAVING count(*) FILTER (is_attributed = 0) > 0 AND count(*) FILTER (is_attributed = 1) = 0
QUALIFY place <= 20
"""


def channel_traffic_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the share of each channel's traffic from its top IP and from IPs with no installs."""
    return traffic.compute_channel_quality(read_table(spark, tables_dir, "click_log"))


CHANNEL_TRAFFIC_QUALITY_SQL = """
SELECT channel, count(*) AS n_clicks, count(*) FILTER (is_attributed = 1) AS n_positive,
       count(DISTINCT ip) AS n_ips, count(DISTINCT app) AS n_apps,
       first(ip ORDER BY from_ip DESC, ip) AS top_ip, max(from_ip) / count(*) AS top_ip_share,
       count(*) FILTER (installs = 0) / count(*) AS no_install_share
FROM (SELECT *, count(*) OVER (PARTITION BY channel, ip) AS from_ip,
             count(*) FILTER (is_attributed = 1) OVER (PARTITION BY ip) AS installs
      FROM click_log)
WHERE channel IS NOT NULL AND ip IS NOT NULL GROUP BY channel
"""


def hourly_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the click count, distinct IP count and install rate per channel and hour."""
    return traffic.aggregate_hourly_traffic(
        read_table(spark, tables_dir, "click_log"), "channel"
    )


HOURLY_ATTRIBUTION_SQL = """
SELECT channel, date_trunc('hour', click_time) AS hour_start, count(*) AS n_clicks,
       count(DISTINCT ip) AS n_ips, count(is_attributed) AS n_labels,
       count(*) FILTER (is_attributed = 1) AS n_positive, avg(is_attributed) AS positive_share
FROM click_log WHERE channel IS NOT NULL AND click_time IS NOT NULL GROUP BY ALL
"""


def new_click_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure how many new clicks have codes that are absent from the labelled click log."""
    click_log, new_clicks = (
        read_table(spark, tables_dir, name) for name in ("click_log", "new_clicks")
    )
    return traffic.compute_code_coverage(click_log, new_clicks, CODE_COLUMNS)


NEW_CLICK_COVERAGE_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_null,
               count({name}) FILTER (seen IS NULL) AS n_unseen_rows, count(DISTINCT {name}) AS n_codes,
               count(DISTINCT {name}) FILTER (seen IS NULL) AS n_unseen_codes
        FROM new_clicks
        LEFT JOIN (SELECT DISTINCT {name}, true AS seen FROM click_log WHERE is_attributed IS NOT NULL)
        USING ({name})"""
    for name in CODE_COLUMNS
)
