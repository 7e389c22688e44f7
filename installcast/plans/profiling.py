"""Queries that compute exact profiling statistics for the click log."""

from pyspark.sql import DataFrame, SparkSession

from installcast.jobs.explore import PREVIEW_ROWS, TOP_VALUES
from installcast.operators import profiling
from installcast.schema import CLICK_ID, NUMERIC_COLUMNS
from installcast.sources.tables import read_table, table_path

NUMERIC_VALUES_SQL = """
SELECT column_name, x
FROM click_log UNPIVOT (x FOR column_name IN (ip, app, device, os, channel, is_attributed))
"""


def head_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the first five rows of the click log, ordered by click ID."""
    return profiling.head(
        read_table(spark, tables_dir, "click_log"), [CLICK_ID], PREVIEW_ROWS
    )


HEAD_ROWS_SQL = "SELECT * FROM click_log ORDER BY click_id LIMIT 5"


def profile_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the stored data type and non-null count of each click log column."""
    return profiling.completeness(
        spark.read.parquet(table_path(tables_dir, "click_log"))
    )


PROFILE_INFO_SQL = """
SELECT name AS column_name, cid::INT AS ordinal,
       CASE type WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                 ELSE lower(type) END AS data_type,
       (SELECT count(*) FROM click_log) AS n_rows, n_non_null
FROM pragma_table_info('click_log')
JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM click_log) ON COLUMNS(*) INTO NAME name VALUE n_non_null)
USING (name)
"""


def profile_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each numeric column."""
    return profiling.describe(
        read_table(spark, tables_dir, "click_log"), NUMERIC_COLUMNS
    )


PROFILE_DESCRIBE_SQL = f"""
SELECT column_name, count(x) AS n_values, avg(x) AS mean, stddev_samp(x) AS std, min(x)::DOUBLE AS min_value,
       quantile_cont(x::DOUBLE, 0.25) AS p25, quantile_cont(x::DOUBLE, 0.5) AS p50,
       quantile_cont(x::DOUBLE, 0.75) AS p75, max(x)::DOUBLE AS max_value
FROM unnest({list(NUMERIC_COLUMNS)}) c(column_name) LEFT JOIN ({NUMERIC_VALUES_SQL}) USING (column_name)
GROUP BY column_name
"""


def profile_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute a histogram with ten equal-width bins for each numeric column."""
    return profiling.histogram(
        read_table(spark, tables_dir, "click_log"), NUMERIC_COLUMNS
    )


PROFILE_HISTOGRAM_SQL = f"""
WITH numbers AS ({NUMERIC_VALUES_SQL}),
     spans AS (SELECT column_name, min(x)::HUGEINT AS lo, max(x)::HUGEINT AS hi FROM numbers GROUP BY ALL),
     filled AS (
        SELECT column_name, if(lo = hi, 5, least(10 * (x - lo) // (hi - lo), 9))::INT AS bin, count(*) AS n
        FROM numbers JOIN spans USING (column_name) GROUP BY ALL),
     bins AS (
        SELECT column_name, unnest(range(10))::INT AS bin,
               10 * lo - if(lo = hi, 5, 0) AS tenths, greatest(hi - lo, 1) AS span
        FROM spans)
SELECT column_name, bin, (tenths + bin * span) / 10 AS bin_low, (tenths + (bin + 1) * span) / 10 AS bin_high,
       coalesce(n, 0) AS n_values
FROM bins LEFT JOIN filled USING (column_name, bin)
"""


def profile_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count distinct apps and devices, treating null as a value."""
    return profiling.cardinality(
        read_table(spark, tables_dir, "click_log"), list(TOP_VALUES)
    )


PROFILE_CARDINALITY_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS n_unique, count({name}) < count(*) AS has_null
        FROM (SELECT DISTINCT {name} FROM click_log)"""
    for name in ("app", "device")
)


def top_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the 20 most frequent apps and the 10 most frequent devices."""
    top_counts = profiling.most_frequent_values(
        read_table(spark, tables_dir, "click_log"), TOP_VALUES
    )
    return top_counts.withColumnRenamed("value", "code")


TOP_VALUES_SQL = """
SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, code)::INT AS place,
       code, count(*) AS n_rows
FROM click_log UNPIVOT (code FOR column_name IN (app, device))
GROUP BY column_name, code
QUALIFY place <= if(column_name = 'app', 20, 10)
"""
