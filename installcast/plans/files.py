"""Queries that validate incoming CSV files from a table of their raw lines."""

from pyspark.sql import DataFrame, SparkSession

from installcast.operators.csv_checks import audit_files, infer_types
from installcast.schema import CLICK_COLUMNS
from installcast.sources.click_csv import HEADER, VERDICTS
from installcast.sources.tables import read_table

SPLIT_LINES_SQL = r"""
SELECT *, [nullif(regexp_replace(x, '^"(.*)"$', '\1'), '') FOR x IN string_split(line, ',')] AS f
FROM click_lines
"""


def _is_integer_sql(expr: str, data_type: str) -> str:
    return f"(regexp_full_match({expr}, '-?[0-9]+') AND try_cast({expr} AS {data_type}) IS NOT NULL)"


def _is_time_sql(expr: str) -> str:
    timestamp_format = "'%Y-%m-%d %H:%M:%S'"
    round_trip_sql = (
        f"strftime(try_strptime({expr}, {timestamp_format}), {timestamp_format})"
    )
    return f"(len({expr}) = 19 AND {round_trip_sql} IS NOT DISTINCT FROM {expr})"


_VALID_CODES_SQL = " AND ".join(
    f"(f[{index}] IS NULL OR {_is_integer_sql(f'f[{index}]', 'BIGINT' if index == 1 else 'INT')})"
    for index in range(1, 6)
)

JUDGED_LINES_SQL = f"""
SELECT *, CASE WHEN line = '' THEN 'empty'
               WHEN line = '{HEADER}' THEN 'header'
               WHEN len(f) <> 7 THEN 'bad_width'
               WHEN NOT ({_VALID_CODES_SQL}) THEN 'bad_code'
               WHEN f[6] IS NOT NULL AND NOT {_is_time_sql("f[6]")} THEN 'bad_time'
               WHEN f[7] NOT IN ('0', '1') THEN 'bad_label'
               ELSE 'good' END AS verdict
FROM ({SPLIT_LINES_SQL})
"""


def csv_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each file's valid, skipped and malformed lines by reason, and check that it starts with the header."""
    return audit_files(read_table(spark, tables_dir, "click_lines"))


CSV_FILE_AUDIT_SQL = f"""
SELECT file_name, count(*) AS n_lines,
       {", ".join(f"count(*) FILTER (verdict = '{status}') AS n_{status}" for status in VERDICTS)},
       arg_min(line, line_no) = '{HEADER}' AS has_header
FROM ({JUDGED_LINES_SQL}) GROUP BY file_name
"""


def csv_infer_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infer each file's column types from all of its values to detect schema drift."""
    return infer_types(read_table(spark, tables_dir, "click_lines"))


CSV_INFER_SCHEMA_SQL = f"""
SELECT file_name, column_name, count(x) AS n_values,
       CASE WHEN count(x) = 0 THEN 'string'
            WHEN bool_and(x IS NULL OR {_is_integer_sql("x", "INT")}) THEN 'int'
            WHEN bool_and(x IS NULL OR {_is_integer_sql("x", "BIGINT")}) THEN 'bigint'
            WHEN bool_and(regexp_full_match(x, '-?[0-9]+([.][0-9]+)?')) THEN 'double'
            WHEN bool_and(x IS NULL OR {_is_time_sql("x")}) THEN 'timestamp'
            ELSE 'string' END AS inferred_type
FROM (SELECT file_name, unnest({list(CLICK_COLUMNS)}) AS column_name,
             unnest(CASE WHEN len(f) = 7 AND line <> '{HEADER}' THEN f END) AS x
      FROM ({SPLIT_LINES_SQL}))
GROUP BY file_name, column_name
"""
