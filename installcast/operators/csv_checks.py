"""Data quality checks for incoming CSV files, run on a DataFrame of raw lines before ingestion."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, get, isnotnull, lit, when

from installcast.functions.columns import explode_records
from installcast.sources.click_csv import (
    DECIMAL_PATTERN,
    FIELDS,
    HEADER,
    INTEGER_PATTERN,
    TIMESTAMP_PATTERN,
    VERDICTS,
    parse_lines,
    split_fields,
    strict_cast,
    matches_pattern,
)

# Candidate column types, narrowest first. Each numeric type widens the ones before it.
_TYPES = ("int", "bigint", "double", "timestamp", "string")
_INT, _BIGINT, _DOUBLE, _TIMESTAMP, _STRING = range(len(_TYPES))


def audit_files(lines_df: DataFrame) -> DataFrame:
    """Count lines by verdict per `file_name`, and check whether the lowest `line_no` holds the header."""
    verdict = col("verdict")
    first_header_line_no = F.min(when(verdict == "header", col("line_no")))
    lines_by_file = parse_lines(lines_df).groupBy("file_name")
    return lines_by_file.agg(
        count("*").alias("n_lines"),
        *(count_if(verdict == name).alias(f"n_{name}") for name in VERDICTS),
        first_header_line_no.eqNullSafe(F.min("line_no")).alias("has_header"),
    )


def infer_types(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values, per `file_name` and column.

    Headers, empty fields and lines with the wrong field count are ignored. A column with no
    values defaults to string.
    """
    is_data = (col("n_fields") == len(FIELDS)) & (col("line") != HEADER)
    value_types = {
        field.name: when(is_data, _infer_value_type(field.text)) for field in FIELDS
    }
    records = [
        {
            "column_name": name,
            "n_values": count(name),
            "inferred_type": _common_type(name),
        }
        for name in value_types
    ]
    return (
        split_fields(lines_df)
        .withColumns(value_types)
        .groupBy("file_name")
        .agg(explode_records(records))
    )


def _infer_value_type(text_col: str) -> Column:
    integer_type = (
        when(isnotnull(col(text_col).try_cast("int")), _INT)
        .when(isnotnull(col(text_col).try_cast("bigint")), _BIGINT)
        .otherwise(_DOUBLE)
    )
    return (
        when(matches_pattern(text_col, INTEGER_PATTERN), integer_type)
        .when(matches_pattern(text_col, DECIMAL_PATTERN), _DOUBLE)
        .when(
            isnotnull(strict_cast(text_col, TIMESTAMP_PATTERN, "timestamp_ntz")),
            _TIMESTAMP,
        )
        .when(isnotnull(text_col), _STRING)
    )


def _common_type(type_col: str) -> Column:
    """Aggregate the type codes in `type_col` to the name of their narrowest common type."""
    narrowest = F.min(type_col)
    widest = F.max(type_col)
    is_compatible = (widest <= _DOUBLE) | (widest == narrowest)
    return get(lit(list(_TYPES)), when(is_compatible, widest).otherwise(_STRING))
