"""Read CSV click exports and validate every line against a declared schema.

Spark's CSV reader is lenient: it accepts `+1` and padded values, silently drops blank lines and treats
the first line as a header regardless of its content. Exports are therefore read as text and split with
native expressions. Use `read_inferred_csv` for files with any other schema.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    replace,
    size,
    split,
    substring,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from installcast.functions.columns import named
from installcast.functions.timeparts import to_utc_ntz
from installcast.sources.folders import count_matches

# Accepted value formats.
INTEGER_PATTERN = r"-?[0-9]+"
DECIMAL_PATTERN = r"-?[0-9]+(\.[0-9]+)?"
TIMESTAMP_PATTERN = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)
FLAG_PATTERN = r"[01]"


class CsvField(NamedTuple):
    """An export column definition. `fault` is the verdict assigned to a line where its value is invalid."""

    name: str
    data_type: str
    pattern: str
    fault: str

    @property
    def text(self) -> str:
        """The name of the raw text column that `split_fields` adds for this field."""
        return f"{self.name}_text"


FIELDS = (
    CsvField("ip", "bigint", INTEGER_PATTERN, "bad_code"),
    CsvField("app", "int", INTEGER_PATTERN, "bad_code"),
    CsvField("device", "int", INTEGER_PATTERN, "bad_code"),
    CsvField("os", "int", INTEGER_PATTERN, "bad_code"),
    CsvField("channel", "int", INTEGER_PATTERN, "bad_code"),
    CsvField("click_time", "timestamp_ntz", TIMESTAMP_PATTERN, "bad_time"),
    CsvField("is_attributed", "int", FLAG_PATTERN, "bad_label"),
)
HEADER = ",".join(field.name for field in FIELDS)

# Validation results in order of precedence: a line gets the first that applies.
VERDICTS = ("empty", "header", "bad_width", "bad_code", "bad_time", "bad_label", "good")


def read_inferred_csv(
    spark: SparkSession, path: str, separator: str = ","
) -> DataFrame:
    """Read CSV files with a header and infer their schema, which costs an extra pass over the data.

    Timestamps are returned as `timestamp_ntz` in UTC, as in all other tables.
    """
    df = spark.read.option("timeZone", "UTC").csv(
        path, sep=separator, header=True, inferSchema=True
    )
    timestamp_columns = [
        name for name, data_type in df.dtypes if data_type == "timestamp"
    ]
    return df.withColumns({name: to_utc_ntz(named(name)) for name in timestamp_columns})


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the exports at `path` as one row per line, with `file_name` and `line` columns.

    `path` is a file or a folder of files. Exports too large for one file may instead be split into
    part files, with each export in a `file_name=<name>` folder.
    """
    return load_lines(
        spark.read, path, in_parts=count_matches(spark, f"{path}/file_name=*") > 0
    )


def load_lines(
    reader: DataFrameReader | DataStreamReader, path: str, in_parts: bool
) -> DataFrame:
    """Read export lines as `read_lines` does, using the given batch or streaming reader."""
    if in_parts:
        lines = reader.schema("line string, file_name string").text(path)
        # Partition folder names do not distinguish an empty string from null.
        file_name = coalesce("file_name", lit(""))
    else:
        lines = reader.schema("line string").text(path)
        file_name = _decode_uri(col("_metadata.file_name"))
    return lines.select(file_name.alias("file_name"), "line")


def _decode_uri(encoded: Column) -> Column:
    """Percent-decode a URI component, preserving plus signs, which `url_decode` would turn into spaces."""
    decoded = url_decode(replace(encoded, lit("+"), lit("%2B")))
    return when(encoded.contains("%"), decoded).otherwise(encoded)


def split_fields(lines: DataFrame) -> DataFrame:
    """Add `n_fields` and an unquoted text column for each declared field. Empty values become null."""
    text_columns = {
        field.text: _unquote(get("_fields", index))
        for index, field in enumerate(FIELDS)
    }
    split_df = lines.withColumn("_fields", split("line", ","))
    return split_df.withColumns({"n_fields": size("_fields"), **text_columns}).drop(
        "_fields"
    )


def _unquote(raw: Column) -> Column:
    unquoted = substring(raw, 2, length(raw) - 2)
    return when(raw.isin("", '""'), None).when(raw.like('"%"'), unquoted).otherwise(raw)


def matches_pattern(column: str, pattern: str) -> Column:
    """Return whether the entire value of `column` matches `pattern`."""
    return col(column).rlike(rf"\A{pattern}\z")


def strict_cast(column: str, pattern: str, data_type: str) -> Column:
    """Cast `column` to `data_type`, returning null if it does not match `pattern` or the cast fails."""
    return when(matches_pattern(column, pattern), col(column).try_cast(data_type))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse the `line` column, adding the seven typed fields and a `verdict` from `VERDICTS`.

    Materialize or aggregate the result before filtering it. Otherwise Spark pushes the filter below
    the parsing and repeats the split for every condition in the predicate.
    """
    typed_columns = {
        field.name: strict_cast(field.text, field.pattern, field.data_type)
        for field in FIELDS
    }
    verdict = (
        when(col("line") == "", "empty")
        .when(col("line") == HEADER, "header")
        .when(col("n_fields") != len(FIELDS), "bad_width")
    )
    for field in FIELDS:
        verdict = verdict.when(isnotnull(field.text) & isnull(field.name), field.fault)
    return (
        split_fields(lines)
        .withColumns(typed_columns)
        .withColumn("verdict", verdict.otherwise("good"))
        .drop("n_fields", *(field.text for field in FIELDS))
    )
