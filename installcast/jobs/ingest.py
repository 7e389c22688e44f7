"""Load CSV exports into a typed table and quarantine invalid lines.

Valid rows and quarantined lines are two partitions of the same table, so the files are parsed once and
both partitions are committed together.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from installcast.schema import CLICK_COLUMNS
from installcast.sources.click_csv import (
    FIELDS,
    HEADER,
    parse_lines,
    read_inferred_csv,
    read_lines,
)
from installcast.sources.scratch import stage
from installcast.sources.tables import write_table

logger = logging.getLogger(__name__)

# CSV exports with the declared schema, arbitrary CSV files with the click columns in the header, or Parquet.
INPUT_FORMATS = ("csv", "inferred-csv", "parquet")

PARTITION_COLUMN = "outcome"

_TYPED_FIELDS = ", ".join(f"{field.name} {field.data_type}" for field in FIELDS)
_SCHEMA = f"file_name string, {_TYPED_FIELDS}, line string, reason string, {PARTITION_COLUMN} string"


@dataclass(frozen=True)
class LoadedExports:
    """The output table of a batch or streaming load."""

    table: DataFrame

    @classmethod
    def at(cls, spark: SparkSession, output: str) -> "LoadedExports":
        return cls(spark.read.schema(_SCHEMA).parquet(loaded_path(output)))

    @property
    def clicks(self) -> DataFrame:
        """The `file_name` and typed fields of every valid line."""
        return self.table.filter(col(PARTITION_COLUMN) == "clicks").select(
            "file_name", *CLICK_COLUMNS
        )

    @property
    def quarantine(self) -> DataFrame:
        """The `file_name`, raw `line` and rejection `reason` of every invalid line."""
        return self.table.filter(col(PARTITION_COLUMN) == "quarantine").select(
            "file_name", "line", "reason"
        )

    @property
    def bad_line_counts(self) -> DataFrame:
        """The number of quarantined lines (`n_lines`) per `reason`."""
        return self.quarantine.groupBy("reason").agg(count("*").alias("n_lines"))


def loaded_path(output: str) -> str:
    return f"{output}/loaded"


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse batch or streaming lines and mark each as valid or quarantined. Skip headers and empty lines."""
    is_valid = col("verdict") == "good"
    return parse_lines(lines.filter(~col("line").isin("", HEADER))).select(
        "file_name",
        *(when(is_valid, col(name)).alias(name) for name in CLICK_COLUMNS),
        when(~is_valid, col("line")).alias("line"),
        when(~is_valid, col("verdict")).alias("reason"),
        when(is_valid, "clicks").otherwise("quarantine").alias(PARTITION_COLUMN),
    )


def load_exports(spark: SparkSession, input_path: str, output: str) -> LoadedExports:
    """Load the CSV files at `input_path` into `<output>/loaded`. Reruns overwrite the table."""
    classified_df = classify_lines(read_lines(spark, input_path))
    return LoadedExports(
        write_table(classified_df, loaded_path(output), partition_by=[PARTITION_COLUMN])
    )


def read_clicks(
    spark: SparkSession,
    input_path: str,
    output: str,
    input_format: str,
    with_file_name: bool = False,
) -> DataFrame:
    """Read a job's input clicks in any of the `INPUT_FORMATS`.

    CSV exports are first loaded into `<output>/loaded`, and the number of invalid lines is logged. For this
    format, the `file_name` column is kept if `with_file_name` is set.
    """
    if input_format not in INPUT_FORMATS:
        raise ValueError(
            f"unknown format {input_format!r}; choose from {list(INPUT_FORMATS)}"
        )
    if input_format == "parquet":
        return spark.read.parquet(input_path)
    if input_format == "inferred-csv":
        # Stage as Parquet: jobs scan the clicks several times, and Parquet is far cheaper to read than CSV.
        return stage(read_inferred_csv(spark, input_path), "clicks")
    exports = load_exports(spark, input_path, output)
    if reason_counts := dict(exports.bad_line_counts.collect()):
        logger.warning(
            "left out %d bad lines of %s: %s",
            sum(reason_counts.values()),
            input_path,
            reason_counts,
        )
        if exports.clicks.isEmpty():
            logger.warning(
                "no line has the fields %s; other CSV files need the format inferred-csv",
                HEADER,
            )
    return exports.clicks if with_file_name else exports.clicks.drop("file_name")
