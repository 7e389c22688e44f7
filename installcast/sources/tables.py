"""Parquet I/O for the declared input tables and for unversioned outputs that are overwritten on rerun."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from installcast.sources.folders import (
    count_matches,
    contains_only,
    list_matching_paths,
)

_CLICK_SCHEMA = "click_id bigint, ip bigint, app int, device int, os int, channel int, click_time timestamp_ntz"

SCHEMAS = {
    "click_log": f"{_CLICK_SCHEMA}, is_attributed int, received_time timestamp_ntz",
    "new_clicks": f"{_CLICK_SCHEMA}, received_time timestamp_ntz",
    "click_lines": "line_id bigint, file_name string, line_no bigint, line string",
    "label_reports": "report_id bigint, click_id bigint, is_attributed int, report_time timestamp_ntz",
    "click_scores": (
        "click_id bigint, run_name string, is_attributed int, probability double, scored_time timestamp_ntz"
    ),
    "click_signals": (
        "click_id bigint, channel int, is_attributed int, dwell_seconds double, load_ms float, "
        "scroll_px int, sdk_level double, touch array<double>, referrer string"
    ),
    "model_weights": "model_name string, slot int, weight double",
}

# Entries that Spark writes to a table folder: data files, partitions, markers, checksums and staging folders.
_TABLE_FILES_GLOB = "{part-*,*=*,_*,.*.crc,.spark-*}"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the Parquet table at `path`, or return an empty DataFrame if nothing has been written yet."""
    if not count_matches(spark, f"{path}/*"):
        return create_parameter_table(spark, [], schema)
    return spark.read.schema(schema).parquet(path)


def read_partitions(
    spark: SparkSession, path: str, schema: str, column: str, values: Iterable
) -> DataFrame:
    """Read the partitions with the given numeric values, without listing files in other partitions."""
    value_glob = ",".join(map(str, values))
    folders = (
        list_matching_paths(spark, f"{path}/{column}={{{value_glob}}}")
        if value_glob
        else []
    )
    return (
        spark.read.schema(schema).parquet(*folders)
        if folders
        else create_parameter_table(spark, [], schema)
    )


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at `path` and read it back. Fail if `path` contains non-table files."""
    if not contains_only(df.sparkSession, path, _TABLE_FILES_GLOB):
        raise FileExistsError(
            f"{path} holds something other than a table, so it is not replaced"
        )
    writer = df.write.option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    )
    writer.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_parameter_table(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of fitted parameters, such as weights or ranges.

    The data is passed through Arrow to avoid starting Python workers just to read it.
    """
    struct = StructType.fromDDL(schema)
    row_dicts = [dict(zip(struct.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct)), struct
    )


def write_parameters(parameters: DataFrame, path: str) -> None:
    """Write a DataFrame from `create_parameter_table` as a single file."""
    write_table(parameters.coalesce(1), path)
