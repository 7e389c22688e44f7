"""Streaming ingestion of CSV exports, with the same validation rules and table layout as the batch load."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from installcast.jobs.ingest import PARTITION_COLUMN, loaded_path, classify_lines
from installcast.sources.click_csv import load_lines
from installcast.streaming.runtime import create_file_stream_reader, start_appending


def start_loading(
    spark: SparkSession,
    landing_dir: str,
    output: str,
    every: str | None = None,
    in_parts: bool = False,
) -> StreamingQuery:
    """Ingest each file that arrives in `landing_dir` exactly once. Read the result with `LoadedExports.at`.

    Files must appear atomically, through a move or an upload. With `in_parts`, each export is a
    `file_name=<name>` folder of part files.
    """
    lines = load_lines(create_file_stream_reader(spark), landing_dir, in_parts)
    return start_appending(
        classify_lines(lines), loaded_path(output), every, [PARTITION_COLUMN]
    )
