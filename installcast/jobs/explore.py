"""Data profiling for click files: completeness, summary statistics, histograms, cardinality and top values."""

import functools
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from installcast.concurrency import run_concurrently
from installcast.jobs.ingest import LoadedExports, read_clicks
from installcast.operators import profiling
from installcast.schema import NUMERIC_COLUMNS
from installcast.sources.scratch import scratch_scope
from installcast.sources.tables import write_parameters, write_table

logger = logging.getLogger(__name__)

# Columns to compute value counts for, and the number of most frequent values to report for each.
TOP_VALUES = {"app": 20, "device": 10}

PREVIEW_ROWS = 5


def explore_files(
    spark: SparkSession, input_path: str, output: str, input_format: str = "csv"
) -> DataFrame:
    """Profile the clicks, write the result to `<output>/profile` and return it.

    The first rows and column types are logged and written to `preview`. For CSV exports, the number of
    quarantined lines per reason is written to `bad_lines`.
    """
    with scratch_scope(spark):
        clicks = read_clicks(spark, input_path, output, input_format)
        write_actions = [
            lambda: write_table(profile_clicks(clicks), f"{output}/profile"),
            lambda: _write_preview(clicks, f"{output}/preview"),
        ]
        if input_format == "csv":
            bad_line_counts = LoadedExports.at(spark, output).bad_line_counts
            write_actions.append(
                lambda: write_table(bad_line_counts, f"{output}/bad_lines")
            )
        return run_concurrently(spark, *write_actions)[0]


def _write_preview(clicks: DataFrame, path: str) -> None:
    first_rows = clicks.limit(PREVIEW_ROWS).toArrow()
    write_parameters(
        clicks.sparkSession.createDataFrame(first_rows, clicks.schema), path
    )
    preview_text = "\n".join(
        ", ".join(map(str, row.values())) for row in first_rows.to_pylist()
    )
    logger.info(
        "columns and first rows:\n%s\n%s",
        ", ".join(map(" ".join, clicks.dtypes)),
        preview_text,
    )


def profile_clicks(clicks: DataFrame) -> DataFrame:
    """Return the full profile in long format, with columns `section`, `column_name`, `item` and `value`."""
    summary, histogram = run_concurrently(
        clicks.sparkSession,
        lambda: profiling.describe(clicks, NUMERIC_COLUMNS),
        lambda: profiling.histogram(clicks, NUMERIC_COLUMNS),
    )
    stat_columns = {
        "count": "n_values",
        "mean": "mean",
        "std": "std",
        "min": "min_value",
        "max": "max_value",
    }
    stat_columns |= {name: name for name in profiling.QUARTILES}
    sections = {
        "info": _unpivot_profile(
            profiling.completeness(clicks), rows="n_rows", non_null="n_non_null"
        ),
        "describe": _unpivot_profile(summary, **stat_columns),
        "histogram": _select_profile_items(histogram, "bin", "n_values"),
        "cardinality": _unpivot_profile(
            profiling.cardinality(clicks, [*TOP_VALUES]), distinct="n_unique"
        ),
        "top": _select_profile_items(
            profiling.most_frequent_values(clicks, TOP_VALUES), "value", "n_rows"
        ),
    }
    section_dfs = (
        df.select(lit(name).alias("section"), "*") for name, df in sections.items()
    )
    return functools.reduce(DataFrame.unionByName, section_dfs)


def _unpivot_profile(profile: DataFrame, **columns: str) -> DataFrame:
    values = [
        col(column).cast("double").alias(item) for item, column in columns.items()
    ]
    return profile.unpivot("column_name", values, "item", "value")


def _select_profile_items(
    profile: DataFrame, item_col: str, value_col: str
) -> DataFrame:
    return profile.select(
        "column_name",
        col(item_col).cast("string").alias("item"),
        col(value_col).cast("double").alias("value"),
    )
