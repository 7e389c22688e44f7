"""Shared streaming utilities: file sources, restartable sinks and filters for data skipping."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, width_bucket
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from installcast.functions.columns import any_of
from installcast.schema import CLICK_ID
from installcast.sources.scratch import scratch_scope, stage_measured
from installcast.sources.tables import SCHEMAS, write_table
from installcast.sources.versioned import KeyedTable

# Maximum input size per micro-batch, which limits how much of a backlog is reprocessed after a failure.
DEFAULT_BATCH_BYTES = 64 * 1024**3

# By default Spark ignores files a week older than the newest, and moved files keep their modification time.
_UNLIMITED_FILE_AGE = "36500d"

# Number of click id ranges per batch. Using several stops a few outliers from widening the whole filter.
_NUM_ID_RANGES = 16

# Defaults, applied only to keys that are not set on the session.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def create_file_stream_reader(
    spark: SparkSession, batch_bytes: int = DEFAULT_BATCH_BYTES
) -> DataStreamReader:
    """Create a reader that processes each file once, regardless of age. Spark must track every file name."""
    return spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=_UNLIMITED_FILE_AGE
    )


def read_table_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files recursively from `input_dir`, using the schema of the input table `table_name`."""
    reader = create_file_stream_reader(spark, batch_bytes).schema(SCHEMAS[table_name])
    return reader.parquet(input_dir, recursiveFileLookup=True)


def stage_batch(
    batch_df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, Column, list]:
    """Materialize a batch in one pass and return the staged rows, a click id filter and the aggregate values.

    The filter covers all ids in the batch with a few ranges, so Parquet can skip pages in files sorted by id.
    """
    id_bounds = F.min(CLICK_ID), F.max(CLICK_ID)
    staged_df, [min_id, max_id, *agg_values] = stage_measured(
        batch_df, "batch", *id_bounds, *aggregates
    )
    if min_id is None:
        return staged_df, lit(False), agg_values
    ranges = staged_df.groupBy(
        width_bucket(CLICK_ID, lit(min_id), lit(max_id), _NUM_ID_RANGES)
    ).agg(*id_bounds)
    return (
        staged_df,
        any_of(col(CLICK_ID).between(low, high) for _, low, high in ranges.collect()),
        agg_values,
    )


def start_appending(
    stream_df: DataFrame,
    path: str,
    trigger_interval: str | None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append a stream to a Parquet table. The file sink's metadata log guarantees exactly-once output."""
    writer = (
        stream_df.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(*partition_by)
    )
    return _start_query(stream_df.sparkSession, writer, path, trigger_interval)


def start_upserting(
    updates_df: DataFrame, table: KeyedTable, trigger_interval: str | None
) -> StreamingQuery:
    """Upsert each micro-batch into a table exactly once."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        change_id = f"batch-{batch_id}"
        if change_id in table.changes:
            # A replayed batch must still be evaluated so that Spark commits its state.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            table.upsert(batch_df, change_id)

    return start_foreach_batch(updates_df, upsert_batch, table.path, trigger_interval)


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    path: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Call `process_batch` with each micro-batch and its id. The last batch may be replayed after a restart.

    Intermediate results are cleaned up after each batch.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream_df.sparkSession):
            process_batch(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        process_with_cleanup
    )
    return _start_query(stream_df.sparkSession, writer, path, trigger_interval)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Overwrite the table's `batch_id` partition, so that replaying a batch is idempotent."""
    write_table(df, f"{path}/batch_id={batch_id}")


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    path: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    # A query copies the session config when it starts, so these defaults can be unset afterwards.
    missing_keys = [
        key for key in _STATE_STORE_CONFIG if spark.conf.get(key, None) is None
    ]
    try:
        for key in missing_keys:
            spark.conf.set(key, _STATE_STORE_CONFIG[key])
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", f"{path}.checkpoint")
            .start()
        )
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
