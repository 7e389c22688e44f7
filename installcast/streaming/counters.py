"""Running aggregates over click and score streams, each persisted in a table.

A micro-batch writes only the keys that it changes. Rows are partially aggregated within each task before
the shuffle, so a hot key does not overload a single task.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    hour,
    isnotnull,
    isnull,
    lit,
    shiftright,
    size,
    unix_date,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from installcast.concurrency import run_concurrently
from installcast.functions.columns import all_not_null
from installcast.functions.timeparts import date_of, hour_start
from installcast.operators.decisions import confusion_counts
from installcast.operators.metrics import DEFAULT_THRESHOLD
from installcast.operators.rates import build_rate_table
from installcast.schema import CLICK_ID, CLICK_TIME, HOUR_START, IP, LABEL, RUN_NAME
from installcast.sources.tables import read_partitions
from installcast.sources.versioned import KeyedTable
from installcast.streaming.runtime import (
    stage_batch,
    start_foreach_batch,
    start_upserting,
)

# Per-IP distinct counts, mapping each output column to the column that it counts.
_VARIETIES = {
    "ip_channel_distinct": "channel",
    "ip_device_distinct": "device",
    "ip_app_distinct": "app",
}

# Codes that differ only in this many low bits share a block, which caps each set at 4096 codes.
_BLOCK_BITS = 12


def _rates_table(spark: SparkSession, output: str) -> KeyedTable:
    schema = "key_name string, code int, n_labels bigint, n_positive bigint, rate float"
    return KeyedTable(spark, f"{output}/rates", schema, ["key_name", "code"])


def start_rates(
    clicks: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains the weighted install rate of every app, device, OS and channel."""
    rates = build_rate_table(clicks).drop("confidence")
    return start_upserting(rates, _rates_table(clicks.sparkSession, output), every)


def read_rates(spark: SparkSession, output: str) -> DataFrame:
    return _rates_table(spark, output).read()


def _hourly_clicks_table(spark: SparkSession, output: str) -> KeyedTable:
    schema = "ip bigint, app int, hour_start timestamp_ntz, n_rows bigint, n_clicks bigint, n_positive bigint"
    sums = dict.fromkeys(["n_rows", "n_clicks", "n_positive"], F.sum)
    return KeyedTable(
        spark, f"{output}/hourly_clicks", schema, [IP, "app", HOUR_START], sums
    )


def start_hourly_clicks(
    clicks: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that counts rows, distinct clicks and distinct installs per IP, app and click hour.

    Executors keep no state. For deduplication, click IDs are stored in `<output>/seen_clicks`, partitioned by
    hour. Duplicates of a click share the same hour, so a batch reads only the partitions for its own hours.
    """
    valid_clicks = clicks.filter(all_not_null(IP, "app", CLICK_TIME))
    projected = valid_clicks.select(
        CLICK_ID, IP, "app", hour_start(CLICK_TIME).alias(HOUR_START), LABEL
    )
    table = _hourly_clicks_table(clicks.sparkSession, output)
    process_batch = partial(
        _count_hourly_clicks, table=table, seen_path=f"{output}/seen_clicks"
    )
    return start_foreach_batch(projected, process_batch, table.path, every)


def _count_hourly_clicks(
    batch: DataFrame, batch_id: int, table: KeyedTable, seen_path: str
) -> None:
    """Deduplicate a micro-batch against previously seen click IDs and upsert its counts.

    A replayed batch appends its IDs again, which is safe because it only checks IDs from earlier batches.
    """
    epoch_hour = unix_date(date_of(HOUR_START)).cast("bigint") * 24 + hour(HOUR_START)
    per_click = (
        batch.groupBy(*batch.columns)
        .agg(count("*").alias("n_rows"))
        .withColumn("hour", epoch_hour)
    )
    clicks, click_id_filter, [hours] = stage_batch(per_click, collect_set("hour"))

    stored_ids = read_partitions(
        batch.sparkSession, seen_path, "click_id bigint, batch_id bigint", "hour", hours
    )
    previous_ids = stored_ids.filter(click_id_filter & (col("batch_id") < batch_id))
    seen_ids = previous_ids.select(CLICK_ID, lit(True).alias("is_seen")).distinct()
    is_new = isnull("is_seen")
    increments = clicks.join(seen_ids.hint("merge"), CLICK_ID, "left").select(
        *(IP, "app", HOUR_START, "n_rows"),
        is_new.cast("int").alias("n_clicks"),
        (is_new & col(LABEL).eqNullSafe(1)).cast("int").alias("n_positive"),
    )
    click_ids = clicks.select(
        "hour", CLICK_ID, lit(batch_id).cast("bigint").alias("batch_id")
    )
    sorted_ids = click_ids.hint("rebalance", "hour").sortWithinPartitions(
        "hour", CLICK_ID
    )
    run_concurrently(
        batch.sparkSession,
        lambda: sorted_ids.write.partitionBy("hour").parquet(seen_path, mode="append"),
        lambda: table.upsert(increments, f"batch-{batch_id}"),
    )


def read_hourly_clicks(spark: SparkSession, output: str) -> DataFrame:
    return _hourly_clicks_table(spark, output).read()


HOURLY_CLICKS_SQL = """
SELECT ip, app, date_trunc('hour', click_time) AS hour_start, count(*) AS n_rows,
       count(DISTINCT click_id) AS n_clicks, count(DISTINCT click_id) FILTER (is_attributed = 1) AS n_positive
FROM click_log WHERE ip IS NOT NULL AND app IS NOT NULL AND click_time IS NOT NULL GROUP BY ALL
"""


def _diversity_table(spark: SparkSession, output: str) -> KeyedTable:
    schema = "ip bigint, block int, n_rows bigint, " + ", ".join(
        f"{name} int" for name in _VARIETIES
    )
    return KeyedTable(spark, f"{output}/origin_diversity", schema, [IP, "block"])


def start_origin_diversity(
    clicks: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains each IP's row count and exact distinct channel, device and app counts.

    The query state holds the codes seen for each IP, bucketed into blocks of adjacent codes so that
    no set grows without bound. Most IPs need only one block, and therefore one stored row.
    """
    codes = clicks.filter(isnotnull(IP)).unpivot(
        IP, list(_VARIETIES.values()), "key_name", "code"
    )
    block = zeroifnull(shiftright("code", _BLOCK_BITS)).alias("block")
    block_counts = codes.groupBy(IP, block).agg(
        count_if(col("key_name") == "app").alias("n_rows"),
        *(
            size(collect_set(when(col("key_name") == key, col("code")))).alias(name)
            for name, key in _VARIETIES.items()
        ),
    )
    return start_upserting(
        block_counts, _diversity_table(clicks.sparkSession, output), every
    )


def read_origin_diversity(spark: SparkSession, output: str) -> DataFrame:
    block_counts = _diversity_table(spark, output).read()
    return block_counts.groupBy(IP).agg(
        *(F.sum(name).alias(name) for name in ["n_rows", *_VARIETIES])
    )


ORIGIN_DIVERSITY_SQL = """
SELECT ip, count(*) AS n_rows, count(DISTINCT channel) AS ip_channel_distinct,
       count(DISTINCT device) AS ip_device_distinct, count(DISTINCT app) AS ip_app_distinct
FROM click_log WHERE ip IS NOT NULL GROUP BY ip
"""


def _hourly_metrics_table(spark: SparkSession, output: str) -> KeyedTable:
    schema = (
        "run_name string, hour_start timestamp_ntz, "
        "tp bigint, fp bigint, tn bigint, fn bigint, n_unusable bigint, accuracy double"
    )
    return KeyedTable(spark, f"{output}/hourly_metrics", schema, [RUN_NAME, HOUR_START])


def start_hourly_metrics(
    scores: DataFrame,
    output: str,
    every: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> StreamingQuery:
    """Start a query that maintains confusion matrix counts and accuracy per model run and scoring hour."""
    scores_with_hour = scores.withColumn(HOUR_START, hour_start("scored_time"))
    metrics = confusion_counts(scores_with_hour, [RUN_NAME, HOUR_START], threshold)
    return start_upserting(
        metrics, _hourly_metrics_table(scores.sparkSession, output), every
    )


def read_hourly_metrics(spark: SparkSession, output: str) -> DataFrame:
    return _hourly_metrics_table(spark, output).read()
