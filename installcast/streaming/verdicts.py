"""Join a stream of clicks with a stream of attribution verdicts.

Either side can arrive arbitrarily late, so join state can never be evicted. A stream-stream join would
keep that state on executor disks indefinitely. This job instead stores it in a Parquet table partitioned
by day and sorted by click id. A verdict's event time closely follows its click's, so each batch reads only
the day partitions near its own rows and, within them, only the pages that overlap its click id ranges.
"""

import math
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    greatest,
    isnotnull,
    lit,
    make_dt_interval,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from installcast.concurrency import run_concurrently
from installcast.functions.columns import all_not_null
from installcast.functions.timeparts import date_of
from installcast.operators.lookup import Lookup, join_lookups
from installcast.schema import CLICK_ID, CLICK_TIME, LABEL, REPORT_ID, REPORT_TIME
from installcast.sources.scratch import stage
from installcast.sources.tables import read_if_present, read_partitions
from installcast.streaming.runtime import stage_batch, start_foreach_batch, write_batch

DEFAULT_WINDOW_HOURS = 24

_CLICK_COLUMNS = (CLICK_ID, "app", "channel", CLICK_TIME)
_PAIR_COLUMNS = (REPORT_ID, *_CLICK_COLUMNS, REPORT_TIME, "verdict")

_SCHEMAS = {
    "clicks": "click_id bigint, app int, channel int, click_time timestamp_ntz, batch_id bigint",
    "reports": "report_id bigint, click_id bigint, report_time timestamp_ntz, verdict int, batch_id bigint",
}
_PAIRS_SCHEMA = (
    "report_id bigint, click_id bigint, app int, channel int, "
    "click_time timestamp_ntz, report_time timestamp_ntz, verdict int"
)


def start_matching(
    clicks: DataFrame,
    reports: DataFrame,
    output: str,
    every: str | None = None,
    window_hours: int = DEFAULT_WINDOW_HOURS,
) -> StreamingQuery:
    """Append a row for each verdict reported between its click time and `window_hours` later, inclusive.

    A pair is written only by the first batch in which both sides are available, so redelivering
    either side does not create duplicates.
    """
    valid_clicks = clicks.filter(isnotnull(CLICK_TIME)).select(*_CLICK_COLUMNS)
    verdicts = reports.filter(all_not_null(CLICK_ID, LABEL, REPORT_TIME)).select(
        REPORT_ID, CLICK_ID, REPORT_TIME, col(LABEL).alias("verdict")
    )
    events = _with_side_and_day(valid_clicks, "clicks", CLICK_TIME).unionByName(
        _with_side_and_day(verdicts, "reports", REPORT_TIME), allowMissingColumns=True
    )
    process_batch = partial(_match_batch, output=output, window_hours=window_hours)
    return start_foreach_batch(events, process_batch, f"{output}/matches", every)


def read_matches(spark: SparkSession, output: str) -> DataFrame:
    return read_if_present(spark, f"{output}/matches", _PAIRS_SCHEMA).drop("batch_id")


MATCHES_SQL = """
SELECT DISTINCT report_id, click_id, app, channel, click_time, report_time, r.is_attributed AS verdict
FROM click_log JOIN label_reports r USING (click_id)
WHERE r.is_attributed IS NOT NULL AND report_time BETWEEN click_time AND click_time + INTERVAL 24 HOURS
"""


def _with_side_and_day(rows: DataFrame, side: str, time_col: str) -> DataFrame:
    return rows.withColumns({"side": lit(side), "day": unix_date(date_of(time_col))})


def _match_batch(
    batch: DataFrame, batch_id: int, output: str, window_hours: int
) -> None:
    clicks, reports = _store_and_recall(
        batch, batch_id, f"{output}/arrivals", math.ceil(window_hours / 24)
    )
    reports = stage(reports, "concerned-reports")
    matched_clicks = join_lookups(clicks, _build_click_id_lookup(reports), how="inner")
    first_seen = matched_clicks.groupBy(*_CLICK_COLUMNS).agg(
        F.min("batch_id").alias("click_batch_id")
    )

    window_end = col(CLICK_TIME) + make_dt_interval(hours=lit(window_hours))
    pairs = (
        join_lookups(reports, Lookup.build(first_seen, [CLICK_ID]), how="inner")
        .filter(col(REPORT_TIME).between(col(CLICK_TIME), window_end))
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.min(greatest("batch_id", "click_batch_id")).alias("batch_id"))
    )
    write_batch(
        pairs.filter(col("batch_id") == batch_id).drop("batch_id"),
        f"{output}/matches",
        batch_id,
    )


def _store_and_recall(
    batch: DataFrame, batch_id: int, path: str, reach: int
) -> tuple[DataFrame, DataFrame]:
    """Append a batch to the state table and return candidate clicks and reports within `reach` days.

    Clicks are filtered by the batch's click id ranges, and reports by its exact click ids.
    A batch replayed after a restart is appended twice, which is equivalent to a redelivery.
    """
    spark = batch.sparkSession
    tagged_df = batch.withColumn("batch_id", lit(batch_id).cast("bigint"))
    day_aggs = (collect_set(when(col("side") == side, col("day"))) for side in _SCHEMAS)
    staged_df, id_range_filter, batch_days = stage_batch(tagged_df, *day_aggs)
    days_by_side = dict(zip(_SCHEMAS, map(set, batch_days), strict=True))
    sorted_df = staged_df.sortWithinPartitions("side", "day", CLICK_ID)
    id_lookup, _ = run_concurrently(
        spark,
        lambda: _build_click_id_lookup(staged_df),
        lambda: sorted_df.write.partitionBy("side", "day").parquet(path, mode="append"),
    )

    def read_candidates(
        side: str, other_side_days: Iterable[int], direction: int
    ) -> DataFrame:
        window_days = {
            day + direction * offset
            for day in other_side_days
            for offset in range(reach + 1)
        }
        state_df = read_partitions(
            spark,
            f"{path}/side={side}",
            _SCHEMAS[side],
            "day",
            days_by_side[side] | window_days,
        )
        return state_df.filter(id_range_filter)

    reports = join_lookups(
        read_candidates("reports", days_by_side["clicks"], direction=1),
        id_lookup,
        how="inner",
    )
    return read_candidates("clicks", days_by_side["reports"], direction=-1), reports


def _build_click_id_lookup(rows: DataFrame) -> Lookup:
    return Lookup.build(rows.select(CLICK_ID).distinct(), [CLICK_ID])
