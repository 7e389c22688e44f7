"""Tables updated incrementally from daily click deliveries.

A delivery is the batch of clicks received on one date. Each table tracks its committed deliveries, so
applying a delivery is idempotent and an interrupted job skips them on restart.
Rows added to an already committed delivery are reported as late data, because they will never be processed.
"""

import logging
from abc import ABC, abstractmethod
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    collect_set,
    isnull,
    lit,
    try_divide,
    zeroifnull,
)

from installcast.concurrency import run_concurrently
from installcast.functions.columns import all_not_null
from installcast.functions.timeparts import date_of
from installcast.operators.group_stats import GroupStats, attach_group_stats
from installcast.operators.lookup import Lookup, join_lookups, size_in_bytes
from installcast.schema import CLICK_DATE, CLICK_ID, CLICK_TIME, IP, RECEIVED_TIME
from installcast.sources.scratch import scratch_scope, stage, stage_measured
from installcast.sources.versioned import KeyedTable, CommitLog, PartitionedTable

logger = logging.getLogger(__name__)

LATE_DATA_POLICIES = ("error", "warn")


class LateDataError(ValueError):
    """Raised when a click log contains new rows for an already committed delivery."""


class IncrementalTable(ABC):
    """Base class for tables that apply each delivery at most once. `COLUMNS` lists the click columns read."""

    COLUMNS: tuple[str, ...]

    def __init__(self, spark: SparkSession, storage: KeyedTable | PartitionedTable):
        self.storage = storage
        self._sizes = CommitLog(spark, f"{storage.path}/_delivery_sizes")

    def applied(self) -> list[date]:
        """Return the dates of the committed deliveries, in commit order."""
        return [
            date.fromisoformat(change_id)
            for change_id in self.storage.changes.entries()
        ]

    def applied_sizes(self) -> dict[date, int]:
        """Return the row count of each committed delivery, taken from its last (successful) attempt."""
        attempts = (entry.split("_") for entry in self._sizes.entries())
        row_counts = {date.fromisoformat(day): int(n_rows) for day, n_rows in attempts}
        return {day: row_counts[day] for day in self.applied() if day in row_counts}

    def apply(self, delivery: DataFrame, day: date, n_rows: int | None = None) -> None:
        """Merge a delivery into the table unless already committed. Pass `n_rows` to avoid a `count()`."""
        if day.isoformat() not in self.storage.changes:
            self._sizes.record(
                f"{day}_{delivery.count() if n_rows is None else n_rows}"
            )
            with scratch_scope(delivery.sparkSession):
                self._merge(delivery, day)
            logger.info("applied the delivery of %s to %s", day, self.storage.path)

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table with all committed deliveries applied."""

    @abstractmethod
    def _merge(self, delivery: DataFrame, day: date) -> None:
        """Commit the delivery to storage, using `day` as the change ID."""


def apply_deliveries(
    table: IncrementalTable, clicks: DataFrame, on_growth: str = "error"
) -> DataFrame:
    """Apply the pending deliveries in a click log in date order and return the updated table.

    Afterwards, raise `LateDataError` if a delivery has more rows than when it was committed, or only log
    a warning if `on_growth` is "warn".
    """
    if on_growth not in LATE_DATA_POLICIES:
        raise ValueError(
            f"unknown policy {on_growth!r}; choose from {list(LATE_DATA_POLICIES)}"
        )
    deliveries_df = clicks.select(
        *table.COLUMNS, date_of(RECEIVED_TIME).alias("delivery")
    )
    applied_dates = table.applied()
    with scratch_scope(clicks.sparkSession):
        # Partition the log by delivery date up front to avoid a full scan per delivery.
        row_counts, pending_df = run_concurrently(
            clicks.sparkSession,
            lambda: dict(deliveries_df.groupBy("delivery").count().collect()),
            lambda: stage(
                deliveries_df.filter(~col("delivery").isin(applied_dates)),
                "deliveries",
                ["delivery"],
            ),
        )
        for day in sorted(row_counts.keys() - applied_dates):
            table.apply(pending_df.filter(col("delivery") == day), day, row_counts[day])

    applied_counts = table.applied_sizes()
    if increases := [
        f"{day} from {n} to {row_counts[day]}"
        for day, n in applied_counts.items()
        if row_counts.get(day, 0) > n
    ]:
        message = f"rows are left out of deliveries that grew after they were applied: {', '.join(increases)}"
        if on_growth == "error":
            raise LateDataError(message)
        logger.warning(message)
    return table.read()


class HourStatsTable(IncrementalTable):
    """Hour-of-day statistics per IP, app and OS.

    Each group stores a count, the sum and sum of squares of its hours, and a bitmask of the hours seen.
    These integer aggregates merge exactly and in any order, so clicks never need to be reprocessed.
    """

    KEYS = (IP, "app", "os")
    COLUMNS = (*KEYS, CLICK_TIME)

    _SCHEMA = "ip bigint, app int, os int, n bigint, total bigint, squares bigint, hours int, last_delivery date"
    _COMBINE = {
        "n": F.sum,
        "total": F.sum,
        "squares": F.sum,
        "hours": bit_or,
        "last_delivery": F.max,
    }

    def __init__(self, spark: SparkSession, output: str):
        storage = KeyedTable(
            spark, f"{output}/hour_stats", self._SCHEMA, self.KEYS, self._COMBINE
        )
        super().__init__(spark, storage)

    def read(self) -> DataFrame:
        """Return the count, mean, sample variance and distinct count of click hours per group."""
        n, total, sum_squares = (
            col(name).cast("double") for name in ("n", "total", "squares")
        )
        return self.storage.read().select(
            *self.KEYS,
            col("n").alias("hour_count"),
            (total / n).alias("hour_mean"),
            zeroifnull(try_divide(n * sum_squares - total * total, n * (n - 1))).alias(
                "hour_var"
            ),
            bit_count("hours").cast("bigint").alias("hour_distinct"),
            "last_delivery",
        )

    def _merge(self, delivery: DataFrame, day: date) -> None:
        hour = F.hour(CLICK_TIME)
        incoming_df = delivery.filter(all_not_null(*self.COLUMNS)).select(
            *self.KEYS,
            lit(1).alias("n"),
            hour.alias("total"),
            (hour * hour).alias("squares"),
            call_function("shiftleft", lit(1), hour).alias("hours"),
            lit(day).alias("last_delivery"),
        )
        self.storage.upsert(incoming_df, change=day.isoformat())


class DailyFeatureTable(IncrementalTable):
    """Per-click features (the IP's daily click count and distinct hours), partitioned by `click_date`.

    Late-arriving clicks change the features of earlier dates, so a delivery overwrites exactly the affected
    partitions. Each click's IP and hour are stored for this purpose. Only IPs with late-arriving clicks
    are recomputed; the other rows in those partitions are copied without a shuffle.
    """

    COLUMNS = (CLICK_ID, IP, CLICK_TIME)

    _STATS = GroupStats("ip_day", "hour", (IP, CLICK_DATE), ("count", "distinct"))
    _SCHEMA = (
        "click_id bigint, ip bigint, hour int, ip_day_count bigint, ip_day_distinct bigint, "
        "refreshed_on date, click_date date"
    )

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(
            spark,
            PartitionedTable(
                spark, f"{output}/daily_features", self._SCHEMA, CLICK_DATE
            ),
        )

    def read(self) -> DataFrame:
        """Return one row per click with an IP and timestamp. `refreshed_on` is the last delivery to write it."""
        return self.storage.read().select(
            CLICK_ID, CLICK_DATE, *self._STATS.outputs, "refreshed_on"
        )

    def _merge(self, delivery: DataFrame, day: date) -> None:
        incoming_df = delivery.filter(all_not_null(IP, CLICK_TIME)).select(
            CLICK_ID,
            IP,
            F.hour(CLICK_TIME).alias("hour"),
            date_of(CLICK_TIME).alias(CLICK_DATE),
        )
        partition = col(CLICK_DATE).cast("string")
        is_touched = lit(True).alias("is_touched")
        late_df = incoming_df.filter(partition.isin(self.storage.partitions())).select(
            *self._STATS.keys, is_touched
        )
        metrics = size_in_bytes(late_df.schema), collect_set(partition)
        late_keys_df, [n_bytes, dates] = stage_measured(
            late_df.distinct(), "late-groups", *metrics
        )
        existing_df = self.storage.read(dates)
        lookup = Lookup(late_keys_df, self._STATS.keys, n_bytes)
        # Finding the affected groups with a shuffle join would cost as much as recomputing every group.
        flagged_df = (
            join_lookups(existing_df, lookup)
            if lookup.fits_broadcast
            else existing_df.select("*", is_touched)
        )

        affected_df = (
            flagged_df.filter("is_touched")
            .select(*incoming_df.columns)
            .unionByName(incoming_df)
        )
        recomputed_df = attach_group_stats(affected_df, [self._STATS], self._STATS.keys)
        features = recomputed_df.unionByName(
            flagged_df.filter(isnull("is_touched")).select(*recomputed_df.columns)
        )
        self.storage.replace_partitions(
            features.withColumn("refreshed_on", lit(day)), day.isoformat()
        )
