"""A persisted click table whose labels are corrected by late-arriving label reports."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    spark_partition_id,
    struct,
    try_sum,
    when,
)

from installcast import settings
from installcast.functions.timeparts import date_of
from installcast.operators.lookup import Lookup, join_lookups
from installcast.schema import CLICK_ID, LABEL, RECEIVED_TIME, REPORT_ID, REPORT_TIME
from installcast.sources.scratch import scratch_scope
from installcast.sources.tables import SCHEMAS
from installcast.sources.versioned import KeyedTable, PartitionedTable

logger = logging.getLogger(__name__)

_RECEIVED_DATE = "received_date"
_REPORT_COLUMNS = (REPORT_ID, CLICK_ID, LABEL, REPORT_TIME)
_QUARANTINE_SCHEMA = f"{SCHEMAS['label_reports']}, is_open boolean"


class LabelledClickTable:
    """Clicks with the `report_id` and `report_time` of the report that set their label, if any.

    The latest report for a click takes precedence. A null time counts as the oldest, and ties go to the
    larger `report_id`. Because that report is stored with the click, merges are idempotent and do not
    depend on how reports are ordered or batched.

    The table is partitioned by received date. Reports refer to recent clicks, so a merge rewrites only
    a few partitions, and their previous rows stay readable until all of them have been written.
    """

    def __init__(
        self, spark: SparkSession, output: str, click_schema: str = SCHEMAS["click_log"]
    ):
        schema = f"{click_schema}, {REPORT_ID} bigint, {REPORT_TIME} timestamp_ntz, {_RECEIVED_DATE} date"
        self.storage = PartitionedTable(
            spark, f"{output}/labelled_clicks", schema, _RECEIVED_DATE
        )
        self._aside = KeyedTable(
            spark, f"{output}/unmatched_reports", _QUARANTINE_SCHEMA, [REPORT_ID]
        )

    def store(self, clicks: DataFrame) -> None:
        """Insert missing clicks with their logged labels, preserving existing label corrections.

        `clicks` may be the full log or any subset. Each click ends up with the highest row count it has had in
        any single call, and an existing partition is rewritten only if `clicks` differ from it.
        """
        extra_columns = {
            REPORT_ID: lit(None),
            REPORT_TIME: lit(None),
            _RECEIVED_DATE: date_of(RECEIVED_TIME),
        }
        incoming = clicks.withColumns(extra_columns)
        day = col(_RECEIVED_DATE).cast("string")
        stored_dates = self.storage.partitions()
        rows = incoming.filter(~day.isin(stored_dates))
        with scratch_scope(clicks.sparkSession):
            if stored_dates and (
                dates := self._differing_dates(incoming.filter(day.isin(stored_dates)))
            ):
                rows = rows.unionByName(
                    _reconcile_clicks(
                        self.storage.read(dates), incoming.filter(day.isin(dates))
                    )
                )
            self.storage.replace_partitions(
                _repartition_for_write(rows), change="store"
            )

    def merge(self, reports: DataFrame) -> None:
        """Apply reports with a non-null label. Unmatched reports are quarantined and retried in later merges."""
        incoming = reports.filter(isnotnull(LABEL)).select(
            *_REPORT_COLUMNS, lit(False).alias("is_open")
        )
        pending_reports = incoming.unionByName(self._aside.read().filter("is_open"))
        with scratch_scope(reports.sparkSession):
            latest_reports = Lookup.build(
                _get_latest_reports(pending_reports), [CLICK_ID]
            )
            matches = Lookup.build(
                _match_clicks_to_reports(self.storage.read(), latest_reports),
                [CLICK_ID],
            )
            # Update labels first, so an interrupted job cannot close a report that has not been applied.
            self._relabel(latest_reports, matches)
            self._set_aside(pending_reports, matches)

    def read(self) -> DataFrame:
        return self.storage.read().drop(_RECEIVED_DATE)

    def unmatched(self) -> DataFrame:
        """Return the deduplicated reports that matched no stored click in the last merge."""
        return self._aside.read().filter("is_open").select(*_REPORT_COLUMNS)

    def _differing_dates(self, incoming: DataFrame) -> list[str]:
        incoming_fingerprints = _fingerprints_by_date(incoming)
        stored_fingerprints = _fingerprints_by_date(
            self.storage.read(incoming_fingerprints)
        )
        return [
            day
            for day in incoming_fingerprints
            if incoming_fingerprints[day] != stored_fingerprints[day]
        ]

    def _relabel(self, reports: Lookup, matches: Lookup) -> None:
        stale_dates = {
            str(day)
            for (day,) in matches.table.select("stale_on").dropna().distinct().collect()
        }
        logger.info(
            "verdicts prevail on %d dates of %s", len(stale_dates), self.storage.path
        )
        if stale_dates:
            stale = self.storage.read(stale_dates)
            # A shuffle join already repartitions the data.
            joined = join_lookups(
                _repartition_for_write(stale) if reports.fits_broadcast else stale,
                reports,
            )
            self.storage.replace_partitions(_apply_latest_label(joined), change="merge")

    def _set_aside(self, reports: DataFrame, matches: Lookup) -> None:
        is_unmatched = isnull("is_stored")
        changed = join_lookups(reports, matches).filter(col("is_open") != is_unmatched)
        change_id = f"merge-{len(self._aside.changes) + 1}"
        self._aside.upsert(
            changed.select(*_REPORT_COLUMNS, is_unmatched.alias("is_open")), change_id
        )


def _repartition_for_write(clicks: DataFrame) -> DataFrame:
    """Range-partition large inputs to bound task size, since a partitioned write sorts all rows in each task."""
    spark = clicks.sparkSession
    n_rows = clicks.count()
    if settings.min_task_count(spark, n_rows) <= 1:
        return clicks
    # Salt with the source partition id to spread a heavily duplicated click across tasks.
    salted = clicks.withColumn("_source", spark_partition_id())
    n_tasks = settings.task_count(spark, n_rows)
    return salted.repartitionByRange(n_tasks, _RECEIVED_DATE, CLICK_ID, "_source").drop(
        "_source"
    )


def _fingerprints_by_date(clicks: DataFrame) -> dict[str, list]:
    """Return the row count and a checksum of the click ids for each received date."""
    totals = clicks.groupBy(_RECEIVED_DATE).agg(count("*"), try_sum(F.hash(CLICK_ID)))
    return {str(day): fingerprint for day, *fingerprint in totals.collect()}


def _reconcile_clicks(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Take each click's rows from the input that has more of them, preserving any stored label correction."""
    combined = stored.withColumn("lacking", lit(-1)).unionByName(
        incoming.withColumn("lacking", lit(1))
    )
    per_click = combined.groupBy(CLICK_ID).agg(
        F.sum("lacking").alias("lacking"), _latest_report_agg()
    )
    additions = Lookup.build(per_click.filter(col("lacking") > 0), [CLICK_ID])
    unchanged = join_lookups(stored, additions).filter(isnull("lacking")).drop("winner")
    return unchanged.unionByName(
        _apply_latest_label(join_lookups(incoming, additions, how="inner"))
    ).drop("lacking")


def _report_precedence() -> Column:
    """Return a sort key that is highest for the report that takes precedence. Null struct fields sort lowest."""
    return struct(REPORT_TIME, REPORT_ID)


def _latest_report_agg() -> Column:
    """Return an aggregate expression, aliased `winner`, that selects the latest report and its label."""
    return F.max(
        struct(_report_precedence().alias("report"), col(LABEL).alias("verdict"))
    ).alias("winner")


def _get_latest_reports(reports: DataFrame) -> DataFrame:
    return (
        reports.filter(isnotnull(CLICK_ID)).groupBy(CLICK_ID).agg(_latest_report_agg())
    )


def _apply_latest_label(clicks: DataFrame) -> DataFrame:
    """Update the label and report columns from the joined `winner` where it supersedes the stored report."""
    new_values = {
        LABEL: col("winner.verdict"),
        REPORT_ID: col(f"winner.report.{REPORT_ID}"),
        REPORT_TIME: col(f"winner.report.{REPORT_TIME}"),
    }
    is_newer = _supersedes_stored_report()
    updates = {
        name: when(is_newer, value).otherwise(col(name))
        for name, value in new_values.items()
    }
    return clicks.withColumns(updates).drop("winner")


def _supersedes_stored_report() -> Column:
    """Check whether the latest incoming report takes precedence over the click's stored report, if any."""
    return col("winner.report") > _report_precedence()


def _match_clicks_to_reports(clicks: DataFrame, latest_reports: Lookup) -> DataFrame:
    """Return one row per matched click, with `stale_on` set to its received date if it needs updating."""
    # When ids increase over time, this range filter lets Parquet skip clicks older than the reported ones.
    min_id, max_id = latest_reports.table.agg(F.min(CLICK_ID), F.max(CLICK_ID)).first()
    matched = join_lookups(
        clicks.filter(col(CLICK_ID).between(min_id, max_id)),
        latest_reports,
        how="inner",
    )
    stale_on = F.max(when(_supersedes_stored_report(), col(_RECEIVED_DATE)))
    return matched.groupBy(CLICK_ID).agg(
        stale_on.alias("stale_on"), lit(True).alias("is_stored")
    )
