from datetime import date, datetime

import pytest

from installcast.jobs.deliveries import (
    DailyFeatureTable,
    LateDataError,
    HourStatsTable,
    apply_deliveries,
)
from installcast.jobs.labels import LabelledClickTable
from installcast.plans.maintenance import (
    DAILY_FEATURE_REFRESH_SQL,
    GROUP_STATS_UPSERT_SQL,
    LABEL_UPSERT_SQL,
    UNMATCHED_REPORTS_SQL,
)
from installcast.sources.tables import SCHEMAS, read_table
from tests.comparison import assert_same_rows, run_sql
from tests.interruptions import stopped_at_commit

DELIVERY_TABLES = {
    HourStatsTable: GROUP_STATS_UPSERT_SQL,
    DailyFeatureTable: DAILY_FEATURE_REFRESH_SQL,
}


@pytest.mark.parametrize("kind", DELIVERY_TABLES)
def test_interrupted_job_resumes_and_rerun_is_idempotent(
    spark, odd_tables, tmp_path, kind
):
    clicks = read_table(spark, odd_tables, "click_log")
    expected = run_sql(DELIVERY_TABLES[kind], odd_tables)
    with stopped_at_commit(entry="2025-01-04"):
        apply_deliveries(kind(spark, str(tmp_path)), clicks)
    assert kind(spark, str(tmp_path)).applied() == [date(2025, 1, 2), date(2025, 1, 3)]

    assert_same_rows(apply_deliveries(kind(spark, str(tmp_path)), clicks), expected)
    files_before = set(tmp_path.rglob("*"))
    assert_same_rows(apply_deliveries(kind(spark, str(tmp_path)), clicks), expected)
    assert set(tmp_path.rglob("*")) == files_before


@pytest.mark.parametrize("kind", DELIVERY_TABLES)
def test_delivery_without_valid_clicks_is_marked_applied(
    spark, odd_tables, tmp_path, kind
):
    target = kind(spark, str(tmp_path))
    target.apply(
        read_table(spark, odd_tables, "click_log").filter("ip IS NULL"),
        date(2025, 1, 1),
    )
    assert (target.applied(), target.read().count()) == ([date(2025, 1, 1)], 0)


def test_late_data_is_reported_without_blocking_later_deliveries(
    spark, odd_tables, tmp_path, caplog
):
    clicks = read_table(spark, odd_tables, "click_log")
    target = HourStatsTable(spark, str(tmp_path))
    apply_deliveries(
        target,
        clicks.filter("received_time < TIMESTAMP_NTZ'2025-01-03' AND click_id < 600"),
    )
    with pytest.raises(LateDataError, match=r": 2025-01-02 from \d+ to \d+$"):
        apply_deliveries(target, clicks)
    assert len(target.applied()) == 4
    apply_deliveries(target, clicks, on_growth="warn")
    assert "2025-01-02 from" in caplog.text


def test_late_click_rewrites_only_its_date_partition(spark, table, tmp_path, route):
    schema = "click_id int, ip int, click_time timestamp_ntz"
    target = DailyFeatureTable(spark, str(tmp_path))
    day1, day2, day3 = (date(2025, 1, day) for day in (1, 2, 3))
    target.apply(
        table(
            schema, [(1, 7, datetime(2025, 1, 1, 9)), (2, 7, datetime(2025, 1, 2, 9))]
        ),
        day2,
    )
    day2_files = set(tmp_path.rglob(f"click_date={day2}/*"))
    target.apply(table(schema, [(3, 7, datetime(2025, 1, 1, 10))]), day3)

    assert day2_files and set(tmp_path.rglob(f"click_date={day2}/*")) == day2_files
    expected = [(1, day1, 2, 2, day3), (2, day2, 1, 1, day2), (3, day1, 2, 2, day3)]
    assert sorted(target.read().collect()) == expected


def test_label_merge_is_order_independent_and_idempotent(
    spark, odd_tables, tmp_path, route
):
    target = LabelledClickTable(spark, str(tmp_path))
    reports = read_table(spark, odd_tables, "label_reports")
    target.store(read_table(spark, odd_tables, "click_log"))
    for predicate in ("report_id > -100", "report_id < 100"):
        target.merge(reports.filter(predicate))
    assert_same_rows(
        target.read().drop("report_time"), run_sql(LABEL_UPSERT_SQL, odd_tables)
    )
    assert_same_rows(target.unmatched(), run_sql(UNMATCHED_REPORTS_SQL, odd_tables))


def test_early_arriving_label_is_applied_after_click_is_stored(
    spark, odd_tables, tmp_path
):
    target = LabelledClickTable(spark, str(tmp_path))
    clicks, reports = (
        read_table(spark, odd_tables, name) for name in ("click_log", "label_reports")
    )
    expected_unmatched = run_sql(UNMATCHED_REPORTS_SQL, odd_tables)
    target.store(clicks.filter("received_time < TIMESTAMP_NTZ'2025-01-04'"))
    target.merge(reports)
    assert target.unmatched().count() > expected_unmatched.num_rows

    target.store(clicks)
    with stopped_at_commit(entry="merge"):
        target.merge(reports.limit(0))
    target.merge(reports.limit(0))
    assert_same_rows(
        target.read().drop("report_time"), run_sql(LABEL_UPSERT_SQL, odd_tables)
    )
    assert_same_rows(target.unmatched(), expected_unmatched)


def test_backfilling_partial_partition_preserves_merged_labels(
    spark, odd_tables, tmp_path, route
):
    target = LabelledClickTable(spark, str(tmp_path))
    clicks, reports = (
        read_table(spark, odd_tables, name) for name in ("click_log", "label_reports")
    )
    target.store(clicks.filter("click_id < 600").distinct())
    target.merge(reports)
    target.store(clicks.filter("click_id > 900"))
    target.store(clicks)
    target.merge(reports.limit(0))
    assert_same_rows(
        target.read().drop("report_time"), run_sql(LABEL_UPSERT_SQL, odd_tables)
    )

    partitions_before = set(tmp_path.rglob("received_date=*"))
    target.store(clicks)
    assert set(tmp_path.rglob("received_date=*")) == partitions_before


def test_merge_rewrites_only_partitions_with_label_updates(
    spark, table, odd_tables, tmp_path
):
    target = LabelledClickTable(spark, str(tmp_path))
    clicks = read_table(spark, odd_tables, "click_log")
    target.store(clicks)
    partitions_before = set(tmp_path.rglob("received_date=*"))
    click = clicks.first()
    for _ in range(2):
        target.merge(table(SCHEMAS["label_reports"], [(1, click.click_id, 1, None)]))
    rewritten = [
        partition.name
        for partition in set(tmp_path.rglob("received_date=*")) - partitions_before
    ]
    assert len(partitions_before) > 1 and rewritten == [
        f"received_date={click.received_time.date()}"
    ]
    assert target.read().count() == clicks.count()


def test_interrupted_merge_leaves_previous_labels_readable(spark, odd_tables, tmp_path):
    target = LabelledClickTable(spark, str(tmp_path))
    clicks = read_table(spark, odd_tables, "click_log")
    target.store(clicks)
    with stopped_at_commit(entry="merge"):
        target.merge(read_table(spark, odd_tables, "label_reports"))
    assert_same_rows(target.read().select(*clicks.columns), clicks)
