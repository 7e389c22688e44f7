"""Check that streaming jobs match batch results regardless of micro-batch boundaries and failure points."""

import os
import time
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from installcast.jobs.ingest import LoadedExports, load_exports
from installcast.plans.evaluation import confusion_counts_sql
from installcast.plans.rates import RATE_TABLES_SQL
from installcast.sources.click_csv import HEADER
from installcast.sources.scratch import app_scoped_path
from installcast.sources.tables import read_table, table_path
from installcast.streaming import counters, verdicts
from installcast.streaming.ingest import start_loading
from installcast.streaming.learning import OnlineModel
from installcast.streaming.runtime import read_table_stream
from tests.comparison import assert_same_rows, run_sql
from tests.interruptions import stopped_after_writing_batch, stopped_at_commit
from tests.odd_tables import EDGE_CASE_LINES, arrow_table

COUNTERS = {
    "rates": (
        "click_log",
        counters.start_rates,
        counters.read_rates,
        f"SELECT * EXCLUDE confidence FROM ({RATE_TABLES_SQL})",
    ),
    "hourly clicks": (
        "click_log",
        counters.start_hourly_clicks,
        counters.read_hourly_clicks,
        counters.HOURLY_CLICKS_SQL,
    ),
    "origin diversity": (
        "click_log",
        counters.start_origin_diversity,
        counters.read_origin_diversity,
        counters.ORIGIN_DIVERSITY_SQL,
    ),
    "hourly metrics": (
        "click_scores",
        counters.start_hourly_metrics,
        counters.read_hourly_metrics,
        confusion_counts_sql("run_name, date_trunc('hour', scored_time) AS hour_start"),
    ),
}


def backdate(path: Path, days: int) -> None:
    timestamp = time.time() - timedelta(days=days).total_seconds()
    os.utime(path, (timestamp, timestamp))


def spy_on_results(monkeypatch, module, name: str) -> list:
    """Patch a module's function and return a list that records its subsequent return values."""
    original, results = getattr(module, name), []

    def spy(*args):
        results.append(original(*args))
        return results[-1]

    monkeypatch.setattr(module, name, spy)
    return results


def count_scanned_rows(df: DataFrame) -> int:
    """Run the query and return the number of rows the Parquet reader decodes after data skipping."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


class LandingZone:
    """A landing directory that receives a table in three chunks, each dated 30 days before the previous one."""

    def __init__(self, spark, tables_dir: str, name: str, parent_dir: Path):
        self._rows = pq.read_table(table_path(tables_dir, name))
        self.folder = parent_dir / name
        self.folder.mkdir()
        self.stream = read_table_stream(spark, str(self.folder), name)

    def receive(self, *chunk_ids: int) -> None:
        row_indices = np.array_split(np.arange(self._rows.num_rows), 3)
        for chunk_id in chunk_ids:
            pq.write_table(
                self._rows.take(row_indices[chunk_id]),
                self.folder / f"{chunk_id}.parquet",
            )
            backdate(self.folder / f"{chunk_id}.parquet", days=30 * chunk_id)


@pytest.mark.parametrize("counter", COUNTERS)
def test_counters_recover_from_failures_before_and_after_commit(
    spark, odd_tables, tmp_path, counter
):
    name, start_query, read_output, sql = COUNTERS[counter]
    landing = LandingZone(spark, odd_tables, name, tmp_path)
    output_dir = f"{tmp_path}/out"
    landing.receive(0)
    with stopped_at_commit():
        start_query(landing.stream, output_dir).awaitTermination()
    landing.receive(1)
    with stopped_at_commit(1, after_recording=True):
        start_query(landing.stream, output_dir).awaitTermination()
    landing.receive(2)
    start_query(landing.stream, output_dir).awaitTermination()
    assert_same_rows(read_output(spark, output_dir), run_sql(sql, odd_tables))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_hourly_counts_use_no_state_store_and_read_only_affected_partitions(
    spark, tmp_path, monkeypatch
):
    timestamps = [datetime(2025, 1, 1, hour) for hour in range(6)]
    clicks = [
        (click_id, 7, 10, 1, 5, 100, ts, 1, ts)
        for click_id, ts in enumerate(timestamps)
    ]
    partition_reads = spy_on_results(monkeypatch, counters, "read_partitions")
    (tmp_path / "in").mkdir()
    stream = read_table_stream(spark, f"{tmp_path}/in", "click_log")
    for step, rows in enumerate([clicks, [clicks[2]]]):
        pq.write_table(arrow_table("click_log", rows), tmp_path / f"in/{step}.parquet")
        query = counters.start_hourly_clicks(stream, f"{tmp_path}/out")
        query.awaitTermination()

    assert (
        query.lastProgress.stateOperators == [] and query.lastProgress.numInputRows == 1
    )
    assert [row.click_id for row in partition_reads[-1].collect()] == [2]
    counts = sorted(counters.read_hourly_clicks(spark, f"{tmp_path}/out").collect())
    assert counts == [(7, 10, ts, 1 + (ts == timestamps[2]), 1, 1) for ts in timestamps]


def test_small_batch_skips_most_rows_of_large_daily_partition(
    spark, tmp_path, monkeypatch
):
    noon, n_clicks = datetime(2025, 1, 1, 12), 400_000
    clicks = arrow_table("click_log", [(0, 7, 10, 1, 5, 100, noon, 0, noon)]).take(
        np.zeros(n_clicks, int)
    )
    input_tables = {
        "click_log": clicks.set_column(
            0, "click_id", pa.array(np.random.default_rng(0).permutation(n_clicks))
        ),
        "label_reports": arrow_table(
            "label_reports", [(1, 5, 1, noon), (2, n_clicks - 5, 0, noon)]
        ),
    }
    history_reads = spy_on_results(monkeypatch, verdicts, "_store_and_recall")
    for name in input_tables:
        (tmp_path / name).mkdir()
    streams = [
        read_table_stream(spark, str(tmp_path / name), name) for name in input_tables
    ]
    for name, input_table in input_tables.items():
        pq.write_table(input_table, tmp_path / name / "rows.parquet")
        verdicts.start_matching(*streams, f"{tmp_path}/out").awaitTermination()

    matches = verdicts.read_matches(spark, f"{tmp_path}/out").collect()
    assert sorted(match.click_id for match in matches) == [5, n_clicks - 5]
    assert count_scanned_rows(history_reads[-1][0]) <= n_clicks / 10


def test_scratch_space_does_not_grow_across_batches(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for i in range(20):
        click = (
            i // 2,
            7,
            10,
            1,
            5,
            100,
            datetime(2025, 1, 1),
            0,
            datetime(2025, 1, 1),
        )
        pq.write_table(arrow_table("click_log", [click]), tmp_path / f"in/{i}.parquet")
    scratch_dir = Path(app_scoped_path(spark, "unused")).parent
    initial_paths = set(scratch_dir.iterdir())
    stream = read_table_stream(spark, f"{tmp_path}/in", "click_log", batch_bytes=1)
    query = counters.start_hourly_clicks(stream, f"{tmp_path}/out")
    query.awaitTermination()
    assert (
        query.lastProgress.batchId == 19 and set(scratch_dir.iterdir()) == initial_paths
    )
    [counts] = counters.read_hourly_clicks(spark, f"{tmp_path}/out").collect()
    assert (counts.n_rows, counts.n_clicks) == (20, 10)


def test_label_reports_join_clicks_regardless_of_arrival_order(
    spark, odd_tables, tmp_path, route
):
    clicks, reports = (
        LandingZone(spark, odd_tables, name, tmp_path)
        for name in ("click_log", "label_reports")
    )

    def process_chunks(*chunk_ids: int) -> None:
        clicks.receive(*chunk_ids)
        reports.receive(*chunk_ids)
        verdicts.start_matching(
            clicks.stream, reports.stream, f"{tmp_path}/out"
        ).awaitTermination()

    with stopped_after_writing_batch(verdicts):
        process_chunks(0)
    process_chunks(1, 2)
    matches_df = verdicts.read_matches(spark, f"{tmp_path}/out")
    assert_same_rows(matches_df, run_sql(verdicts.MATCHES_SQL, odd_tables))


def test_single_row_batches_join_across_midnight_and_ignore_redeliveries(
    spark, tmp_path
):
    click_time = datetime(2024, 12, 31, 23)
    one_day = timedelta(days=1)
    click = ("click_log", (1, 7, 10, 1, 5, None, click_time, 0, click_time))
    early, late = (
        ("label_reports", (report_id, 1, 1, click_time + one_day))
        for report_id in (20, 21)
    )
    streams = []
    for name in ("click_log", "label_reports"):
        (tmp_path / name).mkdir()
        streams.append(read_table_stream(spark, str(tmp_path / name), name))

    steps = [
        (early, []),
        (click, [20]),
        (late, [20, 21]),
        (click, [20, 21]),
        (early, [20, 21]),
    ]
    for step, ((name, row), expected_report_ids) in enumerate(steps):
        pq.write_table(arrow_table(name, [row]), tmp_path / name / f"{step}.parquet")
        verdicts.start_matching(*streams, f"{tmp_path}/out").awaitTermination()
        matches = verdicts.read_matches(spark, f"{tmp_path}/out").collect()
        assert sorted(match.report_id for match in matches) == expected_report_ids


@pytest.mark.parametrize("in_parts", [False, True])
def test_files_are_ingested_exactly_once_across_restarts(spark, tmp_path, in_parts):
    landing_dir = tmp_path / "landing"
    output_dir = f"{tmp_path}/out"
    landing_dir.mkdir()

    def write_export(name: str, age_in_days: int = 0) -> None:
        # The lines are synthetic, and most are intentionally malformed.
        temp_file = tmp_path / "draft"
        temp_file.write_text(
            "\n".join([HEADER, *(line for line, _ in EDGE_CASE_LINES)]),
            encoding="utf-8",
        )
        target = (
            landing_dir / f"file_name={name}" / "part-0"
            if in_parts
            else landing_dir / name
        )
        target.parent.mkdir(exist_ok=True)
        backdate(temp_file, age_in_days)
        temp_file.rename(target)

    query = start_loading(
        spark, str(landing_dir), output_dir, every="100 milliseconds", in_parts=in_parts
    )
    write_export("first one.csv")
    query.processAllAvailable()
    query.stop()
    write_export("second.csv", age_in_days=30)
    for _ in range(2):
        start_loading(
            spark, str(landing_dir), output_dir, in_parts=in_parts
        ).awaitTermination()

    batch_result = load_exports(spark, str(landing_dir), f"{tmp_path}/batch")
    assert_same_rows(LoadedExports.at(spark, output_dir).table, batch_result.table)
    assert {row.file_name for row in batch_result.clicks.collect()} == {
        "first one.csv",
        "second.csv",
    }


def test_online_model_is_not_trained_until_both_classes_are_seen(
    spark, odd_tables, tmp_path
):
    model = OnlineModel(spark, str(tmp_path))
    model.process(
        read_table(spark, odd_tables, "click_log").filter("is_attributed = 0"),
        batch_id=0,
    )
    assert model.current() is None
