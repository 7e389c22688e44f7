from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from installcast.concurrency import run_concurrently
from installcast.sources.scratch import (
    CHECKPOINT_DIR,
    scratch_path,
    scratch_scope,
    get_scratch_root,
    stage,
    stage_measured,
)
from installcast.sources.tables import read_partitions, write_table
from installcast.sources.versioned import KeyedTable, CommitLog, PartitionedTable
from tests.interruptions import stopped_at_commit

KEY_VALUE_SCHEMA = "k int, v string"


def get_input_folders(df: DataFrame) -> set[Path]:
    return {Path(urlparse(uri).path).parent for uri in df.inputFiles()}


def make_stub_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    """Return a minimal SparkSession stub for resolving the scratch root with the given master."""
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    session = make_stub_session("yarn", {CHECKPOINT_DIR: "hdfs:///shared"})
    assert get_scratch_root(session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_scratch_root(make_stub_session("yarn", {}))


def test_staged_tables_are_written_under_scratch_root(spark):
    root = Path(urlparse(get_scratch_root(spark)).path)
    files = stage(spark.range(3), "numbers").inputFiles()
    assert files and all(Path(urlparse(uri).path).is_relative_to(root) for uri in files)
    assert scratch_path(spark, "numbers") != scratch_path(spark, "numbers")


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    unscoped_dirs = get_input_folders(stage(spark.range(3), "numbers"))
    with scratch_scope(spark):
        [thread_df] = run_concurrently(spark, lambda: stage(spark.range(3), "numbers"))
        scoped_dirs = get_input_folders(thread_df) | get_input_folders(
            stage(spark.range(3), "numbers")
        )
        assert len(scoped_dirs) == 2 and all(path.exists() for path in scoped_dirs)
    assert {
        path for path in unscoped_dirs | scoped_dirs if path.exists()
    } == unscoped_dirs


@pytest.mark.parametrize("n_rows", [0, 5])
def test_metrics_are_collected_during_staging(spark, n_rows):
    staged_df, metrics = stage_measured(
        spark.range(n_rows).distinct(), "numbers", count("*"), F.min("id")
    )
    assert staged_df.count() == n_rows and metrics == [n_rows, 0 if n_rows else None]


@pytest.mark.parametrize("other", ["report", "report/notes.txt"])
def test_write_table_overwrites_tables_but_not_other_files(
    spark, table, tmp_path, other
):
    write_table(
        table(KEY_VALUE_SCHEMA, [(1, "old")]), f"{tmp_path}/scores", partition_by=["v"]
    )
    assert write_table(
        table(KEY_VALUE_SCHEMA, [(2, "new")]), f"{tmp_path}/scores"
    ).collect() == [(2, "new")]

    (tmp_path / other).parent.mkdir(exist_ok=True)
    (tmp_path / other).write_text("kept")
    with pytest.raises(FileExistsError, match="not replaced"):
        write_table(spark.range(1), f"{tmp_path}/report")
    assert (tmp_path / other).read_text() == "kept"


def test_read_partitions_reads_only_selected_partitions(spark, table, tmp_path):
    write_table(
        table(KEY_VALUE_SCHEMA, [(-1, "a"), (1, "b"), (11, "c")]),
        str(tmp_path),
        partition_by=["k"],
    )
    selected_df = read_partitions(spark, str(tmp_path), "v string", "k", [-1, 1, 5])
    assert (
        sorted(selected_df.collect()) == [("a",), ("b",)]
        and len(get_input_folders(selected_df)) == 2
    )
    assert (
        read_partitions(spark, f"{tmp_path}/absent", "v string", "k", [1]).collect()
        == []
    )


def test_commit_log_persists_arbitrary_names_in_order(spark, tmp_path):
    commit_log = CommitLog(spark, f"{tmp_path}/ledger")
    names = ["z", "a/b: 100%", "batch-1", "[*]"]
    assert commit_log.entries() == []
    for name in names:
        commit_log.record(name)
    reopened = CommitLog(spark, f"{tmp_path}/ledger")
    assert reopened.entries() == names and len(reopened) == 4
    assert all(name in reopened for name in names)
    assert not any(name in reopened for name in ("1", "*", "batch"))


def test_upserts_keep_latest_row_per_key_and_are_compacted(spark, table, tmp_path):
    target = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["k"])
    expected = {}
    assert target.read().collect() == []
    changes = [
        {1: "a", 2: "a"},
        {2: None, None: "b"},
        {},
        {1: "d"},
        {None: "e", 3: "e"},
    ]
    for step, change in enumerate(changes):
        target.upsert(table(KEY_VALUE_SCHEMA, change.items()), f"step-{step}")
        expected |= change
        assert Counter(target.read().collect()) == Counter(expected.items())
    assert target.changes.entries() == [f"step-{step}" for step in range(5)]
    assert len(get_input_folders(target.read())) == 2
    assert set(map(Path, target.superseded())) == set(
        tmp_path.glob("_version=*")
    ) - get_input_folders(target.read())


def test_additive_upserts_are_idempotent_with_bounded_write_amplification(
    spark, table, tmp_path
):
    target = KeyedTable(spark, str(tmp_path), "k int, n bigint", ["k"], {"n": F.sum})
    for step in [*range(1, 8), 3]:
        target.upsert(
            table("k int, n int", [(0, 1), (0, 1), (step, step)]), f"step-{step}"
        )
    assert dict(target.read().collect()) == {
        0: 14,
        **{step: step for step in range(1, 8)},
    }
    write_counts_df = (
        spark.read.parquet(str(tmp_path)).filter("k > 0").groupBy("k").count()
    )
    assert dict(write_counts_df.collect()) == {1: 3, 2: 2, 3: 2, 4: 1, 5: 2, 6: 1, 7: 1}


def test_failed_upsert_preserves_previous_version(spark, table, tmp_path):
    target = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["k"])
    target.upsert(table(KEY_VALUE_SCHEMA, [(1, "old")]), "first")
    with pytest.raises(SparkRuntimeException, match="stopped"):
        target.upsert(
            target.read().selectExpr("k", "string(raise_error('stopped')) AS v"),
            "second",
        )
    assert (target.changes.entries(), target.read().collect()) == (
        ["first"],
        [(1, "old")],
    )
    target.upsert(table(KEY_VALUE_SCHEMA, [(1, "new")]), "second")
    assert target.read().collect() == [(1, "new")]


def test_replace_partitions_is_atomic_and_preserves_other_partitions(
    spark, table, tmp_path
):
    target = PartitionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, partition_by="v")
    assert target.read().collect() == []
    target.replace_partitions(
        table(KEY_VALUE_SCHEMA, [(1, "a"), (2, "b 100%"), (3, None)]), "first"
    )
    with stopped_at_commit():
        target.replace_partitions(
            table(KEY_VALUE_SCHEMA, [(8, "a"), (9, "unfinished")]), "second"
        )
    assert sorted(target.read().collect()) == [(1, "a"), (2, "b 100%"), (3, None)]

    target.replace_partitions(
        target.read().filter("k > 1").selectExpr("k * 10 AS k", "v"), "second"
    )
    assert sorted(target.read().collect()) == [(1, "a"), (20, "b 100%"), (30, None)]
    assert sorted(
        row.k for row in spark.read.parquet(*target.superseded()).collect()
    ) == [2, 3]
