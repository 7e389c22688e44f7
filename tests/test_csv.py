"""Test CSV ingestion and profiling on synthetic files with many intentionally malformed lines."""

import gzip
import logging
from datetime import datetime

from installcast.jobs.explore import explore_files
from installcast.jobs.ingest import LoadedExports, load_exports
from installcast.operators.csv_checks import infer_types
from installcast.sources.click_csv import (
    HEADER,
    parse_lines,
    read_inferred_csv,
    read_lines,
)
from tests.odd_tables import EDGE_CASE_LINES


def test_parse_lines_assigns_first_matching_verdict(table):
    parsed_df = parse_lines(
        table("line string", [(line,) for line, _ in EDGE_CASE_LINES])
    )
    assert parsed_df.select("line", "verdict").collect() == EDGE_CASE_LINES


def test_load_exports_casts_valid_lines_and_quarantines_invalid_lines(spark, tmp_path):
    source = tmp_path / "day 1+2 100%.csv"
    source.write_text(
        "\r\n".join([HEADER, *(line for line, _ in EDGE_CASE_LINES)]), encoding="utf-8"
    )
    for _ in range(2):
        load_exports(spark, str(source), str(tmp_path / "out"))
    loaded = LoadedExports.at(spark, str(tmp_path / "out"))

    clicks = loaded.clicks.collect()
    assert len(clicks) == sum(verdict == "good" for _, verdict in EDGE_CASE_LINES)
    assert (
        source.name,
        -(2**63),
        2**31 - 1,
        -(2**31),
        0,
        7,
        datetime(2024, 2, 29, 23, 59, 59),
        1,
    ) in clicks
    assert (source.name, 1, 2, 3, 4, 5, datetime(2024, 3, 10, 2, 30), None) in clicks
    assert clicks.count((source.name, *[None] * 7)) == 2
    invalid_rows = [
        (source.name, line, verdict)
        for line, verdict in EDGE_CASE_LINES
        if verdict.startswith("bad")
    ]
    assert sorted(loaded.quarantine.collect()) == sorted(invalid_rows)


def test_read_lines_preserves_export_name_across_compressed_part_files(spark, tmp_path):
    export_dir = tmp_path / "file_name=007"
    export_dir.mkdir()
    (export_dir / "part-0.csv").write_text("first\n")
    (export_dir / "part-1.csv.gz").write_bytes(gzip.compress(b"second\n"))
    assert sorted(read_lines(spark, str(tmp_path)).collect()) == [
        ("007", "first"),
        ("007", "second"),
    ]


def test_schema_is_inferred_for_arbitrary_csv_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "id;when;cost;note\n1;2024-03-10 02:30:00;0.5;x\n5000000000;;2;\n"
    )
    df = read_inferred_csv(spark, str(tmp_path), separator=";")
    assert dict(df.dtypes) == {
        "id": "bigint",
        "when": "timestamp_ntz",
        "cost": "double",
        "note": "string",
    }
    assert df.collect() == [
        (1, datetime(2024, 3, 10, 2, 30), 0.5, "x"),
        (5_000_000_000, None, 2.0, None),
    ]


def test_infer_types_selects_narrowest_compatible_type(table):
    timestamp = "2024-01-01 00:00:00"
    lines = [
        HEADER,
        f"1,1,1,1,1,{timestamp},",
        f'"-2",3000000000,0.5,{timestamp},1.,{timestamp},',
        "too,short",
    ]
    actual = infer_types(
        table("file_name string, line string", [("a", line) for line in lines])
    ).collect()
    assert [
        row.inferred_type for row in actual
    ] == "int bigint double string string timestamp string".split()
    assert [row.n_values for row in actual] == [2, 2, 2, 2, 2, 2, 0]


def test_explore_files_profiles_valid_rows_and_writes_preview(spark, tmp_path, caplog):
    lines = [
        HEADER,
        "1,5,0,1,1,2024-01-01 00:00:00,0",
        "2,5,,1,1,,0",
        "3,4,0,1,1,,1",
        "10,6,0,1,1,,",
        "junk",
    ]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    with caplog.at_level(logging.INFO, "installcast"):
        profile = explore_files(spark, str(tmp_path / "a.csv"), str(tmp_path / "out"))
    metrics = {row[:3]: row.value for row in profile.collect()}
    assert (
        metrics["info", "click_time", "rows"],
        metrics["info", "click_time", "non_null"],
    ) == (4, 1)
    assert [
        metrics["describe", "ip", stat] for stat in ("count", "mean", "p25", "max")
    ] == [4, 4, 1.75, 10]
    assert [metrics["histogram", "ip", str(bin_index)] for bin_index in range(10)] == [
        1,
        1,
        1,
        0,
        0,
        0,
        0,
        0,
        0,
        1,
    ]
    assert (
        metrics["cardinality", "device", "distinct"],
        metrics["top", "app", "5"],
    ) == (2, 2)
    assert (
        "left out 1 bad lines" in caplog.text
        and "click_time timestamp_ntz" in caplog.text
    )
    preview = spark.read.parquet(f"{tmp_path}/out/preview")
    assert sorted(row[:3] for row in preview.collect()) == [
        (1, 5, 0),
        (2, 5, None),
        (3, 4, 0),
        (10, 6, 0),
    ]
    assert (
        "click_time",
        "timestamp_ntz",
    ) in preview.dtypes and "10, 6, 0, 1, 1, None, None" in caplog.text
    assert spark.read.parquet(f"{tmp_path}/out/bad_lines").collect() == [
        ("bad_width", 1)
    ]
