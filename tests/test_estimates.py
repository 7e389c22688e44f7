"""Test that each approximate aggregate is within its stated error bound of the exact result."""

import pytest

from installcast.operators.sketches import (
    estimate_group_counts,
    estimate_quartiles,
    find_heavy_hitters,
)
from installcast.plans import estimates
from installcast.plans.evaluation import METRIC_REPORT_SQL
from tests.comparison import run_sql


@pytest.fixture(params=["medium_tables", "odd_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def query_exact_rows(sql: str, tables_dir: str) -> list[tuple]:
    return list(
        zip(
            *(column.to_pylist() for column in run_sql(sql, tables_dir).columns),
            strict=True,
        )
    )


def test_approx_quartiles_are_within_rank_error(spark, tables):
    for column, n, *quartiles in estimates.approx_quartiles(spark, tables).collect():
        for quantile, value in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            counts_sql = f"count({column}), count(*) FILTER ({column} < {value}), count(*) FILTER ({column} = {value})"
            ((n_values, n_below, n_equal),) = query_exact_rows(
                f"SELECT {counts_sql} FROM click_log", tables
            )
            assert n == n_values and n_equal > 0
            assert (
                n_below <= (quantile + 0.001) * n + 1
                and n_below + n_equal >= (quantile - 0.001) * n - 1
            )


def test_approx_quartiles_handle_one_million_large_integers(spark):
    df = spark.range(2**60, 2**60 + 1_000_000, 1, 16)
    _, _, *quartiles = estimate_quartiles(df, ["id"]).first()
    assert [value - 2**60 for value in quartiles] == pytest.approx(
        [250_000, 500_000, 750_000], abs=1000
    )


def test_approx_cardinality_is_within_error_bound(spark, tables):
    actual = estimates.approx_cardinality(spark, tables).collect()
    assert len(actual) == 11
    clicks_sql = (
        "(SELECT *, day(click_time) AS day, hour(click_time) AS hour FROM click_log)"
    )
    for keys, n_rows, n_groups in actual:
        non_null_sql = f"(SELECT {keys} FROM {clicks_sql}) WHERE COLUMNS(*) IS NOT NULL"
        ((rows, groups),) = query_exact_rows(
            f"SELECT count(*), count(DISTINCT ({keys})) FROM {non_null_sql}", tables
        )
        assert (n_rows, n_groups) == (rows, pytest.approx(groups, rel=0.04))


def test_approx_app_reach_counts_returning_ip_once(spark, tables):
    expected = query_exact_rows(
        """
        WITH seen AS (
            FROM (SELECT app, ip, click_time::DATE AS day FROM click_log) WHERE COLUMNS(*) IS NOT NULL)
        SELECT app, day, count(*), count(DISTINCT ip),
               (SELECT count(DISTINCT ip) FROM seen e WHERE e.app = s.app AND e.day <= s.day)
        FROM seen s GROUP BY app, day ORDER BY app, day""",
        tables,
    )
    actual = sorted(estimates.approx_app_reach(spark, tables).collect())
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row[:3] == expected_row[:3]
        assert actual_row[3:] == pytest.approx(expected_row[3:], rel=0.04)


def test_approx_heavy_ips_are_within_error_bound(spark, tables):
    ip_counts = dict(
        query_exact_rows(
            "SELECT ip, count(*) FROM click_log WHERE ip IS NOT NULL GROUP BY ip",
            tables,
        )
    )
    total = sum(ip_counts.values())
    actual = estimates.approx_heavy_ips(spark, tables).collect()
    assert {row.ip for row in actual} >= {
        ip for ip, n in ip_counts.items() if n >= 0.002 * total
    }
    for ip, estimate, n_total in actual:
        assert n_total == total and ip_counts[ip] >= 0.001 * total
        assert abs(estimate - ip_counts[ip]) <= 0.0005 * total


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(0, 1_000_000, 1, 16).selectExpr(
        "CASE WHEN id % 500 = 0 THEN -1 WHEN id % 1010 = 1 THEN -2 WHEN id > 700000 THEN -3 ELSE id END AS x"
    )
    actual = {
        row.x: row.approx_rows for row in find_heavy_hitters(df, "x", 0.002).collect()
    }
    assert actual == pytest.approx({-1: 2000, -3: 299_103}, abs=500)


def test_sketch_merge_handles_empty_partitions(spark, configure):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    )
    df = spark.range(0, 3, 1, 8).selectExpr("7L AS x")
    assert find_heavy_hitters(df, "x", 0.01).collect() == [(7, 3, 3)]
    assert estimate_quartiles(df, ["x"]).collect() == [("x", 3, 7, 7, 7)]
    assert estimate_group_counts(df, {"x": ["x"]}).collect() == [("x", 3, 1)]


def test_approx_auc_is_within_error_bound(spark, tables):
    expected = dict(
        query_exact_rows(f"SELECT run_name, auc FROM ({METRIC_REPORT_SQL})", tables)
    )
    actual = {
        row.run_name: row.approx_auc
        for row in estimates.approx_auc(spark, tables).collect()
    }
    assert actual == pytest.approx(expected, abs=0.0025)


@pytest.mark.parametrize("values", [[], [(None,)]])
def test_sketches_handle_empty_or_all_null_column(table, values):
    df = table("x bigint", values)
    assert estimate_quartiles(df, ["x"]).collect() == [("x", 0, None, None, None)]
    assert estimate_group_counts(df, {"x": ["x"]}).collect() == [("x", 0, 0)]
    assert find_heavy_hitters(df, "x", 0.01).collect() == []
