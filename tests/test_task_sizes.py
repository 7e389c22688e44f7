"""Check that larger inputs produce more tasks, not larger ones, regardless of the shuffle partition count."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, input_file_name, spark_partition_id

from installcast import settings
from installcast.jobs.labels import LabelledClickTable
from installcast.ml.blocks import with_group_features
from installcast.ml.first_pass import first_pass
from installcast.operators import group_stats, metrics
from installcast.operators.lookup import Lookup, join_lookups
from installcast.operators.traffic import build_ip_profiles
from installcast.plans.traffic import IP_PROFILE_SQL
from tests.comparison import assert_same_rows, run_sql

TASK_ROWS = 1000


@pytest.fixture(autouse=True)
def small_tasks(configure):
    configure({settings.TASK_ROWS: str(TASK_ROWS), settings.HOT_KEY_ROWS: "200"})


def max_partition_size(df: DataFrame, weight_expr: str = "1") -> int:
    return max(
        n
        for _, n in df.groupBy(spark_partition_id())
        .agg(F.sum(expr(weight_expr)))
        .collect()
    )


def test_score_ranking_bounds_partition_size_with_many_ties(spark, monkeypatch):
    original = metrics.deal_by_value
    partitioned_dfs = []

    def spy(*args):
        partitioned_dfs.append(original(*args))
        return partitioned_dfs[-1]

    monkeypatch.setattr(metrics, "deal_by_value", spy)
    scored_df = spark.range(24_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0.25D WHEN id < 99 THEN (id % 2 - 1) * 0D ELSE id / 24000 END probability",
        "int(id % 7 < id / 6000) AS is_attributed",
    )
    summary = metrics.summarize(metrics.to_outcome_counts(scored_df)).first()
    pdf = scored_df.toPandas()
    pos_ranks = pdf.probability.rank()[pdf.is_attributed == 1]
    u_statistic = pos_ranks.sum() - len(pos_ranks) * (len(pos_ranks) + 1) / 2
    assert summary.auc == pytest.approx(
        u_statistic / len(pos_ranks) / (len(pdf) - len(pos_ranks)), rel=1e-12
    )
    assert max_partition_size(partitioned_dfs[0]) < 2 * TASK_ROWS


def make_skewed_clicks(spark, n_rows: int) -> DataFrame:
    """Generate synthetic clicks with nulls and two hot IPs that account for 1/3 and 1/30 of the rows."""
    return spark.range(0, n_rows, 1, n_rows // TASK_ROWS).selectExpr(
        "id AS click_id",
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 30 = 1 THEN -2 ELSE nullif(id % 1999, 5) END AS ip",
        "int(nullif(id % 13, 3)) AS app",
        "int(nullif(id % 5, 1)) AS device",
        "int(nullif(id % 7, 2)) AS os",
        "int(id % 11) AS channel",
        "timestampadd(MINUTE, id, TIMESTAMP_NTZ'2025-01-01') AS click_time",
        "int(id % 17 = 0) AS is_attributed",
    )


@pytest.mark.parametrize("n_rows", [12_000, 24_000])
def test_group_feature_sort_bounds_partition_size(spark, n_rows):
    features_df = with_group_features(make_skewed_clicks(spark, n_rows))
    assert max_partition_size(features_df, "int(ip_app_distinct >= 0)") < 2 * TASK_ROWS


def test_ip_with_small_share_of_large_log_is_detected_as_hot_key(spark):
    hot_ips = first_pass(make_skewed_clicks(spark, 24_000)).hot_origins
    assert list(hot_ips.shares.values()) == pytest.approx([1 / 3, 1 / 30])
    assert hot_ips.n_rows == 24_000


def test_ip_profiling_bounds_partition_size(spark):
    clicks_df = make_skewed_clicks(spark, 24_000)
    profiles_df = build_ip_profiles(clicks_df)
    assert_same_rows(
        profiles_df, run_sql(IP_PROFILE_SQL, click_log=clicks_df.toArrow())
    )
    assert max_partition_size(profiles_df, "if(ip < 0, 0, n_clicks)") < 2 * TASK_ROWS


def test_distinct_ip_count_per_group_bounds_partition_size(spark, monkeypatch, capsys):
    original = group_stats.stage_measured

    def explain_and_stage(groups_df, *args):
        groups_df.explain()
        return original(groups_df, *args)

    monkeypatch.setattr(group_stats, "stage_measured", explain_and_stage)
    clicks_df = make_skewed_clicks(spark, 24_000).select(
        "click_id", "ip", "app", "channel"
    )
    specs = [
        group_stats.GroupStats("app", "ip", "app", ("count", "nunique")),
        group_stats.GroupStats("channel", "ip", "channel", "distinct"),
    ]
    reference_sql = """
        SELECT *, if(app IS NULL, NULL, count(ip) OVER (PARTITION BY app)) AS app_count,
               if(app IS NULL, NULL, count(DISTINCT ip) OVER (PARTITION BY app)) AS app_nunique,
               count(DISTINCT ip) OVER (PARTITION BY channel) AS channel_distinct
        FROM clicks
    """
    actual_df = group_stats.attach_group_stats(clicks_df, specs, colocate_by="ip")
    assert_same_rows(actual_df, run_sql(reference_sql, clicks=clicks_df.toArrow()))
    plans = capsys.readouterr().out
    assert ", 24), REPARTITION_BY_NUM" in plans
    # Only hot IPs are shuffled by both IP and group key.
    assert len(re.findall(r"Exchange hashpartitioning.*_shared_0", plans)) == 1


@pytest.mark.parametrize("key", ["id", "if(id % 3 = 0, 7, id)"])
def test_large_lookup_join_bounds_partition_size(spark, configure, key):
    configure({settings.BROADCAST_BYTES: "0"})
    df = spark.range(0, 24_000, 1, 96).selectExpr(f"{key} AS k")
    joined_df = join_lookups(
        df, Lookup.build(spark.range(24_000).selectExpr("id AS k", "-id AS v"), ["k"])
    )
    assert joined_df.where("v = -k").count() == joined_df.count() == 24_000
    assert max_partition_size(joined_df, "int(v = -k)") < 2 * TASK_ROWS


@pytest.mark.parametrize("broadcast_bytes", [settings.DEFAULT_BROADCAST_BYTES, 0])
def test_labelled_click_table_bounds_rows_per_file_on_store_and_merge(
    spark, tmp_path, configure, broadcast_bytes
):
    configure({settings.BROADCAST_BYTES: str(broadcast_bytes)})
    clicks_df = make_skewed_clicks(spark, 12_000).withColumn(
        "received_time", expr("TIMESTAMP_NTZ'2025-02-01'")
    )
    target = LabelledClickTable(spark, str(tmp_path))

    def max_rows_per_file() -> int:
        return max(
            n for _, n in target.read().groupBy(input_file_name()).count().collect()
        )

    target.store(clicks_df.coalesce(1))
    assert max_rows_per_file() < 2 * TASK_ROWS
    report_exprs = [
        "click_id AS report_id",
        "click_id",
        "1 AS is_attributed",
        "received_time AS report_time",
    ]
    target.merge(clicks_df.where("click_id % 10 = 0").selectExpr(*report_exprs))
    assert max_rows_per_file() < 2 * TASK_ROWS
    assert tuple(target.read().agg(count("*"), count("report_id")).first()) == (
        12_000,
        1200,
    )
