"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest
from pyspark.sql import DataFrame

from installcast import settings
from installcast.ml.features import build_features
from installcast.operators.metrics import to_outcome_counts
from installcast.operators.sampling import sample_with_replacement
from installcast.plans import evaluation, features, profiling, rates, sampling, traffic
from installcast.sources.tables import read_table
from tests.conftest import EXECUTION_CONFIGS


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


def test_all_18_statistics_share_one_shuffle(spark, small_tables, plan_of):
    plan = plan_of(features.group_features(spark, small_tables))
    assert re.findall(r"\bExchange (\w+\(\w+)", plan) == ["hashpartitioning(ip"]
    assert plan.count("Sort [") == 5
    assert "is_attributed" not in plan and "received_time" not in plan


def test_custom_stats_block_uses_one_shuffle(spark, small_tables, plan_of):
    plan = plan_of(features.custom_stats_block(spark, small_tables))
    assert re.findall(r"\bExchange (\w+\(\w+)", plan) == ["hashpartitioning(ip"]


@pytest.mark.parametrize(
    ("route", "n_scans"), [("plain", 3), ("hot", 5)], indirect=["route"]
)
def test_build_features_scans_click_log_expected_number_of_times(
    spark, odd_tables, route, n_scans
):
    clicks_df = read_table(spark, odd_tables, "click_log")
    n_rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_rows_read.add(batch.num_rows)
            yield batch

    build_features(clicks_df.mapInArrow(count_rows, clicks_df.schema))[1].collect()
    assert n_rows_read.value == n_scans * clicks_df.count()


def test_hot_ips_add_no_extra_shuffle(spark, odd_tables, configure, plan_of):
    configure(EXECUTION_CONFIGS["hot"])
    plan = plan_of(features.group_features(spark, odd_tables))
    assert "Union" in plan and len(re.findall(r"\bExchange ", plan)) == 1


def test_rates_are_broadcast_only_within_size_threshold(
    spark, small_tables, configure, plan_of
):
    assert not re.search(r"\bExchange ", plan_of(rates.rate_block(spark, small_tables)))
    configure(EXECUTION_CONFIGS["hot-unbroadcast"])
    assert "Broadcast" not in plan_of(rates.rate_block(spark, small_tables))


def test_auto_broadcast_estimate_does_not_override_measured_size(
    spark, small_tables, configure, plan_of
):
    configure({settings.BROADCAST_BYTES: "0"})
    assert "Broadcast" not in plan_of(rates.rate_block(spark, small_tables))


def test_sampling_with_unique_key_avoids_shuffle(spark, small_tables, plan_of):
    clicks_df = read_table(spark, small_tables, "new_clicks")
    assert "Exchange" not in plan_of(
        sample_with_replacement(clicks_df, 0.1, unique_by=["click_id"])
    )


def test_roc_curve_shuffles_points_once_without_broadcast(
    spark, small_tables, configure, plan_of
):
    configure(EXECUTION_CONFIGS["hot-unbroadcast"])
    above_join, _, below_join = plan_of(
        evaluation.roc_curve(spark, small_tables)
    ).partition("SortMergeJoin")
    assert (
        "Exchange" not in above_join
        and below_join.count("Exchange hashpartitioning(_place") == 2
    )


@pytest.mark.parametrize("query", [rates.top_channels_per_app, profiling.top_values])
def test_top_n_queries_apply_partial_limit_before_shuffle(
    spark, small_tables, plan_of, query
):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan_of(query(spark, small_tables))
    )


@pytest.mark.parametrize(
    "query",
    [
        evaluation.metric_report,
        evaluation.roc_curve,
        evaluation.run_comparison,
        profiling.profile_describe,
        rates.app_ranking,
        sampling.shuffle_rows,
        traffic.channel_traffic_quality,
    ],
)
def test_plan_has_no_python_udf_cross_join_or_single_partition_sort(
    spark, small_tables, plan_of, query
):
    plan = plan_of(query(spark, small_tables))
    assert not re.search(r"Python|Cartesian|NestedLoop", plan)
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)
