from datetime import datetime

import pyarrow.compute as pc
import pytest
from pyspark.errors import SparkRuntimeException

from installcast.jobs.export import export_features, export_rates
from installcast.ml.blocks import rates_block, statistics_block, with_group_features
from installcast.ml.feature_set import FEATURES, RATE_FEATURES
from installcast.ml.features import (
    FeatureModel,
    build_features,
    feature_rows,
    fit_features,
)
from installcast.ml.learned_rates import LearnedRates
from installcast.operators.vectors import pack, unpack
from installcast.plans import features as queries
from installcast.sources.tables import read_table, table_path
from tests.comparison import assert_same_rows, run_sql
from tests.conftest import EXECUTION_CONFIGS

CLICKS_SCHEMA = (
    "click_id int, ip bigint, app int, device int, os int, channel int, "
    "click_time timestamp_ntz, is_attributed int"
)
SEVEN_CLICKS = [
    (1, 1, 10, 1, 5, 100, datetime(2017, 11, 6, 16), 0),
    (2, 1, 10, 1, 5, 100, datetime(2017, 11, 7, 18, 30, 15), 1),
    (3, 1, 10, 2, 6, 200, datetime(2017, 11, 7, 18, 45), 0),
    (4, 1, 20, 1, 5, 100, datetime(2017, 11, 7, 9, 5, 59), 0),
    (5, 2, 10, 1, 5, 200, datetime(2017, 11, 8), 1),
    (6, 2, 20, 1, 6, 200, datetime(2017, 11, 8, 23, 59, 59), 0),
    (7, 0, 30, 0, 0, 300, datetime(2017, 11, 9, 12, 0, 1), 1),
]


def test_feature_set_has_29_features_with_rates_at_expected_indices():
    assert len(set(FEATURES)) == 29
    assert (
        FEATURES[7:11]
        == RATE_FEATURES
        == ("cond_app", "cond_device", "cond_os", "cond_channel")
    )


def test_features_match_hand_computed_values(table):
    actual = (
        with_group_features(rates_block(table(CLICKS_SCHEMA, SEVEN_CLICKS)))
        .toPandas()
        .sort_values("click_id")
    )
    assert list(actual.cond_app) == pytest.approx(
        [0.060206] * 3 + [0, 0.060206, 0, 0], rel=1e-6
    )
    assert list(actual.app_count) == [3, 3, 3, 1, 1, 1, 1]
    assert list(actual.channel_device_var) == [0.5, 0.5, 0, 0, 0, 0, 0]
    assert list(actual.channel_device_mean) == [6.5, 6.5, 7, 7, 8, 8, 9]
    assert list(actual.app_os_hour_var) == [2, 2, 0, 0, 0, 0, 0]
    assert list(actual.ip_channel_distinct) == [2, 2, 2, 2, 1, 1, 1]
    assert list(actual.ip_day_distinct) == [1, 2, 2, 2, 2, 2, 1]


def test_features_match_reference_with_broadcast_disabled(spark, odd_tables, configure):
    configure(EXECUTION_CONFIGS["hot-unbroadcast"])
    assert_same_rows(
        queries.feature_table(spark, odd_tables),
        run_sql(queries.FEATURE_TABLE_SQL, odd_tables),
    )


@pytest.mark.parametrize("n_unrated", [0, 3, 1500])
def test_clicks_in_unlabelled_categories_are_dropped_at_any_cardinality(
    table, n_unrated
):
    click_time = datetime(2017, 11, 30)
    unlabelled = [
        (100 + n, 1, 10, 1000 + n, 5, 100, click_time, None) for n in range(n_unrated)
    ]
    clicks = table(
        CLICKS_SCHEMA,
        [*SEVEN_CLICKS, (8, 2, 10, 1, 5, 100, click_time, None), *unlabelled],
    )
    features_df = unpack(pack(feature_rows(clicks, "click_id"), FEATURES), FEATURES)
    assert sorted(row.click_id for row in features_df.collect()) == list(range(1, 9))
    assert_same_rows(
        features_df, run_sql(queries.FEATURE_TABLE_SQL, click_log=clicks.toArrow())
    )


def test_export_overwrites_output_with_input_columns_and_feature_vector(
    spark, odd_tables, tmp_path
):
    spark.range(5).write.parquet(f"{tmp_path}/features")
    export_features(spark, table_path(odd_tables, "click_log"), str(tmp_path))
    exported_df = spark.read.parquet(f"{tmp_path}/features")
    assert exported_df.dtypes[:-1] == read_table(spark, odd_tables, "click_log").dtypes
    assert exported_df.dtypes[-1] == ("features", "array<double>")
    unpacked_df = unpack(
        exported_df.select("click_id", "is_attributed", "features"), FEATURES
    )
    assert_same_rows(unpacked_df, run_sql(queries.FEATURE_TABLE_SQL, odd_tables))


def test_balanced_export_computes_features_from_sampled_rows(spark, odd_tables):
    exported = queries.balanced_feature_export(spark, odd_tables).toArrow()
    sample_sql = "SELECT c.* FROM exported JOIN (SELECT DISTINCT * FROM click_log) c USING (click_id)"
    sample = run_sql(sample_sql, odd_tables, exported=exported)
    with_features = exported.filter(pc.field("dt_day").is_valid())
    assert with_features.num_rows < exported.num_rows == sample.num_rows
    assert_same_rows(
        with_features, run_sql(queries.FEATURE_TABLE_SQL, click_log=sample)
    )
    positives_sql = "SELECT * FROM click_log WHERE is_attributed = 1"
    assert_same_rows(
        run_sql(positives_sql, click_log=sample), run_sql(positives_sql, odd_tables)
    )


def test_saved_model_transforms_or_rejects_every_new_click(spark, odd_tables, tmp_path):
    fit_features(read_table(spark, odd_tables, "click_log")).save(str(tmp_path))
    model = FeatureModel.load(spark, str(tmp_path))
    new_clicks = read_table(spark, odd_tables, "new_clicks")
    actual = (
        model.transform(new_clicks)
        .selectExpr("click_id", *(f"double({x}) AS {x}" for x in FEATURES))
        .toArrow()
    )
    assert_same_rows(actual, run_sql(queries.NEW_CLICK_FEATURES_SQL, odd_tables))
    expected_rejected = run_sql(
        "SELECT * FROM new_clicks ANTI JOIN served USING (click_id)",
        odd_tables,
        served=actual,
    )
    assert_same_rows(model.rejected(new_clicks), expected_rejected)


def test_saved_rates_apply_to_new_clicks(spark, table, tmp_path):
    export_rates(table(CLICKS_SCHEMA, SEVEN_CLICKS), str(tmp_path))
    new_clicks = table("app int, device int, os int, channel int", [(10, 0, 77, None)])
    rates_df = (
        LearnedRates.load(spark, str(tmp_path))
        .attach_to(new_clicks)
        .select(*RATE_FEATURES)
    )
    assert list(rates_df.first()) == pytest.approx([0.060206, 0, None, None])


def test_null_ip_raises_in_error_mode_unless_click_is_already_dropped(table):
    click_time = datetime(2017, 11, 9)
    incomplete_clicks = [
        (8, None, None, 1, 5, 100, click_time, 0),
        (9, None, 10, 1, 5, 100, None, 0),
    ]
    model, features_df = build_features(
        table(CLICKS_SCHEMA, SEVEN_CLICKS + incomplete_clicks), on_null_ip="error"
    )
    assert features_df.count() == 7
    with pytest.raises(SparkRuntimeException, match="null ip"):
        model.transform(
            table(CLICKS_SCHEMA, [(10, None, 10, 1, 5, 100, click_time, 0)]),
            on_null_ip="error",
        ).count()


def test_statistics_block_raises_on_incomplete_click_in_error_mode(table):
    with pytest.raises(SparkRuntimeException, match="lacks a value"):
        statistics_block(
            table(CLICKS_SCHEMA, [(1, 1, 1, 1, None, 1, datetime(2020, 1, 1), 0)]),
            "error",
        )
