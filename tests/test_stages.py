import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import MinMaxScaler, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array

from installcast.ml.feature_set import FEATURE_BLOCKS, FEATURES, GROUP_STATS
from installcast.ml.stages import (
    CalendarParts,
    ClickFeaturizer,
    GroupStatistics,
    GroupStatisticsBlock,
    WeightedRate,
)
from installcast.operators.rates import rate_column
from installcast.operators.vectors import unpack
from installcast.plans.features import (
    FEATURE_TABLE_SQL,
    GROUP_STATS_SQL,
    NEW_CLICK_FEATURES_SQL,
    STATS_BLOCK_SQL,
)
from installcast.plans.rates import RATE_BY_IP_APP_SQL
from installcast.schema import (
    CATEGORY_COLUMNS,
    CLICK_ID,
    CLICK_TIME,
    CODE_COLUMNS,
    LABEL,
)
from installcast.sources.tables import read_table
from tests.comparison import assert_same_rows, run_sql


def test_stages_preserve_params_after_save_and_load(spark, odd_tables, tmp_path):
    hour_stats = GroupStatistics(
        inputCol="dt_hour",
        groupByCols=["ip", "channel"],
        prefix="hour",
        statistics=["count", "sum", "mean", "var", "distinct"],
        colocateBy="ip",
    )
    rate = WeightedRate(
        inputCol="is_attributed", groupByCols=["ip", "app"], outputCol="cond_ip_app"
    )
    Pipeline(stages=[CalendarParts(inputCol="click_time"), hour_stats, rate]).save(
        f"{tmp_path}/stages"
    )

    clicks_df = read_table(spark, odd_tables, "click_log")
    actual = (
        Pipeline.load(f"{tmp_path}/stages")
        .fit(clicks_df)
        .transform(clicks_df)
        .toArrow()
    )
    for sql in (GROUP_STATS_SQL, RATE_BY_IP_APP_SQL):
        expected = run_sql(sql, odd_tables)
        assert_same_rows(actual.select(expected.column_names), expected)


def test_featurizer_preserves_fitted_state_after_save_and_load(
    spark, odd_tables, tmp_path
):
    pipeline = Pipeline(stages=[ClickFeaturizer(outputCol="vector")])
    pipeline.fit(read_table(spark, odd_tables, "click_log")).save(f"{tmp_path}/fitted")
    df = PipelineModel.load(f"{tmp_path}/fitted").transform(
        read_table(spark, odd_tables, "new_clicks")
    )
    features_df = unpack(
        df.select("click_id", vector_to_array(df["vector"]).alias("features")), FEATURES
    )
    assert_same_rows(features_df, run_sql(NEW_CLICK_FEATURES_SQL, odd_tables))


def test_all_29_features_can_be_built_from_individual_stages(spark, odd_tables):
    stats_stages = [
        GroupStatistics(
            inputCol=s.column,
            groupByCols=s.keys,
            prefix=s.prefix,
            statistics=s.statistics,
        )
        for s in GROUP_STATS
    ]
    block_stages = {
        "calendar": [CalendarParts(inputCol=CLICK_TIME)],
        "rates": [
            WeightedRate(inputCol=LABEL, groupByCols=k, outputCol=rate_column(k))
            for k in CATEGORY_COLUMNS
        ],
        "statistics": [
            SQLTransformer(statement="SELECT * FROM __THIS__ WHERE ip IS NOT NULL"),
            *stats_stages,
        ],
    }
    stages = []
    for name, columns in FEATURE_BLOCKS.items():
        stages += [
            *block_stages[name],
            VectorAssembler(inputCols=columns, outputCol=name, handleInvalid="skip"),
        ]
    stages += [
        MinMaxScaler(inputCol=name, outputCol=f"scaled_{name}")
        for name in ("calendar", "statistics")
    ]
    stages += [
        VectorAssembler(
            inputCols=["scaled_calendar", "rates", "scaled_statistics"], outputCol="all"
        )
    ]

    clicks_df = read_table(spark, odd_tables, "click_log")
    df = Pipeline(stages=stages).fit(clicks_df).transform(clicks_df)
    features_df = unpack(
        df.select(CLICK_ID, LABEL, vector_to_array(df["all"]).alias("features")),
        FEATURES,
    )
    assert_same_rows(features_df, run_sql(FEATURE_TABLE_SQL, odd_tables))


def test_statistics_block_can_be_assembled_scaled_and_saved_as_one_stage(
    spark, odd_tables, tmp_path
):
    block = GroupStatisticsBlock(entries=GROUP_STATS, colocateBy="ip")
    stages = [
        Pipeline(stages=[CalendarParts(inputCol=CLICK_TIME), block]),
        VectorAssembler(inputCols=block.getOutputCols(), outputCol="unscaled"),
        MinMaxScaler(inputCol="unscaled", outputCol="scaled"),
    ]
    clicks_df = read_table(spark, odd_tables, "click_log").dropna(
        subset=[*CODE_COLUMNS, CLICK_TIME]
    )
    Pipeline(stages=stages).fit(clicks_df).save(f"{tmp_path}/fitted")
    df = PipelineModel.load(f"{tmp_path}/fitted").transform(clicks_df)
    vectors_df = df.select(CLICK_ID, vector_to_array(df["scaled"]).alias("features"))
    assert_same_rows(
        unpack(vectors_df, block.getOutputCols()), run_sql(STATS_BLOCK_SQL, odd_tables)
    )
    with pytest.raises(ValueError, match="unknown statistics"):
        GroupStatisticsBlock(
            entries=[
                {"prefix": "x", "column": "x", "keys": "k", "statistics": "median"}
            ]
        )


def test_stages_report_output_columns_and_reject_unknown_statistics():
    stage = GroupStatistics(
        inputCol="x", groupByCols="key", prefix="x", statistics=["nunique", "var"]
    )
    assert stage.getOutputCols() == ["x_nunique", "x_var"]
    assert CalendarParts(inputCol="t").getOutputCols() == list(FEATURES[:7])
    with pytest.raises(ValueError, match="unknown statistics"):
        stage.setParams(statistics="median").getOutputCols()
