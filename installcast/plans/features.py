"""Queries that build individual click feature blocks and the full feature table."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import MinMaxScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from installcast.functions.timeparts import calendar_parts
from installcast.jobs.export import export_balanced_features, export_features
from installcast.ml.blocks import calendar_block, statistics_block, with_group_features
from installcast.ml.diagnostics import compare_features, profile_by_label
from installcast.ml.feature_set import (
    CALENDAR_FEATURES,
    FEATURES,
    RATE_FEATURES,
    STATISTIC_FEATURES,
)
from installcast.ml.features import (
    audit_dropped_clicks,
    build_features,
    feature_rows,
    fit_features,
    read_ranges,
)
from installcast.ml.stages import (
    CalendarParts,
    GroupStatistics,
    GroupStatisticsBlock,
    WeightedRate,
)
from installcast.operators.group_stats import GroupStats, attach_group_stats
from installcast.operators.vectors import unpack
from installcast.plans.rates import (
    LABEL_COUNTS_SQL,
    WEIGHTED_RATE_SQL,
    clicks_with_rates_sql,
)
from installcast.schema import CLICK_ID, CLICK_TIME, CODE_COLUMNS, LABEL
from installcast.sources.scratch import scratch_path
from installcast.sources.tables import read_table, table_path

CALENDAR_PARTS_SQL = """
    day(click_time)::INT AS dt_day, hour(click_time)::INT AS dt_hour, minute(click_time)::INT AS dt_minute,
    second(click_time)::INT AS dt_second, dayofyear(click_time)::INT AS dt_dayofyear,
    dayofweek(click_time)::INT + 1 AS dt_dayofweek, weekofyear(click_time)::INT AS dt_weekofyear
"""


def _group_window_sql(aggregate: str, keys: str) -> str:
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys.split(", "))
    return f"CASE WHEN {keys_not_null} THEN coalesce({aggregate} OVER (PARTITION BY {keys}), 0) END"


def _scaled_sql(name: str, fit_table: str) -> str:
    min_sql, max_sql = (
        f"(SELECT {agg_func}({name})::DOUBLE FROM {fit_table})"
        for agg_func in ("min", "max")
    )
    return f"CASE WHEN {min_sql} = {max_sql} THEN 0.5 ELSE ({name} - {min_sql}) / ({max_sql} - {min_sql}) END AS {name}"


GROUP_STATISTICS_SQL = f"""
    {_group_window_sql("count(channel)", "ip, app")} AS app_count,
    {_group_window_sql("var_samp(dt_day)", "ip, app, channel")} AS channel_device_var,
    {_group_window_sql("count(dt_day)", "ip, app, channel")} AS channel_device_count,
    {_group_window_sql("avg(dt_day)", "ip, app, channel")} AS channel_device_mean,
    {_group_window_sql("count(channel)", "app")} AS channel_app_count,
    {_group_window_sql("count(DISTINCT channel)", "app")} AS channel_app_distinct,
    {_group_window_sql("var_samp(dt_hour)", "ip, app, os")} AS app_os_hour_var,
    {_group_window_sql("count(dt_hour)", "ip, app, os")} AS app_os_hour_count,
    {_group_window_sql("avg(dt_hour)", "ip, app, os")} AS app_os_hour_mean,
    {_group_window_sql("count(app)", "channel")} AS app_channel_count,
    {_group_window_sql("count(DISTINCT app)", "channel")} AS app_channel_distinct,
    {_group_window_sql("avg(dt_hour)", "ip, app, dt_day, dt_hour")} AS app_day_hour_mean,
    {_group_window_sql("count(DISTINCT channel)", "ip")} AS ip_channel_distinct,
    {_group_window_sql("count(DISTINCT device)", "ip")} AS ip_device_distinct,
    {_group_window_sql("count(DISTINCT app)", "ip, device, os")} AS ip_device_os_app_distinct,
    {_group_window_sql("count(DISTINCT os)", "ip, app")} AS app_os_distinct,
    {_group_window_sql("count(DISTINCT app)", "ip")} AS ip_app_distinct,
    {_group_window_sql("count(DISTINCT dt_hour)", "ip, dt_day")} AS ip_day_distinct
"""

_USABLE_SQL = (
    "ip IS NOT NULL AND cond_app + cond_device + cond_os + cond_channel IS NOT NULL"
)

# CTEs over the click log: `timed` holds clicks with a timestamp, `measured` usable clicks with unscaled features.
UNSCALED_LOG_SQL = f"""
    timed AS (SELECT *, {CALENDAR_PARTS_SQL} FROM click_log WHERE click_time IS NOT NULL),
    measured AS MATERIALIZED (
        SELECT *, {GROUP_STATISTICS_SQL} FROM ({clicks_with_rates_sql("timed", "timed")}) WHERE {_USABLE_SQL})
"""

SCALED_CALENDAR_SQL = ", ".join(
    _scaled_sql(name, "timed") for name in CALENDAR_FEATURES
)
SCALED_STATISTICS_SQL = ", ".join(
    _scaled_sql(name, "measured") for name in STATISTIC_FEATURES
)
SCALED_FEATURES_SQL = ", ".join(
    [
        SCALED_CALENDAR_SQL,
        *(f"{name}::DOUBLE AS {name}" for name in RATE_FEATURES),
        SCALED_STATISTICS_SQL,
    ]
)


def date_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the seven calendar parts from each click's timestamp."""
    clicks = read_table(spark, tables_dir, "click_log").select(CLICK_ID, CLICK_TIME)
    return clicks.withColumns(calendar_parts(CLICK_TIME))


DATE_PARTS_SQL = f"SELECT click_id, click_time, {CALENDAR_PARTS_SQL} FROM click_log"


def date_block(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute calendar features scaled to [0, 1] for clicks with a non-null timestamp."""
    return calendar_block(read_table(spark, tables_dir, "click_log")).select(
        CLICK_ID, *CALENDAR_FEATURES
    )


DATE_BLOCK_SQL = (
    f"WITH {UNSCALED_LOG_SQL} SELECT click_id, {SCALED_CALENDAR_SQL} FROM timed"
)


def group_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each click with all five click-hour aggregates for its (ip, channel) group."""
    spec = GroupStats(
        "hour",
        "dt_hour",
        ("ip", "channel"),
        ("count", "sum", "mean", "var", "distinct"),
    )
    clicks = read_table(spark, tables_dir, "click_log").withColumns(
        calendar_parts(CLICK_TIME, "dt_hour")
    )
    clicks_with_stats = attach_group_stats(clicks, [spec], colocate_by=spec.keys)
    return clicks_with_stats.select(CLICK_ID, *spec.keys, *spec.outputs)


GROUP_STATS_SQL = f"""
SELECT click_id, ip, channel,
       {_group_window_sql("count(hour(click_time))", "ip, channel")} AS hour_count,
       {_group_window_sql("sum(hour(click_time))", "ip, channel")}::BIGINT AS hour_sum,
       {_group_window_sql("avg(hour(click_time))", "ip, channel")} AS hour_mean,
       {_group_window_sql("var_samp(hour(click_time))", "ip, channel")} AS hour_var,
       {_group_window_sql("count(DISTINCT hour(click_time))", "ip, channel")} AS hour_distinct
FROM click_log
"""


def group_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each click with the 18 unscaled group statistics."""
    clicks = read_table(spark, tables_dir, "click_log")
    return with_group_features(clicks).select(CLICK_ID, *STATISTIC_FEATURES)


GROUP_FEATURES_SQL = f"""
SELECT click_id, {GROUP_STATISTICS_SQL} FROM (SELECT *, {CALENDAR_PARTS_SQL} FROM click_log)
"""


def stats_block(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute group statistics scaled to [0, 1] for clicks whose code columns and timestamp are non-null."""
    clicks = read_table(spark, tables_dir, "click_log").select(
        CLICK_ID, *CODE_COLUMNS, CLICK_TIME
    )
    return statistics_block(clicks).drop(*CODE_COLUMNS, CLICK_TIME)


STATS_BLOCK_SQL = f"""
WITH measured AS MATERIALIZED (
    SELECT click_id, {GROUP_STATISTICS_SQL} FROM (SELECT *, {CALENDAR_PARTS_SQL} FROM click_log)
    WHERE COLUMNS(['ip', 'app', 'device', 'os', 'channel', 'click_time']) IS NOT NULL)
SELECT click_id, {SCALED_STATISTICS_SQL} FROM measured
"""


def feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export and return the feature table: each usable click with its label and 29 features."""
    features = export_features(
        spark, table_path(tables_dir, "click_log"), scratch_path(spark, "features")
    )
    return features.select(CLICK_ID, LABEL, *FEATURES)


FEATURE_TABLE_SQL = f"""
WITH {UNSCALED_LOG_SQL} SELECT click_id, is_attributed, {SCALED_FEATURES_SQL} FROM measured
"""


def balanced_feature_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the downsampled click log with features computed on the sample, or null where unavailable."""
    clicks = read_table(spark, tables_dir, "click_log")
    sample = export_balanced_features(clicks, scratch_path(spark, "training-set"))
    return sample.select(CLICK_ID, LABEL, *FEATURES)


def fitted_feature_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the feature model on the click log, save it and return each vector slot's stored scaling range."""
    path = scratch_path(spark, "feature-model")
    fit_features(read_table(spark, tables_dir, "click_log")).save(path)
    return read_ranges(spark, path)


FITTED_FEATURE_RANGES_SQL = f"WITH {UNSCALED_LOG_SQL}" + " UNION ALL ".join(
    f"""SELECT {slot} AS slot, '{name}' AS feature, count(*) AS n_rows,
               min({name})::DOUBLE AS min_value, max({name})::DOUBLE AS max_value
        FROM {"timed" if name in CALENDAR_FEATURES else "measured"}"""
    for slot, name in enumerate(FEATURES)
    if name not in RATE_FEATURES
)


def new_click_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute features for unlabelled clicks using rates and scaling ranges fitted on the click log."""
    model = fit_features(read_table(spark, tables_dir, "click_log"))
    features = model.transform(read_table(spark, tables_dir, "new_clicks"))
    return features.select(CLICK_ID, *(col(name).cast("double") for name in FEATURES))


def served_features_sql(clicks_table: str) -> str:
    """Build DuckDB SQL for the features of `clicks_table`, using rates and scaling ranges from the click log."""
    return f"""
    WITH {UNSCALED_LOG_SQL},
         arrived AS (SELECT *, {CALENDAR_PARTS_SQL} FROM {clicks_table} WHERE click_time IS NOT NULL)
    SELECT click_id, {SCALED_FEATURES_SQL}
    FROM (SELECT *, {GROUP_STATISTICS_SQL} FROM ({clicks_with_rates_sql("arrived", "timed")}) WHERE {_USABLE_SQL})
    """


NEW_CLICK_FEATURES_SQL = served_features_sql("new_clicks")


def composed_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build custom features by fitting this library's stages and MLlib's in one nested pipeline.

    The features describe the attribution rate and active hours of a placement (an app on a channel).
    MLlib's scaler fails if no click has a complete set of features.
    """
    placement_keys = ["app", "channel"]
    rate_stage = WeightedRate(
        inputCol=LABEL, groupByCols=placement_keys, outputCol="placement_rate"
    )
    hour_stats_stage = GroupStatistics(
        inputCol="dt_hour",
        groupByCols=placement_keys,
        prefix="placement_hour",
        statistics=["mean", "distinct"],
    )
    feature_cols = [
        "dt_hour",
        rate_stage.getOutputCol(),
        *hour_stats_stage.getOutputCols(),
    ]
    stages = [
        Pipeline(
            stages=[CalendarParts(inputCol=CLICK_TIME), rate_stage, hour_stats_stage]
        ),
        VectorAssembler(
            inputCols=feature_cols, outputCol="unscaled", handleInvalid="skip"
        ),
        MinMaxScaler(inputCol="unscaled", outputCol="scaled"),
    ]
    clicks = read_table(spark, tables_dir, "click_log")
    features = Pipeline(stages=stages).fit(clicks).transform(clicks)
    return unpack(
        features.select(
            CLICK_ID, vector_to_array(features["scaled"]).alias("features")
        ),
        feature_cols,
    )


_COMPOSED_FEATURE_COLUMNS = (
    "dt_hour",
    "placement_rate",
    "placement_hour_mean",
    "placement_hour_distinct",
)
COMPOSED_FEATURES_SQL = f"""
WITH placements AS (
        SELECT app, channel, {LABEL_COUNTS_SQL}, avg(hour(click_time)) AS placement_hour_mean,
               count(DISTINCT hour(click_time)) AS placement_hour_distinct
        FROM click_log GROUP BY ALL),
     unscaled AS (
        SELECT *, hour(click_time) AS dt_hour, ({WEIGHTED_RATE_SQL})::DOUBLE AS placement_rate
        FROM click_log JOIN placements USING (app, channel) WHERE click_time IS NOT NULL AND n_labels > 0)
SELECT click_id, {", ".join(_scaled_sql(name, "unscaled") for name in _COMPOSED_FEATURE_COLUMNS)} FROM unscaled
"""


def custom_stats_block(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute custom group statistics for each click using a saved and reloaded pipeline.

    Four of the six groupings include the IP, so they share one shuffle.
    """
    specs = [
        GroupStats("ip_click", CLICK_ID, "ip", ("count", "distinct")),
        GroupStats("handset_label", LABEL, ("ip", "device", "os"), ("sum", "mean")),
        GroupStats(
            "ip_hour_app", "app", ("ip", "dt_day", "dt_hour"), ("count", "distinct")
        ),
        GroupStats(
            "ip_channel_minute", "dt_minute", ("ip", "channel"), ("mean", "var")
        ),
        GroupStats("app_ip", "ip", "app", "nunique"),
        GroupStats(
            "channel_hour_ip",
            "ip",
            ("channel", "dt_day", "dt_hour"),
            ("count", "distinct"),
        ),
    ]
    block = GroupStatisticsBlock(entries=specs, colocateBy="ip")
    clicks = read_table(spark, tables_dir, "click_log")
    path = scratch_path(spark, "pipeline")
    Pipeline(stages=[CalendarParts(inputCol=CLICK_TIME), block]).fit(clicks).save(path)
    return (
        PipelineModel.load(path)
        .transform(clicks)
        .select(CLICK_ID, *block.getOutputCols())
    )


CUSTOM_STATS_BLOCK_SQL = f"""
SELECT click_id,
       {_group_window_sql("count(click_id)", "ip")} AS ip_click_count,
       {_group_window_sql("count(DISTINCT click_id)", "ip")} AS ip_click_distinct,
       {_group_window_sql("sum(is_attributed)", "ip, device, os")}::BIGINT AS handset_label_sum,
       {_group_window_sql("avg(is_attributed)", "ip, device, os")} AS handset_label_mean,
       {_group_window_sql("count(app)", "ip, dt_day, dt_hour")} AS ip_hour_app_count,
       {_group_window_sql("count(DISTINCT app)", "ip, dt_day, dt_hour")} AS ip_hour_app_distinct,
       {_group_window_sql("avg(dt_minute)", "ip, channel")} AS ip_channel_minute_mean,
       {_group_window_sql("var_samp(dt_minute)", "ip, channel")} AS ip_channel_minute_var,
       {_group_window_sql("count(DISTINCT ip)", "app")} AS app_ip_nunique,
       {_group_window_sql("count(ip)", "channel, dt_day, dt_hour")} AS channel_hour_ip_count,
       {_group_window_sql("count(DISTINCT ip)", "channel, dt_day, dt_hour")} AS channel_hour_ip_distinct
FROM (SELECT *, {CALENDAR_PARTS_SQL} FROM click_log)
"""


def feature_profile_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize each feature by class to show which ones separate installs from other clicks."""
    return profile_by_label(
        feature_rows(read_table(spark, tables_dir, "click_log")), FEATURES
    )


FEATURE_PROFILE_BY_LABEL_SQL = f"""
SELECT feature, is_attributed AS label, count(*) AS n_rows, avg(x) AS mean, stddev_samp(x) AS std,
       min(x) AS min_value, max(x) AS max_value
FROM ({FEATURE_TABLE_SQL}) UNPIVOT (x FOR feature IN ({", ".join(FEATURES)}))
WHERE is_attributed IS NOT NULL
GROUP BY ALL
"""


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure feature drift between the click log and the unlabelled clicks, as a check before scoring."""
    model, training = build_features(
        read_table(spark, tables_dir, "click_log"), keep=[]
    )
    return compare_features(
        training, model.transform(read_table(spark, tables_dir, "new_clicks")), FEATURES
    )


FEATURE_DRIFT_SQL = f"""
SELECT feature, avg(x) FILTER (NOT is_new) AS training_mean,
       stddev_samp(x) FILTER (NOT is_new) AS training_std, avg(x) FILTER (is_new) AS new_mean,
       avg((x < 0 OR x > 1)::INT) FILTER (is_new) AS share_outside,
       (new_mean - training_mean) / nullif(training_std, 0) AS shift
FROM (SELECT *, false AS is_new FROM ({FEATURE_TABLE_SQL})
      UNION ALL BY NAME SELECT *, true AS is_new FROM ({NEW_CLICK_FEATURES_SQL}))
UNPIVOT (x FOR feature IN ({", ".join(FEATURES)}))
GROUP BY feature
"""


def feature_drop_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the clicks retained and dropped during feature generation, by class and drop reason."""
    return audit_dropped_clicks(read_table(spark, tables_dir, "click_log"))


FEATURE_DROP_AUDIT_SQL = f"""
WITH timed AS (SELECT * FROM click_log WHERE click_time IS NOT NULL),
     judged AS (
        SELECT click_id, is_attributed,
               CASE WHEN click_time IS NULL THEN 'no_time'
                    WHEN app IS NULL OR device IS NULL OR os IS NULL OR channel IS NULL THEN 'no_code'
                    WHEN cond_app + cond_device + cond_os + cond_channel IS NULL THEN 'no_rate'
                    WHEN ip IS NULL THEN 'no_ip'
                    ELSE 'kept' END AS outcome
        FROM ({clicks_with_rates_sql("click_log", "timed")}))
SELECT outcome, count(click_id) AS n_rows,
       count(click_id) FILTER (is_attributed = 1) AS n_positive,
       count(click_id) FILTER (is_attributed = 0) AS n_negative,
       count(click_id) FILTER (is_attributed IS NULL) AS n_unlabelled
FROM unnest(['no_time', 'no_code', 'no_rate', 'no_ip', 'kept']) o(outcome) LEFT JOIN judged USING (outcome)
GROUP BY outcome
"""
