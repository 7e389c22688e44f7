"""Reports on click traffic sources and install conversion."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    collect_set,
    count,
    count_if,
    desc,
    hour,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    try_divide,
    when,
)

from installcast.functions.columns import all_not_null, explode_records, sum_if
from installcast.functions.rates import count_positives, label_counts, weighted_rate
from installcast.functions.timeparts import date_of, hour_start
from installcast.operators.lookup import Lookup, join_lookups
from installcast.operators.ordering import number_rows, top_per_group
from installcast.operators.skew import repartition_by_keys, find_hot_keys
from installcast.schema import CLICK_DATE, CLICK_TIME, HOUR_START, IP, LABEL


def rank_apps(clicks_df: DataFrame) -> DataFrame:
    """Rank all apps with labelled clicks by weighted rate. Ties go to the smaller app ID."""
    app_stats_df = (
        clicks_df.filter(isnotnull("app"))
        .groupBy("app")
        .agg(
            count("*").alias("n_clicks"),
            *label_counts(LABEL),
            F.count_distinct("channel").alias("n_channels"),
        )
        .filter(col("n_labels") > 0)
        .withColumn("rate", weighted_rate())
    )
    return number_rows(app_stats_df, [desc("rate"), "app"], "place").select(
        "app",
        col("place").cast("int"),
        "n_clicks",
        "n_labels",
        "n_positive",
        "n_channels",
        "rate",
    )


def rank_top_channels(clicks_df: DataFrame, k: int) -> DataFrame:
    """Return each app's top `k` channels by weighted rate. Ties go to the smaller channel ID."""
    grouped = clicks_df.filter(all_not_null("app", "channel", LABEL)).groupBy(
        "app", "channel"
    )
    rates_df = grouped.agg(*label_counts(LABEL)).withColumn("rate", weighted_rate())
    top_channels_df = top_per_group(rates_df, ["app"], [desc("rate"), "channel"], k)
    return top_channels_df.select(
        "app", "place", "channel", "n_labels", "n_positive", "rate"
    )


def build_ip_profiles(clicks_df: DataFrame) -> DataFrame:
    """Compute each IP's click and install counts, distinct code counts, and first and last click times.

    Clicks are repartitioned by IP into partitions of bounded size, where each IP's codes are collected.
    Hot IPs use `count_distinct` instead, which spreads them across tasks: Spark deduplicates within each
    task and then shuffles on both the IP and the value.
    """
    valid_df = clicks_df.filter(isnotnull(IP))
    hot_keys = find_hot_keys(valid_df, [IP])
    hot_df, regular_df = hot_keys.split(valid_df)
    profiles_df = _aggregate_ip_profiles(
        repartition_by_keys(regular_df, [IP], hot_keys.n_rows),
        _count_distinct_colocated,
    )
    return (
        profiles_df.unionByName(_aggregate_ip_profiles(hot_df, F.count_distinct))
        if hot_keys
        else profiles_df
    )


def _aggregate_ip_profiles(
    clicks_df: DataFrame, count_distinct: Callable[..., Column]
) -> DataFrame:
    return clicks_df.groupBy(IP).agg(
        count("*").alias("n_clicks"),
        count_positives(LABEL),
        count_distinct("app").alias("n_apps"),
        count_distinct("device").alias("n_devices"),
        count_distinct("os").alias("n_os"),
        count_distinct("channel").alias("n_channels"),
        count_distinct("device", "os").alias("n_handsets"),
        F.min(CLICK_TIME).alias("first_click"),
        F.max(CLICK_TIME).alias("last_click"),
    )


def _count_distinct_colocated(*codes: str) -> Column:
    """Count distinct values in colocated groups, avoiding the row expansion and shuffles of `count_distinct`."""
    value = (
        when(all_not_null(*codes), struct(*codes)) if len(codes) > 1 else col(*codes)
    )
    return size(collect_set(value)).cast("bigint")


def find_suspicious_ips(clicks_df: DataFrame, k: int) -> DataFrame:
    """Return each date's top `k` IPs by click count among those with labelled clicks but no installs.

    The expensive distinct counts are computed in a second pass, for the selected IPs only.
    """
    dated_df = clicks_df.filter(all_not_null(IP, CLICK_TIME)).withColumn(
        CLICK_DATE, date_of(CLICK_TIME)
    )
    daily_df = dated_df.groupBy(CLICK_DATE, IP).agg(
        count("*").alias("n_clicks"), F.max(LABEL).alias("best")
    )
    no_installs_df = daily_df.filter(col("best") == 0).drop("best")
    top_ips_df = top_per_group(no_installs_df, [CLICK_DATE], [desc("n_clicks"), IP], k)
    suspicious_clicks_df = join_lookups(
        dated_df, Lookup.build(top_ips_df, [CLICK_DATE, IP]), how="inner"
    )
    return suspicious_clicks_df.groupBy(CLICK_DATE, "place", IP, "n_clicks").agg(
        F.count_distinct(hour(CLICK_TIME)).alias("n_hours"),
        F.count_distinct("app").alias("n_apps"),
        F.count_distinct("device").alias("n_devices"),
    )


def compute_channel_quality(clicks_df: DataFrame) -> DataFrame:
    """Compute each channel's share of clicks from its top IP and from IPs that never install.

    Clicks are pre-aggregated by channel and IP before any join, which reduces a hot IP to one row per
    channel.
    """
    valid_df = clicks_df.filter(all_not_null("channel", IP))
    channel_ip_df = valid_df.groupBy("channel", IP).agg(
        count("*").alias("n"), count_positives(LABEL)
    )
    ip_installs_df = (
        clicks_df.filter(col(LABEL) == 1)
        .groupBy(IP)
        .agg(count("*").alias("n_installs"))
    )
    channel_stats_df = (
        channel_ip_df.join(ip_installs_df, IP, "left")
        .groupBy("channel")
        .agg(
            F.sum("n").alias("n_clicks"),
            F.sum("n_positive").alias("n_positive"),
            count("*").alias("n_ips"),
            F.min(struct(-col("n"), IP))[IP].alias("top_ip"),
            (F.max("n") / F.sum("n")).alias("top_ip_share"),
            (sum_if(isnull("n_installs"), "n") / F.sum("n")).alias("no_install_share"),
        )
    )
    app_counts_df = valid_df.groupBy("channel").agg(
        F.count_distinct("app").alias("n_apps")
    )
    return channel_stats_df.join(app_counts_df, "channel").select(
        "channel",
        "n_clicks",
        "n_positive",
        "n_ips",
        "n_apps",
        "top_ip",
        "top_ip_share",
        "no_install_share",
    )


def aggregate_hourly_traffic(clicks_df: DataFrame, key: str) -> DataFrame:
    """Compute the click count, distinct IP count and install rate per `key` and hourly bucket of click time."""
    return (
        clicks_df.filter(all_not_null(key, CLICK_TIME))
        .groupBy(key, hour_start(CLICK_TIME).alias(HOUR_START))
        .agg(
            count("*").alias("n_clicks"),
            F.count_distinct(IP).alias("n_ips"),
            *label_counts(LABEL),
        )
        .withColumn("positive_share", try_divide("n_positive", "n_labels"))
    )


def compute_code_coverage(
    history_df: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count, per column, the codes in `new_df` unseen in labelled `history_df` rows, and the rows using them.

    Both inputs are unioned and aggregated by code to avoid a join.
    """
    labelled_df = history_df.filter(isnotnull(LABEL)).select(
        *columns, lit(False).alias("is_new")
    )
    code_counts_df = (
        labelled_df.unionByName(new_df.select(*columns, lit(True).alias("is_new")))
        .unpivot("is_new", list(columns), "key_name", "code")
        .groupBy("key_name", "code")
        .agg(count_if("is_new").alias("n"), bool_and("is_new").alias("only_new"))
        .filter(col("n") > 0)
    )
    has_code = isnotnull("code")
    is_unseen = isnotnull("code") & col("only_new")
    records = []
    for name in columns:
        in_column = col("key_name") == name
        records.append(
            {
                "column_name": name,
                "n_rows": sum_if(in_column, "n"),
                "n_null": sum_if(in_column & ~has_code, "n"),
                "n_unseen_rows": sum_if(in_column & is_unseen, "n"),
                "n_codes": count_if(in_column & has_code),
                "n_unseen_codes": count_if(in_column & is_unseen),
            }
        )
    return code_counts_df.agg(explode_records(records))
