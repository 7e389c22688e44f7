"""Standalone builders for the three feature blocks, each fitted on its input clicks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from installcast.functions.columns import all_not_null
from installcast.functions.timeparts import calendar_parts
from installcast.ml.feature_set import (
    CALENDAR_FEATURES,
    GROUP_STATS,
    RATE_FEATURES,
    STATISTIC_FEATURES,
)
from installcast.ml.learned_rates import LearnedRates
from installcast.operators.cleaning import keep_complete
from installcast.operators.group_stats import attach_group_stats
from installcast.operators.scaling import apply_ranges, fit_ranges, stage_with_ranges
from installcast.operators.skew import HotKeys
from installcast.schema import CLICK_TIME, CODE_COLUMNS, IP


def with_calendar(clicks: DataFrame) -> DataFrame:
    """Drop clicks with a null timestamp and add the seven unscaled calendar features."""
    return clicks.filter(isnotnull(CLICK_TIME)).withColumns(calendar_parts(CLICK_TIME))


def with_group_features(clicks: DataFrame, hot_ips: HotKeys | None = None) -> DataFrame:
    """Add the 18 unscaled group statistics to every click."""
    time_cols = calendar_parts(CLICK_TIME, "dt_day", "dt_hour")
    stats_df = attach_group_stats(
        clicks.withColumns(time_cols), GROUP_STATS, colocate_by=IP, hot=hot_ips
    )
    return stats_df.drop(*(name for name in time_cols if name not in clicks.columns))


def calendar_block(clicks: DataFrame) -> DataFrame:
    """Drop clicks with a null timestamp and add the seven calendar features, min-max scaled over the rest."""
    calendar_df = with_calendar(clicks)
    return apply_ranges(calendar_df, fit_ranges(calendar_df, CALENDAR_FEATURES))


def rates_block(clicks: DataFrame) -> DataFrame:
    """Fit and add the four rate features, dropping clicks where any rate is null."""
    return (
        LearnedRates.fit(clicks).attach_to(clicks).filter(all_not_null(*RATE_FEATURES))
    )


def statistics_block(clicks: DataFrame, on_incomplete: str = "skip") -> DataFrame:
    """Add group statistics, computed and min-max scaled over the clicks with all codes and a timestamp.

    `on_incomplete` is "skip" to drop incomplete clicks, or "error" to fail on the first one.
    """
    complete_df = keep_complete(clicks, [*CODE_COLUMNS, CLICK_TIME], on_incomplete)
    return apply_ranges(
        *stage_with_ranges(with_group_features(complete_df), STATISTIC_FEATURES)
    )
