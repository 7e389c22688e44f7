"""Precompute the rates, calendar ranges and hot IPs for feature building in one scan and one small shuffle."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, isnotnull, when, zeroifnull

from installcast.concurrency import run_concurrently
from installcast.functions.columns import sum_if
from installcast.functions.rates import label_counts, weighted_rate
from installcast.ml.blocks import with_calendar
from installcast.ml.feature_set import CALENDAR_FEATURES
from installcast.ml.learned_rates import LearnedRates
from installcast.operators.rates import estimate_rate_table_bytes
from installcast.operators.scaling import Range
from installcast.operators.skew import (
    HotKeys,
    find_hot_keys_in_sample,
    sampled_key_hash,
)
from installcast.schema import CATEGORY_COLUMNS, IP, LABEL
from installcast.sources.scratch import stage_measured


class FirstPass(NamedTuple):
    """`has_rates` is `rates.covers_own_click()`, or None if the rates are too large to broadcast."""

    rates: LearnedRates
    has_rates: Column | None
    calendar_ranges: dict[str, Range]
    hot_origins: HotKeys


def first_pass(clicks: DataFrame) -> FirstPass:
    """Aggregate the clicks with a timestamp by each of the four category columns and by a sampled IP hash."""
    calendar_df = with_calendar(clicks).withColumn(
        "_probe", sampled_key_hash(clicks.sparkSession, [IP])
    )
    keys = [*CATEGORY_COLUMNS, "_probe"]
    range_aggs = {
        f"{fn.__name__}_{name}": (fn, name)
        for name in CALENDAR_FEATURES
        for fn in (F.min, F.max)
    }
    grouped_df = calendar_df.groupingSets([[key] for key in keys], *keys).agg(
        count("*").alias("count"),
        *label_counts(LABEL),
        *(fn(name).alias(alias) for alias, (fn, name) in range_aggs.items()),
    )
    summary_df = grouped_df.select(
        coalesce(*(when(isnotnull(key), key) for key in CATEGORY_COLUMNS)).alias(
            "key_name"
        ),
        coalesce(*CATEGORY_COLUMNS).alias("code"),
        weighted_rate().alias("rate"),
        "_probe",
        "count",
        *range_aggs,
    )
    staged_df, [n_bytes, n_grouped, n_sampled, *extrema] = stage_measured(
        summary_df,
        "first-pass",
        estimate_rate_table_bytes(summary_df),
        zeroifnull(F.sum("count")),
        sum_if(isnotnull("_probe"), "count"),
        *(fn(alias) for alias, (fn, _) in range_aggs.items()),
    )

    rates = LearnedRates(
        staged_df.filter(isnotnull("code")).select("key_name", "code", "rate"), n_bytes
    )
    has_rates, hot_ips = run_concurrently(
        clicks.sparkSession,
        lambda: rates.covers_own_click() if rates.fit_broadcast else None,
        lambda: find_hot_keys_in_sample(
            staged_df.select("_probe", "count").dropna(), [IP], n_sampled
        ),
    )
    bounds = zip(CALENDAR_FEATURES, extrema[::2], extrema[1::2], strict=True)
    ranges = {
        name: Range.of(n_grouped // len(keys), low, high) for name, low, high in bounds
    }
    return FirstPass(rates, has_rates, ranges, hot_ips)
