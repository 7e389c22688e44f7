"""Target encoding with confidence-weighted label rates per category code.

Fitting and applying are separate steps, so rates fitted on labelled clicks can be joined to unlabelled ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, zeroifnull

from installcast.functions.columns import all_not_null
from installcast.functions.rates import (
    SATURATION,
    confidence,
    label_counts,
    weighted_rate,
)
from installcast.functions.timeparts import date_of
from installcast.operators.group_stats import GroupStats, attach_group_stats
from installcast.operators.lookup import Lookup, size_in_bytes
from installcast.schema import CATEGORY_COLUMNS, CLICK_DATE, CLICK_TIME, LABEL


def rate_column(key: str) -> str:
    """Return the name of the rate feature column for `key`."""
    return f"cond_{key}"


def unpivot_codes(df: DataFrame, keys: Sequence[str], *id_columns: str) -> DataFrame:
    """Unpivot the key columns into `key_name` and `code`, dropping null codes."""
    return df.unpivot(list(id_columns), list(keys), "key_name", "code").filter(
        isnotnull("code")
    )


def with_rate(counts_df: DataFrame, saturation: int = SATURATION) -> DataFrame:
    """Add `confidence` and `rate` columns computed from `n_labels` and `n_positive`."""
    return counts_df.withColumns(
        {
            "confidence": confidence(saturation=saturation),
            "rate": weighted_rate(saturation=saturation),
        }
    )


def build_rate_table(
    df: DataFrame,
    keys: Sequence[str] = CATEGORY_COLUMNS,
    label: str = LABEL,
    saturation: int = SATURATION,
) -> DataFrame:
    """Compute label counts, confidence and rate per `key_name` and `code` in one pass (batch or streaming)."""
    counts_df = (
        unpivot_codes(df, keys, label)
        .groupBy("key_name", "code")
        .agg(*label_counts(label))
    )
    return with_rate(counts_df, saturation)


def estimate_rate_table_bytes(rates_df: DataFrame) -> Column:
    """Return an aggregate expression estimating the total in-memory size of a rate table's lookups."""
    return size_in_bytes(rates_df.select("code", "rate").schema, isnotnull("code"))


def build_rate_lookups(
    rates_df: DataFrame, n_bytes: int, keys: Sequence[str] = CATEGORY_COLUMNS
) -> list[Lookup]:
    """Split a materialized rate table into one lookup per key for `lookup.join_lookups`.

    `n_bytes` is the table's size from `estimate_rate_table_bytes`.
    """
    lookups = []
    for key in keys:
        lookup_df = (
            rates_df.filter(col("key_name") == key)
            .select("code", "rate")
            .toDF(key, rate_column(key))
        )
        lookups.append(Lookup(lookup_df, (key,), n_bytes))
    return lookups


def attach_group_rate(
    df: DataFrame,
    label: str,
    keys: str | Sequence[str],
    output: str,
    colocate_by: str | Sequence[str] = (),
    saturation: int = SATURATION,
) -> DataFrame:
    """Add the weighted rate of each row's group. Composite keys are supported.

    The rate includes the row's own label. See `attach_group_stats` for `colocate_by`.
    """
    spec = GroupStats("_label", label, keys, ("count", "sum"))
    with_counts_df = attach_group_stats(df, [spec], colocate_by)
    return with_counts_df.withColumn(
        output, weighted_rate(*spec.outputs, saturation)
    ).drop(*spec.outputs)


def compute_prior_rates(
    df: DataFrame, key: str, time_column: str = CLICK_TIME, label: str = LABEL
) -> DataFrame:
    """Compute the rate per code and date from earlier dates only, avoiding same-day label leakage.

    The window runs over daily aggregates, so each code has at most one row per date.
    """
    daily_df = (
        df.filter(all_not_null(key, time_column))
        .groupBy(key, date_of(time_column).alias(CLICK_DATE))
        .agg(count("*").alias("n_clicks"), *label_counts(label))
    )
    prior_window = (
        Window.partitionBy(key)
        .orderBy(CLICK_DATE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_counts = {
        name: zeroifnull(F.sum(name).over(prior_window))
        for name in ("n_labels", "n_positive")
    }
    return daily_df.withColumns(prior_counts).withColumn("prior_rate", weighted_rate())
