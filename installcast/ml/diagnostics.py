"""Feature diagnostics that do not require a fitted classifier."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    stddev_samp,
    try_divide,
    when,
    zeroifnull,
)

from installcast.operators.balancing import filter_by_label
from installcast.operators.metrics import summarize
from installcast.operators.rates import build_rate_table
from installcast.schema import CATEGORY_COLUMNS, LABEL
from installcast.sources.tables import create_parameter_table


def profile_by_label(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, minimum and maximum of each feature per class."""
    long_df = filter_by_label(df, 0, 1).unpivot(
        LABEL, list(features), "feature", "value"
    )
    return long_df.groupBy("feature", col(LABEL).alias("label")).agg(
        count("value").alias("n_rows"),
        avg("value").alias("mean"),
        stddev_samp("value").alias("std"),
        F.min("value").cast("double").alias("min_value"),
        F.max("value").cast("double").alias("max_value"),
    )


def compare_features(
    train_df: DataFrame, new_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Measure the drift of each feature between the training data and `new_df`.

    `shift` is the change in the mean, in training standard deviations, and is null for a feature that was
    constant in training. `share_outside` is the fraction of new values outside the scaled range [0, 1].
    """
    combined_df = train_df.select(*features, lit(False).alias("is_new")).unionByName(
        new_df.select(*features, lit(True).alias("is_new"))
    )
    train_value = when(~col("is_new"), col("value"))
    new_value = when(col("is_new"), col("value"))
    return (
        combined_df.unpivot("is_new", list(features), "feature", "value")
        .groupBy("feature")
        .agg(
            avg(train_value).alias("training_mean"),
            stddev_samp(train_value).alias("training_std"),
            avg(new_value).alias("new_mean"),
            avg((~new_value.between(0, 1)).cast("int")).alias("share_outside"),
        )
        .withColumn(
            "shift", try_divide(col("new_mean") - col("training_mean"), "training_std")
        )
    )


def rate_baselines(
    clicks: DataFrame, keys: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Compute the ROC AUC of each key's rate as a single-feature predictor of installs.

    All clicks with the same code have the same score, so only the rate table needs to be ranked.
    """
    rates_df = build_rate_table(clicks, keys).filter(col("n_labels") > 0)
    counts_df = rates_df.withColumns(
        {
            "score": col("rate").cast("double"),
            "n_negative": col("n_labels") - col("n_positive"),
        }
    )
    keys_df = create_parameter_table(
        clicks.sparkSession, [(key,) for key in keys], "key_name string"
    )
    metrics_df = keys_df.join(summarize(counts_df, ["key_name"]), "key_name", "left")
    return metrics_df.select("key_name", zeroifnull("n_rows").alias("n_rows"), "auc")
