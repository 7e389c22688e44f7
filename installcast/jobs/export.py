"""Export jobs for features, rates, sketches and classes. Reruns overwrite the previous output."""

from pyspark.sql import DataFrame, SparkSession

from installcast.functions.columns import named
from installcast.jobs.ingest import read_clicks
from installcast.ml.feature_set import FEATURES
from installcast.ml.features import build_features
from installcast.operators.balancing import balance, with_class_name, filter_by_label
from installcast.operators.rates import build_rate_table
from installcast.operators.sampling import DEFAULT_SEED
from installcast.operators.sketches import build_daily_reach_sketches
from installcast.operators.vectors import pack, unpack
from installcast.schema import CLICK_TIME, IP
from installcast.sources.scratch import scratch_scope, stage
from installcast.sources.tables import write_table


def write_features(features: DataFrame, output: str) -> DataFrame:
    """Write feature rows to `<output>/features`, packing the 29 features into one ordered array.

    Returns the written rows, unpacked to one column per feature.
    """
    return unpack(write_table(pack(features, FEATURES), f"{output}/features"), FEATURES)


def export_features(
    spark: SparkSession,
    input_path: str,
    output: str,
    on_null_ip: str = "skip",
    input_format: str = "parquet",
) -> DataFrame:
    """Export every valid click at `input_path` with its features. `on_null_ip` is "skip" or "error"."""
    with scratch_scope(spark):
        _, features = build_features(
            read_clicks(spark, input_path, output, input_format), on_null_ip
        )
        return write_features(features, output)


def balanced_sample(clicks: DataFrame, method: str, seed: int) -> DataFrame:
    """Return a class-balanced sample, materialized once because building features scans it several times."""
    sample = balance(clicks, method, seed, mixed=False)
    if method == "upsample":
        # Stage only the positives: the negatives are unchanged and make up nearly all of the log.
        return stage(filter_by_label(sample, 1), "drawn-clicks").unionByName(
            filter_by_label(clicks, 0)
        )
    return stage(sample, "balanced-clicks")


def export_balanced_features(
    clicks: DataFrame,
    output: str,
    method: str = "downsample",
    seed: int = DEFAULT_SEED,
    on_null_ip: str = "skip",
) -> DataFrame:
    """Export the training set: balance the classes, then compute features on the balanced sample.

    Returns the full sample. Rejected rows are included with null features but are not written.
    """
    sample = balanced_sample(clicks, method, seed)
    model, features = build_features(sample, on_null_ip)
    return write_features(features, output).unionByName(
        model.rejected(sample), allowMissingColumns=True
    )


def export_rates(clicks: DataFrame, output: str) -> DataFrame:
    """Write the rates per app, device, OS and channel to `<output>/rates`, for use by `LearnedRates`."""
    return write_table(build_rate_table(clicks), f"{output}/rates")


def export_reach_sketches(clicks: DataFrame, output: str) -> DataFrame:
    """Write a distinct-IP sketch per app and date to `<output>/reach`, for use by `estimate_reach`."""
    return write_table(
        build_daily_reach_sketches(clicks, "app", IP, CLICK_TIME), f"{output}/reach"
    )


def export_classes(clicks: DataFrame, output: str) -> DataFrame:
    """Write positive and negative clicks to `<output>/classes`, partitioned by class."""
    written_df = write_table(
        with_class_name(clicks), f"{output}/classes", partition_by=["class_name"]
    )
    return written_df.select("class_name", *map(named, clicks.columns))
