"""End-to-end training and scoring jobs that write to an output directory.

Training writes `model`, `report` and optionally `features`. Scoring writes `scores`.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from installcast.concurrency import run_concurrently
from installcast.functions.columns import named
from installcast.jobs.export import balanced_sample, write_features
from installcast.jobs.ingest import read_clicks
from installcast.ml.click_model import ClickModel
from installcast.ml.feature_set import FEATURES
from installcast.ml.features import FeatureModel, build_features
from installcast.ml.logistic import DEFAULT_FIT, FitOptions, fit_logistic
from installcast.operators.metrics import (
    DEFAULT_THRESHOLD,
    label_report,
    to_outcome_counts,
)
from installcast.operators.sampling import DEFAULT_SEED
from installcast.schema import (
    CLICK_ID,
    CLICK_TIME,
    CODE_COLUMNS,
    LABEL,
    PREDICTION,
    PROBABILITY,
)
from installcast.sources.scratch import scratch_scope
from installcast.sources.tables import write_table


@dataclass(frozen=True)
class TrainingOptions:
    """`balancing` is "downsample", "upsample" or None. `on_null_ip` is "skip" or "error"."""

    balancing: str | None = "downsample"
    seed: int = DEFAULT_SEED
    fit: FitOptions = DEFAULT_FIT
    threshold: float = DEFAULT_THRESHOLD
    on_null_ip: str = "skip"
    store_features: bool = False


def model_path(output: str) -> str:
    return f"{output}/model"


def train(clicks: DataFrame, output: str, options: TrainingOptions) -> DataFrame:
    """Balance the classes, build features, fit and save the model, and return per-label metrics.

    The metrics are optimistic: they are computed on the training rows, whose rate features include their
    own labels (target leakage). Use `experiments.score_holdout` to estimate performance on unseen clicks.
    """
    with scratch_scope(clicks.sparkSession):
        if options.balancing:
            clicks = balanced_sample(clicks, options.balancing, options.seed)
        passthrough_columns = clicks.columns if options.store_features else [LABEL]
        feature_model, features_df = build_features(
            clicks, options.on_null_ip, passthrough_columns
        )
        steps = [lambda: _fit_and_report(feature_model, features_df, output, options)]
        if options.store_features:
            steps.append(lambda: write_features(features_df, output))
        return run_concurrently(clicks.sparkSession, *steps)[0]


def _fit_and_report(
    feature_model: FeatureModel,
    features_df: DataFrame,
    output: str,
    options: TrainingOptions,
) -> DataFrame:
    classifier = fit_logistic(features_df, FEATURES, options.fit)
    scores = to_outcome_counts(classifier.score(features_df))
    report, _ = run_concurrently(
        features_df.sparkSession,
        lambda: write_table(
            label_report(scores, threshold=options.threshold), f"{output}/report"
        ),
        lambda: ClickModel(feature_model, classifier).save(model_path(output)),
    )
    return report


def train_on_files(
    spark: SparkSession,
    input_path: str,
    output: str,
    options: TrainingOptions,
    input_format: str = "csv",
) -> DataFrame:
    """Run `train` on the clicks at `input_path`. See `read_clicks` for the supported formats."""
    return train(read_clicks(spark, input_path, output, input_format), output, options)


def publish_model(
    clicks: DataFrame, output: str, options: FitOptions = DEFAULT_FIT
) -> str:
    """Fit and save a model without class balancing or a report. Returns the model path."""
    with scratch_scope(clicks.sparkSession):
        ClickModel.fit(clicks, options).save(model_path(output))
    return model_path(output)


def publish_catalogued(
    click_log: DataFrame, catalog: DataFrame, name: str, output: str
) -> str:
    """Save the catalog weights `name` with the rates and ranges from `click_log`. Returns the model path."""
    with scratch_scope(click_log.sparkSession):
        ClickModel.from_catalog(click_log, catalog, name).save(model_path(output))
    return model_path(output)


def score_clicks(
    clicks: DataFrame, model_dir: str, output: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Score clicks using only the model saved at `model_dir`, producing one row per click.

    Rows are identified by `click_id`. If that column is missing, all input columns are passed through instead.
    """
    score_columns = ["scored", PROBABILITY, PREDICTION]
    has_id = CLICK_ID in clicks.columns
    input_df = (
        clicks.select(CLICK_ID, *CODE_COLUMNS, CLICK_TIME)
        if has_id
        else clicks.drop(*score_columns)
    )
    with scratch_scope(clicks.sparkSession):
        scores = ClickModel.load(clicks.sparkSession, model_dir).score_all(
            input_df, threshold
        )
        passthrough_columns = [CLICK_ID] if has_id else input_df.columns
        return write_table(
            scores.select(*map(named, passthrough_columns), *score_columns),
            f"{output}/scores",
        )


def score_files(
    spark: SparkSession,
    model_dir: str,
    input_path: str,
    output: str,
    input_format: str = "csv",
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Run `score_clicks` on the clicks at `input_path`. Valid rows from CSV exports keep their `file_name`."""
    clicks = read_clicks(spark, input_path, output, input_format, with_file_name=True)
    return score_clicks(clicks, model_dir, output, threshold)
