"""Retrain on corrected labels and promote the new model only if it performs better on the latest clicks.

The output directory holds the serving `model`. The job adds `labelled_clicks`, `unmatched_reports`, the
`candidate` model and a `comparison` of the two models.
"""

import functools
import logging
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from installcast.concurrency import run_concurrently
from installcast.jobs.labels import LabelledClickTable
from installcast.jobs.train import model_path
from installcast.ml.click_model import ClickModel
from installcast.ml.experiments import split_at
from installcast.ml.logistic import DEFAULT_FIT, FitOptions
from installcast.operators.metrics import to_outcome_counts, summarize
from installcast.schema import CLICK_COLUMNS
from installcast.sources.scratch import scratch_scope
from installcast.sources.tables import create_parameter_table, write_table

logger = logging.getLogger(__name__)

_EMPTY_METRICS = {"n_rows": 0, "n_positive": 0, "log_loss": None, "auc": None}
_COMPARISON_SCHEMA = "model_name string, n_rows bigint, n_positive bigint, log_loss double, auc double, is_serving boolean"


def retrain(
    click_log: DataFrame,
    reports: DataFrame,
    output: str,
    cutoff: datetime,
    options: FitOptions = DEFAULT_FIT,
) -> DataFrame:
    """Merge label reports, fit a candidate on the clicks before `cutoff`, and evaluate it on the rest.

    The candidate replaces the current model only if its log loss is strictly lower. Publishing is atomic,
    so a complete model is served even if the job is interrupted. Returns one row of metrics per model.
    """
    spark = click_log.sparkSession
    with scratch_scope(spark):
        current = ClickModel.load(spark, model_path(output))
        labelled_clicks = LabelledClickTable(spark, output, click_log.schema.toDDL())
        labelled_clicks.store(click_log)
        labelled_clicks.merge(reports)
        training, holdout = split_at(
            labelled_clicks.read().select(*CLICK_COLUMNS), cutoff
        )
        candidate = ClickModel.fit(training, options)
        candidate.save(f"{output}/candidate")

        results = _compare_models({"current": current, "candidate": candidate}, holdout)
        old_loss, new_loss = (result["log_loss"] for result in results.values())
        best_model_name = (
            "candidate" if old_loss is not None and new_loss < old_loss else "current"
        )
        logger.info(
            "log loss %s now and %s retrained; the %s model serves",
            old_loss,
            new_loss,
            best_model_name,
        )
        if best_model_name == "candidate":
            candidate.save(model_path(output))
    records = [
        (name, *result.values(), name == best_model_name)
        for name, result in results.items()
    ]
    return write_table(
        create_parameter_table(spark, records, _COMPARISON_SCHEMA),
        f"{output}/comparison",
    )


def _compare_models(
    models: Mapping[str, ClickModel], clicks: DataFrame
) -> dict[str, dict]:
    """Compute each model's metrics on the labelled clicks that all models can score.

    A model's group statistics are still computed over every click it can score, as they would be in serving.
    """

    def score_model(name: str) -> DataFrame:
        scored = models[name].score(clicks)
        for other_name in models.keys() - {name}:
            scored = models[other_name].features.accepted(scored)
        return to_outcome_counts(
            scored.withColumn("model_name", lit(name)), ["model_name"]
        )

    scores = run_concurrently(
        clicks.sparkSession, *(functools.partial(score_model, name) for name in models)
    )
    summaries = summarize(
        functools.reduce(DataFrame.unionByName, scores), ["model_name"]
    ).collect()
    metrics_by_model = {
        row.model_name: {metric: row[metric] for metric in _EMPTY_METRICS}
        for row in summaries
    }
    return {name: metrics_by_model.get(name, _EMPTY_METRICS) for name in models}
