"""Online training of a model on the four rate features, from a stream of labelled clicks.

Each batch is scored by the model trained on earlier batches before it is used for training, which gives
an out-of-sample record of model performance (prequential evaluation).

A click's rates depend only on its four codes, so the label counts per code combination are sufficient
statistics for fitting, and only those counts are kept. After every batch, the model equals one fitted on
the full history, at a cost that scales with the number of combinations rather than the number of clicks.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from installcast.concurrency import run_concurrently
from installcast.functions.columns import all_not_null, sum_if
from installcast.ml.feature_set import RATE_FEATURES
from installcast.ml.learned_rates import LearnedRates
from installcast.ml.logistic import DEFAULT_FIT, FitOptions, fit_logistic
from installcast.ml.rate_model import RateModel
from installcast.operators.balancing import EmptyClassError, filter_by_label
from installcast.operators.metrics import to_outcome_counts, summarize
from installcast.operators.rates import unpivot_codes, with_rate
from installcast.schema import CATEGORY_COLUMNS, CLICK_ID, LABEL, PROBABILITY
from installcast.sources.scratch import stage
from installcast.sources.tables import read_if_present
from installcast.sources.versioned import KeyedTable, CommitLog
from installcast.streaming.runtime import start_foreach_batch, write_batch

logger = logging.getLogger(__name__)

_SCORES_SCHEMA = (
    "click_id bigint, is_attributed int, probability double, batch_id bigint"
)
_COUNTS_SCHEMA = "app int, device int, os int, channel int, is_attributed int, n bigint"


class OnlineModel:
    """Manages the persisted scores, label counts and models of one stream.

    A batch is complete once its model is published. Every step before that is idempotent, so the job
    can safely be stopped at any point.
    """

    def __init__(
        self, spark: SparkSession, output: str, options: FitOptions = DEFAULT_FIT
    ):
        self._spark = spark
        self._options = options
        self._scores_path = f"{output}/batch_scores"
        self._models_path = f"{output}/models"
        self._published = CommitLog(spark, f"{self._models_path}/_ledger")
        self._counts = KeyedTable(
            spark,
            f"{output}/label_counts",
            _COUNTS_SCHEMA,
            [*CATEGORY_COLUMNS, LABEL],
            {"n": F.sum},
        )

    def start(self, clicks: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a query that runs `process` on each micro-batch."""
        projected = clicks.select(CLICK_ID, *CATEGORY_COLUMNS, LABEL)
        return start_foreach_batch(projected, self.process, self._models_path, every)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Score a batch with the current model, add its labels to the counts, and publish a new model."""
        if str(batch_id) in self._published:
            return
        labelled = filter_by_label(batch, 0, 1).select(
            *CATEGORY_COLUMNS, LABEL, lit(1).alias("n")
        )
        run_concurrently(
            self._spark,
            lambda: write_batch(self._score(batch), self._scores_path, batch_id),
            lambda: self._counts.upsert(labelled, change=str(batch_id)),
        )
        try:
            model = _fit_on_counts(
                stage(self._counts.read(), "label-counts"), self._options
            )
        except EmptyClassError as error:
            logger.warning("no model after batch %d: %s", batch_id, error)
            return
        model.save(f"{self._models_path}/{batch_id}")
        self._published.record(str(batch_id))

    def current(self) -> RateModel | None:
        """Return the latest published model, or None until both classes have been seen."""
        versions = self._published.entries()
        return (
            RateModel.load(self._spark, f"{self._models_path}/{versions[-1]}")
            if versions
            else None
        )

    def scores(self) -> DataFrame:
        """Return each click's `batch_id`, label and the probability predicted before training on that label."""
        return read_if_present(self._spark, self._scores_path, _SCORES_SCHEMA)

    def progress(self) -> DataFrame:
        """Return per-batch counts of all, evaluated (scored and labelled) and positive rows, log loss and AUC."""
        scores = self.scores()
        metrics = summarize(to_outcome_counts(scores, ["batch_id"]), ["batch_id"])
        batch_stats = (
            scores.groupBy("batch_id").count().join(metrics, "batch_id", "left")
        )
        return batch_stats.select(
            "batch_id",
            col("count").alias("n_rows"),
            zeroifnull("n_rows").alias("n_evaluated"),
            zeroifnull("n_positive").alias("n_positive"),
            "log_loss",
            "auc",
        )

    def _score(self, batch: DataFrame) -> DataFrame:
        model = self.current()
        scored = (
            model.score(batch)
            if model
            else batch.withColumn(PROBABILITY, lit(None).cast("double"))
        )
        return scored.select(CLICK_ID, LABEL, PROBABILITY)


def _fit_on_counts(counts: DataFrame, options: FitOptions) -> RateModel:
    by_code = unpivot_codes(counts, CATEGORY_COLUMNS, LABEL, "n").groupBy(
        "key_name", "code"
    )
    label_counts = by_code.agg(
        F.sum("n").alias("n_labels"), sum_if(col(LABEL) == 1, "n").alias("n_positive")
    )
    rates = LearnedRates(stage(with_rate(label_counts), "rates"))
    counts_with_rates = rates.attach_to(counts).filter(all_not_null(*RATE_FEATURES))
    training_df = stage(counts_with_rates.drop(*CATEGORY_COLUMNS), "examples")
    return RateModel(
        rates, fit_logistic(training_df, RATE_FEATURES, options, weight="n")
    )
