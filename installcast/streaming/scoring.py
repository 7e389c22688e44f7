"""Streaming click scoring with a model trained on the four rate features.

Only the rate features are available when a click arrives; group statistics would depend on other clicks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from installcast.ml.rate_model import RateModel
from installcast.operators.metrics import DEFAULT_THRESHOLD
from installcast.schema import CLICK_ID, PREDICTION, PROBABILITY
from installcast.sources.tables import read_if_present
from installcast.streaming.runtime import start_foreach_batch, write_batch

_SCORES_SCHEMA = "click_id bigint, probability double, prediction int"


def start_scoring(
    clicks: DataFrame,
    model: RateModel,
    output: str,
    trigger_interval: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> StreamingQuery:
    """Append each click's probability and prediction. Both are null if any of its category codes has no rate.

    Micro-batches are scored as static DataFrames, so the join strategy can adapt to each rate table's size.
    """
    path = f"{output}/scores"

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(
            model.score(batch_df, threshold).select(CLICK_ID, PROBABILITY, PREDICTION),
            path,
            batch_id,
        )

    return start_foreach_batch(clicks, score_batch, path, trigger_interval)


def read_scores(spark: SparkSession, output: str) -> DataFrame:
    return read_if_present(spark, f"{output}/scores", _SCORES_SCHEMA).drop("batch_id")
