"""A model that uses only the four rate features. Unlike `ClickModel`, it scores each click independently."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from installcast.ml.feature_set import RATE_FEATURES, get_feature_slots
from installcast.ml.learned_rates import LearnedRates
from installcast.ml.logistic import LogisticModel
from installcast.operators.metrics import DEFAULT_THRESHOLD
from installcast.sources.published import resolve_published_path, publishing


@dataclass(frozen=True)
class RateModel:
    """Fitted rates and a logistic regression model that uses them as its only features."""

    rates: LearnedRates
    classifier: LogisticModel

    def __post_init__(self):
        if extra_features := [
            name for name in self.classifier.weights if name not in RATE_FEATURES
        ]:
            raise ValueError(
                f"the model must score from the rates alone, but it also weighs {extra_features}"
            )

    @classmethod
    def from_catalog(
        cls, clicks: DataFrame, catalog: DataFrame, name: str
    ) -> "RateModel":
        """Fit rates on labelled clicks and load the weights of model `name` from the catalog."""
        return cls(
            LearnedRates.fit(clicks),
            LogisticModel.from_catalog(catalog, name, get_feature_slots(RATE_FEATURES)),
        )

    def score(
        self, clicks: DataFrame, threshold: float = DEFAULT_THRESHOLD
    ) -> DataFrame:
        """Add `probability` and `prediction` to every click. Both are null if any of its codes has no rate."""
        return self.classifier.score(self.rates.attach_to(clicks), threshold).drop(
            *RATE_FEATURES
        )

    def save(self, path: str) -> None:
        """Publish rates and weights under `path`. Readers see the previous version until both are written."""
        spark = self.rates.table.sparkSession
        with publishing(spark, path) as folder:
            self.rates.save(folder)
            self.classifier.save(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RateModel":
        folder = resolve_published_path(spark, path)
        return cls(LearnedRates.load(spark, folder), LogisticModel.load(spark, folder))
