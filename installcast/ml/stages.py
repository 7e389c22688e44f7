"""MLlib wrappers for the operators, which can be used and saved in a `Pipeline` with built-in stages."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasHandleInvalid, HasInputCol, HasOutputCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from installcast.functions.rates import SATURATION
from installcast.functions.timeparts import CALENDAR_PARTS, calendar_parts
from installcast.ml.feature_set import FEATURES
from installcast.ml.features import FeatureModel, fit_features
from installcast.operators.group_stats import GroupStats, as_names, attach_group_stats
from installcast.operators.rates import attach_group_rate
from installcast.operators.vectors import pack


def _to_names(value: str | Sequence[str]) -> list[str]:
    return TypeConverters.toListString(as_names(value))


def _to_entries(entries: Sequence[GroupStats | Mapping]) -> list[dict]:
    """Validate the entries and convert them to plain dictionaries that MLlib can serialize."""
    return [
        asdict(entry if isinstance(entry, GroupStats) else GroupStats(**entry))
        for entry in entries
    ]


class _PersistableStage(
    Transformer, HasInputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Base class for stages whose only state is their params."""

    def setParams(self, **kwargs):
        return self._set(**kwargs)


class _GroupedStage(_PersistableStage):
    groupByCols = Param(
        Params._dummy(), "groupByCols", "the key columns of a group", _to_names
    )
    colocateBy = Param(
        Params._dummy(),
        "colocateBy",
        "keys with very many values, to shuffle the rows by",
        _to_names,
    )

    def __init__(self):
        super().__init__()
        self._setDefault(colocateBy=[])


class CalendarParts(_PersistableStage):
    """Appends the seven calendar parts of the timestamp in `inputCol`."""

    @keyword_only
    def __init__(self, *, inputCol=None):
        super().__init__()
        self.setParams(**self._input_kwargs)

    def getOutputCols(self) -> list[str]:
        return list(CALENDAR_PARTS)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(calendar_parts(self.getInputCol()))


class WeightedRate(_GroupedStage, HasOutputCol):
    """Appends the confidence-weighted mean of the label `inputCol` in each row's group."""

    saturation = Param(
        Params._dummy(),
        "saturation",
        "the number of labels that gives full confidence",
        TypeConverters.toInt,
    )

    @keyword_only
    def __init__(
        self,
        *,
        inputCol=None,
        groupByCols=None,
        outputCol=None,
        colocateBy=None,
        saturation=None
    ):
        super().__init__()
        self._setDefault(saturation=SATURATION)
        self.setParams(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return attach_group_rate(
            dataset,
            label=self.getInputCol(),
            keys=self.getOrDefault(self.groupByCols),
            output=self.getOutputCol(),
            colocate_by=self.getOrDefault(self.colocateBy),
            saturation=self.getOrDefault(self.saturation),
        )


class GroupStatistics(_GroupedStage):
    """Appends statistics of `inputCol` in each row's group, as `<prefix>_<statistic>`."""

    prefix = Param(
        Params._dummy(),
        "prefix",
        "the start of the output names",
        TypeConverters.toString,
    )
    statistics = Param(
        Params._dummy(),
        "statistics",
        "any of count, sum, mean, var, distinct and nunique",
        _to_names,
    )

    @keyword_only
    def __init__(
        self,
        *,
        inputCol=None,
        groupByCols=None,
        prefix=None,
        statistics=None,
        colocateBy=None
    ):
        super().__init__()
        self.setParams(**self._input_kwargs)

    def getOutputCols(self) -> list[str]:
        return list(self._spec().outputs)

    def _spec(self) -> GroupStats:
        return GroupStats(
            *map(self.getOrDefault, ("prefix", "inputCol", "groupByCols", "statistics"))
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return attach_group_stats(
            dataset, [self._spec()], self.getOrDefault(self.colocateBy)
        )


class GroupStatisticsBlock(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Appends group statistics for a list of `entries`, each a `GroupStats` or a dictionary of its fields.

    Results match computing each entry separately, but entries whose keys include `colocateBy` share one
    shuffle, and the rest share one scan per column type. Unknown statistics are rejected when set.
    """

    entries = Param(
        Params._dummy(),
        "entries",
        "prefix, column, keys and statistics of each",
        _to_entries,
    )
    colocateBy = _GroupedStage.colocateBy

    @keyword_only
    def __init__(self, *, entries=None, colocateBy=None):
        super().__init__()
        self._setDefault(entries=[], colocateBy=[])
        self._set(**self._input_kwargs)

    def getOutputCols(self) -> list[str]:
        return [name for spec in self._specs() for name in spec.outputs]

    def _specs(self) -> list[GroupStats]:
        return [GroupStats(**entry) for entry in self.getOrDefault(self.entries)]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return attach_group_stats(
            dataset, self._specs(), self.getOrDefault(self.colocateBy)
        )


class _FeaturizerParams(HasOutputCol, HasHandleInvalid):
    def __init__(self):
        super().__init__()
        self._setDefault(outputCol="features", handleInvalid="skip")


class ClickFeaturizer(
    Estimator, _FeaturizerParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Fits the 29 click features. `handleInvalid` ("skip" or "error") applies to clicks with no origin."""

    @keyword_only
    def __init__(self, *, outputCol=None, handleInvalid=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "ClickFeaturizerModel":
        return self._copyValues(
            ClickFeaturizerModel(fit_features(dataset, self.getHandleInvalid()))
        )


class ClickFeaturizerModel(Model, _FeaturizerParams, MLReadable, MLWritable):
    """Appends the 29 click features as one MLlib vector, and drops clicks that cannot be featurized."""

    def __init__(self, fitted: FeatureModel | None = None):
        super().__init__()
        self.fitted = fitted

    def _transform(self, dataset: DataFrame) -> DataFrame:
        output_col = self.getOutputCol()
        assembled_df = pack(
            self.fitted.transform(dataset, self.getHandleInvalid()),
            FEATURES,
            output_col,
        )
        return assembled_df.withColumn(output_col, array_to_vector(col(output_col)))

    def write(self) -> "_FeaturizerWriter":
        return _FeaturizerWriter(self)

    @classmethod
    def read(cls) -> "_FeaturizerReader":
        return _FeaturizerReader(cls)


class _FeaturizerWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.fitted.write(path)


class _FeaturizerReader(DefaultParamsReader):
    def load(self, path: str) -> ClickFeaturizerModel:
        stage = super().load(path)
        stage.fitted = FeatureModel.load(self.sparkSession, path)
        return stage
