"""Min-max scaling, with fitting and applying as separate steps."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple, SupportsFloat

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from installcast.functions.columns import is_number
from installcast.operators.cleaning import nan_as_null
from installcast.sources.scratch import stage_measured


class Range(NamedTuple):
    """The min and max of a column's `n_rows` non-null values. Both are None if there are no values."""

    n_rows: int
    min_value: float | None
    max_value: float | None

    @classmethod
    def of(
        cls, n_rows: int, low: SupportsFloat | None, high: SupportsFloat | None
    ) -> "Range":
        return cls(n_rows, float(low), float(high)) if n_rows else cls(0, None, None)

    def scale(self, value: Column) -> Column:
        """Return `(x - min) / (max - min)` in double precision, or 0.5 if the fitted column was constant."""
        if self.min_value is None:
            return lit(None).cast("double")
        if self.min_value == self.max_value:
            return when(is_number(value), 0.5).otherwise(value)
        return (value - self.min_value) / (self.max_value - self.min_value)


def fit_ranges(df: DataFrame, columns: Sequence[str]) -> dict[str, Range]:
    """Compute the range of each column in one pass, ignoring null and NaN."""
    return _parse_ranges(
        columns, nan_as_null(df, columns).agg(*_range_aggregates(columns)).first()
    )


def stage_with_ranges(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, dict[str, Range]]:
    """Stage `df` and compute column ranges during the write. The columns must not contain NaN."""
    staged_df, stats = stage_measured(df, "unscaled", *_range_aggregates(columns))
    return staged_df, _parse_ranges(columns, stats)


def _range_aggregates(columns: Sequence[str]) -> list[Column]:
    return [aggregate(name) for name in columns for aggregate in (count, F.min, F.max)]


def _parse_ranges(columns: Sequence[str], stats: Sequence) -> dict[str, Range]:
    return {
        name: Range.of(*stats[3 * index : 3 * index + 3])
        for index, name in enumerate(columns)
    }


def apply_ranges(df: DataFrame, ranges: Mapping[str, Range]) -> DataFrame:
    """Scale each column by its range. Out-of-range values are not clipped, and missing values stay missing."""
    return df.withColumns(
        {name: fitted_range.scale(col(name)) for name, fitted_range in ranges.items()}
    )
