"""Exact column profiling. Results are reported per `column_name`."""

import itertools
import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_distinct,
    create_map,
    desc,
    floor,
    isnotnull,
    lit,
    stddev_samp,
    struct,
    when,
)
from pyspark.sql.types import IntegralType, StructField

from installcast.functions.columns import named, explode_records
from installcast.operators.cleaning import nan_as_null
from installcast.operators.ordering import running_totals, slice_by_value, top_per_group
from installcast.sources.tables import create_parameter_table

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

_BINS_SCHEMA = "column_name string, bin int, bin_low double, bin_high double"


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute `n_rows` per column and non-null `value` in one scan. The columns must share a common type."""
    values_df = df.unpivot([], list(columns), "column_name", "value").filter(
        isnotnull("value")
    )
    return values_df.groupBy("column_name", "value").agg(count("*").alias("n_rows"))


def head(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first `n` rows sorted by `order_by`, since a DataFrame has no inherent order."""
    return df.orderBy(*order_by).limit(n)


def completeness(df: DataFrame) -> DataFrame:
    """Return each column's ordinal position, data type, row count and non-null count."""
    records = [
        {
            "column_name": field.name,
            "ordinal": ordinal,
            "data_type": field.dataType.simpleString(),
            "n_rows": count("*"),
            "n_non_null": count(named(field.name)),
        }
        for ordinal, field in enumerate(df.schema)
    ]
    return df.agg(explode_records(records))


def cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the distinct values in each column, treating null as a value."""
    records = []
    for name in columns:
        has_null = count(name) < count("*")
        n_unique = count_distinct(name) + has_null.cast("int")
        records.append(
            {"column_name": name, "n_unique": n_unique, "has_null": has_null}
        )
    return df.agg(explode_records(records))


def most_frequent_values(df: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """Return each column's most frequent non-null values, up to its limit. Ties go to the smaller value."""
    counts_df = value_counts(df, list(limits))
    top_df = top_per_group(
        counts_df, ["column_name"], [desc("n_rows"), "value"], max(limits.values())
    )
    limit_by_column = create_map(
        *(lit(item) for pair in limits.items() for item in pair)
    )
    limited_df = top_df.filter(col("place") <= limit_by_column[col("column_name")])
    return limited_df.select("column_name", "place", "value", "n_rows")


def quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles for each non-empty numeric column.

    Spark's `percentile` collects all distinct values in one task. This keeps them distributed and uses
    a cumulative count to find the values at the target ranks.
    """
    sliced_df = slice_by_value(value_counts(nan_as_null(df, columns), columns), "value")
    cumulative_df = running_totals(sliced_df, ["column_name"], "value", ["n_rows"])
    quantile_exprs = [
        _quantile(probability).alias(name)
        for name, probability in probabilities.items()
    ]
    return cumulative_df.groupBy("column_name").agg(*quantile_exprs)


def _quantile(probability: float) -> Column:
    def value_at(index: Column) -> Column:
        return F.min(when(col("n_rows_running") > index, col("value"))).cast("double")

    position = (col("n_rows_total") - 1) * float(probability)
    low = value_at(floor(position))
    high = value_at(ceil(position))
    return when(low == high, low).otherwise(
        low + (high - low) * F.max(position - floor(position))
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of numeric columns."""
    records = [
        {
            "column_name": name,
            "n_values": count(name),
            "mean": avg(name),
            "std": stddev_samp(name),
            "min_value": F.min(name).cast("double"),
            "max_value": F.max(name).cast("double"),
        }
        for name in columns
    ]
    stats_df = nan_as_null(df, columns).agg(explode_records(records))
    summary_df = stats_df.join(quantiles(df, columns, QUARTILES), "column_name", "left")
    return summary_df.select(
        "column_name", "n_values", "mean", "std", "min_value", *QUARTILES, "max_value"
    )


def histogram(df: DataFrame, columns: Sequence[str], n_bins: int = 10) -> DataFrame:
    """Count values in equal-width bins between the min and max of each non-empty numeric column.

    Each bin includes its lower edge, and the last also includes its upper edge. A constant column spans
    its value +/- 0.5. Edges are exact fractions, so rounding cannot put a value in the wrong bin.
    """
    if n_bins < 1:
        raise ValueError(f"a histogram needs at least one bin, got {n_bins}")
    cleaned_df = nan_as_null(df, columns)
    ranges = cleaned_df.agg(
        *(struct(F.min(name), F.max(name)) for name in columns)
    ).first()
    edges = {
        name: _bin_edges(name, *bounds, n_bins)
        for name, bounds in zip(columns, ranges, strict=True)
    }

    binned_df = cleaned_df.withColumns(
        {name: _bin_index(df.schema[name], edges[name]) for name in columns}
    )
    counts_df = value_counts(binned_df, columns).toDF("column_name", "bin", "n_values")
    bins = [
        (name, index, float(low), float(high))
        for name in columns
        for index, (low, high) in enumerate(itertools.pairwise(edges[name]))
    ]
    all_bins_df = create_parameter_table(df.sparkSession, bins, _BINS_SCHEMA)
    return all_bins_df.join(counts_df, ["column_name", "bin"], "left").fillna(
        0, ["n_values"]
    )


def _bin_edges(
    name: str, low: float | None, high: float | None, n_bins: int
) -> list[Fraction]:
    if low is None:
        return []
    if math.isinf(low) or math.isinf(high):
        raise ValueError(f"{name} has infinite values, so it has no equal-width bins")
    margin = Fraction(1, 2) if low == high else 0
    start = Fraction(low) - margin
    end = Fraction(high) + margin
    return [start + (end - start) * index / n_bins for index in range(n_bins + 1)]


def _bin_index(field: StructField, edges: Sequence[Fraction]) -> Column:
    """Return the index of the last bin whose lower edge, rounded up to the column's type, is <= the value."""
    round_up = (
        math.ceil if isinstance(field.dataType, IntegralType) else _ceil_to_double
    )
    value = col(field.name)
    bin_expr = lit(None).cast("int")
    for index, edge in enumerate(edges[:-1]):
        bin_expr = when(value >= round_up(edge), index).otherwise(bin_expr)
    return bin_expr


def _ceil_to_double(edge: Fraction) -> float:
    nearest = float(edge)
    return nearest if nearest >= edge else math.nextafter(nearest, math.inf)
