"""Missing value handling. Both null and NaN count as missing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull, lit, nanvl, raise_error, when
from pyspark.sql.types import DoubleType, FloatType, NumericType

from installcast.functions.columns import all_of, is_number

INVALID_POLICIES = ("skip", "error")


def _can_be_nan(rows: DataFrame, name: str) -> bool:
    return isinstance(rows.schema[name].dataType, FloatType | DoubleType)


def nan_as_null(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NaN with null in the given columns, so that aggregates skip it."""
    float_cols = [name for name in columns if _can_be_nan(rows, name)]
    return rows.withColumns({name: nanvl(name, lit(None)) for name in float_cols})


def fill_missing(
    rows: DataFrame, columns: Sequence[str], value: float = 0
) -> DataFrame:
    """Fill missing values in the given numeric columns, preserving their types.

    Columns must be listed explicitly, because filling a key column would merge its nulls with a real key.
    """
    if non_numeric_cols := [
        name
        for name in columns
        if not isinstance(rows.schema[name].dataType, NumericType)
    ]:
        raise TypeError(f"only numeric columns can be filled, not {non_numeric_cols}")
    return rows.fillna(value, list(columns))


def filter_valid(
    rows: DataFrame, is_valid: Column, on_invalid: str, error_message: str
) -> DataFrame:
    """Keep the rows where `is_valid` is true.

    Invalid rows are dropped if `on_invalid` is "skip". If it is "error", the first invalid row fails the
    job with `error_message`.
    """
    if on_invalid not in INVALID_POLICIES:
        raise ValueError(
            f"unknown policy {on_invalid!r}; choose from {list(INVALID_POLICIES)}"
        )
    if on_invalid == "skip":
        return rows.filter(is_valid)
    return rows.filter(when(is_valid, True).otherwise(raise_error(error_message)))


def keep_complete(
    rows: DataFrame, columns: Sequence[str], on_invalid: str = "skip"
) -> DataFrame:
    """Keep the rows with no missing values in `columns`; see `filter_valid` for `on_invalid`."""
    is_complete = all_of(
        is_number(name) if _can_be_nan(rows, name) else isnotnull(name)
        for name in columns
    )
    error_message = f"a row lacks a value in one of the columns {', '.join(columns)}"
    return filter_valid(rows, is_complete, on_invalid, error_message)
