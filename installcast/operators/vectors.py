"""Feature vectors as arrays of doubles, which stay in generated code and which any engine can read."""

from collections.abc import Mapping, Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, get, size
from pyspark.sql.types import ArrayType, BooleanType, NumericType, StructField

from installcast.functions.columns import all_of, is_number
from installcast.operators.cleaning import filter_valid


def assemble(
    rows: DataFrame,
    columns: Sequence[str],
    output: str = "features",
    widths: Mapping[str, int] | None = None,
    on_invalid: str = "skip",
) -> DataFrame:
    """Append the values of numeric, array and MLlib vector columns, in order, as one array.

    `widths` gives the length of each array or vector column. A row is invalid if it has another
    length, a null or a NaN; `on_invalid` is "skip" to drop it or "error" to fail.
    """
    if not columns:
        raise ValueError("a vector needs at least one input column")
    slots, right_lengths = [], []
    for name in columns:
        if isinstance(rows.schema[name].dataType, NumericType | BooleanType):
            slots.append(col(name).cast("double"))
            continue
        elements = _as_array(rows.schema[name])
        if name not in (widths or {}):
            raise ValueError(f"give the length of {name} in widths")
        right_lengths.append(size(elements) == widths[name])
        slots += [get(elements, place).cast("double") for place in range(widths[name])]

    valid = all_of([*right_lengths, *map(is_number, slots)])
    complaint = f"a row has a null, a NaN or a wrong length in one of the columns {', '.join(columns)}"
    return filter_valid(rows, valid, on_invalid, complaint).withColumn(
        output, array(*slots)
    )


def _as_array(field: StructField) -> Column:
    if isinstance(field.dataType, VectorUDT):
        return vector_to_array(col(field.name))
    if isinstance(field.dataType, ArrayType):
        return col(field.name)
    raise TypeError(
        f"{field.name} is of type {field.dataType.simpleString()}, which no vector can hold"
    )


def pack(
    rows: DataFrame, columns: Sequence[str], vector: str = "features"
) -> DataFrame:
    """Replace numeric columns by one array of their values."""
    return rows.withColumn(
        vector, array(*(col(name).cast("double") for name in columns))
    ).drop(*columns)


def unpack(
    rows: DataFrame, columns: Sequence[str], vector: str = "features"
) -> DataFrame:
    """Replace an array by one column per slot: the inverse of `pack`."""
    return rows.withColumns(
        {name: get(vector, place) for place, name in enumerate(columns)}
    ).drop(vector)
