"""Column expression helpers shared across operators."""

import functools
import operator
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnan,
    isnotnull,
    lit,
    named_struct,
    when,
    zeroifnull,
)


def named(name: str) -> Column:
    """Reference a column by its exact name, quoted so that dots are not parsed as nested field access."""
    return col("`" + name.replace("`", "``") + "`")


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return functools.reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return functools.reduce(operator.or_, conditions)


def all_not_null(*columns: str) -> Column:
    """Check that all of the columns are non-null."""
    return all_of(map(isnotnull, columns))


def is_number(value: Column | str) -> Column:
    """Check that a value is neither null nor NaN. The result is never null."""
    return isnotnull(value) & ~isnan(value)


def sum_if(condition: Column, name: str) -> Column:
    """Sum a column over the rows matching a condition, returning 0 if none match."""
    return zeroifnull(F.sum(when(condition, col(name))))


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Explode records into one row each. A record maps output column names to columns or literals.

    When the records contain aggregates, this builds a report in a single pass over the table, and every
    report row is emitted even if the table is empty.
    """
    structs = (
        named_struct(*(lit(part) for field in record.items() for part in field))
        for record in records
    )
    return inline(array(*structs))
