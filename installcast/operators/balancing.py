"""Count, split and balance binary label classes. Labels other than 0 and 1 belong to neither class."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, try_divide, when

from installcast.functions.columns import explode_records
from installcast.operators.sampling import (
    DEFAULT_SEED,
    repartition_randomly,
    sample_with_replacement,
)
from installcast.schema import LABEL

logger = logging.getLogger(__name__)

BALANCING_METHODS = ("downsample", "upsample")


class EmptyClassError(ValueError):
    """Raised when the input to balancing or fitting is missing one of the two classes."""


class ClassSizes(NamedTuple):
    n_positive: int
    n_negative: int


def require_both_classes(df: DataFrame, label: str = LABEL) -> ClassSizes:
    """Return the row count of each class, raising `EmptyClassError` if either is empty."""
    sizes = ClassSizes(
        *df.agg(count_if(col(label) == 1), count_if(col(label) == 0)).first()
    )
    if not all(sizes):
        raise EmptyClassError(
            f"both classes are needed, but {label} is 1 in {sizes.n_positive} rows "
            f"and 0 in {sizes.n_negative}"
        )
    return sizes


def class_shares(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Return the count and share of each label present (0, 1 or null), and the positive/negative ratio."""
    sizes = {value: count_if(col(label).eqNullSafe(value)) for value in (0, 1, None)}
    ratio = try_divide(sizes[1], sizes[0])
    records = [
        {
            label: value,
            "n_rows": size,
            "share": try_divide(size, count("*")),
            "class_ratio": ratio,
        }
        for value, size in sizes.items()
    ]
    return df.agg(explode_records(records)).filter(col("n_rows") > 0)


def filter_by_label(df: DataFrame, *values: int, label: str = LABEL) -> DataFrame:
    """Return the rows whose label is in `values`."""
    return df.filter(col(label).isin(*values))


def with_class_name(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Keep the rows labelled 0 or 1 and add a `class_name` column of "negative" or "positive"."""
    class_name = when(col(label) == 1, "positive").otherwise("negative")
    return filter_by_label(df, 0, 1, label=label).withColumn("class_name", class_name)


def balance(
    df: DataFrame,
    method: str = "downsample",
    seed: int = DEFAULT_SEED,
    label: str = LABEL,
    mixed: bool = True,
    unique_by: Sequence[str] = (),
) -> DataFrame:
    """Resample one class with replacement to roughly the size of the other, which is kept in full.

    "downsample" resamples the negatives and "upsample" the positives. If `mixed` is set, the output is
    randomly shuffled; full-batch training can skip that shuffle. See `sample_with_replacement`
    for `unique_by`.
    """
    if method not in BALANCING_METHODS:
        raise ValueError(
            f"unknown method {method!r}; choose from {list(BALANCING_METHODS)}"
        )
    n_positive, n_negative = require_both_classes(df, label)
    logger.info(
        "balancing %d positive and %d negative rows: %s", n_positive, n_negative, method
    )
    exempt_label, fraction = (
        (1, n_positive / n_negative)
        if method == "downsample"
        else (0, n_negative / n_positive)
    )
    labelled_df = filter_by_label(df, 0, 1, label=label)
    balanced_df = sample_with_replacement(
        labelled_df, fraction, seed, unique_by, exempt=col(label) == exempt_label
    )
    return repartition_randomly(balanced_df, seed) if mixed else balanced_df
