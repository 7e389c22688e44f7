"""Confidence-weighted rates: the positive rate, discounted for groups with few labels."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    least,
    lit,
    log,
    try_divide,
    when,
)

# Label count at which a group's positive rate gets full weight.
SATURATION = 100_000


def confidence(n_labels_col: str = "n_labels", saturation: int = SATURATION) -> Column:
    """Compute `min(1, ln(n) / ln(saturation))`: 0 for one label, 1 at or above `saturation`, null for none."""
    if saturation <= 1:
        raise ValueError(f"saturation must be above 1, got {saturation}")
    # `least` ignores nulls, so a group with no labels would get 1 without this guard.
    return when(
        col(n_labels_col) > 0, least(lit(1.0), log(float(saturation), n_labels_col))
    )


def weighted_rate(
    n_labels_col: str = "n_labels",
    n_positive_col: str = "n_positive",
    saturation: int = SATURATION,
) -> Column:
    """Return the positive rate times the confidence as a 32-bit float, or null if there are no labels."""
    return (
        try_divide(n_positive_col, n_labels_col) * confidence(n_labels_col, saturation)
    ).cast("float")


def count_positives(label_col: str) -> Column:
    """Count the rows with label 1, aliased as `n_positive`."""
    return count_if(col(label_col) == 1).alias("n_positive")


def label_counts(label_col: str) -> list[Column]:
    """Return the `n_labels` and `n_positive` aggregates required by `weighted_rate`."""
    return [count(label_col).alias("n_labels"), count_positives(label_col)]
