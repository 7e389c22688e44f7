"""Deterministic sampling and shuffling that depend only on the data and the seed.

Spark's built-in sampler is position-based, so its result changes with file layout and cluster size.
Here randomness comes from a hash of each row's unique key. If the caller provides no key, the row's
content and its index among its exact duplicates are used. Indexing duplicates costs one shuffle: of
the full rows, or of just their hashes for a small sample.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    exists,
    explode,
    isnotnull,
    least,
    lit,
    rand,
    row_number,
    sequence,
    when,
    xxhash64,
)

from installcast import settings
from installcast.functions.columns import any_of, named
from installcast.functions.draws import (
    MAX_POISSON_MEAN,
    poisson,
    poisson_is_positive,
    random_bits,
)
from installcast.operators.lookup import Lookup, join_lookups
from installcast.operators.ordering import SLICE, number_sliced_rows
from installcast.operators.skew import find_hot_keys

DEFAULT_SEED = 42

# Temporary column holding each row's 64-bit random hash.
_BITS = "_bits"

# Maximum number of copies of one row that a task generates per batch.
_REPEATS_PER_STEP = 16_384

# Up to this fraction, it is cheaper to filter out rows that cannot be sampled before indexing duplicates.
_SMALL_FRACTION = 0.05

# Most rows occur at most this many times.
_FEW_COPIES = 3


def sample_with_replacement(
    rows: DataFrame,
    fraction: float,
    seed: int = DEFAULT_SEED,
    unique_by: Sequence[str] = (),
    exempt: Column | None = None,
) -> DataFrame:
    """Sample each row independently Poisson(`fraction`) times. The fraction has no upper limit.

    `unique_by` optionally names columns that form a unique key. Rows matching `exempt`, which must never
    be null, bypass sampling and are kept once; for a small sample they are read in the same scan.
    """
    if not 0 <= fraction < math.inf:
        raise ValueError(f"fraction must be finite and not negative, got {fraction}")
    if fraction <= _SMALL_FRACTION and not unique_by:
        exempt = lit(False) if exempt is None else exempt
        hashed_df = rows.withColumn(_BITS, random_bits(rows.columns, seed))
        candidates_df = _rehash_duplicates_by_counting(
            _filter_sample_candidates(hashed_df, fraction, exempt)
        )
        return _explode_copies(
            candidates_df, when(exempt, 1).otherwise(poisson(_BITS, fraction))
        )
    if exempt is not None:
        sampled_df = sample_with_replacement(
            rows.filter(~exempt), fraction, seed, unique_by
        )
        return rows.filter(exempt).unionByName(sampled_df)
    candidates_df = _with_random_hash(rows, seed, unique_by)
    # Poisson counts are additive, so split a large mean into parts that can run on any task.
    n_parts = max(1, math.ceil(fraction / MAX_POISSON_MEAN))
    if n_parts > 1:
        candidates_df = _replicate_rows(candidates_df, lit(n_parts))
    return _explode_copies(candidates_df, poisson(_BITS, fraction / n_parts))


def shuffle(
    rows: DataFrame,
    seed: int = DEFAULT_SEED,
    output: str = "row_position",
    unique_by: Sequence[str] = (),
) -> DataFrame:
    """Assign each row its 1-based position in a uniformly random permutation."""
    # Slices are ranges of the random hash, so the slice count does not affect the order.
    scaled_hash = (col(_BITS) / 2.0**64 + 0.5) * settings.slice_count(rows.sparkSession)
    sliced_df = _with_random_hash(rows, seed, unique_by).withColumn(
        SLICE, scaled_hash.cast("int")
    )
    numbered_df = number_sliced_rows(
        sliced_df, [_BITS, *map(named, unique_by or rows.columns)], output
    )
    return numbered_df.select(output, *map(named, rows.columns))


def repartition_randomly(rows: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Repartition rows round-robin and randomize the order within each partition.

    This is cheaper than `shuffle`, but its order depends on the partitioning as well as the seed.
    """
    repartitioned_df = rows.repartition(settings.shuffle_partitions(rows.sparkSession))
    return repartitioned_df.sortWithinPartitions(rand(seed))


def _explode_copies(hashed_df: DataFrame, n_copies: Column) -> DataFrame:
    return hashed_df.withColumn(
        "_copy", explode(array_repeat(lit(True), n_copies))
    ).drop(_BITS, "_copy")


def _with_random_hash(
    rows: DataFrame, seed: int, unique_by: Sequence[str]
) -> DataFrame:
    """Add a random hash that is independent across rows, including exact duplicates."""
    hashed_df = rows.withColumn(_BITS, random_bits(unique_by or rows.columns, seed))
    if unique_by:
        return hashed_df
    hot_keys = find_hot_keys(hashed_df, [_BITS])
    if not hot_keys:
        return _rehash_duplicates_by_sorting(hashed_df)
    hot_df, regular_df = hot_keys.split(hashed_df)
    return _rehash_duplicates_by_sorting(regular_df).unionByName(
        _rehash_duplicates_by_counting(hot_df)
    )


def _rehash_duplicates_by_sorting(hashed_df: DataFrame) -> DataFrame:
    """Give each duplicate its own hash using a window. All duplicates of a row go through one task."""
    data_columns = [named(name) for name in hashed_df.columns if name != _BITS]
    copy_number = row_number().over(Window.partitionBy(_BITS).orderBy(*data_columns))
    return hashed_df.withColumn(_BITS, _hash_for_copy(copy_number))


def _rehash_duplicates_by_counting(hashed_df: DataFrame) -> DataFrame:
    """Give each duplicate its own hash by counting and regenerating the duplicates.

    This scales to any number of duplicates at the cost of a second shuffle.
    """
    counts_df = hashed_df.groupBy(*map(named, hashed_df.columns)).agg(
        count("*").alias("_copies")
    )
    return _replicate_rows(counts_df, col("_copies")).drop("_copies")


def _filter_sample_candidates(
    hashed_df: DataFrame, fraction: float, exempt: Column
) -> DataFrame:
    """Keep exempt rows and all copies of any row with a sampled copy, allowing a few false positives.

    The outcome for the first few copies is computed directly from the row's hash. The lookup holds only
    rows with more copies than that, and only if one of those later copies may be sampled.
    """

    def is_sampled(copy_number: Column) -> Column:
        return poisson_is_positive(_hash_for_copy(copy_number), fraction)

    n_copies = col("_copies")
    later_copy_sampled = (
        when(n_copies <= _FEW_COPIES, False)
        .when(n_copies > _REPEATS_PER_STEP, True)
        .otherwise(exists(sequence(lit(_FEW_COPIES + 1), n_copies), is_sampled))
    )
    duplicate_counts_df = (
        hashed_df.groupBy(_BITS)
        .agg(count("*").alias("_copies"))
        .filter(later_copy_sampled)
    )
    early_copy_sampled = any_of(
        is_sampled(lit(number)) for number in range(1, _FEW_COPIES + 1)
    )
    joined_df = join_lookups(hashed_df, Lookup.build(duplicate_counts_df, [_BITS]))
    return joined_df.filter(exempt | early_copy_sampled | isnotnull(n_copies)).drop(
        "_copies"
    )


def _replicate_rows(rows: DataFrame, n_copies: Column) -> DataFrame:
    """Replicate each row in batches distributed across tasks, giving each copy its own random hash."""
    batches_df = rows.withColumn(
        "_first", explode(sequence(lit(1), n_copies, lit(_REPEATS_PER_STEP)))
    )
    repartitioned_df = batches_df.repartition(
        settings.shuffle_partitions(rows.sparkSession), _BITS, "_first"
    )
    batch_end = least(col("_first") + (_REPEATS_PER_STEP - 1), n_copies)
    replicated_df = repartitioned_df.withColumn(
        "_number", explode(sequence("_first", batch_end))
    )
    return replicated_df.withColumn(_BITS, _hash_for_copy(col("_number"))).drop(
        "_first", "_number"
    )


def _hash_for_copy(number: Column) -> Column:
    return xxhash64(_BITS, number.cast("bigint"))
