"""Data skew handling: detect hot keys and repartition the remaining keys into partitions of bounded size."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    create_map,
    desc,
    isnull,
    lit,
    rand,
    when,
    xxhash64,
)

from installcast import settings

# Expected sample count of the smallest possible hot key. This estimates its size to within about 7%.
_SAMPLES_PER_HOT_KEY = 200


@dataclass(frozen=True)
class HotKeys:
    """The hot values of the `keys` columns, as a mapping from key hash to share of rows, largest first.

    Hashing supports keys of any type and width, including nulls. A key whose hash collides with a
    hot key is simply treated as hot too. `n_rows` is the estimated row count of the whole table.
    """

    keys: tuple[str, ...]
    shares: Mapping[int, float]
    n_rows: int

    def __bool__(self) -> bool:
        return bool(self.shares)

    def is_hot(self) -> Column:
        return xxhash64(*self.keys).isin(list(self.shares))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into the rows with a hot key and the remaining rows."""
        is_hot = self.is_hot()
        return df.filter(is_hot), df.filter(~is_hot)

    def lanes(self, n_tasks: int) -> Column:
        """Return the number of tasks, out of `n_tasks`, to distribute each row's key across."""
        task_counts = [
            (key_hash, math.ceil(share * n_tasks))
            for key_hash, share in self.shares.items()
        ]
        tasks_by_hash = create_map(
            *(lit(item) for pair in task_counts for item in pair)
        )
        return when(
            self.is_hot(), tasks_by_hash.cast("map<bigint, int>")[xxhash64(*self.keys)]
        ).otherwise(1)


def repartition_by_keys(df: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Repartition by `keys` into enough partitions for `n_rows` rows. Filter out hot keys first.

    Spark itself only coalesces shuffle partitions, and does so based on their compressed size.
    """
    spark = df.sparkSession
    if settings.min_task_count(spark, n_rows) <= 1:
        return df.repartition(*keys)
    return df.repartition(settings.task_count(spark, n_rows), *keys)


def sampled_key_hash(spark: SparkSession, keys: Sequence[str]) -> Column:
    """Return the key hash for a small random sample of rows, and null for all others."""
    return when(rand(0) < _sample_fraction(spark), xxhash64(*keys))


def find_hot_keys_in_sample(
    counts_df: DataFrame, keys: Sequence[str], n_sampled: int
) -> HotKeys:
    """Find hot keys like `find_hot_keys`, using a `count` per `sampled_key_hash` from the caller's own scan."""
    spark = counts_df.sparkSession
    n_rows = round(n_sampled / _sample_fraction(spark))
    n_slices = settings.slice_count(spark, n_rows)
    min_count = max(
        min(settings.hot_key_rows(spark), _SAMPLES_PER_HOT_KEY), n_sampled / n_slices
    )
    key_counts = sorted(
        counts_df.filter(col("count") >= min_count).collect(),
        key=lambda row: -row["count"],
    )
    return HotKeys(tuple(keys), {key: n / n_sampled for key, n in key_counts}, n_rows)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find keys that hold at least one slice's share of the rows. There are at most `settings.slice_count`.

    Key frequencies are estimated from a small sample. They only select between two exact code paths,
    so a misclassified key can affect performance but not results.
    """
    spark = df.sparkSession
    sample_df = df.sample(fraction=_sample_fraction(spark), seed=0)
    counts_df = sample_df.select(xxhash64(*keys).alias("key")).rollup("key").count()
    is_frequent = col("count") >= min(
        settings.hot_key_rows(spark), _SAMPLES_PER_HOT_KEY
    )
    # Hashes are never null, so a null key identifies the rollup's grand total.
    frequent_df = counts_df.filter(is_frequent | isnull("key")).orderBy(desc("count"))
    key_counts = dict(frequent_df.take(settings.MAX_SLICES + 1))
    n_sampled = key_counts.pop(None, 0)
    n_rows = round(n_sampled / _sample_fraction(spark))
    n_slices = settings.slice_count(spark, n_rows)
    return HotKeys(
        tuple(keys),
        {
            key: n / n_sampled
            for key, n in key_counts.items()
            if n * n_slices >= n_sampled
        },
        n_rows,
    )


def _sample_fraction(spark: SparkSession) -> float:
    return min(1.0, _SAMPLES_PER_HOT_KEY / settings.hot_key_rows(spark))
