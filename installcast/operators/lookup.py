"""Many-to-one joins that pick their strategy from the measured size of the lookup table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from installcast import settings
from installcast.operators.skew import HotKeys, repartition_by_keys, find_hot_keys
from installcast.sources.scratch import stage_measured

_FIXED_WIDTH = (NumericType, BooleanType, DateType, TimestampType, TimestampNTZType)

# Bytes used per row and per field in a broadcast hash table.
_ROW_OVERHEAD = 32
_FIELD_WIDTH = 8

# Salted keys are hash partitioned, so a hot key gets several salts per task to even out the load.
_SALTS_PER_TASK = 4


@dataclass(frozen=True)
class Lookup:
    """A materialized table with at most one row per key, and an upper bound on its size in memory."""

    table: DataFrame
    keys: tuple[str, ...]
    n_bytes: int

    @classmethod
    def build(cls, table: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Materialize `table` and measure its size."""
        staged_df, [n_bytes] = stage_measured(
            table, "lookup", size_in_bytes(table.schema)
        )
        return cls(staged_df, tuple(keys), n_bytes)

    @property
    def values(self) -> list[str]:
        return [name for name in self.table.columns if name not in self.keys]

    @property
    def most_rows(self) -> int:
        """An upper bound on the number of rows, which is exact if all columns have a fixed width."""
        return self.n_bytes // (_ROW_OVERHEAD + _FIELD_WIDTH * len(self.table.columns))

    @property
    def fits_broadcast(self) -> bool:
        return self.n_bytes <= settings.broadcast_bytes(self.table.sparkSession)


def size_in_bytes(schema: StructType, condition: Column | None = None) -> Column:
    """Return an aggregate that estimates the hash table size of all rows, or those matching `condition`."""
    row_bytes = lit(_ROW_OVERHEAD + _FIELD_WIDTH * len(schema))
    for field in schema:
        if not isinstance(field.dataType, _FIXED_WIDTH):
            row_bytes += zeroifnull(octet_length(col(field.name).cast("string")))
    return zeroifnull(
        F.sum(row_bytes if condition is None else when(condition, row_bytes))
    )


def join_lookups(df: DataFrame, *lookups: Lookup, how: str = "left") -> DataFrame:
    """Join the value columns of each lookup onto `df`, without duplicating rows.

    A row with a null or unmatched join key gets nulls, or is dropped if `how` is "inner". Tables within
    the broadcast limit are broadcast. Larger ones use a shuffle join, with each hot key of `df`
    salted across tasks in proportion to its row count.
    """
    value_cols = [name for lookup in lookups for name in lookup.values]
    require_new_columns(df, value_cols)
    joined_df = df
    for lookup in lookups:
        if lookup.fits_broadcast:
            joined_df = joined_df.join(broadcast(lookup.table), list(lookup.keys), how)
        else:
            joined_df = _salted_join(
                joined_df, lookup, find_hot_keys(df, lookup.keys), how
            )
    return joined_df.select(df["*"], *value_cols)


def require_new_columns(df: DataFrame, names: Sequence[str]) -> None:
    """Raise `ValueError` if an output name is repeated or collides with an existing column."""
    all_names = [*df.columns, *names]
    if duplicates := sorted({name for name in names if all_names.count(name) > 1}):
        raise ValueError(f"output columns {duplicates} are already in use")


def _salted_join(df: DataFrame, lookup: Lookup, hot: HotKeys, how: str) -> DataFrame:
    spark, keys = df.sparkSession, list(lookup.keys)
    # Count both sides of the join, because each task sorts its partition of both.
    n_rows = hot.n_rows + lookup.most_rows
    if not hot:
        return _sort_merge_join(df, lookup.table, keys, how, n_rows)
    # Cast the join keys, because equal values only hash the same when their types match.
    target_schema = df.schema.toNullable()
    table = lookup.table.withColumns(
        {key: col(key).try_cast(target_schema[key].dataType) for key in keys}
    )
    n_tasks = max(
        settings.shuffle_partitions(spark), settings.min_task_count(spark, n_rows)
    )
    n_salts = hot.lanes(_SALTS_PER_TASK * n_tasks)
    # Salt by partition ID, which spreads even exact duplicates and is deterministic across retries.
    salted_df = df.withColumn("_lane", pmod(spark_partition_id(), n_salts))
    replicated_df = table.withColumn("_lane", explode(sequence(lit(0), n_salts - 1)))
    return _sort_merge_join(
        salted_df, replicated_df, [*keys, "_lane"], how, n_rows
    ).drop("_lane")


def _sort_merge_join(
    df: DataFrame, table: DataFrame, keys: list[str], how: str, n_rows: int
) -> DataFrame:
    """Join with a merge hint, so that Spark does not broadcast a table whose size it underestimates."""
    if settings.min_task_count(df.sparkSession, n_rows) > 1:
        df, table = (repartition_by_keys(side, keys, n_rows) for side in (df, table))
    return df.join(table.hint("merge"), keys, how)
