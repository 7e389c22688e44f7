"""Deterministic shuffling into shards, using a seeded permutation of global row numbers.

A row's shard and slot are computed from its row number, the row count and the seed. The mapping is
invertible, so a data loader can identify the row in any slot without reading an index.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from installcast.functions.columns import named
from installcast.llm.tasks import ship_package
from installcast.llm.words import GOLDEN_RATIO_64, mix64
from installcast.operators.lookup import Lookup, join_lookups
from installcast.operators.ordering import number_rows
from installcast.sources.scratch import stage_measured

_FEISTEL_ROUNDS = 6
_OUTPUT_COLUMNS = ("row_number", "shard", "slot")


@dataclass(frozen=True)
class FeistelPermutation:
    """An invertible permutation of the integers in [0, `size`).

    The Feistel network permutes a domain with an even bit width, less than four times as large as `size`.
    Cycle walking reapplies the network to each out-of-range result until it is in range.
    """

    size: int
    seed: int = 0

    def forward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._keys())

    def backward(self, positions: np.ndarray) -> np.ndarray:
        return self._walk(positions, self._keys()[::-1])

    def _keys(self) -> np.ndarray:
        seed_hash = mix64(np.array([self.seed % 2**64], np.uint64))
        return mix64(
            seed_hash
            + np.arange(1, _FEISTEL_ROUNDS + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        )

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only numbers from 0 to below {self.size} are permuted")
        half_bits = max(((self.size - 1).bit_length() + 1) // 2, 1)
        mask = (1 << half_bits) - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ mix64(right + key) & mask
            # The final swap of the halves lets the same network compute the inverse with reversed keys.
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add `row_number`, `shard` and `slot` (position within the shard), all zero-based and contiguous.

    Rows are numbered by `doc_id`, so the result is independent of partitioning. Row number r maps to
    position p = `forward(r)`, in shard p mod `n_shards` and slot p div `n_shards`, so shard sizes differ by
    at most one row. Every row gets a unique slot regardless of its text. Rows with a null or duplicate id
    are numbered last, ordered by content hash. Existing columns with the output names are replaced, and
    empty input produces empty output.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    ship_package(docs.sparkSession.sparkContext)
    payload = struct(
        *(named(name) for name in docs.columns if name.lower() not in _OUTPUT_COLUMNS)
    )
    numbered_df, n_rows = _add_row_numbers(docs.select("doc_id", payload.alias("row")))
    permutation = FeistelPermutation(n_rows, seed)

    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(row_numbers.to_numpy()))

    row_number = col("place") - 1
    return numbered_df.withColumn(
        "position", arrow_udf(permute, "bigint")(row_number)
    ).select(
        "row.*",
        row_number.alias("row_number"),
        (col("position") % n_shards).cast("int").alias("shard"),
        call_function("div", col("position"), lit(n_shards)).alias("slot"),
    )


def _add_row_numbers(df: DataFrame) -> tuple[DataFrame, int]:
    """Return the rows with a one-based `place`, and the row count. Unique ids are sorted without payloads."""
    is_unique = isnotnull("doc_id") & (col("count") == 1)
    count_exprs = zeroifnull(F.sum("count")), count_if(is_unique)
    id_counts, [n_rows, n_unique] = stage_measured(
        df.groupBy("doc_id").count(), "ids", *count_exprs
    )
    numbered_ids = number_rows(
        id_counts.filter(is_unique).select("doc_id"), ["doc_id"], "place"
    )
    joined_df = join_lookups(df, Lookup.build(numbered_ids, ["doc_id"]))
    if n_unique == n_rows:
        return joined_df, n_rows
    # Identical rows are interchangeable, so break ties by partition id to spread them across tasks.
    unmatched_df = joined_df.filter(isnull("place")).withColumn(
        "origin", spark_partition_id()
    )
    ranked_df = number_rows(unmatched_df, [xxhash64(to_json("row")), "origin"], "place")
    tail_df = ranked_df.select(
        "doc_id", "row", (col("place") + n_unique).alias("place")
    )
    return joined_df.filter(isnotnull("place")).unionByName(tail_df), n_rows


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard to a new path. Within a shard, file name order matches slot order.

    Rows are range-partitioned, so multiple tasks can write one shard in parallel.
    """
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
