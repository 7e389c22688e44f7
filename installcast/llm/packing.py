"""Pack examples into training sequences using vector bin packing.

Each sequence has three capacity limits: tokens, segments (which drive attention kernel cost), and loss tokens
(which determine the memory needed for logits). The dot-product heuristic fills one sequence at a time, always
choosing the piece whose demand vector has the largest dot product with the remaining capacity. Pieces are
hash-partitioned into pools of a fixed target size, and each pool is packed independently.
"""

import math
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    pmod,
    rpad,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from installcast.llm.tasks import ship_package
from installcast.llm.token_ids import ID_DTYPE, count_ids, pack_ids, slice_ids
from installcast.sources.scratch import stage

# Large enough for near-exact fits; the time to place each piece grows with the pool size.
PIECES_PER_POOL = 2048

_PLACEMENT_SCHEMA = "sequence_id bigint, offset bigint"


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single training sequence."""

    tokens: int = 2048
    segments: int = 32
    loss_tokens: int = 2048

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("every limit must be at least 1")


def split_examples(examples: DataFrame, limits: SequenceLimits) -> DataFrame:
    """Split examples (`doc_id`, `token_ids`, `prompt_tokens`) into pieces that each fit an empty sequence.

    Examples that already fit are not split, and no tokens are dropped. Each piece has `doc_id`, its `start`
    offset in the example, `length`, `token_ids`, `doc_tokens` (the example's length), and `loss_tokens` (the
    number of trailing tokens that contribute to the loss). Examples without tokens produce no pieces, and a
    null `prompt_tokens` is treated as 0.
    """
    n_tokens = col("doc_tokens")
    n_prompt = zeroifnull("prompt_tokens")
    start = col("start")
    fits = (n_tokens <= limits.tokens) & (n_tokens - n_prompt <= limits.loss_tokens)
    step = when(fits, n_tokens).otherwise(min(limits.tokens, limits.loss_tokens))
    length = least(step, n_tokens - start)
    return (
        examples.select(
            "doc_id",
            "token_ids",
            "prompt_tokens",
            count_ids("token_ids").alias("doc_tokens"),
        )
        .withColumn(
            "start", explode(when(n_tokens > 0, sequence(lit(0), n_tokens - 1, step)))
        )
        .select(
            "doc_id",
            "start",
            length.alias("length"),
            slice_ids("token_ids", start, length).alias("token_ids"),
            "doc_tokens",
            greatest(start + length - greatest(start, n_prompt), lit(0)).alias(
                "loss_tokens"
            ),
        )
    )


def assign_to_sequences(
    pieces: DataFrame, limits: SequenceLimits, pool_pieces: int = PIECES_PER_POOL
) -> DataFrame:
    """Add `sequence_id` and `offset` (contiguous from 0 in each sequence) to the output of `split_examples`.

    Only `doc_id`, `start`, `length` and `loss_tokens` are read. Other columns pass through, except that an
    existing `sequence_id` or `offset` is overwritten. Ties are broken by ascending `doc_id` and `start`, so
    the result does not depend on input partitioning. Sequence ids are unique but not consecutive. Empty input
    returns no rows, and a piece that exceeds the limits fails the job.
    """
    ship_package(pieces.sparkSession.sparkContext)
    placement_schema = StructType.fromDDL(_PLACEMENT_SCHEMA)
    staged = stage(pieces.drop(*placement_schema.names), "pieces")
    n_pools = max(math.ceil(staged.count() / pool_pieces), 1)

    def pack_pool(key: tuple[pa.Scalar, ...], pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        demands = np.stack(
            [pool["length"], np.ones(len(pool), np.int64), pool["loss_tokens"]]
        )
        bins, offsets = pack_bins(demands, np.array(astuple(limits)))
        sequence_ids = bins * n_pools + key[0].as_py()
        return pool.append_column("sequence_id", [sequence_ids]).append_column(
            "offset", [offsets]
        )

    pools = staged.groupBy(pmod(xxhash64("doc_id", "start"), lit(n_pools)))
    return pools.applyInArrow(
        pack_pool, StructType([*staged.schema, *placement_schema])
    )


def assemble_sequences(
    assigned_pieces: DataFrame, limits: SequenceLimits, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `token_ids` padded to the limit, and ordered `segments`."""
    segment = struct("offset", "length", "loss_tokens", "doc_id", "start")
    parts = sort_array(collect_list(struct(segment.alias("segment"), "token_ids")))
    token_ids = aggregate(
        "parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            rpad(
                token_ids, limits.tokens * ID_DTYPE.itemsize, lit(pack_ids([pad_id]))
            ).alias("token_ids"),
            col("parts.segment").alias("segments"),
        )
    )


def pack_bins(
    demands: np.ndarray, capacity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bin index of each column of `demands` and its offset in that bin along the first resource."""
    if not (demands <= capacity[:, None]).all():
        raise ValueError("a piece exceeds the limits of a sequence")
    # Normalize both demands and remaining space by the capacity so that no resource dominates the score.
    weighted = demands / capacity[:, None] ** 2
    bins, offsets = np.zeros((2, demands.shape[1]), np.int64)
    unassigned = np.ones(demands.shape[1], bool)
    current_bin = 0
    while unassigned.any():
        remaining = capacity.copy()
        feasible = unassigned.copy()
        while feasible.any():
            best_index = np.where(
                feasible, (weighted * remaining[:, None]).sum(axis=0), -1.0
            ).argmax()
            bins[best_index], offsets[best_index] = (
                current_bin,
                capacity[0] - remaining[0],
            )
            remaining -= demands[:, best_index]
            unassigned[best_index] = feasible[best_index] = False
            feasible &= (demands <= remaining[:, None]).all(axis=0)
        current_bin += 1
    return bins, offsets
