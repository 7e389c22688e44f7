import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from installcast.llm import queries
from installcast.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_id


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
@pytest.mark.parametrize("seed", [0, -7, 2**70])
def test_permutation_is_bijective_and_round_trips(size, seed):
    permutation = FeistelPermutation(size, seed)
    indices = np.arange(size)
    positions = permutation.forward(indices)
    assert sorted(positions) == list(indices)
    assert list(permutation.backward(positions)) == list(indices)


def test_large_permutation_does_not_materialize_lookup_table():
    permutation = FeistelPermutation(10**15, 1)
    indices = np.array([0, 1, 10**15 - 1])
    assert list(permutation.backward(permutation.forward(indices))) == list(indices)
    with pytest.raises(ValueError, match="only numbers"):
        permutation.forward(np.array([-1]))


def test_positions_are_uncorrelated_across_seeds_and_adjacent_indices():
    indices = np.arange(20_000)
    positions_a, positions_b = (
        FeistelPermutation(len(indices), seed).forward(indices) for seed in (1, 2)
    )
    correlations = np.corrcoef(
        [indices, positions_a, positions_b, np.roll(positions_a, 1)]
    )
    assert np.abs(correlations - np.eye(4)).max() < 0.03


def test_shard_and_slot_derive_from_permuted_row_number(
    spark, medium_tables, documents
):
    positions = FeistelPermutation(len(documents), queries.SHUFFLE_SEED).forward(
        np.arange(len(documents))
    )
    expected = {
        doc["doc_id"]: (
            len(doc["text"].encode()) + 1,
            zlib.crc32(doc["text"].encode()),
            position % 8,
            position // 8,
        )
        for doc, position in zip(documents, positions, strict=True)
    }
    actual = queries.document_shards(spark, medium_tables)
    assert collect_by_id(actual, "size", "text_crc32", "shard", "slot") == expected


def test_edge_case_rows_get_unique_slots_independent_of_partitioning(table):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a"),
        (None, "b"),
        (3, "one"),
        (3, "other"),
    ]
    docs = table("doc_id bigint, text string", rows)
    input_dfs = docs, docs.repartition(5)
    baseline, repartitioned = (
        assign_shards(df, 4).sort("slot", "shard").collect() for df in input_dfs
    )
    assert baseline == repartitioned
    assert [(row.slot, row.shard) for row in baseline] == [
        divmod(position, 4) for position in range(len(rows))
    ]


def test_written_shards_are_in_slot_order(corpus, configure, tmp_path):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    write_shards(assign_shards(corpus(map(str, range(100))), 2), f"{tmp_path}/shards")
    for shard in range(2):
        files = sorted(Path(f"{tmp_path}/shards/shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(50))
