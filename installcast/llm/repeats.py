"""Find hashed keys that occur more than once in a corpus.

A corpus has about as many shingles or line variants as words, and nearly all are unique. Shuffling one row per
key would move several times the corpus size, so keys are packed into binary packets: the upper 32 bits select
the bucket, and only the lower 32 bits (the tag) are shuffled. The bucket count scales with the corpus, so about
one key in 4,000 has a tag collision. Collisions cause false positives; there are no false negatives.

Each key costs about five shuffle bytes as long as a batch has many keys per bucket. Beyond a few hundred
gigabytes of text there are few keys per bucket, and the cost rises to that of one narrow row per key.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from installcast import settings
from installcast.llm.tasks import group_offsets, map_texts
from installcast.llm.words import binary_array, is_duplicated, mix64

TAG_DTYPE = np.dtype("<u4")

# Target maximum number of keys per bucket, and the minimum number that justifies a task.
_KEYS_PER_BUCKET = 1_000_000
_KEYS_PER_TASK = 20_000

_PACKET_SCHEMA = (
    "bucket bigint, settled boolean, tags binary, base_id bigint, id_offsets binary"
)

# Returns the 64-bit keys of a record batch and the row index of each key.
KeyExtractor = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]


def find_duplicate_keys(
    docs: DataFrame, extract_keys: KeyExtractor, n_keys: float
) -> DataFrame:
    """Return the packed `tags` of keys duplicated within or across documents, for each `doc_id` that has any.

    `docs` must have a unique `doc_id` and a `text` column. `n_keys` is a rough estimate, used only to size the
    buckets. Each batch sends a key to its bucket at most twice, so hot keys do not cause skew.
    """
    n_keys = max(n_keys, 1)
    n_tasks = min(
        math.ceil(n_keys / _KEYS_PER_TASK),
        settings.shuffle_partitions(docs.sparkSession),
    )
    n_buckets = n_tasks * math.ceil(n_keys / _KEYS_PER_BUCKET / n_tasks)

    def pack_by_doc_id(keys: np.ndarray, doc_ids: np.ndarray) -> pa.RecordBatch:
        return _pack(
            mix64(doc_ids.view(np.uint64)) % n_buckets, keys, doc_ids, settled=True
        )

    def emit_packets(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        keys, row_indices = extract_keys(batch)
        doc_ids = batch["doc_id"].to_numpy()[row_indices]
        is_known_duplicate = _is_third_or_later(keys)
        yield pack_by_doc_id(keys[is_known_duplicate], doc_ids[is_known_duplicate])
        keys = keys[~is_known_duplicate]
        doc_ids = doc_ids[~is_known_duplicate]
        yield _pack((keys >> 32) % n_buckets, keys, doc_ids, settled=False)

    def find_duplicates(packets: pa.Table) -> pa.Table:
        tags, doc_ids, is_known_duplicate = _unpack(packets)
        is_duplicate = is_known_duplicate | is_duplicated(tags)
        return pa.table(pack_by_doc_id(tags[is_duplicate], doc_ids[is_duplicate]))

    def collect_tags(packets: pa.Table) -> pa.Table:
        tags, doc_ids, _ = _unpack(packets)
        order = np.argsort(doc_ids)
        offsets = group_offsets(doc_ids[order])
        return pa.table(
            {
                "doc_id": doc_ids[order[offsets[:-1]]],
                "tags": binary_array(tags[order], offsets),
            }
        )

    def map_buckets(
        packets: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        partitioned = packets.withColumn(
            "bucket", col("bucket").cast("int")
        ).repartitionById(n_tasks, "bucket")
        return partitioned.groupBy("bucket").applyInArrow(func, schema)

    # A key's destination depends on its batch, so sort to make batches deterministic across task retries.
    packed = map_texts(
        docs.sortWithinPartitions("doc_id"), emit_packets, _PACKET_SCHEMA
    )
    return map_buckets(
        map_buckets(packed, find_duplicates, _PACKET_SCHEMA),
        collect_tags,
        "doc_id bigint, tags binary",
    )


def _is_third_or_later(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    sorted_keys = keys[order]
    mask = np.zeros(len(keys), bool)
    mask[order[2:][sorted_keys[2:] == sorted_keys[:-2]]] = True
    return mask


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _pack(
    buckets: np.ndarray, keys: np.ndarray, doc_ids: np.ndarray, settled: bool
) -> pa.RecordBatch:
    """Build one packet per bucket, storing ids as offsets from the minimum in the narrowest type that fits."""
    order = np.argsort(_downcast(buckets), kind="stable")
    offsets = group_offsets(buckets[order])
    base_id = doc_ids.min(initial=np.iinfo(np.int64).max)
    n_packets = len(offsets) - 1
    return pa.record_batch(
        {
            "bucket": buckets[order[offsets[:-1]]].astype(np.int64),
            "settled": np.full(n_packets, settled),
            "tags": binary_array(keys.astype(TAG_DTYPE)[order], offsets),
            "base_id": np.full(n_packets, base_id),
            "id_offsets": binary_array(
                _downcast((doc_ids - base_id).view(np.uint64))[order], offsets
            ),
        }
    )


def _unpack(packets: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each key's tag, its document id, and whether it is a known duplicate (`settled`)."""
    tags = [np.frombuffer(value, TAG_DTYPE) for value in packets["tags"].to_pylist()]
    sizes = [len(value) for value in tags]
    encoded = zip(packets["id_offsets"].to_pylist(), sizes, strict=True)
    id_offsets = np.concatenate(
        [np.frombuffer(value, f"u{len(value) // size}") for value, size in encoded]
    )
    doc_ids = np.repeat(packets["base_id"].to_numpy(), sizes) + id_offsets.astype(
        np.int64
    )
    return (
        np.concatenate(tags),
        doc_ids,
        np.repeat(packets["settled"].to_numpy(), sizes),
    )
