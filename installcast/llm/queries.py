"""Predefined corpus queries, each applying one operator with its production settings to a full table.

Queries take `(spark, tables_dir)`. When an operator produces large output, such as token ids, the query
returns checksums instead, so that results can be compared across runs or systems.
"""

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, octet_length, sha2

from installcast.llm import packing, words
from installcast.llm.bpe import ByteBpe
from installcast.llm.documents import (
    deduplicate_by_id,
    null_to_empty,
    read_documents,
    with_struct_fields,
)
from installcast.llm.exact_dedup import group_copies, normalize_whitespace
from installcast.llm.examples import ExampleTokenizer
from installcast.llm.language import LanguageModel
from installcast.llm.licenses import LicenseScanner
from installcast.llm.lines import LineDeduplicator
from installcast.llm.near_duplicates import JaccardJoin
from installcast.llm.quality import QualityRules
from installcast.llm.sharding import assign_shards
from installcast.llm.tasks import apply_to_texts
from installcast.llm.token_ids import ID_DTYPE, tokenizer_path

WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
N_SHARDS = 8
SHUFFLE_SEED = 42


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect the licenses that each document names or quotes."""
    return LicenseScanner().scan(read_documents(spark, tables_dir))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's word counts, compression ratios and filter result, using corpus-fitted bands."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    return QualityRules().fitted_to(docs).assess(docs).drop("text")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster near duplicates by linking documents with at least 75% Jaccard similarity on 5-word shingles."""
    return JaccardJoin().components(read_documents(spark, tables_dir))


def near_duplicate_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return `near_duplicate_groups` with the number of documents that each one matches."""
    return JaccardJoin().components(read_documents(spark, tables_dir), count_links=True)


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove lines that differ by at most one word from an earlier line in the corpus."""
    return LineDeduplicator().remove(read_documents(spark, tables_dir))


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's position in 2,048-token sequences, with a checksum of its token ids."""
    limits = packing.SequenceLimits()
    path = tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    tokenizer = ExampleTokenizer.load(docs.sparkSession, path, END_ID)
    pieces = packing.split_examples(tokenizer.examples(docs), limits)
    with_checksums = pieces.withColumn("ids_crc32", crc32("token_ids")).drop(
        "token_ids"
    )
    return packing.assign_to_sequences(with_checksums, limits).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the `packing_plan` for all documents."""
    return packing_plan(read_documents(spark, tables_dir))


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count and the SHA-256 of its token ids and decoded text.

    The ids are hashed as comma-separated decimals, within the task that produced them.
    """
    tokenizer = ByteBpe.load(spark, tokenizer_path(BYTE_RANKS))
    fields = ["n_tokens", "ids_sha256", "decoded_sha256"]

    def round_trip(texts: pa.Array) -> pa.Array:
        encoded = tokenizer.codec().encode(texts)
        data, byte_offsets = words.raw_bytes(encoded)
        offsets = byte_offsets // ID_DTYPE.itemsize
        id_strings = pa.ListArray.from_arrays(
            offsets, pa.array(data.view(ID_DTYPE)).cast(pa.string())
        )
        digests = _sha256(pc.binary_join(id_strings, ",")), _sha256(
            tokenizer.codec().decode(encoded)
        )
        return pa.StructArray.from_arrays(
            [np.diff(offsets).astype(np.int64), *digests], fields
        )

    result = apply_to_texts(
        round_trip, "n_tokens bigint, ids_sha256 string, decoded_sha256 string", "text"
    )
    return with_struct_fields(read_documents(spark, tables_dir), result, fields).select(
        "doc_id", *fields
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's position in eight shuffled shards of equal row count, with its size and checksum.

    `law` names the balancing criterion. `grown_shard` is null because adding a shard would move most rows.
    """
    doc_stats = read_documents(spark, tables_dir).select(
        "doc_id",
        (octet_length(null_to_empty()).cast("bigint") + 1).alias("size"),
        crc32(null_to_empty().cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    grown_shard = lit(None).cast("int").alias("grown_shard")
    sharded = assign_shards(doc_stats, N_SHARDS, SHUFFLE_SEED)
    return sharded.select(
        *doc_stats.columns, "shard", "slot", grown_shard, "row_number"
    )


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, with its normalized text's SHA-256."""
    docs = read_documents(spark, tables_dir)
    digests = deduplicate_by_id(docs).select(
        "doc_id", sha2(normalize_whitespace(), 256).alias("text_sha256")
    )
    return group_copies(docs).join(digests.hint("merge"), "doc_id")


EXACT_COPIES_SQL = r"""
WITH hashed AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, text_sha256
FROM hashed
WINDOW same AS (PARTITION BY text_sha256)
"""


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% marked `held_out` from model training."""
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_documents(spark, tables_dir).withColumn("held_out", held_out)
    model = LanguageModel.fit(docs.filter(~col("held_out")))
    return model.identify(docs).select(
        "doc_id", "held_out", "lang_pred", "score", "accepted"
    )


def _sha256(values: pa.Array) -> pa.Array:
    return pa.array(
        [
            hashlib.sha256(value).hexdigest()
            for value in values.cast(pa.binary()).to_pylist()
        ]
    )
