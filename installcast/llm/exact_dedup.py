"""Exact deduplication by progressive refinement, using only built-in Spark functions.

Texts are grouped by length, then by prefix hash, then by SHA-256. A text in a singleton group is known to be
unique, so only the candidates left after both cheap steps are fetched and hashed in full.
Group sizes are computed by partial aggregation and joined back, so no task ever holds a whole group. Texts are
hashed where they are read; a unique text fetched along with the candidates just forms a singleton group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    substring,
    xxhash64,
)

from installcast.llm.documents import deduplicate_by_id, null_to_empty
from installcast.llm.id_joins import prefilter_by_ids, anti_join_by_id
from installcast.operators.lookup import Lookup, join_lookups
from installcast.sources.scratch import stage

PREFIX_CHARS = 256

# Matches any run of ASCII whitespace except a single space, which is by far the most common and needs no change.
_IRREGULAR_SPACE = r"[\t-\r][ \t-\r]*| [ \t-\r]+"


def normalize_whitespace(text: Column | str = "text") -> Column:
    """Collapse each run of ASCII whitespace into a single space."""
    return regexp_replace(null_to_empty(text), _IRREGULAR_SPACE, " ")


def group_copies(docs: DataFrame, prefix_chars: int = PREFIX_CHARS) -> DataFrame:
    """Return each document's `doc_id`, `keep_id` (the smallest id with equal text), `group_size` and `kept`.

    Texts are compared after `normalize_whitespace`; null and empty texts are equal to each other.
    `prefix_chars` affects performance only. The input is first passed through `deduplicate_by_id`, other
    columns are ignored, and empty input returns no rows.
    """
    return _find_duplicate_groups(
        deduplicate_by_id(docs.select("doc_id", "text")), prefix_chars
    )


def drop_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Return the documents that `group_copies` marks as `kept`, with all their columns unchanged."""
    docs = deduplicate_by_id(docs)
    return anti_join_by_id(
        docs,
        _find_duplicate_groups(docs.select("doc_id", "text"), prefix_chars).filter(
            ~col("kept")
        ),
    )


def _find_duplicate_groups(texts: DataFrame, prefix_chars: int) -> DataFrame:
    length = octet_length("text").alias("length")
    prefix = xxhash64(substring("text", 1, prefix_chars)).alias("prefix")
    fingerprints = stage(
        texts.withColumn("text", normalize_whitespace()).select(
            "doc_id", length, prefix
        ),
        "outlines",
    )

    same_length = _filter_duplicate_keys(fingerprints, ["length"])
    same_prefix = _filter_duplicate_keys(same_length, ["length", "prefix"])
    candidates = prefilter_by_ids(texts, same_prefix)
    digests = stage(
        candidates.select("doc_id", sha2(normalize_whitespace(), 256).alias("digest")),
        "digests",
    )

    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    duplicates = join_lookups(
        digests,
        Lookup.build(groups.filter(col("group_size") > 1), ["digest"]),
        how="inner",
    )
    keep_id = coalesce("keep_id", "doc_id")
    return fingerprints.join(duplicates.hint("merge"), "doc_id", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
    )


def _filter_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    duplicate_keys = rows.groupBy(*keys).count().filter(col("count") > 1).select(*keys)
    return join_lookups(rows, Lookup.build(duplicate_keys, keys), how="inner")
