"""Join documents with a table containing a subset of their ids, shuffling as little text as possible.

A table within the broadcast limit is broadcast. A larger one is reduced to a bitmap sized to fit the limit,
indexed by id modulo the bitmap size. Documents whose bit is unset cannot be in the table, so they skip the
shuffle. At the default limit the bitmap distinguishes 89 million consecutive ids; collisions add work but
do not affect the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, call_function, floor, lit, pmod

from installcast import settings
from installcast.functions.columns import named
from installcast.operators.lookup import Lookup, join_lookups
from installcast.sources.scratch import stage

_WORD_BITS = 64

# Memory used by one bitmap word and its index in a broadcast hash table.
_WORD_BYTES = 48


def prefilter_by_ids(docs: DataFrame, included_ids: DataFrame) -> DataFrame:
    """Filter to documents in `included_ids`, allowing false positives. Never shuffles text."""
    ids = _build_id_lookup(included_ids)
    return (
        _join_on_ids(docs, broadcast(ids.table), "semi")
        if ids.fits_broadcast
        else _split_by_bitmap(docs, ids)[0]
    )


def anti_join_by_id(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Return the documents whose ids are not in `excluded_ids`, preserving all columns."""
    ids = _build_id_lookup(excluded_ids)
    if ids.fits_broadcast:
        return _join_on_ids(docs, broadcast(ids.table), "anti")
    candidates, unmatched = _split_by_bitmap(docs, ids)
    return unmatched.union(_join_on_ids(candidates, ids.table.hint("merge"), "anti"))


def join_lookup_by_id(docs: DataFrame, lookup: Lookup, how: str = "left") -> DataFrame:
    """Join a lookup on `doc_id`, like `join_lookups`. Assumes unique document ids, so no salting is needed."""
    if lookup.fits_broadcast:
        return join_lookups(docs, lookup, how=how)
    candidates, unmatched = _split_by_bitmap(docs, lookup)
    joined = candidates.join(lookup.table.hint("merge"), "doc_id", how)
    joined = joined.select(*map(named, [*docs.columns, *lookup.values]))
    return (
        joined
        if how == "inner"
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def _build_id_lookup(df: DataFrame) -> Lookup:
    return Lookup.build(df.select("doc_id"), ["doc_id"])


def _join_on_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    return docs.join(ids, "doc_id", how).select(*map(named, docs.columns))


def _split_by_bitmap(docs: DataFrame, ids: Lookup) -> tuple[DataFrame, DataFrame]:
    """Split documents into possible matches and definite non-matches using a bitmap of `ids`."""
    n_words = max(1, settings.broadcast_bytes(docs.sparkSession) // _WORD_BYTES)
    # An odd modulus also distributes ids that differ only in their high bits.
    bit_index = pmod("doc_id", lit(n_words * _WORD_BITS - 1))
    word_index = floor(bit_index / _WORD_BITS)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), (bit_index % _WORD_BITS).cast("int")
    )
    bitmap = stage(
        ids.table.groupBy(word_index.alias("word")).agg(bit_or(bit_mask).alias("bits")),
        "id-bitmap",
    )
    is_set = (bitmap["word"] == word_index) & (bitmap["bits"].bitwiseAND(bit_mask) != 0)
    return docs.join(broadcast(bitmap), is_set, "semi"), docs.join(
        broadcast(bitmap), is_set, "anti"
    )
