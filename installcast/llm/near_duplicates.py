"""Exact Jaccard similarity self-join on word shingles, using dual-tree traversal of signature trees.

A single tree over the whole corpus would prune nothing, because bitmaps that cover unrelated texts saturate.
The upper levels of the hierarchy are therefore DataFrames, and bitmaps are only used for small nodes:

1. Prune documents with too many shingles unique to them, and deduplicate identical shingle sets.
2. Group the remaining candidates into blocks (`family`) by the rare shingles in their prefixes. Each block is
   summarized by the union of those shingles and its range of set sizes, and an equi-join finds the blocks
   that a document could match.
3. Split blocks into tiles of bounded size. For each tile pair (`cell`) that may contain a match, one task
   builds a signature tree per tile and traverses both together. A document pair is compared in at most one
   cell, and cells return one row per document rather than per pair.
4. Unless links are counted, first self-join each tile of a large block, with a few pivot documents
   (`is_guest`) replicated to every tile. Documents connected to the same pivot are marked `settled` and need
   no cross-tile comparison with each other.

Shingles are compared by 64-bit hash and computed map-side, in the tasks that read the texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from installcast.llm import words
from installcast.llm.components import connected_components, local_roots
from installcast.llm.documents import deduplicate_by_id
from installcast.llm.id_joins import prefilter_by_ids, anti_join_by_id
from installcast.llm.repeats import TAG_DTYPE, find_duplicate_keys
from installcast.llm.signature_tree import find_similar_pairs
from installcast.llm.tasks import map_texts
from installcast.operators.lookup import Lookup, join_lookups
from installcast.sources.scratch import stage, stage_measured

# Probing the lower half of the hash space finds enough unique shingles to prune a typical document.
_PROBED_BELOW = 1 << 63

# Shingles at or below this document frequency all rank as rarest, which keeps the frequency table small.
_MAX_RARE_DOC_FREQUENCY = 8

# Approximate number of pivots replicated to every tile of a block, enough for its largest cluster to get one.
_GUESTS = 8


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose `width`-word shingle sets have a Jaccard similarity of at least `min_percent`.

    Texts are split on ASCII whitespace and ASCII-lowercased. A text with fewer than `width` words is a single
    shingle; a null text or one without words matches nothing. The two tile limits bound the work per task and
    do not affect the result.
    """

    width: int = 5
    min_percent: int = 75
    tile_documents: int = 512
    tile_shingles: int = 250_000

    def __post_init__(self) -> None:
        if (
            not 0 < self.min_percent <= 100
            or min(self.width, self.tile_documents, self.tile_shingles) < 1
        ):
            raise ValueError(
                "min_percent must be from 1 to 100, and the other settings at least 1"
            )

    def components(self, docs: DataFrame, count_links: bool = False) -> DataFrame:
        """Return each document's `doc_id`, `n_shingles` and `component_id`, the minimum id in its component.

        Documents already known to be connected are not compared, so a very large near-duplicate cluster takes
        linear time. `count_links` adds `n_links`, the number of other documents each one matches, which
        requires comparing all tile pairs of such a cluster. Input rows go through `deduplicate_by_id`, other
        columns are ignored, and empty input returns no rows.
        """
        return self._components(
            deduplicate_by_id(docs.select("doc_id", "text")), count_links
        )

    def drop_near_copies(self, docs: DataFrame) -> DataFrame:
        """Keep the document with the smallest id in each connected component, with all columns unchanged."""
        docs = deduplicate_by_id(docs)
        components = self._components(docs.select("doc_id", "text"), count_links=False)
        return anti_join_by_id(
            docs, components.filter(col("doc_id") != col("component_id"))
        )

    def _components(self, texts: DataFrame, count_links: bool) -> DataFrame:
        sizes, candidates = self._screen(texts)
        shingle_sets = self._sets(prefilter_by_ids(texts, candidates))
        digest_aggs = F.min("doc_id").alias("node"), count("*").alias("copies")
        digest_lookup = Lookup.build(
            shingle_sets.groupBy("digest").agg(*digest_aggs), ["digest"]
        )
        members = join_lookups(shingle_sets, digest_lookup)
        distinct_sets = members.filter(col("doc_id") == col("node"))

        links = self._links(distinct_sets, count_links)
        lookups = [
            Lookup.build(connected_components(links.select("doc_id", "root")), ["node"])
        ]
        columns = [
            "doc_id",
            "n_shingles",
            coalesce("root", "node", "doc_id").alias("component_id"),
        ]
        if count_links:
            link_counts = links.groupBy(col("doc_id").alias("node")).agg(
                F.sum("partners").alias("partners")
            )
            lookups.append(Lookup.build(link_counts, ["node"]))
            columns.append(
                (zeroifnull("partners") + zeroifnull(col("copies") - 1)).alias(
                    "n_links"
                )
            )
        linked = join_lookups(members.select("doc_id", "node", "copies"), *lookups)
        return sizes.join(linked.hint("merge"), "doc_id", "left").select(*columns)

    def _shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes as a flat array with per-text offsets."""
        tokens, offsets = words.split_words(pc.ascii_lower(texts))
        ngram_hashes, is_shingle = words.hash_ngrams(
            words.hash_words(tokens), offsets, self.width
        )
        has_words = np.diff(offsets) > 0
        is_shingle[offsets[:-1][has_words]] = True
        shingles = ngram_hashes[is_shingle]
        offsets = words.lengths_to_offsets(is_shingle)[offsets]
        for start, end in pairwise(offsets):
            shingles[start:end].sort()
        is_first = shingles != np.roll(shingles, 1)
        is_first[offsets[:-1][has_words]] = True
        return shingles[is_first], words.lengths_to_offsets(is_first)[offsets]

    def _screen(self, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each document's `n_shingles`, and the candidates that may share enough shingles to match."""

        def count_shingles(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            shingles, offsets = self._shingle_sets(batch["text"])
            counts = np.diff(offsets), words.list_sums(
                shingles < _PROBED_BELOW, offsets
            )
            yield pa.record_batch(
                [batch["doc_id"], *counts], names=["doc_id", "n_shingles", "n_probed"]
            )

        def extract_probe_keys(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
            shingles, offsets = self._shingle_sets(batch["text"])
            is_probed = shingles < _PROBED_BELOW
            return shingles[is_probed], words.parent_indices(offsets)[is_probed]

        shingle_counts = map_texts(
            texts, count_shingles, "doc_id bigint, n_shingles bigint, n_probed bigint"
        )
        sizes, [n_probes] = stage_measured(
            shingle_counts, "set-sizes", zeroifnull(F.sum("n_probed"))
        )
        n_shared = (
            (octet_length("tags") / TAG_DTYPE.itemsize).cast("bigint").alias("n_shared")
        )
        shared_counts = find_duplicate_keys(texts, extract_probe_keys, n_probes).select(
            "doc_id", n_shared
        )
        size = col("n_shingles")
        is_candidate = (size > 0) & self._reaches(
            size - col("n_probed") + zeroifnull("n_shared"), size
        )
        return sizes, sizes.join(shared_counts.hint("merge"), "doc_id", "left").filter(
            is_candidate
        )

    def _sets(self, texts: DataFrame) -> DataFrame:
        """Compute `n_shingles`, `shingles` and the set's `digest` for each text with at least one word."""

        def build_shingle_sets(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            shingles, offsets = self._shingle_sets(batch["text"])
            sizes = np.diff(offsets)
            digests = [
                xxhash.xxh3_128_digest(shingles[start:end])
                for start, end in pairwise(offsets)
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sizes,
                    "digest": pa.array(digests, pa.binary()),
                    "shingles": pa.ListArray.from_arrays(
                        offsets, shingles.view(np.int64)
                    ),
                }
            ).filter(sizes > 0)

        schema = (
            "doc_id bigint, n_shingles bigint, digest binary, shingles array<bigint>"
        )
        return stage(map_texts(texts, build_shingle_sets, schema), "shingles")

    def _prefixes(self, candidates: DataFrame) -> DataFrame:
        """Return each document's rarest shingles for prefix filtering: any match must share one of them.

        The shared shingle must also be in the smaller document's shorter indexing prefix, marked `indexed`.
        """
        size = col("size")
        postings = candidates.selectExpr(
            "doc_id", "n_shingles AS size", "explode(shingles) AS shingle"
        )
        frequent = (
            postings.groupBy("shingle")
            .count()
            .filter(col("count") > _MAX_RARE_DOC_FREQUENCY)
        )
        rarest_first = Window.partitionBy("doc_id").orderBy(
            asc_nulls_first("count"), "shingle"
        )
        # Upper bound on the overlap of a pair whose first common shingle is this one.
        overlap = col("overlap")
        return (
            join_lookups(postings, Lookup.build(frequent, ["shingle"]))
            .withColumn("overlap", size + 1 - row_number().over(rarest_first))
            .filter(self._reaches(overlap, size))
            .select(
                "doc_id",
                "size",
                "shingle",
                self._reaches(overlap, 2 * size - overlap).alias("indexed"),
            )
        )

    def _meeting_points(self, candidates: DataFrame) -> DataFrame:
        """Return the `_prefixes` rows whose shingle can serve as a join key between two documents.

        Adds the shingle's document count (`holders`) and minimum `doc_id` (`first`). Near duplicates share
        most of their prefix, so shingles with the same posting list are reduced to one representative.
        """
        prefixes = stage(self._prefixes(candidates), "prefixes")
        shingle_stats = prefixes.groupBy("shingle").agg(
            count("*").alias("holders"),
            F.min("doc_id").alias("first"),
            bit_xor(xxhash64("doc_id", "indexed")).alias("fingerprint"),
            F.max("indexed").alias("indexed"),
        )
        join_keys = (
            shingle_stats.filter((col("holders") > 1) & col("indexed"))
            .groupBy("holders", "first", "fingerprint")
            .agg(F.min("shingle").alias("shingle"))
            .drop("fingerprint")
        )
        return stage(
            join_lookups(prefixes, Lookup.build(join_keys, ["shingle"]), how="inner"),
            "meeting-points",
        )

    def _links(self, candidates: DataFrame, count_links: bool) -> DataFrame:
        """Return the `_traverse` output for every tile pair that needs to be compared."""
        postings = self._meeting_points(candidates)
        # Blocking on the most frequent shingle keeps a document with its large cluster despite other overlaps.
        leader = min_by("first", struct(-col("holders"), "first")).alias("leader")
        doc_leaders = postings.groupBy("doc_id", "size").agg(leader)
        assignments = self._homes(doc_leaders, leader=col("leader"), settled=lit(False))
        multi_tile = assignments.filter(col("n_tiles") > 1)
        if count_links or multi_tile.isEmpty():
            return self._traverse(self._cells(postings, assignments), candidates)

        # Documents connected to the same pivot, in any tile, form a `settled` block that needs no self-join.
        local_links = self._traverse(self._tiles_with_guests(multi_tile), candidates)
        pivots = (
            local_links.filter("root_is_guest")
            .groupBy("doc_id")
            .agg(F.min("root").alias("guest"))
        )
        with_pivots = doc_leaders.join(pivots, "doc_id", "left")
        assignments = self._homes(
            with_pivots, leader=coalesce("guest", "leader"), settled=isnotnull("guest")
        )
        return local_links.union(
            self._traverse(self._cells(postings, assignments), candidates)
        )

    def _homes(self, members: DataFrame, leader: Column, settled: Column) -> DataFrame:
        """Assign each document a block (`family`) and tile (`home`); add the block's `n_members` and `n_tiles`."""
        members = members.withColumn(
            "family", struct(leader.alias("leader"), settled.alias("settled"))
        )
        n_members = count("*")
        tiles_needed = greatest(
            n_members / self.tile_documents, F.sum("size") / self.tile_shingles
        )
        size_aggs = n_members.alias("n_members"), least(
            ceil(tiles_needed), n_members
        ).alias("n_tiles")
        block_sizes = Lookup.build(
            members.groupBy("family").agg(*size_aggs), ["family"]
        )
        assigned_tile = struct(
            "family", pmod(xxhash64("doc_id"), "n_tiles").alias("tile")
        )
        return stage(
            join_lookups(members, block_sizes).withColumn("home", assigned_tile),
            "homes",
        )

    def _tiles_with_guests(self, assignments: DataFrame) -> DataFrame:
        """Build one self-join cell per tile, containing the tile's documents and its block's pivots."""
        is_pivot = pmod(xxhash64("doc_id", "leader"), "n_members") < _GUESTS
        tiles = when(is_pivot, _all_tiles()).otherwise(array("home.tile"))
        tile = struct("family", "tile")
        exploded = assignments.withColumn("tile", explode(tiles))
        return exploded.select(
            "doc_id",
            tile.alias("home"),
            tile.alias("target"),
            is_pivot.alias("is_guest"),
        )

    def _cells(self, postings: DataFrame, assignments: DataFrame) -> DataFrame:
        """Pair each document's `home` tile with every `target` tile that may contain a link not yet implied."""
        tiled_postings = postings.join(assignments.select("doc_id", "home"), "doc_id")
        block_stats = tiled_postings.groupBy("shingle", "home.family").agg(
            F.min("size").alias("smallest"),
            F.max("size").alias("largest"),
            F.min("home.tile").alias("first_tile"),
            F.max("home.tile").alias("last_tile"),
            F.max("indexed").alias("any_indexed"),
        )
        size = col("size")
        cross_block = (
            tiled_postings.join(block_stats, "shingle")
            .filter(
                (col("family") != col("home.family"))
                & (col("indexed") | col("any_indexed"))
            )
            .filter(
                self._reaches(size, col("smallest"))
                & self._reaches(col("largest"), size)
            )
            .groupBy("doc_id", "home", "family")
            .agg(sequence(F.min("first_tile"), F.max("last_tile")).alias("tiles"))
        )
        same_block = assignments.filter(~col("family.settled")).select(
            "doc_id", "home", "family", _all_tiles()
        )
        exploded = cross_block.unionByName(same_block).withColumn(
            "tile", explode("tiles")
        )
        target = struct("family", "tile").alias("target")
        return exploded.select("doc_id", "home", target, lit(False).alias("is_guest"))

    def _traverse(self, cells: DataFrame, candidates: DataFrame) -> DataFrame:
        """Group the shingle sets by cell and apply `_link_cell` to each group."""
        source, target = col("home"), col("target")
        cell_rows = cells.join(candidates.hint("merge"), "doc_id").select(
            to_json(array(least(source, target), greatest(source, target))).alias(
                "cell"
            ),
            (source <= target).alias("left"),
            (source >= target).alias("right"),
            *("is_guest", "doc_id", "copies", "shingles"),
        )
        schema = "doc_id bigint, root bigint, root_is_guest boolean, partners bigint"
        return stage(
            cell_rows.groupBy("cell").applyInArrow(
                lambda cell: self._link_cell(cell), schema
            ),
            "links",
        )

    def _link_cell(self, cell: pa.Table) -> pa.Table:
        """Return each matched document's match count (`partners`) and component `root`, preferably a pivot."""
        cell = cell.sort_by([("is_guest", "descending"), ("doc_id", "ascending")])
        shingle_sets = cell["shingles"].combine_chunks()
        copies = cell["copies"].to_numpy()
        left, right = (
            np.flatnonzero(cell[side].to_numpy()) for side in ("left", "right")
        )
        offsets = words.lengths_to_offsets(shingle_sets.value_lengths().to_numpy())
        a, b = find_similar_pairs(
            shingle_sets.flatten().to_numpy(), offsets, left, right, self.min_percent
        )

        n_matches = np.zeros(len(cell), np.int64)
        np.add.at(n_matches, a, copies[b])
        np.add.at(n_matches, b, copies[a])
        roots = cell.select(["doc_id", "is_guest"]).take(local_roots(len(cell), a, b))
        columns = {
            "doc_id": cell["doc_id"],
            "root": roots[0],
            "root_is_guest": roots[1],
            "partners": n_matches,
        }
        return pa.table(columns).filter(n_matches > 0)

    def _reaches(self, numerator: Column, denominator: Column) -> Column:
        return 100 * numerator >= self.min_percent * denominator


def _all_tiles() -> Column:
    return sequence(lit(0), col("n_tiles") - 1).alias("tiles")
