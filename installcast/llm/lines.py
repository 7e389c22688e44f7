"""Remove exact and near-duplicate lines using a deletion-neighbourhood join.

An edit inserts, deletes or replaces one word. Two lines within k edits become equal if up to k words are
deleted from each, so every distinct line emits the hashes of all such variants as join keys.

Millions of lines can share a variant, for example when they differ only in a date. Lines that produce it by
deleting the same positions are equivalent match candidates, so only the earliest in each equivalence class
is kept. Each line is compared with these few representatives, never with the whole group.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    isnotnull,
    lit,
    md5,
    posexplode_outer,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    unhex,
    when,
    zeroifnull,
)

from installcast.llm import words
from installcast.llm.documents import deduplicate_by_id, null_to_empty, total_text_bytes
from installcast.llm.id_joins import join_lookup_by_id
from installcast.llm.repeats import TAG_DTYPE, find_duplicate_keys
from installcast.llm.tasks import group_offsets, map_texts
from installcast.operators.lookup import Lookup, join_lookups
from installcast.sources.scratch import stage

# Matches any run of ASCII whitespace within a line, except a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"[\t\x0B-\r][ \t\x0B-\r]*| [ \t\x0B-\r]+"
_BYTES_PER_WORD = 6
_TYPICAL_LINE_WORDS = 30

# Lines use a polynomial hash of their words, so multiplying by this shifts words one position left.
_HASH_BASE_INVERSE = np.uint64(pow(int(words.GOLDEN_RATIO_64), -1, 2**64))


class _Variants(NamedTuple):
    """Distinct deletion variants per line. `gaps` hashes all sets of deleted positions that yield the variant."""

    keys: np.ndarray
    gaps: np.ndarray
    lines: np.ndarray


@dataclass(frozen=True)
class LineDeduplicator:
    """Removes lines within `max_edits` of an earlier line, ordered by `doc_id` and then line number.

    Lines are split on "\\n" and compared as word sequences. Lines with fewer than `min_words` words are skipped
    (by default, only blank lines). Near matching requires the longer line to have at least `min_near_words`,
    since shorter lines match by chance: any two single-word lines are one edit apart. A line of n words has
    up to n^k variants, so `max_edits` above 1 is only practical for short lines.
    """

    max_edits: int = 1
    min_words: int = 1
    min_near_words: int = 5

    def __post_init__(self) -> None:
        if self.max_edits < 0 or not 1 <= self.min_words <= self.min_near_words:
            raise ValueError(
                "max_edits must not be negative, and min_words from 1 to min_near_words"
            )

    def repeats(self, docs: DataFrame) -> DataFrame:
        """Return one row per duplicate line: `doc_id`, zero-based `line_no`, its match, and `edits`.

        `first_doc_id` and `first_line_no` identify the earliest exact match, or else the earliest near match.
        """
        return self._repeats(deduplicate_by_id(docs.select("doc_id", "text")))

    def remove(self, docs: DataFrame) -> DataFrame:
        """Return each document's `doc_id`, deduplicated `text`, original `n_lines`, and removal details.

        `removed_lines` lists the removed line numbers, and `n_near` counts the near-duplicates among them.
        All other lines are unchanged. A null text stays null and counts as one empty line; a text with every
        line removed becomes empty. Input rows are deduplicated with `deduplicate_by_id`, other columns are
        ignored, and empty input gives empty output.
        """
        texts = deduplicate_by_id(docs.select("doc_id", "text"))
        removed = sort_array(collect_list("line_no")).alias("removed")
        n_near = count_if(col("edits") > 0).alias("near")
        duplicates_by_doc = self._repeats(texts).groupBy("doc_id").agg(removed, n_near)
        removed_lines = coalesce("removed", array())
        retained_lines = array_except(
            sequence(lit(0), size("lines") - 1), removed_lines
        )
        deduplicated_text = array_join(
            transform(retained_lines, lambda line_no: col("lines")[line_no]), "\n"
        )
        return (
            join_lookup_by_id(texts, Lookup.build(duplicates_by_doc, ["doc_id"]))
            .withColumn("lines", split(null_to_empty(), "\n"))
            .select(
                "doc_id",
                when(isnotnull("removed"), deduplicated_text)
                .otherwise(col("text"))
                .alias("text"),
                size("lines").cast("bigint").alias("n_lines"),
                removed_lines.alias("removed_lines"),
                zeroifnull("near").alias("n_near"),
            )
        )

    def _repeats(self, texts: DataFrame) -> DataFrame:
        exact_duplicates = stage(self._exact_repeats(texts), "equal-lines")
        duplicates_by_doc = exact_duplicates.groupBy("doc_id").agg(
            collect_list("line_no").alias("copied")
        )
        n_variants = (
            total_text_bytes(texts)
            / _BYTES_PER_WORD
            * _TYPICAL_LINE_WORDS ** (self.max_edits - 1)
        )
        shared_variants = self._shared_variants(
            texts, Lookup.build(duplicates_by_doc, ["doc_id"]), n_variants
        )
        near_duplicates = self._near_repeats(stage(shared_variants, "line-variants"))
        match_columns = (
            col(f"first.{name}").alias(f"first_{name}")
            for name in ("doc_id", "line_no")
        )
        return exact_duplicates.unionByName(near_duplicates).select(
            "doc_id", "line_no", *match_columns, "edits"
        )

    def _exact_repeats(self, texts: DataFrame) -> DataFrame:
        """Find exact duplicates (the zero-deletion variant). Runs first so they can skip variant generation."""
        normalized_lines = split(
            regexp_replace("text", _IRREGULAR_WHITESPACE_PATTERN, " "), "\n"
        )
        line = trim("line")
        position = struct("doc_id", "line_no")
        lines = (
            texts.select(
                "doc_id", posexplode_outer(normalized_lines).alias("line_no", "line")
            )
            .filter(substring_index(line, " ", self.min_words - 1) != line)
            .select("doc_id", "line_no", unhex(md5(line)).alias("digest"))
        )
        lines = stage(lines, "lines")
        groups = lines.groupBy("digest").agg(
            F.min(position).alias("first"), count("*").alias("size")
        )
        first_occurrences = Lookup.build(
            groups.filter(col("size") > 1).drop("size"), ["digest"]
        )
        duplicates = join_lookups(lines, first_occurrences, how="inner").filter(
            position > col("first")
        )
        return duplicates.select("doc_id", "line_no", "first", lit(0).alias("edits"))

    def _near_repeats(self, shared_variants: DataFrame) -> DataFrame:
        """Join each shared variant to the earliest line of each equivalence class, then verify edit distance."""

        def compute_distance(a: list[bytes], b: list[bytes]) -> int | None:
            return (
                edit_distance(a, b, self.max_edits)
                if max(len(a), len(b)) >= self.min_near_words
                else None
            )

        def compute_distances(left: pa.Array, right: pa.Array) -> pa.Array:
            pairs = zip(
                left.cast(pa.binary()).to_pylist(),
                right.cast(pa.binary()).to_pylist(),
                strict=True,
            )
            return pa.array(
                [compute_distance(a.split(), b.split()) for a, b in pairs], pa.int32()
            )

        position = struct("doc_id", "line_no")
        earliest = F.min(
            struct(position.alias("first"), col("line").alias("first_line"))
        ).alias("earliest")
        representatives = (
            shared_variants.groupBy("variant", "gaps")
            .agg(earliest)
            .select("variant", "earliest.*")
        )
        verified_match = when(col("edits") <= self.max_edits, struct("first", "edits"))
        return (
            shared_variants.join(representatives.hint("merge"), "variant")
            .filter(position > col("first"))
            .withColumn(
                "edits", arrow_udf(compute_distances, "int")("line", "first_line")
            )
            .groupBy("doc_id", "line_no")
            .agg(F.min(verified_match).alias("match"))
            .filter(isnotnull("match"))
            .select("doc_id", "line_no", "match.*")
        )

    def _shared_variants(
        self, texts: DataFrame, exact_duplicates: Lookup, n_variants: float
    ) -> DataFrame:
        """Find the few shared variants using packed keys, and expand only those into rows with their line text."""

        def extract_keys(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
            lines = pc.split_pattern(batch["text"], "\n")
            variants = self._variants(lines, batch["copied"])
            return (
                variants.keys,
                lines.value_parent_indices().to_numpy()[variants.lines],
            )

        def expand_variants(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            lines = pc.split_pattern(batch["text"], "\n")
            variants = self._variants(lines, batch["copied"])
            tags = pa.array(words.raw_bytes(batch["tags"])[0].view(TAG_DTYPE))
            is_shared = pc.is_in(variants.keys.astype(TAG_DTYPE), tags).to_numpy(
                zero_copy_only=False
            )
            keys, gaps, line_indices = (values[is_shared] for values in variants)
            row_indices = lines.value_parent_indices().to_numpy()[line_indices]
            yield pa.record_batch(
                {
                    "variant": keys.view(np.int64),
                    "gaps": gaps.view(np.int64),
                    "doc_id": batch["doc_id"].take(row_indices),
                    "line_no": (
                        line_indices - lines.offsets.to_numpy()[row_indices]
                    ).astype(np.int32),
                    "line": lines.values.take(line_indices),
                }
            )

        duplicate_keys = find_duplicate_keys(
            join_lookup_by_id(texts, exact_duplicates), extract_keys, n_variants
        )
        tagged = Lookup.build(
            duplicate_keys.join(exact_duplicates.table.hint("merge"), "doc_id", "left"),
            ["doc_id"],
        )
        schema = "variant bigint, gaps bigint, doc_id bigint, line_no int, line string"
        return map_texts(
            join_lookup_by_id(texts, tagged, how="inner"), expand_variants, schema
        )

    def _variants(
        self, lines: pa.ListArray, exact_duplicates: pa.ListArray
    ) -> _Variants:
        """Generate deletion neighbourhoods, skipping exact duplicates and lines too short for a near match."""
        tokens, offsets = words.split_words(lines.values)
        is_eligible = np.diff(offsets) >= max(
            self.min_words, self.min_near_words - self.max_edits
        )
        doc_offsets = lines.offsets.to_numpy()[
            exact_duplicates.value_parent_indices().to_numpy()
        ]
        is_eligible[doc_offsets + exact_duplicates.flatten().to_numpy()] = False
        return _hash_deletion_variants(
            words.hash_words(tokens),
            offsets,
            np.flatnonzero(is_eligible),
            self.max_edits,
        )


def edit_distance(a: Sequence, b: Sequence, max_edits: int) -> int:
    """Return the edit distance between two sequences, capped at `max_edits` + 1."""
    prefix_len = next(
        (index for index, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), None
    )
    if prefix_len is None:
        return min(abs(len(a) - len(b)), max_edits + 1)
    if max_edits == 0:
        return 1
    steps = (1, 1), (1, 0), (0, 1)
    return 1 + min(
        edit_distance(a[prefix_len + i :], b[prefix_len + j :], max_edits - 1)
        for i, j in steps
    )


def _hash_deletion_variants(
    hashes: np.ndarray, offsets: np.ndarray, lines: np.ndarray, max_edits: int
) -> _Variants:
    """Hash each variant incrementally, in constant time, from the variant with one fewer deletion."""
    word_to_line = words.parent_indices(offsets)
    positions = np.arange(len(hashes)) - offsets[word_to_line]
    terms = (
        hashes
        * np.cumprod(np.full(positions.max(initial=0) + 1, words.GOLDEN_RATIO_64))[
            positions
        ]
    )
    prefix_sums = np.cumulative_sum(terms, include_initial=True)
    suffix_sums = prefix_sums[offsets[1:]][word_to_line] - prefix_sums[1:]
    # The change in a line's hash when each word is deleted.
    deltas = suffix_sums * _HASH_BASE_INVERSE - suffix_sums - terms

    level = _Variants(
        np.diff(prefix_sums[offsets])[lines], np.ones(len(lines), np.uint64), lines
    )
    levels, next_word = [level], offsets[lines]
    for _ in range(max_edits):
        child_offsets = words.lengths_to_offsets(offsets[level.lines + 1] - next_word)
        parents = words.parent_indices(child_offsets)
        deleted = (next_word - child_offsets[:-1])[parents] + np.arange(len(parents))
        gaps = words.mix64(level.gaps[parents] + positions[deleted].astype(np.uint64))
        level = _Variants(
            level.keys[parents] + deltas[deleted], gaps, level.lines[parents]
        )
        levels.append(level)
        next_word = deleted + 1
        deltas = deltas * _HASH_BASE_INVERSE
    keys, gaps, lines = map(np.concatenate, zip(*levels, strict=True))
    return _merge_duplicate_variants(_Variants(words.mix64(keys), gaps, lines))


def _merge_duplicate_variants(variants: _Variants) -> _Variants:
    """Merge duplicate variants of the same line, such as those from deleting either of two identical words."""
    composite_keys = variants.keys + variants.lines.astype(np.uint64)
    order = np.argsort(composite_keys)
    starts = group_offsets(composite_keys[order])[:-1]
    keep_mask = np.zeros(len(order), bool)
    keep_mask[order[starts]] = True
    gaps = np.zeros_like(variants.gaps)
    gaps[order[starts]] = np.add.reduceat(variants.gaps[order], starts)
    return _Variants(
        variants.keys[keep_mask], gaps[keep_mask], variants.lines[keep_mask]
    )
