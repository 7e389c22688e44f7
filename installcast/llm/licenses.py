"""Detect licenses with an exact containment join of text blocks and templates, using only Spark built-ins.

Tokens are word bigrams, so scattered words from a notice do not produce a match. Blocks are overlapping
windows over a text, so any passage no longer than the stride is fully contained in one block, regardless of
line breaks. A block matches a template if it contains enough of the template's distinct tokens.

The join uses prefix filtering: tokens are ordered by block frequency across the corpus, rarest first. A
match must then share a token in the template's prefix, so only prefixes are indexed and probed.
"""

import itertools
import json
import math
import re
import string
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    from_json,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    zeroifnull,
    zip_with,
)

from installcast.llm.documents import deduplicate_by_id, null_to_empty
from installcast.llm.license_templates import PHRASES, TEMPLATES
from installcast.sources.scratch import stage

# Limit the token count because templates are embedded in the query plan and their index is broadcast.
MAX_TEMPLATE_TOKENS = 50_000

# Matches a word in lowercased text: digits, the letters a to z and any non-ASCII character.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_MIN_STRIDE = 64
_INDEX_SCHEMA = (
    "array<struct<template int, label string, needed int, wanted array<int>>>"
)


@dataclass(frozen=True)
class LicenseScanner:
    """Detects licenses by phrase and template. A matching block has at least `min_percent` of a template's tokens."""

    templates: Mapping[str, str] = field(default_factory=TEMPLATES.copy)
    phrases: Mapping[str, str] = field(default_factory=PHRASES.copy)
    min_percent: int = 80

    def __post_init__(self) -> None:
        sizes = [len(tokens) for tokens in self._template_tokens()]
        if not 0 < self.min_percent <= 100:
            raise ValueError("min_percent must be from 1 to 100")
        if not sizes or not all(sizes) or not all(map(_split, self.phrases)):
            raise ValueError(
                "there must be templates, each of two words or more, and no empty phrase"
            )
        if sum(sizes) > MAX_TEMPLATE_TOKENS:
            raise ValueError(
                f"the templates have more than {MAX_TEMPLATE_TOKENS} tokens"
            )

    @property
    def stride(self) -> int:
        """Block stride in words. Block k has the tokens starting at words k * stride to (k + 2) * stride - 1."""
        return max(_MIN_STRIDE, *(len(_split(template)) for template in self.templates))

    def matches(self, docs: DataFrame) -> DataFrame:
        """Return one row per matching (block, template) pair.

        The columns are `doc_id`, the block's `start_word`, the `template` index, its `label`, and
        `containment`: the fraction of the template's tokens found in the block.
        """
        return self._join(self._outline(docs))

    def scan(self, docs: DataFrame) -> DataFrame:
        """Return the word count, phrase positions and license labels for each document.

        `n_base` counts phrase matches; `first_word` and `last_word` are the zero-based start positions of the
        first and last match, or null. `base_labels` lists phrase labels and `labels` adds template labels, both
        sorted and comma-separated. `score` is the highest containment: 1 for a phrase match, 0 for no match.
        A null or empty text has no words and no labels. Input rows are deduplicated with `deduplicate_by_id`,
        other columns are ignored, and empty input gives empty output.
        """
        features = self._outline(docs)
        aggregations = collect_set("label").alias("matched"), F.max(
            "containment"
        ).alias("containment")
        matched = self._join(features).groupBy("doc_id").agg(*aggregations)
        base_labels = col("places.label")
        return features.join(matched.hint("merge"), "doc_id", "left").select(
            "doc_id",
            "n_words",
            size("places").cast("bigint").alias("n_base"),
            array_min("places.word").alias("first_word"),
            array_max("places.word").alias("last_word"),
            _format_labels(base_labels).alias("base_labels"),
            _format_labels(concat(base_labels, coalesce("matched", array()))).alias(
                "labels"
            ),
            when(size("places") > 0, 1.0)
            .otherwise(zeroifnull("containment"))
            .alias("score"),
        )

    def _template_tokens(self) -> list[set[str]]:
        return [
            set(map(" ".join, itertools.pairwise(words)))
            for words in map(_split, self.templates)
        ]

    def _outline(self, docs: DataFrame) -> DataFrame:
        """Extract match features in one pass. Tokens absent from all templates add no overlap and are dropped."""
        vocabulary = sorted(set().union(*self._template_tokens()))
        first_words, second_words = (
            sorted(set(words))
            for words in zip(*(token.split(" ") for token in vocabulary))
        )

        def build_bigram(first: Column, second: Column) -> Column:
            bigram = concat_ws(" ", first, second)
            return when(
                first.isin(first_words)
                & second.isin(second_words)
                & bigram.isin(vocabulary),
                bigram,
            )

        def build_block(start: Column) -> Column:
            return array_distinct(
                array_compact(F.slice("tokens", start + 1, 2 * self.stride))
            )

        lowercased = translate(
            null_to_empty(), string.ascii_uppercase, string.ascii_lowercase
        )
        n_words = size("words")
        last_start = greatest(size("tokens") - self.stride - 1, lit(0))
        starts = sequence(lit(0), last_start, lit(self.stride))
        features = (
            deduplicate_by_id(docs.select("doc_id", "text"))
            .select(
                "doc_id",
                regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0).alias("words"),
            )
            .select(
                "doc_id",
                n_words.cast("bigint").alias("n_words"),
                self._phrase_places(col("words")).alias("places"),
                zip_with("words", F.slice("words", 2, n_words), build_bigram).alias(
                    "tokens"
                ),
            )
            .select(
                "doc_id",
                "n_words",
                "places",
                transform(starts, build_block).alias("blocks"),
            )
        )
        return stage(features, "license-blocks")

    def _phrase_places(self, words: Column) -> Column:
        def find_matches(phrase: list[str], label: str) -> Column:
            def match_at(word: Column, position: Column) -> Column:
                is_match = (word == phrase[0]) & (
                    F.slice(words, position + 1, len(phrase)) == lit(phrase)
                )
                return when(
                    is_match, struct(position.alias("word"), lit(label).alias("label"))
                )

            return when(
                array_contains(words, phrase[0]),
                array_compact(transform(words, match_at)),
            )

        empty_matches = array().cast("array<struct<word bigint, label string>>")
        phrase_matches = (
            find_matches(_split(phrase), label)
            for phrase, label in self.phrases.items()
        )
        return flatten(array_compact(array(empty_matches, *phrase_matches)))

    def _join(self, features: DataFrame) -> DataFrame:
        blocks = features.select(
            "doc_id", posexplode("blocks").alias("block", "tokens")
        )
        # Safe to collect: at most one row per template token.
        frequency = dict(
            blocks.select(explode("tokens")).groupBy("col").count().collect()
        )
        vocabulary = set().union(*self._template_tokens())
        sorted_tokens = sorted(
            vocabulary, key=lambda token: (frequency.get(token, 0), token)
        )
        ranks = {token: rank for rank, token in enumerate(sorted_tokens)}

        template_ranks = [
            sorted(map(ranks.get, tokens)) for tokens in self._template_tokens()
        ]
        templates = [
            {
                "template": i,
                "label": label,
                "needed": self._needed(len(token_ranks)),
                "wanted": token_ranks,
            }
            for i, (label, token_ranks) in enumerate(
                zip(self.templates.values(), template_ranks, strict=True)
            )
        ]
        min_overlap = col("needed")
        block_size = size("held")
        template_size = size("wanted")
        prefix_index = (
            features.sparkSession.range(1, numPartitions=1)
            .select(inline(from_json(lit(json.dumps(templates)), _INDEX_SCHEMA)))
            .select(
                "*",
                posexplode(F.slice("wanted", 1, template_size - min_overlap + 1)).alias(
                    "wanted_at", "rank"
                ),
            )
        )

        min_block_size = min(template["needed"] for template in templates)
        # Map lookups are linear scans, so include only observed tokens, most frequent first.
        observed_ranks = {
            token: ranks[token]
            for token in reversed(sorted_tokens)
            if token in frequency
        }
        rank_map = from_json(lit(json.dumps(observed_ranks)), "map<string, int>")
        probes = (
            blocks.filter(size("tokens") >= min_block_size)
            .withColumn(
                "held", sort_array(transform("tokens", lambda token: rank_map[token]))
            )
            .select(
                "*",
                posexplode(F.slice("held", 1, block_size - min_block_size + 1)).alias(
                    "held_at", "rank"
                ),
            )
        )

        length_filter = block_size >= min_overlap
        positional_filter = (
            least(block_size - col("held_at"), template_size - col("wanted_at"))
            >= min_overlap
        )
        overlap = array_intersect("held", "wanted")
        # The join emits a pair once per shared prefix token; keep only the first to deduplicate.
        is_verified = (size(overlap) >= min_overlap) & (
            array_min(overlap) == col("rank")
        )
        return (
            probes.join(broadcast(prefix_index), "rank")
            .filter(length_filter & positional_filter & is_verified)
            .select(
                "doc_id",
                (col("block").cast("bigint") * self.stride).alias("start_word"),
                "template",
                "label",
                (size(overlap) / template_size).alias("containment"),
            )
        )

    def _needed(self, n_tokens: int) -> int:
        return math.ceil(self.min_percent * n_tokens / 100)


def _split(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.translate(_TO_LOWER))


def _format_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")
