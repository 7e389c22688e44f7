"""Compression-based language identification: predict the language whose dictionary compresses a text best.

Each dictionary is raw text in one language that zstandard can reference. Only lowercased letters are
compressed, since digits, symbols and case carry no language signal. Long texts are compressed in full, but
in chunks; otherwise back-references would soon point to the text itself instead of the dictionary.
"""

import functools
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_join,
    col,
    collect_set,
    create_map,
    greatest,
    isnotnull,
    length,
    lit,
    lower,
    regexp_replace,
    rlike,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from installcast.llm.documents import with_struct_fields
from installcast.llm.tasks import apply_to_texts, sanitize_utf8

UNDETERMINED = "und"
MIN_MARGIN = 0.02

_PREDICTION_SCHEMA = "lang_pred string, score double, accepted boolean"
_PREDICTION_FIELDS = ("lang_pred", "score", "accepted")
_CHUNK_BYTES = 2048

# The lowest level that searches multiple candidates per match; four-byte matches capture single syllables.
_COMPRESSION_LEVEL = 5
_MIN_MATCH = 4


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one raw-content compression dictionary per language."""

    dictionaries: Mapping[str, bytes]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        texts_per_language: int = 256,
        excerpt_chars: int = 512,
        max_languages: int = 256,
    ) -> "LanguageModel":
        """Build each dictionary from the middle `excerpt_chars` of up to `texts_per_language` texts.

        Samples by hash from all rows with a non-null `lang` and a letter in their excerpt, so the result is
        independent of ids and partitioning, and duplicate texts count once. The three limits bound the model
        size, to about 128 kB per language by default. Raises `ValueError` if `max_languages` is exceeded.
        """
        start = greatest((length("text") - excerpt_chars) / 2, lit(0)).cast("int") + 1
        excerpt = sanitize_utf8(substring("text", start, excerpt_chars))
        labelled = docs.filter(isnotnull("lang")).select(
            "lang", excerpt.alias("excerpt")
        )
        excerpts = labelled.filter(_has_letter("excerpt")).withColumn(
            "draw", xxhash64("excerpt")
        )
        counts = (
            excerpts.groupBy("lang")
            .agg(approx_count_distinct("draw"))
            .take(max_languages + 1)
        )
        if len(counts) > max_languages:
            raise ValueError(f"the column lang has more than {max_languages} values")
        if not counts:
            return cls({})

        # Only the lowest hashes are sampled, so filter during the scan, oversampling to allow for variance.
        n_candidates = 2 * texts_per_language + 32
        fractions = create_map(
            *(
                lit(item)
                for lang, count in counts
                for item in (lang, n_candidates / count)
            )
        )
        sampled = excerpts.filter(col("draw") / 2.0**64 + 0.5 <= fractions[col("lang")])
        sorted_excerpts = sort_array(
            collect_set(struct("draw", _extract_letters("excerpt").alias("letters")))
        )
        content = array_join(
            F.slice(sorted_excerpts["letters"], 1, texts_per_language), " "
        )
        return cls(
            {
                lang: text.encode()
                for lang, text in sampled.groupBy("lang").agg(content).collect()
            }
        )

    def verdict(
        self, text: Column | str = "text", min_margin: float = MIN_MARGIN
    ) -> Column:
        """Return the prediction as a struct of `lang_pred`, `score` and `accepted`; see `identify`."""
        classify = functools.partial(
            _classify, tuple(sorted(self.dictionaries.items())), min_margin
        )
        return apply_to_texts(
            classify,
            _PREDICTION_SCHEMA,
            when(_has_letter(text), _extract_letters(text)),
        )

    def identify(self, docs: DataFrame, min_margin: float = MIN_MARGIN) -> DataFrame:
        """Append `lang_pred`, `score` and `accepted` to every row, based only on its full `text`.

        The score is the margin, from 0 to 1: the relative reduction in compressed size over the second-best
        language. A single-language model is compared with compression without a dictionary. Texts scoring
        below `min_margin` keep their prediction but are not accepted, and ties are broken by language name.
        Null texts, texts without letters, and all texts under an empty model get "und" and score 0. Existing
        columns with these names are replaced, duplicate rows are kept, and empty input gives empty output.
        """
        return with_struct_fields(
            docs, self.verdict("text", min_margin), _PREDICTION_FIELDS
        )


def _has_letter(text: Column | str) -> Column:
    return rlike(text, lit(r"\p{L}"))


def _extract_letters(text: Column | str) -> Column:
    """Lowercase and collapse runs of non-letters to a space. Single spaces need no change and are skipped."""
    return regexp_replace(lower(text), r"[^\p{L}\p{M}]{2,}|[^\p{L}\p{M} ]", " ")


@functools.lru_cache(maxsize=1)
def _build_compressors(
    dictionaries: tuple[tuple[str, bytes], ...],
) -> list[zstandard.ZstdCompressor]:
    """Build one compressor per language with the same settings, padding to two with dictionary-free baselines."""
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_CHUNK_BYTES,
        dict_size=max((len(content) for _, content in dictionaries), default=0),
        min_match=_MIN_MATCH,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=0,
    )
    compressors = []
    for _, content in dictionaries:
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=parameters)
        compressors.append(
            zstandard.ZstdCompressor(
                compression_params=parameters, dict_data=dictionary
            )
        )
    return compressors + [zstandard.ZstdCompressor(compression_params=parameters)] * (
        2 - len(compressors)
    )


def _classify(
    dictionaries: tuple[tuple[str, bytes], ...], min_margin: float, texts: pa.Array
) -> pa.Array:
    compressors = _build_compressors(dictionaries)
    sizes = np.zeros((len(texts), len(compressors)), np.int64)
    chunked = [
        [
            text[start : start + _CHUNK_BYTES]
            for start in range(0, len(text), _CHUNK_BYTES)
        ]
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    # Process one language at a time to keep its dictionary in the CPU cache.
    for lang_index, compressor in enumerate(compressors):
        sizes[:, lang_index] = [
            sum(map(len, map(compressor.compress, chunks))) for chunks in chunked
        ]

    best_index = sizes[:, : max(len(dictionaries), 1)].argmin(axis=1)
    second_best_size = np.partition(sizes, 1, axis=1)[:, 1]
    is_known = (second_best_size > 0) & bool(dictionaries)
    margin = np.where(
        is_known,
        1 - sizes[np.arange(len(texts)), best_index] / np.maximum(second_best_size, 1),
        0.0,
    )
    labels = pa.array([*(language for language, _ in dictionaries), UNDETERMINED])
    predicted = labels.take(np.where(is_known, best_index, len(dictionaries)))
    return pa.StructArray.from_arrays(
        [predicted, margin, is_known & (margin >= min_margin)], _PREDICTION_FIELDS
    )
