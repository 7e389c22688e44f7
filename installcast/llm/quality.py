"""Document quality filters based on compression ratio.

Prose compresses within a known range, repetitive text far more and noise far less. Short texts compress worse
than long ones, so each length range has its own band of accepted ratios. Fixed-size chunks are also checked,
because a document that is half repetitive and half random can have a normal overall ratio.
"""

import bisect
import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log2, octet_length, posexplode_outer, when

from installcast.llm import words
from installcast.llm.documents import with_struct_fields
from installcast.llm.tasks import apply_to_texts
from installcast.sources.scratch import stage


class CompressionBand(NamedTuple):
    """Inclusive range of accepted compressed-to-raw size ratios for texts of at least `min_bytes`."""

    min_bytes: int
    low: float
    high: float


# Wide enough for prose in any script at zstd level 3: multi-byte alphabets fall near the lower bounds,
# ideographs near the upper bounds. Below 256 bytes the frame header outweighs any savings.
PROSE_BANDS = (
    CompressionBand(0, 0.30, 10.0),
    CompressionBand(256, 0.27, 0.92),
    CompressionBand(512, 0.24, 0.82),
    CompressionBand(1024, 0.21, 0.76),
    CompressionBand(2048, 0.19, 0.72),
    CompressionBand(8192, 0.16, 0.66),
    CompressionBand(32768, 0.14, 0.60),
)

SYMBOLS = b"#*$%&|<>"

_METRIC_TYPES = {
    "n_words": "bigint",
    "word_chars": "bigint",
    "n_symbols": "bigint",
    "n_dup_lines": "bigint",
    "n_repeat_words": "bigint",
    "base_failed": "boolean",
    "kept": "boolean",
    "ratio": "double",
    "n_chunks": "bigint",
    "n_repetitive_chunks": "bigint",
    "n_incompressible_chunks": "bigint",
    "reason": "string",
}
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_REPEAT_NGRAM_SIZE = 3
_COMPRESSION_LEVEL = 3
_RATIO_STEPS = 1000
_QUARTILES = (0.25, 0.5, 0.75)
_CHUNK_BAND_NUMBER = -1
# Two bands per doubling of length, up to Spark's maximum string size.
_N_LENGTH_BANDS = 62
# With this many distinct lengths in a band, it takes five outliers to reach a quartile.
_WELL_FILLED_LENGTHS = 20


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a document must meet. `chunk_band.min_bytes` is the chunk size."""

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: tuple[CompressionBand, ...] = PROSE_BANDS
    chunk_band: CompressionBand = CompressionBand(1024, 0.21, 0.76)
    max_odd_chunk_share: float = 0.3

    def __post_init__(self) -> None:
        starts = [band.min_bytes for band in self.bands]
        if (
            starts[:1] != [0]
            or starts != sorted(set(starts))
            or self.chunk_band.min_bytes < 1
        ):
            raise ValueError(
                "bands must start at 0 bytes and ascend, and chunks must not be empty"
            )

    def fitted_to(
        self,
        docs: DataFrame,
        iqr_factor: float = 3.0,
        min_low_margin: float = 0.1,
        min_high_margin: float = 0.2,
    ) -> "QualityRules":
        """Return these rules narrowed to a corpus, fitting the chunk band and two bands per doubling of length.

        A ratio is an outlier if it is more than `iqr_factor` interquartile ranges beyond the nearer quartile,
        and also `min_low_margin` below or `min_high_margin` above the median, both as fractions of the median.
        The upper margin is wider because the ratios of good prose are right-skewed.

        The fit uses every document that passes the word count checks, with all its chunks. Each distinct byte
        length has equal weight, so a large group of duplicates cannot skew the bounds. Sparse or empty bands
        take their bounds from the nearest well-populated ones, or from the non-empty ones if no band is well
        populated. With no documents, the bounds are unchanged.
        """
        bounds, n_lengths = {}, {}
        for index, rows in itertools.groupby(
            sorted(self._ratio_histogram(docs)), key=lambda row: row[0]
        ):
            _, bins, weights = np.array(list(rows), float).T
            q1, median, q3 = np.quantile(
                bins, _QUARTILES, weights=weights, method="inverted_cdf"
            )
            low = min(q1 - iqr_factor * (q3 - q1), (1 - min_low_margin) * median)
            # Ratios were rounded down, so use the bin's upper edge as the upper bound.
            high = max(q3 + iqr_factor * (q3 - q1), (1 + min_high_margin) * median) + 1
            bounds[index] = float(low / _RATIO_STEPS), float(high / _RATIO_STEPS)
            n_lengths[index] = round(weights.sum())
        if not bounds:
            return self
        chunk_band = _narrow_band(
            self.chunk_band, *bounds.pop(_CHUNK_BAND_NUMBER, (0.0, math.inf))
        )
        reliable = {
            index: fit
            for index, fit in bounds.items()
            if n_lengths[index] >= _WELL_FILLED_LENGTHS
        }
        fitted = _extrapolate_bands(reliable or bounds)
        starts = sorted({band.min_bytes for band in (*self.bands, *fitted)})
        pairs = (
            (start, _find_band(self.bands, start), _find_band(fitted, start))
            for start in starts
        )
        bands = (
            _narrow_band(CompressionBand(start, old.low, old.high), new.low, new.high)
            for start, old, new in pairs
        )
        return replace(self, bands=tuple(bands), chunk_band=chunk_band)

    def verdict(self, text: Column | str = "text") -> Column:
        """Return a struct of the columns that `assess` appends."""
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in _METRIC_TYPES.items()
        )
        return apply_to_texts(self._verdicts, schema, text)

    def assess(self, docs: DataFrame) -> DataFrame:
        """Append quality metrics for each row's full `text`, a `kept` flag, and the `reason` if rejected.

        `word_chars` counts code points in words, `n_symbols` counts `SYMBOLS`, `n_dup_lines` counts non-blank
        lines that duplicate an earlier line, and `n_repeat_words` counts words in repeated trigrams.
        `base_failed` flags too few words or too many repeated ones. To be kept, a document must also have a
        `ratio` within the band for its length, and at most `max_odd_chunk_share` of its chunks outside the
        chunk band. The last chunk is aligned to the end of the text and may overlap the previous one; a text
        shorter than the chunk size has no chunks.

        A null or empty text gets zero counts and ratio 1, and is rejected as too short. Existing columns with
        the same names are overwritten, duplicate rows are preserved, and empty input returns no rows.
        """
        return with_struct_fields(docs, self.verdict(), list(_METRIC_TYPES))

    def _ratio_histogram(self, docs: DataFrame) -> list[Row]:
        """Collect a weighted histogram of compression ratios as (band index, ratio bin, weight) rows."""
        n_bytes = octet_length("text")
        ratios = apply_to_texts(self._ratios, "array<double>", "text")
        exploded = docs.select(
            n_bytes.alias("n_bytes"), posexplode_outer(ratios).alias("place", "ratio")
        )
        band = when(col("place") == 0, floor(2 * log2("n_bytes"))).otherwise(
            _CHUNK_BAND_NUMBER
        )
        ratio_bin = floor(col("ratio") * _RATIO_STEPS)
        counts = stage(
            exploded.groupBy(
                "n_bytes", band.alias("band"), ratio_bin.alias("step")
            ).count(),
            "ratios",
        )
        weight = col("count") / F.sum("count").over(
            Window.partitionBy("n_bytes", "band")
        )
        # Decimal sums are order-independent. The collected result is at most about 60 bands of 1,000 bins.
        weighted = counts.dropna().withColumn("weight", weight.cast("decimal(16, 15)"))
        return weighted.groupBy("band", "step").agg(F.sum("weight")).collect()

    def _ratios(self, texts: pa.Array) -> pa.Array:
        """Return each text's ratio followed by its chunk ratios, or an empty list if it fails the word checks."""
        compress = zstandard.ZstdCompressor(level=_COMPRESSION_LEVEL).compress
        failed_mask = np.any(
            list(self._word_faults(_count_words(texts)).values()), axis=0
        )
        parts_per_text = (
            (
                [text, *_split_into_chunks(text, self.chunk_band.min_bytes)]
                if text and not failed
                else []
            )
            for text, failed in zip(
                texts.cast(pa.binary()).to_pylist(), failed_mask, strict=True
            )
        )
        ratios = [
            [len(compress(part)) / len(part) for part in parts]
            for parts in parts_per_text
        ]
        return pa.array(ratios, pa.list_(pa.float64()))

    def _word_faults(self, counts: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        return {
            "too_short": counts["n_words"] < self.min_words,
            "repeated_words": 100 * counts["n_repeat_words"]
            > self.max_repeat_percent * counts["n_words"],
        }

    def _verdicts(self, texts: pa.Array) -> pa.Array:
        raw_texts = texts.cast(pa.binary()).to_pylist()
        metrics = _count_words(texts) | self._compress(raw_texts)
        metrics["n_dup_lines"] = np.array(
            [_count_repeated_lines(text) for text in raw_texts], np.int64
        )

        _, low, high = np.array(
            [_find_band(self.bands, len(text)) for text in raw_texts]
        ).T
        n_outlier_chunks = (
            metrics["n_repetitive_chunks"] + metrics["n_incompressible_chunks"]
        )
        failures = {
            **self._word_faults(metrics),
            "repetitive": metrics["ratio"] < low,
            "incompressible": metrics["ratio"] > high,
            "odd_chunks": n_outlier_chunks
            > self.max_odd_chunk_share * metrics["n_chunks"],
        }
        metrics["base_failed"] = failures["too_short"] | failures["repeated_words"]
        metrics["kept"] = ~np.any(list(failures.values()), axis=0)
        first_failure = pa.array(
            np.argmax(list(failures.values()), axis=0), mask=metrics["kept"]
        )
        metrics["reason"] = pa.array(list(failures)).take(first_failure)
        return pa.StructArray.from_arrays(
            [metrics[name] for name in _METRIC_TYPES], list(_METRIC_TYPES)
        )

    def _compress(self, texts: list[bytes]) -> dict[str, np.ndarray]:
        compress = zstandard.ZstdCompressor(level=_COMPRESSION_LEVEL).compress
        chunk_size, low, high = self.chunk_band
        chunked = [_split_into_chunks(text, chunk_size) for text in texts]
        offsets = words.lengths_to_offsets([len(chunks) for chunks in chunked])
        ratios = np.array(
            [
                len(compress(chunk)) / chunk_size
                for chunks in chunked
                for chunk in chunks
            ]
        )
        return {
            "ratio": np.array(
                [len(compress(text)) / len(text) if text else 1.0 for text in texts]
            ),
            "n_chunks": np.diff(offsets),
            "n_repetitive_chunks": words.list_sums(ratios < low, offsets),
            "n_incompressible_chunks": words.list_sums(ratios > high, offsets),
        }


def _find_band(bands: Sequence[CompressionBand], n_bytes: int) -> CompressionBand:
    return bands[bisect.bisect(bands, n_bytes, key=lambda band: band.min_bytes) - 1]


def _band_start(index: int) -> int:
    return math.ceil(2 ** (index / 2))


def _narrow_band(band: CompressionBand, low: float, high: float) -> CompressionBand:
    return CompressionBand(band.min_bytes, max(band.low, low), min(band.high, high))


def _extrapolate_bands(
    fitted_bounds: dict[int, tuple[float, float]],
) -> list[CompressionBand]:
    """Build bands for all lengths from fitted (low, high) bounds, keyed by band index in ascending order.

    Longer prose compresses better, so estimated bounds are scaled to follow the midpoints of `PROSE_BANDS`.
    No upper bound is extrapolated to the shortest texts, because the frame header dominates their ratio.
    """
    starts = np.array([_band_start(index) for index in range(_N_LENGTH_BANDS)])
    prose_starts, prose_lows, prose_highs = np.array(PROSE_BANDS[1:]).T
    trend = np.interp(
        np.log(starts), np.log(prose_starts), (prose_lows + prose_highs) / 2
    )
    fitted_indices = list(fitted_bounds)
    lows, highs = (
        trend
        * np.interp(
            range(_N_LENGTH_BANDS), fitted_indices, bounds / trend[fitted_indices]
        )
        for bounds in np.array(list(fitted_bounds.values())).T
    )
    highs[starts < prose_starts[0]] = math.inf
    estimated = enumerate(zip(lows.tolist(), highs.tolist(), strict=True))
    bands = (
        CompressionBand(_band_start(index), *fitted_bounds.get(index, bounds))
        for index, bounds in estimated
    )
    return [CompressionBand(0, 0.0, math.inf), *bands]


def _split_into_chunks(text: bytes, size: int) -> list[bytes]:
    if len(text) < size:
        return []
    return [
        *(text[start : start + size] for start in range(0, len(text) - size, size)),
        text[-size:],
    ]


def _count_repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_words(texts: pa.Array) -> dict[str, np.ndarray]:
    tokens, offsets = words.split_words(texts)
    ngram_hashes, is_complete = words.hash_ngrams(
        words.hash_words(tokens), offsets, _REPEAT_NGRAM_SIZE
    )
    # Salt with the row index so that identical n-grams in different texts are not counted as duplicates.
    keys = ngram_hashes + words.parent_indices(offsets).astype(np.uint64)
    repeat_starts = np.flatnonzero(is_complete)[words.is_duplicated(keys[is_complete])]
    in_repeat = np.zeros(len(tokens), bool)
    for shift in range(_REPEAT_NGRAM_SIZE):
        in_repeat[repeat_starts + shift] = True
    data, byte_offsets = words.raw_bytes(texts)
    return {
        "n_words": np.diff(offsets),
        "word_chars": words.list_sums(pc.utf8_length(tokens).to_numpy(), offsets),
        "n_symbols": np.diff(
            np.searchsorted(np.flatnonzero(_IS_SYMBOL[data]), byte_offsets)
        ),
        "n_repeat_words": words.list_sums(in_repeat, offsets),
    }
