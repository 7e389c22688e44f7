"""Vectorized hashing of the words and n-grams in a batch of texts into flat arrays of 64-bit hashes.

Words are delimited by ASCII whitespace. Lists use the Arrow layout: one flat array of values, plus offsets
that mark the start of each list and the end of the last one.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Words longer than this are rare enough to hash individually.
_VECTORIZED_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ values >> 30) * _MULTIPLIERS[0]
    values = (values ^ values >> 27) * _MULTIPLIERS[1]
    return values ^ values >> 31


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive lists to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values)[offsets])


def raw_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string array's bytes, and the offsets into it."""
    strings = strings.cast(pa.binary())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack numeric lists into binary values, which Spark transfers much faster than arrays."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def concatenate(strings: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the binary strings in each list."""
    data, byte_offsets = raw_bytes(strings)
    return binary_array(data, byte_offsets[offsets])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of words, and return it with the offsets of each text."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    return (
        parts.values.filter(is_word),
        lengths_to_offsets(is_word)[parts.offsets.to_numpy()],
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Hash each word in 8-byte blocks, vectorized across words."""
    data, offsets = raw_bytes(words)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    u64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    starts, lengths = offsets[:-1], np.diff(offsets)
    hashes = mix64(
        lengths.astype(np.uint64) * GOLDEN_RATIO_64
        ^ u64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    )
    pending = np.flatnonzero(lengths > 8)
    for block_offset in range(8, _VECTORIZED_BYTES, 8):
        remaining = lengths[pending] - block_offset
        block = (
            u64_view[starts[pending] + block_offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ block)
        pending = pending[remaining > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[offsets[i] : offsets[i + 1]])
    return hashes


def hash_ngrams(
    hashes: np.ndarray, offsets: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the n-gram starting at each word, and whether the full n-gram fits in its text."""
    remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(hashes))
    ngram_hashes = hashes.copy()
    for step in range(1, min(ngram_size, len(hashes))):
        extended = ngram_hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:]
        np.copyto(ngram_hashes[:-step], extended, where=remaining[:-step] > step)
    return mix64(ngram_hashes), remaining >= ngram_size


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur more than once."""
    order = np.argsort(values)
    sorted_values = values[order]
    pair_starts = np.flatnonzero(sorted_values[1:] == sorted_values[:-1])
    duplicate_mask = np.zeros(len(values), bool)
    duplicate_mask[order[pair_starts]] = duplicate_mask[order[pair_starts + 1]] = True
    return duplicate_mask
