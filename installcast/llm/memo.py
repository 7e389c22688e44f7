"""Cache token ids per word, since a few frequent words make up most of any text."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from installcast.llm.words import concatenate, hash_words

# Enough for about a million words.
DEFAULT_CACHE_BYTES = 32 * 1024 * 1024


class MemoCache:
    """Memoizes the string-to-bytes function `compute`, limiting keys and values to `max_bytes` in total.

    Entries are stored in columnar arrays with a sorted hash index, using a quarter of the memory of a Python
    dict. A full cache evicts its newest entries: frequent words appear early, so older entries get more hits.
    """

    def __init__(
        self, compute: Callable[[str], bytes], max_bytes: int = DEFAULT_CACHE_BYTES
    ) -> None:
        self._compute = compute
        self._max_bytes = max_bytes
        self._keys = pa.array([""])
        self._values = pa.array([compute("")], pa.binary())
        self._hashes = hash_words(self._keys)
        self._rows = np.zeros(1, np.int32)

    @property
    def n_bytes(self) -> int:
        return self._keys.nbytes + self._values.nbytes

    def translate(self, strings: pa.Array, offsets: np.ndarray) -> pa.Array:
        """Look up or compute each string's value, and concatenate the values of each list in `offsets`."""
        encoded = strings.dictionary_encode()
        row_indices = self._find_or_add(encoded.dictionary)
        results = concatenate(
            self._values.take(row_indices).take(encoded.indices), offsets
        )
        while self.n_bytes > self._max_bytes and len(self._keys) > 1:
            self._keep_oldest(len(self._keys) * 3 // 4)
        return results

    def _find_or_add(self, distinct_keys: pa.Array) -> np.ndarray:
        hashes = hash_words(distinct_keys)
        order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[order])
        row_indices = np.empty(len(distinct_keys), np.int32)
        row_indices[order] = self._rows.take(positions, mode="clip")

        is_miss = pc.not_equal(self._keys.take(row_indices), distinct_keys).to_numpy(
            zero_copy_only=False
        )[order]
        miss_indices = order[is_miss]
        positions = positions[is_miss]
        row_indices[miss_indices] = len(self._keys) + np.arange(len(miss_indices))
        keys = distinct_keys.take(miss_indices)
        values = pa.array(
            map(self._compute, keys.to_numpy(zero_copy_only=False)), pa.binary()
        )
        self._keys = pa.concat_arrays([self._keys, keys])
        self._values = pa.concat_arrays([self._values, values])
        self._hashes = np.insert(self._hashes, positions, hashes[miss_indices])
        self._rows = np.insert(self._rows, positions, row_indices[miss_indices])
        return row_indices

    def _keep_oldest(self, count: int) -> None:
        keep_mask = self._rows < count
        self._keys, self._values = self._keys[:count], self._values[:count]
        self._hashes, self._rows = self._hashes[keep_mask], self._rows[keep_mask]
