"""Set similarity join over a bounded number of sets, using dual traversal of signature trees.

Each leaf is the token bitmap of one set. An internal node stores the bitwise OR of its children's bitmaps
and their minimum and maximum set sizes. The bits shared by two nodes give an upper bound on the overlap of
any two sets below them, so node pairs that cannot reach the threshold are pruned. Each shared token has its
own bit, so the bound is exact at the leaves.
"""

from typing import NamedTuple

import numpy as np

from installcast.llm.words import is_duplicated, parent_indices

_FANOUT = 4

# Number of 64-bit bitmap words compared per batch.
_STEP_WORDS = 1 << 20


class _Level(NamedTuple):
    """The nodes at one tree depth. The children of node n start at index n * fanout in the level below."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> "_Level":
        starts = np.arange(0, len(self.bitmaps), _FANOUT)
        return _Level(
            np.bitwise_or.reduceat(self.bitmaps, starts),
            np.minimum.reduceat(self.smallest, starts),
            np.maximum.reduceat(self.largest, starts),
        )


def find_similar_pairs(
    tokens: np.ndarray,
    offsets: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    min_percent: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs of sets from `left` and `right` with a Jaccard similarity of at least `min_percent`.

    Both arrays hold set indices and must be disjoint or identical. A self-join returns each pair once.
    """
    is_self_join = np.array_equal(left, right)
    bitmaps, first_bits = _build_signatures(tokens, offsets)
    sizes = np.diff(offsets)
    # Sets with the same first shared token tend to be similar, so grouping them tightens the node bounds.
    left, right = (
        set_ids[np.lexsort((sizes[set_ids], first_bits[set_ids]))]
        for set_ids in (left, right)
    )
    levels = [
        [
            _Level(bitmaps[set_ids], sizes[set_ids], sizes[set_ids])
            for set_ids in (left, right)
        ]
    ]
    while any(len(level.bitmaps) > 1 for level in levels[-1]):
        levels.append([level.parents() for level in levels[-1]])

    child_a, child_b = np.divmod(np.arange(_FANOUT**2), _FANOUT)
    a = b = np.zeros(1, np.int64)
    for level_a, level_b in reversed(levels):
        a = np.add.outer(a * _FANOUT, child_a).ravel()
        b = np.add.outer(b * _FANOUT, child_b).ravel()
        is_valid = (
            (a < len(level_a.bitmaps))
            & (b < len(level_b.bitmaps))
            & ((a <= b) | (not is_self_join))
        )
        a, b = a[is_valid], b[is_valid]
        is_candidate = _may_be_similar(level_a, a, level_b, b, min_percent)
        a, b = a[is_candidate], b[is_candidate]
    is_distinct = left[a] != right[b]
    return left[a[is_distinct]], right[b[is_distinct]]


def _build_signatures(
    tokens: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's bitmap of tokens shared with other sets, and the index of its lowest set bit."""
    is_shared = is_duplicated(tokens)
    vocabulary, bits = np.unique(tokens[is_shared], return_inverse=True)
    set_ids = parent_indices(offsets)[is_shared]
    bitmaps = np.zeros((len(offsets) - 1, len(vocabulary) // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitmaps, (set_ids, bits // 64), np.uint64(1) << (bits % 64).astype(np.uint64)
    )
    first_bits = np.full(len(bitmaps), len(vocabulary))
    np.minimum.at(first_bits, set_ids, bits)
    return bitmaps, first_bits


def _may_be_similar(
    ours: _Level, a: np.ndarray, theirs: _Level, b: np.ndarray, percent: int
) -> np.ndarray:
    overlap = np.minimum(ours.largest[a], theirs.largest[b])
    batch_size = max(_STEP_WORDS // ours.bitmaps.shape[1], 1)
    for start in range(0, len(a), batch_size):
        batch = slice(start, start + batch_size)
        popcounts = np.bitwise_count(ours.bitmaps[a[batch]] & theirs.bitmaps[b[batch]])
        overlap[batch] = np.minimum(
            overlap[batch], popcounts.sum(axis=1, dtype=np.int64)
        )
    union = (
        np.maximum(ours.smallest[a], overlap)
        + np.maximum(theirs.smallest[b], overlap)
        - overlap
    )
    return 100 * overlap >= percent * union
