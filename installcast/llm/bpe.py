"""Linear-time byte-level BPE, using greedy longest matching with backtracking.

Two tokens are compatible if BPE encodes their concatenated bytes as those same two tokens. Of all
tokenizations of a piece of text, only the BPE one has every adjacent pair compatible. The encoder therefore
takes the longest token compatible with the previous one, and backtracks to shorter tokens when none fits.
Each prefix of the piece also has only one such tokenization, so no position is reached twice.
"""

import base64
import functools
import itertools
import math
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from installcast.llm import words
from installcast.llm.memo import MemoCache
from installcast.llm.tasks import apply_to_chunks, apply_to_texts
from installcast.llm.token_ids import ID_DTYPE, pack_ids, read_vocabulary

# Pre-tokenization pattern of the public 50k byte-level vocabularies. Each piece is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_PAIR_CACHE_SIZE = 1 << 18


class Codec:
    """Executor-side encoder and decoder for a vocabulary. Bytes are stored as Latin-1 text for the automaton."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN) -> None:
        lines = (line.split() for line in rank_file.splitlines() if line.strip())
        tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
        self._bytes = pa.array(
            [tokens.get(rank) for rank in range(max(tokens, default=0) + 1)],
            pa.binary(),
        )
        self._ranks = {
            token.decode("latin-1"): rank for rank, token in tokens.items() if token
        }
        if any(chr(byte) not in self._ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )

        self._automaton = ahocorasick.Automaton()
        self._next_shorter = {}
        for token in self._ranks:
            self._automaton.add_word(token, token)
            prefixes = (token[:size] for size in range(len(token) - 1, 0, -1))
            self._next_shorter[token] = next(
                filter(self._ranks.__contains__, prefixes), None
            )
        self._automaton.make_automaton()

        self._split = regex.compile(pattern).findall
        self._compatible = functools.lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
        if pattern == SPLIT_PATTERN:
            self._cut, self._ids = _split_into_segments, MemoCache(self._encode_stretch)
        else:
            self._cut, self._ids = self._cut_into_pieces, MemoCache(self._encode_piece)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        return self._ids.translate(*self._cut(texts))

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each sequence of packed token ids to bytes."""
        data, offsets = words.raw_bytes(packed_ids)
        ids = data.view(ID_DTYPE)
        if (ids >= len(self._bytes)).any() or (
            tokens := self._bytes.take(ids)
        ).null_count:
            raise ValueError("an id is not in the vocabulary")
        return words.concatenate(tokens, offsets // ID_DTYPE.itemsize)

    def _cut_into_pieces(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        pieces = pa.array(map(self._split, texts.to_pylist()), pa.list_(pa.string()))
        return pieces.values, pieces.offsets.to_numpy()

    def _encode_stretch(self, text: str) -> bytes:
        return b"".join(map(self._encode_piece, self._split(text)))

    def _encode_piece(self, text: str) -> bytes:
        piece = text.encode().decode("latin-1")
        tokens = [piece] if piece in self._ranks else self._spell(piece)
        return pack_ids([self._ranks[token] for token in tokens])

    def _spell(self, piece: str) -> list[str]:
        longest_match_at = [None] * (len(piece) + 1)
        # Matches are ordered by end index, so the last match for a given start index is the longest.
        for end_index, token in self._automaton.iter(piece):
            longest_match_at[end_index + 1 - len(token)] = token

        tokens = []
        position = 0
        token = longest_match_at[0]
        while position < len(piece):
            if token is None:
                position -= len(tokens[-1])
                token = self._next_shorter[tokens.pop()]
            elif not tokens or self._compatible(tokens[-1], token):
                tokens.append(token)
                position += len(token)
                token = longest_match_at[position]
            else:
                token = self._next_shorter[token]
        return tokens

    def _stay_apart(self, first: str, second: str) -> bool:
        """Check whether two tokens are compatible by running the standard BPE merge loop on their few bytes."""
        parts = list(first + second)
        while len(parts) > 1:
            ranks = [
                self._ranks.get(left + right, math.inf)
                for left, right in itertools.pairwise(parts)
            ]
            if (min_rank := min(ranks)) == math.inf:
                break
            merge_index = ranks.index(min_rank)
            parts[merge_index] += parts.pop(merge_index + 1)
        return parts == [first, second]


def _split_into_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed `SPLIT_PATTERN` boundaries, so the regex only runs on uncached segments.

    These boundaries lie between an ASCII letter and an ASCII non-letter, and between a visible character and a
    space. Outside ASCII, two-byte characters with a lead byte of 0xC3 or above are never whitespace.
    """
    data, offsets = words.raw_bytes(texts)
    is_letter = (data | 0x20 >= ord("a")) & (data | 0x20 <= ord("z"))
    is_visible_char_end = (data > 0x20) & (data < 0x7F)
    is_visible_char_end[1:] |= (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[1:-1] |= is_visible_char_end[:-1] & (data[1:] == ord(" "))
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return words.binary_array(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


@functools.lru_cache(maxsize=1)
def _get_cached_codec(rank_file: bytes, pattern: str) -> Codec:
    """Return the Python worker's cached codec, so that it and its memoized results are reused across tasks."""
    return Codec(rank_file, pattern)


@dataclass(frozen=True)
class ByteBpe:
    """A BPE tokenizer, defined by a rank file (a base64 token and its rank per line) and a split pattern."""

    rank_file: bytes = field(repr=False)
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> "ByteBpe":
        return cls(read_vocabulary(spark, path), pattern)

    def codec(self) -> Codec:
        """Return this process's cached codec, for tasks that post-process the token ids."""
        return _get_cached_codec(self.rank_file, self.pattern)

    def encoded(self, text: Column | str = "text") -> Column:
        return apply_to_texts(lambda texts: self.codec().encode(texts), "binary", text)

    def decoded(self, ids: Column | str = "token_ids") -> Column:
        return apply_to_chunks(
            lambda packed_ids: self.codec().decode(packed_ids),
            "binary",
            coalesce(ids, lit(b"")),
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Encode each row's full `text` into a packed `token_ids` column, replacing any column of that name.

        There are no special tokens, and letters follow the Unicode version supported by `regex`. Null or
        empty text produces no ids, duplicate rows are preserved, and empty input returns no rows.
        """
        return docs.withColumn("token_ids", self.encoded())

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode each row's `token_ids` into a `decoded` column.

        The column is binary because a truncated sequence may end mid-character. Null ids decode to empty
        bytes, and an out-of-vocabulary id fails the job.
        """
        return df.withColumn("decoded", self.decoded())
