"""Build training examples: token ids, plus the number of prompt tokens to mask from the loss."""

import functools
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit
from tokenizers import Tokenizer

from installcast.llm.documents import deduplicate_by_id
from installcast.llm.memo import MemoCache
from installcast.llm.tasks import apply_to_texts
from installcast.llm.token_ids import count_ids, pack_ids, read_vocabulary
from installcast.llm.words import split_words


@dataclass(frozen=True)
class ExampleTokenizer:
    """A tokenizer in the JSON format of the `tokenizers` library, and its end-of-sequence token id."""

    definition: bytes = field(repr=False)
    end_id: int

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> "ExampleTokenizer":
        return cls(read_vocabulary(spark, path), end_id)

    def encoded(self, text: Column | str = "text") -> Column:
        """Encode the full text as packed token ids, without adding special tokens."""
        return apply_to_texts(
            lambda texts: _get_cached_encoder(self.definition).encode(texts),
            "binary",
            text,
        )

    def examples(self, docs: DataFrame, prompt: str | None = None) -> DataFrame:
        """Return `doc_id`, `token_ids` and `prompt_tokens` for each document.

        `token_ids` concatenates the tokens of the optional `prompt` column, the tokens of `text`, and
        `end_id`. A null text or prompt contributes no tokens, but every example contains at least `end_id`.
        Input rows are deduplicated with `deduplicate_by_id`.
        """
        prompt_text = col(prompt) if prompt else lit("")
        texts = deduplicate_by_id(
            docs.select("doc_id", "text", prompt_text.alias("prompt"))
        )
        prompt_ids = self.encoded("prompt") if prompt else lit(b"")
        encoded = texts.select(
            "doc_id", prompt_ids.alias("prompt"), self.encoded().alias("text")
        )
        return encoded.select(
            "doc_id",
            concat("prompt", "text", lit(pack_ids([self.end_id]))).alias("token_ids"),
            count_ids("prompt").alias("prompt_tokens"),
        )


class _Encoder:
    """Encodes per word with a cache if the tokenizer discards whitespace, and per text otherwise."""

    def __init__(self, definition: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._word_ids = MemoCache(self._ids)

        special_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe_text = " ".join(["a \t\n\v\f\r b. c,d", *special_tokens])
        encodings_match = self._encode_words(pa.array([probe_text])).to_pylist() == [
            self._ids(probe_text)
        ]
        self._by_word = encodings_match and bool(
            getattr(self._tokenizer.model, "end_of_word_suffix", None)
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        if self._by_word:
            return self._encode_words(texts)
        return pa.array([self._ids(text) for text in texts.to_pylist()], pa.binary())

    def _encode_words(self, texts: pa.Array) -> pa.Array:
        # Split off periods and commas, as the tokenizer would, to avoid caching two extra variants per word.
        spaced = pc.replace_substring_regex(texts, "([a-z])([.,])", r"\1 \2")
        return self._word_ids.translate(*split_words(spaced))

    def _ids(self, text: str) -> bytes:
        return pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)


@functools.lru_cache(maxsize=1)
def _get_cached_encoder(definition: bytes) -> _Encoder:
    """Return this Python worker's encoder, reusing it and its word cache across tasks."""
    return _Encoder(definition)
