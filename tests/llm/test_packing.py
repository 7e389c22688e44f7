import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from installcast.llm import queries
from installcast.llm.examples import ExampleTokenizer
from installcast.llm.memo import MemoCache
from installcast.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    split_examples,
    pack_bins,
    assign_to_sequences,
)
from installcast.llm.token_ids import ID_DTYPE, pack_ids, tokenizer_path
from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_id

EXAMPLES_SCHEMA = "doc_id bigint, token_ids binary, prompt_tokens bigint"


def expected_token_ids(
    texts, tokenizer_name: str = queries.WORD_TOKENIZER
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def group_contiguous_pieces(pieces, key_column: str, offset_column: str) -> dict:
    """Group pieces by `key_column`, asserting that each group is contiguous from 0 in `offset_column`."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_column]):
        assert piece[offset_column] == sum(
            previous.length for previous in groups[piece[key_column]]
        )
        groups[piece[key_column]].append(piece)
    return groups


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_example_token_ids_match_full_text_tokenization(spark, corpus, name):
    examples = ExampleTokenizer.load(spark, tokenizer_path(name), end_id=7).examples(
        corpus(EDGE_CASE_TEXTS)
    )
    expected = {
        doc_id: pack_ids([*ids, 7])
        for doc_id, ids in enumerate(expected_token_ids(EDGE_CASE_TEXTS, name))
    }
    assert collect_by_id(examples, "token_ids") == expected


def test_prompt_tokens_are_prepended_and_counted(spark, table):
    # The question and answers are synthetic test data.
    rows = [(0, "Four.", "Two and two?"), (1, "Hi", None)]
    docs = table("doc_id bigint, text string, question string", rows)
    tokenizer = ExampleTokenizer.load(
        spark, tokenizer_path(queries.WORD_TOKENIZER), end_id=1
    )
    question_ids, four_ids, hi_ids = expected_token_ids(["Two and two?", "Four.", "Hi"])
    assert collect_by_id(
        tokenizer.examples(docs, prompt="question"), "token_ids", "prompt_tokens"
    ) == {
        0: (pack_ids([*question_ids, *four_ids, 1]), len(question_ids)),
        1: (pack_ids([*hi_ids, 1]), 0),
    }


def test_every_token_is_packed_once_with_low_padding(spark, medium_tables, documents):
    pieces = queries.packed_documents(spark, medium_tables).collect()
    pieces_by_doc = group_contiguous_pieces(pieces, "doc_id", "start")
    for doc, ids in zip(
        documents, expected_token_ids(doc["text"] for doc in documents), strict=True
    ):
        ids.append(queries.END_ID)
        assert sum(piece.length for piece in pieces_by_doc[doc["doc_id"]]) == len(ids)
        for piece in pieces_by_doc[doc["doc_id"]]:
            assert piece.ids_crc32 == zlib.crc32(
                pack_ids(ids[piece.start : piece.start + piece.length])
            )
            assert piece.doc_tokens == len(ids)
    sequences = group_contiguous_pieces(pieces, "sequence_id", "offset").values()
    token_counts = [sum(piece.length for piece in sequence) for sequence in sequences]
    assert max(token_counts) <= 2048 and sum(token_counts) >= 0.99 * 2048 * len(
        token_counts
    )


def test_sequences_respect_all_limits_and_preserve_example_tokens(table):
    rng = random.Random(3)
    limits = SequenceLimits(tokens=64, segments=4, loss_tokens=24)
    sizes = [rng.choice([1, 1, 3, 20, 40, 64, 150]) for _ in range(300)]
    examples = [
        (
            doc_id,
            pack_ids(range(1000 * doc_id, 1000 * doc_id + size)),
            rng.randint(0, size),
        )
        for doc_id, size in enumerate(sizes)
    ]
    assigned_df = assign_to_sequences(
        split_examples(table(EXAMPLES_SCHEMA, examples), limits),
        limits,
        pool_pieces=100,
    )

    loss_ids = []
    for sequence in assemble_sequences(assigned_df, limits, pad_id=999).collect():
        ids, segments = (
            np.frombuffer(sequence.token_ids, ID_DTYPE).tolist(),
            sequence.segments,
        )
        expected = [
            1000 * segment.doc_id + segment.start + n
            for segment in segments
            for n in range(segment.length)
        ]
        assert len(ids) == 64 and ids == expected + [999] * (64 - len(expected))
        assert (
            len(segments) <= 4
            and sum(segment.loss_tokens for segment in segments) <= 24
        )
        for segment in segments:
            end = segment.offset + segment.length
            loss_ids += ids[end - segment.loss_tokens : end]
    assert sorted(loss_ids) == [
        n
        for _, ids, prompt_len in examples
        for n in np.frombuffer(ids, ID_DTYPE)[prompt_len:]
    ]


def test_examples_within_limits_are_not_split(table):
    rows = [
        (0, pack_ids(range(8)), 5),
        (1, pack_ids(range(8)), None),
        (2, b"", 0),
        (3, None, 0),
    ]
    pieces = split_examples(
        table(EXAMPLES_SCHEMA, rows), SequenceLimits(tokens=8, loss_tokens=3)
    )
    actual = sorted(
        map(tuple, pieces.select("doc_id", "start", "length", "loss_tokens").collect())
    )
    assert actual == [(0, 0, 8, 3), (1, 0, 3, 3), (1, 3, 3, 3), (1, 6, 2, 2)]


def test_pack_bins_prefers_alignment_with_remaining_capacity_over_length():
    demands = np.array([[6, 1, 5], [4, 1, 0], [3, 1, 3]]).T
    bins, offsets = pack_bins(demands, np.array([10, 4, 8]))
    assert (bins.tolist(), offsets.tolist()) == ([0, 1, 0], [0, 0, 6])
    with pytest.raises(ValueError, match="exceeds"):
        pack_bins(demands, np.array([5, 4, 8]))


def test_tie_breaking_is_independent_of_partitioning(table):
    examples = table(EXAMPLES_SCHEMA, [(n, pack_ids([n] * 3), 0) for n in range(60)])
    limits = SequenceLimits(tokens=10)
    input_dfs = examples, examples.repartition(7)
    baseline, repartitioned = (
        assign_to_sequences(split_examples(df, limits), limits, 20) for df in input_dfs
    )
    assert collect_by_id(baseline, "sequence_id", "offset") == collect_by_id(
        repartitioned, "sequence_id", "offset"
    )


def test_memo_cache_respects_max_bytes_and_retains_oldest_entries():
    cache_misses = []

    def encode_uppercase(word: str) -> bytes:
        cache_misses.append(word)
        return word.upper().encode()

    cache = MemoCache(encode_uppercase, max_bytes=2000)
    for start in range(0, 1000, 20):
        batch = ["the", *(f"w{n}" for n in range(start, start + 40)), "the"]
        [joined] = cache.translate(
            pa.array(batch), np.array([0, len(batch)])
        ).to_pylist()
        assert joined == "".join(batch).upper().encode() and cache.n_bytes <= 2000
    assert cache_misses.count("the") == 1
