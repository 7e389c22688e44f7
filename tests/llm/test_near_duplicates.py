import itertools
import random

import numpy as np
import pytest

from installcast.llm import queries, signature_tree
from installcast.llm.components import connected_components
from installcast.llm.near_duplicates import JaccardJoin
from installcast.llm.words import lengths_to_offsets
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_id,
    apply_random_edits,
    random_words,
    split_words,
)


def brute_force_components(
    texts, shingle_size: int = 5, threshold_percent: int = 75
) -> dict:
    """Return each document's shingle count, component id and link count by comparing all pairs."""
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in (split_words(ascii_lower(text)) for text in texts)
    ]
    component_ids, n_links = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for (a, shingles_a), (b, shingles_b) in itertools.combinations(
        enumerate(shingle_sets), 2
    ):
        overlap = len(shingles_a & shingles_b)
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingles_a) + len(shingles_b) - overlap
        ):
            n_links[a], n_links[b] = n_links[a] + 1, n_links[b] + 1
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = [low if label == high else label for label in component_ids]
    return dict(
        enumerate(zip(map(len, shingle_sets), component_ids, n_links, strict=True))
    )


def make_near_duplicate_texts(seed: int) -> list[str | None]:
    """Generate a large near-duplicate cluster, chains, texts sharing a passage, exact duplicates and edge cases."""
    rng = random.Random(seed)
    cluster_base, passage, long_text = (
        random_words(rng, size) for size in (120, 60, 400)
    )
    groups = [
        [apply_random_edits(rng, cluster_base, rng.randrange(7)) for _ in range(70)],
        [long_text[start : start + 100] for start in range(0, 300, 9)],
        [passage + random_words(rng, rng.randrange(30)) for _ in range(50)],
        [random_words(rng, rng.randrange(1, 9), vocabulary=2) for _ in range(60)],
        [random_words(rng, 50) for _ in range(10)] + [random_words(rng, 50)] * 20,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(words) for group in groups for words in group),
    ]
    rng.shuffle(texts)
    return texts


def test_queries_match_brute_force(spark, medium_tables, documents):
    actual_df = queries.near_duplicate_links(spark, medium_tables)
    expected = brute_force_components(doc["text"] for doc in documents)
    assert collect_by_id(actual_df, "n_shingles", "component_id", "n_links") == expected


@pytest.mark.parametrize("route", ["plain", "hot-unbroadcast"], indirect=True)
def test_components_are_exact_when_candidate_groups_span_many_tiles(corpus, route):
    texts = make_near_duplicate_texts(len(route))
    actual = collect_by_id(
        JaccardJoin(tile_documents=12).components(corpus(texts)),
        "n_shingles",
        "component_id",
    )
    assert actual == {
        doc_id: values[:2] for doc_id, values in brute_force_components(texts).items()
    }


@pytest.mark.parametrize(("width", "percent"), [(5, 75), (2, 50)])
def test_each_link_is_counted_once(corpus, width, percent):
    texts = make_near_duplicate_texts(width)
    actual_df = JaccardJoin(width, percent, tile_shingles=900).components(
        corpus(texts), count_links=True
    )
    assert collect_by_id(
        actual_df, "n_shingles", "component_id", "n_links"
    ) == brute_force_components(texts, width, percent)


def test_threshold_is_inclusive_and_int64_boundary_ids_are_supported(table):
    ids = [-(2**63), 2**63 - 1, 5, 6]
    texts = ["a b c d e f g", "A B C D E F G H", "p q r s t u", "p q r s t u v"]
    docs = table("doc_id bigint, text string", zip(ids, texts, strict=True))
    actual_df = JaccardJoin().components(docs.coalesce(1))
    assert collect_by_id(actual_df, "component_id") == dict(
        zip(ids, [ids[0], ids[0], 5, 6], strict=True)
    )


def test_clustering_work_is_linear_when_first_document_is_not_a_match(
    corpus, monkeypatch
):
    rng, row_counts = random.Random(0), []
    base_words = random_words(rng, 200)
    original_traverse = JaccardJoin._traverse

    def traverse_spy(self, cells, candidates):
        row_counts.append(cells.count())
        return original_traverse(self, cells, candidates)

    monkeypatch.setattr(JaccardJoin, "_traverse", traverse_spy)
    # The first document shares prefix shingles with the cluster but is not a near duplicate of any member.
    texts = [
        base_words[:160] + random_words(rng, 20),
        *(apply_random_edits(rng, base_words, 1) for _ in range(2000)),
    ]
    components = JaccardJoin(tile_documents=40).components(corpus(map(" ".join, texts)))
    assert collect_by_id(components, "component_id") == {0: 0} | dict.fromkeys(
        range(1, 2001), 1
    )
    assert sum(row_counts) < 2.5 * len(texts)


def test_traversal_matches_brute_force_and_prunes_most_pairs(monkeypatch):
    rng = np.random.default_rng(0)
    comparison_counts = []
    token_sets = [
        n % 40 * 100 + rng.choice(40, rng.integers(30, 41), replace=False)
        for n in range(240)
    ]
    original_may_be_similar = signature_tree._may_be_similar

    def may_be_similar_spy(left, a, *args):
        comparison_counts.append(len(a))
        return original_may_be_similar(left, a, *args)

    monkeypatch.setattr(signature_tree, "_may_be_similar", may_be_similar_spy)
    all_indices = np.arange(len(token_sets))
    offsets = lengths_to_offsets([len(tokens) for tokens in token_sets])
    a, b = signature_tree.find_similar_pairs(
        np.concatenate(token_sets), offsets, all_indices, all_indices, 75
    )
    pairs = itertools.combinations(enumerate(map(set, token_sets)), 2)
    expected = [[i, j] for (i, x), (j, y) in pairs if 4 * len(x & y) >= 3 * len(x | y)]
    assert sorted(map(sorted, zip(a, b, strict=True))) == expected
    assert sum(comparison_counts) < len(token_sets) ** 2 / 10


def test_connected_components_handles_long_chains_and_star_graphs(table):
    chain = list(range(200))
    random.Random(0).shuffle(chain)
    edges = [
        *itertools.pairwise(chain),
        *((999, node) for node in range(300, 400)),
        (500, 500),
        (7, 7),
    ]
    roots = dict(connected_components(table("a bigint, b bigint", edges)).collect())
    assert roots == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(301, 400), 999], 300
    )
