import random

import pytest

from installcast import settings
from installcast.llm.exact_dedup import group_copies
from installcast.llm.id_joins import (
    join_lookup_by_id,
    prefilter_by_ids,
    anti_join_by_id,
)
from installcast.llm.lines import LineDeduplicator
from installcast.llm.near_duplicates import JaccardJoin
from installcast.operators.lookup import Lookup
from tests.llm.samples import collect_by_id, apply_random_edits, random_words

IDS = [*range(-100, 300), -(2**63), 2**63 - 1, *(n << 33 for n in range(1, 30))]
SELECTED_IDS = IDS[::9]


@pytest.fixture(
    params=[0, 500, settings.DEFAULT_BROADCAST_BYTES],
    ids=["one-word", "bitmap", "broadcast"],
)
def limit(request, configure):
    configure({settings.BROADCAST_BYTES: str(request.param)})


def test_results_do_not_depend_on_broadcast_threshold(table, limit):
    docs = table(
        "word string, doc_id bigint, bits int, `a.b` int",
        [("w", n, None, 1) for n in IDS],
    )
    lookup_df = table(
        "doc_id bigint, fact string", [(n, str(n)) for n in [*SELECTED_IDS, 5000]]
    )
    lookup = Lookup.build(lookup_df, ["doc_id"])

    assert collect_by_id(join_lookup_by_id(docs, lookup), "fact") == {
        n: str(n) if n in SELECTED_IDS else None for n in IDS
    }
    assert collect_by_id(join_lookup_by_id(docs, lookup, "inner"), "fact") == {
        n: str(n) for n in SELECTED_IDS
    }
    assert (
        set(SELECTED_IDS)
        <= collect_by_id(prefilter_by_ids(docs, lookup_df), "word").keys()
        < set(IDS)
    )
    unmatched_df = anti_join_by_id(docs, lookup_df)
    assert unmatched_df.columns == docs.columns
    assert collect_by_id(unmatched_df, "word", "bits") == {
        n: ("w", None) for n in IDS if n not in SELECTED_IDS
    }


def test_empty_id_set_matches_no_documents(corpus, limit):
    docs = corpus(["a", None])
    assert prefilter_by_ids(docs, corpus([])).isEmpty()
    assert collect_by_id(anti_join_by_id(docs, corpus([])), "text") == {0: "a", 1: None}


def test_bitmap_prefilter_is_exact_for_consecutive_ids_and_avoids_shuffle(
    corpus, configure
):
    configure({settings.BROADCAST_BYTES: "1000"})
    docs = corpus(["text"] * 1000)
    filtered_df = prefilter_by_ids(docs, docs.filter("doc_id % 3 = 0"))
    assert collect_by_id(filtered_df, "text").keys() == set(range(0, 1000, 3))
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert "bits" in plan and "hashpartitioning" not in plan


def test_bitmap_false_positives_do_not_affect_deduplication(corpus, configure):
    rng = random.Random(5)
    originals = [random_words(rng, 120) for _ in range(150)]
    texts = [
        *map(
            " ".join,
            [*originals, originals[0], apply_random_edits(rng, originals[1], 1)],
        ),
        *[None, ""] * 30,
    ]
    configure({settings.BROADCAST_BYTES: "0"})
    docs = corpus(texts)
    identity_map = {n: n for n in range(len(texts))}

    assert collect_by_id(group_copies(docs), "keep_id") == identity_map | {
        150: 0
    } | dict.fromkeys(range(152, 212), 152)
    assert collect_by_id(
        JaccardJoin().components(docs), "component_id"
    ) == identity_map | {150: 0, 151: 1}
    assert collect_by_id(LineDeduplicator().remove(docs), "text") == dict(
        enumerate(texts)
    ) | {150: "", 151: ""}
