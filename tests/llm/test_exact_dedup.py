import re
from collections import defaultdict

import pyarrow.parquet as pq

from installcast.llm import exact_dedup, queries
from installcast.llm.exact_dedup import drop_exact_duplicates, group_copies
from tests.comparison import assert_same_rows, run_sql
from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_id


def test_query_matches_reference_sql(spark, medium_tables):
    documents = pq.read_table(f"{medium_tables}/documents.parquet")
    expected = run_sql(queries.EXACT_COPIES_SQL, documents=documents)
    assert_same_rows(queries.exact_duplicates(spark, medium_tables), expected)


def test_duplicate_groups_match_brute_force(corpus, route):
    shared_prefix_texts = ["p" * 300 + "a", "p" * 300 + "b", "p" * 300 + "a"]
    texts = [
        *EDGE_CASE_TEXTS,
        *shared_prefix_texts,
        "a b",
        "a\n\n b",
        "a b ",
        " a b",
        "a\xa0b",
        *["hot"] * 40,
    ]
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    expected = {
        doc_id: (ids[0], len(ids), doc_id == ids[0])
        for ids in groups.values()
        for doc_id in ids
    }
    assert (
        collect_by_id(group_copies(corpus(texts)), "keep_id", "group_size", "kept")
        == expected
    )


def test_computes_full_hash_only_when_length_and_prefix_match(corpus, monkeypatch):
    staged, original_stage = {}, exact_dedup.stage
    monkeypatch.setattr(
        exact_dedup,
        "stage",
        lambda df, name: staged.setdefault(name, original_stage(df, name)),
    )
    group_copies(corpus(["alone in length", "abcX", "abcY", "xyzX"]), prefix_chars=3)
    assert collect_by_id(staged["digests"], "digest").keys() == {1, 2}


def test_drops_duplicates_and_preserves_all_columns(table):
    rows = [
        (2, "a", "x"),
        (1, "a", "y"),
        (1, "a", "y"),
        (3, "c", None),
        (3, "b", "z"),
        (None, "d", "w"),
    ]
    deduplicated_df = drop_exact_duplicates(
        table("doc_id bigint, text string, `kept.as` string", rows)
    )
    assert deduplicated_df.columns == ["doc_id", "text", "kept.as"]
    assert sorted(map(tuple, deduplicated_df.collect())) == [
        (1, "a", "y"),
        (3, "b", "z"),
    ]
