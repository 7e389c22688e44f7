import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from installcast.llm import queries
from installcast.llm.documents import DOCUMENTS, read_documents
from installcast.llm.lines import LineDeduplicator, edit_distance
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    apply_random_edits,
    random_words,
    split_words,
)


def reference_edit_distance(a, b) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        diagonal, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            diagonal, row[j] = row[j], min(
                diagonal + (x != y), row[j] + 1, row[j - 1] + 1
            )
    return row[-1]


def brute_force_deduplicate(texts: dict, deduplicator: LineDeduplicator) -> list[tuple]:
    """Find exact and near-duplicate lines by comparing each line with all earlier lines."""
    duplicates, first_seen = [], {}
    for doc_id, text in sorted(texts.items()):
        for line_no, words in enumerate(
            tuple(split_words(line)) for line in (text or "").split("\n")
        ):
            if words in first_seen:
                duplicates.append((doc_id, line_no, *first_seen[words], 0))
            elif len(words) >= deduplicator.min_words:
                distinct_words = set(words)
                near_matches = [
                    (doc_id, line_no, *location, distance)
                    for candidate, location in first_seen.items()
                    if abs(len(words) - len(candidate)) <= deduplicator.max_edits
                    and max(len(words), len(candidate)) >= deduplicator.min_near_words
                    and len(distinct_words.difference(candidate))
                    <= deduplicator.max_edits
                    and (distance := reference_edit_distance(words, candidate))
                    <= deduplicator.max_edits
                ]
                duplicates += near_matches[:1]
                first_seen[words] = doc_id, line_no
    return duplicates


@settings(max_examples=300, derandomize=True, database=None)
@given(st.text("abc", max_size=7), st.text("abc", max_size=7), st.integers(0, 3))
def test_bounded_edit_distance_matches_reference(a, b, bound):
    assert edit_distance(a, b, bound) == min(reference_edit_distance(a, b), bound + 1)


@pytest.mark.parametrize(
    ("max_edits", "route"),
    [(0, "plain"), (1, "plain"), (1, "hot-unbroadcast"), (2, "plain")],
    indirect=["route"],
)
def test_duplicate_lines_match_brute_force(corpus, max_edits, route):
    rng = random.Random(max_edits)
    originals = [random_words(rng, size, vocabulary=3) for size in (5, 8, 9, 12, 20)]
    lines = [
        apply_random_edits(rng, rng.choice(originals), rng.randrange(4), vocabulary=3)
        for _ in range(400)
    ]
    lines += [
        f"this page was last changed on day {day} by someone".split()
        for day in range(60)
    ]
    rng.shuffle(lines)
    raw_lines = [
        rng.choice([" ", "  ", "\t"]).join(words) + rng.choice(["", "\r"])
        for words in lines
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(raw_lines[start : start + 5]) for start in range(0, len(lines), 5)),
    ]
    deduplicator = LineDeduplicator(max_edits)
    if max_edits > 1:
        texts.remove("loop " * 30_000)
    actual = sorted(map(tuple, deduplicator.repeats(corpus(texts)).collect()))
    assert actual == brute_force_deduplicate(dict(enumerate(texts)), deduplicator)


def test_query_removes_only_duplicate_lines(spark, small_tables):
    texts = collect_by_id(read_documents(spark, small_tables), "text")
    duplicates = {
        duplicate[:2]
        for duplicate in brute_force_deduplicate(texts, LineDeduplicator())
    }
    expected = {
        doc_id: "\n".join(
            line
            for line_no, line in enumerate(text.split("\n"))
            if (doc_id, line_no) not in duplicates
        )
        for doc_id, text in texts.items()
    }
    assert (
        duplicates
        and collect_by_id(queries.deduplicated_lines(spark, small_tables), "text")
        == expected
    )


def test_query_removes_duplicates_of_any_length_and_keeps_blank_lines(
    spark, table, tmp_path, route
):
    # Synthetic footer text.
    footer = "Home\nSign in\n\nAll rights reserved.\n \t\nBack to the top\n本页内容未经许可不得转载"
    rows = [(n, f"page{n}\n{footer}", None, None, None) for n in range(30)]
    table(DOCUMENTS, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_by_id(queries.deduplicated_lines(spark, str(tmp_path)), "text")
    assert actual == {0: rows[0][1]} | {n: f"page{n}\n\n \t" for n in range(1, 30)}


@pytest.mark.parametrize(
    ("rules", "ending", "removed"),
    [(LineDeduplicator(), "", [3, 4]), (LineDeduplicator(min_words=5), "Yes.\n", [3])],
)
def test_respects_min_words_and_deduplicates_very_long_lines(
    corpus, rules, ending, removed
):
    line = "one two three four five six seven eight"
    long_line = "loop " * 30_000
    texts = [
        f"Yes.\n{line}\n\n{line}\nYes.\n",
        f"{line} nine",
        None,
        long_line,
        f"{long_line} loop\nend",
    ]
    assert collect_by_id(
        rules.remove(corpus(texts)), "text", "n_lines", "removed_lines", "n_near"
    ) == {
        0: (f"Yes.\n{line}\n\n{ending}", 6, removed, 0),
        1: ("", 1, [0], 1),
        2: (None, 1, [], 0),
        3: (long_line, 1, [], 0),
        4: ("end", 2, [0], 1),
    }


def test_detects_single_edit_duplicates_for_lines_of_at_least_five_words(corpus):
    near_duplicates = [
        "a b c d e\na b X d e",
        "f g h i j k l m\nf g h j k l m",
        "n o p q r\nn o q r",
        "s t u v\ns t u v w",
    ]
    unrelated = ["Yes.\nNo.", "turn to the left\nturn to the right"]
    actual = collect_by_id(
        LineDeduplicator().remove(corpus([*near_duplicates, *unrelated])),
        "removed_lines",
        "n_near",
    )
    assert actual == dict(
        enumerate([([1], 1)] * len(near_duplicates) + [([], 0)] * len(unrelated))
    )
