"""Synthetic test texts, including edge cases and deliberately corrupted input."""

import random
import re

from pyspark.sql import DataFrame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    " one  two\tthree\n",
    "one two three",
    "a\x00b c\x1fd e\x85f g\xa0h i j k l",
    "ÉCOLE école İstanbul ΟΔΟΣ K J̌ é ́x",
    "漢字かな交じり文 😀😀 👩‍👩‍👧 \U0010ffff",
    "it's we'll I'M 12345 3.14 <|endoftext|> <|ENDOFTEXT|> a<|startoftext|>b !!!???",
    "x" * 70_000,
    "loop " * 30_000,
    "\n" * 500,
    "# *$%&|<> \n# *$%&|<> \n \n \nend",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def random_words(
    rng: random.Random, count: int, vocabulary: int = 100_000
) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: list[str], n_edits: int, vocabulary: int = 100_000
) -> list[str]:
    """Return a copy of `words` with `n_edits` random insertions, deletions or substitutions."""
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        n_removed, n_inserted = rng.choice([(0, 1), (1, 0), (1, 1)])
        words[index : index + n_removed] = random_words(rng, n_inserted, vocabulary)
    return words


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect columns into a dict keyed by `doc_id`, which must be unique. Multiple columns become a tuple."""
    rows = df.select("doc_id", *columns).collect()
    result = {row[0]: tuple(row[1:]) if len(columns) > 1 else row[1] for row in rows}
    assert len(result) == len(rows)
    return result
