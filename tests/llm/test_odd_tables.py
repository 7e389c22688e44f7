"""Test every operator against empty tables, duplicate rows, null IDs and column name collisions."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from installcast.llm import queries
from installcast.llm.bpe import ByteBpe
from installcast.llm.chat import format_chats
from installcast.llm.exact_dedup import group_copies
from installcast.llm.language import LanguageModel
from installcast.llm.licenses import LicenseScanner
from installcast.llm.lines import LineDeduplicator
from installcast.llm.near_duplicates import JaccardJoin
from installcast.llm.quality import QualityRules
from installcast.llm.sharding import assign_shards
from installcast.llm.token_ids import tokenizer_path

SCHEMA = "doc_id int, text string, lang string"
TEXT = "this text is released under the MIT license for all to use"
ROWS = [(1, TEXT, "en"), (2, TEXT, None), (3, None, "en")]
INTERNAL_COLUMN_NAMES = [
    "count",
    "row",
    "place",
    "digest",
    "size",
    "_slice",
    "_lane",
    "a.b",
]


def encode(docs: DataFrame) -> DataFrame:
    return ByteBpe.load(docs.sparkSession, tokenizer_path(queries.BYTE_RANKS)).encode(
        docs
    )


def as_chats(docs: DataFrame) -> DataFrame:
    return format_chats(
        docs.withColumns({"conv_id": docs.doc_id, "turn": lit(0), "role": docs.lang}),
        {},
    )


APPENDING_OPERATORS = {
    "quality": lambda docs: QualityRules().fitted_to(docs).assess(docs),
    "language": lambda docs: LanguageModel.fit(docs).identify(docs),
    "bpe": encode,
    "sharding": lambda docs: assign_shards(docs, 2),
}
COMPARISON_OPERATORS = {
    "licenses": LicenseScanner().scan,
    "near_duplicates": JaccardJoin().components,
    "lines": LineDeduplicator().remove,
    "packing": queries.packing_plan,
    "exact_dedup": group_copies,
    "chat": as_chats,
}


def with_clashing_columns(docs: DataFrame, output_columns: list[str]) -> DataFrame:
    names = dict.fromkeys(
        name
        for name in [*INTERNAL_COLUMN_NAMES, *output_columns]
        if name not in docs.columns
    )
    return docs.select("*", *(lit("clash").alias(name) for name in names))


@pytest.mark.parametrize("name", APPENDING_OPERATORS)
def test_appending_operators_preserve_all_rows_and_columns(table, name):
    empty_df = APPENDING_OPERATORS[name](table(SCHEMA))
    assert empty_df.collect() == []
    docs = with_clashing_columns(
        table(SCHEMA, [*ROWS, *ROWS, (None, TEXT, "en")]), empty_df.columns
    )
    actual = APPENDING_OPERATORS[name](docs).collect()
    assert len(actual) == 7 and sorted(actual[0].asDict()) == sorted(docs.columns)
    for row in actual:
        assert [
            column for column in docs.columns if row[column] == "clash"
        ] == INTERNAL_COLUMN_NAMES


@pytest.mark.parametrize("name", COMPARISON_OPERATORS)
def test_comparison_operators_return_one_row_per_id(table, name):
    empty_df = COMPARISON_OPERATORS[name](table(SCHEMA))
    assert empty_df.collect() == []
    docs = with_clashing_columns(
        table(SCHEMA, [*ROWS, *ROWS, (None, TEXT, "en")]), empty_df.columns
    )
    actual = sorted(COMPARISON_OPERATORS[name](docs).collect())
    assert [row[0] for row in actual] == [1, 2, 3]
    assert actual == sorted(COMPARISON_OPERATORS[name](table(SCHEMA, ROWS)).collect())


@pytest.mark.parametrize("name", APPENDING_OPERATORS | COMPARISON_OPERATORS)
def test_row_is_preserved_when_all_text_is_null(table, name):
    assert (APPENDING_OPERATORS | COMPARISON_OPERATORS)[name](
        table(SCHEMA, [(1, None, None)])
    ).toArrow().num_rows == 1


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    # The text is intentionally invalid UTF-8.
    docs = spark.range(1).select(
        col("id").alias("doc_id"), lit(b"a\xff b").cast("string").alias("text")
    )
    assert QualityRules().assess(docs).select("n_words", "word_chars").first() == (2, 3)
