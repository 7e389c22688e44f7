import zlib

import pytest
from pyspark.sql.functions import col, crc32, when

from installcast.llm import queries
from installcast.llm.documents import read_documents
from installcast.llm.language import LanguageModel
from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_id

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
ENGLISH = "the quick brown fox jumps over the lazy dog while the children are watching from the garden "
GERMAN = "der schnelle braune fuchs springt über den faulen hund während die kinder im garten zuschauen "
MODEL = LanguageModel({"en": ENGLISH.encode(), "de": GERMAN.encode()})


def test_identifies_language_of_held_out_documents(spark, medium_tables, documents):
    actual = collect_by_id(
        queries.language_predictions(spark, medium_tables),
        "held_out",
        "lang_pred",
        "accepted",
    )
    assert all(
        actual[doc_id][0] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id in actual
    )
    held_out = [doc for doc in documents if actual[doc["doc_id"]][0]]
    assert len(actual) == len(documents)
    assert sum(
        actual[doc["doc_id"]][1:] == (doc["lang"], True) for doc in held_out
    ) >= 0.96 * len(held_out)


def test_held_out_labels_do_not_leak_into_training(spark, small_tables, tmp_path):
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    masked_lang = when(is_held_out, "xx").otherwise(col("lang"))
    relabelled_df = read_documents(spark, small_tables).withColumn("lang", masked_lang)
    relabelled_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    before, after = (
        queries.language_predictions(spark, tables_dir)
        for tables_dir in (small_tables, str(tmp_path))
    )
    assert collect_by_id(before, "lang_pred", "score") == collect_by_id(
        after, "lang_pred", "score"
    )


def test_texts_without_letters_are_undetermined(corpus):
    texts = [*EDGE_CASE_TEXTS, "12 + 3 = 15!", "😀", "́"]
    for doc_id, prediction in collect_by_id(
        MODEL.identify(corpus(texts)), "lang_pred", "score", "accepted"
    ).items():
        if any(map(str.isalpha, texts[doc_id] or "")):
            assert prediction[0] in ("en", "de") and 0 <= prediction[1] <= 1
        else:
            assert prediction == ("und", 0.0, False)


def test_scores_full_text_and_rejects_low_margin_predictions(corpus):
    texts = [ENGLISH.upper(), ENGLISH * 50 + GERMAN * 500, "漢字かな交じり文"]
    actual = collect_by_id(MODEL.identify(corpus(texts)), "lang_pred", "accepted")
    assert actual == {0: ("en", True), 1: ("de", True), 2: ("de", False)}


def test_single_language_model_uses_no_dictionary_baseline(table):
    docs = table(
        LABELLED_SCHEMA,
        [(0, ENGLISH, "en"), (1, "漢字かな交じり文", None), (2, None, "fr")],
    )
    actual = collect_by_id(
        LanguageModel.fit(docs).identify(docs), "lang_pred", "accepted"
    )
    assert actual == {0: ("en", True), 1: ("en", False), 2: ("und", False)}


def test_model_fit_without_labels_predicts_undetermined(table):
    docs = table(LABELLED_SCHEMA, [(0, ENGLISH, None)])
    assert collect_by_id(
        LanguageModel.fit(docs).identify(docs), "lang_pred", "score"
    ) == {0: ("und", 0.0)}


def test_fit_limits_dictionary_size_and_language_count(table):
    docs = table(
        LABELLED_SCHEMA, [(n, chr(ord("a") + n) * 5000, f"l{n % 2}") for n in range(20)]
    )
    model = LanguageModel.fit(docs, texts_per_language=3, excerpt_chars=10)
    assert [len(content) for content in model.dictionaries.values()] == [32, 32]
    with pytest.raises(ValueError, match="more than 1"):
        LanguageModel.fit(docs, max_languages=1)
