import random

import corpus_pipeline
from installcast.llm.documents import DOCUMENTS
from installcast.sources.scratch import stage
from tests.llm.samples import EDGE_CASE_TEXTS

SYLLABLES = {
    "aa": "ka lo mi nu pe ra so ti va ze hu",
    "bb": "sch ung ber eit ach end orf ünd ist ölz amm",
}


def generate_text(rng: random.Random, language: str) -> str:
    """Generate random text in a synthetic test language."""
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(150)
    )


def test_each_stage_drops_only_its_target_rows(spark, table):
    rng = random.Random(0)
    clean_docs = [
        (generate_text(rng, language), language)
        for language in SYLLABLES
        for _ in range(10)
    ]
    clean_docs.append((generate_text(rng, "aa"), None))
    rejects_by_stage = {
        "language_id": [
            None,
            "",
            "1 2 3 " * 100,
            " ".join(chr(0x4E00 + n) for n in range(200)),
        ],
        "quality_rules": [clean_docs[0][0][:100], f"{clean_docs[1][0][:200]} " * 20],
        "exact_dedup": [clean_docs[2][0], clean_docs[3][0].replace(" ", "\n ")],
        "ngram_jaccard_join": [clean_docs[4][0] + " kalo", clean_docs[5][0].upper()],
    }
    rows = [(text, language, "clean") for text, language in clean_docs]
    rows += [
        (text, None, stage_name)
        for stage_name, texts in rejects_by_stage.items()
        for text in texts
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    rows += [
        (None, generate_text(rng, "bb"), "bb", "exact_dedup"),
        (6, f"{clean_docs[6][0]} mi", "aa", "exact_dedup"),
    ]
    docs = table("doc_id bigint, text string, lang string, kept string", rows)

    *filters, (_, pack) = corpus_pipeline.STAGES
    for stage_name, stage_fn in filters:
        rows = [row for row in rows if row[3] != stage_name]
        docs = stage(stage_fn(spark, docs, ""), stage_name)
        assert sorted(map(tuple, docs.collect()), key=repr) == sorted(
            rows, key=repr
        ), stage_name
    assert sorted(row.doc_id for row in pack(spark, docs, "").collect()) == list(
        range(len(clean_docs))
    )


def test_output_is_empty_when_all_documents_are_filtered_out(spark, table, tmp_path):
    rows = [
        (doc_id, text, "en", None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    table(DOCUMENTS, rows).write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert "sequence_id" in pieces.columns and pieces.collect() == []
