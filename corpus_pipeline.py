"""Corpus pipeline: language filtering, quality filtering, exact and near deduplication, sequence packing.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the output of the previous stage. All stages except
the last preserve the document schema.
"""

from pyspark.sql import DataFrame, SparkSession

from installcast.llm.documents import read_documents
from installcast.llm.exact_dedup import drop_exact_duplicates
from installcast.llm.language import LanguageModel
from installcast.llm.near_duplicates import JaccardJoin
from installcast.llm.quality import QualityRules
from installcast.llm.queries import packing_plan
from installcast.sources.scratch import scratch_path, scratch_scope
from installcast.sources.tables import write_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as a labelled language. Without labels, all are dropped."""
    return docs.filter(LanguageModel.fit(docs).verdict()["accepted"])


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that meet the minimum length and have a typical compression ratio for their length."""
    return docs.filter(QualityRules().fitted_to(docs).verdict()["kept"])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, keeping the first occurrence."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (Jaccard threshold 0.75 on five-word shingles)."""
    return JaccardJoin().drop_near_copies(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result to shared storage for the next stage."""
    docs = read_documents(spark, sf_dir)
    for name, stage_fn in STAGES:
        output = scratch_path(spark, name)
        with scratch_scope(spark):
            docs = write_table(stage_fn(spark, docs, sf_dir), output)
    return docs
