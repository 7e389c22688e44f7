"""Input tables for the corpus operators, and their shared handling of nulls and duplicate ids.

Documents have at least the columns `doc_id` (an integer) and `text`. Null text is treated as empty.

Row-wise operators append their columns to every row, regardless of its id, and replace existing
columns with the same names. Operators that compare rows return results per id: they apply
`deduplicate_by_id` first and return only their own columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    min_by,
    octet_length,
    to_json,
    xxhash64,
    zeroifnull,
)

from installcast.functions.columns import named
from installcast.llm.id_joins import prefilter_by_ids, anti_join_by_id
from installcast.operators.lookup import Lookup, join_lookups
from installcast.sources.tables import table_path

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
CONVERSATIONS = "conv_id bigint, turn bigint, role string, text string"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS).parquet(table_path(tables_dir, "documents"))


def read_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(CONVERSATIONS).parquet(
        table_path(tables_dir, "conversations")
    )


def null_to_empty(text: Column | str = "text") -> Column:
    return coalesce(text, lit(""))


def total_text_bytes(docs: DataFrame) -> int:
    return docs.agg(zeroifnull(F.sum(octet_length("text")))).first()[0]


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add struct fields as top-level columns, replacing any columns with the same names."""
    return df.withColumns({name: struct[name] for name in field_names})


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per id, keeping the row whose text sorts first. Rows with a null id are dropped.

    Duplicates are detected from the id column alone, so text is shuffled only for duplicated ids.
    """
    docs = docs.filter(isnotnull("doc_id")).withColumn(
        "doc_id", col("doc_id").cast("bigint")
    )
    duplicate_ids = (
        docs.groupBy("doc_id").count().filter(col("count") > 1).select("doc_id")
    )
    duplicate_lookup = Lookup.build(duplicate_ids, ["doc_id"])
    if not duplicate_lookup.n_bytes:
        return docs
    row = F.struct(*map(named, docs.columns))
    first_row = min_by(row, F.struct(null_to_empty(), xxhash64(to_json(row))))
    duplicates = join_lookups(
        prefilter_by_ids(docs, duplicate_lookup.table), duplicate_lookup, how="inner"
    )
    deduplicated = (
        duplicates.groupBy("doc_id").agg(first_row.alias("row")).select("row.*")
    )
    return deduplicated.unionByName(anti_join_by_id(docs, duplicate_lookup.table))
