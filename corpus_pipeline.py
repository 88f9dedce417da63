"""The corpus pipeline: from raw documents to token ids, in five stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame. Its result is
stored and read again as the next one's input. All but the last return the
columns of ``documents``. Null and empty texts go in the first stage. Rows that repeat
as a whole go in the second. Rows without an id stay, unless another row has their
text. Empty tables give an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from exprflow.llm import decontamination, exact_dedup, language_id, ngram_jaccard, piece_tokens
from exprflow.llm.common import stored, without_ids
from exprflow.llm.queries import piece_model
from exprflow.sources.tables import table_path


def with_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that have no text in any language, and label those without a language."""
    return language_id.label_documents(docs, language_id.train_language_model(docs))


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts, also of rows that repeat as a whole."""
    return exact_dedup.distinct_documents(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group whose five-word shingles are 80% alike."""
    return without_ids(docs, ngram_jaccard.near_duplicates(docs).where("doc_id <> component_id"))


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold benchmark questions."""
    return decontamination.without_leaks(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def as_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document and the text they decode to."""
    return piece_tokens.encode_documents(docs, piece_model())


STAGES = [
    ("language", with_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("benchmark", without_benchmark),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, storing each one's result."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
