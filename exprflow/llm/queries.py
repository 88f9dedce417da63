"""Ready-made corpus jobs; each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exprflow.llm import (decontamination, exact_dedup, html_text, language_id, line_dedup,
                          ngram_jaccard, personal_data, piece_tokens, quality_rules, secret_scan, warc)
from exprflow.sources.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _fold(parts: int) -> Column:
    """Fixed fold of a document: CRC-32 of its id as text, modulo ``parts``."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def _count(spans: str, kind: str) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles are 90% alike."""
    return ngram_jaccard.near_duplicates(_table(spark, tables_dir, "documents"), width=3, percent=90)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back, with its digest and record type."""
    return warc.archive_round_trip(_table(spark, tables_dir, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def secrets_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and spans of the secrets in every document."""
    found = secret_scan.find_secrets(_table(spark, tables_dir, "documents"))
    base = F.filter("found", lambda s: s["kind"].isin(*secret_scan.KINDS))
    counts = [_count("found", k) for k in secret_scan.KINDS]
    return found.select("doc_id", *counts, F.sha2(personal_data.span_text(base), 256).alias("base_sha256"),
                        personal_data.span_text(F.col("found")).alias("spans"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark questions, also with other numbers or names."""
    return decontamination.find_leaks(_table(spark, tables_dir, "documents"),
                                      _table(spark, tables_dir, "benchmark"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = _table(spark, tables_dir, "documents")
    model = language_id.train_language_model(docs, usable=_fold(4) != 2)
    return language_id.predict_language(docs, model).select(
        "doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, learned from four fifths of the labels."""
    docs = _table(spark, tables_dir, "documents")
    model = quality_rules.train_quality_rules(docs, _table(spark, tables_dir, "labels"), usable=_fold(5) != 0)
    return quality_rules.score_quality(docs, model).select(
        "doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), "score", "predicted")


def equal_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with equal text, white space aside, and the one of each group that stays."""
    return exact_dedup.exact_duplicates(_table(spark, tables_dir, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the token ids and the decoded text of every document."""
    tokens = piece_tokens.encode_documents(_table(spark, tables_dir, "documents"), piece_model())
    return tokens.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def personal_data_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and spans of the personal data in every document."""
    found = personal_data.find_personal_data(_table(spark, tables_dir, "documents"))
    counts = [_count("base", k) for k in personal_data.KINDS]
    return found.select("doc_id", *counts,
                        F.sha2(personal_data.span_text(F.col("base")), 256).alias("base_sha256"),
                        personal_data.span_text(F.concat("base", "added")).alias("spans"))


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, tables_dir, "pages")
    text = html_text.extract_main_text(pages, html_text.train_content_model(pages))
    return text.withColumn("n_chars", F.length("text").cast("long"))


def documents_without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that ten or more documents share."""
    kept = line_dedup.without_shared_lines(_table(spark, tables_dir, "documents"), least_docs=10,
                                           keep_first=False)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
