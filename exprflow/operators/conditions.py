"""Sample conditions from the free-text sample sheet.

Two rules exist. The exact rule upper-cases the sheet's ``condition`` and
matches it against fixed synonyms; it feeds the tumor-versus-normal
comparison. The keyword rule searches all of a sample's text for keywords
anywhere, even inside a word, and is used where only prose is available
(series-matrix attributes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exprflow.functions.columns import (
    NORMAL_KEYWORDS,
    TUMOR_KEYWORDS,
    clean_id,
    condition_from_flags,
    infer_condition,
    mentions_any,
    standardize_condition,
)

LABELS = ("TUMOR", "NORMAL")


def sample_conditions(sheet: DataFrame) -> DataFrame:
    """Distinct (cleaned sample id, TUMOR or NORMAL) pairs by exact synonym match.

    A sample with contradicting rows keeps both pairs; unmatched text is left out.
    """
    return (sheet.select(clean_id("sample_id").alias("sample_id"),
                         standardize_condition("condition").alias("condition"))
            .where(F.col("condition").isin(*LABELS) & F.col("sample_id").isNotNull())
            .distinct())


def condition_flags(conditions: DataFrame) -> DataFrame:
    """One row per sample with ``is_tumor`` and ``is_normal`` flags.

    Joining facts to this table keeps every fact row once, whatever the number
    of labels, so both conditions can be aggregated in one pass.
    """
    return conditions.groupBy("sample_id").agg(
        F.max(F.col("condition") == "TUMOR").alias("is_tumor"),
        F.max(F.col("condition") == "NORMAL").alias("is_normal"),
    )


def attach_condition(df: DataFrame, conditions: DataFrame) -> DataFrame:
    """Add the TUMOR or NORMAL label to each row; a sample with both labels counts under each.

    Samples without a label drop out. Adaptive execution broadcasts the label
    table when it is small and otherwise shuffles it to the fact partitioning.
    """
    return df.join(conditions, on="sample_id", how="inner")


def condition_conflicts(sheet: DataFrame) -> DataFrame:
    """Samples whose sheet rows contradict each other, or that have no usable label."""
    rows = sheet.select(clean_id("sample_id").alias("sample_id"),
                        standardize_condition("condition").alias("_std"), "condition")
    agg = rows.groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max(F.col("_std") == "TUMOR").alias("_t"),
        F.max(F.col("_std") == "NORMAL").alias("_n"),
        F.array_sort(F.collect_set("condition")).alias("raw_conditions"),
    )
    issue = (F.when(F.col("_t") & F.col("_n"), F.lit("CONFLICT"))
             .when(~F.col("_t") & ~F.col("_n"), F.lit("UNLABELLED")))
    return (agg.withColumn("issue", issue).where(F.col("issue").isNotNull())
            .select("sample_id", "issue", "n_rows", "raw_conditions"))


def infer_sheet_conditions(sheet: DataFrame) -> DataFrame:
    """Keyword-inferred condition of each sheet row next to its exact-match label."""
    inferred = infer_condition("sample_id", "condition", "tissue", "organism",
                               "platform_id", "title")
    return (sheet.select(clean_id("sample_id").alias("sample_id"),
                         inferred.alias("inferred"),
                         standardize_condition("condition").alias("exact"))
            .distinct())


def infer_attribute_conditions(attributes: DataFrame) -> DataFrame:
    """Keyword-inferred condition per (series, sample) from its attribute values.

    Keywords hold no spaces, so searching the space-joined text equals
    searching each value alone; the search is a partial aggregation of two
    flags instead of gathering each sample's text into one string.
    """
    per_value = attributes.select(
        "series", "sample_id",
        mentions_any(F.col("value"), TUMOR_KEYWORDS).alias("_t"),
        mentions_any(F.col("value"), NORMAL_KEYWORDS).alias("_n"))
    agg = per_value.groupBy("series", "sample_id").agg(
        F.max("_t").alias("_t"), F.max("_n").alias("_n"))
    t = F.col("_t") | mentions_any(F.col("sample_id"), TUMOR_KEYWORDS)
    n = F.col("_n") | mentions_any(F.col("sample_id"), NORMAL_KEYWORDS)
    return agg.select("series", "sample_id", condition_from_flags(t, n).alias("condition"))


def sample_tissues(sheet: DataFrame) -> DataFrame:
    """Distinct (cleaned sample id, lower-cased tissue) pairs; NULL tissue is 'unknown'."""
    tissue = F.coalesce(F.trim(F.lower(F.col("tissue"))), F.lit("unknown"))
    return sheet.select(clean_id("sample_id").alias("sample_id"), tissue.alias("tissue")).distinct()


def unlabeled_passing_samples(passing: DataFrame, sheet: DataFrame,
                              conditions: DataFrame) -> DataFrame:
    """Passing staged samples without a TUMOR or NORMAL label, and why."""
    per_sample = passing.groupBy("sample_id").agg(F.count(F.lit(1)).alias("n_genes"))
    unlabeled = per_sample.join(conditions.select("sample_id").distinct(), "sample_id", "left_anti")
    described = sheet.select(clean_id("sample_id").alias("sample_id"),
                             F.lit(True).alias("_described")).distinct()
    return (unlabeled.join(described, "sample_id", "left")
            .select("sample_id",
                    F.when(F.col("_described").isNull(), F.lit("NO_SHEET_ROW"))
                    .otherwise(F.lit("UNKNOWN_CONDITION")).alias("reason"),
                    "n_genes"))
