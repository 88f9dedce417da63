"""Data checks and load inventories over the count table.

Checks of single genes of a sample deal the rows by sample once. All others are
aggregations with map-side partial aggregation (distinct counts included), so a
hot study is combined inside each task before it is shuffled. Per-batch tables hold one row per
daily load batch and are the only windows without a partition key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exprflow.functions.columns import clean_id, is_valid_count
from exprflow.operators.counts import SAMPLE_KEY, by_sample
from exprflow.operators.normalization import QcLimits, normalize_rows, sample_qc_verdict
from exprflow.sources.tables import read_table, write_table


def audit_normalization(normalized: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Per upload: TPM total and whether it is within ``tolerance`` of one million
    (or 0 for an empty library), negative log values, and a mitochondrial
    fraction within [0, 1]."""
    agg = normalized.groupBy("sample_id", "loaded_at").agg(
        F.sum("tpm").alias("tpm_total"),
        F.count(F.when(F.col("log2_tpm_plus1") < 0, F.lit(1))).alias("n_negative_log"),
        F.first("total_counts").alias("_total"),
        F.first("mito_fraction").alias("_frac"))
    ok = F.when(F.col("_total") == 0, F.col("tpm_total") == 0).otherwise(
        F.abs(F.col("tpm_total") - F.lit(1_000_000.0)) <= F.lit(tolerance))
    return agg.select("sample_id", "loaded_at", "tpm_total", ok.alias("tpm_total_ok"),
                      "n_negative_log",
                      F.col("_frac").between(0.0, 1.0).alias("mito_fraction_ok"))


def sample_coverage(counts: DataFrame, sheet: DataFrame) -> DataFrame:
    """Cleaned sample ids present in only one of the counts and the sample sheet."""
    measured = counts.select(clean_id("sample_id").alias("sample_id"),
                             F.lit(True).alias("_in_counts")).distinct()
    described = sheet.where(F.col("sample_id").isNotNull()).select(
        clean_id("sample_id").alias("sample_id"), F.lit(True).alias("_in_sheet")).distinct()
    both = measured.join(described, on="sample_id", how="full_outer")
    return (both.where(F.col("_in_counts").isNull() | F.col("_in_sheet").isNull())
            .select("sample_id",
                    F.when(F.col("_in_sheet").isNull(), F.lit("sample_sheet"))
                    .otherwise(F.lit("expression_counts")).alias("missing_from")))


def qc_coverage(counts: DataFrame, sample_qc: DataFrame) -> DataFrame:
    """Uploads present in only one of the count table and the per-upload QC table.

    An upload whose every count is unusable has no QC row and is listed as
    missing from ``sample_qc``; a QC row without counts is listed as missing
    from ``expression_counts``.
    """
    keys = ["sample_id", "loaded_at"]
    uploads = counts.select(*keys, F.lit(True).alias("_counted")).distinct()
    checked = sample_qc.select(*keys, F.lit(True).alias("_checked")).distinct()
    both = uploads.join(checked, on=keys, how="full_outer")
    return (both.where(F.col("_counted").isNull() | F.col("_checked").isNull())
            .select(*keys, F.when(F.col("_checked").isNull(), F.lit("sample_qc"))
                    .otherwise(F.lit("expression_counts")).alias("missing_from")))


def duplicate_keys(counts: DataFrame) -> DataFrame:
    """Cleaned (gene, sample) keys held by more than one count row.

    Keys with a single row leave before distinct values are counted, which
    multiplies the rows.
    """
    df = (by_sample(counts.where(F.col("gene_id").isNotNull()))
          .withColumn("_gene", clean_id("gene_id"))
          .withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy(SAMPLE_KEY, "_gene")))
          .where(F.col("_rows") > 1))
    agg = df.groupBy(F.col("_gene").alias("gene_id"), F.col(SAMPLE_KEY).alias("_sample")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("sample_id", "loaded_at").alias("n_uploads"),
        F.count_distinct("raw_count").alias("n_distinct_counts"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"))
    return agg.select(
        "gene_id", F.col("_sample").alias("sample_id"), "n_rows", "n_uploads",
        "n_distinct_counts", "first_loaded_at", "last_loaded_at")


def resubmitted_samples(counts: DataFrame) -> DataFrame:
    """Samples with two or more uploads, and the genes changed by the latest one.

    A gene counts as changed when it is present in both the latest and the
    second-latest upload and its set of valid counts differs between them.
    """
    key = SAMPLE_KEY
    uploads = (counts.select(clean_id("sample_id").alias(key), "sample_id", "loaded_at").distinct())
    per_sample = uploads.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_uploads"),
        F.count_distinct("sample_id").alias("n_spellings"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at")).where(F.col("n_uploads") >= 2)
    latest_first = Window.partitionBy(key).orderBy(F.col("loaded_at").desc(), F.col("sample_id").desc())
    # Only samples with a second upload are compared gene by gene.
    last_two = (by_sample(counts.select("sample_id", "loaded_at", "gene_id", "raw_count"))
                .withColumn("_order", F.dense_rank().over(latest_first))
                .withColumn("_uploads", F.max("_order").over(Window.partitionBy(key)))
                .where((F.col("_uploads") >= 2) & (F.col("_order") <= 2)
                       & is_valid_count("raw_count") & F.col("gene_id").isNotNull()))

    def values(order: int):
        found = F.array_sort(F.collect_set(F.when(F.col("_order") == order, F.col("raw_count"))))
        return F.when(F.size(found) > 0, found)

    compared = last_two.groupBy(key, clean_id("gene_id").alias("_gene")).agg(
        values(1).alias("_latest"), values(2).alias("_previous"))
    changed = (compared.where(F.col("_latest").isNotNull() & F.col("_previous").isNotNull()
                              & (F.col("_latest") != F.col("_previous")))
               .groupBy(key).agg(F.count(F.lit(1)).alias("_changed")))
    return (per_sample.join(changed, on=key, how="left")
            .select(F.col(key).alias("sample_id"), "n_uploads", "n_spellings",
                    "first_loaded_at", "last_loaded_at",
                    F.coalesce(F.col("_changed"), F.lit(0)).cast("long").alias("n_genes_changed")))


def batch_load_marks(counts: DataFrame) -> DataFrame:
    """Per batch: the latest ``loaded_at`` over all rows of earlier batches (NULL for the first)."""
    per_batch = counts.groupBy("batch_seq").agg(F.max("loaded_at").alias("_batch_max"))
    earlier = Window.orderBy("batch_seq").rowsBetween(Window.unboundedPreceding, -1)
    return per_batch.select("batch_seq", F.max("_batch_max").over(earlier).alias("mark"))


def late_uploads(counts: DataFrame) -> DataFrame:
    """Uploads whose ``loaded_at`` is at or before the mark left by earlier batches.

    The mark table has one row per load batch, bounded by the number of load
    days, so it is broadcast to the uploads.
    """
    uploads = counts.groupBy("sample_id", "loaded_at", "batch_seq").agg(
        F.count(F.lit(1)).alias("n_rows"))
    marks = batch_load_marks(counts)
    lag = (F.unix_micros("mark") - F.unix_micros("loaded_at")).cast("double") / F.lit(1e6)
    return (uploads.join(F.broadcast(marks), on="batch_seq")
            .where(F.col("mark").isNotNull() & (F.col("loaded_at") <= F.col("mark")))
            .select("sample_id", "loaded_at", "batch_seq", "mark", lag.alias("lag_seconds"),
                    "n_rows"))


def series_inventory(counts: DataFrame) -> DataFrame:
    """Per study: rows, uploads, samples, invalid cells, load span and share of all rows.

    Partial aggregation keeps the hot study to one final row; the table total
    enters as a scalar subquery instead of a window over all studies.
    """
    total = counts.select(F.count(F.lit(1)).cast("double")).scalar()
    return counts.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("sample_id", "loaded_at").alias("n_uploads"),
        F.count_distinct(clean_id("sample_id")).alias("n_samples"),
        F.count(F.when(~is_valid_count("raw_count"), F.lit(1))).alias("n_invalid"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    ).withColumn("row_share", F.col("n_rows") / total)


def count_matrix_shape(valid: DataFrame) -> DataFrame:
    """Distinct genes and samples (as written) and valid cells per study, plus a total row."""
    return valid.rollup("series_id").agg(
        F.count_distinct("gene_id").alias("n_genes"),
        F.count_distinct("sample_id").alias("n_samples"),
        F.count(F.lit(1)).alias("n_cells"))


SERIES_NORMALIZED_COLUMNS = ["series", "row_no", "sample_id", "gene_id", "raw_count", "tpm",
                             "log2_tpm_plus1", "qc_pass", "qc_fail_reason"]


def normalize_series_counts(spark: SparkSession, series_counts: DataFrame, limits: QcLimits,
                            out_dir: str) -> DataFrame:
    """Normalize parsed series counts per (series, sample); write rows and QC; return rows.

    Only present, finite, non-negative counts are used; repeated gene lines
    count separately, so no de-duplication happens here.
    """
    valid = series_counts.where(is_valid_count("raw_count"))
    keys = ("series", "sample_id")
    normalized = normalize_rows(valid, limits, upload_keys=keys)
    qc = sample_qc_verdict(valid, limits, keys=keys)
    write_table(qc, f"{out_dir}/sample_qc")
    rows_path = f"{out_dir}/expression_normalized"
    write_table(normalized.select(*SERIES_NORMALIZED_COLUMNS), rows_path)
    return read_table(spark, rows_path)
