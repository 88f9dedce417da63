"""Transcripts per million and per-upload quality control.

An upload is the rows sharing ``sample_id`` exactly as written and
``loaded_at``. Its totals are added to its rows by a window. An upload has about
one row per catalog gene, and rows that were dealt by sample are not shuffled for it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exprflow.functions.columns import (
    DEFAULT_GENE_LENGTH,
    effective_length,
    is_mitochondrial,
    log2_plus1,
    qc_fail_reason,
    qc_pass,
)
from exprflow.operators.counts import SAMPLE_KEY

UPLOAD_KEYS = ["sample_id", "loaded_at"]

# Library defaults for bulk RNA-seq quality control.
MIN_LIBRARY_SIZE = 500_000
MIN_GENES_DETECTED = 5_000
MAX_MITO_FRACTION = 0.30


@dataclass(frozen=True)
class QcLimits:
    """Quality-control limits; every limit is inclusive.

    ``min_genes_detected`` may be a number or a Column (for example a scalar
    subquery over the gene catalog).
    """

    min_library_size: float = MIN_LIBRARY_SIZE
    min_genes_detected: float | Column = MIN_GENES_DETECTED
    max_mito_fraction: float = MAX_MITO_FRACTION

    def passes(self, total: Column, detected: Column, mito_fraction: Column) -> Column:
        return qc_pass(total, detected, mito_fraction, self.min_library_size,
                       self.min_genes_detected, self.max_mito_fraction)

    def reasons(self, total: Column, detected: Column, mito_fraction: Column) -> Column:
        return qc_fail_reason(total, detected, mito_fraction, self.min_library_size,
                              self.min_genes_detected, self.max_mito_fraction)


def catalog_limits(gene_annotation: DataFrame, **overrides) -> QcLimits:
    """Limits whose gene threshold is a quarter of the gene catalog's size.

    The catalog size enters the plan as a scalar subquery, so no count runs on
    the driver before the job.
    """
    quarter = gene_annotation.select((F.count(F.lit(1)) / F.lit(4.0)).alias("g")).scalar()
    return QcLimits(min_genes_detected=quarter, **overrides)


def _metric_columns(total: Column, detected: Column, mito: Column) -> dict[str, Column]:
    floor_total = F.greatest(total, F.lit(1.0))
    return {
        "total_counts": total,
        "detected_genes": detected,
        "mito_counts": mito,
        "mito_fraction": mito / floor_total,
        "library_size_log2": F.log2(floor_total),
    }


def with_upload_totals(valid: DataFrame, gene_lengths: DataFrame | None = None,
                       default_length: float = DEFAULT_GENE_LENGTH,
                       upload_keys=tuple(UPLOAD_KEYS)) -> DataFrame:
    """Add ``tpm``, ``log2_tpm_plus1`` and the upload's QC metrics to each row.

    Without lengths the default length cancels, so ``tpm`` is the count over
    the upload total times one million. With ``gene_lengths`` each count is
    divided by its gene's length (the default when missing, NULL or not
    positive). The length table is one row per catalog gene, which does not
    grow with the data, so it is broadcast. ``upload_keys`` names the columns
    that identify one sample's measurement set; rows without one of them are left out.
    """
    keys = [SAMPLE_KEY] * (SAMPLE_KEY in valid.columns) + list(upload_keys)
    df = valid.dropna(subset=keys)
    if gene_lengths is not None:
        lengths = gene_lengths.select(
            "gene_id", effective_length("gene_length", default_length).alias("_length"))
        df = df.join(F.broadcast(lengths), on="gene_id", how="left")
        rate = F.col("raw_count") / F.coalesce(F.col("_length"), F.lit(float(default_length)))
        df = df.withColumn("_rate", rate).drop("_length")
    else:
        df = df.withColumn("_rate", F.col("raw_count"))
    mito_flag = F.coalesce(is_mitochondrial("gene_id"), F.lit(False))
    upload = Window.partitionBy(*keys)
    df = df.select(
        "*",
        F.sum("_rate").over(upload).alias("_rate_total"),
        F.sum("raw_count").over(upload).alias("_total"),
        F.count(F.when(F.col("raw_count") > 0, F.lit(1))).over(upload).alias("_detected"),
        F.sum(F.when(mito_flag, F.col("raw_count")).otherwise(F.lit(0.0))).over(upload).alias("_mito"),
    )
    tpm = F.when(F.col("_rate_total") > 0,
                 F.col("_rate") / F.col("_rate_total") * F.lit(1_000_000.0)).otherwise(F.lit(0.0))
    metrics = _metric_columns(F.col("_total"), F.col("_detected"), F.col("_mito"))
    df = df.withColumn("tpm", tpm).withColumn("log2_tpm_plus1", log2_plus1("tpm"))
    for name, expr in metrics.items():
        df = df.withColumn(name, expr)
    return df.drop("_rate", "_rate_total", "_total", "_detected", "_mito")


def with_verdict(df: DataFrame, limits: QcLimits = QcLimits()) -> DataFrame:
    """Add ``qc_pass`` and ``qc_fail_reason`` from the QC metric columns."""
    total, detected, frac = F.col("total_counts"), F.col("detected_genes"), F.col("mito_fraction")
    return (df.withColumn("qc_pass", limits.passes(total, detected, frac))
              .withColumn("qc_fail_reason", limits.reasons(total, detected, frac)))


def normalize_rows(valid: DataFrame, limits: QcLimits = QcLimits(),
                   gene_lengths: DataFrame | None = None,
                   default_length: float = DEFAULT_GENE_LENGTH,
                   upload_keys=tuple(UPLOAD_KEYS)) -> DataFrame:
    """Valid rows with TPM, log value, the upload's QC metrics and its verdict."""
    return with_verdict(with_upload_totals(valid, gene_lengths, default_length,
                                           upload_keys), limits)


NORMALIZED_COLUMNS = ["sample_id", "gene_id", "raw_count", "tpm", "log2_tpm_plus1",
                      "qc_pass", "qc_fail_reason", "loaded_at"]
TPM_COLUMNS = ["gene_id", "sample_id", "loaded_at", "raw_count", "tpm", "log2_tpm_plus1"]
QC_COLUMNS = ["sample_id", "loaded_at", "total_counts", "detected_genes", "mito_counts",
              "mito_fraction", "library_size_log2", "qc_pass", "qc_fail_reason"]
METRIC_COLUMNS = QC_COLUMNS[:7]


def sample_qc_metrics(valid: DataFrame, keys=("sample_id", "loaded_at")) -> DataFrame:
    """One row per upload: library size, detected genes and mitochondrial share.

    A plain aggregation with map-side partial aggregation; rows with a NULL
    gene id count in the totals and are never mitochondrial. ``keys`` names
    the columns that identify an upload.
    """
    mito_flag = F.coalesce(is_mitochondrial("gene_id"), F.lit(False))
    agg = valid.groupBy(*keys).agg(
        F.sum("raw_count").alias("_total"),
        F.count(F.when(F.col("raw_count") > 0, F.lit(1))).alias("_detected"),
        F.sum(F.when(mito_flag, F.col("raw_count")).otherwise(F.lit(0.0))).alias("_mito"),
    )
    metrics = _metric_columns(F.col("_total"), F.col("_detected"), F.col("_mito"))
    return agg.select(*keys, *[e.alias(n) for n, e in metrics.items()])


def sample_qc_verdict(valid: DataFrame, limits: QcLimits = QcLimits(),
                      keys=("sample_id", "loaded_at")) -> DataFrame:
    """Per-upload metrics with ``qc_pass`` and ``qc_fail_reason``."""
    return with_verdict(sample_qc_metrics(valid, keys), limits).select(*keys, *QC_COLUMNS[2:])


def tpm(valid: DataFrame, gene_lengths: DataFrame | None = None,
        default_length: float = DEFAULT_GENE_LENGTH) -> DataFrame:
    """TPM and ``log2_tpm_plus1`` of every valid row within its upload.

    """
    return with_upload_totals(valid, gene_lengths, default_length).select(*TPM_COLUMNS)


def attach_qc(measurements: DataFrame, sample_qc: DataFrame,
              keys=("sample_id", "loaded_at")) -> DataFrame:
    """Add each upload's ``qc_pass`` and ``qc_fail_reason`` to its measurements.

    Failing uploads are flagged, not removed. The QC table has one row per
    upload and grows with the data, so the join strategy is left to adaptive
    execution (broadcast while small, shuffle join beyond).
    """
    keys = list(keys)
    return measurements.join(sample_qc.select(*keys, "qc_pass", "qc_fail_reason"),
                             on=keys, how="inner")


def qc_summary(sample_qc: DataFrame) -> DataFrame:
    """One row: passing uploads, all uploads and the pass percentage (0 when empty)."""
    return sample_qc.agg(
        F.count(F.when(F.col("qc_pass"), F.lit(1))).alias("n_pass"),
        F.count(F.lit(1)).alias("n_total"),
    ).select("n_pass", "n_total",
             (F.lit(100.0) * F.col("n_pass") / F.greatest(F.col("n_total"), F.lit(1)))
             .alias("pct_pass"))
