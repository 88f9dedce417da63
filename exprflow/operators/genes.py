"""Per-gene statistics over the staged table and gene-level catalog checks.

Per-gene results hold one row per gene. The gene list is fixed by the
catalog and does not grow with the number of samples, so these tables are
the broadcast side wherever they meet the fact table; the fact table itself
is only ever partially aggregated, never shuffled whole for a gene join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exprflow.functions.columns import (
    DEFAULT_GENE_LENGTH,
    clean_id,
    expression_class,
    is_mitochondrial,
)

SPARSE_LIMIT = 0.80
GENE_EXPRESSION_COLUMNS = ["gene_id", "sample_id", "raw_count", "tpm", "log2_tpm_plus1",
                           "expression_class", "coeff_of_variation", "pct_zero_samples",
                           "is_mitochondrial", "updated_at"]


def passing_samples(staged: DataFrame) -> DataFrame:
    """Staged rows of samples that passed quality control (NULL does not pass)."""
    return staged.where(F.coalesce(F.col("qc_pass"), F.lit(False)))


def gene_stats(passing: DataFrame) -> DataFrame:
    """Per gene: sample count, mean and sample deviation of TPM, mean log, zero count.

    The staged table has one row per (gene, sample), so the distinct sample
    count equals the row count; counting rows keeps this a single partial
    aggregation instead of a distinct aggregation that would shuffle every
    (gene, sample) pair.
    """
    return passing.groupBy("gene_id").agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.avg("tpm").alias("mean_tpm"),
        F.stddev_samp("tpm").alias("std_tpm"),
        F.avg("log2_tpm_plus1").alias("mean_log2tpm"),
        F.count(F.when(F.col("tpm") == 0, F.lit(1))).alias("n_zero_samples"),
    )


def zero_fraction():
    return F.try_divide(F.col("n_zero_samples").cast("double"), F.col("n_samples").cast("double"))


def gene_variability(stats: DataFrame) -> DataFrame:
    """Coefficient of variation (NULL unless the mean is positive) and zero fraction."""
    cv = F.when(F.col("mean_tpm") > 0, F.try_divide(F.col("std_tpm"), F.col("mean_tpm")))
    return stats.select("gene_id", cv.alias("coeff_of_variation"),
                        zero_fraction().alias("pct_zero_samples"))


def drop_sparse_genes(stats: DataFrame, max_zero_fraction: float = SPARSE_LIMIT) -> DataFrame:
    """Keep genes whose zero fraction is strictly below the limit."""
    return stats.where(zero_fraction() < F.lit(max_zero_fraction))


def sparse_genes(stats: DataFrame, max_zero_fraction: float = SPARSE_LIMIT) -> DataFrame:
    """Genes removed by :func:`drop_sparse_genes`, with their zero fraction."""
    return (stats.withColumn("zero_fraction", zero_fraction())
            .where(F.col("zero_fraction") >= F.lit(max_zero_fraction))
            .select("gene_id", "n_samples", "n_zero_samples", "zero_fraction"))


def expression_classes(stats: DataFrame, max_zero_fraction: float = SPARSE_LIMIT) -> DataFrame:
    """How many non-sparse genes fall in each expression class."""
    return (drop_sparse_genes(stats, max_zero_fraction)
            .groupBy(expression_class("mean_tpm").alias("expression_class"))
            .agg(F.count(F.lit(1)).alias("n_genes"), F.avg("mean_tpm").alias("mean_tpm_avg")))


def attach_gene_stats(measurements: DataFrame, per_gene: DataFrame) -> DataFrame:
    """Add each gene's statistics to its measurements.

    The per-gene side has one row per gene, bounded by the gene catalog, so it
    is broadcast and the measurements keep their partitioning.
    """
    return measurements.join(F.broadcast(per_gene), on="gene_id", how="inner")


def gene_expression(passing: DataFrame, stats: DataFrame | None = None,
                    max_zero_fraction: float = SPARSE_LIMIT) -> DataFrame:
    """Each passing measurement enriched with its gene's class, variability and flags.

    Sparse genes are dropped. The per-gene side is broadcast: it has one row
    per gene, bounded by the catalog, so the fact rows keep their partitioning.
    """
    stats = gene_stats(passing) if stats is None else stats
    per_gene = drop_sparse_genes(stats, max_zero_fraction).select(
        "gene_id",
        expression_class("mean_tpm").alias("expression_class"),
        F.when(F.col("mean_tpm") > 0, F.try_divide(F.col("std_tpm"), F.col("mean_tpm")))
        .alias("coeff_of_variation"),
        zero_fraction().alias("pct_zero_samples"),
    )
    return (
        attach_gene_stats(passing, per_gene)
        .withColumn("is_mitochondrial", F.coalesce(is_mitochondrial("gene_id"), F.lit(False)))
        .select(*GENE_EXPRESSION_COLUMNS)
    )


def approx_median_tpm(passing: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median TPM per gene, within ``1 / accuracy`` relative rank error.

    ``percentile_approx`` keeps a mergeable quantile sketch per gene, so it
    aggregates partially on each partition and returns a value of the gene's
    own rows.
    """
    return passing.groupBy("gene_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.percentile_approx("tpm", 0.5, accuracy).alias("median_tpm"),
    )


def approx_samples_per_gene(counts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct cleaned samples per cleaned gene (HyperLogLog++).

    Each task keeps one small sketch per gene, so the shuffle carries sketches,
    not sample ids.
    """
    return (counts.where(F.col("gene_id").isNotNull())
            .groupBy(clean_id("gene_id").alias("gene_id"))
            .agg(F.approx_count_distinct(clean_id("sample_id"), rsd).alias("approx_samples")))


def mitochondrial_genes(counts: DataFrame) -> DataFrame:
    """Every distinct gene id as written, flagged by the MT- prefix rule, with its row count."""
    return (counts.where(F.col("gene_id").isNotNull())
            .groupBy("gene_id").agg(F.count(F.lit(1)).alias("n_rows"))
            .select("gene_id", is_mitochondrial("gene_id").alias("is_mitochondrial"), "n_rows"))


def detection_rates(valid: DataFrame) -> DataFrame:
    """Per cleaned gene: uploads with a positive count, uploads measured, and the rate.

    Rows first collapse to one per (gene, upload) with a positive flag, so the
    per-gene counts need no distinct aggregation; the upload total enters as a
    scalar subquery.
    """
    per_upload = (valid.where(F.col("gene_id").isNotNull())
                  .groupBy(clean_id("gene_id").alias("gene_id"), "sample_id", "loaded_at")
                  .agg(F.max(F.when(F.col("raw_count") > 0, F.lit(1)).otherwise(F.lit(0)))
                       .alias("_positive")))
    n_uploads = valid.select("sample_id", "loaded_at").distinct().select(
        F.count(F.lit(1)).cast("double")).scalar()
    return (per_upload.groupBy("gene_id").agg(
        F.sum("_positive").cast("long").alias("n_detected"),
        F.count(F.lit(1)).alias("n_measured"))
        .withColumn("detection_rate", F.try_divide(F.col("n_detected").cast("double"), n_uploads)))


def gene_length_coverage(valid: DataFrame, gene_lengths: DataFrame,
                         default_length: float = DEFAULT_GENE_LENGTH) -> DataFrame:
    """Which measured genes have a usable length and which use the default."""
    genes = valid.where(F.col("gene_id").isNotNull()).select("gene_id").distinct()
    lengths = gene_lengths.select("gene_id", "gene_length", F.lit(True).alias("_found"))
    status = (F.when(F.col("_found").isNull(), F.lit("MISSING"))
              .when(F.col("gene_length").isNull(), F.lit("NULL_LENGTH"))
              .when(F.col("gene_length") <= 0, F.lit("NON_POSITIVE"))
              .otherwise(F.lit("KNOWN")))
    return (genes.join(F.broadcast(lengths), on="gene_id", how="left")
            .withColumn("status", status)
            .select("gene_id", "gene_length", "status",
                    F.when(F.col("status") == "KNOWN", F.col("gene_length"))
                    .otherwise(F.lit(float(default_length))).alias("length_used")))


def annotation_mismatches(counts: DataFrame, gene_annotation: DataFrame) -> DataFrame:
    """Measured genes absent from the catalog, and catalog genes whose MT- prefix
    disagrees with their chromosome or biotype."""
    measured = (counts.where(F.col("gene_id").isNotNull())
                .select(clean_id("gene_id").alias("gene_id")).distinct())
    catalog = gene_annotation.select(
        F.upper(F.col("gene_id")).alias("gene_id"), "chromosome", "gene_biotype")
    missing = (measured.join(F.broadcast(catalog.select("gene_id")), on="gene_id", how="left_anti")
               .select("gene_id", F.lit("NOT_IN_CATALOG").alias("issue")))
    prefixed = F.col("gene_id").startswith("MT-")
    off_mt = catalog.where(
        prefixed & ((F.coalesce(F.col("chromosome"), F.lit("")) != "MT")
                    | (F.coalesce(F.col("gene_biotype"), F.lit("")) != "mitochondrial")))
    mt_without = catalog.where((F.col("chromosome") == "MT") & ~prefixed)
    return (missing
            .unionByName(off_mt.select("gene_id", F.lit("MITO_PREFIX_OFF_MT").alias("issue")))
            .unionByName(mt_without.select("gene_id", F.lit("MT_WITHOUT_PREFIX").alias("issue")))
            .distinct())
