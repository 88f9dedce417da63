"""Ready-to-run jobs over a folder of landing tables.

Every function takes ``(spark, tables_dir)``, reads the landing tables it
needs from ``tables_dir`` (``expression_counts``, ``sample_sheet``,
``gene_annotation``, ``gene_lengths``, ``series_lines``) and returns a
DataFrame. Jobs that publish a table write it under a fresh folder of the
cluster's shared checkpoint directory and return the stored copy.

Quality control uses the library limits, except that the detected-gene limit
is a quarter of the gene catalog's size (5,000 for a 20,000-gene catalog).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exprflow.functions.columns import (
    FEW_GENES_DETECTED,
    HIGH_MITO_FRACTION,
    LOW_LIBRARY_SIZE,
    clean_id,
    invalid_count_reason,
)
from exprflow.operators import conditions as cond
from exprflow.operators import counts as cnt
from exprflow.operators import genes
from exprflow.operators import inventory as inv
from exprflow.operators import normalization as norm
from exprflow.operators import significance as sig
from exprflow.operators import staging as stg
from exprflow.operators.condition_model import predict_conditions
from exprflow.plans import pipelines as pipe
from exprflow.sources import series_matrix as sm
from exprflow.sources import tables as tb
from exprflow.sources.study_matrices import matrix_rows, read_matrices, write_matrices


def _counts(spark, d):
    return tb.read_landing(spark, d, "expression_counts")


def _sheet(spark, d):
    return tb.read_landing(spark, d, "sample_sheet")


def _annotation(spark, d):
    return tb.read_landing(spark, d, "gene_annotation")


def _lines(spark, d):
    return tb.read_landing(spark, d, "series_lines")


def _limits(spark, d) -> norm.QcLimits:
    return norm.catalog_limits(_annotation(spark, d))


def _staged(spark, d, as_of=None) -> DataFrame:
    return pipe.stage_all(_counts(spark, d), _limits(spark, d), as_of)


def _passing(spark, d) -> DataFrame:
    return genes.passing_samples(_staged(spark, d))


def _gene_stats(spark, d) -> DataFrame:
    return genes.gene_stats(_passing(spark, d))


def _gene_expression(spark, d) -> DataFrame:
    """Staged rows are stored first: gene statistics and the rows they join each need all of them."""
    return pipe.gene_expression_table(pipe.materialize(spark, _staged(spark, d), f"{_work(spark, 'staged')}/staged"))


def _conditions(spark, d) -> DataFrame:
    return cond.sample_conditions(_sheet(spark, d))


def _signatures(spark, d, as_of=None) -> DataFrame:
    return pipe.signature_table(_staged(spark, d), _sheet(spark, d), as_of)


def _verdict(spark, d) -> DataFrame:
    return norm.sample_qc_verdict(cnt.valid_counts(cnt.by_sample(_counts(spark, d))), _limits(spark, d))


def _work(spark, name) -> str:
    return tb.new_work_dir(spark, name)


# ---------------------------------------------------------------- counts and QC

def valid_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable count cells: distinct rows with a present, finite, non-negative count."""
    return cnt.valid_counts(_counts(spark, tables_dir))


def invalid_counts_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the quarantine table of unusable count cells with their reason."""
    out = f"{_work(spark, 'quarantine')}/invalid_counts"
    return pipe.materialize(spark, cnt.invalid_counts(_counts(spark, tables_dir)), out)


def tpm_per_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TPM and log2(TPM + 1) of every valid row within its upload."""
    return norm.tpm(cnt.valid_counts(cnt.by_sample(_counts(spark, tables_dir))))


def sample_qc_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per upload: library size, detected genes and mitochondrial share."""
    return norm.sample_qc_metrics(cnt.valid_counts(cnt.by_sample(_counts(spark, tables_dir))))


def sample_qc_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the per-upload QC verdict table."""
    out = f"{_work(spark, 'sample_qc')}/sample_qc"
    return pipe.materialize(spark, _verdict(spark, tables_dir), out)


def failing_samples_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failing uploads with one flag per failed limit."""
    v = _verdict(spark, tables_dir).where(~F.col("qc_pass"))
    reason = F.col("qc_fail_reason")
    return v.select(
        "sample_id", "loaded_at", "total_counts", "detected_genes", "mito_fraction",
        reason.contains(LOW_LIBRARY_SIZE).alias("low_library_size"),
        reason.contains(FEW_GENES_DETECTED).alias("few_genes_detected"),
        reason.contains(HIGH_MITO_FRACTION).alias("high_mito_fraction"),
        "qc_fail_reason")


def qc_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: uploads passing, uploads in total, and the pass percentage."""
    return norm.qc_summary(_verdict(spark, tables_dir))


def qc_by_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """QC pass and failure counts per study, by reason."""
    counts = _counts(spark, tables_dir)
    upload_series = counts.select("sample_id", "loaded_at", "series_id").distinct()
    v = _verdict(spark, tables_dir).join(upload_series, on=["sample_id", "loaded_at"])
    reason = F.col("qc_fail_reason")
    return v.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n_uploads"),
        F.count(F.when(F.col("qc_pass"), F.lit(1))).alias("n_pass"),
        F.count(F.when(reason.contains(LOW_LIBRARY_SIZE), F.lit(1))).alias("n_low_library"),
        F.count(F.when(reason.contains(FEW_GENES_DETECTED), F.lit(1))).alias("n_few_genes"),
        F.count(F.when(reason.contains(HIGH_MITO_FRACTION), F.lit(1))).alias("n_high_mito"),
    ).withColumn("pct_pass", F.lit(100.0) * F.col("n_pass") / F.col("n_uploads"))


def mito_fraction_top_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty uploads with the highest mitochondrial fraction (a top-k report)."""
    order = [F.col("mito_fraction").desc(), F.col("sample_id").asc(), F.col("loaded_at").asc()]
    top = _verdict(spark, tables_dir).orderBy(*order).limit(20)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      "sample_id", "loaded_at", "mito_fraction", "total_counts", "qc_pass")


def library_size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploads per log2 library-size bin, split by standardized condition."""
    metrics = norm.sample_qc_metrics(cnt.valid_counts(cnt.by_sample(_counts(spark, tables_dir))))
    labelled = metrics.withColumn("_sid", clean_id("sample_id")).join(
        _conditions(spark, tables_dir).withColumnRenamed("sample_id", "_sid"), on="_sid", how="left")
    return (labelled.select(F.coalesce(F.col("condition"), F.lit("UNLABELLED")).alias("condition"),
                            F.floor("library_size_log2").cast("int").alias("log2_bin"))
            .groupBy("condition", "log2_bin").agg(F.count(F.lit(1)).alias("n_uploads")))


def audit_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per upload: TPM total near one million, negative log values, fraction in [0, 1]."""
    valid = cnt.valid_counts(cnt.by_sample(_counts(spark, tables_dir)))
    return inv.audit_normalization(norm.with_upload_totals(valid))


def qc_coverage_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploads in the counts without a QC verdict (all cells unusable), and the reverse."""
    return inv.qc_coverage(_counts(spark, tables_dir), _verdict(spark, tables_dir))


def audit_sample_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples found in only one of the counts and the sample sheet."""
    return inv.sample_coverage(_counts(spark, tables_dir), _sheet(spark, tables_dir))


# ---------------------------------------------------------------- normalization

def normalize_expression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the normalized table and the per-upload QC table; return the normalized rows."""
    normalized, _ = pipe.run_normalization(spark, _counts(spark, tables_dir),
                                           _work(spark, "normalize"), _limits(spark, tables_dir))
    return normalized


def normalize_expression_with_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length-aware TPM (default length where unknown) with the QC verdict attached."""
    lengths = tb.read_landing(spark, tables_dir, "gene_lengths")
    normalized, _ = pipe.normalize(_counts(spark, tables_dir), _limits(spark, tables_dir), lengths)
    return normalized.select(*norm.NORMALIZED_COLUMNS)


def gene_length_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measured genes with a usable length, and those that use the default."""
    return genes.gene_length_coverage(cnt.valid_counts(_counts(spark, tables_dir)),
                                      tb.read_landing(spark, tables_dir, "gene_lengths"))


# ---------------------------------------------------------------- staging

def stage_expression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the staged table: one row per cleaned (gene, sample)."""
    out = f"{_work(spark, 'staged')}/staged"
    return pipe.materialize(spark, _staged(spark, tables_dir), out)


def passing_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows of samples that passed QC."""
    return _passing(spark, tables_dir)


def staged_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized rows that staging drops or supersedes, with the reason."""
    normalized = norm.normalize_rows(cnt.valid_counts(cnt.by_sample(_counts(spark, tables_dir))),
                                     _limits(spark, tables_dir))
    return stg.staged_rejects(normalized)


def staging_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair the incrementally loaded staged table where late uploads were skipped."""
    work = _work(spark, "staging")
    counts, limits = _counts(spark, tables_dir), _limits(spark, tables_dir)
    pipe.run_incremental_staging(spark, counts, f"{work}/staged", limits)
    repaired = pipe.repair_staging(spark, pipe.staged_store(spark, f"{work}/staged"),
                                   pipe.stage_all(counts, limits), work)
    return repaired.drop("updated_at")


def duplicate_keys_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned (gene, sample) keys held by more than one count row."""
    return inv.duplicate_keys(_counts(spark, tables_dir))


def resubmitted_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples uploaded more than once, and genes whose values changed in the latest upload."""
    return inv.resubmitted_samples(_counts(spark, tables_dir))


def late_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploads whose load time is at or before the mark of earlier batches."""
    return inv.late_uploads(_counts(spark, tables_dir))


def series_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per study: rows, uploads, samples, invalid cells, load span and share of rows."""
    return inv.series_inventory(_counts(spark, tables_dir))


def count_matrix_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genes, samples and valid cells per study, plus a whole-table row."""
    return inv.count_matrix_shape(cnt.valid_counts(_counts(spark, tables_dir)))


def roundtrip_write_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the QC table twice to one location (replacing), then read it back."""
    path = f"{_work(spark, 'roundtrip')}/sample_qc"
    verdict = _verdict(spark, tables_dir)
    tb.write_table(verdict, path)
    tb.write_table(verdict, path)
    return tb.read_table(spark, path).select(*norm.QC_COLUMNS)


# ---------------------------------------------------------------- genes

def gene_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-gene statistics over QC-passing staged rows."""
    return _gene_stats(spark, tables_dir)


def gene_variability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-gene coefficient of variation and zero fraction."""
    return genes.gene_variability(_gene_stats(spark, tables_dir))


def gene_expression_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-sparse genes per expression class."""
    return genes.expression_classes(_gene_stats(spark, tables_dir))


def sparse_genes_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genes zero in at least 80% of passing samples."""
    return genes.sparse_genes(_gene_stats(spark, tables_dir))


def gene_expression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the enriched per-measurement table of non-sparse genes."""
    out = f"{_work(spark, 'gene_expression')}/gene_expression"
    return pipe.materialize(spark, _gene_expression(spark, tables_dir), out)


def gene_detection_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per gene: the share of all uploads in which it has a positive count."""
    return genes.detection_rates(cnt.valid_counts(_counts(spark, tables_dir)))


def gene_stats_by_tissue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (tissue, gene): passing samples, mean TPM and mean log value."""
    rows = _passing(spark, tables_dir).join(cond.sample_tissues(_sheet(spark, tables_dir)),
                                            on="sample_id", how="inner")
    return rows.groupBy("tissue", "gene_id").agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.avg("tpm").alias("mean_tpm"),
        F.avg("log2_tpm_plus1").alias("mean_log2tpm"))


def top_expressed_genes_per_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest-TPM genes of every staged sample (a per-sample top-k)."""
    w = Window.partitionBy("sample_id").orderBy(F.col("tpm").desc(), F.col("gene_id").asc())
    return (_staged(spark, tables_dir)
            .withColumn("gene_rank", F.row_number().over(w).cast("long"))
            .where(F.col("gene_rank") <= 10)
            .select("sample_id", "gene_rank", "gene_id", "tpm", "log2_tpm_plus1"))


def mitochondrial_genes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every gene id as written, flagged by the MT- prefix rule, with its row count."""
    return genes.mitochondrial_genes(_counts(spark, tables_dir))


def gene_annotation_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measured genes missing from the catalog and MT- prefix disagreements."""
    return genes.annotation_mismatches(_counts(spark, tables_dir), _annotation(spark, tables_dir))


def approx_gene_median_tpm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median TPM per gene over passing samples."""
    return genes.approx_median_tpm(_passing(spark, tables_dir))


def approx_distinct_samples_per_gene(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct samples per gene over the whole count table."""
    return genes.approx_samples_per_gene(_counts(spark, tables_dir))


# ---------------------------------------------------------------- conditions

def sample_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (sample, TUMOR or NORMAL) pairs from the sample sheet."""
    return _conditions(spark, tables_dir)


def condition_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples with contradicting or unusable condition text."""
    return cond.condition_conflicts(_sheet(spark, tables_dir))


def infer_sheet_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword-inferred condition of each sheet row next to its exact-match label."""
    return cond.infer_sheet_conditions(_sheet(spark, tables_dir))


def unlabeled_passing_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passing samples that drop out of the comparison for lack of a label."""
    return cond.unlabeled_passing_samples(_passing(spark, tables_dir), _sheet(spark, tables_dir),
                                          _conditions(spark, tables_dir))


# ---------------------------------------------------------------- differential


def _sample_series(spark, d) -> DataFrame:
    """Each sample's studies, stored so that Spark knows how small they are when it joins them."""
    pairs = _counts(spark, d).select(clean_id("sample_id").alias("sample_id"), "series_id").distinct()
    return pipe.materialize(spark, pairs, f"{_work(spark, 'series')}/sample_series")


def _stored_expression(spark, d) -> DataFrame:
    """Values of all non-sparse genes in passing samples, stored once for several uses."""
    rows = _gene_expression(spark, d).select("gene_id", "sample_id", "log2_tpm_plus1")
    return pipe.materialize(spark, rows, f"{_work(spark, 'expression')}/values")


def differential_expression_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Welch's t-test of every gene, tumor against normal, with adjusted p-values."""
    return sig.differential_tests(_gene_expression(spark, tables_dir), _conditions(spark, tables_dir))


def signature_reproducibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many studies confirm each gene's change, next to the change over all samples."""
    expression = _stored_expression(spark, tables_dir)
    conditions = _conditions(spark, tables_dir)
    pooled = sig.study_changes(expression, expression.select("sample_id", F.lit("all").alias("series_id"))
                               .distinct(), conditions)
    return sig.reproducibility(sig.study_changes(expression, _sample_series(spark, tables_dir), conditions),
                               pooled)


def predict_sample_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tumor or normal for every sample, judged by its expression against all other samples."""
    return predict_conditions(_stored_expression(spark, tables_dir), _conditions(spark, tables_dir))


# ---------------------------------------------------------------- series-matrix files

def _annotated(spark, d):
    return sm.annotate_lines(_lines(spark, d))


def series_counts_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embedded expression tables as long text cells."""
    return sm.series_text_cells(_annotated(spark, tables_dir))


def coerce_series_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed text cells with their numeric value (NULL when not a number)."""
    return sm.coerce_counts(sm.series_text_cells(_annotated(spark, tables_dir))).select(
        "series", "row_no", "sample_id", "value", "raw_count")


def series_attributes_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample attribute lines as long rows."""
    return sm.sample_attributes(_annotated(spark, tables_dir))


def infer_series_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword-inferred condition per parsed sample."""
    return cond.infer_attribute_conditions(sm.sample_attributes(_annotated(spark, tables_dir)))


def series_sample_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One metadata row per parsed sample, one column per attribute, plus condition."""
    _, attributes, conditions = pipe.ingest_series(_lines(spark, tables_dir))
    return pipe.sample_metadata(attributes, conditions)


def export_count_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store one wide count matrix per study; return all of them, a row per gene line."""
    path = f"{_work(spark, 'export')}/count_matrices"
    write_matrices(matrix_rows(_annotated(spark, tables_dir)), path)
    return read_matrices(spark, path)


def series_matrix_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept gene lines, sample columns and dropped lines per series table."""
    return sm.matrix_shape(_annotated(spark, tables_dir))


def series_parse_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the table of data lines with a wrong field count."""
    out = f"{_work(spark, 'series')}/parse_rejects"
    return pipe.materialize(spark, sm.parse_rejects(_annotated(spark, tables_dir)), out)


def series_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Format and structure checks per series-matrix file."""
    return sm.file_inventory(_lines(spark, tables_dir))


def ingest_series_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse every series file; write long counts and sample metadata; return the counts."""
    work = _work(spark, "ingest")
    counts, attributes, conditions = pipe.ingest_series(_lines(spark, tables_dir))
    stored = pipe.materialize(spark, counts, f"{work}/series_counts")
    tb.write_table(pipe.sample_metadata(attributes, conditions), f"{work}/sample_metadata")
    return stored


def ingest_series_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse, validate and normalize each parsed sample; write normalized rows and QC."""
    work = _work(spark, "ingest_normalized")
    counts, _, _ = pipe.ingest_series(_lines(spark, tables_dir))
    return inv.normalize_series_counts(spark, counts, _limits(spark, tables_dir), work)


def series_file_signatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signatures from series-matrix files alone, through one stored count matrix per study."""
    return pipe.run_series_signatures(spark, _lines(spark, tables_dir), _work(spark, "series_signatures"),
                                      _limits(spark, tables_dir))
