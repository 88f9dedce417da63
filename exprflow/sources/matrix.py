"""Wide gene-by-sample matrices: the import and export format of count data.

Inside the library counts stay long (one row per gene and sample); the wide
form exists only at the edges, because its schema grows with the sample
count and Spark plans one expression per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exprflow.functions.columns import is_valid_count
from exprflow.operators.normalization import QcLimits, normalize_rows

SAMPLE_PREFIX = "GSM"


def sample_columns(df: DataFrame, sample_prefix: str = SAMPLE_PREFIX) -> list[str]:
    """Columns whose name starts with the prefix, case-sensitively."""
    return [c for c in df.columns if c.startswith(sample_prefix)]


def read_matrix(spark: SparkSession, path: str, sample_prefix: str = SAMPLE_PREFIX):
    """Read a wide matrix (Parquet file or folder); return it with its sample columns."""
    df = spark.read.parquet(path)
    return df, sample_columns(df, sample_prefix)


def melt_matrix(matrix: DataFrame, sample_cols: list[str], id_col: str = "gene_id",
                drop_nulls: bool = False) -> DataFrame:
    """Wide to long: one row per matrix row and sample column.

    Columns other than ``id_col`` and the sample columns are dropped. Integer
    and double columns are widened to double. NULL cells give NULL counts
    unless ``drop_nulls`` is set.
    """
    if not sample_cols:
        raise ValueError("the matrix has no sample column")
    cast = matrix.select(id_col, *[F.col(f"`{c}`").cast("double").alias(c) for c in sample_cols])
    long = cast.unpivot([id_col], sample_cols, "sample_id", "raw_count")
    return long.where(F.col("raw_count").isNotNull()) if drop_nulls else long


def matrix_shape(matrix: DataFrame, sample_cols: list[str]) -> DataFrame:
    """One row: the number of matrix rows and of sample columns."""
    return matrix.agg(F.count(F.lit(1)).alias("n_genes"),
                      F.lit(len(sample_cols)).cast("long").alias("n_samples"))


def to_matrix(counts: DataFrame, samples: list[str] | None = None,
              row_keys=("gene_id",)) -> DataFrame:
    """Long to wide: one row per ``row_keys``, one column per sample, NULL where missing.

    Give ``samples`` when they are known: otherwise Spark first runs a job to
    find the distinct sample ids. The schema grows with the samples; for many
    studies use :mod:`exprflow.sources.study_matrices`.
    """
    grouped = counts.groupBy(*row_keys)
    pivoted = grouped.pivot("sample_id", samples) if samples is not None else grouped.pivot("sample_id")
    return pivoted.agg(F.max("raw_count"))


def normalize_matrix(matrix: DataFrame, sample_cols: list[str] | None = None,
                     limits: QcLimits = QcLimits(), sample_prefix: str = SAMPLE_PREFIX) -> DataFrame:
    """Melt a wide matrix and normalize every sample column as one upload.

    Only columns starting with ``sample_prefix`` (case-sensitive) are samples;
    a matrix without one is an error. NULL, non-finite and negative cells are
    dropped before the totals. Returns ``gene_id, sample_id, raw_count, tpm,
    log2_tpm_plus1, qc_pass, qc_fail_reason``.
    """
    cols = sample_columns(matrix, sample_prefix) if sample_cols is None else sample_cols
    long = melt_matrix(matrix, cols).where(is_valid_count("raw_count"))
    normalized = normalize_rows(long, limits, upload_keys=("sample_id",))
    return normalized.select("gene_id", "sample_id", "raw_count", "tpm", "log2_tpm_plus1",
                             "qc_pass", "qc_fail_reason")
