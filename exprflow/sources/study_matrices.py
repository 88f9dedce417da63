"""Count matrices of many studies in one table, each study with its own sample columns.

A stored row is one gene line of one study: the gene and its counts as an array, in
the order of the study's samples. So studies don't share a schema, and the table
grows with the cells that exist. :func:`study_matrix` gives one study's matrix with
a column per sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exprflow.functions.columns import parse_number, strip_chars
from exprflow.sources.series_matrix import SAMPLE_COLUMN_PREFIX, table_lines
from exprflow.sources.tables import read_table

MATRIX_SCHEMA = "row_no long, gene_id string, samples array<string>, counts array<double>, series string"
#: Gene lines of one study in a file.
FILE_LINES = 100_000


def matrix_rows(annotated: DataFrame) -> DataFrame:
    """One wide row per kept gene line: ``series, row_no, gene_id, samples, counts``.

    Every line already holds the counts of all samples, so nothing is shuffled.
    Cells that aren't numbers are NULL.
    """
    lines = table_lines(annotated).where(F.size("fields") == F.size("header"))
    cells = F.filter(F.arrays_zip(F.col("header").alias("name"), F.col("fields").alias("field")),
                     lambda c, i: (i > 0) & c["name"].startswith(SAMPLE_COLUMN_PREFIX))
    return (lines.select("series", F.col("line_no").alias("row_no"),
                         strip_chars(F.element_at("fields", 1), '"').alias("gene_id"), cells.alias("cells"))
            .select("series", "row_no", "gene_id", F.col("cells.name").alias("samples"),
                    F.transform("cells", lambda c: parse_number(strip_chars(c["field"], '"'))).alias("counts")))


def write_matrices(matrices: DataFrame, path: str) -> None:
    """Replace the matrices at ``path``: one folder per study, a large study in several files."""
    (matrices.repartition("series", F.floor(F.col("row_no") / FILE_LINES))
     .sortWithinPartitions("series", "row_no").write.mode("overwrite").partitionBy("series").parquet(path))


def read_matrices(spark: SparkSession, path: str) -> DataFrame:
    """The stored matrices of all studies; none at all give an empty table."""
    return read_table(spark, path, MATRIX_SCHEMA)


def matrix_counts(matrices: DataFrame) -> DataFrame:
    """Long counts, one row per gene line and sample: ``series, row_no, gene_id, sample_id, raw_count``."""
    cell = F.explode(F.arrays_zip("samples", "counts")).alias("cell")
    return matrices.select("series", "row_no", "gene_id", cell).select(
        "series", "row_no", "gene_id", F.col("cell.samples").alias("sample_id"),
        F.col("cell.counts").alias("raw_count"))


def study_matrix(matrices: DataFrame, series: str) -> DataFrame:
    """One study's matrix: ``gene_id`` and one column per sample. An unknown study is an error."""
    own = matrices.where(F.col("series") == series)
    first = own.select("samples").first()
    if first is None:
        raise ValueError(f"no matrix of study {series}")
    return own.select("gene_id", *[F.get("counts", F.lit(i)).alias(s) for i, s in enumerate(first[0])])
