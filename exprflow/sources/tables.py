"""Landing tables, Parquet sinks and the shared work folder.

Every landing table is read with a declared schema, and a file that lacks one
of its columns is an error, so drift upstream never reads as NULL.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

EXPRESSION_COUNTS = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("sample_id", T.StringType()),
    T.StructField("gene_id", T.StringType()),
    T.StructField("raw_count", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("batch_seq", T.LongType()),
])

SAMPLE_SHEET = T.StructType([
    T.StructField("sample_id", T.StringType()),
    T.StructField("geo_accession", T.StringType()),
    T.StructField("condition", T.StringType()),
    T.StructField("tissue", T.StringType()),
    T.StructField("organism", T.StringType()),
    T.StructField("platform_id", T.StringType()),
    T.StructField("title", T.StringType()),
])

GENE_ANNOTATION = T.StructType([
    T.StructField("gene_id", T.StringType()),
    T.StructField("gene_symbol", T.StringType()),
    T.StructField("gene_biotype", T.StringType()),
    T.StructField("chromosome", T.StringType()),
])

GENE_LENGTHS = T.StructType([
    T.StructField("gene_id", T.StringType()),
    T.StructField("gene_length", T.DoubleType()),
])

SERIES_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS = {
    "expression_counts": EXPRESSION_COUNTS,
    "sample_sheet": SAMPLE_SHEET,
    "gene_annotation": GENE_ANNOTATION,
    "gene_lengths": GENE_LENGTHS,
    "series_lines": SERIES_LINES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_landing(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landing table ``<tables_dir>/<name>.parquet`` with its declared schema."""
    path = table_path(tables_dir, name)
    lacking = set(SCHEMAS[name].names) - set(spark.read.parquet(path).columns)
    if lacking:
        raise ValueError(f"{path} lacks the columns {sorted(lacking)}")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a table this library wrote.

    Without ``schema``, it comes from the files, which an empty partitioned table has none of.
    """
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def read_if_there(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The table at ``path``, or None if nothing was written there; other errors are raised."""
    try:
        return read_table(spark, path, schema)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def write_table(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` in full."""
    df.write.mode("overwrite").parquet(path)


def write_clustered(df: DataFrame, path: str, by=("direction", "expression_class"),
                    sort_by=None) -> None:
    """Write ``df`` partitioned by low-cardinality columns so filters on them prune files.

    Rows are first shuffled by the partition columns, so each output directory
    is written by one task and holds few files; ``sort_by`` orders rows inside
    each file.
    """
    by = list(by)
    out = df.repartition(*by)
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    out.write.mode("overwrite").partitionBy(*by).parquet(path)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Only a local-mode session without that setting gets a fresh temporary
    folder of its own (the way tests run); on a cluster the setting is required,
    since a machine-local folder is not visible to every executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        sc = spark.sparkContext
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="exprflow-")
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run's outputs.

    Nothing is created here; Spark creates the folder with the first write.
    """
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/exprflow/{name}-{uuid.uuid4().hex[:12]}"
