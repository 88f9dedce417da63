"""Series-matrix text files as Spark DataFrames.

A series-matrix file holds ``!Series_*`` lines, ``!Sample_*`` attribute lines
(one tab-separated value per sample) and one embedded expression table
between ``!series_matrix_table_begin`` and ``!series_matrix_table_end``.

The input is the long line table ``(file_name, line_no, line)``; use
:func:`series_lines_from_files` to build it from stored plain or gzipped
files. Each file's context (table markers, header fields, sample
accessions) is found with partial aggregations and equi-joins on
(file, line number), giving one small row per file; that row is joined back
to the file's lines, after which parsing is per-line expressions and
explodes. No step gathers a whole file into one task, so a very large file
spreads over many tasks like any other input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exprflow.functions.columns import parse_number, strip_chars
from exprflow.sources.tables import new_work_dir

TABLE_BEGIN = "!series_matrix_table_begin"
TABLE_END = "!series_matrix_table_end"
ACCESSION_PREFIX = "!Sample_geo_accession"
SAMPLE_PREFIX = "!Sample_"
SAMPLE_COLUMN_PREFIX = "GSM"
SUFFIX_PATTERN = r"_series_matrix\.txt(\.gz)?$"


def series_name(file_name_col) -> F.Column:
    """The file name without ``_series_matrix.txt`` or ``_series_matrix.txt.gz``."""
    base = F.regexp_replace(file_name_col, r"^.*/", "")
    return F.regexp_replace(base, SUFFIX_PATTERN, "")


def series_lines_from_files(spark: SparkSession, paths) -> DataFrame:
    """Read stored series-matrix files (plain or ``.gz``) into ``(file_name, line_no, line)``.

    Files are read line by line, so their size doesn't matter; a plain file is shared out to
    one task per block, a gzipped one can't be split. A line's number is its
    place in its block plus the lines of the blocks before. The lines are stored
    first, so that every later scan sees the same places. Invalid UTF-8 is replaced.
    """
    path = new_work_dir(spark, "series-lines")
    (spark.read.text(paths, lineSep="\n")
     .select(F.col("_metadata.file_path").alias("file_path"),
             F.col("_metadata.file_name").alias("file_name"),
             F.col("_metadata.file_block_start").alias("block"),
             F.monotonically_increasing_id().alias("place"),
             F.make_valid_utf8(F.col("value")).alias("line"))
     .write.parquet(path))
    lines = spark.read.parquet(path)
    before = (Window.partitionBy("file_path").orderBy("block")
              .rowsBetween(Window.unboundedPreceding, -1))
    blocks = (lines.groupBy("file_path", "block")
              .agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
              .select("file_path", "block", "first",
                      F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier")))
    number = F.col("place") - F.col("first") + F.col("earlier") + 1
    return (lines.join(blocks, on=["file_path", "block"])
            .select("file_name", number.alias("line_no"), "line"))


def read_series_counts(spark: SparkSession, paths) -> DataFrame:
    """Long numeric counts of every embedded table in the stored series files at ``paths``."""
    return series_counts(annotate_lines(series_lines_from_files(spark, paths)))


def read_series_attributes(spark: SparkSession, paths) -> DataFrame:
    """Long sample attributes of the stored series files at ``paths``."""
    return sample_attributes(annotate_lines(series_lines_from_files(spark, paths)))


def _fields(text_col) -> F.Column:
    return F.split(text_col, "\t")


def _file_context(lines: DataFrame) -> DataFrame:
    """One row per file: ``begin``, ``end``, ``header`` and ``accessions``.

    Two partial aggregations find the marker line numbers; one equi-join on
    (file, line number) then fetches just the header and accession lines.
    """
    marks = lines.groupBy("file_name").agg(
        F.min(F.when(F.col("text") == TABLE_BEGIN, F.col("line_no"))).alias("begin"),
        F.min(F.when(F.col("text").startswith(ACCESSION_PREFIX), F.col("line_no"))).alias("_acc"))
    ends = (lines.where(F.col("text") == TABLE_END).select("file_name", "line_no")
            .join(marks.where(F.col("begin").isNotNull()), on="file_name")
            .where(F.col("line_no") > F.col("begin"))
            .groupBy("file_name").agg(F.min("line_no").alias("end")))
    bounds = marks.join(ends, on="file_name", how="left")
    header_no = F.when(F.col("end").isNull() | (F.col("begin") + 1 < F.col("end")),
                       F.col("begin") + 1)
    wanted = bounds.select("file_name", F.explode(F.array(
        F.struct(header_no.alias("line_no"), F.lit("header").alias("kind")),
        F.struct(F.col("_acc").alias("line_no"), F.lit("accessions").alias("kind")))).alias("w"))
    wanted = wanted.select("file_name", "w.line_no", "w.kind").where(F.col("line_no").isNotNull())
    fields = _fields(F.col("text"))
    found = (lines.join(wanted, on=["file_name", "line_no"])
             .groupBy("file_name").agg(
                 F.max(F.when(F.col("kind") == "header",
                              F.transform(fields, lambda x: strip_chars(x, '"')))).alias("header"),
                 F.max(F.when(F.col("kind") == "accessions",
                              F.transform(F.slice(fields, 2, 1 << 30),
                                          lambda x: strip_chars(x, '" ')))).alias("accessions")))
    return bounds.drop("_acc").join(found, on="file_name", how="left")


def annotate_lines(series_lines: DataFrame) -> DataFrame:
    """Every line with its file's context: ``series``, table markers, header and accessions.

    Adds ``text`` (the line without one trailing carriage return), ``begin``,
    ``end``, ``header`` (header fields, quotes stripped) and ``accessions``
    (sample ids of the first accession line). The per-file context table
    grows with the number of files, so adaptive execution decides between
    broadcasting it and a sort-merge join.
    """
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    lines = series_lines.select("file_name", "line_no", text.alias("text"))
    return (lines.join(_file_context(lines), on="file_name", how="left")
            .withColumn("series", series_name(F.col("file_name"))))


def _in_table_data(df: DataFrame):
    """Data lines of the table: after the header, before the end marker (or the file's end)."""
    return (F.col("begin").isNotNull() & (F.col("line_no") > F.col("begin") + 1)
            & (F.col("end").isNull() | (F.col("line_no") < F.col("end"))))


def table_lines(annotated: DataFrame) -> DataFrame:
    """Table data lines with their fields and the header's field count."""
    return (annotated.where(_in_table_data(annotated) & F.col("header").isNotNull())
            .select("file_name", "series", "line_no", "header",
                    _fields(F.col("text")).alias("fields")))


def parse_rejects(annotated: DataFrame) -> DataFrame:
    """Table data lines dropped because their field count differs from the header's."""
    lines = table_lines(annotated)
    return (lines.where(F.size("fields") != F.size("header"))
            .select("series", "line_no",
                    strip_chars(F.element_at("fields", 1), '"').alias("gene_id"),
                    F.size("fields").alias("n_fields"),
                    F.size("header").alias("n_header_fields")))


def series_text_cells(annotated: DataFrame) -> DataFrame:
    """One text cell per kept data line and ``GSM`` header column.

    Columns: ``series``, ``row_no`` (the line number), ``gene_id`` (first field),
    ``sample_id`` (header name) and ``value`` (the field, quotes stripped).
    """
    lines = table_lines(annotated).where(F.size("fields") == F.size("header"))
    cells = lines.select(
        "series", F.col("line_no").alias("row_no"),
        strip_chars(F.element_at("fields", 1), '"').alias("gene_id"),
        F.posexplode(F.arrays_zip(F.col("header").alias("name"),
                                  F.col("fields").alias("field"))).alias("pos", "cell"))
    return (cells.where((F.col("pos") > 0)
                        & F.col("cell.name").startswith(SAMPLE_COLUMN_PREFIX))
            .select("series", "row_no", "gene_id",
                    F.col("cell.name").alias("sample_id"),
                    strip_chars(F.col("cell.field"), '"').alias("value")))


def coerce_counts(cells: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``raw_count``: the text read as a plain or scientific number, else NULL."""
    return cells.withColumn("raw_count", parse_number(F.col(value_col)))


def series_counts(annotated: DataFrame) -> DataFrame:
    """Long numeric counts: ``series, row_no, gene_id, sample_id, raw_count``."""
    return coerce_counts(series_text_cells(annotated)).select(
        "series", "row_no", "gene_id", "sample_id", "raw_count")


def sample_attributes(annotated: DataFrame) -> DataFrame:
    """Every ``!Sample_*`` line outside the table as (series, sample, attribute, occurrence, value).

    Values pair with sample ids by position; short lines leave later samples
    without a row and surplus values are ignored. A file without an accession
    line gives no rows.
    """
    outside = (F.col("begin").isNull() | (F.col("line_no") < F.col("begin"))
               | (F.col("end").isNotNull() & (F.col("line_no") > F.col("end"))))
    lines = annotated.where(outside & F.col("text").startswith(SAMPLE_PREFIX)
                            & F.col("accessions").isNotNull())
    fields = _fields(F.col("text"))
    attr = F.regexp_replace(F.element_at(fields, 1), r"^!", "")
    per_attr = Window.partitionBy("file_name", "attribute").orderBy("line_no")
    numbered = (lines.select("file_name", "series", "line_no", "accessions", "text",
                             attr.alias("attribute"))
                .withColumn("occurrence", F.row_number().over(per_attr).cast("int")))
    exploded = (numbered.select("series", "accessions", "attribute", "occurrence",
                                F.posexplode(F.slice(_fields(F.col("text")), 2, 1 << 30))
                                .alias("pos", "field"))
                .where(F.col("pos") < F.size("accessions")))
    return (exploded
            .select("series",
                    F.element_at("accessions", F.col("pos") + 1).alias("sample_id"),
                    "attribute", "occurrence",
                    strip_chars(F.col("field"), '" ').alias("value")))


def file_inventory(series_lines: DataFrame) -> DataFrame:
    """Per file: compression, line count, line endings, table markers and sample count."""
    stripped = F.regexp_replace(F.col("line"), r"\r\z", "")
    per_line = series_lines.select(
        "file_name", "line_no",
        F.col("line").endswith("\r").alias("_cr"),
        (stripped == TABLE_BEGIN).alias("_begin"),
        (stripped == TABLE_END).alias("_end"),
        F.when(stripped.startswith(ACCESSION_PREFIX),
               F.struct(F.col("line_no").alias("no"),
                        (F.size(_fields(stripped)) - 1).alias("n"))).alias("_acc"))
    agg = per_line.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.max("_cr").alias("crlf"),
        F.max("_begin").alias("has_begin"),
        F.max("_end").alias("has_end"),
        F.min("_acc").alias("_first_acc"))
    return agg.select(
        "file_name", series_name(F.col("file_name")).alias("series"),
        F.col("file_name").endswith(".gz").alias("is_gzip"),
        "n_lines", "crlf", "has_begin", "has_end",
        F.coalesce(F.col("_first_acc.n"), F.lit(0)).cast("long").alias("n_samples"))


def matrix_shape(annotated: DataFrame) -> DataFrame:
    """Per series with a table: kept gene lines, GSM sample columns and dropped lines."""
    lines = table_lines(annotated)
    data = lines.groupBy("series").agg(
        F.count(F.when(F.size("fields") == F.size("header"), F.lit(1))).alias("n_genes"),
        F.count(F.when(F.size("fields") != F.size("header"), F.lit(1))).alias("n_dropped"))
    headers = (annotated.where(F.col("begin").isNotNull())
               .groupBy("series")
               .agg(F.max(F.size(F.filter(F.slice(F.coalesce(F.col("header"), F.array()), 2, 1 << 30),
                                           lambda x: x.startswith(SAMPLE_COLUMN_PREFIX))))
                    .alias("n_samples")))
    return (headers.join(data, on="series", how="left")
            .select("series",
                    F.coalesce(F.col("n_genes"), F.lit(0)).cast("long").alias("n_genes"),
                    F.col("n_samples").cast("long").alias("n_samples"),
                    F.coalesce(F.col("n_dropped"), F.lit(0)).cast("long").alias("n_dropped")))
