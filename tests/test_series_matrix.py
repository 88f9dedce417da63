"""Series-matrix parsing on a small hand-written file, as lines and as stored files."""

import gzip
import os

import pytest
from pyspark.sql import functions as F

from exprflow.operators.conditions import infer_attribute_conditions
from exprflow.operators.counts import valid_counts
from exprflow.plans import pipelines as pipe
from exprflow.sources import series_matrix as sm

T = "\t"
# A made-up series-matrix file: quoted and unquoted cells, a ragged line,
# a NULL cell, scientific notation and a short attribute line.
SAMPLE_FILE = [
    f'!Series_title{T}"Example"',
    f'!Sample_title{T}"first"{T}"second"{T}"third"',
    f'!Sample_geo_accession{T}"GSM1"{T}"GSM2"{T}"GSM3"',
    f'!Sample_characteristics_ch1{T}"tissue: PDAC"{T}"tissue: healthy"{T}"tissue: other"',
    f'!Sample_characteristics_ch1{T}"age: 61"{T}"age: 58"',
    "!series_matrix_table_begin",
    f'"ID_REF"{T}"GSM1"{T}"GSM2"{T}"GSM3"',
    f'"GENE_A"{T}10{T}20.5{T}0',
    f'"MT-ND1"{T}5{T}null{T}1e2',
    f'"RAGGED"{T}1{T}2',
    f'"GENE_B"{T}-3{T}7{T}',
    "!series_matrix_table_end",
]


def _lines(spark, name="GSE1_series_matrix.txt", lines=SAMPLE_FILE, crlf=False):
    end = "\r" if crlf else ""
    return spark.createDataFrame([(name, i + 1, l + end) for i, l in enumerate(lines)],
                                 "file_name string, line_no long, line string")


def _check(lines_df):
    annotated = sm.annotate_lines(lines_df)
    cells = sm.series_counts(annotated)
    assert cells.count() == 9
    assert set(r.gene_id for r in cells.collect()) == {"GENE_A", "MT-ND1", "GENE_B"}
    assert cells.where(F.col("raw_count").isNull()).count() == 2
    usable = cells.where(F.col("raw_count").isNotNull() & (F.col("raw_count") >= 0))
    assert usable.count() == 6
    attrs = sm.sample_attributes(annotated)
    assert attrs.count() == 11
    assert attrs.where("sample_id = 'GSM3' AND attribute = 'Sample_characteristics_ch1'").count() == 1
    labels = {r.sample_id: r.condition for r in infer_attribute_conditions(attrs).collect()}
    assert labels == {"GSM1": "TUMOR", "GSM2": "NORMAL", "GSM3": "UNKNOWN"}
    rejects = sm.parse_rejects(annotated).collect()
    assert [(r.gene_id, r.n_fields, r.n_header_fields) for r in rejects] == [("RAGGED", 3, 4)]
    shape = sm.matrix_shape(annotated).first()
    assert (shape.series, shape.n_genes, shape.n_samples, shape.n_dropped) == ("GSE1", 3, 3, 1)


def test_parse_lines(spark):
    _check(_lines(spark))


def test_parse_lines_with_carriage_returns(spark):
    _check(_lines(spark, crlf=True))
    inv = sm.file_inventory(_lines(spark, crlf=True)).first()
    assert inv.crlf and inv.has_begin and inv.has_end and inv.n_samples == 3 and not inv.is_gzip


@pytest.mark.parametrize("gz", [False, True])
def test_parse_stored_files(spark, scratch, gz):
    name = "GSE7_series_matrix.txt" + (".gz" if gz else "")
    path = os.path.join(scratch, name)
    body = ("\n".join(SAMPLE_FILE) + "\n").encode()
    with (gzip.open(path, "wb") if gz else open(path, "wb")) as fh:
        fh.write(body)
    lines = sm.series_lines_from_files(spark, path)
    assert lines.count() == len(SAMPLE_FILE)
    cells = sm.series_counts(sm.annotate_lines(lines))
    assert cells.select("series").distinct().first().series == "GSE7"
    assert cells.count() == 9


def test_lines_keep_their_numbers_when_files_are_read_in_blocks(spark, tmp_path):
    wanted = {}
    for name, end in [("GSE8_series_matrix.txt", "\n"), ("GSE9_series_matrix.txt", "\r\n"),
                      ("GSE10_series_matrix.txt.gz", "\n")]:
        body = "".join(f"line {i}" * (i % 4) + end for i in range(300)).encode()
        with (gzip.open if name.endswith("gz") else open)(tmp_path / name, "wb") as fh:
            fh.write(body)
        wanted |= {(name, i + 1): line for i, line in enumerate(body.decode().split("\n")[:-1])}
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes",
                                             "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        lines = sm.series_lines_from_files(spark, str(tmp_path)).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert len(lines) == len(wanted)
    assert {(r.file_name, r.line_no): r.line for r in lines} == wanted


def test_missing_end_marker_runs_to_end_and_no_table_gives_nothing(spark):
    no_end = _lines(spark, "GSE2_series_matrix.txt", SAMPLE_FILE[:-1])
    assert sm.series_counts(sm.annotate_lines(no_end)).count() == 9
    no_table = _lines(spark, "GSE3_series_matrix.txt", SAMPLE_FILE[:5])
    assert sm.series_counts(sm.annotate_lines(no_table)).count() == 0
    assert sm.sample_attributes(sm.annotate_lines(no_table)).count() == 11


def test_number_rule(spark):
    values = ["12", "-3", "0.5", ".5", "7.", "1.2e3", "4E-2", "", "null", "NA", "0x1p3", "1d", "+5"]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    got = {r.value: r.raw_count for r in sm.coerce_counts(df).collect()}
    assert got["12"] == 12 and got["-3"] == -3 and got[".5"] == 0.5 and got["7."] == 7
    assert got["1.2e3"] == 1200 and got["4E-2"] == 0.04 and got["+5"] == 5
    assert all(got[v] is None for v in ["", "null", "NA", "0x1p3", "1d"])


def test_metadata_pivot_names_repeats(spark):
    _, attrs, conditions = pipe.ingest_series(_lines(spark))
    meta = pipe.sample_metadata(attrs, conditions)
    assert "Sample_characteristics_ch1_2" in meta.columns
    row = meta.where("sample_id = 'GSM1'").first()
    assert row.Sample_characteristics_ch1 == "tissue: PDAC" and row.condition == "TUMOR"
    assert meta.count() == 3


def test_ingested_counts_feed_validation(spark):
    counts, _, _ = pipe.ingest_series(_lines(spark))
    as_counts = counts.select(F.col("series").alias("series_id"), "sample_id", "gene_id", "raw_count",
                              F.lit(None).cast("timestamp").alias("loaded_at"),
                              F.col("row_no").alias("batch_seq"))
    assert valid_counts(as_counts).count() == 6
