"""TPM and QC on small uploads, plus every QC boundary."""

import math

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from exprflow.operators import counts as cnt
from exprflow.operators import normalization as norm
from exprflow.operators import inventory as inv

# Sample L: 30 + 90 + 0 + 80 = 200 reads. Sample M: 12 + 3 + 25 = 40 reads.
READS = [
    Row(gene_id="KRX1", sample_id="L", raw_count=30.0),
    Row(gene_id="KRX2", sample_id="L", raw_count=90.0),
    Row(gene_id="ZED9", sample_id="L", raw_count=0.0),
    Row(gene_id="mt-QA7", sample_id="L", raw_count=80.0),
    Row(gene_id="KRX1", sample_id="M", raw_count=12.0),
    Row(gene_id="KRX2", sample_id="M", raw_count=3.0),
    Row(gene_id="ZED9", sample_id="M", raw_count=25.0),
]


def _counts(spark, rows):
    df = spark.createDataFrame(rows)
    return (df.withColumn("series_id", F.lit("GSE1"))
            .withColumn("loaded_at", F.lit("2025-01-01 00:00:00").cast("timestamp"))
            .withColumn("batch_seq", F.lit(1).cast("long"))
            .select(*cnt.COUNT_COLUMNS))


def _normalized(spark, rows, limits=norm.QcLimits()):
    return norm.normalize_rows(cnt.valid_counts(_counts(spark, rows)), limits)


def test_tpm_is_the_share_of_the_upload_in_millionths(spark):
    totals = {"L": 200.0, "M": 40.0}
    for r in _normalized(spark, READS).collect():
        count = next(x.raw_count for x in READS if (x.gene_id, x.sample_id) == (r.gene_id, r.sample_id))
        assert r.tpm == pytest.approx(count / totals[r.sample_id] * 1e6)
        assert r.log2_tpm_plus1 == pytest.approx(math.log2(r.tpm + 1))


def test_qc_values_and_every_failed_limit(spark):
    limits = norm.QcLimits(min_library_size=100, min_genes_detected=3)
    qc = {r.sample_id: r for r in norm.sample_qc_verdict(cnt.valid_counts(_counts(spark, READS)), limits).collect()}
    assert (qc["L"].total_counts, qc["L"].detected_genes, qc["L"].mito_counts) == (200.0, 3, 80.0)
    assert qc["L"].mito_fraction == pytest.approx(0.4) and qc["M"].mito_fraction == 0
    assert qc["M"].library_size_log2 == pytest.approx(math.log2(40))
    assert qc["L"].qc_fail_reason == "HIGH_MITO_FRACTION" and qc["M"].qc_fail_reason == "LOW_LIBRARY_SIZE"


def test_limits_are_inclusive(spark):
    # Exactly 500,000 reads over 5,000 detected genes and a 0.30 mitochondrial share.
    rows = [Row(gene_id=f"G{i}", sample_id="EDGE", raw_count=70.0) for i in range(4999)]
    rows.append(Row(gene_id="MT-CO1", sample_id="EDGE", raw_count=150000.0))
    rows[0] = Row(gene_id="G0", sample_id="EDGE", raw_count=70.0 + 500000 - 150000 - 70 * 4999)
    total = sum(r.raw_count for r in rows)
    assert total == 500000
    r = norm.sample_qc_verdict(cnt.valid_counts(_counts(spark, rows))).first()
    assert r.detected_genes == 5000 and r.mito_fraction == pytest.approx(0.30)
    assert r.qc_pass and r.qc_fail_reason == ""


def test_all_zero_upload(spark):
    rows = [Row(gene_id="MT-X", sample_id="Z", raw_count=0.0), Row(gene_id="A", sample_id="Z", raw_count=0.0)]
    df = _normalized(spark, rows)
    assert {r.tpm for r in df.collect()} == {0.0}
    qc = norm.sample_qc_verdict(cnt.valid_counts(_counts(spark, rows))).first()
    assert qc.mito_fraction == 0.0 and qc.library_size_log2 == 0.0
    audit = inv.audit_normalization(norm.with_upload_totals(
        cnt.valid_counts(_counts(spark, rows)))).first()
    assert audit.tpm_total == 0.0 and audit.tpm_total_ok and audit.mito_fraction_ok


def test_invalid_counts_are_dropped_and_reasoned(spark):
    rows = [Row(gene_id="A", sample_id="S", raw_count=v)
            for v in (1.0, 0.0, None, -1.0, float("nan"), float("inf"), 1.0)]
    counts = _counts(spark, rows)
    assert sorted(r.raw_count for r in cnt.valid_counts(counts).collect()) == [0.0, 1.0]
    reasons = {(None if r.raw_count is None else ("nan" if math.isnan(r.raw_count) else r.raw_count)): r.reason
               for r in cnt.invalid_counts(counts).collect()}
    assert reasons == {None: "NULL_COUNT", -1.0: "NEGATIVE", "nan": "NOT_FINITE",
                       float("inf"): "NOT_FINITE"}


def test_scaling_an_upload_leaves_tpm_unchanged(spark):
    scaled = [Row(gene_id=r.gene_id, sample_id=r.sample_id, raw_count=r.raw_count * 7) for r in READS]
    a = {(r.gene_id, r.sample_id): r.tpm for r in _normalized(spark, READS).collect()}
    b = {(r.gene_id, r.sample_id): r.tpm for r in _normalized(spark, scaled).collect()}
    assert all(a[k] == pytest.approx(b[k], rel=1e-12) for k in a)


def test_lengths_default_when_missing(spark):
    lengths = spark.createDataFrame([("KRX1", 600.0), ("KRX2", None), ("ZED9", -1.0)],
                                    "gene_id string, gene_length double")
    df = norm.with_upload_totals(cnt.valid_counts(_counts(spark, READS)), lengths).where("sample_id = 'M'")
    rates = {"KRX1": 12 / 600, "KRX2": 3 / 2500, "ZED9": 25 / 2500}
    for r in df.collect():
        assert r.tpm == pytest.approx(rates[r.gene_id] / sum(rates.values()) * 1e6)


def test_row_verdict_equals_upload_verdict_attached(spark, sf0001):
    from exprflow.sources.tables import read_landing

    counts = read_landing(spark, sf0001, "expression_counts")
    limits = norm.QcLimits(min_genes_detected=125)
    valid = cnt.valid_counts(counts)
    joined = norm.attach_qc(norm.tpm(valid), norm.sample_qc_verdict(valid, limits))
    windowed = norm.normalize_rows(cnt.valid_counts(counts), limits)
    cols = ["gene_id", "sample_id", "loaded_at", "raw_count", "qc_pass", "qc_fail_reason"]
    def key(r):
        return tuple((x is None, str(x)) for x in r)

    assert (sorted(joined.select(*cols).collect(), key=key)
            == sorted(windowed.select(*cols).collect(), key=key))
    summary = norm.qc_summary(norm.sample_qc_verdict(valid, limits)).first()
    assert summary.n_total == valid.select("sample_id", "loaded_at").distinct().count()
    empty = norm.qc_summary(norm.sample_qc_verdict(valid.where("false"), limits)).first()
    assert (empty.n_pass, empty.n_total, empty.pct_pass) == (0, 0, 0.0)
