"""Gene statistics, condition rules and signature boundaries on small built rows."""

import pytest
from pyspark.sql import functions as F

from exprflow.functions import columns as C
from exprflow.operators import conditions as cond
from exprflow.operators import genes


def _vals(spark, expr, values, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_mitochondrial_prefix(spark):
    assert _vals(spark, C.is_mitochondrial, ["mt-co1", "MTOR", "XMT-1", " MT-X", "MT-ND1"]) == [
        True, False, False, False, True]


def test_expression_class_edges(spark):
    assert _vals(spark, C.expression_class, [100.0, 10.0, 1.0, 0.99], "double") == [
        "HIGH", "MEDIUM", "LOW", "VERY_LOW"]


def test_condition_rules(spark):
    assert _vals(spark, C.standardize_condition, ["malignant", " tumor", None, "Pdac", "healthy"]) == [
        "UNKNOWN", "UNKNOWN", "UNKNOWN", "TUMOR", "NORMAL"]
    assert _vals(spark, lambda c: C.infer_condition(c),
                 ["normal, adjacent to tumor", "abnormal", "other", None]) == [
        "TUMOR", "NORMAL", "UNKNOWN", "UNKNOWN"]


def test_sample_conditions_and_conflicts(spark):
    sheet = spark.createDataFrame(
        [("gsm1 ", "TUMOR", "x"), ("GSM1", "normal", "x"), ("GSM2", "n/a", "x"), ("GSM2", None, "x"),
         ("GSM3", "Cancer", "x"), ("GSM3", "Cancer", "x")],
        "sample_id string, condition string, tissue string")
    pairs = sorted(tuple(r) for r in cond.sample_conditions(sheet).collect())
    assert pairs == [("GSM1", "NORMAL"), ("GSM1", "TUMOR"), ("GSM3", "TUMOR")]
    issues = {r.sample_id: (r.issue, r.n_rows, list(r.raw_conditions))
              for r in cond.condition_conflicts(sheet).collect()}
    assert issues == {"GSM1": ("CONFLICT", 2, ["TUMOR", "normal"]), "GSM2": ("UNLABELLED", 2, ["n/a"])}


def _passing(spark):
    rows = []
    # Gene Z is zero in 4 of 5 samples (exactly 0.80, dropped); gene ONE has a single sample.
    for i, s in enumerate(["S1", "S2", "S3", "S4", "S5"]):
        rows.append(("Z", s, 0.0 if i < 4 else 5.0))
        rows.append(("A", s, float(10 + i)))
    rows.append(("ONE", "S1", 7.0))
    return spark.createDataFrame(rows, "gene_id string, sample_id string, tpm double").withColumn(
        "log2_tpm_plus1", C.log2_plus1("tpm"))


def test_gene_stats_and_sparsity(spark):
    stats = genes.gene_stats(_passing(spark))
    by = {r.gene_id: r for r in stats.collect()}
    assert by["ONE"].std_tpm is None and by["ONE"].n_samples == 1
    var = {r.gene_id: r for r in genes.gene_variability(stats).collect()}
    assert var["ONE"].coeff_of_variation is None and var["Z"].pct_zero_samples == pytest.approx(0.8)
    assert {r.gene_id for r in genes.sparse_genes(stats).collect()} == {"Z"}
    assert {r.gene_id for r in genes.drop_sparse_genes(stats).collect()} == {"A", "ONE"}
