"""Significance, agreement of studies, predicted conditions, repair, publishing and file signatures."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from exprflow.functions.statistics import student_t_p_value
from exprflow.operators.condition_model import predict_conditions
from exprflow.operators.significance import adjusted_p_values, differential_tests, reproducibility
from exprflow.plans import queries as q
from exprflow.plans import reference_sql as sql
from exprflow.sources.series_matrix import annotate_lines
from exprflow.sources.study_matrices import matrix_rows, read_matrices, study_matrix, write_matrices
from exprflow.sources.tables import read_landing
from tests.oracle import diff_rows, duckdb_rows

FOLDERS = ["sf0.01", "odd"]


def tail_by_integration(t, df):
    """Two-sided tail of Student's t: with t = sqrt(df) tan(u), an integral of cos(u) ** (df - 1)."""
    start = math.atan(abs(t) / math.sqrt(df))
    # The integrand is below 1e-20 of its first value beyond this.
    width = min(math.pi / 2 - start, 46 / max(1e-9, (df - 1) * math.tan(start)) if df > 1 else 9,
                12 / math.sqrt(df) if df > 60 else 9)
    nodes, weights = np.polynomial.legendre.leggauss(400)
    # Powers of s make the integrand smooth at the far end, where cos(u) may be 0.
    s = (nodes + 1) / 2
    u = start + width * (1 - s**6)
    inner = np.exp((df - 1) * (np.log(np.cos(u)) - math.log(math.cos(start))))
    constant = math.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2) + (df - 1) * math.log(math.cos(start)))
    return 2 * constant / math.sqrt(math.pi) * width * float((weights / 2 * 6 * s**5) @ inner)


def test_p_values_equal_numerical_integration(spark):
    cases = [(t, df) for t in (-60.0, -7.5, -2.0, -0.3, 1e-4, 0.9, 1.7, 2.5, 11.0)
             for df in (1.0, 1.3, 2.0, 5.5, 30.0, 61.7, 900.0, 20_000.0)]
    rows = spark.createDataFrame(cases + [(0.0, 3.0), (None, None)], "t double, df double")
    for r in rows.select("t", "df", student_t_p_value(F.col("t"), F.col("df")).alias("p")).collect():
        if r.t is None:
            assert r.p is None
        elif r.t == 0:
            assert r.p == 1
        else:
            expected = tail_by_integration(r.t, r.df)
            expected = 0.0 if expected < 1e-300 else expected
            assert math.isclose(r.p, expected, rel_tol=1e-8), (r, expected)


def test_adjusted_p_values(spark):
    p = [0.01, 0.02, 0.02, 0.3, 0.9, None, 0.04]
    out = adjusted_p_values(spark.createDataFrame(list(enumerate(p)), "gene_id int, p_value double"))
    known = sorted(x for x in p if x is not None)
    for r in out.collect():
        above = [x * len(known) / (i + 1) for i, x in enumerate(known) if r.p_value is not None and x >= r.p_value]
        assert r.q_value is None if r.p_value is None else math.isclose(r.q_value, min([*above, 1.0]))


@pytest.mark.parametrize("folder", FOLDERS)
def test_differential_tests_equal_reference_sql(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    got = q.differential_expression_test(spark, tables).cache()
    expected = duckdb_rows(tables, sql.WELCH_STATISTICS)
    assert not diff_rows(got.select(*expected.columns), expected)
    assert got.where("(p_value is null) <> (t_statistic is null) or q_value < p_value or q_value > 1").count() == 0


def test_swapped_conditions_negate_the_change_only(spark):
    rng = np.random.default_rng(1)
    expression = spark.createDataFrame(
        [(f"g{g}", f"s{s}", float(rng.normal() + g * (s % 2))) for g in range(5) for s in range(9)]
        + [("flat", f"s{s}", 2.0) for s in range(9)] + [("one", "s0", 1.0), ("one", "s1", 3.0)],
        "gene_id string, sample_id string, log2_tpm_plus1 double")
    labels = [(f"s{s}", ("TUMOR", "NORMAL")[s % 2]) for s in range(9)] + [("s3", "TUMOR")]
    swap = {"TUMOR": "NORMAL", "NORMAL": "TUMOR"}
    one, two = ({r.gene_id: r for r in differential_tests(
        expression, spark.createDataFrame(ls, "sample_id string, condition string")).collect()}
        for ls in (labels, [(s, swap[c]) for s, c in labels]))
    assert one.keys() == two.keys() and one["flat"].p_value is None and one["one"].q_value is None
    for g, r in one.items():
        assert math.isclose(r.log2_fold_change, -two[g].log2_fold_change, abs_tol=1e-12)
        assert r.p_value is None or math.isclose(r.p_value, two[g].p_value)


@pytest.mark.parametrize("folder", FOLDERS)
def test_agreement_of_studies_equals_reference_sql(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    assert not diff_rows(q.signature_reproducibility(spark, tables), duckdb_rows(tables, sql.STUDY_AGREEMENT))


def test_every_study_has_one_vote(spark):
    changes = [("g", 0.6), ("g", -3.0), ("g", 0.5), ("g", 1.0), ("h", -0.7)]
    out = reproducibility(spark.createDataFrame(changes, "gene_id string, log2_fold_change double"),
                          spark.createDataFrame([("g", 0.1)], "gene_id string, log2_fold_change double"))
    assert sorted(tuple(r) for r in out.collect()) == [("g", 4, 2, 1, 0.55, 0.1), ("h", 1, 0, 1, -0.7, None)]


def test_nine_in_ten_recorded_conditions_are_met(spark, sf001):
    rows = q.predict_sample_conditions(spark, sf001).collect()
    recorded = [r for r in rows if r.recorded]
    assert len(recorded) >= 50 and len({r.sample_id for r in rows}) == len(rows)
    assert all(0 <= r.p_tumor <= 1 and (r.p_tumor >= 0.5) == (r.predicted == "TUMOR") for r in rows)
    assert sum(r.predicted == r.recorded for r in recorded) >= 0.9 * len(recorded)


def test_a_sample_is_judged_by_others_only(spark):
    """A wrong label is exposed however odd its sample is, and too few labels give no prediction."""
    rng = np.random.default_rng(2)
    samples = {f"s{i}": ("TUMOR", "NORMAL")[i % 2] for i in range(12)}
    values = [(f"g{g}", s, float(rng.normal() + (4 if g < 5 and c == "TUMOR" else 0)))
              for s, c in samples.items() for g in range(40)]
    expression = spark.createDataFrame(values, "gene_id string, sample_id string, log2_tpm_plus1 double")
    labels = [(s, c) for s, c in samples.items() if s != "s0"] + [("s0", "NORMAL")]
    table = spark.createDataFrame(labels, "sample_id string, condition string")
    found = {r.sample_id: (r.recorded, r.predicted) for r in predict_conditions(expression, table).collect()}
    assert found["s0"] == ("NORMAL", "TUMOR")
    assert all(found[s] == (c, c) for s, c in samples.items() if s != "s0")
    few = predict_conditions(expression, table.where("condition = 'NORMAL' or sample_id = 's2'")).collect()
    assert all(r.p_tumor is None and r.predicted is None for r in few)


@pytest.mark.parametrize("folder", FOLDERS)
def test_repaired_rows_equal_reference_sql(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    assert not diff_rows(q.staging_backfill(spark, tables), duckdb_rows(tables, sql.SKIPPED_MEASUREMENTS))


@pytest.mark.parametrize("folder", FOLDERS)
def test_file_signatures_equal_reference_sql(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    expected = duckdb_rows(tables, sql.FILE_SIGNATURES)
    assert not diff_rows(q.series_file_signatures(spark, tables).select(*expected.columns), expected)


def test_each_study_has_its_own_sample_columns(spark, scratch):
    lines = ["!series_matrix_table_begin", '"ID_REF"\t"GSM1"\t"note"\t"GSM2"', '"g1"\t"5"\tx\tnull', "g2\t1e2\tx\t7\r",
             "short\t1", "!series_matrix_table_end"]
    other = ["!series_matrix_table_begin", "ID_REF\tGSM9", "g1\t3"]
    rows = [(f"{s}_series_matrix.txt", i + 1, line) for s, ls in (("GSE1", lines), ("GSE2", other), ("GSE3", ["x"]))
            for i, line in enumerate(ls)]
    table = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    write_matrices(matrix_rows(annotate_lines(table)), scratch)
    stored = read_matrices(spark, scratch)
    one = study_matrix(stored, "GSE1")
    assert one.columns == ["gene_id", "GSM1", "GSM2"]
    assert sorted(tuple(r) for r in one.collect()) == [("g1", 5.0, None), ("g2", 100.0, 7.0)]
    assert [tuple(r) for r in study_matrix(stored, "GSE2").collect()] == [("g1", 3.0)]
    with pytest.raises(ValueError):
        study_matrix(stored, "GSE3")
