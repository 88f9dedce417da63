"""Physical plans, sinks, snapshots, wide matrices and approximate answers."""

import os

import pytest
from pyspark.sql import functions as F

from exprflow.operators import counts as cnt
from exprflow.operators import genes
from exprflow.plans import pipelines as pipe
from exprflow.plans import queries as q
from exprflow.sources import matrix as mx
from exprflow.sources import tables as tb
from tests.oracle import duckdb_rows


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_has_no_python_and_prunes_the_scan(spark, sf0001):
    sigs = pipe.signature_table(pipe.stage_all(tb.read_landing(spark, sf0001, "expression_counts")),
                                tb.read_landing(spark, sf0001, "sample_sheet"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(sigs)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert "RoundRobinPartitioning" not in plan
    # Deduplication and staging both combine rows before their shuffles.
    assert plan.count("partial_max(") >= 1 or "SortAggregate" in plan
    pruned = tb.read_landing(spark, sf0001, "expression_counts").select("gene_id").where(
        F.col("raw_count") > 0)
    text = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(raw_count), GreaterThan(raw_count,0.0)]" in text
    assert "ReadSchema: struct<gene_id:string,raw_count:double>" in text


def test_no_window_without_partition_on_facts(spark, sf0001):
    staged = pipe.stage_all(tb.read_landing(spark, sf0001, "expression_counts"))
    plan = _plan(staged)
    assert "SinglePartition" not in plan


def test_roundtrip_replaces_in_full(spark, sf0001):
    got = q.roundtrip_write_read(spark, sf0001)
    verdict = q._verdict(spark, sf0001)
    assert [(f.name, f.dataType) for f in got.schema] == [(f.name, f.dataType) for f in verdict.schema]
    assert sorted(got.collect()) == sorted(verdict.collect())


def test_clustered_write_prunes_partitions(spark, sf0001, scratch):
    path = os.path.join(scratch, "signatures")
    pipe.store_signatures(q._signatures(spark, sf0001), path)
    dirs = sorted(d for d in os.listdir(path) if d.startswith("direction="))
    assert 1 <= len(dirs) <= 3
    filtered = tb.read_table(spark, path).where(F.col("direction") == "UP")
    assert "PartitionFilters: [isnotnull(direction" in _plan(filtered)
    assert filtered.where(F.col("direction") != "UP").count() == 0


def test_melt_undoes_pivot(spark):
    long = spark.createDataFrame([("G1", "GSM1", 1.0), ("G1", "GSM2", 2.0), ("G2", "GSM1", 0.0)],
                                 "gene_id string, sample_id string, raw_count double")
    wide = mx.to_matrix(long, ["GSM1", "GSM2"]).withColumn("note", F.lit("x"))
    assert mx.sample_columns(wide) == ["GSM1", "GSM2"]
    back = mx.melt_matrix(wide, mx.sample_columns(wide))
    assert back.where(F.col("raw_count").isNull()).count() == 1
    assert sorted(back.where(F.col("raw_count").isNotNull()).collect()) == sorted(long.collect())
    assert mx.matrix_shape(wide, ["GSM1", "GSM2"]).first() == (2, 2)
    with pytest.raises(ValueError):
        mx.melt_matrix(wide, [])


def test_approximate_answers_are_within_bounds(spark, sf001):
    exact = {r["gene_id"]: r["approx_samples"] for _, r in duckdb_rows(
        sf001, "SELECT trim(upper(gene_id)) AS gene_id, count(DISTINCT trim(upper(sample_id))) "
               "AS approx_samples FROM expression_counts WHERE gene_id IS NOT NULL GROUP BY 1").iterrows()}
    for r in q.approx_distinct_samples_per_gene(spark, sf001).collect():
        assert abs(r.approx_samples - exact[r.gene_id]) <= 0.05 * exact[r.gene_id]
    passing = genes.passing_samples(q._staged(spark, sf001))
    values = {}
    for r in passing.select("gene_id", "tpm").collect():
        values.setdefault(r.gene_id, []).append(r.tpm)
    for r in q.approx_gene_median_tpm(spark, sf001).collect():
        vals = sorted(values[r.gene_id])
        n = len(vals)
        assert r.n_rows == n
        target = -(-n // 2)
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.median_tpm]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_valid_counts_keep_zeros_and_null_genes(spark, data_root):
    odd = os.path.join(data_root, "odd")
    valid = cnt.valid_counts(tb.read_landing(spark, odd, "expression_counts"))
    assert valid.where(F.col("raw_count") == 0).count() > 0
    assert valid.where(F.col("gene_id").isNull()).count() > 0
    assert valid.count() == valid.distinct().count()


def test_staging_deduplicates_the_counts_once(spark, sf0001):
    from exprflow.plans import pipelines as pipe
    from exprflow.sources.tables import read_landing

    staged = pipe.stage_all(read_landing(spark, sf0001, "expression_counts"))
    staged.collect()
    plan = staged._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("Scan parquet") == 1 and "ReusedExchange" not in plan


def test_drifted_tables_and_odd_values_fail_loudly(spark, scratch):
    import pytest

    from exprflow.functions.columns import parse_number
    from exprflow.sources.tables import read_if_there, read_landing

    spark.range(2).write.parquet(f"{scratch}/gene_lengths.parquet")
    with pytest.raises(ValueError, match="gene_length"):
        read_landing(spark, scratch, "gene_lengths")
    assert read_if_there(spark, f"{scratch}/nothing", "a long") is None
    values = spark.createDataFrame([("12",), ("12\r",), ("12\n",)], "v string")
    assert [r[0] for r in values.select(parse_number("v")).collect()] == [12.0, None, None]
