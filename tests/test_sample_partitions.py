"""Counts are shuffled once, by sample, however many steps follow."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from exprflow.operators import counts as cnt
from exprflow.operators import inventory as inv
from exprflow.plans import pipelines as pipe

SCHEMA = ("series_id string, sample_id string, gene_id string, raw_count double, "
          "loaded_at timestamp, batch_seq long")
DAY = [dt.datetime(2025, 1, n) for n in range(1, 5)]


@pytest.fixture()
def counts(spark):
    """Made up: S1 comes twice in two spellings, with a repeated row; S2 comes once."""
    rows = [("A", "s1 ", "G1", 4.0, DAY[0], 1), ("A", "s1 ", "G1", 4.0, DAY[0], 1),
            ("A", "s1 ", "G2", 6.0, DAY[0], 1), ("A", "S1", "g1", 5.0, DAY[1], 2),
            ("A", "S1", "G2", 6.0, DAY[1], 2), ("A", "S2", "G1", 1.0, DAY[0], 1)]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark.createDataFrame(rows, SCHEMA)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def _shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_staging_shuffles_the_counts_once(counts):
    staged = pipe.stage_all(counts)
    assert _shuffles(staged) == 1
    assert sorted((r.gene_id, r.sample_id, r.raw_count) for r in staged.collect()) == [
        ("G1", "S1", 5.0), ("G1", "S2", 1.0), ("G2", "S1", 6.0)]


def test_repeated_keys_are_counted_where_their_sample_lies(counts):
    found = inv.duplicate_keys(counts)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Expand") < plan.index("Filter (_rows")  # the filter comes first, further down
    assert sorted((r.gene_id, r.sample_id, r.n_rows, r.n_uploads, r.n_distinct_counts) for r in found.collect()) == [
        ("G1", "S1", 3, 2, 2), ("G2", "S1", 2, 2, 1)]


def test_resubmitted_samples_are_compared_without_a_shuffle_by_gene(counts):
    found = inv.resubmitted_samples(counts)
    exchanges = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines()
                 if "Exchange hashpartitioning" in line]
    assert exchanges and not any("_gene" in line for line in exchanges)
    assert [(r.sample_id, r.n_uploads, r.n_spellings, r.n_genes_changed) for r in found.collect()] == [("S1", 2, 2, 1)]


def test_partitions_are_sized_by_rows_however_small_they_look_in_bytes(spark, monkeypatch):
    """Made-up rows of 500 samples, which compress to next to nothing."""
    rows = spark.range(20_000).selectExpr(
        "'A' series_id", "concat('s', id % 500) sample_id", "concat('G', id) gene_id", "1D raw_count",
        "timestamp '2025-01-01' loaded_at", "1L batch_seq")
    monkeypatch.setattr(cnt, "PARTITION_ROWS", 1_000)
    sizes = pipe.stage_all(rows).groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) >= 20 and max(r["count"] for r in sizes) < 3_000 and sum(r["count"] for r in sizes) == 20_000


def test_updates_are_computed_once_and_written_as_they_lie(spark, tmp_path):
    """Made-up uploads of 100 samples; then the first five come again, with one gene less and one more."""
    def rows(samples, genes, day):
        return spark.range(samples * 4).selectExpr(
            "'A' series_id", "concat('S', id div 4) sample_id", f"concat('G', id % 4 + {genes}) gene_id",
            "id + 1D raw_count", f"timestamp '2025-01-0{day}' loaded_at", f"{day}L batch_seq")

    store = pipe.staged_store(spark, f"{tmp_path}/staged")
    first = pipe.stage_all(rows(100, 0, 1), buckets=store.buckets)
    buckets = first.groupBy(F.spark_partition_id()).agg(F.count_distinct(store._bucket_column()).alias("n"))
    assert {r.n for r in buckets.collect()} == {1}  # so no task writes to several buckets
    pipe.publish_updates(store, first)

    computed = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def noted(count):
        computed.add(1)
        return count

    again = pipe.stage_all(rows(5, 1, 2), buckets=store.buckets)
    pipe.publish_updates(store, again.withColumn("raw_count", noted("raw_count")))
    assert computed.value == 20
    found = store.read().groupBy("sample_id").agg(F.count("*").alias("n"), F.count_if(F.day("loaded_at") == 2).alias("new"))
    assert {(r.sample_id, r.n, r.new) for r in found.collect()} == {
        (f"S{i}", *((5, 4) if i < 5 else (4, 0))) for i in range(100)}
