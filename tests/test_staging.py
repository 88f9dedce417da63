"""Staging, incremental loads and snapshot publishing."""

import datetime as dt

from pyspark.sql import functions as F

from exprflow.operators import staging as stg
from exprflow.operators.normalization import QcLimits
from exprflow.plans import pipelines as pipe

SCHEMA = ("series_id string, sample_id string, gene_id string, raw_count double, "
          "loaded_at timestamp, batch_seq long")
T0 = dt.datetime(2025, 1, 1)


def _day(n):
    return T0 + dt.timedelta(days=n)


def test_keys_are_cleaned_and_blank_reason_is_null(spark):
    norm = spark.createDataFrame(
        [(" gene_a ", " s1", 1.0, 10.0, 3.0, True, " ", _day(0))],
        "gene_id string, sample_id string, raw_count double, tpm double, log2_tpm_plus1 double, "
        "qc_pass boolean, qc_fail_reason string, loaded_at timestamp")
    r = stg.stage(norm, as_of=_day(9)).first()
    assert (r.gene_id, r.sample_id, r.qc_fail_reason) == ("GENE_A", "S1", None)
    assert r.updated_at == _day(9)


def test_latest_upload_wins_even_with_other_spelling(spark):
    norm = spark.createDataFrame(
        [("g1", "s1", 1.0, 1.0, 1.0, True, "", _day(0)), ("G1", "S1 ", 2.0, 2.0, 2.0, False, "X", _day(1)),
         (None, "S1", 5.0, 5.0, 5.0, True, "", _day(2)), ("G2", "S1", -1.0, 1.0, 1.0, True, "", _day(2))],
        "gene_id string, sample_id string, raw_count double, tpm double, log2_tpm_plus1 double, "
        "qc_pass boolean, qc_fail_reason string, loaded_at timestamp")
    rows = stg.stage(norm).collect()
    assert [(r.gene_id, r.sample_id, r.raw_count) for r in rows] == [("G1", "S1", 2.0)]
    reasons = sorted(r.reason for r in stg.staged_rejects(norm).collect())
    assert reasons == ["NEGATIVE", "NULL_KEY", "SUPERSEDED"]


def test_select_new_rows_skips_the_mark(spark):
    target = spark.createDataFrame([("a", _day(1))], "k string, loaded_at timestamp")
    source = spark.createDataFrame([("b", _day(1)), ("c", _day(2)), ("c", _day(2))],
                                   "k string, loaded_at timestamp")
    assert sorted(r.k for r in stg.select_new_rows(source, target).collect()) == ["c", "c"]
    assert stg.select_new_rows(source, None).count() == 3
    empty = target.where("false")
    assert stg.select_new_rows(source, empty).count() == 3


def test_upsert_replaces_inserts_and_keeps(spark):
    target = spark.createDataFrame([("G1", "S1", 1.0), ("G2", "S1", 2.0)],
                                   "gene_id string, sample_id string, raw_count double")
    updates = spark.createDataFrame([("G2", "S1", 9.0), ("G3", "S1", 3.0)],
                                    "gene_id string, sample_id string, raw_count double")
    merged = stg.upsert(target, updates)
    assert sorted((r.gene_id, r.raw_count) for r in merged.collect()) == [
        ("G1", 1.0), ("G2", 9.0), ("G3", 3.0)]
    again = stg.upsert(merged, updates)
    assert sorted(again.collect()) == sorted(merged.collect())


def _batches(spark):
    # Made-up uploads: sample S2 arrives late in batch 3 with a load time older
    # than batch 2's, and S1 is uploaded again in batch 4.
    rows = []
    for g in range(6):
        rows.append(("GSE1", "S1", f"G{g}", float(g * 10), _day(1), 1))
        rows.append(("GSE1", "S3", f"G{g}", float(g), _day(2), 2))
        rows.append(("GSE1", "S2", f"G{g}", float(g + 1), _day(1) + dt.timedelta(hours=1), 3))
        rows.append(("GSE1", "s1 ", f"G{g}", float(g * 20), _day(5), 4))
        rows.append(("GSE1", "S4", f"g{g}", float(g + 2), _day(6), 4))
    return spark.createDataFrame(rows, SCHEMA)


def _one_by_one(spark, counts, limits, as_of):
    target = None
    for b in [r[0] for r in counts.select("batch_seq").distinct().orderBy("batch_seq").collect()]:
        out = stg.refresh_staging(counts.where(F.col("batch_seq") == b), target, as_of, limits)
        target = spark.createDataFrame(out.collect(), out.schema)
    return target


def test_many_batches_at_once_equal_one_run_per_batch(spark):
    counts = _batches(spark)
    limits = QcLimits(min_library_size=0, min_genes_detected=0)
    expected = sorted(_one_by_one(spark, counts, limits, T0).collect())
    assert sorted(stg.refresh_staging(counts, None, T0, limits).collect()) == expected
    assert not any(r.sample_id == "S2" for r in expected)


def test_a_table_without_usable_rows_can_be_read_and_loaded_later(spark, scratch):
    counts, limits = _batches(spark), QcLimits(min_library_size=0, min_genes_detected=0)
    store = pipe.staged_store(spark, scratch)
    pipe.load_batches(store, counts.withColumn("raw_count", F.lit(-1.0)), 0, limits, T0)
    assert store.read().count() == 0 and store.history().first().n_rows == 0
    pipe.run_incremental_staging(spark, counts, scratch, limits, T0)
    assert sorted(store.read().collect()) == sorted(_one_by_one(spark, counts, limits, T0).collect())


def test_a_load_writes_only_the_samples_that_it_brings(spark, scratch):
    # Made-up uploads: 200 samples fill all buckets, then come a new sample and a second upload of an old one.
    rows = [("GSE1", f"S{s}", f"G{g}", float(g + s), _day(1), 1) for s in range(200) for g in range(3)]
    rows += [("GSE1", s, f"G{g}", float(g * 9), _day(2), 2) for s in ("new", "s7") for g in range(1, 4)]
    counts, limits = spark.createDataFrame(rows, SCHEMA), QcLimits(min_library_size=0, min_genes_detected=0)
    pipe.run_incremental_staging(spark, counts, scratch, limits, T0, batches_per_run=1)
    store = pipe.staged_store(spark, scratch)
    written = spark.read.parquet(*[f for f in store.latest().folders if "/v000002-" in f])
    assert sorted((r.sample_id, r.gene_id) for r in written.collect()) == [
        ("NEW", "G1"), ("NEW", "G2"), ("NEW", "G3"), ("S7", "G0"), ("S7", "G1"), ("S7", "G2"), ("S7", "G3")]
    assert sorted(store.read().collect()) == sorted(_one_by_one(spark, counts, limits, T0).collect())
    assert [r.n_rows for r in store.history().orderBy("version").collect()] == [600, 604]


def test_tables_are_compared_for_repair_where_their_samples_lie(spark):
    counts, limits = _batches(spark), QcLimits(min_library_size=0, min_genes_detected=0)
    rebuilt = pipe.stage_all(counts, limits, T0)
    current = spark.createDataFrame(stg.refresh_staging(counts, None, T0, limits).collect(), rebuilt.schema)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    repair = stg.rows_to_repair(current, rebuilt)
    plan = repair._jdf.queryExecution().executedPlan().toString()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and not any("gene_id" in line.partition("(")[2].partition(")")[0] for line in exchanges)
    assert {(r.sample_id, r.reason) for r in repair.collect()} == {("S2", "MISSING")} and repair.count() == 6
