"""Streaming jobs on small built batches, stopped and restarted between arrivals."""

import datetime as dt
import os

from pyspark.sql import functions as F

from exprflow.operators import counts as cnt
from exprflow.operators import normalization as norm
from exprflow.streaming import jobs

SCHEMA = ("series_id string, sample_id string, gene_id string, raw_count double, "
          "loaded_at timestamp, batch_seq long")
T0 = dt.datetime(2025, 1, 1)
LIMITS = norm.QcLimits(min_library_size=0, min_genes_detected=0)


def _counts(spark):
    rows = []
    for b in range(1, 7):
        when = T0 + dt.timedelta(days=2 * b)
        if b == 5:
            when = T0  # a late upload: older than every earlier batch
        for g in range(4):
            rows.append(("GSE1", f"S{b % 3}", f"G{g}", float(b * 10 + g), when, b))
    rows.append(rows[-1])  # a repeated row
    return spark.createDataFrame(rows, SCHEMA)


def _land(counts, landing, lo, hi):
    # Several files per batch, so that a stream of files could see half of one.
    jobs.land_batches(counts.where(F.col("batch_seq").between(lo, hi)).repartition(3), landing)


def test_qc_stream_has_one_verdict_per_upload(spark, scratch):
    counts = _counts(spark)
    landing, ckpt, out = (os.path.join(scratch, x) for x in ("landing", "ckpt", "qc"))
    _land(counts, landing, 1, 2)
    jobs.start_qc_stream(spark, landing, out, ckpt, LIMITS,
                         landings_per_trigger=1).awaitTermination()
    _land(counts, landing, 3, 6)
    jobs.start_qc_stream(spark, landing, out, ckpt, LIMITS,
                         landings_per_trigger=1).awaitTermination()
    got = sorted(jobs.read_qc_table(spark, out).collect())
    assert got == sorted(norm.sample_qc_verdict(cnt.valid_counts(counts), LIMITS).collect())


def test_volume_stream_drops_rows_older_than_the_watermark(spark, scratch):
    counts = _counts(spark)
    landing, ckpt, out = (os.path.join(scratch, x) for x in ("landing", "ckpt", "vol"))
    _land(counts, landing, 1, 4)
    jobs.start_volume_stream(spark, landing, out, ckpt).awaitTermination()
    _land(counts, landing, 5, 6)
    jobs.start_volume_stream(spark, landing, out, ckpt).awaitTermination()
    days = {r.load_day: r for r in jobs.daily_volume(spark, out).collect()}
    late = days[T0.date()]
    assert (late.n_rows, late.n_dropped, late.n_uploads) == (0, 4, 0)
    last = days[(T0 + dt.timedelta(days=12)).date()]
    assert (last.n_rows, last.n_dropped, last.n_uploads) == (5, 0, 1)
    final_days = {r.load_day for r in spark.read.parquet(os.path.join(out, "final")).collect()}
    assert (T0 + dt.timedelta(days=2)).date() in final_days
    assert (T0 + dt.timedelta(days=12)).date() not in final_days
