"""Structured Streaming jobs over the count table as it lands, batch by batch.

Daily load batches land as Parquet files in a folder. A batch may have many
files, so a stream of those files could see half of one. The stream therefore
reads a list of completed batches, and each micro-batch reads the listed
batches whole and applies them with the same batch-ordered rules as the batch
jobs. Batches must land in ascending order. Stream progress lives in
the checkpoint location; every sink write is keyed by the micro-batch id or
by the last applied batch, so a micro-batch replayed after a restart neither
duplicates nor loses output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from exprflow.functions.columns import utc_day
from exprflow.operators.counts import valid_counts
from exprflow.operators.normalization import QC_COLUMNS, QcLimits, sample_qc_verdict
from exprflow.plans.pipelines import load_batches, staged_store
from exprflow.sources.tables import EXPRESSION_COUNTS, read_if_there, read_table


def land_batches(counts: DataFrame, landing_dir: str) -> None:
    """Write whole load batches to the landing folder, then list them as complete.

    Landing a batch again replaces its rows, so a landing that died is simply repeated.
    Streams apply each batch once, at its first complete landing.
    """
    (counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_seq").parquet(f"{landing_dir}/rows"))
    (counts.select("batch_seq").distinct().coalesce(1)
     .write.mode("append").parquet(f"{landing_dir}/complete"))


def _start(spark: SparkSession, landing_dir: str, handler, checkpoint_dir: str, name: str,
           available_now: bool = True, landings_per_trigger: int | None = None) -> StreamingQuery:
    """Run ``handler`` on the complete batches of each micro-batch that no earlier one applied.

    The applied batches are listed beside the stream's progress, one row for each.
    ``landings_per_trigger`` limits how many landings a micro-batch takes; it never splits one.
    """
    applied_dir = f"{checkpoint_dir}/applied"

    def apply(listed: DataFrame, micro_batch: int) -> None:
        applied = read_if_there(spark, applied_dir, "batch_seq long, micro_batch long")
        new = listed.distinct()
        if applied is not None:
            new = new.join(applied.where(F.col("micro_batch") < micro_batch), "batch_seq", "left_anti")
        batches = sorted(r[0] for r in new.collect())
        if batches:
            rows = spark.read.schema(EXPRESSION_COUNTS).parquet(f"{landing_dir}/rows")
            handler(rows.where(F.col("batch_seq").isin(batches)), micro_batch)
            (spark.createDataFrame([(b,) for b in batches], "batch_seq long").coalesce(1)
             .write.mode("overwrite").parquet(f"{applied_dir}/micro_batch={micro_batch}"))

    reader = spark.readStream.schema("batch_seq long")
    if landings_per_trigger:
        reader = reader.option("maxFilesPerTrigger", landings_per_trigger)
    writer = (reader.parquet(f"{landing_dir}/complete").writeStream.queryName(name)
              .foreachBatch(apply).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# ---------------------------------------------------------------- staging

def staging_handler(spark: SparkSession, store_root: str, limits: QcLimits = QcLimits(),
                    as_of=None):
    """``foreachBatch`` function applying each micro-batch to the staged snapshot store.

    Batches at or below the last published batch are ignored, so a replayed
    micro-batch is a no-op; a new snapshot is published only after its write.
    """
    store = staged_store(spark, store_root)

    def apply(batch_df: DataFrame, batch_id: int) -> None:
        current = store.latest()
        pending = batch_df
        if current is not None and current.last_batch is not None:
            pending = batch_df.where(F.col("batch_seq") > F.lit(current.last_batch))
        top = pending.agg(F.max("batch_seq")).first()[0]
        if top is None:
            return
        load_batches(store, pending, int(top), limits, as_of)

    return apply


def start_staging_stream(spark: SparkSession, landing_dir: str, store_root: str,
                         checkpoint_dir: str, limits: QcLimits = QcLimits(), as_of=None,
                         available_now: bool = True, landings_per_trigger: int | None = None
                         ) -> StreamingQuery:
    """Keep the staged table at ``store_root`` current from the batches that land."""
    return _start(spark, landing_dir, staging_handler(spark, store_root, limits, as_of),
                  checkpoint_dir, "staging_stream", available_now, landings_per_trigger)


# ---------------------------------------------------------------- per-upload QC

def qc_handler(out_dir: str, limits: QcLimits = QcLimits()):
    """``foreachBatch`` function writing the verdict of every upload in the micro-batch.

    Uploads never span batches, so each upload's verdict is final when its
    batch arrives. The write replaces the micro-batch's own folder, so a
    replay leaves exactly one copy.
    """
    def apply(batch_df: DataFrame, batch_id: int) -> None:
        verdict = sample_qc_verdict(valid_counts(batch_df), limits)
        verdict.write.mode("overwrite").parquet(f"{out_dir}/micro_batch={batch_id}")

    return apply


def start_qc_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                    limits: QcLimits = QcLimits(), available_now: bool = True,
                    landings_per_trigger: int | None = None) -> StreamingQuery:
    """Append each arriving upload's QC verdict to the table at ``out_dir``."""
    return _start(spark, landing_dir, qc_handler(out_dir, limits), checkpoint_dir,
                  "sample_qc_stream", available_now, landings_per_trigger)


def read_qc_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_table(spark, out_dir).select(*QC_COLUMNS)


# ---------------------------------------------------------------- daily load volume

LATENESS_DAYS = 7
MICROS_PER_DAY = 86_400_000_000


def volume_handler(spark: SparkSession, out_dir: str, lateness_days: int = LATENESS_DAYS):
    """``foreachBatch`` function counting rows and uploads per load day, dropping late rows.

    The watermark of batch b is the latest ``loaded_at`` of all earlier
    batches minus ``lateness_days``; a row older than its batch's watermark is
    counted as dropped. Earlier micro-batches contribute through a small
    progress table (one row per micro-batch). Per-day partial counts are
    written per micro-batch; since uploads never span batches they add up
    exactly. Days whose end the watermark has passed are published as final.
    """
    progress_dir = f"{out_dir}/_progress"
    partial_dir = f"{out_dir}/partials"

    def earlier_max(batch_id: int) -> int | None:
        progress = read_if_there(spark, progress_dir, "reached long, micro_batch long")
        if progress is None:
            return None
        return progress.where(F.col("micro_batch") < batch_id).agg(F.max("reached")).first()[0]

    lateness = F.expr(f"INTERVAL {int(lateness_days)} DAYS")

    def apply(batch_df: DataFrame, batch_id: int) -> None:
        prev = earlier_max(batch_id)
        per_batch = batch_df.groupBy("batch_seq").agg(F.max("loaded_at").alias("_batch_max"))
        before = Window.orderBy("batch_seq").rowsBetween(Window.unboundedPreceding, -1)
        prev_col = F.timestamp_micros(F.lit(prev).cast("long"))
        marks = per_batch.select(
            "batch_seq", "_batch_max",
            (F.greatest(prev_col, F.max("_batch_max").over(before)) - lateness).alias("_watermark"))
        rows = batch_df.join(F.broadcast(marks.select("batch_seq", "_watermark")), on="batch_seq")
        counted = F.col("_watermark").isNull() | (F.col("loaded_at") >= F.col("_watermark"))
        partial = rows.groupBy(utc_day("loaded_at").alias("load_day")).agg(
            F.count(F.when(counted, F.lit(1))).alias("n_rows"),
            F.count_distinct(F.when(counted, F.struct("sample_id", "loaded_at"))).alias("n_uploads"),
            F.count(F.when(~counted, F.lit(1))).alias("n_dropped"))
        partial.write.mode("overwrite").parquet(f"{partial_dir}/micro_batch={batch_id}")
        top = marks.agg(F.unix_micros(F.max("_batch_max"))).first()[0]
        seen = [t for t in (prev, top) if t is not None]
        reached = max(seen) if seen else None
        (spark.createDataFrame([(reached,)], "reached long")
         .write.mode("overwrite").parquet(f"{progress_dir}/micro_batch={batch_id}"))
        if reached is not None:
            cutoff = F.timestamp_micros(F.lit(reached)) - lateness
            day_end = F.timestamp_micros((F.unix_date("load_day") + 1).cast("long")
                                         * F.lit(MICROS_PER_DAY))
            final = daily_volume(spark, out_dir).where(day_end <= cutoff)
            final.write.mode("overwrite").parquet(f"{out_dir}/final")

    return apply


def daily_volume(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per load day: counted rows, uploads and dropped rows over every micro-batch so far."""
    return (read_table(spark, f"{out_dir}/partials").groupBy("load_day")
            .agg(F.sum("n_rows").cast("long").alias("n_rows"),
                 F.sum("n_uploads").cast("long").alias("n_uploads"),
                 F.sum("n_dropped").cast("long").alias("n_dropped")))


def start_volume_stream(spark: SparkSession, landing_dir: str, out_dir: str,
                        checkpoint_dir: str, lateness_days: int = LATENESS_DAYS,
                        available_now: bool = True, landings_per_trigger: int | None = None
                        ) -> StreamingQuery:
    """Count loaded rows and uploads per UTC load day from the batches that land."""
    return _start(spark, landing_dir, volume_handler(spark, out_dir, lateness_days),
                  checkpoint_dir, "daily_load_volume_stream", available_now, landings_per_trigger)
