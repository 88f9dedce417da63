"""The staged expression table: cleaned keys, one row per (gene, sample).

Staging upper-cases and trims both identifiers, drops unusable rows and keeps
the latest upload of every key. It is kept current incrementally: a run only
loads rows newer than the table's latest ``loaded_at`` and merges them by key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exprflow.functions.columns import clean_id, is_valid_count, log2_plus1
from exprflow.operators.counts import SAMPLE_KEY, by_sample, dealt, valid_counts
from exprflow.operators.normalization import QcLimits, normalize_rows

STAGED_COLUMNS = ["gene_id", "sample_id", "raw_count", "tpm", "log2_tpm_plus1",
                  "qc_pass", "qc_fail_reason", "loaded_at", "updated_at"]
STAGED_KEYS = ["gene_id", "sample_id"]


def as_of_column(as_of: dt.datetime | Column | None) -> Column:
    """The run's single as-of time: a fixed timestamp, or the query's start time."""
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, Column):
        return as_of
    return F.lit(as_of).cast("timestamp")


def _usable() -> Column:
    """Rows that staging keeps."""
    return (
        F.col("gene_id").isNotNull() & F.col("sample_id").isNotNull()
        & F.col("tpm").isNotNull() & (F.col("tpm") >= 0)
        & F.col("raw_count").isNotNull() & (F.col("raw_count") >= 0)
    )


def _winner_order() -> list[Column]:
    """Latest upload first; ties by the larger measures, qc_pass true, then reason; NULL last."""
    return [
        F.col("loaded_at").desc_nulls_last(),
        F.col("raw_count").desc_nulls_last(),
        F.col("tpm").desc_nulls_last(),
        F.col("log2_tpm_plus1").desc_nulls_last(),
        F.col("qc_pass").desc_nulls_last(),
        F.col("qc_fail_reason").desc_nulls_last(),
    ]


WINNER_FIELDS = ["loaded_at", "raw_count", "tpm", "log2_tpm_plus1", "qc_pass", "qc_fail_reason"]


def _cleaned(normalized: DataFrame) -> DataFrame:
    """Rows with cleaned keys and reason, and whether they are usable."""
    rows = normalized if SAMPLE_KEY in normalized.columns else by_sample(normalized)
    return rows.select(
        clean_id("gene_id").alias("gene_id"),
        F.col(SAMPLE_KEY).alias("sample_id"),
        F.col("raw_count").cast("double").alias("raw_count"),
        F.col("tpm").cast("double").alias("tpm"),
        F.col("log2_tpm_plus1").cast("double").alias("log2_tpm_plus1"),
        F.col("qc_pass").cast("boolean").alias("qc_pass"),
        F.nullif(F.trim(F.col("qc_fail_reason")), F.lit("")).alias("qc_fail_reason"),
        "loaded_at", _usable().alias("_usable"),
    )


def stage(normalized: DataFrame, as_of=None) -> DataFrame:
    """Clean normalized rows into the staged table, keeping one row per key.

    The winner of a key is its latest upload, then the larger measures,
    ``qc_pass`` true and the greater reason, NULL last. That order is the
    ordering of a struct of those fields (NULL sorts lowest), so the winner is
    the maximum struct, found where the sample's rows lie.
    """
    fields = F.struct(*[F.col(c) for c in WINNER_FIELDS])
    winner = F.max(F.when(F.col("_usable"), fields)).alias("_w")
    return (
        _cleaned(normalized).groupBy(*STAGED_KEYS).agg(winner).where("_w is not null")
        .select(*STAGED_KEYS, *[F.col(f"_w.{c}").alias(c) for c in WINNER_FIELDS])
        .withColumn("updated_at", as_of_column(as_of))
        .select(*STAGED_COLUMNS)
    )


def staged_rejects(normalized: DataFrame) -> DataFrame:
    """Normalized rows that staging does not keep, with the reason.

    NULL_KEY for a NULL id, NEGATIVE for a NULL or negative measure, and
    SUPERSEDED when another row of the same cleaned key wins.
    """
    base = normalized.select(
        F.col("gene_id").alias("_gene_written"),
        F.col("sample_id").alias("_sample_written"),
        clean_id("gene_id").alias("gene_id"),
        clean_id("sample_id").alias("_sample_clean"),
        "loaded_at", "raw_count", "tpm", "log2_tpm_plus1", "qc_pass",
        F.nullif(F.trim(F.col("qc_fail_reason")), F.lit("")).alias("qc_fail_reason"),
    )
    null_key = F.col("_gene_written").isNull() | F.col("_sample_written").isNull()
    negative = (F.col("tpm").isNull() | (F.col("tpm") < 0)
                | F.col("raw_count").isNull() | (F.col("raw_count") < 0))
    usable = ~null_key & ~negative
    w = Window.partitionBy("gene_id", "_sample_clean", "_usable").orderBy(*_winner_order())
    ranked = (base.withColumn("_usable", usable)
              .withColumn("_rank", F.when(F.col("_usable"), F.row_number().over(w))))
    reason = (F.when(null_key, F.lit("NULL_KEY"))
              .when(negative, F.lit("NEGATIVE"))
              .when(F.col("_rank") > 1, F.lit("SUPERSEDED")))
    return (
        ranked.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(F.col("_gene_written").alias("gene_id"),
                F.col("_sample_written").alias("sample_id"),
                "loaded_at", "raw_count", "reason")
    )


def latest_load_time(target: DataFrame | None, ts_col: str = "loaded_at") -> Column:
    """The target's latest load time as a scalar subquery (NULL when it is empty)."""
    if target is None:
        return F.lit(None).cast("timestamp")
    return target.select(F.max(ts_col)).scalar()


def select_new_rows(source: DataFrame, target: DataFrame | None,
                    ts_col: str = "loaded_at") -> DataFrame:
    """Source rows strictly newer than the target's latest load time.

    With an empty or missing target the mark is NULL and every row is new; a
    row at exactly the mark is skipped.
    """
    mark = latest_load_time(target, ts_col)
    return source.where(mark.isNull() | (F.col(ts_col) > mark))


def upsert(target: DataFrame | None, updates: DataFrame,
           keys=tuple(STAGED_KEYS)) -> DataFrame:
    """Replace target rows whose key has an update, insert new keys, delete nothing.

    ``updates`` must hold one row per key (staging guarantees it). The anti
    join shuffles the target by key unless adaptive execution finds the
    update keys small enough to broadcast.
    """
    if target is None:
        return updates
    return rows_kept(target, updates, keys).unionByName(updates)


def rows_kept(target: DataFrame, updates: DataFrame, keys=tuple(STAGED_KEYS)) -> DataFrame:
    """Target rows whose key has no update."""
    keys = list(keys)
    return target.join(updates.select(*keys), on=keys, how="left_anti")


def batch_marks(valid: DataFrame, start_mark: Column) -> DataFrame:
    """The load-time mark each batch of a run starts from.

    Applying batches one by one in ``batch_seq`` order, the staged table's
    latest ``loaded_at`` before batch b is the larger of the starting mark and
    the latest stageable row of every earlier batch of the run (a batch only
    raises the mark; kept rows are always newer than it). That makes the
    sequential rule a running maximum over one row per batch, a table bounded
    by the number of load batches, not by the data.
    """
    stageable = F.col("gene_id").isNotNull() & F.col("sample_id").isNotNull()
    per_batch = valid.groupBy("batch_seq").agg(
        F.max(F.when(stageable, F.col("loaded_at"))).alias("_batch_max"))
    earlier = Window.orderBy("batch_seq").rowsBetween(Window.unboundedPreceding, -1)
    running = F.max("_batch_max").over(earlier)
    mark = F.greatest(start_mark, running)  # greatest() skips NULLs
    return per_batch.select("batch_seq", mark.alias("_mark"))


def stageable_load_mark(source: DataFrame, start=None):
    """The latest load time the staged table will hold after ``source`` is applied.

    In microseconds since 1970, since a Python time would depend on the
    driver's time zone. It is the larger of ``start`` and the latest ``loaded_at`` of a source row
    that staging keeps (a valid count with both ids); one small aggregate over
    the source, no scan of the staged table.
    """
    keep = (is_valid_count("raw_count") & F.col("gene_id").isNotNull()
            & F.col("sample_id").isNotNull())
    top = source.where(keep).agg(F.unix_micros(F.max("loaded_at"))).first()[0]
    seen = [t for t in (start, top) if t is not None]
    return max(seen) if seen else None


def refresh_staging(source: DataFrame, target: DataFrame | None, as_of=None,
                    limits: QcLimits = QcLimits(), start_mark=None) -> DataFrame:
    """Apply the source's batches to the staged table in ``batch_seq`` order.

    Exactly equal to one incremental run per batch: the rows of :func:`staged_updates`
    are upserted by key.
    """
    return upsert(target, staged_updates(source, target, as_of, limits, start_mark))


def staged_updates(source: DataFrame, target: DataFrame | None, as_of=None,
                   limits: QcLimits = QcLimits(), start_mark=None, buckets: int | None = None) -> DataFrame:
    """The rows that the source's batches bring to the staged table, one per key.

    Each batch keeps only rows newer than the mark left by the batches before it,
    normalizes whole uploads and stages them. The per-batch marks come from
    :func:`batch_marks`, so several pending batches are applied in one pass.
    ``start_mark`` is the target's latest load time when it is already known
    (for example from the snapshot log); otherwise it is read from the target.
    """
    valid = valid_counts(by_sample(source, buckets))
    if start_mark is not None or target is None:
        start = F.timestamp_micros(F.lit(start_mark).cast("long"))
    else:
        start = latest_load_time(target)
    marks = batch_marks(source.where(is_valid_count("raw_count")), start)
    kept = (
        valid.join(F.broadcast(marks), on="batch_seq", how="inner")
        .where(F.col("_mark").isNull() | (F.col("loaded_at") > F.col("_mark")))
        .drop("_mark")
    )
    return stage(normalize_rows(kept, limits), as_of)


def rows_to_repair(current: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Rows of ``rebuilt`` that ``current`` lacks or holds differently, with the reason.

    MISSING when the key is absent, STALE when the stored upload is older, else
    RECALCULATED when a value or the verdict differs; ``tpm`` may differ by one
    part in a million. Both tables have one row per key. They meet where their
    sample's rows lie, so neither is shuffled or sorted by gene as a whole. The log
    value follows from ``tpm`` and is not moved.
    """
    values = ["loaded_at", "raw_count", "tpm", "qc_pass", "qc_fail_reason", "updated_at"]
    row = F.struct(*values)
    nothing = F.lit(None).cast(rebuilt.select(row).schema[0].dataType)
    both = (rebuilt.select(*STAGED_KEYS, row.alias("_new"), nothing.alias("_old"))
            .unionByName(current.select(*STAGED_KEYS, nothing.alias("_new"), row.alias("_old"))))
    joined = (dealt(both, "sample_id", 2 * current.count()).groupBy(*STAGED_KEYS)
              .agg(F.max("_new").alias("_new"), F.max("_old").alias("_old")).where("_new is not null"))

    def differs(c: str) -> Column:
        return ~F.col(f"_new.{c}").eqNullSafe(F.col(f"_old.{c}"))

    new, old = F.col("_new.tpm"), F.col("_old.tpm")
    far = F.abs(new - old) > 1e-6 * F.greatest(F.abs(new), F.abs(old))
    reason = (F.when(F.col("_old").isNull(), "MISSING")
              .when(F.col("_old.loaded_at") < F.col("_new.loaded_at"), "STALE")
              .when(differs("raw_count") | differs("qc_pass") | differs("qc_fail_reason") | far,
                    "RECALCULATED"))
    return (joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select(*STAGED_KEYS, "_new.*", "reason")
            .withColumn("log2_tpm_plus1", log2_plus1("tpm")).select(*STAGED_COLUMNS, "reason"))
