"""End-to-end pipelines composed from the operators.

* :func:`ingest_series` — series-matrix lines to long counts and sample metadata.
* :func:`normalize` — counts to normalized measurements and per-upload QC.
* :func:`stage_all` — counts straight to the staged table in one plan.
* :func:`run_incremental_staging` — keep a staged table current, batch by batch.
* :func:`gene_expression_table` and :func:`signature_table` — the analysis tables.

Functions return lazy DataFrames; ``run_*`` functions write their outputs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exprflow.functions.columns import clean_id
from exprflow.operators.conditions import (
    LABELS,
    condition_flags,
    infer_attribute_conditions,
    sample_conditions,
)
from exprflow.operators.counts import by_sample, valid_counts
from exprflow.operators.differential import (
    SIGNATURE_COLUMNS,
    gene_condition_summary,
    paired_from_summary,
    signatures,
)
from exprflow.operators.genes import gene_expression, passing_samples
from exprflow.operators.inventory import normalize_series_counts
from exprflow.operators.normalization import (
    NORMALIZED_COLUMNS,
    QcLimits,
    normalize_rows,
    sample_qc_verdict,
)
from exprflow.operators.staging import (
    rows_kept,
    rows_to_repair,
    stage,
    stageable_load_mark,
    staged_updates,
    upsert,
)
from exprflow.sources import series_matrix as sm
from exprflow.sources.snapshots import Snapshot, SnapshotStore
from exprflow.sources.study_matrices import (
    matrix_counts,
    matrix_rows,
    read_matrices,
    write_matrices,
)
from exprflow.sources.tables import new_work_dir, read_table, write_clustered, write_table


def ingest_series(series_lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Parse series-matrix lines into (counts, attributes, conditions).

    ``counts`` are long numeric cells, ``attributes`` the long sample
    attributes and ``conditions`` one keyword-inferred label per parsed sample.
    """
    annotated = sm.annotate_lines(series_lines)
    counts = sm.series_counts(annotated)
    attributes = sm.sample_attributes(annotated)
    return counts, attributes, infer_attribute_conditions(attributes)


def sample_metadata(attributes: DataFrame, conditions: DataFrame,
                    attribute_names: list[str] | None = None) -> DataFrame:
    """One row per parsed sample, one column per attribute (repeats ``name_2``, ...), plus condition.

    The distinct attribute names become columns; pass them when known to skip
    the job that finds them.
    """
    named = attributes.withColumn(
        "_column", F.when(F.col("occurrence") == 1, F.col("attribute"))
        .otherwise(F.concat_ws("_", F.col("attribute"), F.col("occurrence").cast("string"))))
    wide = named.groupBy("series", "sample_id").pivot("_column", attribute_names).agg(F.first("value"))
    return wide.join(conditions, on=["series", "sample_id"], how="left")


def normalize(counts: DataFrame, limits: QcLimits = QcLimits(),
              gene_lengths: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Counts to (normalized, sample_qc).

    ``normalized`` carries each upload's TPM, log value and QC verdict;
    ``sample_qc`` is the per-upload verdict table (a partial aggregation).
    """
    valid = valid_counts(by_sample(counts))
    return normalize_rows(valid, limits, gene_lengths), sample_qc_verdict(valid, limits)


def stage_all(counts: DataFrame, limits: QcLimits = QcLimits(), as_of=None,
              buckets: int | None = None) -> DataFrame:
    """The staged table from all counts: validated, normalized and staged."""
    return stage(normalize_rows(valid_counts(by_sample(counts, buckets)), limits), as_of)


def gene_expression_table(staged: DataFrame) -> DataFrame:
    """Passing staged rows of non-sparse genes, with per-gene class and variability."""
    return gene_expression(passing_samples(staged))


def signature_table(staged: DataFrame, sheet: DataFrame, as_of=None) -> DataFrame:
    """Ranked tumor-versus-normal signatures from the staged table and the sample sheet.

    Gene statistics, sparsity and both conditions' means come from a single
    aggregation over the passing rows (see ``gene_condition_summary``).
    """
    return signatures_of(staged, sample_conditions(sheet), as_of)


def signatures_of(staged: DataFrame, conditions: DataFrame, as_of=None) -> DataFrame:
    """Ranked signatures from the staged table and (sample, TUMOR or NORMAL) pairs."""
    flags = condition_flags(conditions)
    pairs = paired_from_summary(gene_condition_summary(passing_samples(staged), flags))
    return signatures(pairs, as_of)


def store_signatures(sigs: DataFrame, path: str) -> None:
    """Store signatures partitioned by direction and expression class, rank-ordered in files."""
    write_clustered(sigs, path, by=("direction", "expression_class"), sort_by=["rank_by_change"])


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` in full and return the stored copy, cutting the lineage."""
    write_table(df, path)
    return read_table(spark, path)


@dataclass(frozen=True)
class StagingRun:
    first_batch: int
    last_batch: int
    version: int


def pending_batches(counts: DataFrame, after: int | None) -> list[int]:
    """Batch numbers newer than ``after``, ascending (one small row per load batch)."""
    df = counts.select("batch_seq").distinct()
    if after is not None:
        df = df.where(F.col("batch_seq") > after)
    return [r[0] for r in df.orderBy("batch_seq").collect()]


def staged_store(spark: SparkSession, root: str) -> SnapshotStore:
    """The snapshots of a staged table, dealt into buckets by sample."""
    return SnapshotStore(spark, root, bucket_by="sample_id")


def load_batches(store: SnapshotStore, source: DataFrame, last_batch: int,
                 limits: QcLimits = QcLimits(), as_of=None) -> Snapshot:
    """Apply the batches of ``source`` to the staged table in ``store`` and publish the result.

    A batch holds few of all samples. Only their rows are merged and written.
    """
    current = store.latest()
    mark = current.mark if current else None
    if current and mark is None:
        mark = store.read(current).agg(F.unix_micros(F.max("loaded_at"))).first()[0]
    updates = staged_updates(source, None, as_of, limits, mark, store.buckets)
    return publish_updates(store, updates, last_batch, stageable_load_mark(source, mark))


def publish_updates(store: SnapshotStore, updates: DataFrame, last_batch: int | None = None,
                    mark: int | None = None) -> Snapshot:
    """Publish the staged table with ``updates`` upserted by key.

    ``updates`` has one row per key and was dealt into the store's buckets. It is computed
    and written once. What the table keeps of the same samples is found from the written rows.
    """
    def others(written: DataFrame) -> tuple[DataFrame | None, DataFrame | None]:
        target, moved = rows_of_samples(store, written.select("sample_id").distinct())
        if moved is not None:
            moved = materialize(store.spark, moved, f"{new_work_dir(store.spark, 'changed')}/held")
            written = written.join(moved, "sample_id", "left_semi")
        return (None if target is None else rows_kept(target, written)), moved

    return store.publish(updates, last_batch, mark, others=others)


def rows_of_samples(store: SnapshotStore, samples: DataFrame) -> tuple[DataFrame | None, DataFrame | None]:
    """The latest rows of these samples, and the samples that have any.

    If the table must be replaced as a whole, all its rows and None. The samples are
    stored first, so that Spark knows how few they are when it joins them.
    """
    current = store.latest()
    samples = materialize(store.spark, samples, f"{new_work_dir(store.spark, 'changed')}/samples")
    touched = store.buckets_of(samples)
    if touched is None:
        return (store.read(current) if current else None), None
    held = store.read(current, touched).join(samples, "sample_id", "left_semi")
    return held, held.select("sample_id").distinct()


def run_incremental_staging(spark: SparkSession, counts: DataFrame, store_root: str,
                            limits: QcLimits = QcLimits(), as_of=None,
                            batches_per_run: int | None = None, max_runs: int | None = None
                            ) -> list[StagingRun]:
    """Keep the staged table at ``store_root`` current from the batches of ``counts``.

    Resumes after the last published snapshot. Each run applies the next
    ``batches_per_run`` pending batches, by default all, in ``batch_seq`` order (rows at or
    before the table's latest ``loaded_at`` are skipped). The rows are the same
    however many batches a run takes. It publishes a new snapshot only after its write succeeds.
    Every run reads the previous snapshot back from storage, so lineage never
    grows across runs. ``max_runs`` stops early, as a scheduler would between
    daily triggers.
    """
    store = staged_store(spark, store_root)
    current = store.latest()
    pending = pending_batches(counts, current.last_batch if current else None)
    size = batches_per_run or max(1, len(pending))
    runs: list[StagingRun] = []
    for start in range(0, len(pending), size):
        if max_runs is not None and len(runs) >= max_runs:
            break
        chunk = pending[start:start + size]
        source = counts.where(F.col("batch_seq").between(chunk[0], chunk[-1]))
        current = load_batches(store, source, chunk[-1], limits, as_of)
        runs.append(StagingRun(chunk[0], chunk[-1], current.version))
    return runs


def run_normalization(spark: SparkSession, counts: DataFrame, out_dir: str,
                      limits: QcLimits = QcLimits(),
                      gene_lengths: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Write the per-upload QC table and the normalized table; return both stored copies."""
    rows = normalize_rows(valid_counts(by_sample(counts)), limits, gene_lengths).select(*NORMALIZED_COLUMNS)
    normalized = materialize(spark, rows, f"{out_dir}/expression_normalized")
    # The stored rows are the valid counts without copies, so these aren't found twice.
    qc = materialize(spark, sample_qc_verdict(normalized, limits), f"{out_dir}/sample_qc")
    return normalized, qc


def repair_staging(spark: SparkSession, store: SnapshotStore, rebuilt: DataFrame, out_dir: str) -> DataFrame:
    """Bring the staged table in ``store`` up to ``rebuilt``; return the rows that it lacked.

    The rows are stored first. The repaired table is published as a new snapshot,
    after its write succeeded, and keeps the batch and load mark of the one before.
    Nothing is published when there is nothing to repair.
    """
    current = store.latest()
    repair = materialize(spark, rows_to_repair(store.read(current), rebuilt), f"{out_dir}/repaired_rows")
    if repair.head(1):
        target, moved = rows_of_samples(store, repair.select("sample_id").distinct())
        store.publish(upsert(target, repair.drop("reason")), current.last_batch, current.mark, moved)
    return repair


def run_series_signatures(spark: SparkSession, series_lines: DataFrame, out_dir: str,
                          limits: QcLimits = QcLimits(), as_of=None) -> DataFrame:
    """From series-matrix lines to stored signatures, with every table on the way below ``out_dir``.

    Writes ``count_matrices`` (one wide matrix per study), ``sample_metadata`` (each
    sample's condition and attributes), ``expression_normalized``, ``sample_qc`` and
    ``signatures``. Counts come from the stored matrices and conditions from the
    files' own text. Files carry no load time, so of a gene and sample found in
    several studies the largest count is taken.
    """
    annotated = sm.annotate_lines(series_lines)
    write_matrices(matrix_rows(annotated), f"{out_dir}/count_matrices")
    attributes = sm.sample_attributes(annotated)
    conditions = infer_attribute_conditions(attributes)
    metadata = materialize(spark, nested_metadata(attributes, conditions), f"{out_dir}/sample_metadata")
    counts = matrix_counts(read_matrices(spark, f"{out_dir}/count_matrices"))
    normalized = normalize_series_counts(spark, counts, limits, out_dir)
    staged = stage(normalized.withColumn("loaded_at", F.lit(None).cast("timestamp")), as_of)
    labels = (metadata.select(clean_id("sample_id").alias("sample_id"), "condition")
              .where(F.col("condition").isin(*LABELS)).distinct())
    sigs = signatures_of(staged, labels, as_of)
    store_signatures(sigs, f"{out_dir}/signatures")
    return read_table(spark, f"{out_dir}/signatures", sigs.schema).select(*SIGNATURE_COLUMNS)


def nested_metadata(attributes: DataFrame, conditions: DataFrame) -> DataFrame:
    """One row per parsed sample: its condition, and its attributes as an array by name.

    Unlike :func:`sample_metadata` it has the same columns whatever the files describe.
    """
    entry = F.struct("attribute", "occurrence", "value")
    own = attributes.groupBy("series", "sample_id").agg(F.sort_array(F.collect_list(entry)).alias("attributes"))
    return own.join(conditions, on=["series", "sample_id"], how="left")
