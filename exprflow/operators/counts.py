"""Count-cell validation: the first step of every expression job.

Counts are shuffled once, by cleaned sample id. A sample's rows then lie in one
partition, where copies, upload totals and the latest upload of each gene are
found without moving the rows again. A sample has about one row per catalog gene
and upload, so it stays small however much the table grows. Rows of one sample
also lie next to each other in the shuffle files, where they compress well. A
partition that looks small there can need twenty times its size in memory, so its
size is set by rows, not by bytes.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exprflow.functions.columns import clean_id, invalid_count_reason, is_valid_count

COUNT_COLUMNS = ["series_id", "sample_id", "gene_id", "raw_count", "loaded_at", "batch_seq"]
#: The cleaned sample id, by which the rows are dealt to partitions.
SAMPLE_KEY = "sample_key"
#: Rows of a partition, on average. All steps on them together take about 0.7 GB of a task's memory.
PARTITION_ROWS = 1_000_000


def by_sample(counts: DataFrame, buckets: int | None = None) -> DataFrame:
    """The counts with their ``sample_key``, all rows of a sample in one partition.

    The rows are counted first, which for a stored table takes only the files' footers.
    With ``buckets``, see :func:`dealt`.
    """
    return dealt(counts.withColumn(SAMPLE_KEY, clean_id("sample_id")), SAMPLE_KEY, counts.count(), buckets)


def dealt(df: DataFrame, key: str, rows: int, buckets: int | None = None) -> DataFrame:
    """``df``, which has about ``rows`` rows, with all rows of a key in one partition.

    With ``buckets``, the number of partitions is a multiple of it. All keys of a partition then
    have the same ``hash(key) % buckets``, so a table stored in such buckets needs no further shuffle.
    """
    if buckets:
        return df.repartition(buckets * max(1, math.ceil(rows / (buckets * PARTITION_ROWS))), key)
    if rows <= PARTITION_ROWS:
        return df.repartition(key)
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(cores, math.ceil(rows / PARTITION_ROWS)), key)


def valid_counts(counts: DataFrame) -> DataFrame:
    """Distinct count rows whose count is present, finite and not negative.

    Zeros stay (a zero is a measurement) and NULL gene ids stay; every value is
    carried unchanged. Further columns are compared too. Rows dealt :func:`by_sample`
    stay where they are.
    """
    return counts.where(is_valid_count("raw_count")).dropDuplicates()


def invalid_counts(counts: DataFrame) -> DataFrame:
    """Distinct unusable count rows with the reason and the number of copies.

    Grouping on the raw columns treats NaN as equal to NaN, as Spark
    normalizes floating keys before hashing.
    """
    bad = counts.where(~is_valid_count("raw_count"))
    return (
        bad.groupBy(*COUNT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .select(*COUNT_COLUMNS, invalid_count_reason("raw_count").alias("reason"), "n_copies")
    )
