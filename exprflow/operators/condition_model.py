"""Tell tumor from normal samples by their expression.

The model weighs each gene by how far the two conditions lie apart on it. Genes
whose difference could be chance get no weight. Everything it learns is a count, a
sum and a sum of squares per gene and condition, so a sample's own value can be
taken out again: each labelled sample is judged by the model that all others give,
without training one model per sample.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A gene counts by how far its t statistic exceeds this.
LEAST_T = 2.0
#: Added to each gene's deviation, so that nearly constant genes don't decide alone.
LEAST_DEVIATION = 0.1


def recorded_labels(conditions: DataFrame) -> DataFrame:
    """(sample_id, recorded) of the samples with exactly one label."""
    return (conditions.groupBy("sample_id")
            .agg(F.min("condition").alias("recorded"), F.max("condition").alias("_other"))
            .where(F.col("recorded") == F.col("_other")).drop("_other"))


def _without_own(side: str) -> tuple[Column, Column, Column]:
    """Count, mean and sum of squared deviations of one condition's other samples."""
    own = F.when(F.col("recorded") == side, 1).otherwise(0)
    value = F.col("log2_tpm_plus1")
    n = F.col(f"n_{side}") - own
    total = F.col(f"sum_{side}") - own * value
    squares = F.col(f"squares_{side}") - own * value * value
    return n, total / F.nullif(n, F.lit(0)), F.greatest(squares - total * total / F.nullif(n, F.lit(0)), F.lit(0.0))


def predict_conditions(expression: DataFrame, conditions: DataFrame) -> DataFrame:
    """Per sample ``recorded``, ``p_tumor`` and ``predicted`` (TUMOR from 0.5 on).

    ``expression`` has one row per (gene, sample); genes that a sample lacks don't
    count for it. ``p_tumor`` grows with the evidence but isn't a calibrated
    probability. It and ``predicted`` are NULL throughout when a condition has
    fewer than two labelled samples.
    """
    rows = (expression.select("gene_id", "sample_id", "log2_tpm_plus1")
            .join(recorded_labels(conditions), "sample_id", "left"))
    value = F.col("log2_tpm_plus1")
    learned = []
    for side in ("TUMOR", "NORMAL"):
        own = F.when(F.col("recorded") == side, value)
        learned += [F.count(own).alias(f"n_{side}"), F.coalesce(F.sum(own), F.lit(0.0)).alias(f"sum_{side}"),
                    F.coalesce(F.sum(own * own), F.lit(0.0)).alias(f"squares_{side}")]
    genes = rows.groupBy("gene_id").agg(*learned)
    (n_t, mean_t, square_t), (n_n, mean_n, square_n) = _without_own("TUMOR"), _without_own("NORMAL")
    spread = (F.sqrt((square_t + square_n) / F.greatest(n_t + n_n - 2, F.lit(1)))
              + F.lit(LEAST_DEVIATION))
    error = F.sqrt(1 / F.nullif(n_t, F.lit(0)) + 1 / F.nullif(n_n, F.lit(0)))
    t = (mean_t - mean_n) / (spread * error)
    weight = F.signum(t) * F.greatest(F.abs(t) - LEAST_T, F.lit(0.0)) * error
    judged = rows.join(genes, "gene_id").select(
        "sample_id", "recorded", weight.alias("weight"),
        ((value - (mean_t + mean_n) / 2) / spread).alias("away"))
    per_sample = judged.groupBy("sample_id").agg(
        F.first("recorded", ignorenulls=True).alias("recorded"),
        F.sum(F.col("weight") * F.col("away")).alias("score"),
        F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("size"))
    labelled = per_sample.select(F.least(F.count_if(F.col("recorded") == "TUMOR"),
                                         F.count_if(F.col("recorded") == "NORMAL"))).scalar()
    evidence = F.coalesce(F.col("score") / F.nullif("size", F.lit(0.0)), F.lit(0.0))
    p = F.when(labelled >= 2, 1 / (1 + F.exp(-evidence)))
    return (per_sample.withColumn("p_tumor", p)
            .select("sample_id", "recorded", "p_tumor",
                    F.when(F.col("p_tumor") >= 0.5, "TUMOR").when(F.col("p_tumor") < 0.5, "NORMAL")
                    .alias("predicted")))
