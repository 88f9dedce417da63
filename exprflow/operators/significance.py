"""Whether a gene's tumor-normal difference is more than chance, and whether studies agree on it.

Both results hold one row per gene. The facts are only ever aggregated, by gene or
by study and gene.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exprflow.functions.columns import fold_change
from exprflow.functions.statistics import student_t_p_value
from exprflow.operators.conditions import condition_flags

TEST_COLUMNS = ["gene_id", "n_tumor_samples", "n_normal_samples", "log2_fold_change", "t_statistic",
                "degrees_of_freedom", "p_value", "q_value"]


def adjusted_p_values(tests: DataFrame) -> DataFrame:
    """Add ``q_value``: the Benjamini-Hochberg adjustment of ``p_value`` over all rows that have one.

    ``tests`` has one row per gene, which bounds the two windows over all rows.
    """
    ranked = Window.orderBy("p_value")
    from_largest = Window.orderBy(F.desc("p_value")).rangeBetween(Window.unboundedPreceding,
                                                                 Window.currentRow)
    known = (tests.where(F.col("p_value").isNotNull())
             .withColumn("_rank", F.row_number().over(ranked))
             .withColumn("_all", F.count("*").over(Window.partitionBy())))
    q = F.min(F.col("p_value") * F.col("_all") / F.col("_rank")).over(from_largest)
    adjusted = known.withColumn("q_value", F.least(F.greatest(q, "p_value"), F.lit(1.0)))
    missing = tests.where(F.col("p_value").isNull()).withColumn("q_value", F.lit(None).cast("double"))
    return adjusted.drop("_rank", "_all").unionByName(missing)


def differential_tests(expression: DataFrame, conditions: DataFrame) -> DataFrame:
    """Welch's two-sided t-test of ``log2_tpm_plus1``, tumor against normal, for every gene.

    ``expression`` has one row per (gene, sample). Genes seen in both conditions
    get a row. The test's columns are NULL where a condition has a single sample
    or where neither varies.
    """
    rows = expression.join(condition_flags(conditions), on="sample_id")
    value = F.col("log2_tpm_plus1")
    sides = []
    for side in ("tumor", "normal"):
        own = F.when(F.col(f"is_{side}"), value)
        sides += [F.count(own).alias(f"n_{side}_samples"), F.avg(own).alias(f"mean_log2tpm_{side}"),
                  F.var_samp(own).alias(f"_var_{side}")]
    n_t, n_n = F.col("n_tumor_samples"), F.col("n_normal_samples")
    both = rows.groupBy("gene_id").agg(*sides).where((n_t > 0) & (n_n > 0))
    testable = (n_t > 1) & (n_n > 1) & ((F.col("_var_tumor") > 0) | (F.col("_var_normal") > 0))
    errors = (both.withColumn("log2_fold_change", fold_change())
              .withColumn("_t", F.when(testable, F.col("_var_tumor") / n_t))
              .withColumn("_n", F.when(testable, F.col("_var_normal") / n_n)))
    t, n = F.col("_t"), F.col("_n")
    degrees = (t + n) * (t + n) / (t * t / (n_t - 1) + n * n / (n_n - 1))
    tested = (errors.withColumn("t_statistic", F.when(testable, F.col("log2_fold_change") / F.sqrt(t + n)))
              .withColumn("degrees_of_freedom", F.when(testable, degrees)))
    p = student_t_p_value(F.col("t_statistic"), F.col("degrees_of_freedom"))
    return adjusted_p_values(tested.withColumn("p_value", p)).select(*TEST_COLUMNS)


def study_changes(expression: DataFrame, sample_series: DataFrame, conditions: DataFrame) -> DataFrame:
    """Both conditions' means and the fold change of every gene within every study that has both.

    ``sample_series`` has one row per (sample, study); a sample counts in each of
    its studies.
    """
    rows = (expression.join(sample_series, on="sample_id")
            .join(condition_flags(conditions), on="sample_id"))
    t, n = F.col("is_tumor"), F.col("is_normal")
    return (rows.groupBy("series_id", "gene_id").agg(
        F.avg(F.when(t, F.col("log2_tpm_plus1"))).alias("mean_log2tpm_tumor"),
        F.avg(F.when(n, F.col("log2_tpm_plus1"))).alias("mean_log2tpm_normal"),
        F.count(F.when(t, F.lit(1))).alias("n_tumor_samples"),
        F.count(F.when(n, F.lit(1))).alias("n_normal_samples"))
        .where((F.col("n_tumor_samples") > 0) & (F.col("n_normal_samples") > 0))
        .withColumn("log2_fold_change", fold_change()))


def reproducibility(by_study: DataFrame, pooled: DataFrame, threshold: float = 0.5) -> DataFrame:
    """How many studies see each gene go up or down, and their exact median change.

    Every study has one vote, whatever its size. ``pooled`` has the change over
    all samples together, per gene.
    """
    change = F.col("log2_fold_change")
    votes = by_study.groupBy("gene_id").agg(
        F.count("*").alias("n_series"),
        F.count_if(change > threshold).alias("n_up"),
        F.count_if(change < -threshold).alias("n_down"),
        F.median(change).alias("median_log2_fold_change"))
    return votes.join(pooled.select("gene_id", change.alias("pooled_log2_fold_change")), "gene_id", "left")
