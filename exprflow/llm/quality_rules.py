"""Quality classifier: a sparse ensemble of rules over text statistics.

Shallow trees are grown on labelled documents, and every path of a tree becomes
a rule, a conjunction of thresholds. Lasso logistic regression weighs the rules
and drops most of them. The rest compile into one Spark column expression.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exprflow.llm.common import stored

#: Labelled documents to learn from, trees and their depth, and the lasso's strength.
TRAINING_DOCS, TREES, DEPTH, LASSO, SEED = 20_000, 16, 4, 0.001, 7
#: A document is predicted good from this score on.
GOOD = 0.3

STATISTICS = ("chars", "words", "word_length", "distinct_words", "distinct_lines", "line_words",
              "upper", "digits", "symbols", "marks", "stops", "common_words")
#: Frequent function words of the corpus's languages.
FUNCTION_WORDS = ("the", "of", "and", "to", "in", "is", "a", "that", "was", "for", "de", "la", "que",
                  "el", "en", "y", "los", "le", "les", "des", "et", "un", "une", "der", "die", "das",
                  "und", "ist", "mit", "von", "zu", "ein")


def text_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, statistics): shares and counts over every whole text; null counts as empty."""
    text = F.coalesce("text", F.lit(""))
    space = F.split(F.trim(text), r"[\x20\x09-\x0D]+")
    rows = docs.select("doc_id", text.alias("text"), space.alias("w"), F.split(text, "\n").alias("l"))
    n = F.greatest(F.length("text"), F.lit(1)).cast("double")
    words = F.size("w").cast("double")

    def share(pattern: str) -> Column:
        return F.regexp_count("text", F.lit(pattern)) / n

    lower = F.transform("w", F.lower)
    return rows.select(
        "doc_id", F.log1p(F.length("text")).alias("chars"), F.log1p(words).alias("words"),
        (n / words).alias("word_length"), (F.size(F.array_distinct("w")) / words).alias("distinct_words"),
        (F.size(F.array_distinct("l")) / F.size("l")).alias("distinct_lines"),
        F.log1p(words / F.size("l")).alias("line_words"),
        share("[A-Z]").alias("upper"), share("[0-9]").alias("digits"),
        share(r"[#$%&*|<>{}\[\]\\^~=_+/@]").alias("symbols"), share(r"[!?;:()\"]").alias("marks"),
        share(r"[.,]").alias("stops"),
        (F.size(F.filter(lower, lambda w: w.isin(*FUNCTION_WORDS))) / words).alias("common_words"))


@dataclass(frozen=True)
class Rule:
    """A conjunction of (statistic, is above, threshold), with its weight."""

    conditions: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0

    def column(self) -> Column:
        out = F.lit(True)
        for name, above, threshold in self.conditions:
            out = out & (F.col(name) > threshold if above else F.col(name) <= threshold)
        return out


def tree_rules(tree: str) -> list[Rule]:
    """Every path from the root of a printed decision tree to one of its inner or leaf nodes."""
    rules, path = [], []
    for line in tree.splitlines():
        found = re.match(r"( *)(If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            depth = len(path) if found[2] == "If" else next(
                i for i, (indent, _) in enumerate(path) if indent == len(found[1]))
            path = path[:depth] if found[2] == "Else" else [p for p in path if p[0] < len(found[1])]
            path.append((len(found[1]), (STATISTICS[int(found[3])], found[4] == ">", float(found[5]))))
            rules.append(Rule(tuple(c for _, c in path)))
    return rules


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules and an intercept; ``score`` is a logistic column over the statistics."""

    intercept: float
    rules: tuple[Rule, ...]

    def score(self) -> Column:
        total = F.lit(self.intercept)
        for rule in self.rules:
            total = total + F.when(rule.column(), rule.weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def train_quality_rules(docs: DataFrame, labels: DataFrame, usable: Column | None = None,
                        training_docs: int = TRAINING_DOCS) -> RuleModel:
    """Learn ``labels.quality`` from about ``training_docs`` documents that have one.

    ``usable`` is a condition on ``doc_id``. With labels of one value only, or
    none, the model scores every text alike.
    """
    known = labels.where("quality is not null and doc_id is not null")
    known = known.where(usable) if usable is not None else known
    known = stored(known.groupBy("doc_id").agg(F.max("quality").cast("double").alias("label")), "labels")
    every = max(1.0, known.count() / training_docs)
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < (1 << 20) / every)
    # At most about training_docs narrow rows, so their broadcast is bounded.
    rows = text_statistics(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id", "left_semi"))
    rows = stored(rows.join(F.broadcast(known), "doc_id").drop("doc_id").repartition(4), "statistics")
    values = {r[0]: r[1] for r in rows.groupBy("label").count().collect()}
    if len(values) < 2:
        share = (values.get(1.0, 0) + 1) / (sum(values.values()) + 2)
        return RuleModel(math.log(share / (1 - share)), ())
    vectors = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(rows)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED,
                                    featureSubsetStrategy="onethird").fit(vectors)
    rules = list(dict.fromkeys(r for t in forest.trees for r in tree_rules(t.toDebugString)))
    fired = rows.select("label", *(r.column().cast("double").alias(f"r{i}") for i, r in enumerate(rules)))
    fired = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))],
                            outputCol="features").transform(fired).select("label", "features")
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=LASSO, maxIter=60,
                               standardization=False).fit(fired)
    kept = [Rule(r.conditions, float(w)) for r, w in zip(rules, lasso.coefficients.toArray()) if abs(w) > 1e-6]
    return RuleModel(float(lasso.intercept), tuple(kept))


def score_quality(docs: DataFrame, model: RuleModel) -> DataFrame:
    """(doc_id, score, predicted) of every whole text, empty and null ones too.

    Repeated rows stay, further columns are ignored, and an empty table gives an
    empty result.
    """
    scored = text_statistics(docs).select("doc_id", model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
