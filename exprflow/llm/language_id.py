"""Language identification: known words first, then ever shorter character n-grams.

The model holds, for each language, the log frequency of its common words and
of character n-grams. A known word scores by its own frequencies. An unseen
one scores by n-grams: at each position the longest that is known.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Runs of letters. They may hold number signs such as fractions, so a run without any letter is no word.
WORD = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
#: Labelled documents to learn from, and words and n-grams of each order to keep per language.
TRAINING_DOCS, KEPT_WORDS, KEPT_GRAMS, LONGEST = 10_000, 20_000, 5_000, 4
CACHED_WORDS, SLICE = 300_000, 200


def _has_letter(run: str) -> bool:
    return run.isalpha() or any(map(str.isalpha, run))


def _grams(word: str, order: int) -> list[str]:
    padded = f" {word} "
    return [padded[i : i + order] for i in range(len(padded) - order + 1)]


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words (order 0) and character n-grams of each language, counted within a task."""
    words: dict[str, Counter] = {}
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            words.setdefault(lang, Counter()).update(WORD.findall((text or "").lower()))
    for lang, found in words.items():
        counts = Counter({w: n for w, n in found.items() if _has_letter(w)})
        for order in range(LONGEST + 1):
            grams = counts
            if order:
                grams = Counter()
                for word, n in counts.items():
                    for g in _grams(word, order):
                        grams[g] += n
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(grams), pa.string()),
                 pa.array([order] * len(grams), pa.int32()),
                 pa.array(list(grams), pa.string()), pa.array(list(grams.values()), pa.int64())],
                names=["lang", "size", "gram", "n"])


class LanguageModel:
    """Log frequencies per language of words and n-grams, by order."""

    def __init__(self, counts: Iterable[tuple[str, int, str, int]]):
        counts = list(counts)
        self.languages = sorted({c[0] for c in counts})
        totals = Counter()
        for lang, size, _, n in counts:
            totals[lang, size] += n
        kinds = Counter(size for _, size, _, _ in counts)
        at = {lang: i for i, lang in enumerate(self.languages)}
        floor = {size: [math.log(0.5 / (totals[lang, size] + kinds[size])) for lang in self.languages]
                 for size in kinds}
        self.scores: dict[int, dict[str, list[float]]] = {size: {} for size in range(LONGEST + 1)}
        for lang, size, gram, n in counts:
            row = self.scores[size].setdefault(gram, list(floor[size]))
            row[at[lang]] = math.log((n + 0.5) / (totals[lang, size] + kinds[size]))

    def word(self, word: str) -> list[float]:
        """The word's log frequencies, or for an unseen word the mean over its n-grams."""
        known = self.scores[0].get(word)
        if known:
            return known
        padded, rows = f" {word} ", []
        for i in range(len(padded)):
            for size in range(min(LONGEST, len(padded) - i), 0, -1):
                row = self.scores[size].get(padded[i : i + size])
                if row:
                    rows.append(row)
                    break
        return [sum(c) / len(rows) for c in zip(*rows)] if rows else [0.0] * len(self.languages)


def train_language_model(docs: DataFrame, usable: Column | None = None,
                         training_docs: int = TRAINING_DOCS) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of about ``training_docs`` labelled documents.

    ``usable`` says which documents may be learned from. Only the commonest words
    and n-grams of each language reach the driver.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    labelled = labelled.where(usable) if usable is not None else labelled
    every = labelled.count() / training_docs
    if every > 1:
        labelled = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < (1 << 20) / every)
    counts = (labelled.select("lang", "text").mapInArrow(_counted, "lang string, size int, gram string, n long")
              .groupBy("lang", "size", "gram").agg(F.sum("n").alias("n")))
    place = F.row_number().over(Window.partitionBy("lang", "size").orderBy(F.desc("n"), "gram"))
    kept = (counts.where("n > 1 or size = 1").withColumn("place", place)
            .where(F.col("place") <= F.when(F.col("size") == 0, KEPT_WORDS).otherwise(KEPT_GRAMS)))
    return LanguageModel(tuple(r) for r in kept.select("lang", "size", "gram", "n").collect())


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every whole text: (doc_id, lang_pred, score).

    ``score`` is the share of the best language in the model's belief, from 0 to
    1. A text that is null or has no letter is ``und`` with score 0. Only
    ``text`` is used; repeated rows stay; an empty table gives an empty result.
    """
    found = _predicted(docs.select("text", F.struct("doc_id").alias("doc")), model)
    return found.select(F.col("doc.doc_id").cast("long").alias("doc_id"), "lang_pred", "score")


def label_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents that have a text in some language, with a missing ``lang`` filled in.

    Texts that are null or have no letter go. A recorded ``lang`` stays as it is. All
    rows keep their other columns, whatever their names; an empty table gives an
    empty result.
    """
    found = _predicted(docs.select("text", F.struct(*docs.columns).alias("doc")), model)
    filled = F.coalesce("doc.lang", "lang_pred").alias("lang")
    return (found.where(F.col("lang_pred") != UNKNOWN)
            .select(*(filled if c == "lang" else F.col("doc")[c].alias(c) for c in docs.columns)))


def _predicted(rows: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc, lang_pred, score) of rows of (text, doc), whatever ``doc`` holds."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, cached = shared.value, {}
        # Row 0 stands for runs without letters.
        none = np.zeros((1, len(model.languages)))
        rows = none
        languages = pa.array([*model.languages, UNKNOWN], pa.string())
        for batch in batches:
            for start in range(0, len(batch), SLICE):
                part = batch.slice(start, SLICE)
                words = [WORD.findall((t.as_py() or "").lower()) for t in part.column("text")]
                new = set(chain.from_iterable(words)).difference(cached)
                if len(cached) + len(new) > CACHED_WORDS:
                    cached, rows, new = {}, none, set(chain.from_iterable(words))
                known = [w for w in new if _has_letter(w)]
                cached.update(dict.fromkeys(new.difference(known), 0))
                if known:
                    cached.update(zip(known, range(len(rows), len(rows) + len(known))))
                    rows = np.concatenate([rows, [model.word(w) for w in known]])
                best, scores = [], []
                for own in words:
                    at = np.fromiter(map(cached.__getitem__, own), np.int64, count=len(own))
                    at = at[at > 0]
                    if not len(at) or not model.languages:
                        best.append(len(model.languages))
                        scores.append(0.0)
                        continue
                    sums = rows[at].sum(axis=0)
                    best.append(int(sums.argmax()))
                    scores.append(float(1 / np.exp(np.maximum(sums - sums.max(), -700)).sum()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc"), languages.take(pa.array(best, pa.int32())),
                     pa.array(scores, pa.float64())], names=["doc", "lang_pred", "score"])

    schema = T.StructType([rows.schema["doc"], T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    return rows.mapInArrow(run, schema)
