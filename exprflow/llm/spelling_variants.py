"""Words that differ by one letter, and the common spelling behind each rare one.

A word cut at any place is a pair of trie nodes: its prefix in the trie of all
words, and its suffix in the trie of all reversed words. Nodes are numbered by a
hash of their path. Two words that differ in one letter share the pair that skips
this letter. A word that lacks one letter of another has, where the letter is
missing, the pair with which the other skips it. So all neighbours meet by equal
pairs of numbers. Words that share a pair differ in one place only, which bounds
each group by the number of letters there are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exprflow.llm.common import ascii_lower, stored

LETTERS = "[A-Za-zÀ-ÿ]+"
#: Letters whose pairs one task writes at once; a single longer word goes alone.
SLICE_LETTERS = 500_000
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def document_words(docs: DataFrame) -> DataFrame:
    """Every run of letters of every text, with A-Z in lower case: (doc_id, word).

    Null texts have none. A word that repeats gives a row each time.
    """
    runs = F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))
    each = docs.select("doc_id", F.explode(runs).alias("run"))
    return each.select("doc_id", ascii_lower(F.col("run")).alias("word"))


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


def _node_pairs(words: list[str], ids: np.ndarray) -> pa.RecordBatch:
    """All pairs of trie nodes of the words, with one letter skipped and with none.

    ``drops`` marks the skips that stand for a dropped letter: of equal letters in
    a row only the last, since dropping any of them gives the same word.
    """
    sizes = np.array([len(w) for w in words])
    letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    owner = np.repeat(np.arange(len(words)), sizes)
    at = np.arange(len(letters)) - starts[owner]
    powers = np.cumprod(np.full(sizes.max(), _STEP))
    value = _mixed(letters.astype(np.uint64) + _STEP)
    paths = []
    for place in (at, sizes[owner] - 1 - at):
        paths.append(np.concatenate([np.zeros(1, np.uint64), np.cumsum(value * powers[place])]))
    forward, backward = paths

    def nodes(word: np.ndarray, prefix: np.ndarray, suffix: np.ndarray) -> tuple[np.ndarray, ...]:
        """Numbers of the nodes of the first ``prefix`` letters and of those from ``suffix`` on."""
        left = forward[starts[word] + prefix] - forward[starts[word]]
        right = backward[starts[word + 1]] - backward[starts[word] + suffix]
        return (_mixed(left + prefix.astype(np.uint64) * _MIX[0]),
                _mixed(right + (sizes[word] - suffix).astype(np.uint64) * _MIX[1]))

    everywhere = np.repeat(np.arange(len(words)), sizes + 1)
    gap = np.arange(len(everywhere)) - np.repeat(starts[:-1] + np.arange(len(words)), sizes + 1)
    following = np.append(letters[1:], 0)
    last = (at + 1 == sizes[owner]) | (letters != following)
    skipped, whole = nodes(owner, at, at + 1), nodes(everywhere, gap, gap)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([skipped[k], whole[k]]).view(np.int64)) for k in (0, 1)]
        + [pa.array(ids[np.concatenate([owner, everywhere])]),
           pa.array(np.repeat([True, False], [len(owner), len(everywhere)])),
           pa.array(np.concatenate([last, np.zeros(len(everywhere), bool)]))],
        names=["prefix", "suffix", "id", "skips", "drops"])


def _pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, ids = batch.column("word").to_pylist(), batch.column("id").to_numpy()
        ends = np.cumsum([len(w) for w in words]) // SLICE_LETTERS
        cuts = np.flatnonzero(np.diff(ends)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(words)]):
            if a < b:
                yield _node_pairs(words[a:b], ids[a:b])


def _neighbours(words: DataFrame) -> DataFrame:
    """Per word id the number of near words and the greatest id among them: (id, n_near, best).

    Every near word is met in exactly one pair, so counts add up.
    """
    pairs = words.select("word", "id").mapInArrow(
        _pairs, "prefix long, suffix long, id long, skips boolean, drops boolean")
    group = Window.partitionBy("prefix", "suffix")
    ordered = group.orderBy("skips", "id")
    whole = F.max(F.when(~F.col("skips"), F.col("id"))).over(group)
    met = pairs.select(
        "id", "skips", "drops", whole.alias("whole"),
        F.count_if("skips").over(group).alias("n_skips"), F.count_if("drops").over(group).alias("n_drops"),
        F.max(F.when(F.col("skips"), F.col("id"))).over(group).alias("top"),
        F.max(F.when(F.col("drops"), F.col("id"))).over(group).alias("top_drop"),
        F.when(F.lag("skips").over(ordered), F.lag("id").over(ordered)).alias("before"))
    shorter = F.when(F.col("drops"), F.col("whole"))
    other = F.when(F.col("top") != F.col("id"), F.col("top")).otherwise(F.col("before"))
    near = (F.when(F.col("skips"), F.col("n_skips") - 1 + F.when(shorter.isNotNull(), 1).otherwise(0))
            .otherwise(F.col("n_drops")))
    best = F.when(F.col("skips"), F.greatest(other, shorter)).otherwise(F.col("top_drop"))
    return (met.select("id", near.alias("near"), best.alias("best")).where("near > 0")
            .groupBy("id").agg(F.sum("near").alias("n_near"), F.max("best").alias("best")))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow every word's form to the last one: (id, root).

    Each turn doubles the steps taken. A form is at least ``ratio`` times as
    frequent as its word, so chains are short.
    """
    now = stored(forms.select("id", F.col("form_id").alias("root")), "roots")
    while True:
        ahead = now.select(F.col("id").alias("root"), F.col("root").alias("next"))
        moved = stored(now.join(ahead, "root", "left")
                       .select("id", F.coalesce("next", "root").alias("root"),
                               F.col("next").isNotNull().alias("moved")), "roots")
        now = moved.drop("moved")
        if not moved.where("moved").head(1):
            return now


def spelling_variants(occurrences: DataFrame, least_chars: int = 5, least_count: int = 3,
                      ratio: int = 2) -> DataFrame:
    """Group words with their more frequent spellings.

    ``occurrences`` has a ``word`` per row; null words and further columns are
    ignored. Words of at least ``least_chars`` characters that occur at least
    ``least_count`` times take part. Two are near if one inserted, deleted or
    replaced character turns one into the other.

    Returns ``word``, its count ``n``, the number of near words ``n_near``, and
    ``form``: the near word with the largest count (ties: the first in code-point
    order), if that count ``form_n`` is at least ``ratio`` (2 or more) times
    ``n``, else null. ``root`` is the word reached by following forms to the
    last. No words give an empty table.
    """
    if ratio < 2:
        raise ValueError("a form must be at least twice as frequent as its word")
    counts = (occurrences.where(F.length("word") >= least_chars).groupBy("word")
              .agg(F.count("*").alias("n")).where(F.col("n") >= least_count))
    # Ids ascend by count and then against code-point order, so the greatest id is the best form.
    words = stored(stored(counts, "words").orderBy("n", F.desc("word"))
                   .withColumn("id", F.monotonically_increasing_id()), "words")
    near = stored(_neighbours(words), "near-words")
    best = words.select(F.col("id").alias("best"), F.col("n").alias("form_n"))
    forms = stored(near.join(best, "best").join(words.select("id", "n"), "id")
                   .where(F.col("form_n") >= ratio * F.col("n"))
                   .select("id", F.col("best").alias("form_id"), "form_n"), "forms")
    named = lambda key, name: words.select(F.col("id").alias(key), F.col("word").alias(name))
    linked = (forms.join(_roots(forms).withColumnRenamed("root", "root_id"), "id")
              .join(named("form_id", "form"), "form_id").join(named("root_id", "root"), "root_id"))
    return (words.join(near.select("id", "n_near"), "id", "left")
            .join(linked.select("id", "form", "form_n", "root"), "id", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))
