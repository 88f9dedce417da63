"""Line deduplication, spelling variants and hard negatives against brute force."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from exprflow.llm import hard_negatives, line_dedup, spelling_variants

SPACES = " \t\n\x0b\f\r"
DOCS = "doc_id long, text string, keep string, at int, n_lines string"


def ascii_lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def key(line):
    return ascii_lower(line.strip(SPACES))


def brute_force_lines(texts, least_docs, keep_first):
    lines = [(t or "").split("\n") for t in texts]
    docs = Counter(k for ls in lines for k in {key(x) for x in ls} if k)
    seen, out = set(), []
    for ls in lines:
        kept = []
        for line in ls:
            k = key(line)
            first = k not in seen
            seen.add(k)
            if docs[k] < least_docs or not k or keep_first and first:
                kept.append(line)
        out.append((len(ls), len(ls) - len(kept), "\n".join(kept)))
    return out


@pytest.mark.parametrize("keep_first", [True, False])
def test_shared_lines_go_from_every_document(spark, keep_first):
    rng = random.Random(3)
    common = ["Share this page", " share THIS page\t", "ÄRGER", "ärger", "", "  ", "x", "©  all rights\r"]
    texts = [None, "", "\n", "\n\n x \n"]
    for _ in range(40):
        own = [f"line {rng.randrange(60)}" for _ in range(rng.randrange(6))]
        picked = own + rng.choices(common, k=rng.randrange(5))
        rng.shuffle(picked)
        texts.append("\n".join(picked))
    long = [f"only here {i}" for i in range(500)]
    for i in range(3, 500, 61):
        long[i] = "x"
    texts += ["\n".join(long), "\n".join(["x"] * 300)]
    docs = spark.createDataFrame([(i, t, "k", 1, "n") for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in
           line_dedup.without_shared_lines(docs, 4, keep_first=keep_first).collect()}
    assert got == dict(enumerate(brute_force_lines(texts, 4, keep_first)))


def test_repeated_rows_and_rows_without_id_keep_their_place(spark):
    rows = [(1, "a\nb", "k", 1, "n")] * 2 + [(None, "a", "k", 1, "n"), (None, "a\nc", "k", 1, "n")]
    out = line_dedup.without_shared_lines(spark.createDataFrame(rows, DOCS), 3, keep_first=False)
    assert sorted((r.doc_id or 0, r.text) for r in out.collect()) == [(0, ""), (0, "c"), (1, "b"), (1, "b")]
    assert line_dedup.without_shared_lines(spark.createDataFrame([], DOCS)).collect() == []


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def brute_force_variants(words):
    counts = {w: n for w, n in Counter(w for w in words if w).items() if len(w) >= 5 and n >= 3}
    out = {}
    for w, n in counts.items():
        around = sorted((v for v in counts if near(v, w)), key=lambda v: (-counts[v], v))
        form = around[0] if around and counts[around[0]] >= 2 * n else None
        out[w] = [form, w, n, len(around), counts[form] if form else None]
    for w, row in out.items():
        while out[row[1]][0]:
            row[1] = out[row[1]][0]
    return {w: tuple(r) for w, r in out.items()}


def test_variants_equal_brute_force(spark):
    rng = random.Random(4)
    words = [None, "", "a", "x" * 20_000, "x" * 20_000, "x" * 20_000, "x" * 19_999] + ["x" * 19_999] * 6
    for _ in range(12):
        word = "".join(rng.choices("abé", k=rng.randint(5, 8)))
        for _ in range(14):
            at = rng.randrange(len(word))
            word = rng.choice([word[:at] + word[at + 1 :], word[:at] + rng.choice("abé") + word[at:],
                               word[:at] + rng.choice("abé") + word[at + 1 :]])
            words += [word] * rng.choice([1, 3, 4, 7, 15, 31])
    rng.shuffle(words)
    table = spark.createDataFrame([(w, "x", 1) for w in words], "word string, root string, n int")
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n)
           for r in spelling_variants.spelling_variants(table).collect()}
    assert got == brute_force_variants(words)
    assert any(r[0] and r[1] != r[0] for r in got.values())
    assert spelling_variants.spelling_variants(table.limit(0)).collect() == []


def test_words_are_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "It's ÉCOLE×2, naïve"), (2, None), (3, "12 !")], "doc_id long, text string")
    found = [tuple(r) for r in spelling_variants.document_words(docs).collect()]
    assert found == [(1, "it"), (1, "s"), (1, "École×"), (1, "naïve")]


def brute_force_negatives(rows, positives=5, negatives=5, percent=80):
    usable = {i: (label, np.array(v)) for i, label, v in rows
              if label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)}
    out = set()
    for a, (label, v) in usable.items():
        if a % 10:
            continue
        ranked = sorted(((-float(v @ u), i, other) for i, (other, u) in usable.items() if i != a))
        for s, p, _ in [r for r in ranked if r[2] == label][:positives]:
            fits = [r for r in ranked if r[2] != label and percent * -s <= 100 * -r[0] <= 100 * -s]
            out |= {(a, p, k + 1, n, -s, -t) for k, (t, n, _) in enumerate(fits[:negatives])}
    return out


VECTORS = "vec_id long, label int, vector array<double>, block string, score string"


@pytest.mark.parametrize("spread", [0.5, 4.0])
def test_negatives_equal_brute_force(spark, monkeypatch, spread):
    """Small blocks and leaves, so that trees have several levels and results are combined."""
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 150)
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 8)
    rng = np.random.default_rng(6)
    centers = rng.normal(size=(4, 5)) * 20
    rows = [(i, int(i % 3), np.floor(centers[rng.integers(4)] + rng.normal(size=5) * spread).tolist())
            for i in range(400)]
    rows += [(400 + i, i % 3, rows[10][2]) for i in range(60)]
    rows += [(500, None, [1.0] * 5), (510, 1, None), (520, 1, [None] * 5), (530, 1, [float("nan")] * 5),
             (540, 2, [float("inf")] * 5), (550, 2, [0.0] * 5)]
    table = spark.createDataFrame([(*r, "b", "s") for r in rows], VECTORS)
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force_negatives(rows)


def test_repeated_and_missing_vectors(spark):
    rows = [(0, 1, [1.0], "b", "s")] * 2 + [(1, 1, [2.0, 0.0], "b", "s")] * 3 + [(2, 2, [2.0], "b", "s")] * 2
    table = spark.createDataFrame(rows, VECTORS)
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") == 0)
    assert [tuple(r) for r in found.collect()] == [(0, 1, 1, 2, 2.0, 2.0)]
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.lit(True)).collect() == []
