"""Near-duplicate groups against brute-force comparison of every pair."""

import random
import re

import pytest

from exprflow.llm import ngram_jaccard as nj

SCHEMA = "doc_id long, text string, source string, component_id string"


def brute_force(rows, width, percent):
    sets = {}
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words]
        sets[doc_id] = ({tuple(words[i : i + width]) for i in range(len(words) - width + 1)}
                        if len(words) >= width else {tuple(words)} if words else set())
    group = {i: i for i in sets}
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    return {i: (len(sets[i]), group[i]) for i in ids}


def families(seed, n_families=12, copies=14):
    """Texts of many lengths with edited copies around the threshold, and odd ones."""
    rng = random.Random(seed)
    words = [f"w{i}É" if i % 7 == 0 else f"W{i}" for i in range(400)]
    texts = [None, "", " \n\t ", "one", "One", "two words", "Two  words", "x" * 50_000]
    passage = rng.choices(words, k=40)
    for _ in range(n_families):
        base = rng.choices(words, k=rng.choice([4, 9, 15, 30, 60, 200, 700]))
        for _ in range(copies):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 25))):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(rng.choice([" ", "\n"]).join(copy + passage * rng.choice([0, 0, 0, 1])))
    rng.shuffle(texts)
    return [(i * 3, t, "s", "clash") for i, t in enumerate(texts)]


def found(spark, rows, width, percent):
    out = nj.near_duplicates(spark.createDataFrame(rows, SCHEMA), width, percent).collect()
    assert len(out) == len(rows)
    return {r.doc_id: (r.n_shingles, r.component_id) for r in out}


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_groups_equal_brute_force(spark, width, percent):
    rows = families(seed=width)
    assert found(spark, rows, width, percent) == brute_force(rows, width, percent)


def test_regions_cut_by_pivots_and_blocks_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(nj, "REGION_DOCS", 6)
    monkeypatch.setattr(nj, "CUTS", 2)
    rows = families(seed=9, n_families=5, copies=25)
    assert found(spark, rows, 3, 90) == brute_force(rows, 3, 90)


def test_empty_table(spark):
    assert nj.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_similar_sets_share_a_class():
    """Every pair at the threshold meets in a class, at any size."""
    import numpy as np
    rng = np.random.default_rng(5)
    for percent in (80, 90):
        bands = nj._bands(percent)
        for size in [*range(1, 60), 150, 777]:
            base = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
            for _ in range(4):
                new = rng.integers(0, 2**63, len(base), dtype=np.uint64)
                for k in range(len(base)):
                    other = np.unique(np.concatenate([base[k:], new[: rng.integers(0, k + 1)]]))
                    common = len(np.intersect1d(base, other))
                    if not common or 100 * common < percent * len(np.union1d(base, other)):
                        break
                    if len(other) == common == len(base):
                        continue
                    one, two = (nj.class_keys(x, percent, bands) for x in (base, other))
                    assert any(np.intersect1d(one[b], two[b]).size for b in one.keys() & two.keys())


@pytest.mark.parametrize("percent", [80, 90])
def test_links_within_a_region_connect_the_same_sets_as_all_pairs(percent):
    import numpy as np
    rng = np.random.default_rng(percent)
    for n, values in [(1, 5), (2, 1), (30, 9), (50, 40)]:
        sets = [np.unique(rng.integers(0, values, rng.integers(1, 25), dtype=np.uint64)) for _ in range(n)]
        pairs = [(i, j) for i in range(n) for j in range(i + 1, n)
                 if 100 * len(np.intersect1d(sets[i], sets[j])) >= percent * len(np.union1d(sets[i], sets[j]))]
        grouped = []
        for links in (pairs, nj.region_links(sets, percent)):
            group = list(range(n))
            for i, j in links:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
            grouped.append(group)
        assert grouped[0] == grouped[1]


def test_texts_with_only_short_passages_in_common_are_not_compared(spark, monkeypatch):
    rng, compared, cut = random.Random(3), [], nj._cut

    def counted(members, *args):
        compared.append(members.count())
        return cut(members, *args)

    monkeypatch.setattr(nj, "_cut", counted)
    lines = [" ".join(f"line{i}word{j}" for j in range(9)) for i in range(2)]
    rows = [(i, "\n".join([" ".join(f"w{rng.randrange(10**6)}" for _ in range(100)), *lines]), "s", "c")
            for i in range(300)]
    assert all(group == i for i, (_, group) in found(spark, rows, 5, 80).items())
    assert compared[0] < 30
