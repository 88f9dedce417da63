"""Operators on documents against brute-force versions, on small rows built here."""

import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from exprflow.llm import (decontamination, exact_dedup, language_id, ngram_jaccard, personal_data,
                          piece_tokens, quality_rules, secret_scan)

# "kept", "found" and "base" clash with names that the operators use.
SCHEMA = "doc_id long, text string, lang string, kept string, found int, base string"


def table(spark, texts, lang="en"):
    return spark.createDataFrame([(i, t, lang, "x", None, None) for i, t in enumerate(texts)], SCHEMA)


ODD = [None, "", " ", "\n\t", "a", "a", "É", "word " * 30_000, "x" * 100_000, "1" * 20_000, "@" * 500,
       "ﬁ ▁ a\x00b 　", "=" * 60, None]


def piece_model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


OPERATORS = {
    "near duplicates": ngram_jaccard.near_duplicates,
    "exact duplicates": exact_dedup.exact_duplicates,
    "tokens": lambda d: piece_tokens.encode_documents(d, piece_model()),
    "language": lambda d: language_id.predict_language(d, language_id.train_language_model(d)),
    "secrets": secret_scan.find_secrets,
    "personal data": personal_data.find_personal_data,
    "quality": lambda d: quality_rules.score_quality(d, quality_rules.RuleModel(0.0, ())),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_empty_tables_give_one_row_per_document(spark, name):
    docs = table(spark, ODD)
    docs = docs.withColumn("doc_id", F.when(F.col("doc_id") == 13, None).otherwise(F.col("doc_id")))
    assert len(OPERATORS[name](docs).collect()) == len(ODD)
    assert OPERATORS[name](docs.limit(0)).collect() == []


def test_exact_duplicates_keep_the_longest_then_first(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "TASK_BYTES", 3_000)
    monkeypatch.setattr(exact_dedup, "OWNER_BYTES", 2_000)
    rng = random.Random(1)
    texts = [None, "", " "] + ["".join(rng.choices("ab é\n", k=rng.randint(1, 9))) for _ in range(600)]
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i))
    expected = {i: (min(g)[1], len(g), hashlib.sha256(k.encode()).hexdigest())
                for k, g in groups.items() for _, i in g}
    for r in exact_dedup.exact_duplicates(table(spark, texts)).collect():
        assert (r.keep_id, r.group_size, r.text_sha256) == expected[r.doc_id]
        assert r.kept == (r.keep_id == r.doc_id)


@pytest.mark.parametrize("start", [b"", b"<html><head>" * 40])
def test_trie_spills_subtrees_and_keeps_every_string(start):
    trie, rng, expected, largest = exact_dedup.PatriciaTrie(5_000), random.Random(2), {}, 0
    for i in range(6_000):
        key = start + bytes(rng.choices(b"abc", k=rng.randint(0, 9)))
        expected[key] = expected.get(key, 0) + 1
        trie.hold(key, (1, len(key), i))
        largest = max(largest, trie.size)
    nodes = [n for _, n in trie._under(trie.root, b"")]
    assert largest <= trie.limit and sum(n.file is not None for n in nodes) > 1
    found = list(trie.entries())
    assert len(found) == len(expected) and {k: g[0] for k, g in found} == expected


def test_texts_that_begin_alike_share_a_branch():
    trie, start = exact_dedup.PatriciaTrie(1 << 20), b"the same long beginning " * 100
    for i in range(50):
        trie.insert(start + b"%02d" % i, (1, 1, i))
    assert trie.size < 2 * len(start) + 100 * exact_dedup.NODE_BYTES
    [only] = trie.root.children.values()
    assert only.label == start


def test_tokens_equal_those_of_the_library(spark):
    import sentencepiece
    whole = sentencepiece.SentencePieceProcessor(model_file=piece_model())
    texts = [*ODD, "  two  spaces\n and ▁▁ marks ", "Añb12 ćx 😀 end "]
    for r in piece_tokens.encode_documents(table(spark, texts), piece_model()).collect():
        ids = whole.encode(texts[r.doc_id] or "")
        assert r.ids == ids and r.decoded == whole.decode(ids)


def test_language_of_held_out_texts(spark):
    rng = random.Random(3)
    parts = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "ung", "ver"]}
    def text(lang):
        return " ".join("".join(rng.choices(parts[lang], k=rng.randint(1, 4))) for _ in range(12))
    rows = [(i, text("ab"[i % 2] * 2), "ab"[i % 2] * 2) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train_language_model(docs, usable=F.col("doc_id") < 200)
    odd = spark.createDataFrame([(-1, None, "aa"), (-2, "12 !?", "aa")], docs.schema)
    got = {r.doc_id: r for r in language_id.predict_language(docs.union(odd), model).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows if i >= 200)
    assert got[-1].lang_pred == got[-2].lang_pred == "und" and got[-1].score == 0
    assert all(0 <= r.score <= 1 for r in got.values())


# The credentials below are made up for the test.
SECRETS = ['Password = "abcdef.ghijkl"', "token: short token=abcdefghijklmnop", "AKIAABCDEFGHIJKLMN", "AKIASHORT",
           "0123456789abcdef0", "é api_key='A1b2C3d4E5f6' api-key=abcdefghijklmnop", "secret:secret:abcdefghijklmnop"]


def test_secret_spans_equal_python_patterns(spark):
    texts = [*SECRETS, " ".join(SECRETS), *ODD]
    for r in secret_scan.find_secrets(table(spark, texts)).collect():
        t, spans = texts[r.doc_id] or "", []
        for m in re.finditer(r"(?ai:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", t):
            if len(m[2]) >= 12:
                spans.append((m.start(), 0, "assign", m.end()))
        spans += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", t) if len(m[0]) >= 18]
        spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", t) if len(m[0]) >= 16]
        got = [(s.start, secret_scan.KINDS.index(s.kind), s.kind, s.end) for s in r.found if s.kind != "entropy"]
        assert got == sorted(spans)


def test_entropy_windows_find_random_strings_but_not_allowed_ones(spark):
    # Made-up keys, and strings on the allow-list.
    texts = ["key qZ8vT2mK9xW4bN7cR1yP5 end", "id 123e4567-e89b-42d3-a456-426614174000", "zzzzzzzzzzzzzzzzzzzzzzzz1",
             "Averylongwordwithoutanydigits", "EXAMPLEqZ8vT2mK9xW4bN7cR1yP5"]
    found = {r.doc_id: [s.kind for s in r.found] for r in secret_scan.find_secrets(table(spark, texts)).collect()}
    assert found == {0: ["entropy"], 1: [], 2: [], 3: [], 4: []}


def test_nearly_all_random_keys_are_found_and_joined_words_are_not(spark):
    # Made-up keys of random characters.
    rng, letters = random.Random(5), "abcdefghijklmnopqrstuvwxyz"
    for chars in (letters + "0123456789", letters + letters.upper() + "0123456789",
                  letters + letters.upper() + "0123456789+/"):
        for size in (12, 16, 20, 24):
            keys = ["".join(rng.choices(chars, k=size)) for _ in range(600)]
            keys = [k for k in keys if re.search("[0-9]", k)][:400]
            found = secret_scan.find_secrets(table(spark, keys)).where(F.size("found") > 0).count()
            assert found >= 0.97 * len(keys), (chars, size)
    texts = ["see section-12/page", "on 2024-01-15T10-30", "internationalisation", "aaaa1111aaaa1111"]
    assert secret_scan.find_secrets(table(spark, texts)).where("exists(found, s -> s.kind = 'entropy')").count() == 0


def test_window_entropy_equals_a_full_count(spark):
    from math import log2
    value = "aab7Zk29xQpLm3Rt5vW8yB1cD4fG6hJaaaaaaaab"
    windows = [value[i : i + 20] for i in range(len(value) - 19)]
    expected = max(-sum(w.count(c) / 20 * log2(w.count(c) / 20) for c in set(w)) for w in windows)
    got = spark.range(1).select(secret_scan.window_entropy(F.lit(value))).first()[0]
    assert got == pytest.approx(expected)


# Made-up addresses, card numbers and phones.
PERSONAL = ["mail a.b+c@ex-ample.co.uk, x@y", "a@b@c.de a@b.c@d.e @x.y", "1.2.3.4.5 999.1.1.1 1.2.3.256 10.0.0.255.",
            "4111 1111 1111 1111 and 4111-1111-1111-1112", "call +1 (017) 555-7713 or +12 34", "+1234567890123456"]


def test_personal_data_spans_equal_plain_patterns():
    for t in [*PERSONAL, " ".join(PERSONAL), *(o or "" for o in ODD if o != "1" * 20_000)]:
        spans = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", t)]
        spans += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", t)
                  if all(int(x) <= 255 for x in m[0].split("."))]
        for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", t):
            digits = [int(c) for c in m[0] if c.isdigit()][::-1]
            total = sum(digits[::2]) + sum(sum(divmod(2 * c, 10)) for c in digits[1::2])
            if 13 <= len(digits) <= 19 and total % 10 == 0:
                spans.append(("card", *m.span()))
        spans += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", t)
                  if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
        assert personal_data.base_spans(t) == spans


def test_contexts_give_unknown_identifiers_away(spark):
    # Made-up contact lines: the last one's number has no known form.
    texts = [f"Please call +1 (017) 555-{1000 + i} today" for i in range(60)] + ["Please call 0175551234 today",
                                                                                "It was 0175551234 then"]
    got = {r.doc_id: r.added for r in personal_data.find_personal_data(table(spark, texts)).collect()}
    assert [(s.start, s.end) for s in got[60]] == [(12, 22)] and not got[61] and not got[0]


def test_contexts_with_many_unknown_identifiers_count_but_not_those_of_dates(spark):
    # Made-up contact lines: half of the first context's numbers have no known form.
    texts = [f"Please call +1 (017) 555-{1000 + i} today" for i in range(20)]
    texts += [f"Please call 01755{51000 + i} today" for i in range(20)]
    texts += [f"Last seen +1 (018) 555-{1000 + i} there" for i in range(8)]
    texts += [f"Last seen 2024-03-{10 + i} there" for i in range(8)] + ["Last seen 0185551234 there"]
    texts += ["Please call 2024-03-01 today"]
    got = {r.doc_id for r in personal_data.find_personal_data(table(spark, texts)).collect() if r.added}
    assert got == set(range(20, 40))


def test_quality_rules_learn_from_statistics(spark):
    rng = random.Random(4)
    words = ["plain", "words", "of", "the", "text", "and", "more"]
    rows = [(i, " ".join(w + ("###" if i % 4 == 0 else "") for w in rng.choices(words, k=30))) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality"))
    model = quality_rules.train_quality_rules(docs, labels, usable=F.col("doc_id") < 300)
    got = quality_rules.score_quality(docs, model).where("doc_id >= 300").collect()
    assert all(r.predicted == int(r.doc_id % 4 != 0) for r in got)
    assert quality_rules.train_quality_rules(docs, labels.limit(0)).rules == ()


def test_leaks_of_numbers_short_items_and_unspaced_scripts(spark):
    numbers = "Add 12 kg, 7 kg, 19 m, 4 m, 88 s, 3 s, 51 g and 6 g."
    few = "sum 3 4 5 6 of these four small numbers 7 8 9"
    items = spark.createDataFrame([(1, numbers), (2, "Who wrote Faust?"), (3, "水的化学式是什么"), (4, few)],
                                  "item_id long, text string")
    texts = [f"Before it. {numbers} After it.", "They asked: who wrote Faust? Nobody knew.", "Who wrote Hamlet?",
             "请问水的化学式是什么呢", *("word " * i + few + " end" for i in range(5))]
    got = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(table(spark, texts), items).collect()}
    assert got == {(0, 1), (1, 2), (3, 3), *((i, 4) for i in range(4, 9))}


QUESTION = "Tom has 5 apples and gives 2 of them to Ann. How many apples does Tom have left after 3 days at home?"


def test_leaks_verbatim_and_with_other_values(spark):
    items = spark.createDataFrame([(1, QUESTION), (2, None), (3, "too short"), (None, QUESTION)], "item_id long, text string")
    other = QUESTION.replace("Tom", "Bob").replace("Ann", "Eve").replace("5", "17").replace("2", "4")
    mixed = other.replace("does Bob", "does Eve")
    texts = [f"Before it. {QUESTION} After it.", QUESTION.upper(), f"Before. {other}", f"Before. {mixed}",
             "Tom has 5 apples and gives nothing away.", None, "", "filler words only " * 5_000]
    docs = table(spark, texts)
    got = {r.doc_id: r.changed for r in decontamination.find_leaks(docs, items).where("n_words > 15").collect()}
    # Two names may become one; the rule is only that one name doesn't become two.
    assert got == {0: False, 1: False, 2: True, 3: True}
    kept = decontamination.without_leaks(docs, items)
    assert kept.columns == docs.columns and {5, 6, 7} <= {r.doc_id for r in kept.collect()}
    assert decontamination.find_leaks(docs.limit(0), items).count() == 0
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0


def test_equal_values_must_stay_equal_within_a_leak(spark):
    first, last = "a box holds 5 red balls and 2 blue balls", "so how many balls of the 5 red ones are left over in there"
    items = spark.createDataFrame([(1, f"{first} {last}")], "item_id long, text string")
    texts = [f"{first} {last}".replace("5", "4").replace("2", "4"), f"{first} {last.replace('5', '6')}",
             f"{first.replace('5', '7')} so how many balls of the 8 red"]
    got = {r.doc_id: (r.n_words, r.changed) for r in decontamination.find_leaks(table(spark, texts), items).collect()}
    # The second has one of two equal numbers altered; the run after the first of them counts.
    assert got == {0: (24, True), 1: (20, True), 2: (16, True)}


def test_number_signs_are_no_letters_and_whole_words_are_learned(spark):
    docs = spark.createDataFrame([(0, "½ ²", None), (1, "Ⅷ 12 _", None), (2, "the cat", "en"), (3, "die Katze", "de"),
                                  (4, "a" * 150 + "z" * 150, "xx"), (5, "zzz²", None)], "doc_id long, text string, lang string")
    model = language_id.train_language_model(docs)
    got = {r.doc_id: (r.lang_pred, r.score) for r in language_id.predict_language(docs, model).collect()}
    assert got[0] == got[1] == ("und", 0.0)
    assert got[2][0] == "en" and "zzz" in model.scores[3] and got[5][0] != "und"


def test_missing_languages_are_filled_in_and_texts_without_letters_go(spark):
    # "lang_pred", "score" and "doc" clash with names that the operator uses.
    schema = "doc_id long, text string, lang string, lang_pred int, score string, doc string"
    rows = [(1, "the cat and the dog", "en", 1, "a", "b"), (2, "die Katze und der Hund", "de", 2, "a", "b"),
            (3, "the dog", None, 3, "a", None), (3, "the dog", None, 3, "a", None), (None, "der Hund", None, 4, None, "b"),
            (5, "12 34", "en", 5, "a", "b"), (6, None, "en", 6, "a", "b"), (7, "the dog", "de", 7, "a", "b")]
    docs = spark.createDataFrame(rows, schema)
    model = language_id.train_language_model(docs.where("doc_id < 3"))
    got = language_id.label_documents(docs, model)
    assert got.columns == docs.columns
    labelled = [(*r[:2], lang, *r[3:]) for r, lang in zip(rows, ["en", "de", "en", "en", "de", None, None, "de"]) if lang]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(labelled, key=str)
    assert language_id.label_documents(docs.limit(0), model).collect() == []
