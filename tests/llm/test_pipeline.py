"""The corpus pipeline from documents to tokens, on small tables built here."""

import random

import pytest

import corpus_pipeline
from exprflow.llm import exact_dedup

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = "Tom has 5 apples and gives 2 of them to Ann. How many apples does Tom have left after 3 days at home?"


def prose(seed, n=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 7))) for _ in range(n))


def tables(spark, folder, rows):
    docs = spark.createDataFrame([(i, t, lang, "web", len(t or "")) for i, t, lang in rows], SCHEMA)
    docs.write.parquet(f"{folder}/documents.parquet")
    items = spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string")
    items.write.parquet(f"{folder}/benchmark.parquet")
    return docs


def test_each_stage_drops_its_own_documents_and_keeps_clean_ones(spark, scratch):
    copied, near = prose(1), prose(2)
    rows = [(1, copied, "en"), (2, copied + "\n", "en"), (3, near, "en"), (4, near + " end", "en"),
            (5, f"{prose(3)} {ITEM} {prose(4)}", "en"), (6, None, "en"), (7, "", None), (8, "12 + 30", "en"),
            (9, prose(5), None), (10, prose(6), "en"), (10, prose(6), "en"), (None, prose(7), "en"), (None, copied, "en"),
            (11, "word " * 30_000, "en")]
    tables(spark, scratch, rows)
    got = corpus_pipeline.run(spark, scratch)
    # Of equal texts the longest stays, of near copies the first.
    assert sorted(got.select("doc_id").collect(), key=str) == sorted(
        [(2,), (3,), (9,), (10,), (None,), (11,)], key=str)


def test_stages_keep_the_columns_and_fill_in_languages(spark, scratch):
    docs = tables(spark, scratch, [(1, prose(1), "en"), (2, prose(2), None)])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_after = stage(spark, docs, scratch)
        assert docs_after.columns == docs.columns and docs_after.count() == 2
        docs = docs_after
    assert {r.lang for r in docs.collect()} == {"en"}


def test_an_empty_table_gives_no_tokens(spark, scratch):
    tables(spark, scratch, [])
    assert corpus_pipeline.run(spark, scratch).collect() == []


@pytest.mark.parametrize("copies", [1, 3])
def test_another_text_under_a_repeated_id_stays(spark, copies):
    rows = [(1, "same text"), (9, "same  text"), (9, "its own text"), (None, "its own text"), (None, "no id")] * copies
    docs = spark.createDataFrame([(i, t, "en", "web", 1) for i, t in rows], SCHEMA)
    got = exact_dedup.distinct_documents(docs)
    assert got.columns == docs.columns
    assert sorted(got.select("doc_id", "text").collect(), key=str) == sorted(
        [(9, "same  text"), (9, "its own text"), (None, "no id")], key=str)
