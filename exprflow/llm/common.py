"""Helpers that several corpus operators share: stored steps, checked broadcasts, components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exprflow.sources.tables import new_work_dir

#: Rows of one or two longs that may be broadcast; beyond it the join shuffles.
BROADCAST_ROWS = 1_000_000
#: White space that separates words, as a regular-expression class body.
SPACE = r"\x20\x09-\x0D"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A capital letter beyond A-Z.
OTHER_CAPITAL = r"[\p{IsUppercase}\p{Lt}&&[^\x00-\x7F]]"


def ascii_lower(text: Column) -> Column:
    """The text with A-Z, and no other letters, in lower case.

    ``translate`` does that for any text, but takes many times as long as ``lower``.
    """
    plain = (F.length(text) == F.octet_length(text)) | ~text.rlike(OTHER_CAPITAL)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later steps read the files, so a lost executor costs one read and never a
    recomputation of everything before.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast of a stored table of narrow rows if it has at most ``limit`` of them."""
    return F.broadcast(df) if df.count() <= limit else df


def without_ids(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose ``doc_id`` is not in ``dropped``.

    Rows without a ``doc_id`` stay.
    """
    gone = stored(dropped.select("doc_id"), "dropped")
    return docs.join(broadcast_if_small(gone), "doc_id", "left_anti").select(docs.columns)


def components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph: (node, component), component the least node.

    ``edges`` has long columns ``a`` and ``b``. Rounds of star contraction hang
    every node's neighbours on the least node among them, until only stars are
    left. A round moves one row per edge, combined by node before each shuffle;
    its result is stored.
    """
    edge = (F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    stars = stored(edges.where("a <> b").select(*edge).distinct(), "edges")
    before = None
    while True:
        after = tuple(stars.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b")),
                                F.max("b")).first())
        if after == before or not after[0]:
            break
        before = after
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(
            "a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"),
                                                             F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(low, "a").where("b <> m")
                 .select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(low.select("a", F.col("m").alias("b"))))
        stars = stored(small.distinct(), "edges")
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
