"""Lines that many documents share, and which lines each document keeps.

Only hashes of lines travel: they are range-partitioned and sorted by document and
position, so that a line found in a third of all documents spreads over many tasks.
Each document's first occurrence of a line is streamed from that order, and the
occurrences are counted per line. What comes back for a document is a bitmap of the
lines it keeps, not its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exprflow.llm.common import broadcast_if_small, stored

SPACES = " \t\n\x0b\f\r"
#: Lines per word of a bitmap.
WORD = 64
DOCUMENT = ["doc_id", "text_id"]
LINE = ["line", "check"]


def lines_of(text: Column) -> Column:
    """The text's lines; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_key(line: Column) -> Column:
    """A key that lines share if they differ only in white space at their ends and in the case of A-Z.

    Lower-casing the UTF-8 bytes as if each were a letter leaves different letters
    different: it changes A-Z and first bytes of longer letters, and how many bytes
    follow still tells which first byte it was. It is much faster than ``translate``.
    """
    return F.lower(F.decode(F.encode(_trimmed(line), "UTF-8"), "ISO-8859-1"))


def _trimmed(line: Column) -> Column:
    return F.btrim(line, F.lit(SPACES))


def _text_id() -> Column:
    return F.xxhash64("text").alias("text_id")


def line_bitmaps(docs: DataFrame, least_docs: int = 2, least_chars: int = 1,
                 keep_first: bool = True) -> DataFrame:
    """Which lines the documents keep, once lines found in ``least_docs`` documents are dropped.

    Returns ``doc_id``, ``text_id`` (a hash of the text) and ``keep``, an array of
    (``at``, ``bits``) in ascending order: bit i of ``bits`` tells whether line
    64 * ``at`` + i stays. Words of which all lines stay are left out, and so are
    documents that keep all lines. With ``keep_first``, a line's first occurrence
    by ``doc_id`` and position stays. Lines are compared by :func:`line_key`; keys
    under ``least_chars`` characters always stay.

    Rows that share both ``doc_id`` and text count as one document. Those without
    a ``doc_id`` come first and are told apart by their text.
    """
    split = docs.select("doc_id", _text_id(), lines_of(F.col("text")).alias("lines"))
    each = split.select(*DOCUMENT, F.posexplode_outer("lines").alias("pos", "raw"))
    key = line_key(F.col("raw"))
    hashed = (each.where(F.length(_trimmed(F.col("raw"))) >= least_chars)
              .select(F.xxhash64(key).alias("line"), F.hash(key).alias("check"), *DOCUMENT, "pos"))
    ordered = (hashed.repartitionByRange(*LINE, *DOCUMENT)
               .sortWithinPartitions(*LINE, *DOCUMENT, "pos"))
    found = stored(ordered.groupBy(*LINE, *DOCUMENT)
                   .agg(F.min("pos").alias("first"), F.collect_set("pos").alias("at")), "lines")
    shared = stored(found.groupBy(*LINE)
                    .agg(F.count("*").alias("docs"), F.min(F.struct(*DOCUMENT, "first")).alias("top"))
                    .where(F.col("docs") >= least_docs).drop("docs"), "shared-lines")
    hit = found.join(broadcast_if_small(shared), LINE).select(*DOCUMENT, F.explode("at").alias("pos"), "top")
    if keep_first:
        hit = hit.where(~F.struct(*DOCUMENT, F.col("pos").alias("first")).eqNullSafe(F.col("top")))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("pos") % WORD)
    words = (hit.groupBy(*DOCUMENT, F.floor(F.col("pos") / WORD).cast("int").alias("at"))
             .agg(F.bitwise_not(F.bit_or(bit)).alias("bits")))
    return words.groupBy(*DOCUMENT).agg(F.sort_array(F.collect_list(F.struct("at", "bits"))).alias("keep"))


def _all_words(keep: Column) -> Column:
    """One number per 64 lines, in order, up to the last word of ``keep``."""
    before = lambda i: F.when(i > 0, F.get(keep, i - 1)["at"]).otherwise(-1)
    return F.flatten(F.transform(keep, lambda word, i: F.concat(
        F.array_repeat(F.lit(-1).cast("long"), word["at"] - before(i) - 1), F.array(word["bits"]))))


def without_shared_lines(docs: DataFrame, least_docs: int = 2, least_chars: int = 1,
                         keep_first: bool = True) -> DataFrame:
    """``docs`` with the lines that stay, joined again, and the number of lines before and dropped.

    All rows and columns are kept; ``text`` changes, and ``n_lines`` and
    ``n_dropped`` are added (columns of these names are replaced). See
    :func:`line_bitmaps` for which lines go. A null text becomes an empty one.
    """
    others = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    bitmaps = stored(line_bitmaps(docs, least_docs, least_chars, keep_first), "bitmaps")
    # The bitmaps grow with the documents, so they are joined by a shuffle at every size.
    marks = bitmaps.hint("merge").select(F.col("doc_id").alias("_doc"), F.col("text_id").alias("_text"),
                           _all_words(F.col("keep")).alias("_keep"))
    same = docs["doc_id"].eqNullSafe(marks["_doc"]) & (F.xxhash64(docs["text"]) == marks["_text"])
    joined = docs.join(marks, same, "left").withColumn("_lines", lines_of(F.col("text")))
    word = lambda i: F.get("_keep", F.floor(i / WORD).cast("int"))
    stays = lambda _, i: F.coalesce(
        F.call_function("shiftrightunsigned", word(i), i % WORD).bitwiseAND(F.lit(1)) == 1, F.lit(True))
    kept = F.when(F.col("_keep").isNull(), F.col("_lines")).otherwise(F.filter("_lines", stays))
    return (joined.withColumn("_kept", kept)
            .select(*others, F.array_join("_kept", "\n").alias("text"),
                    F.size("_lines").cast("long").alias("n_lines"),
                    (F.size("_lines") - F.size("_kept")).cast("long").alias("n_dropped")))
