"""Benchmark decontamination by templates: find benchmark questions, also with other values.

Numbers, names and units of a text are replaced by typed placeholders, and
every window of ``WINDOW`` template words is hashed and joined with those of the
benchmark. A question with new numbers or names has the same template. It only
counts if its slots are consistent: equal values in the benchmark item are
equal in the document too. Windows of the words themselves are joined as well;
they find what has too few ordinary words for a template, and copies in other
letter case, where names can't be told. All of it runs as built-in SQL expressions.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exprflow.llm.common import broadcast_if_small, stored, without_ids

#: Words in a window, and how many of them must be ordinary words for a match by template.
WINDOW, PLAIN = 8, 5
#: Template words in a row that make a leak; a shorter item must be there in full.
LEAST_WORDS = 12
UNITS = ("mm", "cm", "m", "km", "mg", "g", "kg", "ml", "l", "s", "min", "h", "hours", "minutes",
         "seconds", "days", "weeks", "months", "years", "meters", "metres", "miles", "feet",
         "inches", "grams", "kilograms", "pounds", "liters", "litres", "dollars", "euros",
         "cents", "percent")
NUMBER, NAME, UNIT = "<number>", "<name>", "<unit>"
#: Control characters put before names and units.
NAME_MARK, UNIT_MARK = "\x01", "\x02"
#: A capitalised word that follows another word or a comma, and a unit that follows a number.
NAME_AT = r"(?<=[\p{L}\p{M}0-9,;:][\x20\n])(?=\p{Lu}\p{Ll})"
UNIT_AT = rf"(?i)(?<=[0-9]\x20?)(?=(?:{'|'.join(UNITS)})(?![\p{{L}}\p{{M}}]))"
#: Characters of scripts without spaces between words; each counts as a word.
UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF]"
WORD = rf"[0-9]+(?:[.,][0-9]+)*|[{NAME_MARK}{UNIT_MARK}]?[\p{{L}}\p{{M}}]+"


def marked_words(text: Column) -> Column:
    """The lower-case words and numbers of a whole text, names and units with their mark."""
    # The text is marked and lower-cased as a whole: a function call per word costs far more.
    spaced = F.regexp_replace(F.coalesce(text, F.lit("")), UNSPACED, " $0 ")
    marked = F.regexp_replace(F.regexp_replace(spaced, NAME_AT, NAME_MARK), UNIT_AT, UNIT_MARK)
    return F.regexp_extract_all(F.lower(marked), F.lit(WORD), F.lit(0))


def template(word: Column) -> Column:
    """The typed placeholder of a number, name or unit; other words as they are."""
    first = F.substring(word, 1, 1)
    # Letters come after digits and marks; most words need only the first test.
    return (F.when(word >= "a", word).when(first == NAME_MARK, NAME).when(first == UNIT_MARK, UNIT)
            .when(first.between("0", "9"), NUMBER).otherwise(word))


def plain(word: Column) -> Column:
    """The lower-case word itself, without the mark of names and units."""
    return F.when(word >= "a", word).otherwise(F.ltrim(word, F.lit(NAME_MARK + UNIT_MARK)))


def text_windows(table: DataFrame, key: str, short: Iterable[int] = ()) -> DataFrame:
    """(key, at, typed, window): position and hash of the windows at every word of every whole text.

    There is one of template words (``typed``) and, if it differs, one of the words themselves, and
    further ones of the words themselves for each width in ``short``. Windows at the
    end of a text have fewer words.
    """
    words = table.select(key, marked_words(F.col("text")).alias("words"))
    # No filter on the size here: Spark would push it below and evaluate everything above twice.
    codes = words.select(key, F.transform("words", lambda w: F.xxhash64(template(w))).alias("types"),
                         F.transform("words", lambda w: F.xxhash64(plain(w))).alias("exact"))

    def windows(codes: str, width: int) -> Column:
        return F.transform(codes, lambda _, i: F.xxhash64(*(F.get(codes, i + k) for k in range(width))))

    # Without numbers, names and units both kinds are the same, and one is enough.
    exact = F.when(F.col("types") == F.col("exact"), F.array().cast("array<bigint>")).otherwise(windows("exact", WINDOW))
    every = F.concat(windows("types", WINDOW), exact, *(windows("exact", k) for k in short))
    return (codes.select(key, F.size("types").alias("n"), F.posexplode(every).alias("nth", "window"))
            .select(key, (F.col("nth") % F.col("n")).alias("at"), (F.col("nth") < F.col("n")).alias("typed"), "window"))


def _earlier() -> Column:
    """For each number and name of an item, where its value was last; else its own position."""
    return F.transform("asked", lambda w, i: F.when(template(w).isin(NUMBER, NAME), i - F.array_position(
        F.reverse(F.slice("asked", 1, i)), w).cast("int")).otherwise(i))


def _longest_run() -> Column:
    """Length and end of the longest run of words in which item and text agree.

    Within a run, equal values of the item are equal in the text. Where they aren't,
    a new run begins after the earlier one of the two.
    """
    def step(acc: Column, i: Column) -> Column:
        asked, here = F.get("asked", i), F.get("here", i + F.col("shift"))
        same = (template(asked) == template(here)) | (plain(asked) == plain(here))
        last = F.get("earlier", i)
        kept = (last < acc["begin"]) | (plain(F.get("here", last + F.col("shift"))) == plain(here))
        begin = F.when(same & kept, acc["begin"]).when(same, last + 1).otherwise(i + 1)
        longer = i + 1 - begin > acc["n"]
        return F.struct(begin.alias("begin"), F.when(longer, i + 1 - begin).otherwise(acc["n"]).alias("n"),
                        F.when(longer, i + 1).otherwise(acc["end"]).alias("end"))

    start = F.struct(F.lit(0).alias("begin"), F.lit(0).alias("n"), F.lit(0).alias("end"))
    return F.aggregate(F.sequence(F.lit(0), F.size("asked") - 1), start, step)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold benchmark questions, verbatim or with other values.

    Returns one row per (``doc_id``, ``item_id``): ``n_words``, the template words
    in a row that they share, and ``changed``, whether slots have other values. A
    leak has at least ``LEAST_WORDS`` words or the whole item; items of fewer than
    ``WINDOW`` words must be there whole and verbatim. Null and empty
    texts match nothing, repeated rows count once, further columns are ignored,
    and empty tables give an empty result.
    """
    asked = benchmark.where("item_id is not null").select("item_id", "text").distinct()
    items = asked.select("item_id", marked_words(F.col("text")).alias("asked"))
    items = stored(items.select("*", _earlier().alias("earlier")), "items")
    ordinary = F.size(F.filter(F.slice("asked", F.col("at") + 1, WINDOW), lambda w: template(w) == w))
    whole = (F.col("at") + WINDOW <= F.size("asked")) | (F.col("at") == 0)
    usable = whole & (~F.col("typed") | (ordinary >= F.least(F.lit(PLAIN), F.size("asked"))))
    windows = (text_windows(asked, "item_id").join(items, "item_id").where(usable)
               .select("item_id", F.col("at").alias("item_at"), "window").distinct())
    windows = broadcast_if_small(stored(windows, "windows"))
    short = items.select(F.size("asked").alias("n")).where(F.col("n").between(1, WINDOW - 1)).distinct()
    hits = (text_windows(docs, "doc_id", sorted(r.n for r in short.collect())).join(windows, "window").where("doc_id is not null")
            .select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct())
    hits = stored(hits, "hits")
    found = broadcast_if_small(stored(hits.select("doc_id").distinct(), "hits"))
    texts = (docs.select("doc_id", "text").join(found, "doc_id", "left_semi")
             .select("doc_id", marked_words(F.col("text")).alias("here")))
    runs = stored(hits.join(texts, "doc_id").join(items, "item_id").withColumn("run", _longest_run()), "runs")
    runs = runs.select("*", F.col("run.n").alias("n_words"), (F.col("run.end") - F.col("run.n")).alias("begin")
                       ).where(F.col("n_words") >= F.least(F.lit(LEAST_WORDS), F.size("asked")))
    pairs = F.arrays_zip(
        F.slice("asked", F.col("begin") + 1, F.col("n_words")).alias("asked"),
        F.slice("here", F.greatest(F.col("begin") + F.col("shift") + 1, F.lit(1)), F.col("n_words")).alias("here"))
    changed = F.exists(pairs, lambda p: plain(p["asked"]) != plain(p["here"]))
    return (runs.select("doc_id", "item_id", "asked", "n_words", changed.alias("changed"))
            .where(~F.col("changed") | (F.size("asked") >= WINDOW)).groupBy("doc_id", "item_id")
            .agg(F.max("n_words").alias("n_words"), F.min("changed").alias("changed")))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, that hold no benchmark question."""
    return without_ids(docs, find_leaks(docs, benchmark).select("doc_id").distinct())
