"""Secret scan: fixed patterns, and windows of high Shannon entropy within candidate strings.

All of it runs as built-in SQL expressions. A candidate is a long run of key
characters. Its entropy is taken over a sliding window: when the window moves,
only the counts of the character that enters and the one that leaves change.
Shorter candidates are one window. The least entropy is what 99% of random strings
of the same characters and length have.
Candidates on the allow-list, such as UUIDs and placeholders, are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (kind, pattern, what a match must satisfy), in the order of kinds.
PATTERNS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
     r"""[:=]\x20*["']?[A-Za-z0-9+/_.=-]{12,}$"""),
    ("access", r"AKIA[A-Z0-9]{14,}", None),
    ("hex", r"[0-9a-f]{16,}", None),
)
KINDS = [p[0] for p in PATTERNS]
#: Characters in a window, and in the shortest candidate.
WINDOW, SHORTEST = 20, 12
CANDIDATE = rf"[A-Za-z0-9+/_=-]{{{SHORTEST},}}"
#: (class, pattern of the whole candidate, least entropy in bits per character of windows of
#: ``SHORTEST`` to ``WINDOW`` characters: the 1st percentile of 20,000 random strings each).
CLASSES = (
    ("hex", "[0-9a-fA-F]+", (2.35, 2.44, 2.54, 2.60, 2.65, 2.74, 2.79, 2.83, 2.90)),
    ("one case", "([a-z0-9]+|[A-Z0-9]+)", (2.79, 2.87, 2.98, 3.05, 3.14, 3.21, 3.28, 3.36, 3.38)),
    ("alphanumeric", "[A-Za-z0-9]+", (3.02, 3.02, 3.18, 3.32, 3.37, 3.45, 3.50, 3.57, 3.64)),
    ("base64", "[A-Za-z0-9+/_=-]+", (3.02, 3.08, 3.18, 3.32, 3.37, 3.45, 3.53, 3.57, 3.68)),
)
#: Candidates that look random but aren't secret: UUIDs, placeholders, alphabets, one-class words,
#: and short joined words and dates in one letter case, which few random strings of this length are.
ALLOWED = (r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
           r"(?i)example|placeholder|changeme|x{6}|0123456789|abcdefgh",
           r"^([A-Za-z/_=+-]+|[0-9/_=+-]+)$",
           rf"^(?=.{{{SHORTEST},{WINDOW - 1}}}$)(?=.*[+/_=-])([^A-Z]+|[^a-z]+)$")


def located(text: Column, pattern: str) -> Column:
    """Leftmost matches of ``pattern`` as an array of (value, start, end), in code points."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("value"))
    start = F.array().cast("array<struct<value:string,start:int,end:int>>")

    def step(acc: Column, part: Column) -> Column:
        begin = acc["at"] + F.length(part["gap"])
        end = begin + F.coalesce(F.length(part["value"]), F.lit(0))
        span = F.struct(part["value"].alias("value"), begin.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(part["value"].isNull(), acc["spans"])
                        .otherwise(F.array_append(acc["spans"], span)).alias("spans"))

    return F.aggregate(parts, F.struct(F.lit(0).alias("at"), start.alias("spans")), step,
                       lambda acc: acc["spans"])


def window_entropy(value: Column) -> Column:
    """The highest entropy, in bits per character, of any ``WINDOW`` characters of ``value``.

    A shorter value is one window.
    """
    size = F.least(F.lit(WINDOW), F.length(value))

    def weight(n: Column) -> Column:
        return F.when(n > 0, n * F.log2(n.cast("double"))).otherwise(0.0)

    def count(window: Column, char: Column) -> Column:
        return size - F.length(F.replace(window, char, F.lit("")))

    first = F.substring(value, 1, WINDOW)
    chars = F.array_distinct(F.split(first, ""))
    total = F.aggregate(chars, F.lit(0.0), lambda s, c: s + F.when(
        c == "", 0.0).otherwise(weight(count(first, c))))

    def slide(acc: Column, i: Column) -> Column:
        window = value.substr(i, F.lit(WINDOW))
        leaves, enters = value.substr(i, F.lit(1)), value.substr(i + WINDOW, F.lit(1))
        out, into = count(window, leaves), count(window, enters)
        moved = (acc["sum"] - weight(out) + weight(out - 1) - weight(into) + weight(into + 1))
        total = F.when(leaves == enters, acc["sum"]).otherwise(moved)
        return F.struct(total.alias("sum"), F.least(acc["least"], total).alias("least"))

    steps = F.when(F.length(value) > WINDOW, F.sequence(F.lit(1), F.length(value) - WINDOW)
                   ).otherwise(F.array().cast("array<int>"))
    least = F.aggregate(steps, F.struct(total.alias("sum"), total.alias("least")), slide,
                        lambda acc: acc["least"])
    return F.log2(size.cast("double")) - least / size


def _secret(value: Column) -> Column:
    least, nth = F.lit(None).cast("double"), F.least(F.lit(WINDOW), F.length(value)) - SHORTEST
    for _, pattern, bits in reversed(CLASSES):
        least = F.when(value.rlike(f"^{pattern}$"), F.get(F.array(*map(F.lit, bits)), nth)).otherwise(least)
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | value.rlike(pattern)
    return ~allowed & (window_entropy(value) >= least)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets in every whole text: (doc_id, found), found an array of (kind, start, end, value).

    Spans are in code points with an exclusive end, ordered by start and kind.
    ``entropy`` spans lie outside those of the fixed patterns. A null or clean
    text has an empty array. Repeated rows stay, further columns are ignored,
    and an empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", *(located(text, p).alias(k) for k, p, _ in PATTERNS),
                       located(text, CANDIDATE).alias("candidates"))
    base = [_spans(_matching(F.col(kind), must), order, kind)
            for order, (kind, _, must) in enumerate(PATTERNS)]
    rows = rows.select("doc_id", "candidates", F.concat(*base).alias("base"))
    free = F.filter("candidates", lambda c: ~F.exists(
        "base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"])) & _secret(c["value"]))
    added = _spans(free, len(PATTERNS), "entropy")
    return rows.select("doc_id", F.transform(
        F.array_sort(F.concat("base", added)),
        lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"),
                           s["end"].alias("end"), s["value"].alias("value"))).alias("found"))


def _matching(spans: Column, pattern: str | None) -> Column:
    return F.filter(spans, lambda s: s["value"].rlike(pattern)) if pattern else spans


def _spans(spans: Column, order: int, kind: str) -> Column:
    """Spans of one kind, with fields in the order that they are sorted by."""
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"),
        F.lit(kind).alias("kind"), s["value"].alias("value")))
