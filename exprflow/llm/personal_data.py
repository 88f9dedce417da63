"""Personal data: fixed patterns, and identifiers found through the contexts they occur in.

Matches of the fixed patterns are seeds. The words around an identifier-like
string are its lexical pattern. Spark scores the graph of patterns and strings
in turns: a pattern is good if it has enough strings that are known to be personal
data, and few that clearly are something else, such as dates and amounts. Strings
that are neither don't count. Those that good patterns vouch for are identifiers
that no fixed pattern knows, and are known in the next turn.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exprflow.llm.common import stored

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: An identifier-like string: at least five digits, or an at sign, within one word.
LIKELY = re.compile(r"[^\x20\x09-\x0D]++")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Strings that clearly are no identifiers: dates and times, amounts, spans of years, and web addresses.
OTHER = (r"^([0-9]{4}[-/.][0-9]{1,2}[-/.][0-9]{1,2}([t_].*)?|[0-9]{1,2}[-/.][0-9]{1,2}[-/.]([0-9]{2}|[0-9]{4})|"
         r"[0-9]{1,2}:[0-9]{2}:[0-9]{2}.*|[1-9][0-9]{0,2}([,.'][0-9]{3})+([.,][0-9]{1,2})?|[0-9]+[.,][0-9]+|"
         r"[1-9][0-9]*000|(1[0-9]|20)[0-9]{2}[-/\u2013]((1[0-9]|20)?[0-9]{2})|(https?:|www[.]).*)$")
#: Different known strings that a pattern must have, their least share without unknown ones, and turns.
SUPPORT, CONFIDENCE, TURNS = 5, 0.9, 3
OUT_ROWS = 2_000

SPAN = "struct<kind:string,start:int,end:int>"
FOUND = f"doc_id long, base array<{SPAN}>, near array<struct<pattern:string,value:string,seed:boolean,start:int,end:int>>"


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of a local part, an at sign and a dotted domain, in one pass over the at signs."""
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the fixed patterns, by kind and start, in code points."""
    found = [("email", *span) for span in _emails(text)]
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= sum(c in "0123456789" for c in m[0]) <= 15:
                found.append(("phone", *m.span()))
    return found


def _shape(word: str) -> str:
    return re.sub("[0-9]+", "0", word.lower())


def occurrences(text: str, base: list[tuple[str, int, int]]) -> list[tuple[str, str, bool, int, int]]:
    """(pattern, value, is seed, start, end) of seeds and of other identifier-like strings.

    The pattern is the two words before and the one after, with digits as 0.
    """
    spans = [(s, e, True) for _, s, e in base]
    taken = sorted((s, e) for s, e, _ in spans)
    if re.search("[0-9@]", text):
        at = 0
        for m in LIKELY.finditer(text):
            word = m[0]
            if "@" in word or sum(map(word.count, "0123456789")) >= 5:
                core = word.strip(".,;:!?\"'()[]{}<>*#$%&|")
                start = m.start() + word.find(core) if core else m.start()
                while at < len(taken) and taken[at][1] <= start:
                    at += 1
                if core and not (at < len(taken) and taken[at][0] < start + len(core)):
                    spans.append((start, start + len(core), False))
    out = []
    for start, end, seed in spans:
        left = text[max(0, start - 60) : start].split()[-2:]
        right = text[end : end + 30].split()[:1]
        out.append((" ".join(map(_shape, left)) + " _ " + " ".join(map(_shape, right)),
                    text[start:end].lower(), seed, start, end))
    return out


def _scanned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    near = pa.struct([("pattern", pa.string()), ("value", pa.string()), ("seed", pa.bool_()),
                      ("start", pa.int32()), ("end", pa.int32())])
    for batch in batches:
        for at in range(0, len(batch), OUT_ROWS):
            part, spans, found = batch.slice(at, OUT_ROWS), [], []
            for text in part.column("text"):
                text = text.as_py() or ""
                base = base_spans(text)
                spans.append([dict(zip(("kind", "start", "end"), s)) for s in base])
                found.append([dict(zip(("pattern", "value", "seed", "start", "end"), o))
                              for o in occurrences(text, base)])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").cast(pa.int64()), pa.array(spans, pa.list_(span)),
                 pa.array(found, pa.list_(near))], names=["doc_id", "base", "near"])


def _good_patterns(graph: DataFrame, values: DataFrame) -> DataFrame:
    """Patterns with enough known identifiers and few strings that clearly are something else."""
    known, other = F.count_if("known"), F.count_if(~F.col("known") & F.col("other"))
    return (graph.join(values, "value").groupBy("pattern").agg(known.alias("n"), other.alias("wrong"))
            .where((F.col("n") >= SUPPORT) & (F.col("n") >= CONFIDENCE * (F.col("n") + F.col("wrong"))))
            .select("pattern", F.lit(True).alias("good")))


def _vouched(near: DataFrame) -> DataFrame:
    """(pattern, value) pairs that a good pattern vouches for, after some turns of scoring."""
    graph = stored(near.groupBy("pattern", "value").agg(F.max("seed").alias("seed")), "contexts")
    wide = graph.groupBy("pattern").agg(F.count("*").alias("n")).where(F.col("n") >= SUPPORT)
    graph = stored(graph.join(wide.select("pattern"), "pattern", "left_semi")
                   .withColumn("other", F.col("value").rlike(OTHER)), "contexts")
    values = graph.groupBy("value").agg(F.max("seed").alias("known"))
    for _ in range(TURNS):
        vouched = F.coalesce("good", F.lit(False)) & ~F.col("other")
        values = stored(graph.join(_good_patterns(graph, values), "pattern", "left").groupBy("value")
                        .agg(F.max(F.col("seed") | vouched).alias("known")), "values")
    return (graph.where("not seed and not other").join(_good_patterns(graph, values), "pattern", "left_semi")
            .select("pattern", "value"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every whole text: (doc_id, base, added), arrays of (kind, start, end).

    ``base`` has the spans of the fixed patterns by kind and start; ``added`` those
    of kind ``context`` that contexts give away, which overlap no base span. Spans are
    in code points with an exclusive end. Null texts have none. Repeated rows
    stay, further columns are ignored, and an empty table gives an empty result.
    """
    scanned = stored(docs.select("doc_id", "text").mapInArrow(_scanned, FOUND), "scanned")
    near = scanned.select("doc_id", F.explode("near").alias("o")).select("doc_id", "o.*")
    context = F.struct(F.lit("context").alias("kind"), "start", "end")
    added = (near.where("not seed and doc_id is not null").join(_vouched(near), ["pattern", "value"], "left_semi")
             .groupBy("doc_id").agg(F.array_sort(F.collect_set(context)).alias("added")))
    none = F.array().cast(f"array<{SPAN}>")
    return (scanned.select("doc_id", "base").join(added, "doc_id", "left")
            .select("doc_id", "base", F.coalesce("added", none).alias("added")))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
