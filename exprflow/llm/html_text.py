"""Main text of web pages, by a tree-structured graphical model of their block elements.

Every block element is content or not. Its own features (tag, names, links,
length) speak for one or the other, and so does its parent's label. Sum-product
messages go up the tree and down again and give each element's exact
probability. The weights are counted on labelled pages: those that mark their
article in HTML itself. A few fixed counts come first, so that articles are also
found where no page is marked.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pages to learn from.
TRAINING_PAGES = 5_000
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data dfn em font i ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr del img br".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text never is part of an article.
HIDDEN = frozenset("script style noscript template head title button select textarea iframe svg canvas "
                   "object".split())
#: Elements around an article, unless they hold it.
OUTSIDE = frozenset("nav footer aside form menu dialog".split())
#: What a head may hold; any other start tag ends it.
IN_HEAD = frozenset("head base link meta title script style noscript template".split())
ARTICLE = frozenset(("article", "main"))
#: Elements that a start tag of the key ends, as HTML lets their end tags be left out.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
ENDS_P = frozenset("address article aside blockquote details div dl fieldset figcaption figure footer form "
                   "h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
#: Words in class, id and role that name parts around an article.
AROUND = re.compile(r"(^|[^a-z])(ad|ads|advert\w*|sponsor\w*|promo\w*|banner|cookie\w*|consent|notice\w*|"
                    r"popup|modal|nav\w*|menu\w*|breadcrumb\w*|sidebar\w*|side|aside|footer\w*|header|masthead|"
                    r"comment\w*|disqus|replies|reply|related|recommend\w*|share|sharing|social|subscribe|"
                    r"newsletter|signup|login|search|pagination|pager|widget\w*|toolbar|legal|copyright)([^a-z]|$)")
COMMENTS = re.compile(r"comment|disqus|replies")
#: Words that may stand beside those above in the name of such a part.
BESIDE = frozenset("area bar block box button buttons container form icon icons inner items left link links list "
                   "outer panel post posts right row section slot top unit wrapper".split())
COMMENT_WORDS = frozenset("comment comments commentlist disqus replies".split())
INSIDE = re.compile(r"(^|[^a-z])(article|content|post|entry|story|body|main|text)([^a-z]|$)")
#: Start tags that mark an article.
MARKS = r"(?i)<(article|main)[\s/>]"
#: Counts to start from, estimated and not measured, for 100 elements around articles and 100 of articles.
START = {
    "label": (100, 100), "tag p": (10, 60), "tag h1": (1, 4), "tag h2": (3, 8), "tag blockquote": (0, 2),
    "tag div": (45, 12), "tag ul": (10, 3), "tag li": (25, 8), "inside True": (3, 15), "inside False": (97, 85),
    "part around": (50, 0), "part comments": (20, 0), "part other": (30, 100),
    "length 0": (50, 20), "length 1": (5, 1), "length 2": (5, 1), "length 3": (5, 1), "length 4": (25, 21),
    "length 5": (5, 17), "length 6": (2, 13), "length 7": (1, 10), "length 8": (2, 16),
    "links none": (50, 20), "links 0": (15, 70), "links 1": (5, 6), "links 2": (5, 2), "links 3": (25, 2)}
START_PAIRS = {"pair 0 0": 95, "pair 0 1": 5, "pair 1 0": 2, "pair 1 1": 98}


class Element:
    """A block element: its parent's position, its features, and its runs of text."""

    __slots__ = ("tag", "parent", "names", "part", "hidden", "outside", "certain", "length",
                 "linked")

    def __init__(self, tag: str, parent: int, names: str, hidden: bool, outside: bool = False):
        self.tag, self.parent, self.names, self.hidden, self.outside = tag, parent, names, hidden, outside
        self.part = _part(tag, names)
        self.certain = False
        self.length = self.linked = 0


class PageTree(HTMLParser):
    """Block elements in page order, and the text runs of each; inline tags don't end a run."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("", -1, "", False)]
        self.runs: list[tuple[int, str]] = []
        self.open: list[tuple[str, int]] = [("", 0)]
        self.held: list[str] = []
        self.links = 0
        self.feed(html)
        self.close()
        self._end_run()
        self._place()

    def _holders(self) -> tuple[set[int], int | None]:
        """The elements that hold the article, and the position of its mark if it has one.

        Without a mark they are those with over half of the text.
        """
        size, titled = [0 if e.hidden else max(0, e.length - e.linked) for e in self.elements], set()
        for i in range(len(self.elements) - 1, 0, -1):
            e = self.elements[i]
            if e.tag == "h1" or i in titled:
                titled.add(e.parent)
            if e.hidden or e.outside and e.tag != "form" or e.part == "comments" and i not in titled:
                size[i] = 0
            size[e.parent] += size[i]
        marks = [i for i, e in enumerate(self.elements) if e.tag in ARTICLE and size[i]]
        if not marks:
            return {i for i, n in enumerate(size) if 2 * n > size[0]}, None
        mark = at = max(marks, key=size.__getitem__)
        holders = set()
        while at >= 0:
            holders.add(at)
            at = self.elements[at].parent
        return holders, mark

    def _place(self) -> None:
        """Pass on what parts elements lie in; those that hold the article aren't around it.

        What lies in a marked article is certain to be content, unless its tag or
        whole name says that it is another part.
        """
        holders, mark = self._holders()
        inside = {mark}
        for i, e in enumerate(self.elements[1:], 1):
            above = self.elements[e.parent]
            if e.parent in inside and mark is not None:
                inside.add(i)
                e.part = _part_in_article(e.names)
            if i in holders:
                e.part = "other"
            elif above.part != "other":
                e.part = above.part
            e.hidden = e.hidden or above.hidden or e.outside and i not in holders
            e.certain = i in inside and e.part == "other" and not e.hidden

    def _end_run(self) -> None:
        text = " ".join("".join(self.held).split())
        if text:
            self.runs.append((self.open[-1][1], text))
            self.elements[self.open[-1][1]].length += len(text)
        self.held = []

    def _close(self, tags: Iterable[str], stop: Iterable[str]) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] in tags:
                self._end_run()
                del self.open[i:]
                return
            if self.open[i][0] in stop:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD and any(t == "head" for t, _ in self.open[1:3]):
            self._close(("head",), ("noscript", "template"))
        if tag in INLINE:
            self.links += tag == "a"
            if tag in ("br", "img", "wbr"):
                self.held.append(" " if tag == "br" else "")
            return
        if tag in ENDS_P:
            self._close(("p",), ("table", "button", "td", "th"))
        if tag in CLOSES:
            self._close(CLOSES[tag], ("ul", "ol", "dl", "table", "select"))
        self._end_run()
        if tag in VOID:
            return
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role", "aria-label")).lower()
        parent = self.open[-1][1]
        hidden = (self.elements[parent].hidden or tag in HIDDEN
                  or any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs))
        outside = tag in OUTSIDE or tag == "header" and not any(t in ARTICLE for t, _ in self.open)
        self.elements.append(Element(tag, parent, names, hidden, outside))
        self.open.append((tag, len(self.elements) - 1))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag not in INLINE:
            self._close((tag,), ())

    def handle_data(self, data: str) -> None:
        self.held.append(data)
        if self.links:
            self.elements[self.open[-1][1]].linked += len(data)


def _part(tag: str, names: str) -> str:
    """The part of a page that an element's names speak of."""
    if tag in ("html", "body", "main") or not names:
        return "other"
    if COMMENTS.search(names):
        return "comments"
    return "around" if tag != "article" and AROUND.search(names) and not INSIDE.search(names) else "other"


def _part_in_article(names: str) -> str:
    """As :func:`_part`, but a name such as social-history, with a word for a topic, names no part."""
    for name in names.split():
        words = [w for w in re.split(r"[^a-z]+", name) if w]
        if COMMENT_WORDS.intersection(words):
            return "comments"
        if any(map(AROUND.fullmatch, words)) and all(w in BESIDE or AROUND.fullmatch(w) for w in words):
            return "around"
    return "other"


def features(e: Element) -> list[str]:
    """What speaks for or against an element being content."""
    share = min(3, 4 * e.linked // max(1, e.length))
    return [f"tag {e.tag}", f"inside {bool(INSIDE.search(e.names))}", f"part {e.part}",
            f"length {min(12, e.length).bit_length() if e.length < 12 else 4 + min(4, e.length // 60)}",
            f"links {share if e.length else 'none'}"]


def _labels(tree: PageTree) -> list[bool] | None:
    """Content labels of a page that marks one article; None for other pages."""
    marked = [e.tag in ARTICLE for e in tree.elements]
    if not any(marked):
        return None
    labels: list[bool] = []
    for i, e in enumerate(tree.elements):
        inside = marked[i] or e.parent >= 0 and labels[e.parent]
        labels.append(inside and not e.hidden and e.part == "other")
    return labels


class ContentModel:
    """Log weights of features and of parent and child labels, from smoothed counts."""

    def __init__(self, counts: dict[str, int]):
        self.prior = [math.log(counts.get(f"label {k}", 0) + 1) for k in (0, 1)]
        self.seen: dict[str, tuple[float, float]] = {}
        for key in {k[2:] for k in counts if k[:2] in ("0 ", "1 ")}:
            self.seen[key] = tuple(math.log(counts.get(f"{k} {key}", 0) + 0.5) - self.prior[k] for k in (0, 1))
        pair = [[counts.get(f"pair {a} {b}", 0) + 1 for b in (0, 1)] for a in (0, 1)]
        self.pair = [[math.log(n / sum(row)) for n in row] for row in pair]

    def probabilities(self, elements: list[Element]) -> list[float]:
        """Each element's probability of being content, by messages up the tree and down."""
        own = []
        for e in elements:
            score = [0.0, 0.0]
            for f in features(e):
                seen = self.seen.get(f, (0.0, 0.0))
                score = [score[0] + seen[0], score[1] + seen[1]]
            own.append([-1e9 if e.certain else score[0], -1e9 if e.hidden else score[1]])
        up, total = [[0.0, 0.0] for _ in elements], own
        for i in range(len(elements) - 1, 0, -1):
            for k in (0, 1):
                up[i][k] = _log_sum(self.pair[k][0] + total[i][0], self.pair[k][1] + total[i][1])
                total[elements[i].parent][k] += up[i][k]
        belief = [total[0]]
        for i in range(1, len(elements)):
            above = [belief[elements[i].parent][k] - up[i][k] for k in (0, 1)]
            down = [_log_sum(above[0] + self.pair[0][k], above[1] + self.pair[1][k]) for k in (0, 1)]
            belief.append([total[i][k] + down[k] for k in (0, 1)])
        return [1 / (1 + math.exp(min(700.0, b[0] - b[1]))) for b in belief]


def _log_sum(a: float, b: float) -> float:
    high = max(a, b)
    return high + math.log1p(math.exp(min(a, b) - high))


def main_text(html: str | None, model: ContentModel) -> str:
    """The text of a page's content elements, in page order."""
    tree = PageTree(html or "")
    likely = model.probabilities(tree.elements)
    return " ".join(text for i, text in tree.runs if likely[i] > 0.5)


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()
    for batch in batches:
        for html in batch.column("html"):
            tree = PageTree(html.as_py() or "")
            labels = _labels(tree)
            for e, label in zip(tree.elements, labels or ()):
                if e.hidden:  # known without the model
                    continue
                counts[f"label {int(label)}"] += 1
                counts.update(f"{int(label)} {f}" for f in features(e))
                if e.parent >= 0:
                    counts[f"pair {int(labels[e.parent])} {int(label)}"] += 1
    yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()),
                                      pa.array(list(counts.values()), pa.int64())], names=["what", "n"])


def starting_counts() -> Counter:
    """The fixed counts that a model starts from."""
    counts = Counter(START_PAIRS)
    for what, both in START.items():
        for label, n in enumerate(both):
            counts[f"label {label}" if what == "label" else f"{label} {what}"] = n
    return counts


def train_content_model(pages: DataFrame, training_pages: int = TRAINING_PAGES) -> ContentModel:
    """Count the model's weights on about ``training_pages`` pages that mark their article."""
    marked = pages.select("page_id", "html").where(F.col("html").rlike(MARKS))
    every = max(1.0, marked.count() / training_pages)
    sample = marked.where(F.pmod(F.xxhash64("page_id"), F.lit(1 << 20)) < (1 << 20) / every)
    counts = sample.mapInArrow(_counted, "what string, n long").groupBy("what").agg(F.sum("n").alias("n"))
    return ContentModel(starting_counts() + Counter({r.what: r.n for r in counts.collect()}))


def extract_main_text(pages: DataFrame, model: ContentModel) -> DataFrame:
    """(page_id, url, text): the article of every page, without what surrounds it.

    Character references are decoded, white space within a block is one space, and
    blocks are joined by one space. Null and empty pages give an empty text.
    Repeated rows stay, further columns are ignored, and an empty table gives an
    empty result.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py(), model) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("page_id").cast(pa.int64()), batch.column("url"),
                                              pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string")
