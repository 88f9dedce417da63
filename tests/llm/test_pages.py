"""Archive round trips and main-text extraction on pages built here."""

import base64
import hashlib

from exprflow.llm import html_text, warc

SCHEMA = "page_id long, url string, html string, text string, shard string"


def pages(spark, htmls):
    return spark.createDataFrame([(i, f"http://a.example/{i}", h, "x", "y") for i, h in enumerate(htmls)], SCHEMA)


def test_round_trip_returns_every_payload(spark, tmp_path):
    htmls = [None, "", "<p>é</p>\r\n\r\nx", "same", "same", "WARC/1.1\r\n\r\n", "same", "z" * 300_000]
    df = pages(spark, htmls)
    manifest = warc.write_archives(df, str(tmp_path / "a"), file_bytes=300, shard_rows=3)
    got = {r.page_id: r for r in warc.read_archives(spark, str(tmp_path / "a"), manifest).collect()}
    for i, h in enumerate(htmls):
        data, first = (h or "").encode(), [x or "" for x in htmls].index(h or "")
        assert got[i].payload_bytes == len(data)
        assert got[i].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if first == i else ("revisit", first))
        assert got[i].payload == (data if first == i else None)
    again = warc.write_archives(df, str(tmp_path / "b"), file_bytes=300, shard_rows=3)
    names = sorted(r.file for r in manifest.collect())
    assert names == sorted(r.file for r in again.collect()) and len(names) > 3
    assert all((tmp_path / "a" / n).read_bytes() == (tmp_path / "b" / n).read_bytes() for n in names)
    assert warc.archive_round_trip(df.limit(0)).count() == 0


def test_every_payload_is_stored_when_page_ids_repeat(spark, tmp_path):
    rows = [(3, "u", "same"), (9, "u", "same"), (9, "v", "only here"), (9, "u", "same"), (None, "w", "same")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    read = warc.read_archives(spark, str(tmp_path), warc.write_archives(df, str(tmp_path), shard_rows=1))
    got = sorted((r.page_id or 0, r.url, r.record_type, r.refers_to, r.payload) for r in read.collect())
    assert got == [(0, "w", "response", None, b"same"), (3, "u", "response", None, b"same"),
                   (9, "u", "revisit", 3, None), (9, "u", "revisit", 3, None),
                   (9, "v", "response", None, b"only here")]
    files = spark.createDataFrame([(f"{i}",) for i in range(7)], "file string")
    assert warc.read_archives(spark, str(tmp_path), files).rdd.getNumPartitions() == 7


PAGE = ("<html><head><title>T</title><script>var t='</p>';</script></head><body><nav><a href=/>Home</a></nav>"
        "<div class='ad'>Buy now</div><article><h1>Head &amp; line</h1><p>First <b>bo</b>ld.<br>Next {i}<p>Second "
        "block of the text with some more words in it.</article><footer>Legal</footer></body></html>")
OTHER = ("<body><header>Site name</header><div class='sidebar'><p>Side note with several words in it</p></div>"
         "<div class=content><h1>Head</h1><p>A long paragraph of the article with many words in it, as usual.</p>"
         "<p>Another long paragraph of the article with many words in it.</p></div>"
         "<section class='comments'><p>I disagree with all of this article.</p></section><form>Name</form></body>")


def test_articles_also_on_pages_that_do_not_mark_them(spark):
    df = pages(spark, [PAGE.format(i=i) for i in range(30)] + [OTHER, None, "", "<", "<div>" * 3_000 + "deep"])
    model = html_text.train_content_model(df)
    got = {r.page_id: r.text for r in html_text.extract_main_text(df, model).collect()}
    assert got[3] == "Head & line First bold. Next 3 Second block of the text with some more words in it."
    assert got[30] == ("Head A long paragraph of the article with many words in it, as usual. "
                       "Another long paragraph of the article with many words in it.")
    assert got[31] == got[32] == "" and len(got) == 35
    assert html_text.extract_main_text(df.limit(0), model).count() == 0


ARTICLE = ("Head A long paragraph of the article with many words in it, as usual. "
           "Another long paragraph of the article with many words in it.")


def test_articles_where_no_page_or_few_pages_are_marked(spark):
    df = pages(spark, [OTHER, "<p>Only one paragraph, without any mark, but with enough words for a text.</p>"])
    model = html_text.train_content_model(df)
    got = {r.page_id: r.text for r in html_text.extract_main_text(df, model).collect()}
    assert got == {0: ARTICLE, 1: "Only one paragraph, without any mark, but with enough words for a text."}
    rare = pages(spark, [PAGE.format(i=i) for i in range(20)] + ["<p>x</p>"] * 2_000)
    few = html_text.train_content_model(pages(spark, [PAGE.format(i=i) for i in range(20)]), 20)
    assert html_text.train_content_model(rare, 20).seen == few.seen


def test_wrappers_do_not_hide_the_article_they_hold():
    text = "A long paragraph of the article with many words in it, as usual."
    side = "<div class=sidebar><p>Side note with several words</p></div><div id=comments><p>I disagree.</p></div>"
    model = html_text.ContentModel(html_text.starting_counts())
    for before, after in [("<div class='layout has-sidebar'><article>", "</article>{}</div>"),
                          ("<div class='layout has-sidebar'><div>", "</div>{}</div>"),
                          ("<form id=aspnetForm action=/><div>", "</div>{}</form>"),
                          ("<html><head><title>T</title><body><div>", "</div>{}"),
                          ("<html><head><title>T</title><div>", "</div>{}"),
                          ("<aside><article>", "</article></aside>{}")]:
        page = f"{before}<p>{text}</p><p>{text}</p>{after.format(side)}"
        assert html_text.main_text(page, model) == f"{text} {text}", page


def test_probabilities_equal_a_sum_over_all_labellings():
    from itertools import product
    from math import exp
    tree = html_text.PageTree("<div><p>One two</p><ul><li>Three</ul></div><p>Four")
    model = html_text.ContentModel({"label 0": 5, "label 1": 7, "0 tag p": 1, "1 tag p": 6, "pair 0 0": 4, "pair 1 1": 5})
    total, each = 0.0, [0.0] * len(tree.elements)
    for labels in product((0, 1), repeat=len(tree.elements)):
        score = sum(model.seen.get(f, (0.0, 0.0))[k] for e, k in zip(tree.elements, labels) for f in html_text.features(e))
        score += sum(model.pair[labels[e.parent]][k] for e, k in zip(tree.elements, labels) if e.parent >= 0)
        total += exp(score)
        each = [x + k * exp(score) for x, k in zip(each, labels)]
    assert all(abs(a - b / total) < 1e-9 for a, b in zip(model.probabilities(tree.elements), each))


def test_a_marked_article_keeps_all_its_content(spark):
    """With a model from pages that have lists in their menus only."""
    menu = "<ul><li><a href=/>Home</a><li><a href=/a>About</a></ul>"
    df = pages(spark, [PAGE.replace("<nav>", f"<div class=top>{menu}</div><nav>").format(i=i) for i in range(30)])
    model = html_text.train_content_model(df)
    page = (f"<body><nav>{menu}</nav>{menu}<article><h1>Title</h1><ul><li>One<li>Two</ul>"
            "<div class='social-history'><p>A patient's past.</p></div><div class='social-links'>Like us</div>"
            "<table><caption>Table</caption><tr><th>a<td>1</table><figure><figcaption>Caption</figcaption></figure>"
            "<dl><dt>Term<dd>Meaning</dl><pre>x  y</pre><aside>Aside</aside><div class=comments>No!</div></article>"
            f"<footer>{menu}</footer></body>")
    assert html_text.main_text(page, model) == ("Title One Two A patient's past. Table a 1 Caption Term Meaning x y")
