"""Ranked search, hard negatives and page texts against plain Python, on small rows made up for the tests."""
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from refundlens.llm import negatives, search
from refundlens.llm.main_text import extract_main_text
from refundlens.llm.markup import Page

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def plain_search(docs, queries, k):
    """Every document scored for every query, one term at a time."""
    def terms(text):
        return re.findall(TERM, re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))

    held = [(i, terms(t)) for i, t in docs]
    held = [(i, t) for i, t in held if t]
    n_docs, n_terms = len(held), sum(len(t) for _, t in held)
    out = []
    for query, text in queries:
        scores = []
        for doc_id, own in held:
            m = 25 + 75 * len(own) * n_docs // n_terms
            score = 0
            for term in terms(text):
                tf, df = own.count(term), sum(term in t for _, t in held)
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (1_000_000_000 * tf // (1000 * tf + 8 * m))
            if score > 0:
                scores.append((-score, doc_id))
        out += [(query, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_search_equals_scoring_every_pair(spark, monkeypatch):
    monkeypatch.setattr(search, "CELLS", 20)
    monkeypatch.setattr(search, "PIECE", 7)
    rng = np.random.default_rng(5)
    words = ["Ab", "ab", "c3", "É", "é", "x y", "long-word", "the", "the", "the", "q_r", "\U0001F600"]
    docs = [(i, " ".join(rng.choice(words, rng.integers(1, 30)))) for i in range(120)]
    docs += [(200, None), (201, ""), (202, "-- !"), (203, docs[0][1]), (204, docs[0][1]), (205, "the " * 3000)]
    queries = [(1, "the ab É"), (1, "c3 c3 LONG"), (2, None), (3, " "), (4, "unknown"), (5, "x y q"), (6, "the ab É")]
    got = search.search_documents(spark.createDataFrame(docs, "doc_id long, text string"),
                                  spark.createDataFrame(queries, "item_id long, text string"), 4)
    assert sorted(tuple(r) for r in got.drop("text").collect()) == plain_search(docs, queries, 4)


def test_search_of_odd_tables(spark):
    docs = spark.createDataFrame([(None, "one two", 1), (3, "one two", 1)], "doc_id long, text string, score int")
    queries = spark.createDataFrame([("one", "a", 7)], "text string, rank string, doc_id int")
    assert {(r["rank"], r.doc_id) for r in search.search_documents(docs, queries).collect()} == {(1, 3), (2, None)}
    assert search.search_documents(docs.limit(0), queries).count() == 0 == search.search_documents(docs, queries.limit(0)).count()


def test_search_in_several_goes(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"word{i % 7} and more") for i in range(50)], "doc_id long, text string")
    queries = spark.createDataFrame([(i, f"word{i}") for i in range(7)], "item_id long, text string")
    once = sorted(map(tuple, search.search_documents(docs, queries).collect()))
    monkeypatch.setattr(search, "INDEX_BYTES", 20)
    assert sorted(map(tuple, search.search_documents(docs, queries).collect())) == once and len(once) == 50


@pytest.mark.parametrize("scale", [1, 300, 1 << 20, 1 << 40, (1 << 62) - 1])
def test_packed_products_are_exact(scale):
    rng = np.random.default_rng(scale % 1000)
    rows, anchor = rng.integers(-scale, scale + 1, (40, 9)), rng.integers(-scale, scale + 1, 9)
    want = [sum(int(a) * int(b) for a, b in zip(row, anchor)) for row in rows]
    top = (1 << 63) - 1
    assert negatives.Packed(rows, scale).scores(anchor).tolist() == [max(-top, min(top, x)) for x in want]
    assert negatives.Packed(rows, 0).scores(np.zeros(9, int)).tolist() == [0] * 40


def plain_negatives(rows, positives, least, most, k):
    rows = [(i, y, v) for i, y, v in rows if i is not None and y is not None and v is not None and None not in v]
    out = []
    for anchor, label, point in rows:
        if anchor % 10 == 0:
            ranked = sorted((-sum(a * b for a, b in zip(point, v)), i, y) for i, y, v in rows)
            for s, i, _ in [r for r in ranked if r[2] == label and r[1] != anchor][:positives]:
                hard = [r for r in ranked if r[2] != label and least * -s <= 100 * -r[0] <= most * -s][:k]
                out += [(anchor, i, rank, r[1], -s, -r[0]) for rank, r in enumerate(hard, 1)]
    return sorted(out)


@pytest.mark.parametrize("blocks", [False, True])
def test_hard_negatives_equal_all_products(spark, monkeypatch, blocks):
    if blocks:
        monkeypatch.setattr(negatives, "BLOCK_COMPONENTS", 30)
        monkeypatch.setattr(negatives, "SLICE", 16)
    rng = np.random.default_rng(2)
    rows = [(i, int(rng.integers(3)), rng.integers(-3, 6, 4).tolist()) for i in range(150)]
    rows += [(160, None, [1, 2, 3, 4]), (170, 1, None), (180, 2, [1, None, 2, 3]), (None, 1, [1, 1, 1, 1]), (190, 1, []), (191, 0, [5])]
    rows += [(200 + i, 2, rows[0][2]) for i in range(30)]
    table = spark.createDataFrame(rows, "vec_id long, label int, vector array<long>")
    got = negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0, 3, 4)
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows, 3, 30, 90, 4)
    assert negatives.mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_components_are_rounded_down_and_odd_vectors_left_out(spark):
    rows = spark.createDataFrame([([0.5, -0.001],), ([float("nan")],), ([float("inf")],), ([None],), (None,), ([],)], "v array<float>")
    assert [r[0] for r in rows.select(negatives.quantised("v")).collect()] == [[128, -1], None, None, None, None, []]


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>if (a<b) document.write("</p><p>no")</script></head><body class="has-sidebar">
<div id="site-header"><h2>Brand</h2></div><nav><ul><li>Menu</ul></nav>{outside}<div class="cookie-notice">We use cookies</div>
<main><article class="post"><header><h1>Title &amp; more</h1></header><p>One&nbsp; <b>bo</b>ld<br>line<p>Two &lt;3 <!-- gone --> &eacute;
<div class="ad-slot"><div><p>Buy</div></div><ul><li>a<li>b</ul><form><p>Name</p></form><p>{inside}</p></article>
<section id="comments"><article class="comment"><p>First!</p></article></section></main><aside>More</aside><footer>End</footer></body></html>"""


def test_a_page_gives_its_article(spark):
    text = "Title & more\nOne bold line\nTwo <3 é\na\nb\n"
    assert "\n".join(t for _, t in Page(PAGE.format(outside="x", inside="last")).blocks) == text + "last"
    pages = [("http://a.example/1", PAGE.format(outside="x", inside="last")), (None, "<p>a</p>b"), ("no url", "plain < text &am"), ("", None),
             ("http://a.example/2", ""), ("http://a.example/3", "<p>cut off <a hre"), ("http://a.example/3", "<p>cut off <a hre")]
    rows = spark.createDataFrame([(u, h, "x", "y", "z") for u, h in pages], "url string, html string, text string, host string, page string")
    got = extract_main_text(rows)
    assert got.columns == ["url", "html", "host", "page", "text"]
    assert {(r.url, r.text) for r in got.collect()} == {
        ("http://a.example/1", text + "last"), (None, "a\nb"), ("no url", "plain < text &am"), ("", ""), ("http://a.example/2", ""),
        ("http://a.example/3", "cut off")} and got.count() == len(pages)
    assert extract_main_text(rows.limit(0)).count() == 0


def test_what_stays_the_same_on_a_host_is_template(spark):
    """Pages without any telling tag or class: only their neighbours show what is content."""
    def page(k, top="Daily News - all the news of the day"):
        extra = "<div>Server moves on Sunday, expect short breaks</div>" if k % 3 else ""
        return (f"<body>{extra}<div>{top}</div><div><h1>Story {k}</h1><p>{'Words of story %d. ' % k * 5}</p><p>A common line.</p></div>"
                f"<div>Printed in Springfield</div></body>")

    story = "Story {0}\n" + " ".join(["Words of story {0}."] * 5) + "\n"
    rows = [(f"https://news.example/{k}", page(k)) for k in range(12)]
    rows += [(f"https://copies.example/{k}", page(1)) for k in range(12)]
    got = {r.url: r.text for r in extract_main_text(spark.createDataFrame(rows, "url string, html string")).collect()}
    for k in range(12):
        assert got[f"https://news.example/{k}"] == story.format(k).strip()
        assert story.format(1) in got[f"https://copies.example/{k}"] and "Springfield" in got[f"https://copies.example/{k}"]
