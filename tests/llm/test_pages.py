"""Main text of made-up pages."""

from __future__ import annotations

import time

import pytest

from deskcrm.llm import pages
from deskcrm.llm.page_samples import pages as sample_pages


@pytest.fixture(scope="module")
def model():
    return pages.PageModel()


PAGE = """<!doctype html><html><head><title>Shop</title><style>p {{color: red}}</style></head><body>
<nav class="menu"><ul><li><a href="/">Home</a></li><li><a href="/news">News</a></li></ul></nav>
<div class="cookie-banner">We use cookies. <button>OK</button></div>
<article><h1>Tea &amp; biscuits</h1><p>Tea   is\n a <b>hot</b> drink.</p><p>It was made for us.</p>{0}<script>var x = "<p>no</p>";</script></article>
<section id="comments"><div class="comment"><p>First! I love this tea, it is great.</p></div></section>
<footer><p>Copyright by the shop.</p></footer></body></html>"""


def test_article(model):
    long = "".join(f"<p>Cup number {i} was filled with tea, and it was good.</p>" for i in range(2_000))
    short, large = model.texts([PAGE.format(""), PAGE.format(long)])
    assert short == "Tea & biscuits\nTea is a hot drink.\nIt was made for us."
    assert large.count("\n") == 2_002 and "cookies" not in large and "Copyright" not in large and "First!" not in large


def test_head_without_end_and_closed_svg(model):
    """The end of a head may be left out, with or without a body tag, and <svg/> holds nothing."""
    page = PAGE.format("")
    wanted = model.texts([page])[0]
    open_heads = [page.replace("</head>", ""), page.replace("</head><body>", ""), page.replace("</title>", ""), page.replace("Shop</title>", "a < b</title>")]
    icons = [page.replace("<article>", f"{icon}<article>") for icon in ("<svg/>", '<svg class="a>b" />', "<svg><title>x</title><text>icon</text></svg>")]
    assert model.texts(open_heads + icons) == [wanted] * 7


def test_held_out_layouts(model):
    """On layouts made with another seed, nearly all words of articles are found and few others."""
    texts = model.texts(list(sample_pages(200, seed=99)))
    wanted = [p.count("yes") for p in sample_pages(200, seed=99)]
    yes, no = sum(t.count("yes") for t in texts), sum(t.count("no") for t in texts)
    assert yes >= 0.97 * sum(wanted) and no <= 0.03 * yes


def test_odd_pages(spark, model):
    rows = [(0, "u", None), (1, "u", ""), (2, None, "plain text, no markup"), (3, "u", "<p>open <b>never closed"), (3, "u", "<" * 500), (None, "u", "<div " * 3_000), (5, "u", "<div>" * 3_000 + "deep")]
    web = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'x' as text", "1 as _0")
    found = pages.main_text(web, model)
    assert found.columns == ["page_id", "url", "text"] and found.count() == len(rows)
    assert found.filter("page_id < 2 and text != ''").count() == 0
    assert pages.main_text(web.limit(0), model).count() == 0


@pytest.mark.parametrize("broken", ["<a ", "<b>", "<i><table><b></i>", "<p><b></i>", "</i><b>"])
def test_long_broken_pages_take_linear_time(model, broken):
    start = time.perf_counter()
    pages.parse(broken * (1_000_000 // len(broken)))
    assert time.perf_counter() - start < 20
    assert pages.parse("x <a b <!-- c").texts[0][2] == "x &lt;a b "
