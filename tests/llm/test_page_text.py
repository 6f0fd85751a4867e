"""Page text on made-up pages, and the minimum cut against all labellings."""

import itertools
import random

import numpy as np

from strata.llm import page_text

# A made-up page: names of regions, broken markup, and a paragraph between two adverts.
PAGE = """<!doctype html><html><head><title>No</title><style>p{}</style><script>var t="</p><p>no";</script></head>
<body class="has-sidebar"><header><h1>Site</h1></header><nav><ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul></nav>
<!-- <p>no</p> --><div class="cookie-notice"><p>We use cookies. Accept them all.</p></div>
<article><header><h1>Title &amp; more</h1></header><p>First&nbsp;part<br>of <b>a</b>b&#33;
<p>Short.</p><div class="ad-slot"><p>Buy this now. It is cheap.</p></div><p>x &lt; y</p>
<ul><li>one</li><li>two</li></ul><div id="comments"><p>A reader wrote a long opinion about it. It was good.</p></div></article>
<aside><p>Related reading for you. Do read on.</p></aside><form><p>Your name.</p><input></form>
<footer><p>&copy; Site. All rights reserved.</p></footer>"""


def test_named_regions():
    assert page_text.main_text(PAGE).split("\n") == ["Title & more", "First part of ab!", "Short.", "x < y", "one", "two"]


def test_unnamed_regions():
    prose = "This is a long paragraph of plain prose, which says something. It has a few sentences in it. They end here."
    links = "".join(f"<div><a href=/{i}>Link {i}</a></div>" for i in range(8))
    page = f"<body><div>{links}</div><div><p>{prose}</p><p>{prose}</p><div>And so on</div><p>{prose}</p></div><div>{links}</div>"
    assert page_text.main_text(page).split("\n") == [prose, prose, "And so on", prose]


def test_any_string_is_read():
    assert page_text.main_text("") == page_text.main_text("<p></p><") .strip("<") == ""
    rng = random.Random(1)
    parts = ["<p>", "</p>", "<", ">", "<!--", "-->", '"', "<a href='", "</article>", "<article>", "&amp", "<script>", "x ", "<td>"]
    for _ in range(300):
        page_text.main_text("".join(rng.choices(parts, k=40)))
    long = "<article>" + "<p>word.</p>" * 20_000 + "<div>" * 2000
    assert page_text.main_text(long).count("\n") == 19_999


def test_minimum_cut():
    rng = random.Random(2)
    for _ in range(150):
        n = rng.randrange(1, 8)
        gains = np.array([rng.randrange(-6, 7) for _ in range(n)])
        ties = [(a, b, rng.randrange(4)) for a, b in itertools.combinations(range(n), 2) if rng.random() < 0.5]

        def cost(side):
            return (sum(abs(g) for g, s in zip(gains, side) if (g > 0) != s and g)
                    + sum(c for a, b, c in ties if side[a] != side[b]))

        found = page_text.content_side(gains, ties)
        assert cost(found) == min(map(cost, itertools.product([False, True], repeat=n)))


def test_extraction_keeps_other_columns(spark):
    pages = spark.createDataFrame([(1, PAGE, "old", 5), (1, PAGE, "old", 5), (2, None, None, None), (None, "", "", 1)],
                                  "page_id long, html string, text string, row int")
    weights = page_text.fit_shape_weights(pages)
    got = page_text.extract_text(pages, weights)
    assert got.columns == ["page_id", "row", "text"]
    assert sorted(((r.page_id or 0), r.row, r.text[:5]) for r in got.collect() if r.text) == [(1, 5, "Title")] * 2
    assert got.count() == 4
    assert (page_text.fit_shape_weights(pages.limit(0)) == page_text.START_WEIGHTS).all()
