"""Main text of web pages.  All pages are made up for these tests."""

from __future__ import annotations

from railyard.llm import html_text
from railyard.llm.html_text import DEFAULT_WEIGHTS, main_text

STORY = "The quick brown fox jumps over the lazy dog near the old river bank every single morning."

WHOLE = f"""<!DOCTYPE html><html><head><title>Not this</title><style>p {{}}</style></head>
<body class="has-sidebar"><header><a href="/">Site name</a></header>
<nav><ul><li><a href="/a">Home</a></li><li><a href="/b">About us</a></li></ul></nav>
<div class="cookie-notice">We use cookies on this site to make it better for you and for everybody else.</div>
<article><header><h1>Fox &amp; dog</h1></header><p>{STORY}</p>
<aside>Read also some other stories</aside><div class="ad-slot">Buy this now, it is cheap and good</div>
<script>var t = "</p><p>no";</script><p>Short<b>er</b>.<br>End&nbsp;here</p>
<form><input name="q">Sign up here</form><footer>By somebody</footer></article>
<section id="comments"><article><p>I liked this very much and I want to write a long comment about it.</p></article></section>
<footer>&copy; 2020 somebody</footer></body></html>"""

PLAIN = f"""<body><div id="top-menu"><a href="/">Home</a> <a href="/x">News</a></div>
<table><tr><td><a href="/1">One</a></td><td><a href="/2">Two</a></td></tr></table>
<div><h1>Fox</h1><p>{STORY}</p><ul><li>First of all the things that foxes like to do</li></ul><p>{STORY}</p></div>
<div><a href="/p">Privacy</a> <a href="/t">Terms</a> <a href="/c">Contact</a></div></body>"""


def test_boilerplate_inside_and_around_the_article_goes():
    assert main_text(WHOLE, DEFAULT_WEIGHTS) == f"Fox & dog {STORY} Shorter. End here"


def test_pages_without_marked_content_are_cut_by_score():
    assert main_text(PLAIN, DEFAULT_WEIGHTS) == (
        f"Fox {STORY} First of all the things that foxes like to do {STORY}")


def test_broken_pages_have_a_defined_text():
    for empty in (None, "", " ", "<", "<p>", "<!-- never closed", "<script>var a", "<nav>Home"):
        assert main_text(empty, DEFAULT_WEIGHTS) in ("", "<")
    assert main_text("plain words only", DEFAULT_WEIGHTS) == "plain words only"
    assert main_text("3 < 4 and 5 > 4", DEFAULT_WEIGHTS) == "3 < 4 and 5 > 4"
    assert main_text(f'<p title="never closed>{STORY}</p><p>More</p>', DEFAULT_WEIGHTS) == f"{STORY} More"
    assert main_text(f"<nav>Menu<article><p>{STORY}</article>", DEFAULT_WEIGHTS) == STORY
    many = "<div>" * 20_000 + "word " * 200_000 + "</section></div>" * 20_000
    assert main_text(many, DEFAULT_WEIGHTS).count("word") == 200_000
    assert len(main_text('<a "' * 100_000 + ">" + STORY, DEFAULT_WEIGHTS)) > 0


def test_weights_and_texts_of_a_table(spark):
    pages = [(1, "u1", WHOLE, "x"), (2, None, PLAIN, "x"), (3, "u3", None, "x"), (3, "u3", "", "x")]
    docs = spark.createDataFrame(pages, "page_id bigint, url string, html string, text string")
    weights = html_text.learn_weights(docs)
    assert weights["text"] > 0 and weights["link"] > 0
    assert all(w < 0 for k, w in weights.items() if k not in ("text", "link"))
    rows = html_text.extract_text(docs, weights).collect()
    assert [(r.page_id, r.url) for r in rows] == [p[:2] for p in pages]
    assert [r.text for r in rows] == [main_text(p[2], weights) for p in pages]
    assert [r.n_chars for r in rows] == [len(r.text) for r in rows] and rows[2].text == ""
    assert html_text.learn_weights(docs.limit(0)) == DEFAULT_WEIGHTS
    assert html_text.extract_text(docs.limit(0), weights).count() == 0
