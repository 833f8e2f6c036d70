from __future__ import annotations

import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopstar.llm.html_text import extract_text, main_text, minimum_cut

WEIGHTS = st.integers(-5, 5)


@settings(max_examples=200, deadline=None)
@given(st.data())
def test_cut_is_as_cheap_as_the_best_of_all(data):
    costs = data.draw(st.lists(WEIGHTS, min_size=1, max_size=7))
    pairs = list(itertools.combinations(range(len(costs)), 2))
    edges = [(a, b, w) for a, b in pairs if (w := data.draw(st.integers(0, 3)))]

    def price(content):
        wrong = sum(abs(c) for c, keep in zip(costs, content) if (c > 0) != keep and c)
        return wrong + sum(w for a, b, w in edges if content[a] != content[b])

    assert price(minimum_cut(list(map(float, costs)), edges)) == min(
        price(choice) for choice in itertools.product((False, True), repeat=len(costs))
    )


# An invented page with every kind of boilerplate around and inside the article.
PAGE = """<!DOCTYPE html><html><head><title>Site &amp; title</title><style>p{}</style><script>var t="</p>";</script></head>
<body class="has-sidebar"><header><a href="/">Home</a><p>The daily gazette of somewhere, founded long ago in a small town</p></header>
<div id="cookie-notice">We use cookies to make this site work better for all of our visitors.</div>
<nav><ul><li><a href="/a">News</a></li><li><a href="/b">Sport</a></li></ul></nav>
<main><article><header><h1>Floods &lt;again&gt;</h1></header><!-- lead -->
<p>The river  rose\n overnight&nbsp;and closed <b>two roads<p>Short.</p>
<div class="ad">Buy boots now, very cheap boots for wet feet</div>
<blockquote>It was &quot;high&quot;,&#x20;said a neighbour.</blockquote>
<ul><li>Mill Road</li><li><a href="/r">Station Road</a></li></ul>
<form><label>Your mail</label><input><button>Send</button></form></article>
<section class="comments"><p>First! I think that this was a really bad flood and I have seen many.</p></section></main>
<aside><p>Most read this week: ten long stories about cats and what they eat</p></aside>
<footer>&copy; Gazette. All rights reserved.</footer>"""


def test_article_is_kept_whole_and_nothing_else():
    assert main_text(PAGE) == "\n".join(
        [
            "Floods <again>",
            "The river rose overnight and closed two roads",
            "Short.",
            'It was "high", said a neighbour.',
            "Mill Road",
            "Station Road",
        ]
    )


def test_pages_without_an_article_element():
    story = "A long paragraph about the harvest and the people who bring it in every year before the rain. "
    page = f'<div id="menu"><a href="/">Home</a></div><div class="story"><p>{story}</p><p>Yes.</p><p>{story}</p></div>'
    assert main_text(page + '<div class="footer">Imprint</div>') == f"{story.strip()}\nYes.\n{story.strip()}"


STORY = "<p>The mill was sold in spring, and its new owners want to grind rye again.</p>" * 4
TEXT = "\n".join(["The mill was sold in spring, and its new owners want to grind rye again."] * 4)
AROUND = '<div class="menu"><p>All parts of this site</p></div>'
TALK = '<div class="comments">' + "<article><p>I have been there and did not like it at all.</p></article>" * 40 + "</div>"


@pytest.mark.parametrize(
    "page",
    [
        f'<form id="aspnetForm">{AROUND}<div>{STORY}</div><form class="search">Find a page</form></form>',
        f'<form id="aspnetForm"><div class="layout has-sidebar">{AROUND}{STORY}{TALK}</div></form>',
        f'<div class="layout has-sidebar"><article>{STORY}</article>{AROUND}</div>{TALK}',
        f'<div class="with-header"><main>{STORY}</main></div>{TALK}',
        f'<article><div class="text share">{STORY}</div></article>{TALK}',
        f'<div class="story">{STORY}</div>{AROUND}{TALK}',
    ],
)
def test_wrappers_of_a_page_are_no_boilerplate_but_what_they_hold_can_be(page):
    assert main_text(page) == TEXT


def test_a_head_without_an_end():
    assert main_text(f"<html><head><title>Site</title><meta name=a><body>{STORY}") == TEXT
    assert main_text(f"<head><title>Site</title><link href=a>{STORY}") == TEXT


def test_links_and_single_words_are_part_of_an_article():
    link = '<p><a href="/mill">The old mill</a></p>'
    menu = '<ul><li><a href="/a">News</a></li><li><a href="/b">All sports today</a></li></ul>'
    assert main_text(f"<div>{menu}</div><div>{STORY}{link}{STORY}</div>") == f"{TEXT}\nThe old mill\n{TEXT}"
    assert main_text("<p>One</p><p>Two</p><p>Three</p>") == "One\nTwo\nThree"


@pytest.mark.parametrize("name", ["sidebar", "cookie-notice", "comments", "ad"])
def test_boilerplate_can_be_longer_than_the_article(name):
    long = f'<div class="{name}">' + "<p>Many more words that nobody came for, and more of them.</p>" * 500 + "</div>"
    assert main_text(f"<article>{STORY}</article>{long}") == TEXT
    assert main_text(f"<div>{STORY}</div>{long}") == TEXT


@pytest.mark.parametrize("html", ["", " ", "<", "<p", "&amp", "<html></html>", "</p></div>", "<nav>x</nav>", "<!--"])
def test_broken_pages_do_not_fail(html):
    assert isinstance(main_text(html), str)


def test_odd_rows(spark):
    long = "<article>" + "<p>word and word</p>" * 20_000 + "</article>"
    rows = [(1, "u", PAGE), (1, "u", PAGE), (2, None, None), (None, "v", ""), (3, "w", long)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    pages = pages.withColumns({"text": F.lit("x"), "id": F.lit(0), "n_chars": F.lit("y")})
    found = extract_text(pages).toPandas().set_index("url", drop=False)
    assert len(found) == len(rows)
    assert found.text[None] == found.text["v"] == ""
    assert found.n_chars["w"] == 20_000 * 14 - 1
    assert (found.n_chars == found.text.str.len()).all()
    assert extract_text(pages.limit(0)).count() == 0
