"""Test article extraction across page layouts. All pages are synthetic."""

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logmill.llm.pages import extraction
from logmill.llm.pages.extraction import (
    cluster_threshold,
    extract_main_text,
    extract_article_text,
    smooth,
)
from tests.llm.texts import make_documents_df, random_prose, to_sorted_tuples

RNG = random.Random(0)
FIRST, SECOND, REMARK, NOTICE = (
    random_prose(RNG, word_count) for word_count in (60, 40, 150, 15)
)
BODY = f"<p>{FIRST}</p><h2>Next</h2><p>{SECOND}</p><p>Short.</p>"
ARTICLE_TEXT = f"Title {FIRST} Next {SECOND} Short."
LINKS = "".join(f'<a href="/{n}">Section {n}</a> ' for n in range(6))
MENU = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6)) + "</ul>"
)
BUY_BUTTON = (
    '<div><div><a href="/buy"><img src="a.png"><span>Buy</span></a></div></div>'
)
LIKE_BUTTON = "<div><span><b><i>Like</i></b></span></div>"

LAYOUTS = {
    "semantic": f"""<!DOCTYPE html><html><head><title>Site</title><style>p{{x:1}}</style>
        <script>var t="</p>";</script></head><body><header><h1>Site</h1></header><nav>{MENU}</nav>
        <main><article><header><h1>Title</h1><div>by someone</div></header>{BODY}
        <aside>{NOTICE}</aside><footer>{NOTICE}</footer><article><p>{REMARK}</p></article></article>
        <form><p>{NOTICE}</p><button>Send</button></form></main><footer>{NOTICE}</footer>""",
    "named": f"""<body class="comments-open"><div id="cookieBar">{NOTICE}</div><div>{MENU}</div>
        <div class="page has-sidebar"><div class="post"><h1>Title</h1><div class="text">
        <div class="ad-slot">{NOTICE}</div>{BODY}<p hidden>{NOTICE}</p></div></div>
        <div id="comments"><p>{REMARK}</p></div><div class="sidebar"><p>{REMARK}</p></div></div>""",
    "nameless": f"""<div class="c1">{NOTICE}</div><div class="c2">{MENU}</div>
        <div class="c3"><h1>Title</h1>{BODY}</div><div class="c4"><h3>More</h3>{MENU}</div>
        <div class="c5"><div class="c6"><b>reader</b><p>{REMARK}</p><a href="#">Answer</a></div>
        <div class="c6"><b>reader</b><p>{REMARK}</p></div></div><div class="c7">{NOTICE}</div>""",
    "table": f"""<table><tr><td colspan=2>{LINKS}<tr><td>{MENU}<td><h1>Title</h1>{BODY}
        <tr><td>{NOTICE}</table>""",
    "flat": f"""<div>{NOTICE}</div><p>{LINKS}</p><h1>Title</h1>{BODY}<div>{LINKS}</div>
        <div>(c)</div>""",
    "breaks": f"""<div>{LINKS}</div><div id="a"><h1>Title</h1>{FIRST}<br><br>Next<br>{SECOND}<br>
        Short.</div><div>{NOTICE}</div>""",
    "sections": f"""{MENU}<div><h1>Title</h1><section><p>{FIRST}</p></section><section><h2>Next</h2>
        <p>{SECOND}</p></section><section><p>Short.</p></section></div><div>{NOTICE}</div>""",
    "subsections": f"""{MENU}<section><h1>Title</h1><section><section><p>{FIRST}</p></section>
        </section><section><h2>Next</h2><p>{SECOND}</p><p>Short.</p></section></section>""",
    "parts": f"""{MENU}<div class="e1ad4"><h1>Title</h1><div class="a"><p>{FIRST}</p></div>
        <div class="b"><h2>Next</h2><p>{SECOND}</p><p>Short.</p></div>
        <div><div><b>reader</b><p>{NOTICE}</p></div></div></div>""",
    "in a form": f"<form><div>{MENU}</div><div><h1>Title</h1>{BODY}</div></form>",
    "misleading class": f"""<div class="content-sidebar-wrap"><div><h1>Title</h1>{BODY}</div>
        <div class="sidebar"><p>{REMARK}</p></div></div>""",
    "lists": f"""<div>{MENU}</div><div><h1>Title</h1><blockquote><p>{FIRST}</p></blockquote>
        <ul><li>Next<li>{SECOND}</ul><table><tr><td>Short.</table></div>""",
    "divisions": f"""{MENU}<div><h1>Title</h1><div>{FIRST}</div><div>Next</div><div>{SECOND}</div>
        <div>Short.</div></div><div>{NOTICE}</div>""",
    "sections named by subject": f"""<article><h1>Title</h1><section id="related-work">
        <p>{FIRST}</p></section><div id="market-share"><h2>Next</h2><p>{SECOND}</p></div>
        <p>Short.</p><div class="related-posts">{MENU}</div></article>""",
    "lead in the header": f"""<article><header><h1>Title</h1><p>{FIRST}</p></header><h2>Next</h2>
        <p>{SECOND}</p><p>Short.</p></article>""",
    "linked items and cells": f"""{MENU}<article><h1>Title</h1><p>{FIRST}</p>
        <ul><li><a href="/n">Next</a></ul><p>{SECOND}</p>
        <table><tr><td><a href="/s">Short.</a></table></article>""",
    "lesser headline in a form": f"<form>{MENU}<article><h2>Title</h2>{BODY}</article></form>",
    "highlighted code at the end": f"""<article><h1>Title</h1><p>{FIRST}</p><h2>Next</h2>
        <p>{SECOND}</p><pre>{"".join(map("<i>{}</i>".format, "Short."))}</pre></article>""",
    "thousands of comments": f"""<article><h1>Title</h1>{BODY}</article>
        <div id="comments">{f"<p>{NOTICE}</p>" * 20_000}</div>""",
    "unnamed adverts at the end": f"<article><h1>Title</h1>{BODY}{BUY_BUTTON}{LIKE_BUTTON}</article>",
    "one unnamed advert at the end": f"<article><h1>Title</h1>{BODY}{BUY_BUTTON}</article>",
    "unnamed adverts in between": f"""<article><h1>Title</h1><p>{FIRST}</p>{BUY_BUTTON}{LIKE_BUTTON}
        <h2>Next</h2><p>{SECOND}</p><p>Short.</p></article>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract_article_text(LAYOUTS[layout]) == ARTICLE_TEXT


def test_handles_html_entities_whitespace_and_inline_markup():
    html = "<p> a&amp;b \n&lt;p&gt;&nbsp;&#233;<!-- no --> un<b>bro<i>ken</b> <a href=x>link</a>"
    assert extract_article_text(html) == "a&b <p> é unbroken link"


@pytest.mark.parametrize("html", ["", " ", f"<nav>{NOTICE}</nav>", MENU, "<script>a"])
def test_page_without_article_returns_empty_text(html):
    assert extract_article_text(html) == ""


TAGS = "p div article main form h1 header li ul td tr table a b svg nav section".split()
MALFORMED_MARKUP = "< <! <![x <a/> &# &#x110000;".split()
MARKUP_FRAGMENTS = [
    *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")),
    *MALFORMED_MARKUP,
]


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(
        st.sampled_from([*MARKUP_FRAGMENTS, *["some words "] * 12, f"&#{'9' * 5000};"])
    )
)
def test_arbitrary_markup_does_not_raise(fragments):
    text = extract_article_text("".join(fragments))
    assert text == " ".join(text.split())


def test_smoothing_raises_short_line_between_long_lines_above_threshold():
    smoothed = smooth(np.array([0, 0, 3, 0, 0, 0, 5, 5, 1, 5, 5.0]), 1)
    assert np.flatnonzero(smoothed >= cluster_threshold(smoothed)).tolist() == [
        6,
        7,
        8,
        9,
        10,
    ]


def test_extraction_requires_smoothing_and_thresholding(monkeypatch):
    html = f"<div><h1>Title</h1>{BODY}<p>It is <a href=x>the</a> end.</p></div>"
    assert extract_article_text(html) == f"{ARTICLE_TEXT} It is the end."
    with monkeypatch.context() as patch:
        patch.setattr(extraction, "smooth", lambda values, *_: values)
        assert extract_article_text(html) == ARTICLE_TEXT
    monkeypatch.setattr(extraction, "cluster_threshold", lambda _: 0)
    assert (
        extract_article_text(LAYOUTS["unnamed adverts at the end"])
        == f"{ARTICLE_TEXT} Buy Like"
    )
    assert REMARK in extract_article_text(LAYOUTS["semantic"])


def reference_dense_cluster(blocks):
    """Cluster (text, tag count) blocks by text density and return the dense cluster's texts."""
    densities = [len(text) / (len(text) + 20 * tag_count) for text, tag_count in blocks]
    scores = []
    for i in range(len(blocks)):
        window = range(max(i - 3, 0), min(i + 4, len(blocks)))
        weights = [math.exp(-0.5 * ((j - i) / 0.75) ** 2) for j in window]
        mean = math.sumprod(weights, densities[window.start : window.stop]) / sum(
            weights
        )
        scores.append(min(mean, 4 * densities[i]))

    def sum_squared_errors(threshold):
        dense_scores = [score for score in scores if score >= threshold]
        centroid = sum(dense_scores) / len(dense_scores)
        return sum((score - centroid * (score >= threshold)) ** 2 for score in scores)

    threshold = min(scores, key=sum_squared_errors)
    return [
        text
        for (text, _), score in zip(blocks, scores, strict=True)
        if score >= threshold
    ]


@pytest.mark.parametrize("container", ["article", "div"])
def test_block_selection_without_class_or_id_matches_reference(container):
    rng = random.Random(1)
    for _ in range(300):
        blocks = [
            (random_prose(rng, rng.choice([1, 3, 40])), rng.randint(1, 9))
            for _ in range(12)
        ]
        blocks.insert(rng.randrange(13), (FIRST, 1))
        html = "".join(
            f"<div>{'<img>' * tag_count}{text}</div>" for text, tag_count in blocks
        )
        assert extract_article_text(f"<{container}>{html}</{container}>") == " ".join(
            reference_dense_cluster(blocks)
        )


def test_extracts_main_text_from_dataframe(spark):
    long_html = "<div>" * 3000 + f"<p><b>{FIRST}" * 5000
    rows = [(1, None), (2, ""), *[(None, LAYOUTS["named"])] * 2, (3, long_html)]
    pages_df = make_documents_df(spark, rows, "page_id long, html string, text string")
    result_df = extract_main_text(pages_df)
    assert sorted(result_df.columns) == sorted(pages_df.columns)
    expected = [
        (1, ""),
        (2, ""),
        *[(None, ARTICLE_TEXT)] * 2,
        (3, " ".join([FIRST] * 5000)),
    ]
    assert to_sorted_tuples(result_df.select("page_id", "text")) == to_sorted_tuples(
        expected
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []
