"""Tests for main text extraction, boilerplate removal and per-host consensus paths."""

import re
from html import unescape

import pytest

from searchtide.llm.extraction import (
    find_consensus_paths,
    extract_main_text,
    page_texts,
)
from searchtide.llm.html_page import Page
from tests.llm import plain

PAGES_SCHEMA = "page_id long, url string, html string"
BODY_HTML = "<p>The first paragraph has <a href='/x'>a link</a> in it.</p><p>The second has none.</p>"
EXPECTED_TEXT = "Title\n\nThe first paragraph has a link in it.\n\nThe second has none."
COMMENTS_HTML = "<p>" + "Readers go on and on. " * 30 + "</p>"
NAV_LINKS_HTML = "<ul>" + "<li><a href='/'>Section</a>" * 5 + "</ul>"


def extract_page_text(html):
    page = Page(html)
    return page.text(page.best_path())


@pytest.mark.parametrize(
    "html",
    [
        f"<h1>Title</h1>{BODY_HTML}",
        f"<header><h1>Site</h1></header><main><h1>Title</h1><div>{BODY_HTML}</div></main>",
        f"<article><header><h1>Title</h1></header>{BODY_HTML}<footer>Tags</footer></article>",
        f"<article><h1>Title</h1><div class='ad-slot'>Buy</div><div><div>{BODY_HTML}</div></div>"
        f"<form><label>Mail</label></form><section id='comments'><article>{COMMENTS_HTML}</article>",
        f"<div class='cookieNotice'>{COMMENTS_HTML}</div><div class='x'><h1>Title</h1>{BODY_HTML}</div>"
        f"<aside>{COMMENTS_HTML}</aside><div role='contentinfo'>Legal</div>",
        f"<div class='a'>{NAV_LINKS_HTML}</div><div class='b'><h2>Title</h2>{BODY_HTML}</div><div>Legal</div>",
        f"<form><div class='sidebar-left'><div><h1>Title</h1>{BODY_HTML}</div>{NAV_LINKS_HTML}</div></form>",
        f"<div class='k'><div class='m'><h1>Title</h1>{BODY_HTML}</div>"
        f"<div class='q'>{'<div><p>A reader has much to say on this.</p></div>' * 8}</div></div>",
        f"<div class='post'><div class='post-header'><h1>Title</h1></div><div><div>{BODY_HTML}",
        f"<div><h1>Title</h1>{BODY_HTML.replace('p>', 'section>')}</div><div>Legal</div>",
        f"<table><tr><td>{NAV_LINKS_HTML}<td><h1>Title</h1>{BODY_HTML}<tr><td>Legal</table>",
        f"<body class='has-sidebar'><article class='post tag-social'><h1>Title</h1>{BODY_HTML}"
        "<p hidden>No</p><span style='display: none'>No</span></article>",
    ],
)
def test_extracts_main_text_across_layouts(html):
    assert extract_page_text(html) == EXPECTED_TEXT


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>a\n\t b<br>c<b>d</b> <P>e", "a b cd\n\ne"),
        ("<p>&lt;b&gt; &amp;amp; &#233;&#x1F32E; &amp x &am", "<b> &amp; é🌮 & x &am"),
        (
            "<title>t</title><script>'</p><p>x'</script><!-- <p>y --><STYLE>z</STYLE>text",
            "text",
        ),
        (
            "<p title='a > b'>1 < 2</i></div> <img alt=\"<p>\">and 3<p unclosed",
            "1 < 2 and 3",
        ),
        ("<ul><li>a<ul><li>b</ul><li>c</ul><pre> d\n e</pre>", "a\n\nb\n\nc\n\nd e"),
        ("<nav>Menu</nav><div class='ad'>Buy</div><footer>Legal</footer>", ""),
        ("<p>text<script>never closed", "text"),
        ("<p>&#" + "9" * 5000 + ";", "�"),
        ("<article>" + "<div>" * 3000 + "deep", "deep"),
    ],
    ids=range(9),
)
def test_handles_markup_edge_cases(html, text):
    assert extract_page_text(html) == text


def test_host_consensus_overrides_wrong_page_container(spark, no_broadcast):
    def make_page(post_id, sibling_html):
        return f"<div class='s post-{post_id}'><h2>Title</h2>{BODY_HTML}</div><div class='t'>{sibling_html}"

    misleading_html = make_page(9, COMMENTS_HTML)
    rows = [(n, f"https://News.example/{n}", make_page(n, "Hi")) for n in range(3)]
    rows += [
        (3, "http://user@news.example:80?q", misleading_html),
        (4, "//other.example", misleading_html),
    ]
    rows += [
        (
            5,
            "https://news.example/another-template",
            f"<main><h1>Title</h1>{BODY_HTML}</main>",
        )
    ]
    pages = plain.table(spark, rows, PAGES_SCHEMA)
    assert find_consensus_paths(pages).collect() == [
        ("news.example", ["body>div.post-#.s"])
    ]
    actual = sorted(extract_main_text(pages).select("page_id", "text").collect())
    assert [row.text == EXPECTED_TEXT for row in actual] == [
        True,
        True,
        True,
        True,
        False,
        True,
    ]


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "http://a/", None),
        (2, "http://a/", ""),
        (None, None, "x"),
        (None, None, "x"),
    ]
    rows += [(3, "", "<article>" + "<p>word</p>" * 50_000)]
    pages = plain.table(spark, rows, PAGES_SCHEMA, ["host", "text", "paths"])
    actual = extract_main_text(pages)
    assert actual.columns == [
        "page_id",
        "url",
        "html",
        "odd.name",
        "host",
        "paths",
        "text",
        "path",
    ]
    long_text = "\n\n".join(["word"] * 50_000)
    assert sorted(row.text for row in actual.collect()) == ["", "", long_text, "x", "x"]
    assert extract_main_text(pages.limit(0)).collect() == []


def test_extracts_article_text_from_sample_pages(spark, sample_dir, sample_rows):
    expected = []
    for page_id, url, html in sample_rows("pages", "page_id", "url", "html"):
        blocks = re.search("<article>(.*)</article>", html, re.DOTALL)[1].split("<p>")
        texts = [
            " ".join(unescape(re.sub("<[^>]*>", "", block)).split()) for block in blocks
        ]
        text = "\n\n".join(filter(None, texts))
        expected.append((page_id, url, text, len(text)))
    assert sorted(page_texts(spark, sample_dir).collect()) == sorted(expected)
