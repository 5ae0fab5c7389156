"""Whole articles: lists, tables, quotations and code stay, notices go, and broken pages take no longer than others."""

import time

import pytest

from panelguard.llm import main_text

SAY = "A paragraph of the story that goes on for quite a while, as such paragraphs do."


@pytest.fixture(scope="module", params=[20, 60, 150, 200])
def field(spark, sf001, request):
    return main_text.learn_field(spark.read.parquet(f"{sf001}/pages.parquet"), request.param)


def texts(spark, field, pages):
    table = spark.createDataFrame(list(enumerate(pages)), "page_id bigint, html string").selectExpr("page_id", "'u' AS url", "html")
    return [r.text for r in main_text.main_texts(table, field).orderBy("page_id").collect()]


def test_articles_are_kept_whole(spark, field):
    inner = [
        "<ul><li>One</li><li><a href='/x'>Two</a></li></ul>", "<table><tr><th>Unit</th><td>1</td></tr></table>", "<blockquote>Said so.</blockquote>",
        "<pre><code>x = 1</code></pre>", "<figure><img src=a><figcaption>Seen here</figcaption></figure>", "<dl><dt>Term</dt><dd>Meaning</dd></dl>"]
    want = ["One\nTwo", "Unit\n1", "Said so.", "x = 1", "Seen here", "Term\nMeaning"]
    page = "<body><nav><ul><li><a href='/'>Home</a></li></ul></nav><article><h1>Title</h1><p>{0}</p>{1}<p>{0}</p></article><footer>(c)</footer>"
    assert texts(spark, field, [page.format(SAY, part) for part in inner]) == [f"Title\n{SAY}\n{part}\n{SAY}" for part in want]


@pytest.mark.parametrize("around", ['<div class="notice">', '<p class="alert">', '<form>', '<div class="ad-box">', '<section id="comments">'])
def test_notices_in_an_article_go(spark, field, around):
    page = f"<article><p>{SAY}</p>{around}{SAY} Or not.</{around[1:].split()[0].strip('>')}><p>{SAY}</p></article>"
    assert texts(spark, field, [page]) == [f"{SAY}\n{SAY}"]


@pytest.mark.parametrize("piece", ["<a ", "<a b='", '<a b="c', "<!x ", "<!--", "</b ", "<script ", "<script>", "<i><div>", "<b c=\"'>", "&amp", "<"])
def test_broken_pages_take_linear_time(piece):
    start = time.process_time()
    main_text.page_blocks("<p>Text.</p>" + piece * (1_200_000 // len(piece)) + "</span>" * 50_000)
    assert time.process_time() - start < 20


def test_a_quote_without_end_spares_the_rest():
    page = "<article><p>One.</p><a href=\"x>link</a><p>Two, isn't it.</p></article>"
    assert [b.text for b in main_text.page_blocks(page)] == ["One.", "link", "Two, isn't it."]
    assert [b.text for b in main_text.page_blocks('<p>If a <b and c')] == ["If a <b and c"]
    assert [b.text for b in main_text.page_blocks('<p class="x"">One.</p>')] == ["One."]
