"""Main text of pages: whole articles, nothing around them, and time that grows with the page only.

All pages are made up for these tests.
"""

from __future__ import annotations

import time

import pytest

from sitelens.llm.html_text import extract_text, main_text

LINE = "This is a sentence, with words; it goes on for quite some time, as they do."
ARTICLE = f"<p>{LINE}</p>" * 4
TEXT = " ".join([LINE] * 4)


@pytest.mark.parametrize("around", [
    '<div class="content has-sidebar">{}</div>', '<article class="post no-comments">{}</article>',
    '<div data-id="search">{}</div>', '<div title="id=menu class=ad">{}</div>', "<form id=page><div>{}</div></form>",
    '<div class="widget">{}</div>', "<nav><a href=/>Home</a></nav><main>{}</main><footer>The end.</footer>",
])
def test_article_is_kept_whole_whatever_its_names(around):
    assert main_text(f"<body>{around.format(ARTICLE)}</body>") == TEXT


def test_ratios_drop_menus_and_adverts_without_telling_names():
    page = ('<body><div class="k1"><a href="/">Home</a> <a href="/n">News</a></div><div class="k2">Buy now, cheap.</div>'
            f'<div class="k3"><h1>Title</h1><div class="k4">{ARTICLE}</div></div><div class="k5">Call us.</div></body>')
    assert main_text(page) == f"Title {TEXT}"


def test_tables_and_lists_of_the_article_stay():
    more = "<table><tr><td>Cell<td>12<tr><td>Other</table><ul><li><a href=x>One link</a><li>Two</ul>"
    for tag in ("div", "article", "section"):
        assert main_text(f"<{tag}>{ARTICLE}{more}</{tag}>") == f"{TEXT} Cell 12 Other One link Two"


def test_comments_forms_and_notices_inside_the_article_go():
    inner = (f'<div class="comment-list"><p>{LINE}</p></div><form>Mail <input></form><aside>Aside.</aside>'
             '<div id="cookie-notice">We use cookies.</div>')
    assert main_text(f"<article><header><h1>Title</h1></header>{ARTICLE}{inner}</article>") == f"Title {TEXT}"


def test_markup_and_characters():
    assert main_text("<p>a < b &lt; c &amp;&nbsp; <b>d</b>e<br>f<!-- > no --><script>'</p>'</script> g") == "a < b < c & de f g"
    assert main_text("<title>No</title><style>p{}</style>") == main_text("") == main_text(None) == ""


@pytest.mark.parametrize("piece", ["<a ", '<a b="', "<b>", "<div>", "<b><p></p>", "<p><td><b>", "<script>", "<!--",
                                   "<div><h1>a</h1>", "<table><tr><td>", "</", "<a b='x\""])
def test_broken_pages_take_time_in_proportion(piece):
    start = time.monotonic()
    main_text(piece * (300_000 // len(piece)))
    assert time.monotonic() - start < 20


def test_rows_of_the_table(spark):
    pages = spark.createDataFrame(
        [(1, "u", f"<p>{LINE}</p>", "x"), (1, "u", f"<p>{LINE}</p>", "x"), (2, None, None, "x"), (None, "v", "", None)],
        "page_id long, url string, html string, text string")
    rows = sorted(map(tuple, extract_text(pages).collect()), key=str)
    assert rows == sorted([(1, "u", LINE, len(LINE))] * 2 + [(2, None, "", 0), (None, "v", "", 0)], key=str)
    assert extract_text(pages.limit(0)).count() == 0
