"""Tests for extracting the main text from web pages. All pages defined here are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import read_table_rows, add_conflicting_columns
from tests.support import get_physical_plan, rows
from waypost.llm.main_text import extract_main_text, main_text
from waypost.llm.reports import html_extraction
from waypost.sources.tables import create_literal_table

FIRST_PARAGRAPH = "The river rose overnight, covered the lower meadow, and reached the old mill by dawn."
SECOND_PARAGRAPH = "Nobody was hurt, the miller said, although the flour, the sacks and the cart are lost."
BOILERPLATE_TEXT = (
    "Well, well, well, I have seen this before, many times, and nobody, nobody listened. "
    * 4
)
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
LINKS_HTML = "".join(
    f'<li><a href="/{n}">Another story, number {n} of many</a>' for n in range(9)
)
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML}</article>"
    f"<aside><p>{BOILERPLATE_TEXT}</aside><footer>{BOILERPLATE_TEXT}</footer>",
    "named": f'<div id="mainNav">{LINKS_HTML}</div><div class="post tag-cookies">{ARTICLE_HTML}</div>'
    f'<div id=comments><article class="content"><p>{BOILERPLATE_TEXT}<p>{BOILERPLATE_TEXT}</article></div>',
    "unnamed": f"<div><ul>{LINKS_HTML}</ul></div><div>{ARTICLE_HTML}</div><div>Made in 2020</div>",
    "wrapped": f"<main><div>{ARTICLE_HTML}</div><div><div><p>First to say so, again!</div></div></main>",
    "table": f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}<tr><td>Imprint</table>",
    "interrupted": f'<article><p>{FIRST_PARAGRAPH}<div class="ad-slot">{BOILERPLATE_TEXT}</div><ul>{LINKS_HTML}</ul>'
    f'<form><p>{BOILERPLATE_TEXT}</form><p>{SECOND_PARAGRAPH}<span style="display: none">unseen</span></article>',
    "split": f'<div class="part"><p>{FIRST_PARAGRAPH}</div><div>Buy now</div><div class="part"><p>{SECOND_PARAGRAPH}',
    "sections": f"<article><section><p>{FIRST_PARAGRAPH}</section><div><div><p>{SECOND_PARAGRAPH}</article>",
    "sibling": f"<div><p>{FIRST_PARAGRAPH}</p></div><p>{SECOND_PARAGRAPH}</p><p><a href=/>Back to the front page</a>",
    "announced": f"<div>{ARTICLE_HTML}</div><div>\n<div><h3>Comments (2)</h3></div>"
    f"<div><p>{BOILERPLATE_TEXT}<p>{BOILERPLATE_TEXT}</div></div>",
    "answered": f"<article>{ARTICLE_HTML}<section><h2>2 Responses</h2><p>{BOILERPLATE_TEXT}</section></article>",
    "stateful": f'<nav>{LINKS_HTML}</nav><article class="post comments-open ad-free">{ARTICLE_HTML}</article>',
    "framed": f'<div class="sidebar-layout"><main>{ARTICLE_HTML}</main></div><aside>{BOILERPLATE_TEXT}</aside>',
    "scripted": f'<title>T</title><script>a = "</p><p>{BOILERPLATE_TEXT}"</SCRIPT ><style>p {{}}</style>'
    f'<!-- <p>{BOILERPLATE_TEXT} --><div class="cookie-notice">{BOILERPLATE_TEXT}</div><div title="a > b">{ARTICLE_HTML}',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert main_text(LAYOUTS[layout]) == f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"


def test_form_wrapping_whole_page_is_not_boilerplate():
    page = f"<form><ul>{LINKS_HTML}</ul><div><h1>Flood</h1>{ARTICLE_HTML}</div></form>"
    assert main_text(page) == f"Flood {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"


def test_keeps_article_title_and_drops_byline():
    header = '<header><h1 id="social-cost">Flood</h1><p>By Sam, 3 May</p></header>'
    assert (
        main_text(f"<article>{header}{ARTICLE_HTML}</article>")
        == f"Flood {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
    )


def test_keeps_highlighted_comments_in_code_blocks():
    code_block = (
        '<pre><code>x = 1 <span class="token comment"># one</span></code></pre>'
    )
    page = f"<article>{ARTICLE_HTML}<h2>Comments</h2>{code_block}</article>"
    assert (
        main_text(page) == f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH} Comments x = 1 # one"
    )


def test_handles_short_blocks_html_entities_and_whitespace():
    page = (
        "<article><h2>A&nbsp;&amp;\n B</h2><p>un<b>brok</b>en &lt;p&gt; &#x1F600; &amp;amp; 1 < 2"
        '<ul><li>x<li>y</ul><p><a href="/source">Source</a></p><pre> z\t z </pre></article>'
    )
    assert main_text(page) == "A & B unbroken <p> 😀 &amp; 1 < 2 x y Source z z"


@pytest.mark.parametrize(
    "unit", ["<div>", "<b>", "<a href='", "<!--", "</p>", "<p><i>", "<x ="]
)
def test_parses_deeply_nested_and_unclosed_markup_in_linear_time(unit):
    assert (
        main_text(f"<article>{ARTICLE_HTML}</article>" + unit * 40_000)
        == f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(re.split("(?=<)|(?<=[>=])", "".join(LAYOUTS.values()))))
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_returns_one_row_per_edge_case_page(spark):
    pages = [
        (None, None, ARTICLE_HTML),
        (1, "a", None),
        (2, "b", ""),
        (3, "c", f"<nav>{ARTICLE_HTML}"),
    ]
    pages += [(4, "d", "bare")] * 2 + [(5, "e", ARTICLE_HTML * 5000)]
    pages_df = add_conflicting_columns(
        create_literal_table(spark, pages, "page_id long, url string, html string")
    )
    article_text = f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
    expected = [
        article_text,
        "",
        "",
        "",
        "bare",
        "bare",
        " ".join([article_text] * 5000),
    ]
    result_df = extract_main_text(pages_df)
    assert rows(result_df) == [(*page[:2], text) for page, text in zip(pages, expected)]
    assert "Exchange" not in get_physical_plan(result_df)
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_report_extracts_article_element_from_each_page(spark, sample_dir):
    expected = []
    for page_id, url, page in read_table_rows(
        sample_dir, "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert rows(html_extraction(spark, sample_dir)) == sorted(expected)
