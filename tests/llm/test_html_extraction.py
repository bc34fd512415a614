"""Tests for main text extraction on synthetic and sample HTML pages."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import assert_columns_preserved, make_documents_df, generate_text
from tests.support import assert_same_rows
from tillscope.llm import queries
from tillscope.llm.html_extraction import (
    LineBlockConfig,
    extract_main_text,
    extract_page_text,
    find_content_spans,
)

FIRST, SECOND, NOISE = (" ".join(generate_text(seed, 50).split()) for seed in range(3))
MENU = (
    "<ul>"
    + "".join(
        f'<li><a href="/{i}">Another section of this site, number {i}</a>'
        for i in range(8)
    )
    + "</ul>"
)
ARTICLE = f"<h1>Title</h1><p>{FIRST}<p>Short.<p>{SECOND}</p><p>End."
EXPECTED = f"Title {FIRST} Short. {SECOND} End."


def extract_text(page):
    return extract_page_text(page, LineBlockConfig())


def test_content_spans_extend_from_density_rise_to_drop():
    weights = [9, 0, 0, 0, 5, 0, 70, 60, 0, 0, 4, 0, 0, 0, 30, 0, 0, 0, 300]
    assert list(find_content_spans(weights, LineBlockConfig())) == [(4, 11), (18, 19)]
    assert list(find_content_spans([3, 0, 0, 0, 20, 20], LineBlockConfig())) == [(4, 6)]
    assert list(find_content_spans([], LineBlockConfig())) == []


def test_text_density_finds_article_without_semantic_markup():
    page = f"<div>My site</div><div>{MENU}</div><div><div>{ARTICLE}</div></div><div>All rights reserved</div>"
    assert (
        extract_text(page)
        == extract_text(page.replace("><", ">\n\n\n\n  <"))
        == EXPECTED
    )


def test_excludes_unmarked_notices_and_comments_around_long_article():
    comments = f"<div><b>A reader</b><p>{NOISE[:200]}</p></div>" * 4
    page = (
        f"<div>{NOISE[:200]}</div><div>{f'<p>{FIRST} {SECOND}</p>' * 3}</div>{comments}"
    )
    assert extract_text(page) == " ".join([FIRST, SECOND] * 3)


def test_finds_article_inside_boilerplate_like_wrapper():
    page = f'<form><div class="content-sidebar"><article>{ARTICLE}</article><aside>{NOISE}</aside></div></form>'
    assert extract_text(page) == EXPECTED


@pytest.mark.parametrize(
    "wrapper",
    [
        "<form id=page>{}</form>",
        '<div class="content-sidebar-wrap"><div>{}</div></div>',
        '<article class="post comments-open">{}</article>',
        '<form><table><tr><td class="withSidebar shareTarget">{}</table></form>',
    ],
)
@pytest.mark.parametrize("scrap", ["", "<div>Skip to the content</div>"])
def test_keeps_title_wrapper_but_removes_nested_boilerplate(wrapper, scrap):
    content = (
        f'<nav><h1>My site</h1>{NOISE}</nav>{ARTICLE}<div id="comments">{NOISE}</div>'
    )
    assert (
        extract_text(f"{scrap}{wrapper.format(content)}<form>{NOISE}</form>")
        == EXPECTED
    )


def test_prefers_short_article_over_boilerplate():
    page = f'<div class="masthead"><h1>My site</h1></div><div><p>Closed today.</div><div id="sidebar">{NOISE}</div>'
    assert extract_text(page) == "Closed today."


@pytest.mark.parametrize(
    "furniture",
    [
        "<nav>{}</nav>",
        "<aside><article>{}</article></aside>",
        "<footer><p>{}</footer>",
        "<form><label>{}</label><input></form>",
        "<DIV CLASS='box cookie-notice'><div>{}</div></DIV>",
        '<section id="comments"><div><p>{}</div></section>',
        "<p class=ad>{}",
        '<div id="userComments">{}</div>',
        '<div class="SideBar">{}</div>',
        '<div class="GDPRBanner">{}</div>',
        '<div STYLE="Visibility : Hidden">{}</div>',
        '<div role="complementary">{}</div>',
        '<div style="display: none">{}</div>',
        '<script>if (a < b) write("</p><p>{}")</script>',
        "<style>/* {} */</style>",
        "<!-- <p>{}</p> -->",
    ],
)
def test_removes_boilerplate_regardless_of_length_or_position(furniture):
    boilerplate = furniture.format(NOISE * 5)
    assert (
        extract_text(
            f"<body class='has-sidebar nav'>{boilerplate}<div>{ARTICLE}</div>{boilerplate}"
        )
        == EXPECTED
    )
    assert (
        extract_text(
            f"<header>{NOISE}</header><article>{ARTICLE.replace('<p>End', boilerplate + '<p>End')}"
        )
        == EXPECTED
    )


def test_prefers_semantic_content_tags_unless_too_short():
    assert (
        extract_text(
            f"<form><div>{NOISE}</div><main>{ARTICLE}</main></form><div>{NOISE}</div>"
        )
        == EXPECTED
    )
    assert (
        extract_text(f"<div>{ARTICLE}</div><div><article>Read on</article></div>")
        == EXPECTED
    )


def test_handles_entities_whitespace_and_inline_markup():
    page = """<article><header><h1><a href="/">A &amp;amp; B</a></h1></header>
        <p title="a > b">un<b>bro</b>ken,\n\t 1 < 2 &lt;p&gt;&nbsp;&#233;&#x1F642; <a href=x>link</a><br>next"""
    assert extract_text(page) == "A &amp; B unbroken, 1 < 2 <p> é🙂 link next"


@pytest.mark.parametrize(
    "broken",
    [
        "<b>",
        "<div>",
        "<h1>",
        "</i>",
        "<a ",
        '<a b="',
        "<!--",
        "<",
        "<p>x",
        "&#" + "9" * 5000,
    ],
)
def test_preserves_text_before_long_runs_of_malformed_markup(broken):
    assert extract_text(
        f"<p>{FIRST}</p>" + broken * (200_000 // len(broken))
    ).startswith(FIRST)


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"' x&",
                *"<p> </p> <li> <a href> <div <br/> <nav> </nav> <script".split(),
            ]
        )
    )
)
def test_normalises_whitespace_for_arbitrary_markup(fragments):
    text = extract_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_null_empty_duplicate_and_very_long_pages(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, MENU),
        (3, ARTICLE),
        (3, ARTICLE),
        (4, ARTICLE * 2000),
    ]
    result = extract_main_text(make_documents_df(spark, rows), html_column="text")
    expected = [
        (1, ""),
        (2, ""),
        (None, ""),
        (3, EXPECTED),
        (3, EXPECTED),
        (4, " ".join([EXPECTED] * 2000)),
    ]
    assert_same_rows(result.select("doc_id", "text"), expected)
    assert_columns_preserved(result)
    assert (
        extract_main_text(make_documents_df(spark, []), html_column="text").collect()
        == []
    )


def test_extracts_only_article_text_from_sample_pages(spark, sample_corpus):
    expected = []
    for page in queries.PAGES.read(spark, sample_corpus).collect():
        article = re.search("(?s)<article>(.*)</article>", page.html)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page.page_id, page.url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, sample_corpus), expected)
