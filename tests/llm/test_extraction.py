"""Test main-text extraction from well-formed, non-semantic and malformed HTML. The pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hireloom.llm import queries
from hireloom.llm.extraction import extract_main_text, extract_page_text
from tests.llm.support import documents, prose
from tests.support import assert_rows_equal, rows, read_records

FIRST = prose(70, 1)
SECOND = prose(45, 2)
OTHER = prose(120, 3)
NAV_LINKS_HTML = "".join(f'<li><a href="/{i}">Section {i}</a>' for i in range(9))


def blocks(markup):
    return extract_page_text(markup).split("\n\n")


def test_keeps_short_article_blocks_and_removes_boilerplate():
    page = f"""<!DOCTYPE html><html><head><title>Tab</title><style>p {{}}</style><script>a = "</p><p>b"</script>
        <body class="has-sidebar"><header><h1>Site</h1><p>{OTHER}</header><nav><ul>{NAV_LINKS_HTML}</ul></nav>
        <div id="cookieNotice">{OTHER}</div>
        <main><article><header><h1><a href="/">Head &amp; line</a></h1></header><p>{FIRST}
        <div class="ad-slot">Buy!</div>
        <h2 id="comments-on-x">Part</h2><div class="body"><p>No.<ul><li>one<li>two</ul></div><!-- <p>note</p> -->
        <p hidden>{OTHER}<blockquote><p>Quoted</blockquote><table><tr><td>a<td>b</table><ul>{NAV_LINKS_HTML}</ul><p>{SECOND}
        <form><p>{OTHER}</p><button>Send</button></form>
        <section id="comments"><article><p>{OTHER}</article></section></article></main>
        <aside>{OTHER}</aside><div>{OTHER}</div><footer>{OTHER}"""
    assert blocks(page) == [
        "Head & line",
        FIRST,
        "Part",
        "No.",
        "one",
        "two",
        "Quoted",
        "a",
        "b",
        SECOND,
    ]


def test_density_ratios_find_content_without_semantic_markup():
    page = f"""<div class="a"><ul>{NAV_LINKS_HTML}</ul></div><div class="b">Get two for the price of one, today!</div>
        <div class="c"><h1>Title</h1><p>{FIRST}<p>Yes.<p>{SECOND}</div>
        <div class="d"><div><p>First!</div><div><p>I liked this, thanks.</div></div><div class="e">© Nobody</div>"""
    assert blocks(page) == ["Title", FIRST, "Yes.", SECOND]


def test_headline_distinguishes_article_from_long_unlabelled_comments():
    comments_html = "".join(f"<div><p>{prose(40, seed)}</div>" for seed in range(6))
    page = f"""<div><h1>Site</h1><ul>{NAV_LINKS_HTML}</ul></div><div class="a">{prose(40, 9)}</div>
        <div class="b"><div class="c"><h1>Title</h1></div><div class="d"><p>{FIRST}<p>{SECOND}<p>{OTHER}</div></div>
        <div class="e">{comments_html}</div>"""
    assert blocks(page) == ["Title", FIRST, SECOND, OTHER]


def test_keeps_post_header_and_drops_page_header():
    page = f'<div class="header">Site</div><div class="post"><header><h1>Title</h1></header><p>{FIRST}</div>'
    assert blocks(page) == ["Title", FIRST]


def test_groups_sections_of_main_and_scores_other_containers_separately():
    page = f'<main><section id="a"><p>{FIRST}</section><section id="b"><p>End.</section><div>Try us!</div></main>'
    assert blocks(page) == [FIRST, "End."]


def test_content_wrappers_are_not_treated_as_boilerplate():
    page = f'<form><div class="sidebar-layout"><div><h1>Title</h1><p>{FIRST}</div><aside>Tags</aside></div></form>'
    assert blocks(page) == ["Title", FIRST]


ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p>"
LAYOUTS = {
    "table cells": f"<table><tr><td><ul>{NAV_LINKS_HTML}</ul><p>Buy now</td><td>{ARTICLE_HTML}</td><tr><td>© Nobody</table>",
    "bare boxes": f"<div><p>Welcome!</div><div>{ARTICLE_HTML}</div><div><h3>About</h3><p>We make things.</div>",
    "numbered boxes": f"<div class=c1><p>We use cookies.</div><div class=c2>{ARTICLE_HTML}",
    "joined names": f"<div id=maincontent>{ARTICLE_HTML}</div><div id=rightsidebar>{f'<p>{OTHER}' * 5}</div>",
    "topics as names": f'<article class="post category-social tag-login">{ARTICLE_HTML}</article><aside>{OTHER}</aside>',
    "inline adverts": f'<article>{ARTICLE_HTML}<span class="ad">Buy!</span><ins class="adsbygoogle">Deal</ins></article>',
    "headed comments": f"<article>{ARTICLE_HTML}<section><h2>3 Comments</h2><p>{OTHER}</section></article>",
    "comments in main": f"<main><section>{ARTICLE_HTML}</section><section><h2>Kommentare (1)</h2><p>{OTHER}</section></main>",
    "nested articles": f"<article>{ARTICLE_HTML}<section>{f'<article><p>{OTHER}</article>' * 2}</section></article>",
    "wrapped article": f"<article><h1>Title</h1><article><p>{FIRST}<p>{SECOND}</article></article>",
    "a box per block": f"<div><h1>Title</h1></div><div><p>{FIRST}</div><div><p>{SECOND}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_same_article_from_each_layout(layout):
    assert blocks(LAYOUTS[layout]) == ["Title", FIRST, SECOND]


def test_keeps_article_section_whose_heading_mentions_comments():
    page = f"<article>{ARTICLE_HTML}<section><h2>Comments in code</h2><p>{OTHER}</section></article>"
    assert blocks(page) == ["Title", FIRST, SECOND, "Comments in code", OTHER]


@pytest.mark.parametrize(
    "markup, expected",
    [
        (
            "<p>a\n\t b&nbsp;&#233;&#x1F600;&lt;i&gt;&amp;amp; &bogus;</p>",
            "a b é😀<i>&amp; &bogus;",
        ),
        (
            "<P TITLE='a>b'>un<B>bro</B>ken<BR>line<br> <br>next",
            "unbroken line\n\nnext",
        ),
        ("plain 1 < 2 text", "plain 1 < 2 text"),
        (
            "<p>kept <span hidden>a<span>b</span>c</span>too<button>x<p>more",
            "kept too\n\nmore",
        ),
        ("<p>kept</div></span><script>never closed <p>x", "kept"),
        ("<p>kept<svg/> on<svg><text>x</text></svg><a href='cut", "kept on"),
        ("<p>&#" + "9" * 5000 + ";&#xD800;", "\ufffd\ufffd"),
        (f"<nav>{NAV_LINKS_HTML}</nav><article></article><footer>{OTHER}</footer>", ""),
        ("<div>" * 50_000 + "deep" + "</p>" * 50_000 + '<a b="' * 50_000, "deep"),
    ],
    ids=range(9),
)
def test_handles_edge_case_markup(markup, expected):
    assert extract_page_text(markup) == expected


@given(
    st.lists(
        st.sampled_from(
            '< > </ <p> </p> <div <li> <h1> <!-- <script> <label> " = &# a . \n'.split(
                " "
            )
        )
    )
)
@settings(deadline=None)
def test_normalizes_block_whitespace_for_arbitrary_markup(fragments):
    assert all(block == " ".join(block.split()) for block in blocks("".join(fragments)))


def test_handles_null_duplicate_and_very_long_pages(spark):
    pages_df = documents(
        spark, [None, "", "<p>x", (2, "<p>x"), f"<p>{FIRST}" * 12_000], n_chars=1
    )
    expected = [
        (0, ""),
        (1, ""),
        (2, "x"),
        (2, "x"),
        (4, "\n\n".join([FIRST] * 12_000)),
    ]
    assert sorted(rows(pages_df, "doc_id", extract_main_text("text"))) == expected


def test_query_returns_article_text_for_each_page(spark, data_dir):
    expected = []
    for page in read_records(data_dir, "pages"):
        article = (
            (page["html"] or "").partition("<article>")[2].partition("</article>")[0]
        )
        block_words = (
            html.unescape(re.sub("<[^>]*>", "", block)).split()
            for block in re.split("</?(?:p|h1)>", article)
        )
        text = "\n\n".join(" ".join(words) for words in block_words if words)
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows_equal(rows(queries.page_texts(spark, data_dir)), expected)
