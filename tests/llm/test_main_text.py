"""Tests for main text extraction. All pages are synthetic test data."""

from __future__ import annotations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm.main_text import extract_main_text, main_text
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import generate_text, table, with_clashing_columns

PAGE_SCHEMA = "page_id long, url string, html string"

ONE, TWO, THREE, NOISE = (
    f"{generate_text(seed, 20)}, {generate_text(seed + 9, 20)}." for seed in range(4)
)
BODY = f"<p>{ONE}</p><p>{TWO}</p><p>{THREE}</p>"
LINKS = "".join(
    f'<li><a href="/{n}">{generate_text(n, 8)}, more</a>' for n in range(12)
)
HTML_FRAGMENTS = "<p> </p> <div> </div> <li> <td> <h1> <nav> <a <![ <!-- <? < > &# x , <script>".split()

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header><h1>Title</h1></header>
        {BODY}<footer>{NOISE}</footer></article><aside><p>{NOISE}</aside></main><footer>{NOISE}</footer>""",
    "no hints": f"<div><ul>{LINKS}</ul></div><div><h1>Title</h1>{BODY}</div><div>All rights reserved</div>",
    "table": f"""<table><tr><td><ul>{LINKS}</ul><td><h2>Title</h2>{ONE}<br><br>{TWO}<br><br>{THREE}
        <tr><td>Imprint</table>""",
    "split by an advert": f"""<div><h1>Title</h1><div><p>{ONE}<p>{TWO}</div><div class="ad-slot">{NOISE}</div>
        <div><p>{THREE}</div></div>""",
    "sections": f"<article><h1>Title</h1><section><p>{ONE}<p>{TWO}</section><div><div><p>{THREE}</div></div></article>",
    "wrapped paragraphs": f"""<div><h1>Title</h1><div><div><p>{ONE}</div></div><div><div><p>{TWO}</div></div>
        <div><div><p>{THREE}</div></div></div>""",
    "long comments": f"""<div class="post"><h1>Title</h1>{BODY}</div>
        <div id="readerComments">{f'<article class="content"><p>{NOISE}</article>' * 30}</div>""",
    "wrapped in a form": f"""<form><div class="content has-sidebar"><div><h1>Title</h1>{BODY}</div>
        <div class="sidebar"><p>{NOISE}</div></div></form>""",
    "litter inside": f"""<title>{NOISE}</title><div id="cookie-notice"><p>{NOISE}</div><article><h1>Title</h1>
        <script>document.write("</p>{NOISE}")</script><style>p {{}}</style><!-- {NOISE} -->{BODY}<p hidden>{NOISE}</p>
        <p style="display: none">{NOISE}</p><ul>{LINKS}</ul><form><p>{NOISE}<button>Go</button></form></article>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    assert (
        main_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}</body></html>")
        == f"Title\n{ONE}\n{TWO}\n{THREE}"
    )


def test_handles_html_entities_whitespace_and_unclosed_tags():
    html = "<article><p> Caf&eacute;\n &amp;&#x20;<b>b</b>ar &lt;p&gt;"
    html += '<p><b>See <a href="x">this</a><br><p>Ok.<p> <p>Ok.'
    assert main_text(html) == "Café & bar <p>\nSee this\nOk.\nOk."


def test_page_without_article_returns_empty_text():
    assert (
        main_text(
            f'<ul>{LINKS}</ul><div class="ad">{NOISE}</div><footer>{NOISE}</footer>'
        )
        == ""
    )


def test_selects_first_article_on_tie():
    assert (
        main_text("<article><p>first</article><article><p>other</article>") == "first"
    )


def test_extracts_article_among_many_small_siblings():
    article = " ".join([ONE] * 5_000)
    assert main_text(f"<div><p>{article}</div>" + "<div>x</div>" * 50_000) == article


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_arbitrary_markup(fragments):
    assert all(
        line == line.strip() for line in main_text("".join(fragments)).split("\n")
    )


def test_handles_edge_case_rows(spark):
    nested_html = "<div>" * 20_000 + f"<p><b>{ONE}" * 2_000
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", nested_html),
        (None, "u", "plain"),
        (None, "u", "plain"),
    ]
    assert collect_sorted_rows(
        extract_main_text(with_clashing_columns(table(spark, rows, PAGE_SCHEMA)))
    ) == [
        (1, None, ""),
        (2, "u", ""),
        (3, "u", "\n".join([ONE] * 2_000)),
        *[(None, "u", "plain")] * 2,
    ]


def test_replaces_invalid_utf8(spark):
    pages = spark.sql("SELECT 1L AS page_id, 'u' AS url, string(X'61FF62') AS html")
    assert extract_main_text(pages).first().text == "a\ufffdb"


def test_handles_empty_input(spark):
    assert extract_main_text(table(spark, [], PAGE_SCHEMA)).isEmpty()
