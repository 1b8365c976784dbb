"""Tests for main text extraction from synthetic page layouts and malformed HTML."""

import html
import random
import re

import pytest

from staylake.llm import queries
from staylake.llm.html_extraction import extract_main_text, extract_page_text
from tests.llm.corpus import collect_by_id, generate_text, add_conflicting_columns
from tests.support import run_sql, to_tuples

_RNG = random.Random(19)
ONE, TWO, THREE, REMARK = (
    f"{generate_text(_RNG, 20)}, {generate_text(_RNG, 15)}. {generate_text(_RNG, 12)}."
    for _ in range(4)
)
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8))
ARTICLE_HTML = f"<h1>Title</h1><p>{ONE}</p><h2>Part</h2><p>{TWO}</p><ul><li>a point</li></ul><p>End.</p>"
ARTICLE_TEXT = f"Title\n{ONE}\nPart\n{TWO}\na point\nEnd."
COMMENTS_HTML = f"<div><b>Ann</b><p>{REMARK}</p></div>" * 5

LAYOUTS = {
    "semantic": (
        f"<header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav><main><article>{ARTICLE_HTML}</article>"
        f'<section id="comments">{COMMENTS_HTML}</section></main><aside><p>{THREE}</p></aside>'
        f"<footer><p>{THREE}</p></footer>"
    ),
    "named": (
        f'<div class="cookieNotice">{THREE}</div><div class="page sidebar-left">'
        f'<div id="post">{ARTICLE_HTML}<div class="ad-slot">{THREE}</div><form><p>{THREE}</p></form></div>'
        f'<div class="sidebar"><p>{THREE}</p></div></div>'
    ),
    "meaningless names": (
        f'<div class="q"><ul>{LINKS}</ul></div><div class="w"><div class="e">{ARTICLE_HTML}</div>'
        f'<div class="r">{COMMENTS_HTML}</div></div><div class="t">Made-up Ltd, 1 Some Road.</div>'
    ),
    "numbered names": (
        f'<div class="c1"><p>Try our offer, today.</p></div><div class="c2">{ARTICLE_HTML}</div>'
        f'<div class="c3"><p>{THREE}</p></div>'
    ),
    "no names": (
        f"<div><ul>{LINKS}</ul></div><div><p>We use biscuits.</p></div><div>{ARTICLE_HTML}</div>"
        f"<div><h3>About</h3><p>{THREE}</p></div><div>Made-up Ltd.</div>"
    ),
    "site heading and a box": (
        f'<div id="z"><div id="y"><h1>Hub</h1></div><div id="x">{ARTICLE_HTML}'
        f'<div class="v">Try our offer.</div></div><div id="u"><p>{THREE}</p></div></div>'
    ),
    "table in a form": (
        f"<form><table><tr><td><ul>{LINKS}</ul><td>{ARTICLE_HTML}<td><p>Buy now, today!</table></form>"
    ),
    "sections": (
        f"<article><header><h1>Title</h1></header><section><p>{ONE}</section><section><h2>Part</h2>"
        f"<div><p>{TWO}</div><ul><li>a point</ul></section><ul>{LINKS}</ul><p>End.</article>"
        + COMMENTS_HTML
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    head = "<head><title>Tab</title><style>p{}</style></head>"
    assert (
        extract_page_text(f"<html>{head}<body>{LAYOUTS[layout]}</body>") == ARTICLE_TEXT
    )


def test_ratios_distinguish_prose_from_equal_length_keyword_lists():
    keywords = "".join(
        f"<p>{word}</p>" for word in f"{ONE} {TWO}".replace(".", "").split()
    )
    assert (
        extract_page_text(f"<div>{keywords}</div><div><p>{ONE}<p>{TWO}</div>")
        == f"{ONE}\n{TWO}"
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p> a&amp;b &lt;i&gt; &#233;&#x1F600;\n\t&copy; </p>", "a&b <i> é😀 ©"),
        (
            '<p>in<b>line</b> and a <a href="/">link</a> in it</p>',
            "inline and a link in it",
        ),
        ("<p><b>never closed<br><p>next</i></div>", "never closed\nnext"),
        ('<p>a<script>x="</p>"</script><!-- <p>b --><span hidden>c</span>d', "ad"),
        ("<![odd]><p>text</p><a href='cut off", "text"),
        ("no markup at all", "no markup at all"),
        (f"<nav>{LINKS}</nav><ul>{LINKS}</ul><footer>Only furniture.</footer>", ""),
        ("", ""),
    ],
)
def test_strips_markup_and_decodes_character_references(page, text):
    assert extract_page_text(page) == text


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert extract_page_text("<div><span>" * 20_000 + ONE + "</b>" * 20_000) == ONE
    assert extract_page_text(f"<p>{ONE}" * 20_000) == "\n".join([ONE] * 20_000)


def test_handles_nulls_duplicate_rows_and_empty_input(spark):
    rows = [(None, None, "<p>x"), (1, "u", None), (1, "u", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    pages = add_conflicting_columns(pages.selectExpr("*", "'other' AS text"))
    assert to_tuples(extract_main_text(pages)) == [
        (None, None, "x"),
        (1, "u", ""),
        (1, "u", ""),
    ]
    assert extract_main_text(pages.limit(0)).isEmpty()


def test_query_extracts_article_from_every_sample_page(spark, data_root):
    data_dir = data_root / "sf0.01"
    actual = collect_by_id(queries.page_texts(spark, str(data_dir)), "page_id")
    for page_id, url, markup in to_tuples(run_sql("FROM pages", data_dir)):
        article = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<.*?>", article)
        )
        text = "\n".join(filter(None, blocks))
        assert tuple(actual[page_id]) == (page_id, url, text, len(text))
