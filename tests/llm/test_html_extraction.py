"""Tests for HTML main-text extraction. The sample pages are synthetic, and some are deliberately malformed."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadloom.llm import queries
from loadloom.llm.__main__ import main
from loadloom.llm.html_extraction import extract_main_text, html_to_main_text
from loadloom.session import create_local_df
from tests.llm.made_up import index_by_id, with_conflicting_columns

FIRST_PARAGRAPH = "The river rose overnight, flooding cellars, gardens and the lower road, before it fell again at noon."
SECOND_PARAGRAPH = "Engineers, who had warned of it for years, now want a higher wall, a wider channel and two new pumps."
STORY = f"<p>{FIRST_PARAGRAPH}</p><p>Short.</p><p>{SECOND_PARAGRAPH}</p>"
TEXT = f"{FIRST_PARAGRAPH}\n\nShort.\n\n{SECOND_PARAGRAPH}"
MENU_HTML = (
    "<ul><li><a href='/'>Home</a><li><a href='/news'>All the news, every day</a></ul>"
)
COMMENT_HTML = "<p>I disagree, strongly, completely, and at great length, with all of this, as I said before, twice.</p>"

LAYOUTS = {
    "semantic elements": f"<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><main><article>{STORY}</article>"
    f"<aside>{COMMENT_HTML}</aside></main><footer>{COMMENT_HTML}</footer>",
    "class names": f"<div class='cookieNotice'>{COMMENT_HTML}</div><div class='post'>{STORY}</div>"
    f"<div id='comments'><article>{COMMENT_HTML * 9}</article></div>",
    "no hints at all": f"<div>{MENU_HTML}</div><div><div>{STORY}</div><div>Made by us.</div></div><div><p>Hello.</p></div>",
    "generated names": f"<div class='c3ad91'>{STORY}</div><div class='x7'>{f'<div>{COMMENT_HTML}</div>' * 3}</div>",
    "layout table": f"<table><tr><td>{MENU_HTML}<td>{STORY}<td>Buy now<tr><td>Imprint</table>",
    "furniture within": f"<article><p>{FIRST_PARAGRAPH}<div class='ad'>Buy</div><p>Short.<span class='share'>Like</span>"
    f"<script>var end = '</p>'</script>{MENU_HTML}<form><p>Join</p></form><p hidden>No<p>{SECOND_PARAGRAPH}</article>",
    "split in siblings": f"<div class='part'><p>{FIRST_PARAGRAPH}</p></div><div>{MENU_HTML}</div><p>Short.</p>"
    f"<div class='part'><p>{SECOND_PARAGRAPH}</p></div>",
    "sections": f"<article><section><p>{FIRST_PARAGRAPH}</p><p>Short.</p></section><div><div>{SECOND_PARAGRAPH}</div></div></article>",
    "misleading wrappers": f"<form><div class='sidebar-layout'><main class='has-comments'>{STORY}</main></div></form>",
    "line breaks": f"<div>{MENU_HTML}</div><div>{FIRST_PARAGRAPH.replace(' ', '<br>', 1)}<br> <br>Short.<br/><br/>{SECOND_PARAGRAPH}</div>",
    "teasers": f"<div>{f'<p><a href=/more>{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}</a></p>' * 9}</div><div>{STORY}</div>",
    "never closed": f"<html><head><title>T</title><body><article><p><b>{FIRST_PARAGRAPH}<br><p>Short.</i></div><p>{SECOND_PARAGRAPH}",
    "deeply nested": "<div>" * 5_000 + STORY,
}
TAGS = sorted(set(re.findall(r"<[^>]*>", "".join(LAYOUTS.values()))))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_text(layout):
    assert html_to_main_text(LAYOUTS[layout]) == TEXT


@pytest.mark.parametrize(
    "page",
    [
        f"<article><header><h1>Flood</h1><p>By us</p></header><div>{STORY}</div><footer>Tags</footer></article>",
        f"<header><h1>Site</h1></header><div><h1>Flood</h1><div>{STORY}</div></div>",
        f"<div><h1>Flood</h1>{STORY}</div><div>{f'<div>{COMMENT_HTML}</div>' * 5}</div>",
    ],
)
def test_preserves_headline(page):
    assert html_to_main_text(page) == f"Flood\n\n{TEXT}"


def test_decodes_entities_and_preserves_block_content():
    page = "<article><h2>A&amp;lt;</h2><p> un<b>bold</b>ed\n\t&#233;&nbsp;x </p>"
    page += "<ul><li>1<li>1</ul><p><a href=/>Source</a>"
    assert html_to_main_text(page) == "A&lt;\n\nunbolded é x\n\n1\n\n1\n\nSource"


@pytest.mark.parametrize(
    "page",
    [
        "",
        "  ",
        "<!-- only -->",
        MENU_HTML,
        "<article></article><div class=ad>Buy</div>",
    ],
)
def test_returns_empty_text_for_pages_without_article(page):
    assert html_to_main_text(page) == ""


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from([*TAGS, *"<>&x ", "<![y", "&#" + "9" * 5_000])))
def test_malformed_html_yields_whitespace_normalised_blocks(fragments):
    text = html_to_main_text("".join(fragments))
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n\n")
    )


def test_handles_edge_case_pages(spark):
    rows = [(1, None), (2, ""), (3, "plain text"), (None, STORY * 20_000)]
    pages_df = with_conflicting_columns(
        create_local_df(spark, rows, "page_id bigint, html string")
    )
    extracted_df = extract_main_text(pages_df.withColumnRenamed("score", "text"))
    assert index_by_id(extracted_df.select("page_id", "text")) == {
        1: ("",),
        2: ("",),
        3: ("plain text",),
        None: ("\n\n".join([TEXT] * 20_000),),
    }
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_cli_writes_query_result(spark, small_tables, tmp_path):
    main(["html_extraction", small_tables, str(tmp_path / "texts")])
    assert index_by_id(spark.read.parquet(str(tmp_path / "texts"))) == index_by_id(
        queries.html_extraction(spark, small_tables)
    )


def test_query_extracts_article_element_from_each_page(spark, medium_tables):
    expected = {}
    for page_id, url, page in queries.read_table(
        spark, medium_tables, "pages"
    ).collect():
        paragraphs = re.split(
            r"<p>", re.search(r"<article>(.*)</article>", page, re.DOTALL)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub(r"<[^>]*>", " ", paragraph)).split())
            for paragraph in paragraphs
        )
        text = "\n\n".join(filter(None, blocks))
        expected[page_id] = (url, text, len(text))
    assert index_by_id(queries.html_extraction(spark, medium_tables)) == expected
