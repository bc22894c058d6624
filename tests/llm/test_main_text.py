"""Tests for main text extraction across synthetic HTML page layouts."""

from __future__ import annotations

import random
from itertools import groupby

import pytest

from tests.support import frame, collect_sorted_tuples
from treeferry.llm import main_text as extraction
from treeferry.llm.main_text import extract_main_text, extract_page_text

FIRST_PARAGRAPH = "The river rose through the night, and by morning the lower fields lay under a sheet of brown water."
LAST_PARAGRAPH = "Work on the new embankment is to begin in spring, provided that the council agrees on who will pay for it."
EXPECTED_BLOCKS = ["Flood", FIRST_PARAGRAPH, "Nobody was hurt.", LAST_PARAGRAPH, "End."]
ARTICLE_HTML = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>Nobody <a href='/x'>was</a> hurt.<p>{LAST_PARAGRAPH}</p><p>End.</p>"
NAV_LINKS_HTML = "<ul>" + "<li><a href='/'>Another section</a></li>" * 4 + "</ul>"
COMMENT_HTML = "<p>I have lived beside that river for forty years, and I could have told them that this would happen.</p>"
PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"

PAGE_LAYOUTS = {
    "semantic": f"<header><p>Daily News</p></header><nav>{NAV_LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article>"
    f"<section id=comments>{COMMENT_HTML * 5}</section></main><aside>{COMMENT_HTML}</aside><footer>© News</footer>",
    "named boxes": f"<div class='cookie-notice'>{COMMENT_HTML}</div><div class='page has-sidebar'>"
    f"<div class=post>{ARTICLE_HTML}</div><div id='sideBar'>{COMMENT_HTML * 4}</div>"
    f"<div class='commentList'>{COMMENT_HTML * 4}</div></div>",
    "unnamed boxes": f"<div>{NAV_LINKS_HTML}</div><div>Buy boots now</div><div>{ARTICLE_HTML}</div>"
    f"<div>{COMMENT_HTML}<p>Ann</p></div><div>©</div>",
    "a box per paragraph": f"{NAV_LINKS_HTML}<div>{''.join(f'<div>{block}</div>' for block in EXPECTED_BLOCKS)}</div><div>Imprint</div>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}</td><td>{ARTICLE_HTML}</td><td>Weather</td></tr></table>",
    "interrupted": f"<article><header><h1>Flood</h1></header><p>{FIRST_PARAGRAPH}</p><div class='ad'>{COMMENT_HTML}</div>{NAV_LINKS_HTML}"
    f"<div><p>Nobody was hurt.</p><p>{LAST_PARAGRAPH}</p></div><form><label>Mail</label><input></form><p>End.</p></article>",
    "nested boxes": f"<div>Sale</div><div><h1>Flood</h1><div><p>{FIRST_PARAGRAPH}</p><p>Nobody was hurt.</p></div>"
    f"<p>{LAST_PARAGRAPH}</p><p>End.</p></div><div>Imprint</div>",
    "wrapped in a form": f"<form>{NAV_LINKS_HTML}<article>{ARTICLE_HTML}</article></form>",
    "code and comments": "<head><title>T</title><style>p{}</style></head><script>s='</p><p>no'</script>"
    f"<!-- <p>no</p> --><article title='a>b'>{ARTICLE_HTML}<p hidden>no</p><script>never closed",
    "a category that sounds like furniture": f"<article class='post category-social'>{ARTICLE_HTML}</article>",
    "a wrapper that sounds like furniture": f"<div class='content-sidebar-wrap'><article>{ARTICLE_HTML}</article></div>",
    "a section that sounds like furniture": f"<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}<p>Nobody was hurt.</p>"
    f"<section id='related-work'><p>{LAST_PARAGRAPH}<p>End.</section></article>",
    "untitled sibling boxes": f"{NAV_LINKS_HTML}<div><p>Flood<p>{FIRST_PARAGRAPH}</div><div><p>Nobody was hurt.<p>{LAST_PARAGRAPH}<p>End.</div>"
    f"{NAV_LINKS_HTML}<div>{COMMENT_HTML}</div>",
    "comments with a second class": f"<main>{ARTICLE_HTML}<div class='comments has-replies'>{COMMENT_HTML * 3}</div></main>",
    "an unnamed advert after links": f"<main>{ARTICLE_HTML}{NAV_LINKS_HTML * 2}<p>More<div>{COMMENT_HTML}</div></main>",
    "unnamed text around an article": f"<div>{COMMENT_HTML}</div><article>{ARTICLE_HTML}</article><div>{COMMENT_HTML * 9}</div>",
}


@pytest.mark.parametrize("layout", PAGE_LAYOUTS)
def test_extracts_only_article_text(layout):
    assert extract_page_text(PAGE_LAYOUTS[layout]).split("\n") == EXPECTED_BLOCKS


@pytest.mark.parametrize(
    "layout", ["an unnamed advert after links", "unnamed text around an article"]
)
def test_boilerplate_remains_without_region_splitting(layout, monkeypatch):
    monkeypatch.setattr(
        extraction, "_regions", lambda lengths, _: [(0, len(lengths), max(lengths))]
    )
    assert "forty years" in extract_page_text(PAGE_LAYOUTS[layout])


@pytest.mark.parametrize("window", [1, 2, 3, 5])
def test_regions_match_brute_force_window_sums(window):
    lengths = random.Random(window).choices([0, 0, 0, 0, 7, 90], k=300)
    window_sums = [sum(lengths[i : i + window]) for i in range(len(lengths))]
    runs = [
        [i for i in run if lengths[i]]
        for _, run in groupby(range(300), lambda i: window_sums[i] > 0)
    ]
    expected = [
        (run[0], run[-1] + 1, max(window_sums[run[0] : run[-1] + 1]))
        for run in runs
        if run
    ]
    assert extraction._regions(lengths, window) == expected


def test_decodes_html_entities_once_and_collapses_whitespace():
    page = "<p>  a&amp;amp;\n\t<b>b</b>c &#x1F600; 1 < 2 &lt;p&gt;<br>next"
    assert extract_page_text(page) == "a&amp; bc 😀 1 < 2 <p>\nnext"


def test_selects_first_region_on_tie():
    assert extract_page_text("<div><p>aa<p>bb</div><div><p>cc<p>dd</div>") == "aa\nbb"


def test_extracts_full_text_for_every_row(spark):
    long_page = "<div>" * 5000 + f"<p>{FIRST_PARAGRAPH}</p>" * 20_000
    rows = [(1, "u", None), (2, None, ""), (3, "u", NAV_LINKS_HTML), (None, "u", "😀")]
    rows += [(4, "u", "x"), (4, "u", "x"), (5, "u", long_page)]
    extracted_df = extract_main_text(
        frame(spark, PAGE_SCHEMA, rows).selectExpr("*", "1 AS text", "2 AS n_chars")
    )
    assert collect_sorted_tuples(extracted_df) == [
        (1, "u", "", 0),
        (2, None, "", 0),
        (3, "u", "", 0),
        (4, "u", "x", 1),
        (4, "u", "x", 1),
        (
            5,
            "u",
            "\n".join([FIRST_PARAGRAPH] * 20_000),
            20_000 * (len(FIRST_PARAGRAPH) + 1) - 1,
        ),
        (None, "u", "😀", 1),
    ]
    assert extract_main_text(frame(spark, PAGE_SCHEMA, [])).count() == 0
