"""Test main text extraction on synthetic pages, with and without semantic markup."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gustline.llm import queries
from gustline.llm.html_extraction import extract_main_text, main_text
from tests.llm.corpora import (
    assert_columns_preserved,
    generate_text,
    collect_dicts,
    multisets_equal,
    table,
    with_conflicting_columns,
)

PAGE_COLUMNS = {"page_id": "bigint", "html": "string"}
BLOCKS = [
    "A title",
    generate_text(1, 80),
    "No.",
    generate_text(2, 300),
    generate_text(3, 40),
]
TITLE = f"<h1>{BLOCKS[0]}</h1>"
PARAGRAPHS = [f"<p>{block}</p>" for block in BLOCKS[1:]]
ARTICLE_HTML = TITLE + "".join(PARAGRAPHS)
LINKS = (
    "<ul>"
    + "".join(f"<li><a href='/{n}'>{generate_text(n, 2)}</a>" for n in range(8))
    + "</ul>"
)
REPLIES = "".join(
    f"<div><b>reader {n}</b><p>{generate_text(n, 40)}</p></div>" for n in range(6)
)
BLURB = generate_text(9, 25)
HTML_FRAGMENTS = [
    *"<>&/! x\n",
    "<p>",
    "</p>",
    "<a href=x>",
    "<td>",
    "<div>",
    "<h1>",
    "<main>",
    "<![",
]

LAYOUTS = {
    "named by tags": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article>{ARTICLE_HTML}</article>"
    f"<aside>{generate_text(8, 900)}</aside><form>{BLURB}<input></form><footer>{BLURB}</footer>",
    "named by classes": f"<div class='page has-sidebar'><div id=cookieNotice><p>{BLURB}</div>"
    f"<div class=post>{TITLE}{PARAGRAPHS[0]}<div class='ad-slot'>{BLURB}</div>"
    f"{''.join(PARAGRAPHS[1:])}<div id=comments>{REPLIES * 9}</div></div></div>",
    "not named at all": f"<div>{LINKS}</div><div>{BLURB}</div><div>{ARTICLE_HTML}</div>"
    f"<div>{REPLIES}</div><div><p>{BLURB}</p></div>",
    "long thread": f"{LINKS}<div>{ARTICLE_HTML}</div><div>{REPLIES * 8}</div>",
    "own header": f"<div class=header>{BLURB}</div><div class='entry has-comments'>"
    f"<header>{TITLE}</header>{''.join(PARAGRAPHS)}</div><div class=replies>{REPLIES * 9}</div>",
    "inside main": f"{LINKS}<main><div>{ARTICLE_HTML.replace('h1', 'h2')}</div><div>{REPLIES}</div>",
    "links inside": f"<div>{LINKS}</div><div>{TITLE}{LINKS}{''.join(PARAGRAPHS)}</div>",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE_HTML}<tr><td>{BLURB}</table>",
    "in parts": f"{LINKS}<div>{TITLE}<section>{''.join(PARAGRAPHS[:2])}</section><div>{BLURB}</div>"
    f"<section>{''.join(PARAGRAPHS[2:])}</section></div>",
    "uneven parts": f"{LINKS}<div>{TITLE}<h2>{BLOCKS[1]}</h2><div>{PARAGRAPHS[1]}</div>"
    f"<div>{''.join(PARAGRAPHS[2:])}</div></div>",
    "open tags": f"{LINKS}<div>{TITLE}"
    + "".join(f"<p><b>{block}<br>" for block in BLOCKS[1:]),
    "line breaks": f"<div>{LINKS}</div><div>{'<br>'.join(BLOCKS)}</div><div>{BLURB}</div>",
    "deep": "<div>" * 5000 + ARTICLE_HTML,
}


@pytest.mark.parametrize("body", LAYOUTS.values(), ids=LAYOUTS)
def test_extracts_full_article_without_boilerplate(body):
    head = (
        "<head><title>Tab</title><style>p{}</style><script>a='</p><p>x'</script></head>"
    )
    assert (
        main_text(f"<!DOCTYPE html><html>{head}<body><!-- x -->{body}").split("\n")
        == BLOCKS
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> a &amp;\n\t b&#x1F600;&nbsp;<i>c</i>d &lt;p&gt; </p>",
            "a & b😀\xa0cd <p>",
        ),
        (
            f"<div class=ad>{BLURB}</div><article><p>Hi</p></article><div>{BLURB}</div>",
            "Hi",
        ),
        ("<p>See <a href='/x'>this</a>.</p><p hidden>not this</p>", "See this."),
        (f"<nav>{LINKS}</nav><footer>{BLURB}</footer>", ""),
        ("no markup </b> <![odd]> at all", "no markup at all"),
    ],
)
def test_decodes_and_normalises_text_blocks(page, text):
    assert main_text(page) == text


def test_class_and_id_hints_on_inline_elements_and_headings_remove_only_ads():
    page = (
        f"<div>{ARTICLE_HTML}<h2 id=related-work>Related work</h2>"
        "<pre><code>x = 1 <span class=hl-comment># why</span></code></pre>"
        "<p>Open <b class=menu>File</b>.<span class=ad> Buy now</span></p>"
        "<a class=share href=/s>Share</a><p class=notice>We use <b>cookies</b></p></div>"
    )
    assert main_text(page).split("\n") == [
        *BLOCKS,
        "Related work",
        "x = 1 # why",
        "Open File.",
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_produces_trimmed_blocks(fragments):
    text = main_text("".join(fragments))
    assert not text or all(block == block.strip() != "" for block in text.split("\n"))


def test_returns_text_for_every_edge_case_row(spark):
    long_text = generate_text(5, 200_000)
    pages = [(1, None), (2, ""), (3, "<p>a"), (3, "<p>a"), (None, f"<p>{long_text}")]
    rows = collect_dicts(
        extract_main_text(
            with_conflicting_columns(table(spark, pages, PAGE_COLUMNS), "text")
        )
    )
    assert multisets_equal([row["text"] for row in rows], ["", "", "a", "a", long_text])
    assert_columns_preserved(rows)
    assert extract_main_text(table(spark, [], PAGE_COLUMNS)).collect() == []


def test_query_matches_article_element_of_each_sample_page(spark, sample):
    def extract_article(page):
        inner_html = re.search(r"<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            html.unescape(block).split() for block in re.split(r"<[^>]*>", inner_html)
        )
        return "\n".join(" ".join(words) for words in blocks if words)

    pages = queries.read_table(spark, sample, "pages").collect()
    expected = [
        (p.page_id, p.url, extract_article(p.html), len(extract_article(p.html)))
        for p in pages
    ]
    assert sorted(
        map(tuple, queries.page_main_text(spark, sample).collect())
    ) == sorted(expected)
