"""Tests for main text extraction. Inline pages, ads and comments are synthetic, and some are deliberately malformed."""

import html
import re

import pytest

from meterflow.llm import queries
from meterflow.llm.main_text import extract_main_text
from tests.llm.corpora import (
    preserves_colliding_columns,
    generate_text,
    read_sample_rows,
    create_df,
    with_colliding_columns,
)

ONE = generate_text(1, 70)
TWO = generate_text(2, 45)
THREE = generate_text(3, 60)
CHATTER = generate_text(4, 200)
MENU_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(6))
    + "</ul>"
)

PAGES = {
    "semantic tags": (
        f"<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><main><article><header><h1>Title</h1><p>By A. Writer</p>"
        f"</header><p>{ONE}</p><aside>{THREE}</aside><div class='ad-slot'>{THREE}</div><h2>More</h2><p>Yes.</p>"
        f"<form><label>Mail</label></form><footer>Tags</footer></article><section id='comments'><article><p>{CHATTER}"
        f"</p></article></section></main><footer>{TWO}</footer>",
        ["Title", ONE, "More", "Yes."],
    ),
    "no hints at all": (
        f"<div>{MENU_HTML}</div><div><h1>Title</h1><div><p>{ONE}</p><p>{TWO}</p><p>End.</p></div></div><div>{MENU_HTML}</div>"
        f"<div><b>ann</b> <i>says</i><div>{generate_text(5, 15)}</div></div><div>(c) Somebody</div>",
        ["Title", ONE, TWO, "End."],
    ),
    "nothing but divisions": (
        f"<body><div class=a><a href=/>Home</a> | <a href=/b>Shop</a></div><div class=t>{ONE}</div><div class=t>{TWO}"
        "</div><div class=t>Short.</div><div class=z>(c) <b>Some</b>body</div></body>",
        [ONE, TWO, "Short."],
    ),
    "sections, lists and tables": (
        f"<div class='page has-sidebar'><main><h1>Title</h1><section><p>{ONE}</p><ul><li>a<li>b</ul></section><section>"
        f"<h2>Next</h2><table><tr><td>c<td>d</table><p>{THREE}</p></section><section><p>Bye.</p></section></main>"
        f"<div class=sideBar>{CHATTER}</div></div>",
        ["Title", ONE, "a", "b", "Next", "c", "d", THREE, "Bye."],
    ),
    "paragraphs between breaks": (
        f"<div class=a>{MENU_HTML}</div><div class=b><h1>Title</h1>{ONE}<br> <br>{TWO}</div>"
        "<div class=c><p>We bake.</p></div>",
        ["Title", ONE, TWO],
    ),
    "a wrapper per paragraph": (
        f"<div><h1>Title</h1><div><p>{ONE}</p></div><div><p>{TWO}</p></div><div><p>End.</p></div></div>{MENU_HTML}",
        ["Title", ONE, TWO, "End."],
    ),
    "a short article beside long chatter": (
        f"<article><h1>A short title</h1><p>Yes.</p></article><div class=x><p>{TWO}</p></div>",
        ["A short title", "Yes."],
    ),
    "a form around the page": (
        f"<form>{MENU_HTML}<div class=cookie-notice>{TWO}</div><div><h1>Title</h1><p>{ONE}</p></div></form>",
        ["Title", ONE],
    ),
    "inline markup and references": (
        "<article><p>\n a&amp;b &lt;i&gt;\t&#233;&eacute; <a href=x>li</a><b>nk</b><br>on<script>'</p>'</script>"
        "<!-- x --><span hidden>no</span><style>p{}</style>e <p><b>open<p><a href=y>Only a link</a></article>",
        ["a&b <i> éé link one", "open", "Only a link"],
    ),
    "broken markup": (
        f"</div></p><![weird]><?x?><div><p>{ONE}</b></span><p>{TWO}",
        [ONE, TWO],
    ),
    "references to nothing": (
        f"<p>&#{'9' * 5000}; &#xD800; &nope;",
        ["\ufffd \ufffd &nope;"],
    ),
    "cut off in a tag": (f"<p>{ONE}" + "<a " * 100_000, [ONE]),
    "cut off in a comment": (f"<p>{ONE}" + "<!-- <b>" * 100_000, [ONE]),
    "deep nesting": ("<div><span>" * 20_000 + ONE, [ONE]),
    "a very long page": (
        "<article>" + f"<p>{ONE} &amp;</p>" * 6000,
        [f"{ONE} &"] * 6000,
    ),
    "plain text": ("just  text", ["just text"]),
    "only furniture": (
        f"<title>T</title><nav>{MENU_HTML}</nav><footer>{ONE}</footer>",
        [],
    ),
    "empty": ("", []),
    "null": (None, []),
}


@pytest.fixture(scope="module")
def extracted(spark) -> list:
    rows = [(name, page, "replaced") for name, (page, _) in PAGES.items()] * 2
    return extract_main_text(
        with_colliding_columns(
            create_df(spark, rows, "name string, html string, text string")
        )
    ).collect()


@pytest.mark.parametrize("name", PAGES)
def test_extracts_only_article_text(extracted, name):
    rows = [row for row in extracted if row.name == name]
    assert [row.text for row in rows] == ["\n\n".join(PAGES[name][1])] * 2
    assert all(map(preserves_colliding_columns, rows))


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(create_df(spark, [], "html string")).collect() == []


def test_extracts_article_text_from_sample_pages(spark, medium_dir):
    actual = {
        row.page_id: (row.text, row.n_chars)
        for row in queries.page_texts(spark, medium_dir).collect()
    }
    for page_id, page in read_sample_rows(medium_dir, "pages", "page_id", "html"):
        blocks = re.split(
            "</?p>|</?h1>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        expected_text = "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", b)).split())
                    for b in blocks
                ),
            )
        )
        assert actual[page_id] == (expected_text, len(expected_text))
