import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spindlecast.llm import queries
from spindlecast.llm.html_text import extract_main_text, main_text
from spindlecast.llm.markup import StrippedPage
from tests.llm.corpus import (
    collect_sorted,
    pages,
    generate_text,
    with_conflicting_columns,
)

FIRST = generate_text(1, 30) * 2
SECOND = generate_text(2, 30) * 2
ASIDE = generate_text(3, 30)
MENU = "<ul>" + '<li><a href="/x">Section name</a>' * 12 + "</ul>"
BODY = f"<h1>Title</h1><p>{FIRST}<p>Short.</p><p>{SECOND}</p><p>End.</p>"

LAYOUTS = {
    "semantic": f"""<header><p>{ASIDE}</header><nav>{MENU}</nav><main><article>{BODY}<footer>Filed under</footer>
        </article><section id="comments"><article><p>{ASIDE * 9}</p></article></section></main>
        <aside>{ASIDE}</aside><form><label>{ASIDE}</label><input></form><footer>{ASIDE}""",
    "named blocks": f"""<body class="sidebar"><div id="cookieNotice">{ASIDE}</div><div class="page has-sidebar">
        <div class="post">{BODY}</div><div class="left_sidebar">{ASIDE * 3}</div>
        <ol><li class="comment">{ASIDE}<li class="comment">{ASIDE}</ol></div><div role="contentinfo">{ASIDE}</div>""",
    "unnamed blocks": f"""<div><div>Welcome back</div></div><div>{MENU}</div><div><div>{BODY}</div></div>
        <div><div>All rights reserved</div>{MENU}</div>""",
    "unnamed comments": f"<main><div>{BODY}</div>{'<div><div><div>Reader</div><p>Well said.</div></div>' * 20}</main>",
    "links within": f"<article>{MENU}{BODY.replace('Title', '<a href=/>Title</a>')}{MENU}</article>",
    "table": f"<table><tr><td>{MENU}<td>{BODY}</table><div>{MENU}</div>",
    "advert within": f"<article>{BODY.replace('<p>End', f'<div class=ad><p>{ASIDE}</div><p>End')}</article>",
    "header within": f"<article>{BODY.replace('<h1>Title</h1>', '<header><h1>Title</h1></header>')}</article>",
    "form around all": f"<form><div>{MENU}</div><article>{BODY}</article><div>{ASIDE}</div></form>",
    "hidden": f"""<title>{ASIDE}</title><script>let p = "</p><p>{ASIDE}";</script><style>p {{}}</style><!-- {ASIDE} -->
        <p style="display: none">{ASIDE}<p hidden>{ASIDE}<div>{BODY}""",
}


def extract_text(page: str) -> str:
    return main_text(StrippedPage(page).lines)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_from_each_layout(layout):
    assert extract_text(LAYOUTS[layout]).split("\n\n") == [
        "Title",
        FIRST,
        "Short.",
        SECOND,
        "End.",
    ]


def test_keeps_text_dense_regions_and_drops_boilerplate_between_them():
    gap = "<div><div></div></div>"
    assert (
        extract_text(f"<p>{FIRST}</p>{gap}<p>Buy now</p>{gap}<p>{SECOND}</p>")
        == f"{FIRST}\n\n{SECOND}"
    )


@pytest.mark.parametrize("body", [FIRST, generate_text(4, 10)], ids=["long", "short"])
def test_keeps_body_text_outside_teaser_article(body):
    page = f"<div><p>{body}</p></div><article><h2>Next</h2><p>A teaser.</p><p>Read on.</p></article>"
    assert extract_text(page).split("\n\n") == [body, "Next", "A teaser.", "Read on."]


def test_very_long_paragraph_does_not_suppress_other_sections():
    long_text = " ".join([FIRST] * 10)
    page = "".join(
        f"<div><div><p>{text}</p></div></div>"
        for text in (long_text, "Buy now", SECOND)
    )
    assert extract_text(page).split("\n\n") == [long_text, SECOND]


def test_decodes_html_entities_once_and_normalizes_whitespace():
    page = "<p> A&amp;lt;B &#x1F600;\n\t<b>bo</b>ld <a href=x>link</a>&nbsp;&eacute; <br>same<br> <br>next<li>item"
    assert (
        extract_text(page)
        == "A&lt;B \N{GRINNING FACE} bold link é same\n\nnext\n\nitem"
    )


def test_prefers_short_article_over_longer_boilerplate():
    assert (
        extract_text(
            f"<div class=ad>{ASIDE}</div><article><p>Hi.</article><footer>{ASIDE}</footer>"
        )
        == "Hi."
    )


@given(
    st.lists(
        st.sampled_from(
            [*"<>&!-[]/ ='\"a\0", *"<p> </p> <li> <td> <script> <![ &# <a href".split()]
        )
    )
)
@settings(deadline=None, derandomize=True)
def test_malformed_html_never_raises(parts):
    text = extract_text("".join(parts))
    assert text == text.strip()


def test_returns_one_row_per_edge_case_page(spark):
    large_nested_page = "<div>" * 5000 + "<p><b>word " * 30_000
    df = with_conflicting_columns(
        pages(spark, [(None, None), ("u", ""), ("u", MENU), ("u", large_nested_page)]),
        "text",
        "n_chars",
    )
    long_text = "\n\n".join(["word"] * 30_000)
    expected = [
        (0, None, "", 0),
        (1, "u", "", 0),
        (2, "u", "", 0),
        (3, "u", long_text, len(long_text)),
    ]
    assert collect_sorted(extract_main_text(df.union(df)))[::2] == expected
    assert extract_main_text(pages(spark, [])).isEmpty()


def test_extracts_article_text_from_sample_crawl(spark, sample_folder):
    def extract_article_text(page: str) -> str:
        parts = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )

    crawl = collect_sorted(queries.read_table(spark, sample_folder, "pages"))
    assert [
        row.text for row in collect_sorted(queries.main_texts(spark, sample_folder))
    ] == [extract_article_text(p.html) for p in crawl]
