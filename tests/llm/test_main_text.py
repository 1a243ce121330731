"""Test that main text extraction recovers synthetic articles exactly from synthetic HTML pages."""

import re
from html import unescape
from math import e, log

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deedworks.llm.main_text import (
    compute_composite_densities,
    extract_main_text,
    parse_main_text,
)
from deedworks.llm.queries import page_texts
from deedworks.llm.support.dom import parse_html
from tests.llm.texts import generate_text, read_rows
from tests.support import create_frame, collect_sorted

MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{i}">{generate_text(i, 2)}</a>' for i in range(7))
    + "</ul>"
)
NOTICE = generate_text("notice", 30)
ADVERT = generate_text("advert", 12)
IMPRINT = generate_text("imprint", 10)
COMMENTS = "".join(
    f'<div><a href="/u">user {n}</a> <i>wrote</i><p>{generate_text(-n, 45)}</p></div>'
    for n in range(4)
)

LAYOUTS = {
    "semantic": """<header><h1>Site</h1><nav>{menu}</nav></header><div role="dialog">{notice}</div><main><article>
        <header><h1>{title}</h1></header>{first}<aside>{advert}</aside>{rest}<footer>{imprint}</footer></article>
        <section id="comments">{comments}</section></main><form><p>{notice}</p><button>Go</button></form>""",
    "named": """<div class="page has-sidebar"><div id="topNav">{menu}</div><p class="cookie-bar">{notice}</p>
        <div class="content-sidebar-wrap"><div class="post"><h1>{title}</h1><div class="text">{first}
        <div class="ad_slot">{advert}</div>{rest}</div></div><div class="sidebar"><p>{notice}<p>{notice}</div></div>
        <div class="comments">{comments}</div><div id="footer">{imprint}</div></div>""",
    "unnamed": """<div>{menu}</div><div>{notice} <a href="/ok">OK</a></div><div><div><h1>{title}</h1>{first}{rest}{menu}
        </div><div>{comments}</div></div><div>{advert}{menu}</div><div><p>{imprint}<p>{imprint}</div>""",
    "in parts": """<div class="a">{menu}</div><div class="b"><h1>{title}</h1><div class="c">{first}</div>
        <div class="d"><a href="/buy"><div>{advert}</div></a></div><div class="c">{rest}</div></div>{imprint}""",
    "boxed": """<div>{menu}</div><div><h1>{title}</h1><div>{boxed}<div><h3>Also</h3>{menu}</div></div></div>
        <div>{advert}</div><div>{imprint}{menu}</div>""",
    "captioned": """<div>{menu}</div><article><h1>{title}</h1>{first}<div><small>- Advertisement -</small><p>{advert}
        </div>{rest}<div itemprop="comment">{notice}</div><section> <h2><b>4</b> Comments</h2>{comments}</section>""",
    "table": """<form><table><tr><td colspan=2>{menu}<tr><td>{menu}{advert}<td><h1>{title}</h1>{broken}
        <tr><td>{imprint}</table></form>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize(
    "sizes", [[40], [25, 3, 60], [90, 1, 30, 200, 8, 50, 2], [15] * 40]
)
def test_extracts_article_from_each_layout(layout, sizes):
    title = generate_text("title", 6)
    paragraphs = [generate_text(("text", i), size) for i, size in enumerate(sizes)]
    html_paragraphs = [
        re.sub(r"^(\S+) (\S+) (\S+) ", r'<b>\1</b> \2 <a href="/">\3</a> ', text)
        for text in paragraphs
    ]
    first, *rest = (f"<p>{text}</p>\n" for text in html_paragraphs)
    boilerplate = {
        "menu": MENU,
        "notice": NOTICE,
        "advert": ADVERT,
        "imprint": IMPRINT,
        "comments": COMMENTS,
    }
    article = {
        "title": title,
        "first": first,
        "rest": "".join(rest),
        "broken": "<br><br>".join(html_paragraphs),
    }
    article["boxed"] = "".join(f"<div>{text}</div>" for text in html_paragraphs)
    body = LAYOUTS[layout].format(**article, **boilerplate)
    page = f"<!DOCTYPE html><html><head><title>Site</title><script>a='</p>'</script></head><body>{body}</body></html>"
    assert parse_main_text(page) == "\n\n".join([title, *paragraphs])


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p> a &amp;lt; b&nbsp;&#x1F3E0;\t\n c&eacute;<br>d </p>", "a &lt; b 🏠 cé d"),
        (
            "<p>un<b>bro</b>ken<!-- no --> <span hidden>no</span>word<style>p{}</style>s",
            "unbroken words",
        ),
        (
            "<article><p><b>one<p>two</b></i></div><ul><li>three<li>four</ul>five",
            "one\n\ntwo\n\nthree\n\nfour\n\nfive",
        ),
        ("<![if x]><![ broken>plain 1 < 2 text &copy", "plain 1 < 2 text ©"),
        ('<p>cut off</p><a href="/somewh', "cut off"),
        ("<p>open</p><!-- never <b>closed</b>", "open"),
        ("<p>open</p><script>never closed", "open"),
        (f"<p>&#{'9' * 5000};</p>", "�"),
        (
            f"<header><h1>Site</h1>{NOTICE}</header><nav>{MENU}</nav><footer>{IMPRINT}</footer>",
            "",
        ),
        (MENU, ""),
    ],
    ids=range(10),
)
def test_handles_markup_entities_and_whitespace(html, text):
    assert parse_main_text(html) == text


@pytest.mark.parametrize(
    "html",
    [
        "<div><h1>Comments</h1><p>{0}</p></div>",
        "<article><h2>Comments</h2><p>{0}</p></article>",
        "<article><p>{0}</p><section><h2>Comments on the plan</h2><p>{0}</p></section></article>",
        "<article><p>{0}</p><div><p>comment</p><p>{0}</p></div></article>",
        "<article><p>{0}</p><section><h2>Advertisement</h2><p>{0}</p></section></article>",
    ],
)
def test_keeps_article_content_that_mentions_comments_or_adverts(html):
    page = html.format(generate_text("text", 120))
    assert parse_main_text(page) == "\n\n".join(filter(None, re.split("<[^>]*>", page)))


def test_composite_density_matches_hand_computed_value():
    page = parse_html(
        f"<div><p>{'x' * 60}<a href=/>{'y' * 20}</a></p><p>{'z' * 20}</p></div><a href=/>{'n' * 100}</a>"
    )
    densities = compute_composite_densities(page, set())
    assert densities[page.elements[1]] == pytest.approx(
        100 / 3 * log(100 / 20 * 3, log(100 / 80 * 20 + 0.6 * 100 + e))
    )
    assert densities[page.elements[-1]] == 0


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [
                " ",
                *"< > </ <! <? <![ -- \" ' = & &# ; / a p br td li h1 svg script é".split(),
            ]
        )
    )
)
def test_malformed_html_yields_whitespace_normalized_text(fragments):
    assert all(
        block == " ".join(block.split())
        for block in parse_main_text("".join(fragments)).split("\n\n")
    )


def test_handles_edge_case_rows(spark):
    paragraphs = [generate_text(i, 40) for i in range(5000)]
    rows = [
        (None, None, "<p>no id 🏠</p>", "no id 🏠"),
        *[(1, "a", None, "")] * 2,
        (2, "b", "", ""),
        (3, "c", "<div>" * 30_000 + "deep", "deep"),
        (4, "d", "<p>" + "<p>".join(paragraphs), "\n\n".join(paragraphs)),
        (5, "e", "<article>one tie</article><article>two tie</article>", "two tie"),
    ]
    pages = create_frame(
        spark, rows, "page_id bigint, url string, html string, found string"
    )
    pages = pages.selectExpr("*", "1 AS text", "2 AS n_chars")
    assert collect_sorted(extract_main_text(pages)) == [
        (page_id, url, text, len(text)) for page_id, url, _, text in rows
    ]
    assert collect_sorted(extract_main_text(pages.limit(0))) == []


def test_extracts_article_element_from_sample_pages(compiling, sample_dir):
    expected = []
    for page_id, url, html in sorted(
        read_rows(sample_dir, "pages", "page_id", "url", "html")
    ):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", html)[1]
        )
        texts = (
            " ".join(unescape(re.sub("<[^>]*>", "", block)).split()) for block in blocks
        )
        expected.append((page_id, url, "\n\n".join(filter(None, texts))))
    assert collect_sorted(page_texts(compiling(), sample_dir)) == [
        (*row, len(row[2])) for row in expected
    ]
