"""Test main-text extraction on pages generated from known articles. All hosts and text are synthetic."""

from __future__ import annotations

import html
import random
import re
from collections.abc import Callable

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    read_input_rows,
    sort_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted
from tillhouse.llm import queries
from tillhouse.llm.html_extraction import (
    class_orders,
    infer_templates,
    extract_main_text,
)
from tillhouse.llm.markup import parse_html

PAGES_SCHEMA = "page_id long, url string, html string"
NOTICE = (
    "Everything on this site is published for information only and may be withdrawn at any time. "
    * 8
)

# The article is {title} plus {body} or {sections}. The rest is boilerplate. All fields except {notice} vary by page.
LAYOUTS = {
    "semantic": """<header><h1>The Site</h1><nav>{menu}</nav></header><div class="cookie-notice">{blurb}</div>
        <main><article><header><h1>{title}</h1></header>{body}<div class="ad">{blurb}</div></article>
        <section id="comments">{comments}</section></main><aside>{blurb}</aside><form>{blurb}</form>
        <footer>{notice}</footer>""",
    "unnamed": """<div class="q">{menu}</div><div class="w"><div class="e"><h1>{title}</h1>{body}
        <p class="z">Thank you for reading.</p></div><div class="r">{comments}</div></div>
        <div class="t"><p>{blurb}</p></div><div class="y"><p>{notice}</p></div>""",
    "bare": """<div>{menu}</div><div><p>{blurb}</p></div><div><h1>{title}</h1>{body}</div>
        <div><h3>Readers say</h3>{comments}</div><div><p>{notice}</p><p>{blurb}</p></div>""",
    "table": """<table><tr><td>{menu}</td><td><h1>{title}</h1>{body}</td><td>{blurb}</td></tr>
        <tr><td colspan=3>{notice}</td></tr></table>""",
    "nested": """<div class="page"><ul>{menu}</ul><div class="col"><h1>{title}</h1><div class="txt">{body}</div>
        <div class="k">{comments}</div></div><div class="f">{notice}</div></div>""",
    "wrapped": """<form><header><h1>The Site</h1></header><div class="content-sidebar-wrap"><div class="text">
        <h1>{title}</h1>{body}</div><div class="sidebar">{comments}</div></div><footer>{notice}</footer></form>""",
    "sections": """<div class="m">{menu}</div><div class="s"><h1>{title}</h1>{sections}</div><div>{notice}</div>""",
    "inline": """<div class="top">{menu}</div><div class="post"><h1>{title}</h1>{body}
        <div class="v"><h3>Readers say</h3>{comments}</div><ul>{menu}</ul></div><div class="end">{notice}</div>""",
}


def make_page(chance: random.Random, layout: str) -> tuple[str, str]:
    """Generate a page and return its HTML and expected article text."""
    title = prose(chance, 6)
    paragraphs = [
        prose(chance, chance.randint(15, 60)) for _ in range(chance.randint(1, 6))
    ]
    fields = {
        "title": title,
        "body": "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        "sections": "".join(
            f"<section><div>{paragraph}</div></section>" for paragraph in paragraphs
        ),
        "menu": "".join(
            f"<li><a href='/{i}'>{prose(chance, 3)}</a></li>" for i in range(5)
        ),
        "comments": "".join(
            f"<div><p>{prose(chance, 30)}</p></div>"
            for _ in range(chance.randint(0, 6))
        ),
        "blurb": prose(chance, 12),
        "notice": NOTICE,
    }
    return f"<html><body>{LAYOUTS[layout].format(**fields)}</body></html>", " ".join(
        [title, *paragraphs]
    )


@pytest.fixture
def crawl(chance) -> Callable[[int], tuple[list[tuple], list[tuple]]]:
    """Return a factory for ``count`` pages per layout (one host per layout) and their ``(url, article)`` pairs."""

    def make_crawl(count: int) -> tuple[list[tuple], list[tuple]]:
        pages = {
            f"https://{name}.example.org/{i}": make_page(chance, name)
            for name in LAYOUTS
            for i in range(count)
        }
        rows = [
            (page_id, url, page)
            for page_id, (url, (page, _)) in enumerate(pages.items())
        ]
        return rows, sorted((url, article) for url, (_, article) in pages.items())

    return make_crawl


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p>a &amp; b&#233;&#x41;&lt;p&gt; &amp;lt;</p>", ["a & béA<p> &lt;"]),
        (
            "<P> one\n\t two<br>three <p>in<b>line</b> <a href='x>y'>link",
            ["one two three", "inline link"],
        ),
        (
            "<script>a='</p><p>';</script><style>p{}</style><!-- <p>no --><p>1 < 2</p>",
            ["1 < 2"],
        ),
        (
            "<ul><li>a<li>b</ul>c</div></span><table><tr><td>d<td>e",
            ["a", "b", "c", "d", "e"],
        ),
        (
            "<p hidden>no</p><p style='display: none'>no</p><p>yes<script>never closed",
            ["yes"],
        ),
    ],
)
def test_parser_extracts_text_blocks(markup, blocks):
    assert [block.text for block in parse_html(markup).blocks] == blocks


def test_parser_decodes_very_long_numeric_character_references():
    zeros, ones = "0" * 5000, "1" * 5000
    (block,) = parse_html(
        f"<p>&#{zeros}65; &#{ones}; &#{zeros}; &#{zeros}128578 end"
    ).blocks
    assert block.text == "A \ufffd \ufffd 🙂 end"


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/='\" &x",
                *"<div> </div> <p> </p> <a <li> <td> </body> <!-- <nav>".split(),
            ]
        )
    )
)
def test_parser_closes_all_elements_for_arbitrary_input(fragments):
    page = parse_html("".join(fragments))
    assert len(page.tokens) == 2 * len(page.elements) + len(page.blocks)
    assert all(
        element.first <= element.end <= len(page.blocks) for element in page.elements
    )


def test_class_is_valid_only_if_ordered_and_nested():
    class_by_token = {1: 10, 2: 10, 3: 20, 4: 20}

    def get_valid_classes(*tokens: int) -> set[int]:
        return {
            class_id
            for class_id, order in class_orders(tokens, class_by_token).items()
            if order is not None
        }

    assert get_valid_classes(1, 3, 9, 4, 3, 4, 2) == {10, 20}
    assert get_valid_classes(1, 3, 4, 4, 3, 2) == {10}
    assert get_valid_classes(1, 3, 2, 4) == {10}


def test_extracts_exact_article_text_for_every_layout(spark, crawl, without_broadcasts):
    rows, articles = crawl(30)
    actual = collect_sorted(
        extract_main_text(spark.createDataFrame(rows, PAGES_SCHEMA)),
        "url",
        "text",
        "by_template",
    )
    assert actual == [(url, article, True) for url, article in articles]


def test_precomputed_templates_apply_to_unseen_pages(spark, crawl):
    templates = infer_templates(spark.createDataFrame(crawl(30)[0], PAGES_SCHEMA))
    rows, articles = crawl(2)
    assert (
        collect_sorted(
            extract_main_text(spark.createDataFrame(rows, PAGES_SCHEMA), templates),
            "url",
            "text",
        )
        == articles
    )


def test_handles_edge_case_pages_and_duplicate_articles(spark, chance):
    paragraphs = [prose(chance, 10) for _ in range(15_000)]
    standalone_page = make_page(chance, "semantic")
    duplicated_page = make_page(chance, "unnamed")
    cases = [
        (None, None, ""),
        ("https://odd.example.org/", "", ""),
        ("https://odd.example.org/", "only  text", "only text"),
        ("https://odd.example.org/", "<div>" * 5000 + "deep", "deep"),
        ("https://odd.example.org/", "<nav><a href='/'>only a menu</a></nav>", ""),
        ("not a url", "<article><p>" + "<p>".join(paragraphs), " ".join(paragraphs)),
        (None, "<div class=a>tie one</div><div class=b>tie two</div>", "tie one"),
        ("https://lone.example.org/", *standalone_page),
        *[("HTTP://user@Mirror.example.org:80/same", *standalone_page)] * 6,
        *[("https://copies.example.org/same", *duplicated_page)] * 12,
        *(
            (f"https://copies.example.org/{i}", *make_page(chance, "unnamed"))
            for i in range(20)
        ),
    ]
    cases_with_ids = [*enumerate(cases), (2, cases[2]), (None, cases[2])]
    pages_df = spark.createDataFrame(
        [(page_id, url, page) for page_id, (url, page, _) in cases_with_ids],
        PAGES_SCHEMA,
    )
    actual = collect_sorted(
        extract_main_text(with_conflicting_columns(pages_df)), "page_id", "url", "text"
    )

    assert actual == sort_rows(
        (page_id, url, text) for page_id, (url, _, text) in cases_with_ids
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(spark.createDataFrame([], PAGES_SCHEMA)).collect() == []


def test_query_returns_article_element_text(spark, small_archive):
    def extract_article(page: str) -> str:
        inner_html = re.sub(
            "</?b>", "", page.partition("<article>")[2].partition("</article>")[0]
        )
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = read_input_rows(small_archive, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, text := extract_article(page), len(text))
        for page_id, url, page in pages
    ]
    result_df = queries.html_extraction(spark, small_archive)
    assert collect_sorted(result_df, "page_id", "url", "text", "n_chars") == sort_rows(
        expected
    )
