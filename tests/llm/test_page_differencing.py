"""Tests for main text extraction. All sites and pages are synthetic."""

from __future__ import annotations

import html
import random
import re

import pytest

from meterloom.llm import queries
from meterloom.llm.html_lines import extract_text_lines
from meterloom.llm.page_differencing import (
    longest_common_subsequence,
    extract_main_text,
)
from meterloom.llm.tables import SCHEMAS
from tests.llm.support import prose, read_sample_rows, with_conflicting_columns
from tests.support import make_dataframe, collect_rows


def extract_text_rows(spark, rows, **options):
    pages = with_conflicting_columns(
        make_dataframe(spark, SCHEMAS["pages"], rows)
    ).repartition(3)
    return collect_rows(
        extract_main_text(pages, **options), "page_id", "text", "partner_id"
    )


def make_non_semantic_page(section: str, text: str) -> str:
    body = "".join(f"<div>{line}</div>" for line in text.split("\n"))
    return f"<div>Welcome to {section}</div>{body}<div>The {section} desk</div><div>Imprint</div>"


def test_lcs_returns_common_subsequence_of_maximum_length():
    rng = random.Random(0)
    for _ in range(300):
        left, right = (rng.choices(range(4), k=rng.randrange(14)) for _ in range(2))
        lengths = [0] * (len(right) + 1)
        for left_value in left:
            prev_lengths, lengths = lengths, [0]
            for i, right_value in enumerate(right):
                lengths.append(
                    max(
                        lengths[-1],
                        prev_lengths[i + 1],
                        prev_lengths[i] + (left_value == right_value),
                    )
                )
        positions, right_iter = longest_common_subsequence(left, right), iter(right)
        assert len(positions) == lengths[-1] and positions == sorted(set(positions))
        assert all(left[i] in right_iter for i in positions)


@pytest.mark.parametrize(
    ("markup", "lines"),
    [
        (None, []),
        ("a &amp;lt; b&#233;&nbsp;\n <i>c</i>d", ["a &lt; bé cd"]),
        (
            '<title>t</title><script>"</p>x"</script><style>p{}</style><!-- c --><p>1 < 2',
            ["1 < 2"],
        ),
        ("<p><b>1<br><p>2</p></b></div><ul><li>3<li>4</ul>", ["1", "2", "3", "4"]),
        (
            '<p hidden>no<p style="display: none">no<p>yes<![odd]><a title=">">!',
            ["yes!"],
        ),
        ("<div>" * 50_000 + "deep", ["deep"]),
    ],
    ids=range(6),
)
def test_extracts_lines_from_edge_case_markup(markup, lines):
    assert [line.text for line in extract_text_lines(markup)] == lines


@pytest.mark.parametrize("use_markup", [True, False])
def test_removes_boilerplate_without_semantic_markup(spark, use_markup):
    sections = ["news", "shop", "sport"] * 20
    rows = [
        (
            i,
            f"https://Site.example/{section}/{i}",
            make_non_semantic_page(section, prose(i, 120)),
        )
        for i, section in enumerate(sections)
    ]
    for page_id, text, partner_id in extract_text_rows(
        spark, rows, use_markup=use_markup
    ):
        assert text == prose(page_id, 120)
        assert sections[partner_id] == sections[page_id]


def test_near_duplicate_page_is_not_selected_as_partner(spark):
    story = make_non_semantic_page("news", prose(1, 90))
    other = make_non_semantic_page("news", prose(2, 90))
    pages = {
        "a": other,
        "b": story,
        "b?from=feed": story + "<div>Seen once</div>",
        "c": other,
    }
    rows = [
        (i, f"//site.example/{path}", page)
        for i, (path, page) in enumerate(pages.items())
    ]
    assert extract_text_rows(spark, rows)[1:3] == [
        (1, prose(1, 90), 0),
        (2, f"{prose(1, 90)}\nSeen once", 3),
    ]


def test_markup_keeps_shared_content_and_drops_dynamic_boilerplate(spark):
    def make_page(page_id: int) -> str:
        return f"""<body class="has-sidebar"><header><h1>Site {page_id}</h1></header>
            <div><a href="/{page_id}">Next {page_id}</a></div><div class="cookie-notice">Visit {page_id}</div>
            <article><header><h1>Title {page_id}</h1></header><p>Story {page_id}<p>Free to copy.</p>
            <div>Print this</div><div class="ad-slot"><p>Buy {page_id}</p></div>
            <section id="comments"><article><p>Comment {page_id}</p></article></section></article>
            <aside>See {page_id}</aside><form>Name {page_id}</form><footer>Made in {page_id} ms</footer>"""

    rows = [
        (i, f"http://{host}.example/{i}", make_page(i)) for i, host in enumerate("aab")
    ]
    assert extract_text_rows(spark, rows) == [
        (0, "Title 0\nStory 0\nFree to copy.", 1),
        (1, "Title 1\nStory 1\nFree to copy.", 0),
        (2, "Title 2\nStory 2\nFree to copy.\nPrint this", None),
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = "\n".join(f"line {i % 900}" for i in range(20_000))
    rows = [
        *[
            (0, None, "<p>alone"),
            (1, None, "<p>alone<p>too"),
            (2, "http://a.example/", None),
        ],
        *[(3, "http://a.example/", "")] * 2,
        (None, "http://a.example/", "<p>no id"),
        (4, "http://a.example/", make_non_semantic_page("x", long_text)),
        (5, "http://a.example/", make_non_semantic_page("x", "short")),
    ]
    expected_texts = ["alone", "alone\ntoo", "", "", long_text, "short"]
    assert [row[:2] for row in extract_text_rows(spark, rows)] == list(
        enumerate(expected_texts)
    )
    assert extract_text_rows(spark, []) == []


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "<p>|<h1>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    pages = {
        row["page_id"]: row["html"] for row in read_sample_rows(sample_dir, "pages")
    }
    menus = {
        page_id: re.search("<nav>.*</nav>", page)[0] for page_id, page in pages.items()
    }
    texts = queries.page_texts(spark, sample_dir)
    rows = collect_rows(texts, "page_id", "text", "partner_id", "n_shared_lines")
    assert [row[:2] for row in rows] == [
        (page_id, extract_article(page)) for page_id, page in pages.items()
    ]
    shared_menus = [
        (menus[page_id], n)
        for page_id, _, partner_id, n in rows
        if menus.get(partner_id) == menus[page_id]
    ]
    assert shared_menus and all(n >= menu.count("<li>") for menu, n in shared_menus)
