"""Tests for main text extraction from web pages. Sites, articles and comments are synthetic."""

import html
import random
import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from milepost.llm import queries
from milepost.llm.web.alignment import lcs_positions
from milepost.llm.web.main_text import extract_main_text
from milepost.llm.web.markup import parse_page
from tests.compare import assert_same_rows, column, rows
from tests.llm.made_up import collect_sorted, generate_text, sample
from tests.made_up_fleet import create_df

PAGES_SCHEMA = "page_id long, url string, html string"

# HTML templates with placeholders for a headline, two paragraphs and page-specific boilerplate.
LAYOUTS = {
    "flat": """<p>Welcome to our site</p><p>{0}</p><p>{1}</p><p>{2}</p><p>We use biscuits</p>
        <p>Printed in Nowhere, with the kind support of all our many readers and friends</p>""",
    "table": """<table><tr><td>Home<td>News<tr><td><div>{0}</div><div>{1}</div>
        <div class=k>Tell a friend</div><div>{2}</div><tr><td>Imprint</table>""",
    "nameless": """<div class=a><a href=/>{3}</a></div><div class=b><h1>{0}</h1><p>{1}</p><p>{2}</p>
        </div><div class=c><div><p>{3} {3}</p></div><div><p>I agree: {3} {3}</p></div></div>""",
    "classes": """<body class="has-sidebar"><div id=header><h1>Site</h1></div>
        <div class=cookieNotice>{3}</div>
        <div class="content-sidebar-wrap"><div class=entry-content><h1>{0}</h1><p>{1}</p>
        <div class="ad wide">{3}</div><p>{2}</p></div></div>""",
    "semantic": """<header><h1>{3}</h1></header><main><p>{3}</p>
        <article><header><h1>{0}</h1></header>
        <p>{1}<aside>{3}</aside><p class=k>Pass it on</p><ul><li>{2}</ul><form><p>{3}</form>
        <section id=comments><article>{3}</article></section></article>
        <article>{3}</article></main>""",
    "sections": """<div class=a>{3}</div><div class=b><h2>{0}</h2><section><p>{1}</section>
        <section><p>{2}</section></div><div class=c><p>{3} {3}</div><div class=c><p>{3} {3}</div>
        <div class=c><p>{3} {3}</div>""",
    "replies": "<h1>{0}</h1><p>{1}<p>{2}<h3>Comments (2)</h3><p>{3}<p>Quite so: {3}",
    "form": """<form><nav>{3}</nav><div><h1>{0}</h1>{1}<br><br>{2}</div><p hidden>{3}</p></form>
        <footer>{1} {1} {1} {1}</footer>""",
}


def parts(seed: object) -> list[str]:
    return [generate_text(count, (seed, i)) for i, count in enumerate((1, 3, 2, 1))]


@pytest.fixture(scope="module")
def extracted(spark):
    pages = [
        (n, f"https://{name}.example/news/{n}", layout.format(*parts(n)))
        for name, layout in LAYOUTS.items()
        for n in range(4)
    ]
    return extract_main_text(create_df(spark, PAGES_SCHEMA, *pages)).collect()


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(extracted, layout):
    actual = {row.page_id: row.text for row in extracted if f"//{layout}." in row.url}
    assert actual == {n: " ".join(parts(n)[:3]) for n in range(4)}


def test_partner_is_nearest_non_duplicate_page_on_same_host(spark):
    urls = [
        "a.example/blog/1",
        "a.example/shop/1",
        "A.example/shop/1?ref=x",
        "a.example/shop/2",
        "b.example/shop/2",
    ]
    seeds = [0, 1, 1, 2, 3]
    pages = [
        (n, f"http://{url}", LAYOUTS["flat"].format(*parts(seeds[n])))
        for n, url in enumerate(urls)
    ]
    actual = collect_sorted(
        extract_main_text(create_df(spark, PAGES_SCHEMA, *pages)), "page_id"
    )
    assert [row.partner_url for row in actual[1:]] == [
        pages[3][1],
        pages[3][1],
        pages[1][1],
        None,
    ]
    assert [row.n_shared_lines for row in actual] == [3, 3, 3, 3, 0]
    assert actual[1].text == actual[2].text == " ".join(parts(1)[:3])


@pytest.mark.parametrize(
    ("session", "stamp"),
    [("spark", ""), ("strained_spark", "<title>Story</title><p>Visit {}")],
    ids=["copies", "near copies under one title"],
)
def test_removes_boilerplate_from_many_consecutive_duplicates(request, session, stamp):
    article_html, other_html = (LAYOUTS["flat"].format(*parts(seed)) for seed in (1, 2))
    pages = [
        (n, f"http://a.example/1?ref={n}", article_html + stamp.format(n))
        for n in range(40)
    ]
    pages += [(40, "http://a.example/2", other_html)]
    pages += [(n, f"http://b.example/1?ref={n}", article_html) for n in range(41, 50)]
    pages_df = create_df(request.getfixturevalue(session), PAGES_SCHEMA, *pages)
    actual = collect_sorted(extract_main_text(pages_df), "page_id")
    assert {(row.partner_url, row.n_shared_lines) for row in actual[:40]} == {
        (pages[40][1], 3)
    }
    assert all(row.text.startswith(" ".join(parts(1)[:3])) for row in actual[:40])
    assert stamp or {row.text for row in actual[:40]} == {" ".join(parts(1)[:3])}
    assert {row.partner_url for row in actual[41:]} == {None}


def test_partner_search_skips_all_superset_pages(spark):
    article_html, other_html = (LAYOUTS["flat"].format(*parts(seed)) for seed in (1, 2))
    bodies = [
        other_html,
        *(f"{article_html}<p>{generate_text(9, n)}" for n in range(5)),
        article_html,
    ]
    pages = [(n, f"http://a.example/{n}", body) for n, body in enumerate(bodies)]
    last_row = collect_sorted(
        extract_main_text(create_df(spark, PAGES_SCHEMA, *pages)), "page_id"
    )[-1]
    assert (last_row.partner_url, last_row.text) == (
        pages[0][1],
        " ".join(parts(1)[:3]),
    )


def test_keeps_paragraph_shared_by_two_articles(spark):
    pages = [
        (n, f"http://a.example/{n}", f"<article><p>Said twice.<p>Page {n}.</article>")
        for n in (1, 2)
    ]
    result_df = extract_main_text(create_df(spark, PAGES_SCHEMA, *pages))
    assert sorted(rows(result_df, "text", "n_shared_lines")) == [
        (f"Said twice. Page {n}.", 1) for n in (1, 2)
    ]


@pytest.mark.parametrize(
    ("page", "lines"),
    [
        ("<p>a &amp;amp; &lt;b&gt;&nbsp;\n &#x1F600; 1 < 2", ["a &amp; <b> 😀 1 < 2"]),
        (
            '<P title="a>b">un<B>bro</b>ken<!-- <p>no --><script>"</p>"</script>!',
            ["unbroken!"],
        ),
        ("<p><b>one<br><p>two</b></div><style>p{}", ["one", "two"]),
        ("<p>Press <button>here</button>on<svg/>.", ["Press on."]),
        ('<a b="' * 30_000 + "<!--" * 30_000, []),
        ("<div>" * 30_000 + "deep" + "</span>" * 30_000, ["deep"]),
        (f"&#{'9' * 5000};", ["\N{REPLACEMENT CHARACTER}"]),
    ],
    ids=[
        "references",
        "hidden parts",
        "unclosed tags",
        "controls",
        "quotes",
        "deep",
        "number",
    ],
)
def test_parses_lines_from_edge_case_markup(page, lines):
    assert [line.text for line in parse_page(page)[1]] == lines


def test_malformed_html_returns_one_row_per_page(spark):
    tags = "p div article h1 a li td form main svg b nav".split()
    fragments = [
        *(f"<{slash}{tag}>" for tag in tags for slash in ("", "/")),
        "x",
        "Comments",
        "<",
        "&#",
    ]
    pages = [
        (n, "u", "".join(random.Random(n).choices(fragments, k=40)))
        for n in range(2000)
    ]
    assert len(
        column(extract_main_text(create_df(spark, PAGES_SCHEMA, *pages)), "text")
    ) == len(pages)


@settings(database=None, derandomize=True, deadline=None, max_examples=300)
@given(
    st.lists(st.integers(0, 4), max_size=14), st.lists(st.integers(1, 5), max_size=14)
)
def test_alignment_is_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i: int, j: int) -> int:
        if i == len(left) or j == len(right):
            return 0
        return max(
            lcs_length(i + 1, j),
            lcs_length(i, j + 1),
            lcs_length(i + 1, j + 1) + (left[i] == right[j]),
        )

    positions = lcs_positions(left, right)
    right_iter = iter(right)
    assert len(positions) == lcs_length(0, 0)
    assert all(left[i] in right_iter for i in sorted(positions))


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_page_lines = [f"Line {n}." for n in range(60_000)]
    input_rows = [
        (1, None, "<p>x"),
        (None, None, "<p>x"),
        (2, "u", None),
        (3, "u", ""),
        *[(4, "u", "<p>y")] * 2,
    ]
    input_rows += [
        (5, "u/long", "<p>".join(long_page_lines)),
        (6, "u/menu", "<nav>Home</nav>"),
    ]
    conflicting_cols = [
        "key",
        "row",
        "page",
        "outline",
        "neighbours",
        "range",
        "own",
        "_extracted",
    ]
    pages_df = create_df(spark, PAGES_SCHEMA, *input_rows).withColumns(
        {name: F.lit(0) for name in [*conflicting_cols, "text"]}
    )
    texts = ["x", "x", "", "", "y", "y", " ".join(long_page_lines), ""]
    expected = [
        (row[0], text, len(text), *[0] * len(conflicting_cols))
        for row, text in zip(input_rows, texts)
    ]
    assert_same_rows(
        rows(
            extract_main_text(pages_df), "page_id", "text", "n_chars", *conflicting_cols
        ),
        expected,
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_large_host_does_not_cause_partition_skew(strained_spark):
    pages_df = strained_spark.range(2000).selectExpr(
        "id AS page_id", "'http://a.example/' AS url", "'x' AS html"
    )
    partition_sizes = column(
        extract_main_text(pages_df).groupBy(F.spark_partition_id()).count(), "count"
    )
    assert sum(partition_sizes) == 2000 and max(partition_sizes) < 400


def test_sample_main_text_matches_article_elements(spark, medium_fleet):
    def extract_article_text(page_html: str) -> str:
        inner_html = re.search("(?s)<article>(.*)</article>", page_html)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = {
        page["page_id"]: extract_article_text(page["html"])
        for page in sample(medium_fleet, "pages")
    }
    assert (
        dict(rows(queries.page_main_text(spark, medium_fleet), "page_id", "text"))
        == expected
    )
