"""Tests for per-host template detection and main text extraction, using synthetic pages."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fibrescout.llm.html_pages import Page
from fibrescout.llm.site_templates import (
    extract_main_text,
    extract_host,
    detect_site_templates,
)


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("", ""),
        ("just  text\n", "just text"),
        (
            "<P>one <B>bo</B>ld<br>two<p>three</p>four<hr>five",
            "one bold two\nthree\nfour\nfive",
        ),
        (
            "<p>&lt;b&gt; &amp;amp; &#233;&#xE9;&eacute; &am 1 < 2",
            "<b> &amp; ééé &am 1 < 2",
        ),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};", "A�"),
        (
            '<title>t</title><script>a="</p>"</script><style>p{}</style><!-- <p>c -->x<!DOCTYPE y>',
            "x",
        ),
        ("<a title='a > b' href=x>link</a><img alt=\"<p>\">", "link"),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f</table>",
            "a\nb\nc\nd\ne\nf",
        ),
        (
            "<header>h</header><nav>n</nav><aside>a</aside>x<form>f</form><footer>f</footer><p hidden>h",
            "x",
        ),
        (
            '<div class="top ad">a</div><div id=cookie-notice>c</div><p class="lead thread">x<div role=banner>b',
            "x",
        ),
        (
            "<div>teaser</div><article><header><h1>T</h1></header><p>x<ol class=comments><li>c</ol></article>",
            "T\nx",
        ),
        ("<form><div class=sidebar-layout><main>x</main></div></form>", "x"),
        (
            '<body class="menu-open"><div class="has-sidebar"><h2 id="social-life">x</h2></div>',
            "x",
        ),
        (
            "<div>a story that is told at length</div><article>tip</article>",
            "a story that is told at length\ntip",
        ),
        ("x<script>never closed", "x"),
    ],
)
def test_extracts_main_text_from_single_page(markup, text):
    assert Page(markup).main_text() == (text, 0)


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"' &;x\n",
                "<p>",
                "</p>",
                "<li>",
                "<td>",
                "<nav>",
                "</b>",
                "<b>",
                "<!--",
            ]
        )
    )
)
def test_arbitrary_markup_yields_trimmed_lines(fragments):
    text, _ = Page("".join(fragments)).main_text()
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


@pytest.mark.parametrize(
    "piece", ["<div>x", "<b>x</i>", "<a b='", "<!--", "<script ", "<p><b>x<br>", "< "]
)
def test_parsing_malformed_markup_is_not_quadratic(piece):
    start = time.process_time()
    Page(piece * 50_000).main_text()
    assert time.process_time() - start < 10


def test_template_blocks_are_removed_per_host(spark):
    def render_page(body: str) -> str:
        return f"<div><div><a href=/>Home</a> Shop</div>{body}<div><p>Call  us</p></div></div>"

    pages = {
        f"https://Site.example:80/{n}": (
            render_page(f"<p>Story <b>about</b> {n}"),
            f"Story about {n}",
        )
        for n in range(8)
    }
    pages |= {
        f"//site.example/q{n}": (render_page(f"<p>Quote<p>{n}"), f"Quote\n{n}")
        for n in range(5)
    }
    pages |= {
        f"http://site.example/copy?{n}": (render_page("<p>Popular"), "Popular")
        for n in range(40)
    }
    pages |= {
        url: (render_page("<p>Alone"), "Home Shop\nAlone\nCall us")
        for url in ("http://other.example/", None)
    }
    pages |= {
        "http://site.example/null": (None, ""),
        "http://site.example/bare": (render_page(""), ""),
    }
    pages_df = spark.createDataFrame(
        [(url, markup) for url, (markup, _) in pages.items()] * 2,
        "url string, html string",
    )
    results = extract_main_text(pages_df).collect()
    assert len(results) == 2 * len(pages)
    for row in results:
        assert (row.text, row.n_chars) == (pages[row.url][1], len(pages[row.url][1]))
        assert row.n_template_blocks == (
            2 if row.html and "Alone" not in row.html else 0
        )


def test_removes_rotating_boilerplate_but_keeps_more_frequent_quotation(spark):
    def make_paragraphs(page_id: int) -> list[str]:
        return [
            f"Story {page_id}",
            "A quotation" if page_id % 3 == 0 else f"More on {page_id}",
        ]

    def render_page(page_id: int, wrapper: str) -> str:
        return f"<div>Offer {page_id % 20}</div><{wrapper}><p>{'<p>'.join(make_paragraphs(page_id))}</{wrapper}><div>Imprint</div>"

    rows = [
        (n, f"http://{tag}.example/{n}", render_page(n, tag))
        for tag in ("div", "article")
        for n in range(60)
    ]
    results = extract_main_text(
        spark.createDataFrame(rows, "number int, url string, html string")
    ).collect()
    assert all(
        (row.text, row.n_template_blocks) == ("\n".join(make_paragraphs(row.number)), 2)
        for row in results
    )


def test_removes_low_frequency_rotating_boilerplate_on_large_host(shuffling_spark):
    # Each offer appears on 5 of the 2,000 pages. Each story appears on two and must be preserved.
    rows = [
        (n, f"http://big.example/{n}", f"<div>Offer {n % 400}</div><p>Story {n // 2}")
        for n in range(2000)
    ]
    pages_df = shuffling_spark.createDataFrame(
        rows, "number int, url string, html string"
    )
    results = (
        extract_main_text(pages_df)
        .select("number", "text", "n_template_blocks")
        .collect()
    )
    assert sorted(results) == [(n, f"Story {n // 2}", 1) for n in range(2000)]
    assert (
        extract_main_text(
            pages_df.filter("number = 8"), detect_site_templates(pages_df)
        )
        .first()
        .text
        == "Story 4"
    )


def test_extracts_host_from_url(spark):
    expected_hosts = {
        "HTTP://me@A.example:8080/x": "a.example",
        "a.example?b=//c": "a.example",
        "/x": None,
        "": None,
        None: None,
    }
    urls_df = spark.createDataFrame([(url,) for url in expected_hosts], "url string")
    assert dict(urls_df.select("url", extract_host()).collect()) == expected_hosts
