"""Extract the main text of web pages by removing per-site boilerplate.

The first pass hashes the block subtrees of every page and counts each hash per host. Recurring subtrees form the
host's template, which the second pass removes. The first pass shuffles only hashes, and the shuffle keys include
the hash, so even a host with a third of all pages causes no skew. Each page is joined only to the template
subtrees it contains, so template size is not limited.

Fixed template blocks appear on most pages. Rotating blocks, such as ads and section menus, are individually no more
frequent than a widely quoted paragraph, so they are identified by their layout slot, in which most subtrees recur.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fibrescout.llm import frames
from fibrescout.llm.html_pages import IN_ARTICLE, Page, digest
from fibrescout.operators.joins import skew_join
from fibrescout.storage import drop_scratch_tables

# Sentinel slot emitted once per page, so one aggregation counts both pages and subtrees. Real slots are non-negative.
_WHOLE_PAGE_SENTINEL = -1

_MIN_PAGES = 5
_MIN_SHARE = 0.6
_MIN_ROTATING_SHARE = 0.005


def extract_host(url: str = "url") -> Column:
    """Return the lowercased host of a URL without user info or port, or null if there is no host."""
    host = F.regexp_extract(
        url,
        r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)",
        1,
    )
    return F.nullif(F.lower(host), F.lit(""))


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Add the article ``text``, ``n_chars`` and ``n_template_blocks`` to a DataFrame with ``url`` and ``html``.

    Removes subtrees in the host's template, which defaults to ``detect_site_templates(pages)``, along with scripts,
    styles and elements marked up as menus, ads, forms, comments or similar. Character references are decoded,
    whitespace within a block is collapsed to one space, and blocks are joined with a newline.

    Null or empty HTML yields empty text, and long pages are not truncated. No template applies to a page with no
    host, or whose host has too few pages. Duplicate rows get the same text. Other columns, which may be null, are
    preserved unless they share a name with an output column. Empty input yields empty output.
    """
    hashed_df = frames.materialize(_hash_pages(pages), "page-subtrees")
    templates_df = (
        _select_template_subtrees(
            hashed_df, _MIN_PAGES, _MIN_SHARE, _MIN_ROTATING_SHARE
        )
        if templates is None
        else templates
    )
    subtrees_df = hashed_df.select(
        "host", "page", F.explode("subtrees.subtree").alias("subtree")
    )
    matched_df = skew_join(
        subtrees_df, templates_df.select("host", "subtree"), ["host", "subtree"], "semi"
    )
    # Pages with colliding hashes share a subtree list. This is safe because every entry is in their host's template.
    page_matches_df = frames.materialize(
        matched_df.groupBy("host", "page").agg(
            F.collect_set("subtree").alias("subtrees")
        ),
        "matches",
    )
    drop_scratch_tables(hashed_df)
    if templates is None:
        drop_scratch_tables(templates_df)

    host_col, page_col, template_col = (
        frames.unique_column_name(pages, base_name)
        for base_name in ("host", "page", "template")
    )
    keyed_df = pages.withColumns({host_col: extract_host(), page_col: _page_hash()})
    # Avoid a broadcast join: the lists scale with the page count and are much larger in memory than on disk.
    joined_df = skew_join(
        keyed_df,
        page_matches_df.toDF(host_col, page_col, template_col).hint("merge"),
        [host_col, page_col],
        "left",
    )
    schema = "text string, n_chars long, n_template_blocks long"
    return frames.add_columns(
        joined_df, _extract_texts, schema, template_col, frames.sanitize_text("html")
    ).drop(host_col, page_col, template_col)


def detect_site_templates(
    pages: DataFrame,
    *,
    min_pages: int = _MIN_PAGES,
    min_share: float = _MIN_SHARE,
    min_rotating_share: float = _MIN_ROTATING_SHARE,
) -> DataFrame:
    """Return the template of each host as rows of ``host`` and ``subtree`` hash.

    A fixed subtree appears on at least ``min_pages`` pages and ``min_share`` of the host's pages. A rotating subtree
    is outside any article element, in a slot where recurring subtrees account for at least ``min_pages`` occurrences
    and ``min_share`` of the total. It must appear on ``min_pages`` pages regardless of host size, or on at least two
    that make up ``min_rotating_share`` of the host's pages. Pages are deduplicated by article, so an article served
    at many URLs is not mistaken for a template.
    """
    if min_pages < 2 or not 0 < min_rotating_share <= min_share <= 1:
        raise ValueError(
            "min_pages must be at least 2, and 0 < min_rotating_share <= min_share <= 1"
        )
    return _select_template_subtrees(
        _hash_pages(pages), min_pages, min_share, min_rotating_share
    )


def _page_hash() -> Column:
    return F.xxhash64(frames.sanitize_text("html"))


def _hash_pages(pages: DataFrame) -> DataFrame:
    with_host_df = pages.select(
        extract_host().alias("host"), _page_hash(), frames.sanitize_text("html")
    ).filter("host IS NOT NULL")
    schema = "host string, page long, article long, subtrees array<struct<slot: long, subtree: long>>"
    return frames.map_slices(with_host_df, _hash_subtrees, schema)


def _select_template_subtrees(
    hashed_df: DataFrame, min_pages: int, min_share: float, min_rotating_share: float
) -> DataFrame:
    deduplicated_df = hashed_df.groupBy("host", "article").agg(F.min("subtrees"))
    subtrees_df = deduplicated_df.select("host", F.inline("min(subtrees)"))
    counts_df = subtrees_df.groupingSets(
        [subtrees_df.columns, ["host", "slot"]], *subtrees_df.columns
    ).count()
    counts_df = frames.materialize(counts_df.filter("count > 1"), "subtree-counts")

    slot_counts_df = counts_df.groupBy("host", "slot").agg(
        F.expr("sum(count) FILTER (WHERE subtree IS NULL) AS filled"),
        F.expr("sum(count) FILTER (WHERE subtree IS NOT NULL) AS recurring"),
    )
    page_counts_df = slot_counts_df.filter(
        F.col("slot") == _WHOLE_PAGE_SENTINEL
    ).selectExpr("host", "filled AS pages")
    stats_df = skew_join(
        skew_join(counts_df.filter("subtree >= 0"), slot_counts_df, ["host", "slot"]),
        page_counts_df,
        ["host"],
    )
    page_share = F.col("count") / F.col("pages")
    is_fixed = (F.col("count") >= min_pages) & (page_share >= min_share)
    is_rotating_slot = F.expr(
        f"slot <> {IN_ARTICLE} AND recurring >= {min_pages} AND recurring / filled >= {min_share}"
    )
    is_recurring = (F.col("count") >= min_pages) | (page_share >= min_rotating_share)
    templates_df = frames.materialize(
        stats_df.filter(is_fixed | is_rotating_slot & is_recurring).select(
            "host", "subtree"
        ),
        "templates",
    )
    drop_scratch_tables(counts_df)
    return templates_df


def _hash_subtrees(hosts: pa.Array, pages: pa.Array, markups: pa.Array) -> list:
    def compute_hashes(page: Page) -> tuple:
        return digest(page.main_text()[0]), [
            (_WHOLE_PAGE_SENTINEL, _WHOLE_PAGE_SENTINEL),
            *sorted(page.subtrees()),
        ]

    return [
        hosts,
        pages,
        *zip(*(compute_hashes(Page(markup)) for markup in markups.to_pylist())),
    ]


def _extract_texts(templates: pa.Array, markups: pa.Array) -> list:
    pages = zip(templates.to_pylist(), markups.to_pylist())
    texts, n_template_blocks = zip(
        *(Page(markup).main_text(set(template or ())) for template, markup in pages)
    )
    return [texts, [len(text) for text in texts], n_template_blocks]
