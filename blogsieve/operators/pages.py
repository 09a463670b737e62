"""Extract titles, links and comments from stored page responses.

A URL's *page* is its latest successful fetch, with ties broken by the highest fetch id.
Every successful fetch is parsed map-side and the extracted values are deduplicated afterwards,
which avoids shuffling the HTML.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blogsieve.functions.columns import ColumnOrName, digest
from blogsieve.functions.selectors import HREF_SUFFIX, LINK_TEXT_SUFFIX, select
from blogsieve.functions.urls import resolve_link, site_root
from blogsieve.operators.ranking import latest_per_key
from blogsieve.operators.skew import fits_broadcast, join_lookup

# Selectors shared by all blog layouts.
TITLE_SELECTOR = ".entry-title"
HEADING_TITLE_SELECTOR = "h2.entry-title"
PREVIOUS_POST_SELECTOR = "div.prev-post > a"

RULE_SELECTORS = (
    "archive_url_selector",
    "comment_url_selector",
    "comment_content_selector",
)

_VERSION_COLUMNS = ("fetched_at", "fetch_id")


def is_successful_fetch() -> Column:
    """Return whether a stored response has status 200 and a non-null body."""
    return F.col("status").eqNullSafe(200) & F.col("body").isNotNull()


def _select_from_latest_fetch(fetches: DataFrame, value: ColumnOrName) -> DataFrame:
    successful = fetches.filter(is_successful_fetch()).select(
        "url", *_VERSION_COLUMNS, value
    )
    return latest_per_key(successful, ["url"], _VERSION_COLUMNS).drop(*_VERSION_COLUMNS)


def _select_on_pages(fetches: DataFrame, *selectors: ColumnOrName) -> DataFrame:
    """Return ``(url, found)`` for every page, with one array of values per selector."""
    return _select_from_latest_fetch(fetches, select("body", *selectors).alias("found"))


def apply_selectors_to_all_pages(
    fetches: DataFrame, selectors: Sequence[str]
) -> DataFrame:
    """Apply a few selectors to every page; return ``(url, selector, values)`` where they match."""
    pages = _select_on_pages(fetches, *map(F.lit, selectors))
    by_selector = F.explode(F.map_from_arrays(F.lit(list(selectors)), "found"))
    return pages.select("url", by_selector.alias("selector", "values")).filter(
        "size(values) > 0"
    )


def apply_selectors_by_url(fetches: DataFrame, url_selectors: DataFrame) -> DataFrame:
    """Add ``values`` to distinct ``(url, selector)`` rows, dropping URLs that have no page."""
    joined = join_lookup(
        fetches.filter(is_successful_fetch()),
        url_selectors,
        ["url"],
        spread_by=["fetch_id"],
    )
    matches = joined.select(
        "url",
        "selector",
        *_VERSION_COLUMNS,
        select("body", "selector")[0].alias("values"),
    )
    return latest_per_key(matches, ["url", "selector"], _VERSION_COLUMNS).drop(
        *_VERSION_COLUMNS
    )


def attach_site_rules(
    fetches: DataFrame, rules: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each fetch to the selectors of its site."""
    site_rules = rules.select(F.col("url").alias("site_url"), *RULE_SELECTORS)
    site_fetches = fetches.withColumn("site_url", site_root("url"))
    if fits_broadcast(site_rules):
        return site_fetches.join(F.broadcast(site_rules), "site_url", how)
    # Sites share a few layouts, so a separate selector table lets many more sites be broadcast.
    site_rules = site_rules.withColumn("layout", F.xxhash64(digest(*RULE_SELECTORS)))
    sites = site_rules.select("site_url", "layout")
    layouts = site_rules.drop("site_url").distinct()
    site_fetches = join_lookup(
        site_fetches, sites, ["site_url"], how, spread_by=["fetch_id"]
    )
    return join_lookup(
        site_fetches, layouts, ["layout"], how, spread_by=["fetch_id"]
    ).drop("layout")


def _previous_post_link(hrefs: Column) -> Column:
    """Return an array with the first previous-post link, or an empty array if blank or missing."""
    return F.array_remove(F.slice(hrefs, 1, 1), "")


def extract_titles(fetches: DataFrame, selector: str = TITLE_SELECTOR) -> DataFrame:
    """Return ``(url, pos, title)`` with the first link text of each title element, or null."""
    pages = _select_on_pages(fetches, F.lit(selector + LINK_TEXT_SUFFIX))
    return pages.select("url", F.posexplode(F.col("found")[0]).alias("pos", "title"))


def extract_listings(fetches: DataFrame, selector: str = TITLE_SELECTOR) -> DataFrame:
    """Return ``(url, titles, next_url)`` per page, for traversing previous-post links."""
    previous_selector = F.lit(PREVIOUS_POST_SELECTOR + HREF_SUFFIX)
    pages = _select_on_pages(
        fetches, F.lit(selector + LINK_TEXT_SUFFIX), previous_selector
    )
    matches = F.col("found")
    next_url = resolve_link("url", F.get(_previous_post_link(matches[1]), 0))
    return pages.select("url", matches[0].alias("titles"), next_url.alias("next_url"))


def extract_links(fetches: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``(src_url, kind, pos, dst_url)`` for archive, comment and previous-post links."""
    pages = _select_on_pages(
        attach_site_rules(fetches, rules, "left"),
        "archive_url_selector",
        "comment_url_selector",
        F.lit(PREVIOUS_POST_SELECTOR + HREF_SUFFIX),
    )
    matches = F.col("found")
    by_kind = F.map_from_arrays(
        F.lit(["archive", "comment", "prev"]),
        F.array(matches[0], matches[1], _previous_post_link(matches[2])),
    )
    return (
        pages.select(
            F.col("url").alias("src_url"), F.explode(by_kind).alias("kind", "hrefs")
        )
        .select("src_url", "kind", F.posexplode("hrefs").alias("pos", "href"))
        .select(
            "src_url", "kind", "pos", resolve_link("src_url", "href").alias("dst_url")
        )
    )


def extract_page_comments(fetches: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``(url, pos, post_comment_content)``, parsing each page with its site's selector."""
    pages = _select_on_pages(
        attach_site_rules(fetches, rules), "comment_content_selector"
    )
    return pages.select(
        "url", F.posexplode(F.col("found")[0]).alias("pos", "post_comment_content")
    )


def rule_coverage(fetches: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the pages per ``site_url``, and how many of them each of the site's selectors matches.

    Includes sites with pages but no rule, and rules with no pages.
    """
    pages = _select_on_pages(attach_site_rules(fetches, rules, "left"), *RULE_SELECTORS)
    count_cols = ("n_with_archive_links", "n_with_comment_links", "n_with_comments")
    return (
        pages.select(site_root("url").alias("site_url"), "found")
        .unionByName(
            rules.select(F.col("url").alias("site_url")), allowMissingColumns=True
        )
        .filter("site_url IS NOT NULL")
        .groupBy("site_url")
        .agg(
            F.bool_or(F.isnull("found")).alias("has_rule"),
            F.count("found").alias("n_pages"),
            *[
                F.expr(f"count_if(size(found[{i}]) > 0)").alias(name)
                for i, name in enumerate(count_cols)
            ],
        )
    )
