"""Jobs that extract content from stored web pages and traverse their link graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blogsieve.operators import crawl, pages
from blogsieve.session import materialize
from blogsieve.sources.sinks import Output, write_json_lines
from blogsieve.sources.tables import Inputs, Tables

# URL template that redirects to a blog's home page; {} is the placeholder for a blog ID.
NEXT_BLOG_URL = "https://feeds.example/next-blog?blogID={}"


def _export(df: DataFrame, out: Output, name: str) -> DataFrame:
    df = materialize(df)
    out.write(name, df, write_json_lines)
    return df


def page_titles(
    spark: SparkSession, inputs: Inputs, *, title_selector: str = pages.TITLE_SELECTOR
) -> DataFrame:
    """Extract post titles from the latest successful fetch of each page. Reads ``site_pages``."""
    return pages.extract_titles(
        Tables(spark, inputs).spread("site_pages"), title_selector
    )


def page_links(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Build the graph of archive, comment and previous-post links, with absolute URLs.

    Reads ``site_pages`` and ``site_rules``.
    """
    tables = Tables(spark, inputs)
    return pages.extract_links(tables.spread("site_pages"), tables.read("site_rules"))


def page_comments(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Extract comment text from every page of each site with a rule, including unlinked pages.

    Reads ``site_pages`` and ``site_rules``.
    """
    tables = Tables(spark, inputs)
    return pages.extract_page_comments(
        tables.spread("site_pages"), tables.read("site_rules")
    )


def site_rule_coverage(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count the pages matched by each site's selectors to detect broken rules.

    A layout change makes comment extraction fail silently; this report surfaces it as pages
    without matches. Reads ``site_pages`` and ``site_rules``.
    """
    tables = Tables(spark, inputs)
    return pages.rule_coverage(tables.spread("site_pages"), tables.read("site_rules"))


def archive_comment_crawl(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Collect the comments reachable from each site's home page through its archive links.

    Reads ``site_pages`` and ``site_rules``; adding a site only requires a row in ``site_rules``.
    Writes JSON Lines to ``comments``.
    """
    tables = Tables(spark, inputs)
    comments = crawl.crawl_archive_comments(
        tables.spread("site_pages"), tables.read("site_rules")
    )
    return _export(
        comments, Output(tables, output, "archive_comment_crawl"), "comments"
    )


def paginated_title_crawl(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    title_selector: str = pages.HEADING_TITLE_SELECTOR,
) -> DataFrame:
    """Collect each site's titles by following previous-post links from its home page to the end.

    Reads ``site_pages`` and ``site_rules``. Writes JSON Lines to ``titles``.
    """
    tables = Tables(spark, inputs)
    out = Output(tables, output, "paginated_title_crawl", title_selector=title_selector)
    start_urls = tables.read("site_rules").select(F.col("url").alias("site_url"), "url")
    listings = pages.extract_listings(tables.spread("site_pages"), title_selector)
    return _export(
        crawl.extract_chain_titles(start_urls, listings, ["site_url"]), out, "titles"
    )


def next_blog_title_crawl(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    template: str = NEXT_BLOG_URL,
    blog_ids: tuple[int, int] = (700_000, 900_000),
) -> DataFrame:
    """Collect titles from the redirect targets of next-blog URLs in a half-open blog ID range.

    Follows pagination to the last page and deduplicates pages. Reads ``site_pages``. Writes JSON
    Lines to ``titles``.
    """
    tables = Tables(spark, inputs)
    out = Output(
        tables, output, "next_blog_title_crawl", template=template, blog_ids=blog_ids
    )
    start_urls = (
        tables.read("site_pages")
        .filter("status = 302 AND redirect_url IS NOT NULL")
        .filter(crawl.is_seed_url(F.col("url"), template, *blog_ids))
        .select(F.col("redirect_url").alias("url"))
    )
    titles = crawl.extract_chain_titles(
        start_urls, pages.extract_listings(tables.spread("site_pages"))
    )
    return _export(titles.select("url", "pos", "hop", "title"), out, "titles")


def crawl_frontier(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """List the linked and configured URLs that have not been fetched successfully yet.

    Reads ``site_pages`` and ``site_rules``. Writes JSON Lines to ``frontier`` for the next crawl.
    """
    tables = Tables(spark, inputs)
    rules = tables.read("site_rules")
    links = pages.extract_links(tables.spread("site_pages"), rules)
    pending_urls = crawl.frontier(links, rules, tables.read("site_pages"))
    return _export(pending_urls, Output(tables, output, "crawl_frontier"), "frontier")
