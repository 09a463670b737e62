"""Replay crawls over stored responses by joining along the links between pages."""

from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blogsieve.functions.urls import resolve_link
from blogsieve.operators.pages import (
    RULE_SELECTORS,
    is_successful_fetch,
    apply_selectors_by_url,
    apply_selectors_to_all_pages,
)
from blogsieve.operators.skew import fits_broadcast, join_lookup, salted_join
from blogsieve.session import materialize, materialize_iteration

# Maximum number of distinct selectors to apply to every page in a single scan.
MAX_SHARED_SELECTORS = 60

# Factor by which the traversed length of each chain grows per iteration.
_GROWTH = 4


def _fill_template(template: str, number: Column) -> Column:
    if template.count("{}") != 1:
        raise ValueError(f"The address template {template!r} needs exactly one {{}}.")
    return F.replace(F.lit(template), F.lit("{}"), number.cast("string"))


def seed_urls(
    spark: SparkSession, template: str, first_id: int, end_id: int
) -> DataFrame:
    """Generate ``(seed_id, url)`` by substituting each id in ``[first_id, end_id)`` for ``{}``."""
    url = _fill_template(template, F.col("id"))
    return spark.range(first_id, end_id).select(
        F.col("id").alias("seed_id"), url.alias("url")
    )


def is_seed_url(url: Column, template: str, first_id: int, end_id: int) -> Column:
    """Check whether ``seed_urls`` would generate the URL, avoiding a join with the id range."""
    prefix, _, suffix = template.partition("{}")
    id_text = F.substr(
        url, F.lit(len(prefix) + 1), F.length(url) - len(prefix + suffix)
    )
    seed_id = id_text.try_cast("long")
    in_range = seed_id.between(first_id, end_id - 1)
    return (
        url.startswith(prefix) & in_range & (url == _fill_template(template, seed_id))
    )


def _expand_hops(
    positions: DataFrame, jumps: DataFrame, use_broadcast: bool
) -> list[DataFrame]:
    """Return ``positions`` and the result of each of ``_GROWTH - 1`` successive jumps on ``url``.

    Many chains may converge on one page, so the shuffle join is salted to handle skew.
    """
    steps = [positions]
    for _ in range(_GROWTH - 1):
        if use_broadcast:
            joined = steps[-1].join(F.broadcast(jumps), "url")
        else:
            joined = salted_join(
                materialize(steps[-1]), jumps, ["url"], spread_by=positions.columns
            )
        steps.append(joined.drop("url").withColumnRenamed("next_url", "url"))
    return steps


def follow_chains(
    starts: DataFrame, links: DataFrame, chain_keys: Sequence[str] = ()
) -> DataFrame:
    """Return every ``url`` reachable from ``starts``, with its minimum ``hop`` count.

    ``links`` must have at most one ``next_url`` per ``url``. Starts with different ``chain_keys``
    values are traversed independently. Links are composed into longer jumps (pointer jumping), so
    a chain of n pages takes about log n iterations. Long chains and cycles need no hop limit.
    """
    visited = materialize(
        starts.select(*chain_keys, "url").distinct().withColumn("hop", F.lit(0))
    )
    jumps = links.select("url", "next_url").filter("next_url IS NOT NULL")
    for iteration in count(1):
        stride, use_broadcast = _GROWTH ** (iteration - 1), fits_broadcast(jumps)
        segments = [
            step.withColumn("hop", F.col("hop") + n_jumps * stride)
            for n_jumps, step in enumerate(_expand_hops(visited, jumps, use_broadcast))
        ]
        visits_by_url = reduce(DataFrame.unionByName, segments).groupBy(
            *chain_keys, "url"
        )
        visited = materialize_iteration(
            visits_by_url.agg(F.min("hop").alias("hop")), iteration
        )
        if (visited.agg(F.max("hop")).first()[0] or 0) < stride * _GROWTH - 1:
            return visited
        next_jumps = _expand_hops(jumps.toDF("origin", "url"), jumps, use_broadcast)[-1]
        next_jumps = next_jumps.selectExpr("origin AS url", "url AS next_url")
        jumps = materialize_iteration(next_jumps, iteration)


def extract_chain_titles(
    starts: DataFrame, listings: DataFrame, chain_keys: Sequence[str] = ()
) -> DataFrame:
    """Return ``(chain_keys..., hop, pos, url, title)`` for each title on every reachable page."""
    listings = materialize(listings)
    visited = follow_chains(starts, listings, chain_keys)
    pages = join_lookup(
        visited, listings.drop("next_url"), ["url"], spread_by=[*chain_keys, "hop"]
    )
    titles = pages.select("*", F.posexplode("titles").alias("pos", "title"))
    return titles.select(*chain_keys, "hop", "pos", "url", "title")


def crawl_archive_comments(fetches: DataFrame, rules: DataFrame) -> DataFrame:
    """Follow links from each site's home page through its archives to comment pages on any host.

    Returns ``(site_url, url, pos, post_comment_content)``, using the starting site's selectors.
    Sites share a few layouts, so pages are parsed once during the scan and each hop joins only the
    extracted links and text. Above ``MAX_SHARED_SELECTORS`` distinct selectors, each hop parses
    the pages it reaches instead.
    """
    distinct_selectors = (
        rules.select(F.explode(F.array(*RULE_SELECTORS))).dropna().distinct()
    )
    selectors = [
        selector for (selector,) in distinct_selectors.take(MAX_SHARED_SELECTORS + 1)
    ]
    shared_matches = None
    if 0 < len(selectors) <= MAX_SHARED_SELECTORS:
        shared_matches = materialize(apply_selectors_to_all_pages(fetches, selectors))

    def apply_rule(visits: DataFrame, rule: str) -> DataFrame:
        visits = visits.withColumnRenamed(rule, "selector")
        join_keys = ["url", "selector"]
        matches = shared_matches or materialize(
            apply_selectors_by_url(fetches, visits.select(*join_keys).distinct())
        )
        joined = join_lookup(visits, matches, join_keys, spread_by=["site_url"])
        exploded_values = F.posexplode("values").alias("pos", "value")
        return joined.select("*", exploded_values).drop("values", "selector")

    *link_rules, text_rule = RULE_SELECTORS
    visits = rules.select(F.col("url").alias("site_url"), "url", *RULE_SELECTORS)
    for rule in link_rules:
        links = apply_rule(visits, rule).withColumn("url", resolve_link("url", "value"))
        visits = materialize(links.drop("pos", "value").distinct())
    comments = apply_rule(visits, text_rule)
    return comments.selectExpr(
        "site_url", "url", "pos", "value AS post_comment_content"
    )


def frontier(links: DataFrame, rules: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return the crawl frontier: start URLs and link targets with no successful fetch.

    The columns are ``(url, is_start, n_sources, n_attempts)``. A union and a single aggregation
    avoid a skewed join on heavily linked URLs.
    """
    url_references = [
        links.select("src_url", F.col("dst_url").alias("url")).distinct(),
        rules.select("url", F.lit(True).alias("is_start")),
        fetches.select("url", is_successful_fetch().alias("is_good")),
    ]
    return (
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), url_references)
        .groupBy("url")
        .agg(
            (F.count("is_start") > 0).alias("is_start"),
            F.count("src_url").alias("n_sources"),
            F.count("is_good").alias("n_attempts"),
            F.count_if("is_good").alias("n_good"),
        )
        .filter("n_good = 0 AND (is_start OR n_sources > 0)")
        .drop("n_good")
    )


def seed_coverage(seeds: DataFrame, responses: DataFrame) -> DataFrame:
    """Report the crawl state (done, failed or missing) of every seed or fetched URL."""
    fetches = responses.select("url", "status", "fetched_at")
    crawl_state = (
        F.when(F.bool_or(F.col("status") == 200), "done")
        .when(F.count("fetched_at") > 0, "failed")
        .otherwise("missing")
    )
    return (
        seeds.unionByName(fetches, allowMissingColumns=True)
        .groupBy("url")
        .agg(
            F.max("seed_id").alias("seed_id"),
            F.count("fetched_at").alias("n_fetches"),
            crawl_state.alias("crawl_state"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )
