"""Test page extraction and crawl jobs against a sequential reference parser and crawler."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from blogsieve.functions.selectors import HREF_SUFFIX, LINK_TEXT_SUFFIX, select
from blogsieve.operators import crawl
from blogsieve.operators.crawl import follow_chains
from blogsieve.plans import sites
from blogsieve.session import create_small_df
from tests.plain import sites as plain
from tests.support import (
    assert_same_rows,
    evaluate_expression,
    read_json_lines,
    read_rows,
)


@pytest.fixture
def pages(tables):
    return plain.latest_pages(read_rows(tables, "site_pages"))


@pytest.fixture
def rules(tables):
    return read_rows(tables, "site_rules")


def test_page_titles(spark, tables, pages):
    expected = [
        {"url": url, "pos": pos, "title": title}
        for url, page in pages.items()
        for pos, title in enumerate(page.titles())
    ]
    assert_same_rows(sites.page_titles(spark, tables), expected)


def test_title_is_first_text_node_inside_link(spark, awkward_tables):
    titles = sites.page_titles(spark, awkward_tables).filter(
        "url = 'http://a.example/'"
    )
    assert [row.title for row in titles.orderBy("pos").collect()] == [
        " R&D’s",
        None,
        "1 < 2",
    ]


def test_page_links(spark, tables, pages, rules):
    assert_same_rows(sites.page_links(spark, tables), plain.page_links(pages, rules))


def test_page_comments(spark, tables, pages, rules):
    expected = [
        {"url": url, "pos": pos, "post_comment_content": text}
        for url, page in pages.items()
        if (rule := plain.find_matching_rule(url, rules))
        for pos, text in enumerate(page.first_texts(rule["comment_content_selector"]))
    ]
    assert_same_rows(sites.page_comments(spark, tables), expected)


def test_site_rule_coverage(spark, tables, pages, rules):
    count_columns = [
        "n_pages",
        "n_with_archive_links",
        "n_with_comment_links",
        "n_with_comments",
    ]
    matches_by_site = {rule["url"]: [] for rule in rules}
    for url, page in pages.items():
        matches = [True, [], [], []]
        if rule := plain.find_matching_rule(url, rules):
            matches[1:3] = [
                page.hrefs(rule[f"{kind}_url_selector"])
                for kind in ("archive", "comment")
            ]
            matches[3] = page.first_texts(rule["comment_content_selector"])
        if url.count("/") >= 3:
            matches_by_site.setdefault("/".join(url.split("/")[:3]) + "/", []).append(
                matches
            )
    expected = [
        {"site_url": site, "has_rule": bool(plain.find_matching_rule(site, rules))}
        | {
            name: sum(bool(matches[i]) for matches in results)
            for i, name in enumerate(count_columns)
        }
        for site, results in matches_by_site.items()
    ]
    assert_same_rows(sites.site_rule_coverage(spark, tables), expected)


def test_archive_comment_crawl(spark, tables, pages, rules, tmp_path):
    expected = plain.archive_comments(pages, rules)
    assert_same_rows(
        sites.archive_comment_crawl(spark, tables, str(tmp_path)), expected
    )
    assert_same_rows(read_json_lines(tmp_path / "comments"), expected)


def test_archive_crawl_with_too_many_selectors_for_single_scan(
    spark, awkward_tables, monkeypatch
):
    monkeypatch.setattr(crawl, "MAX_SHARED_SELECTORS", 1)
    pages = plain.latest_pages(read_rows(awkward_tables, "site_pages"))
    expected = plain.archive_comments(pages, read_rows(awkward_tables, "site_rules"))
    assert_same_rows(sites.archive_comment_crawl(spark, awkward_tables), expected)


def test_paginated_title_crawl(spark, tables, pages, rules, tmp_path):
    expected = [
        {"site_url": rule["url"], "hop": hop, "pos": pos, "url": url, "title": title}
        for rule in rules
        for hop, url in enumerate(plain.follow_page_links(pages, rule["url"]))
        for pos, title in enumerate(pages[url].titles("h2.entry-title"))
    ]
    assert_same_rows(
        sites.paginated_title_crawl(spark, tables, str(tmp_path)), expected
    )
    assert_same_rows(read_json_lines(tmp_path / "titles"), expected)


def test_next_blog_title_crawl(spark, tables, pages, tmp_path):
    seed_urls = set(map(sites.NEXT_BLOG_URL.format, range(700_000, 900_000)))
    min_hops = {}
    for fetch in read_rows(tables, "site_pages"):
        if fetch["status"] == 302 and fetch["url"] in seed_urls:
            for hop, url in enumerate(
                plain.follow_page_links(pages, fetch["redirect_url"])
            ):
                min_hops[url] = min(hop, min_hops.get(url, hop))
    expected = [
        {"url": url, "pos": pos, "hop": hop, "title": title}
        for url, hop in min_hops.items()
        for pos, title in enumerate(pages[url].titles())
    ]
    assert_same_rows(
        sites.next_blog_title_crawl(spark, tables, str(tmp_path)), expected
    )
    assert_same_rows(read_json_lines(tmp_path / "titles"), expected)


def test_crawl_frontier(spark, tables, pages, rules, tmp_path):
    edges = {
        (link["src_url"], link["dst_url"]) for link in plain.page_links(pages, rules)
    }
    in_degrees = Counter(target for _, target in edges)
    attempts = Counter(fetch["url"] for fetch in read_rows(tables, "site_pages"))
    seed_urls = {rule["url"] for rule in rules}
    expected = [
        {
            "url": url,
            "is_start": url in seed_urls,
            "n_sources": in_degrees[url],
            "n_attempts": attempts[url],
        }
        for url in (seed_urls | in_degrees.keys()) - pages.keys()
    ]
    assert_same_rows(sites.crawl_frontier(spark, tables, str(tmp_path)), expected)
    assert_same_rows(read_json_lines(tmp_path / "frontier"), expected)


def test_follow_chains_has_no_hop_limit_and_terminates_on_cycles(spark):
    length, cycle_start = 5000, 1234
    links = [
        (str(page), str(page + 1 if page + 1 < length else cycle_start))
        for page in range(length)
    ]
    seeds = create_small_df(
        spark, [("head", "0"), ("inside", "4000")], "site string, url string"
    )
    visited = follow_chains(
        seeds, create_small_df(spark, links, "url string, next_url string"), ["site"]
    )
    paths = {
        "head": range(length),
        "inside": [*range(4000, length), *range(cycle_start, 4000)],
    }
    expected = [
        {"site": site, "url": str(page), "hop": hop}
        for site, path in paths.items()
        for hop, page in enumerate(path)
    ]
    assert_same_rows(visited, expected)


def random_html(rng: random.Random, depth: int = 0) -> str:
    leaves = ["text", " ", "&amp;&#65;", "1 < 2", "<br>", "<BR/>", "<!-- <p>x</p> -->"]
    leaves += ["<script>'<a href=s>&lt;'</script>", "<img href='i>' alt=\"'\">"]
    if depth > 3 or rng.random() < 0.1 * depth:
        return rng.choice(leaves)
    tag = rng.choice(["div", "p", "a", "A", "span"])
    options = [
        " class='x'",
        ' CLASS = "y x"',
        " class=xy",
        " id=i",
        f" href='{rng.random()}&amp;'",
    ]
    attributes = "".join(
        rng.sample([*options, " data-class='x'", " href"], rng.randint(0, 3))
    )
    inner_html = "".join(random_html(rng, depth + 1) for _ in range(rng.randint(0, 4)))
    return f"<{tag}{attributes}>{inner_html}</{tag}>"


def test_selectors_match_reference_on_random_pages(spark):
    rng = random.Random(6)
    bodies = [random_html(rng) for _ in range(400)]
    paths = [
        "p",
        ".x",
        "#i > a",
        "div > .x:first-child",
        "span.x.y",
        "div > p > a",
        ":first-child",
    ]
    selectors = [
        F.lit(path + suffix)
        for path in paths
        for suffix in ("", HREF_SUFFIX, LINK_TEXT_SUFFIX)
    ]
    expected = [
        [
            extract(path)
            for path in paths
            for extract in (page.first_texts, page.hrefs, page.titles)
        ]
        for page in (plain.Page("", body) for body in bodies)
    ]
    assert evaluate_expression(spark, select("value", *selectors), bodies) == expected


def test_select_tolerates_unsupported_selectors_and_malformed_html(spark):
    selectors = [F.lit(text) for text in ("p", "div p", "p[x]", "", "> p", None)]
    matches = evaluate_expression(
        spark, select("value", *selectors), ["</b><div><p>open<a href='", None]
    )
    assert matches == [[["open"], [], [], [], [], []], [[]] * 6]
