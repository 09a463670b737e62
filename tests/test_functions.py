"""Example-based and property-based tests for column expressions."""

import random
import re
import time
from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import NGram, RegexTokenizer, StopWordsRemover
from pyspark.sql import functions as F

from blogsieve.functions import dates, markup, spam_signals, strict_json, text, urls
from blogsieve.functions.columns import digest
from blogsieve.sources.tables import Tables
from tests.plain.feeds import strip_tags
from tests.plain.sites import resolve_url
from tests.support import evaluate_expression, session_settings

few_large_batches = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


def text_batches(alphabet: str):
    return st.lists(st.text(alphabet, max_size=20), min_size=40, max_size=60)


def assert_expression_results(spark, expression, cases: dict) -> None:
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, list(cases)))) == cases
    )


def test_tokenize(spark):
    cases = {
        "Café don't a_b": ["caf", "don", "t", "a_b"],
        "&amp;": ["amp"],
        "…": [],
        None: [],
    }
    assert_expression_results(spark, text.tokenize("value"), cases)


def test_text_features_match_mllib(spark, sample_tables):
    tables = Tables(spark, sample_tables)
    posts = tables.read("blog_posts").filter("post_content IS NOT NULL")
    for stage in (
        RegexTokenizer(inputCol="post_content", outputCol="words", pattern=r"\W"),
        StopWordsRemover(inputCol="words", outputCol="keywords"),
        NGram(inputCol="keywords", outputCol="ngrams", n=10),
    ):
        posts = stage.transform(posts)
    keywords = text.keywords(["post_content"], tables.stop_words())
    matches_mllib = (keywords == F.col("keywords")) & (
        text.ngrams(keywords, 10) == F.col("ngrams")
    )
    assert posts.select(F.every(matches_mllib)).first()[0] is True


def test_ngrams(spark):
    cases = {"a b c": ["a b", "b c"], "a b": ["a b"], "a": [], "": []}
    assert_expression_results(spark, text.ngrams(text.tokenize("value"), 2), cases)


@few_large_batches
@given(texts=text_batches("ab _"))
def test_count_terms(spark, texts):
    term_counts = evaluate_expression(
        spark, text.count_terms(text.tokenize("value")), texts
    )
    expected = [sorted(Counter(value.split()).items()) for value in texts]
    assert [
        [(entry["term"], entry["tf"]) for entry in bag] for bag in term_counts
    ] == expected


def test_clean_content(spark):
    cases = {
        "&lt;b&gt;x &amp; &amp;lt;": "x &amp; &amp;lt;",
        "a<b<i>>c": "ac",
        "<p>one</p><p>two</p>": "onetwo",
        "a < b": "a < b",
        "<" * 500 + "x" + ">" * 501: ">",
        '<script>var t="</p>";</script>x': 'var t="";x',
        "<SCRIPT>code</SCRIPT>": "code",
        None: None,
    }
    assert_expression_results(spark, markup.clean_content("value"), cases)


def test_clean_content_robust_mode(spark):
    cases = {
        '<script>var t="</p>";</script>x': "x",
        "<SCRIPT\n>a</style>b</Script>c<style>d</style>": "c",
        "<scripts>kept</script>": "kept",
        "<style>never closed": "never closed",
    }
    assert_expression_results(spark, markup.clean_content("value", "robust"), cases)
    with pytest.raises(ValueError, match="mode"):
        markup.clean_content("value", "thorough")


@few_large_batches
@given(texts=text_batches("<>a\n"))
def test_strip_tags_reaches_fixed_point(spark, texts):
    assert evaluate_expression(spark, markup.strip_tags("value"), texts) == list(
        map(strip_tags, texts)
    )


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_source_date_parsing(spark, zone):
    epoch_cases = {
        "2005-05-09T09:19:00.000-08:00": 1115659140,
        "1969-12-31T23:59:59.999Z": -1,
        "2024-02-29T00:00:00.000+05:30": 1709145000,
        "2023-02-29T00:00:00.000Z": None,
        "2023-01-01T00:00:60.000Z": None,
        "2023-01-01T00:00:00Z": None,
        "2023-01-01T00:00:00.000": None,
        " 2023-01-01T00:00:00.000Z": None,
        "": None,
    }
    month_cases = {
        "2023-03-01T00:00:00.000+13:00": "2023-02",
        "2023-12-31T23:00:00.000-01:00": "2024-01",
    }
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        assert_expression_results(
            spark, dates.source_date_to_epoch("value"), epoch_cases
        )
        assert_expression_results(
            spark, dates.utc_month(dates.parse_source_date("value")), month_cases
        )


def test_url_host(spark):
    # The username and password are dummy values.
    cases = {
        "https://www.Ab.example?token=1": "www.Ab.example",
        "HTTP://me:p@ss@under_score.example:81/a b": "under_score.example",
        "http://[::1]:80/": "[::1]",
        "http://:80/": None,
        "not a url": None,
        None: None,
    }
    assert_expression_results(spark, urls.url_host("value"), cases)


def test_resolve_link_rfc3986_examples(spark):
    cases = {
        "g:h": "g:h",
        "./g": "http://a/b/c/g",
        "//g": "http://g",
        "?y": "http://a/b/c/d;p?y",
        "#s": "http://a/b/c/d;p?q",
        "..": "http://a/b/",
        "../../../g": "http://a/g",
        "g..": "http://a/b/c/g..",
        "./g/.": "http://a/b/c/g/",
        "g?y/../x": "http://a/b/c/g?y/../x",
        None: None,
    }
    assert_expression_results(
        spark, urls.resolve_link(F.lit("http://a/b/c/d;p?q"), "value"), cases
    )


def test_resolve_link_matches_reference_for_all_short_links(spark):
    bases = ["http://h", "http://h/", "https://h/a//b/../c?q=/1#f"]
    parts = ["", "/", ".", "..", "x", "?", "#", "s:"]
    cases = sorted(
        {(base, "".join(link)) for base in bases for link in product(parts, repeat=4)}
    )
    resolved = evaluate_expression(
        spark, urls.resolve_link("base", "href"), cases, "base string, href string"
    )
    assert dict(zip(cases, resolved)) == {case: resolve_url(*case) for case in cases}


def test_spam_signals(spark):
    assert_expression_results(
        spark, spam_signals.count_links("value"), {"https http HTTP": 2, "": 0}
    )
    hits = {"emails": 4, "buy": 2, "reports": 2, "network": 1, "FREE": 0}
    assert_expression_results(spark, spam_signals.count_blacklist_hits("value"), hits)
    assert_expression_results(
        spark, spam_signals.count_blacklist_hits("value", []), {"buy": 0}
    )
    flags = {"Anonymous": True, "anonymous": False, None: False}
    assert_expression_results(spark, spam_signals.is_blacklisted_author("value"), flags)


@few_large_batches
@given(texts=text_batches("aé.'\\"))
def test_blacklist_entries_are_matched_literally(spark, texts):
    blacklist = ["aa", "é", ".", "'", "\\", "\\'", "${system:user.home}"]
    texts = [*texts, *blacklist]
    expected = [sum(value.count(entry) for entry in blacklist) for value in texts]
    assert (
        evaluate_expression(
            spark, spam_signals.count_blacklist_hits("value", blacklist), texts
        )
        == expected
    )


def test_digest_distinguishes_nulls_empty_strings_and_column_order(spark):
    pairs = [("a", None), (None, "a"), ("a", ""), ("", "a"), (None, None)]
    digests = evaluate_expression(
        spark, F.hex(digest("x", "y")), pairs, "x string, y string"
    )
    assert len(set(digests)) == len(pairs)
    assert all(re.fullmatch("[0-9A-F]{64}", value) for value in digests)


def test_parse_line_requires_exactly_one_valid_json_object(spark):
    # The malformed lines are synthetic.
    valid = {
        ' {"a": "x", "n": 1} ,\t': {"a": "x", "n": 1},
        '{"n": "many", "a": "x"}': {"a": "x", "n": None},
        '{"a": "x", "a": "y", "_end_of_text": "0"}': {"a": "y", "n": None},
        "{}": {"a": None, "n": None},
    }
    invalid = [
        "{'a': 'x'}",
        '{"a": NaN}',
        '{"a": "x",}',
        '{"a": "x"}]',
        '{"a": "\t"}',
        "{a: 1}",
    ]
    invalid += [
        '{}, {"_end_of_text": "0"}] junk',
        '{"a": [',
        '[{"a": "x"}]',
        "null",
        ",",
        "{},,",
    ]
    parse_expr = strict_json.parse_line("value", {"a": "string", "n": "bigint"})
    assert_expression_results(spark, parse_expr, valid | dict.fromkeys(invalid))


def test_parse_array_requires_exactly_one_array_of_objects(spark):
    valid = {"\n[]": [], '[{"a": "]"}, {}] ': [{"a": "]"}, {"a": None}]}
    invalid = [
        "[{}][{}]",
        "[{},]",
        "[,]",
        "[[{}]]",
        '[""]',
        '["x"]',
        "[null]",
        "[{}]]",
        "{}",
        "[",
        None,
    ]
    assert_expression_results(
        spark,
        strict_json.parse_array("value", {"a": "string"}),
        valid | dict.fromkeys(invalid),
    )


def test_infer_field_types(spark):
    line = r'{"a": 1, "q\"": "1", "": "", "o": {"k": 1, "k": 2}, "s": "[", "e": 1e999, "a": null}'
    (fields,) = evaluate_expression(
        spark, strict_json.infer_field_types("value"), [line]
    )
    expected = {
        "a": "null",
        'q"': "string",
        "": "string",
        "o": "object",
        "s": "string",
        "e": "number",
    }
    assert sorted(tuple(field.values()) for field in fields) == sorted(expected.items())


def test_robust_strip_script_style_matches_reference_regex(spark):
    fragments = "<script>|<STYLE |</Script>|</style>|<script|<|</|script>|é\n".split(
        "|"
    )
    rng = random.Random(11)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 9))) for _ in range(3000)]
    expected = {
        text: re.sub(markup.BLOCK_PATTERNS["robust"], "", text) for text in texts
    }
    assert_expression_results(
        spark, markup.strip_script_style("value", "robust"), expected | {None: None}
    )


def test_unclosed_blocks_are_cleaned_in_linear_time(spark):
    pathological_cases = {
        "<script>x" * 120_000 + "<style>gone</style>": "x" * 120_000,
        "<style>x<script>y" * 60_000: "xy" * 60_000,
    }
    start = time.perf_counter()
    assert_expression_results(
        spark, markup.clean_content("value", "robust"), pathological_cases
    )
    # Rescanning the remaining text from every opening tag is quadratic and would take half an hour.
    assert time.perf_counter() - start < 30
