"""Tests for feed extraction and the output files of the feed jobs."""

import json
import random

import pytest

from blogsieve.plans import feeds
from blogsieve.sources import sinks
from tests import awkward
from tests.plain import feeds as plain
from tests.support import (
    assert_same_rows,
    list_data_files,
    make_timestamp,
    select_columns,
    read_json_lines,
    read_rows,
    write_tables,
)


def read_json_arrays(folder) -> list[dict]:
    return [
        row
        for path in list_data_files(folder)
        for row in json.loads(path.read_text("utf-8"))
    ]


def test_post_feed_export(spark, tables, tmp_path):
    responses = read_rows(tables, "post_feeds")
    expected = plain.posts(responses)

    result = feeds.post_feed_export(spark, tables, str(tmp_path))

    assert_same_rows(
        result, select_columns(expected, "fetch_id", "pos", *plain.POST_FIELDS)
    )
    assert_same_rows(
        read_json_arrays(tmp_path / "posts"),
        select_columns(expected, *plain.POST_FIELDS),
    )
    quarantined = [
        row | {"reason": "malformed_feed" if row["status"] == 200 else "failed_request"}
        for row in responses
        if plain.parse_feed(row) is None
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path / "quarantine")), quarantined)


def test_comment_feed_export(spark, tables, tmp_path):
    expected = plain.comments(read_rows(tables, "comment_feeds"))
    assert_same_rows(feeds.comment_feed_export(spark, tables, str(tmp_path)), expected)
    records = select_columns(expected, "comment_content", "published_date", "author")
    assert_same_rows(read_json_arrays(tmp_path / "comments"), records)


def test_clean_corpus(spark, tables, tmp_path):
    expected = plain.clean_posts(read_rows(tables, "post_feeds"))
    expected = select_columns(expected, "fetch_id", "pos", *plain.POST_FIELDS)
    assert_same_rows(
        feeds.feeds_to_clean_corpus(spark, tables, str(tmp_path)), expected
    )
    assert_same_rows(read_json_lines(tmp_path / "corpus"), expected)


def test_fields_use_first_match_within_each_entry(spark, awkward_tables):
    entries = (
        feeds.post_feed_export(spark, awkward_tables)
        .filter("fetch_id = 100")
        .orderBy("pos")
    )
    full_entry, empty_entry = [row.asDict() for row in entries.take(2)]
    assert full_entry == {
        "fetch_id": 100,
        "pos": 0,
        "id": "7007001",
        "title": "First  ",
        "author": "A &amp; <B>",
        "date_created": awkward.DATES[0],
        "comment_count": 12,
        "post_url": "http://a.example/?x=1&y=2",
        "post_content": "<p>garden roses</p> &lt;b&gt; buy http",
    }
    assert empty_entry == dict.fromkeys(full_entry) | {
        "fetch_id": 100,
        "pos": 1,
        "id": "7007001",
    }


def test_malformed_feed_handling_matches_strict_parser(spark, tmp_path):
    # A synthetic feed, deliberately corrupted by truncation, deletion and insertion.
    body = (
        "<feed><id>blog-1</id><entry><title a='1'>x &amp; y</title><!-- c -->"
        "<content><![CDATA[<b>]]></content></entry> "
        "<entry><author><name>n</name></author></entry></feed>"
    )
    rng = random.Random(5)
    bodies = [body[:end] for end in range(len(body) + 1)]
    bodies += [body[:offset] + body[offset + 1 :] for offset in range(len(body))]
    for fragment in [
        "<",
        ">",
        "&",
        '"',
        "/",
        "]]>",
        "</entry>",
        "\x01",
        "&#0;",
        " ",
        "--",
    ] * 40:
        offset = rng.randrange(len(body) + 1)
        bodies.append(body[:offset] + fragment + body[offset:])
    responses = [
        {
            "fetch_id": i,
            "url": "u",
            "fetched_at": make_timestamp(),
            "status": 200,
            "body": text,
        }
        for i, text in enumerate(bodies)
    ]
    result = feeds.post_feed_export(spark, write_tables(tmp_path, post_feeds=responses))
    assert_same_rows(result, select_columns(plain.posts(responses), *result.columns))


def test_namespace_case_and_entity_handling_matches_strict_parser(spark, tmp_path):
    link = "<link REL='x' rel='alternate' Href='wrong' type='text/html' href='right' TITLE='t'/>"
    # The last two bodies are synthetic attacks: an external entity (XXE) and "billion laughs".
    nested_entities = "".join(
        f"<!ENTITY e{n + 1} '{f'&e{n};' * 10}'>" for n in range(9)
    )
    bodies = [
        "<feed xmlns='A' xmlns:a='A'><a:entry><a:title>x</a:title></a:entry><entry/></feed>",
        "<a:feed xmlns:a='u:A.' xmlns:c='u:AB'><b:entry xmlns:b='u:A.'><c:title>other</c:title>"
        "<a:title><![CDATA[<a:b><TITLE>]]></a:title></b:entry></a:feed>",
        f"<feed><Entry/><entry><TITLE>no</TITLE><title>a HREF='b'</title>{link}</entry></feed>",
        "<!DOCTYPE feed [<!ENTITY who '1 &co; $2'><!ENTITY co \"O'Neil\"><!ENTITY t '<title>&who;"
        "</title>'>]><feed><entry>&t;<content><![CDATA[&co;]]>&co;&amp;co;</content>"
        "<link rel='alternate' type='text/html' href='&co;'/></entry></feed>",
        "<!DOCTYPE feed [<!ENTITY x SYSTEM 'file:///nowhere'>]><feed><entry>&x;</entry></feed>",
        f"<!DOCTYPE feed [<!ENTITY e0 'ha'>{nested_entities}]><feed><entry>&e9;</entry></feed>",
    ]
    responses = [
        {
            "fetch_id": i,
            "url": "u",
            "fetched_at": make_timestamp(),
            "status": 200,
            "body": text,
        }
        for i, text in enumerate(bodies)
    ]
    result = feeds.post_feed_export(spark, write_tables(tmp_path, post_feeds=responses))
    expected = select_columns(plain.posts(responses), *result.columns)
    assert [row["fetch_id"] for row in expected] == [0, 0, 1, 2, 3]
    assert_same_rows(result, expected)


def test_corpus_write_is_atomic_and_idempotent(
    spark, awkward_tables, tmp_path, monkeypatch
):
    def write_partial_then_fail(df, path):
        sinks.write_json_lines(df.limit(2), path)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(feeds, "write_json_lines", write_partial_then_fail)
        feeds.feeds_to_clean_corpus(spark, awkward_tables, str(tmp_path))
    assert not (tmp_path / "corpus").exists()

    for _ in range(2):
        result = feeds.feeds_to_clean_corpus(spark, awkward_tables, str(tmp_path))
        assert_same_rows(result, read_json_lines(tmp_path / "corpus"))
