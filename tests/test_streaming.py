"""Test that streaming output is independent of batch boundaries, arrival order and restarts."""

import random

import pytest

from blogsieve.jobs import JOBS
from blogsieve.plans import exports_sql
from blogsieve.plans.shared_sql import utc_timestamp
from blogsieve.sources.merge_table import BatchLog
from blogsieve.sources.tables import CorruptLinesWarning, resolve_table_locations
from blogsieve.streaming import comment_streams, comment_streams_sql, post_streams
from tests import awkward
from tests.plain import feeds as plain_feeds
from tests.support import (
    assert_same_rows,
    select_columns,
    run_duckdb_query,
    read_rows,
    get_job_sql,
    write_rows,
)

STREAMED_TABLES = {
    "stream_comment_ingest": "comment_exports",
    "stream_comment_repeats": "blog_comments",
    "stream_spam_alerts": "blog_comments",
    "stream_daily_comment_signals": "blog_comments",
    "stream_feeds_to_corpus": "post_feeds",
    "stream_document_frequency": "blog_posts",
    "stream_nearest_post": "raw_posts",
}

STORED_TABLES = {
    "stream_comment_repeats": "repeats",
    "stream_spam_alerts": "alerts",
    "stream_daily_comment_signals": "daily_signals",
    "stream_feeds_to_corpus": "posts",
    "stream_nearest_post": "matches",
}


def get_final_rows(tables, job_name: str) -> list[dict]:
    if job_name != "stream_feeds_to_corpus":
        return run_duckdb_query(tables, get_job_sql(job_name))
    latest_posts = plain_feeds.latest_posts(read_rows(tables, "post_feeds"))
    return select_columns(
        latest_posts, "entry_tag", *plain_feeds.POST_FIELDS, "fetch_id", "fetched_at"
    )


@pytest.mark.parametrize(("name", "table"), STREAMED_TABLES.items())
def test_output_is_independent_of_batching_and_restarts(
    spark, awkward_tables, tmp_path, monkeypatch, name, table
):
    rows = read_rows(awkward_tables, table)
    random.Random(10).shuffle(rows)
    inputs = resolve_table_locations(
        awkward_tables, **{table: str(tmp_path / "arrivals")}
    )

    def write_parts_and_run(*parts: int):
        for part in parts:
            write_rows(tmp_path / "arrivals" / f"{part}.parquet", table, rows[part::3])
        return JOBS[name](spark, inputs, str(tmp_path / "out"), files_per_batch=1)

    def merge_then_crash(*args, original_merge=BatchLog.merge):
        original_merge(*args)
        raise InterruptedError("crashed")

    write_parts_and_run(0)
    if name == "stream_comment_ingest":
        write_parts_and_run(1)
    else:
        # Crash after the batch is written to one table but before the stream commits it.
        with monkeypatch.context() as patch, pytest.raises(Exception, match="crashed"):
            patch.setattr(BatchLog, "merge", merge_then_crash)
            write_parts_and_run(1)

    expected = get_final_rows(awkward_tables, name)
    assert_same_rows(write_parts_and_run(2), expected)
    assert_same_rows(write_parts_and_run(), expected)
    if name in STORED_TABLES:
        stored_df = spark.read.parquet(str(tmp_path / "out" / STORED_TABLES[name]))
        assert_same_rows(stored_df.drop("batch"), expected)


def test_feed_stream_quarantines_unparseable_feeds_and_untagged_posts(
    spark, tables, tmp_path
):
    result_df = post_streams.stream_feeds_to_corpus(spark, tables, str(tmp_path))
    assert_same_rows(result_df, get_final_rows(tables, "stream_feeds_to_corpus"))
    responses = read_rows(tables, "post_feeds")
    expected = [
        row | {"pos": None} for row in responses if plain_feeds.parse_feed(row) is None
    ]
    expected += [post for post in plain_feeds.posts(responses) if not post["entry_tag"]]
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine").filter(
        "reason IS NOT NULL"
    )
    assert_same_rows(
        quarantine_df.select("fetch_id", "pos"),
        select_columns(expected, "fetch_id", "pos"),
    )


def test_comments_without_valid_date_are_quarantined(spark, awkward_tables, tmp_path):
    comment_streams.stream_daily_comment_signals(spark, awkward_tables, str(tmp_path))
    expected = run_duckdb_query(
        awkward_tables,
        f"FROM blog_comments WHERE {utc_timestamp('published_date')} IS NULL",
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").drop("batch"), expected
    )


def test_crawler_file_ingest_quarantines_invalid_lines_with_reason(
    spark, awkward_tables, tmp_path
):
    (tmp_path / "files").mkdir()
    for row in awkward.comment_exports():
        (tmp_path / "files" / row["file_name"]).write_bytes(row["body"].encode())
    inputs = {"comment_exports": f"json:{tmp_path}/files"}

    accepted_df = comment_streams.stream_comment_ingest(
        spark, inputs, str(tmp_path / "out")
    )

    assert_same_rows(
        accepted_df,
        run_duckdb_query(awkward_tables, comment_streams_sql.STREAM_COMMENT_INGEST),
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/out/comments").filter(
        "outcome != 'accepted'"
    )
    expected_sql = f"""
        SELECT line, if(record IS NULL, 'corrupt_line', 'missing_comment_content') AS outcome
        FROM {exports_sql.lines("comment_exports")} WHERE (record ->> 'comment_content') IS NULL"""
    assert_same_rows(
        rejected_df.select("line", "outcome"),
        run_duckdb_query(awkward_tables, expected_sql),
    )


def test_stream_reads_json_arrays_and_continues_after_corrupt_line(spark, tmp_path):
    input_dir = tmp_path / "files"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    inputs = {"blog_comments": f"json:{input_dir}"}
    record = '{"comment_id": 1, "comment_content": "hi"}'
    (input_dir / "a.json").write_text(f"[\n{record},\n{record}\n]")
    (row,) = comment_streams.stream_comment_repeats(spark, inputs, output_dir).collect()
    assert (row.repeats, row.n_comments) == (2, 1)

    # The first line is deliberately truncated.
    (input_dir / "b.json").write_text(f"{record[:-1]}\n{record}")
    for _ in range(2):
        with pytest.warns(
            CorruptLinesWarning, match="1 corrupt lines of blog_comments"
        ):
            (row,) = comment_streams.stream_comment_repeats(
                spark, inputs, output_dir
            ).collect()
        assert (row.repeats, row.n_comments) == (3, 1)
        corrupt_df = spark.read.parquet(f"{output_dir}/corrupt_blog_comments").drop(
            "batch"
        )
        assert corrupt_df.collect() == [("b.json", record[:-1])]


@pytest.mark.parametrize(
    "name", sorted(STREAMED_TABLES.keys() - {"stream_comment_ingest"})
)
def test_streams_quarantine_corrupt_lines(spark, empty_tables, tmp_path, name):
    input_dir = tmp_path / "files"
    table = STREAMED_TABLES[name]
    input_dir.mkdir()
    # The line is deliberately truncated.
    (input_dir / "a.json").write_text('{"auth')
    inputs = resolve_table_locations(empty_tables, **{table: f"json:{input_dir}"})
    with pytest.warns(CorruptLinesWarning):
        assert JOBS[name](spark, inputs, str(tmp_path / "out")).isEmpty()
    corrupt_df = spark.read.parquet(f"{tmp_path}/out/corrupt_{table}").drop("batch")
    assert corrupt_df.collect() == [("a.json", '{"auth')]


def test_stream_preserves_session_config_and_leaves_no_active_queries(
    spark, awkward_tables
):
    original_conf = spark.conf.getAll
    comment_streams.stream_spam_alerts(spark, awkward_tables)
    assert spark.conf.getAll == original_conf
    assert not spark.streams.active
