"""Tests for input locations, output files and directories, and MergeTable."""

import json
import random

import pytest
from pyspark.sql import functions as F

from blogsieve.operators.ranking import latest_per_key
from blogsieve.plans import feeds, posts, posts_sql, spam, text
from blogsieve.session import materialize, get_shared_dir, create_small_df
from blogsieve.sources.folders import Folder
from blogsieve.sources.merge_table import BatchLog, MergeTable
from blogsieve.sources.tables import (
    CorruptLinesWarning,
    Tables,
    read_json_lines,
    resolve_table_locations,
)
from tests import awkward, support
from tests.support import (
    collect_dicts,
    assert_same_rows,
    list_data_files,
    select_columns,
    run_duckdb_query,
    write_tables,
)


def write_json_input(folder, rows: list[dict]) -> str:
    folder.mkdir()
    for row in rows:
        (folder / row["file_name"]).write_bytes(row["body"].encode())
    return f"json:{folder}"


@pytest.mark.parametrize(
    "job",
    [
        spam.spam_report_from_exports,
    ],
)
def test_crawler_json_input_matches_parquet_input(spark, awkward_tables, tmp_path, job):
    known_spam_jsonl = "\n".join(map(json.dumps, awkward.known_spam()))
    inputs = {
        "post_exports": write_json_input(tmp_path / "posts", awkward.post_exports()),
        "comment_exports": write_json_input(
            tmp_path / "comments", awkward.comment_exports()
        ),
        "known_spam": write_json_input(
            tmp_path / "spam", [{"file_name": "spam.json", "body": known_spam_jsonl}]
        ),
    }
    assert_same_rows(job(spark, inputs), collect_dicts(job(spark, awkward_tables)))


def test_reads_comments_and_known_spam_from_json_arrays(
    spark, awkward_tables, tmp_path
):
    comments = select_columns(
        awkward.blog_comments(), "comment_content", "published_date", "author"
    )
    multiline_array = "[\n" + ",\n".join(map(json.dumps, comments[3:])) + "\n]"
    bodies = {
        "a.json": multiline_array,
        "b.json": json.dumps(comments[:3]),
        "c.json": "[]",
    }
    indented_files = [
        {"file_name": "spam.json", "body": json.dumps(awkward.known_spam(), indent=2)}
    ]
    inputs = {
        "blog_comments": write_json_input(
            tmp_path / "comments",
            [{"file_name": name, "body": bodies[name]} for name in bodies],
        ),
        "known_spam": write_json_input(tmp_path / "spam", indented_files)
        + "/spam.json",
    }
    expected = collect_dicts(spam.spam_score_comments(spark, awkward_tables))
    assert_same_rows(spam.spam_score_comments(spark, inputs), expected)


def test_quarantines_truncated_corpus_line_and_preserves_existing_ids(spark, tmp_path):
    # The third line is deliberately truncated.
    lines = '{"post_id":700} {"title":"a"} {"title":"to {"post_id":900} {"title":"b"}'.split()
    (tmp_path / "posts.json").write_text("\n".join(lines))
    with pytest.warns(CorruptLinesWarning, match="1 corrupt lines") as caught_warnings:
        corpus_df = Tables(spark, {"blog_posts": f"json:{tmp_path}"}).read("blog_posts")
    actual = sorted(corpus_df.select("post_id", "title").collect())
    assert actual == [(700, None), (900, None), (901, "a"), (902, "b")]
    quarantine_path = caught_warnings.pop(CorruptLinesWarning).message.quarantine
    assert spark.read.parquet(quarantine_path).collect() == [("posts.json", lines[2])]


def test_json_without_valid_records_raises(spark, tmp_path):
    (tmp_path / "spam.json").write_text(json.dumps(awkward.known_spam(), indent=2)[:-1])
    with pytest.raises(ValueError, match="no JSON record"):
        Tables(spark, {"known_spam": f"json:{tmp_path}"}).read("known_spam")


def test_filtered_comments_are_written_exactly_once(spark, tmp_path):
    # The second file is deliberately truncated.
    bodies = {
        "a": json.dumps([{"comment_content": "http x"}, {"author": "Ann"}], indent=1),
        "b": '[\n{"comment_content": "hello"},\n{"comment_content": "cash"},\n{"comm',
    }
    rows = [{"file_name": name, "body": body} for name, body in bodies.items()]
    tables = write_tables(tmp_path / "in", comment_exports=rows)
    for formula, expected_flagged in [
        ("weighted", ["cash"]),
        ("mean", ["cash", "http x"]),
    ]:
        output_dir = tmp_path / formula
        result_df = spam.filter_comment_exports(
            spark, tables, str(output_dir), limit=0.3, formula=formula
        )
        flagged, accepted = (
            sorted(
                row["comment_content"]
                for row in support.read_json_lines(output_dir / name)
            )
            for name in ("held_back", "kept")
        )
        assert flagged == expected_flagged and sorted(flagged + accepted) == [
            "cash",
            "hello",
            "http x",
        ]
    assert sorted(result_df.select("file_name", "pos", "spam_factor").collect()) == [
        ("a", 0, 0.25),
        ("a", 1, None),
        ("b", 0, 0.0),
        ("b", 1, 0.5),
    ]
    reasons = sorted(
        row.reason
        for row in spark.read.parquet(str(output_dir / "quarantine")).collect()
    )
    assert reasons == ["corrupt_line", "corrupt_line", "missing_comment_content"]


def test_bag_of_words_writes_matching_vocabulary(spark, awkward_tables, tmp_path):
    vectors = text.binary_bag_of_words(spark, awkward_tables, str(tmp_path)).collect()
    vocabulary = dict(
        spark.read.parquet(str(tmp_path / "vocabulary")).drop("df").collect()
    )
    keywords = text.post_keywords(spark, awkward_tables).collect()
    decoded = {
        row.post_id: [vocabulary[index] for index in row.term_indices]
        for row in vectors
    }
    assert decoded == {
        row.post_id: sorted(set(row.post_content_keywords)) for row in keywords
    }


@pytest.mark.parametrize("job", [text.post_feature_table])
def test_text_jobs_accept_written_corpus_as_input(spark, sample_tables, tmp_path, job):
    feeds.feeds_to_clean_corpus(spark, sample_tables, str(tmp_path))
    records = support.read_json_lines(tmp_path / "corpus")
    records_with_ids = [
        record | {"post_id": post_id} for post_id, record in enumerate(records)
    ]
    support.write_rows(tmp_path / "posts.parquet", "blog_posts", records_with_ids)
    json_df, parquet_df = (
        job(spark, resolve_table_locations(sample_tables, blog_posts=location))
        for location in (f"json:{tmp_path}/corpus", f"{tmp_path}/posts.parquet")
    )
    assert_same_rows(json_df, collect_dicts(parquet_df))


def test_json_corpus_preserves_existing_ids(spark, tmp_path):
    (tmp_path / "posts.json").write_text('{"post_id": 9, "id": "12"}\n{"post_id": 4}\n')
    corpus_df = Tables(spark, {"blog_posts": f"json:{tmp_path}"}).read("blog_posts")
    assert sorted(corpus_df.select("post_id", "blog_id").collect()) == [
        (4, None),
        (9, 12),
    ]


def test_missing_location_error_includes_table_name(spark):
    with pytest.raises(ValueError, match="blog_posts"):
        posts.post_metadata(spark, {})


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialize(spark.range(3))
    assert spark.conf.get("spark.checkpoint.dir", "") in get_shared_dir(spark)
    assert Folder(spark, get_shared_dir(spark)).names()


def test_merge_table_compacts_and_ignores_replays(spark, tmp_path):
    schema = "key int, version int"
    table = MergeTable(
        Folder(spark, tmp_path),
        schema,
        lambda df: latest_per_key(df, ["key"], ["version"]),
        2,
    )
    assert table.read().isEmpty()
    for batch_id in range(5):
        table.merge(
            create_small_df(spark, [(0, batch_id), (batch_id, batch_id)], schema),
            batch_id,
        )
        table.merge(create_small_df(spark, [(0, 99)], schema), batch_id)
    assert sorted(table.read().collect()) == [(0, 4), (1, 1), (2, 2), (3, 3), (4, 4)]
    batch_dirs = {path.split("/")[-2] for path in table.read().inputFiles()}
    assert batch_dirs == {"batches-0-3", "batch=4"}


def test_direct_parquet_read_returns_each_row_once_after_many_batches(spark, tmp_path):
    schema = "key bigint, n bigint"
    folder = Folder(spark, tmp_path)
    batch_log = BatchLog(folder / "log", schema)
    sums_table = MergeTable(
        folder / "sums", schema, lambda df: df.groupBy("key").agg(F.expr("sum(n) n"))
    )
    for batch_id in range(18):
        for table in (batch_log, sums_table):
            table.merge(
                create_small_df(spark, [(batch_id % 2, batch_id)], schema), batch_id
            )
        if batch_id in (3, 17):
            sums_table.publish()
    assert sorted(row.n for row in spark.read.parquet(f"{tmp_path}/log").collect()) == [
        *range(18)
    ]
    assert sorted(spark.read.parquet(f"{tmp_path}/sums").collect()) == [
        (0, 72),
        (1, 81),
    ]


def test_merge_table_does_not_overwrite_unrelated_data(spark, tmp_path):
    (tmp_path / "sums").mkdir()
    (tmp_path / "sums" / "notes.txt").touch()
    with pytest.raises(FileExistsError):
        MergeTable(Folder(spark, tmp_path / "sums"), "key int", lambda df: df).publish()


def test_repeated_upsert_writes_no_new_files(spark, awkward_tables, tmp_path):
    initial_rows = collect_dicts(
        posts.post_corpus_upsert(spark, awkward_tables, str(tmp_path))
    )
    initial_files = list_data_files(tmp_path)
    posts.post_corpus_upsert(spark, awkward_tables, str(tmp_path))
    assert list_data_files(tmp_path) == initial_files
    assert_same_rows(spark.read.parquet(str(tmp_path / "posts")), initial_rows)


def test_upsert_handles_out_of_order_replayed_and_failed_batches(
    spark, awkward_tables, tmp_path
):
    rows = awkward.raw_posts()
    random.Random(9).shuffle(rows)
    batches = [
        Tables(
            spark, write_tables(tmp_path / str(index), raw_posts=rows[index::4])
        ).read("raw_posts")
        for index in range(4)
    ]
    corpus = posts.get_post_corpus(Folder(spark, tmp_path / "corpus"))
    posts.upsert_posts(corpus, batches[0])
    initial_rows = collect_dicts(corpus.read())

    with pytest.raises(Exception, match="stopped"):
        posts.upsert_posts(
            corpus, batches[1].filter("assert_true(entry_id < 0, 'stopped') IS NULL")
        )
    posts.upsert_posts(corpus, batches[0])
    assert_same_rows(corpus.read(), initial_rows)

    for batch_df in [*batches[1:], batches[1]]:
        posts.upsert_posts(corpus, batch_df)
    assert_same_rows(
        corpus.read(), run_duckdb_query(awkward_tables, posts_sql.POST_CORPUS_UPSERT)
    )
