"""Shuffle, collect and memory sizes of similarity jobs must not scale with the post pair count."""

import random
import re
import tracemalloc
import uuid
from collections import Counter
from contextlib import contextmanager, suppress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from blogsieve.jobs import JOBS
from blogsieve.operators import tfidf
from blogsieve.operators.blocks import Blocks
from blogsieve.operators.vectors import DistinctVectors
from blogsieve.plans.text import build_post_documents
from blogsieve.session import get_shared_dir, create_small_df
from blogsieve.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    make_timestamp,
    physical_plan,
    run_duckdb_query,
    session_settings,
    get_job_sql,
    write_tables,
)
from tests.test_clustering import expected_similarity_clusters

N_POSTS, N_WORDS = 1000, 40
BYTES_PER_WORD = 150
MANY_SHARDS_CONF = {"spark.blogsieve.shardEntries": "2000"}


@pytest.fixture(scope="module")
def posts(spark, tmp_path_factory):
    """Write synthetic posts with no rare words, so that nearly every pair shares a word."""
    rng = random.Random(5)
    words = [f"word{i}" for i in range(500)]
    texts = [rng.sample(words, N_WORDS) for _ in range(N_POSTS)]
    for i in range(1, N_POSTS, 20):
        texts[i] = texts[i - 1][10:] + texts[i][:10]
    rows = [
        {"post_id": i, "entry_id": i, "blog_id": i % 7, "crawled_at": make_timestamp()}
        | {"title": " ".join(rng.sample(words[:30], 3)), "post_content": " ".join(text)}
        for i, text in enumerate(texts)
    ]
    return write_tables(
        tmp_path_factory.mktemp("posts"), blog_posts=rows, raw_posts=rows
    )


@pytest.mark.parametrize("name", ["cluster_posts_by_similarity", "kmeans_post_topics"])
def test_centroids_are_not_collected_and_scratch_is_removed(
    spark, posts, monkeypatch, name
):
    row_counts, df_class = [], type(spark.range(0))
    for method in ("collect", "toArrow"):

        def record_row_count(df, original=getattr(df_class, method)):
            row_counts.append(len(rows := original(df)))
            return rows

        monkeypatch.setattr(df_class, method, record_row_count)
    assert JOBS[name](spark, posts, max_iterations=2).count() == N_POSTS
    assert max(row_counts) <= 10
    assert not list(Path(get_shared_dir(spark).removeprefix("file:")).glob("scratch-*"))


def list_shuffle_files(spark) -> set[Path]:
    local_dirs = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    )
    return {
        path for d in local_dirs for path in Path(d.getPath()).glob("*/shuffle_*.data")
    }


def run_with_shuffle_limit(
    spark, tables, name, settings=MANY_SHARDS_CONF, **options
) -> list[dict]:
    existing_files = list_shuffle_files(spark)
    shuffle_bytes = 0
    with session_settings(spark, settings):
        rows = JOBS[name](spark, tables, **options).toArrow().to_pylist()
    for path in list_shuffle_files(spark) - existing_files:
        with suppress(FileNotFoundError):
            shuffle_bytes += path.stat().st_size
    assert shuffle_bytes < BYTES_PER_WORD * N_POSTS * N_WORDS
    return rows


def check_shuffle_and_rows(spark, tables, name, settings=MANY_SHARDS_CONF):
    rows = run_with_shuffle_limit(spark, tables, name, settings)
    assert_same_rows(rows, run_duckdb_query(tables, get_job_sql(name)))


def test_row_norms_do_not_shuffle_a_post_once_per_term(spark, posts):
    rows = run_with_shuffle_limit(
        spark, posts, "cluster_posts_by_similarity", max_iterations=1
    )
    assert_same_rows(rows, expected_similarity_clusters(posts, max_iterations=1))


@pytest.mark.parametrize("is_mounted", [True, False])
def test_small_near_duplicate_groups_are_scored_once(
    spark, tmp_path, monkeypatch, is_mounted
):
    contents = [f"a{i // 2} b{i // 4} " * 30 + f"own{i} side{i % 2}" for i in range(40)]
    rows = [
        {"post_id": i, "post_content": content} for i, content in enumerate(contents)
    ]
    tables = write_tables(tmp_path, blog_posts=rows)
    options = {"k": 3, "max_iterations": 1}
    monkeypatch.delattr("blogsieve.operators.vector_search.Search.multiply")
    monkeypatch.setattr(Blocks, "is_mounted", is_mounted)
    with session_settings(spark, {"spark.blogsieve.rowsPerVector": "1"}):
        result = JOBS["cluster_posts_by_similarity"](spark, tables, **options)
    assert_same_rows(result, expected_similarity_clusters(tables, **options))


def test_micro_batch_does_not_reshuffle_corpus(spark, posts):
    check_shuffle_and_rows(spark, posts, "stream_nearest_post")


@contextmanager
def shuffle_totals(spark):
    """Yield a counter of the ``bytes`` and ``rows`` shuffled in the block, populated on exit."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    totals = Counter()
    sc.addJobTag(tag)
    try:
        yield totals
    finally:
        sc.removeJobTag(tag)
    scala_sc = sc._jsc.sc()
    scala_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, scala_sc.statusTracker().getJobIdsForTag(tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        stage = scala_sc.statusTracker().getStageInfo(stage_id)
        if stage.isDefined() and stage.get().numCompletedTasks():
            attempt = scala_sc.statusStore().lastStageAttempt(stage_id)
            totals.update(
                bytes=attempt.shuffleWriteBytes(), rows=attempt.shuffleWriteRecords()
            )


def test_documents_are_repartitioned_before_weights_are_sorted(spark):
    keywords_expr = "transform(sequence(1, 200), at -> string(at)) AS keywords"
    corpus = tfidf.WeightedCorpus.of(
        spark.range(0, 300, 1, 1).selectExpr("id", keywords_expr), "id"
    )
    weights_df = corpus.per_document(F.collect_list("weight").alias("weights"))
    assert [row.n for row in weights_df.selectExpr("size(weights) AS n").collect()] == [
        200
    ] * 300
    # The plan lists the final operator first: one shuffle, before the documents are exploded.
    nodes = re.findall(
        r"Aggregate|Generate|- Exchange", physical_plan(weights_df).split("\n\n")[0]
    )
    assert nodes == ["Aggregate", "Aggregate", "Generate", "- Exchange"]


def test_vector_deduplication_shuffles_less_than_repartitioning_term_counts(
    spark, posts
):
    corpus = tfidf.WeightedCorpus.of(
        build_post_documents(Tables(spark, posts)), "post_id"
    )
    with shuffle_totals(spark) as baseline_shuffle:
        corpus.bags.repartition(
            spark.sparkContext.defaultParallelism, "post_id"
        ).collect()
    with shuffle_totals(spark) as dedup_shuffle:
        assert DistinctVectors.of(corpus).vectors.count() == N_POSTS
    assert dedup_shuffle["bytes"] < baseline_shuffle["bytes"]
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_large_vocabulary_does_not_reshuffle_all_weights(spark):
    keywords_expr = "array_append(transform(sequence(1, 50), at -> string(-at)), string(id)) AS keywords"
    corpus = tfidf.WeightedCorpus.of(
        spark.range(300).selectExpr("id", keywords_expr), "id"
    )
    with session_settings(spark, {"spark.blogsieve.broadcastBytes": "5000"}):
        norms = corpus.norms()
        assert [row.n_terms for row in norms.collect()] == [51] * 300
    nodes = re.findall(
        r"Aggregate|Union|- Exchange", physical_plan(norms).split("\n\n")[0]
    )
    assert nodes[:3] == ["Aggregate", "Aggregate", "Union"]


@pytest.mark.parametrize(
    ("broadcast_bytes", "nameless"), [(10**6, "a"), (100, "other")]
)
def test_deduplicates_vectors_with_edge_case_ids_and_terms(
    spark, broadcast_bytes, nameless
):
    edge_terms = ['"', "\\", "a b", "", "\x00\n", "é😀", "null", None]
    rows = [
        (1, ["a"]),
        (2, ["a"]),
        (None, [nameless]),
        (3, ["a"]),
        (3, ["b"]),
        (4, ["b", "a"]),
    ]
    rows += [
        (5, None),
        (6, []),
        (7, edge_terms),
        (8, edge_terms[::-1]),
        (9, ["a"]),
        (9, ["a"]),
    ]
    documents = create_small_df(spark, rows, "key bigint, keywords array<string>")
    with session_settings(spark, {"spark.blogsieve.broadcastBytes": broadcast_bytes}):
        corpus = DistinctVectors.of(tfidf.WeightedCorpus.of(documents, "key"))
    vectors = {
        row.vector: (row.id, row.copies, len(row.terms))
        for row in corpus.vectors.collect()
    }
    first_vector, null_id_vector = (
        [(1, 3, 1)] * 2 if nameless == "a" else [(1, 2, 1), (None, 1, 1)]
    )
    expected = {
        1: first_vector,
        2: first_vector,
        None: null_id_vector,
        3: (3, 2, 2),
        4: (3, 2, 2),
        9: (9, 1, 2),
    }
    expected |= {5: (5, 2, 0), 6: (5, 2, 0), 7: (7, 2, 7), 8: (7, 2, 7)}
    assert {row.id: vectors[row.vector] for row in corpus.members.collect()} == expected
    assert len(vectors) == len(set(expected.values()))


def test_small_batch_does_not_shuffle_large_vocabulary(spark):
    terms = spark.range(20_000).selectExpr(
        "string(id) term", "1L df", "2D idf", "id term_id"
    )
    new_posts = spark.range(10).selectExpr(
        "id", "array(string(id), 'unknown') AS keywords"
    )
    settings = {
        "spark.blogsieve.broadcastBytes": "10000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings), shuffle_totals(spark) as shuffled:
        norms = tfidf.WeightedCorpus.against(new_posts, "id", terms).norms().collect()
    assert sorted(norms) == [(i, 1, 2.0, 2.0) for i in range(10)]
    assert 0 < shuffled["rows"] < 2000
