"""Tests for the physical plan properties that the jobs need in order to scale."""

import re
from types import SimpleNamespace

import pytest

from blogsieve.jobs import JOBS
from blogsieve.session import get_shared_dir
from blogsieve.sources.tables import resolve_table_locations
from tests.support import physical_plan, read_rows, write_rows

NON_SCALABLE_OPERATORS = re.compile("CartesianProduct|NestedLoopJoin|BatchEvalPython")


@pytest.fixture
def planned_steps(spark, monkeypatch):
    """Capture the physical plan of each intermediate DataFrame that a job checkpoints."""
    plans, df_class = [], type(spark.range(0))

    def checkpoint(df, original=df_class.checkpoint):
        plans.append(physical_plan(df))
        return original(df)

    monkeypatch.setattr(df_class, "checkpoint", checkpoint)
    return plans


def split_table_into_files(spark, tables, folder, table: str) -> dict[str, str]:
    """Split ``table`` into ``defaultParallelism`` files and return the updated table locations."""
    rows = read_rows(tables, table)
    n_files = spark.sparkContext.defaultParallelism
    for i in range(n_files):
        write_rows(folder / f"{i}.parquet", table, rows[i::n_files])
    return resolve_table_locations(tables, **{table: str(folder)})


def shuffled_columns(plan: str) -> list[str]:
    return re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)


@pytest.mark.parametrize(
    "name",
    [
        "crawled_comment_spam_scores",
        "keyword_topics",
        "post_feature_table",
        "spam_feature_ranking",
    ],
)
def test_plans_avoid_non_scalable_operators_and_single_partition_shuffles(
    spark, awkward_tables, large_scale_plans, planned_steps, name
):
    final_plan = physical_plan(JOBS[name](spark, awkward_tables))
    for plan in [*planned_steps, final_plan]:
        assert not NON_SCALABLE_OPERATORS.search(plan)
        assert "SinglePartition, ENSURE_REQUIREMENTS" not in plan


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("clean_posts", "raw_posts"),
        ("clean_posts_robust", "raw_posts"),
        ("post_metadata", "blog_posts"),
        ("post_keywords", "blog_posts"),
        ("hashed_term_counts", "blog_posts"),
    ],
)
def test_map_only_jobs_do_not_shuffle(spark, awkward_tables, tmp_path, name, table):
    inputs = split_table_into_files(spark, awkward_tables, tmp_path, table)
    assert "Exchange" not in physical_plan(JOBS[name](spark, inputs))


@pytest.mark.parametrize("name", ["page_titles", "page_links", "page_comments"])
def test_page_bodies_are_parsed_before_shuffle(spark, awkward_tables, tmp_path, name):
    inputs = split_table_into_files(spark, awkward_tables, tmp_path, "site_pages")
    plan = physical_plan(JOBS[name](spark, inputs))
    (shuffled,) = shuffled_columns(plan)
    assert "body" not in shuffled
    assert len(re.findall(r"\) ArrowEvalPython", plan)) == 1
    assert "EqualNullSafe(status,200)" in plan


def test_archive_crawl_parses_once_and_does_not_shuffle_html(
    spark, awkward_tables, large_scale_plans, planned_steps, tmp_path
):
    inputs = split_table_into_files(spark, awkward_tables, tmp_path, "site_pages")
    JOBS["archive_comment_crawl"](spark, inputs)
    plans = "\n".join(planned_steps)
    assert len(re.findall(r"\) ArrowEvalPython", plans)) == 1
    assert "InMemoryRelation" not in plans and "body" not in " ".join(
        shuffled_columns(plans)
    )


def test_comments_are_pruned_and_partially_aggregated_before_single_shuffle(
    spark, awkward_tables
):
    plan = physical_plan(JOBS["comment_spam_features"](spark, awkward_tables))
    assert set(re.findall("ReadSchema: (.*)", plan)) == {
        "struct<comment_content:string,author:string>"
    }
    assert plan.count("PushedFilters: [IsNotNull(comment_content)]") == 2
    assert len(shuffled_columns(plan)) == 1 and "partial_count" in plan


def test_seed_coverage_prunes_body_column(spark, awkward_tables):
    assert "body" not in physical_plan(
        JOBS["feed_seed_coverage"](spark, awkward_tables)
    )


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=sc, conf={}))
