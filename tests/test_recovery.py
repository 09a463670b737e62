"""Test that jobs return the same rows when executor state is lost after every checkpoint."""

import pytest

from blogsieve.jobs import JOBS
from tests.support import collect_dicts, assert_same_rows


def simulate_executor_loss(spark) -> None:
    """Drop all shuffle outputs and cached blocks, as Spark does when an executor is lost."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "name", ["archive_comment_crawl", "author_index", "kmeans_post_topics"]
)
def test_recovers_from_executor_loss(
    spark, awkward_tables, large_scale_plans, monkeypatch, name
):
    expected = collect_dicts(JOBS[name](spark, awkward_tables))
    df_class = type(spark.range(0))

    def checkpoint_with_executor_loss(df, checkpoint=df_class.checkpoint):
        checkpointed_df = checkpoint(df)
        simulate_executor_loss(spark)
        return checkpointed_df

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_with_executor_loss)
    assert_same_rows(JOBS[name](spark, awkward_tables), expected)
