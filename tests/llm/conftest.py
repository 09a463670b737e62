"""Spark config fixtures that force small inputs through the code paths for large corpora."""

import pytest

from tests.support import session_settings

FEW_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "2",
    "spark.sql.leafNodeDefaultParallelism": "2",
}

TINY_TASKS_CONF = {
    "spark.blogsieve.broadcastBytes": "0",
    "spark.blogsieve.rowsPerSalt": "5",
    "spark.blogsieve.llm.chunkBytes": "20000",
    "spark.blogsieve.llm.shardKeys": "3000",
    "spark.blogsieve.llm.fanOut": "4",
    "spark.blogsieve.llm.blockTexts": "4",
    "spark.blogsieve.llm.mappedBytes": "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
}


@pytest.fixture
def spark(spark):
    with session_settings(spark, FEW_PARTITIONS_CONF):
        yield spark


@pytest.fixture
def tiny_tasks(spark):
    with session_settings(spark, TINY_TASKS_CONF):
        yield


@pytest.fixture(params=["usual", "tiny"])
def task_sizes(request):
    if request.param == "tiny":
        request.getfixturevalue("tiny_tasks")
