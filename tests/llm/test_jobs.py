"""Tests for the jobs on the sample tables and for the pipeline on synthetic documents."""

import hashlib
import random
import re
import struct
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from blogsieve.llm import jobs, jobs_sql
from blogsieve.llm.__main__ import main
from blogsieve.session import create_small_df
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    random_text,
    results,
    vocabulary,
)
from tests.support import assert_same_rows, physical_plan
from tests.test_recovery import simulate_executor_loss


@pytest.mark.parametrize(
    "name", ["exact_duplicate_documents", "near_duplicate_documents"]
)
def test_job_matches_reference_sql(spark, sample_tables, name):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_tables}/documents.parquet'"
        )
        sql_result = connection.sql(getattr(jobs_sql, name.upper()))
        expected = [dict(zip(sql_result.columns, row)) for row in sql_result.fetchall()]
    assert_same_rows(getattr(jobs, name)(spark, sample_tables), expected)


def count_label_predictions(
    spark, data_dir: str, result_df, label_col: str, prediction_col: str
) -> Counter:
    labelled_df = result_df.join(jobs.read_table(spark, data_dir, "labels"), "doc_id")
    return Counter(
        (row[0], int(row[1]))
        for row in labelled_df.select(label_col, prediction_col).collect()
    )


def test_predicts_toxicity_of_held_out_documents(spark, sample_tables):
    held_out_df = jobs.document_toxicity(spark, sample_tables).filter("held_out")
    counts = count_label_predictions(
        spark, sample_tables, held_out_df, "toxic", "predicted"
    )
    assert counts[1, 1] >= 2 * counts[1, 0] and counts[0, 0] >= 50 * counts[0, 1]


def test_quality_rules_keep_good_documents(spark, sample_tables):
    quality_df = jobs.document_quality(spark, sample_tables)
    counts = count_label_predictions(
        spark, sample_tables, quality_df.filter("NOT base_failed"), "quality", "kept"
    )
    assert counts[1, 1] >= 50 * counts[1, 0] and counts[0, 0] >= 4 * counts[0, 1]
    assert "Python" not in physical_plan(quality_df)


def test_cli_writes_expected_digests(spark, tmp_path):
    def sha256(data: bytes) -> str:
        return hashlib.sha256(data).hexdigest()

    def run_job(job: str) -> list:
        main([job, "--data", str(tmp_path), "--output", str(tmp_path / job)])
        return sorted(spark.read.parquet(str(tmp_path / job)).collect())

    # The credential is a fake test value.
    texts = ["Hello world", None, "é token=" + "1" * 24]
    rows = [(doc_id, text, "en", "a") for doc_id, text in enumerate(texts)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    empty_digest = sha256(b"")
    spans = "assign:2:32,hex:8:32"
    assert run_job("token_round_trip")[:2] == [
        (0, 2, sha256(struct.pack("<2I", 15496, 995)), sha256(b"Hello world")),
        (1, 0, empty_digest, empty_digest),
    ]
    assert run_job("document_secrets")[1:] == [
        (1, 0, 0, 0, empty_digest, ""),
        (2, 1, 0, 1, sha256(spans.encode()), spans),
    ]


def test_readme_example_runs(spark, sample_tables):
    readme = (Path(__file__).parents[2] / "README.md").read_text("utf-8")
    namespace = {"spark": spark, "folder": sample_tables}
    exec(
        re.search(r"```python\n(from blogsieve.llm.*?)```", readme, re.DOTALL)[1],
        namespace,
    )
    positions = [
        row.position for row in namespace["ordered"].select("position").collect()
    ]
    assert len(positions) > 100 and positions == sorted(positions)


def run_pipeline(spark, data_dir, rows: list[tuple], labels: list[tuple]):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    create_small_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")


def test_pipeline_applies_all_stages_despite_executor_loss(
    spark, tmp_path, monkeypatch
):
    def write_then_lose_executors(
        writer, path, original_write=DataFrameWriter.parquet, **options
    ):
        original_write(writer, path, **options)
        simulate_executor_loss(spark)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_then_lose_executors)
    rng = random.Random(10)
    words = vocabulary(rng, 500)
    clean = [random_text(rng, words, 100) for _ in range(60)]
    # "zorx" is a placeholder for a toxic word.
    toxic = [f"zorx {random_text(rng, words, 50)} zorx" for _ in range(20)]
    exact_duplicate = clean[0].replace(" ", "", 1)
    near_duplicate = clean[1] + " more"
    rows = make_edge_case_rows([*clean, *toxic, exact_duplicate, near_duplicate])
    tokens_df = run_pipeline(
        spark, tmp_path, rows, [(row[0], int(row[1] in toxic)) for row in rows]
    )

    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.columns == documents(spark, []).columns for df in stage_dfs[:-1])
    non_toxic, exact_deduped, near_deduped, mixed = (
        Counter(row["text"] for row in results(df, "text")) for df in stage_dfs[:-1]
    )
    assert non_toxic == Counter(row[1] for row in rows if row[1] not in toxic)
    assert set(non_toxic) - set(exact_deduped) == {exact_duplicate, None, ""}
    assert exact_deduped - near_deduped == Counter(
        [near_duplicate, "ONE", "one two three"]
    )
    assert set(near_deduped.values()) == {1} and set(mixed) <= set(near_deduped)
    assert set(mixed.values()) == {1, 2}
    assert results(tokens_df, "round_trip") == [{"round_trip": True}] * mixed.total()
    files = sorted((tmp_path / "out" / "mixing").glob("part-*"))
    ordered_ids = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert [
        row.doc_id for row in tokens_df.orderBy("training_order").collect()
    ] == ordered_ids

    monkeypatch.setattr(DataFrameWriter, "parquet", None)
    resumed_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    assert sorted(resumed_df.inputFiles()) == sorted(tokens_df.inputFiles())


def test_pipeline_on_empty_tables(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, [], []).isEmpty()
