"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random

import numpy as np

from blogsieve.llm import tiles
from blogsieve.llm.jaccard_join import drop_near_duplicates, find_near_duplicates
from blogsieve.llm.storage import scratch_tables
from tests.llm import plain
from tests.llm.samples import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    results,
    vocabulary,
)
from tests.support import assert_same_rows, session_settings


def reference_results(rows: list[tuple], width: int, percent: int) -> list[dict]:
    def get_shingles(text: str | None) -> set:
        words = plain.words(text, fold_case=True)
        return set(zip(*(words[shift:] for shift in range(min(width, len(words))))))

    def is_similar(a: set, b: set) -> bool:
        return bool(a) and 100 * len(a & b) >= percent * len(a | b)

    shingle_sets = [get_shingles(row[1]) for row in rows]
    return [
        {
            "doc_id": row[0],
            "n_shingles": len(shingles),
            "component_id": min((rows[i][0] for i in component), key=plain.id_order),
            "n_links": sum(is_similar(shingles, other) for other in shingle_sets)
            - bool(shingles),
        }
        for row, shingles, component in zip(
            rows, shingle_sets, plain.connected_components(shingle_sets, is_similar)
        )
    ]


def sample_rows() -> list[tuple]:
    """Return near-threshold clusters, a transitive chain, a shared passage and boundary pairs."""
    rng = random.Random(4)
    words = vocabulary(rng, 3000)
    originals = [rng.sample(words, length) for length in (25, 60, 110)]
    texts = [
        apply_random_edits(rng, original, rng.randint(0, 4), words[:9])
        for original in originals * 25
    ]
    texts += [words[1000 + 3 * step : 1060 + 3 * step] for step in range(12)]
    texts += [
        rng.sample(words, rng.randint(1, 12)) + words[2000:2050] for _ in range(15)
    ]
    texts += [words[2100:2123], words[2100:2120], words[2200:2223], words[2200:2219]]
    rng.shuffle(texts)
    return make_edge_case_rows([rng.choice(" \n").join(text) for text in texts])


def test_components_and_link_counts_match_reference(spark, task_sizes):
    rows = sample_rows()
    expected = reference_results(rows, width=4, percent=85)
    actual_df = find_near_duplicates(documents(spark, rows), width=4, threshold=0.85)
    assert_same_rows(results(actual_df, *expected[0]), expected)


def test_keeps_one_row_per_component(spark, tiny_tasks):
    rows = sample_rows()
    representatives = {
        row[:2]
        for row, result in zip(rows, reference_results(rows, width=5, percent=80))
        if result["component_id"] == row[0]
    }
    actual = results(drop_near_duplicates(documents(spark, rows)), "doc_id", "text")
    assert_same_rows(
        actual, [{"doc_id": doc_id, "text": text} for doc_id, text in representatives]
    )


def test_comparison_count_is_linear_for_connected_cluster(spark):
    members_df = spark.range(400).selectExpr(
        "0L AS cell", "id AS item", "1 AS copies", "1 AS load"
    )
    n_compared = spark.sparkContext.accumulator(0)

    def link_all(batch, offsets):
        n_compared.add(len(batch))
        yield np.arange(len(batch)), np.repeat(offsets[:-1], np.diff(offsets))

    settings = {"spark.blogsieve.llm.blockTexts": "10"}
    with session_settings(spark, settings), scratch_tables(spark) as materialize:
        actual = tiles.link_components(members_df, link_all, materialize).collect()
    assert sorted(actual) == [(item, 0) for item in range(400)]
    assert n_compared.value <= 4 * 400


def test_empty_table(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
