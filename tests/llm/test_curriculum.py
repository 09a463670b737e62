"""Tests for data mixing: per-source targets, whole-document sampling and training positions."""

import random
from collections import defaultdict

import numpy as np
import pytest

from blogsieve.llm import curriculum
from blogsieve.llm.curriculum import named_schedules, round_robin_schedules
from tests.llm import plain
from tests.llm.samples import documents, make_edge_case_rows, results
from tests.support import assert_same_rows

PLAN_COLUMNS = (
    "doc_id",
    "source",
    "size",
    "source_size",
    "target",
    "taken",
    "positions",
)


def reference_targets(sizes: dict, weights: dict, word_budget: float) -> dict:
    shares = {
        name: word_budget * weights[name] / sum(weights[n] for n in sizes)
        for name in sizes
    }
    capped = {
        name: 2.0 * size for name, size in sizes.items() if shares[name] > 2 * size
    }
    if not capped:
        return shares
    uncapped = {name: size for name, size in sizes.items() if name not in capped}
    return capped | reference_targets(
        uncapped, weights, word_budget - sum(capped.values())
    )


def test_sources_meet_targets_and_follow_schedules(spark, tiny_tasks):
    rng = random.Random(2)
    rows = make_edge_case_rows(["word " * rng.randint(1, 200) for _ in range(300)]) + [
        (999, "", "en", "void")
    ]
    schedule_cycle = [(4, 3, 2), (0, 0, 4), (2,)]
    schedules = dict(zip(["Z", "a", "b", "void", "é", None], schedule_cycle * 2))
    plan_df = curriculum.plan_mix(
        documents(spark, rows), round_robin_schedules(*schedule_cycle), volume=1.5
    )
    actual = results(plan_df, *PLAN_COLUMNS)

    doc_sizes = [
        {"doc_id": row[0], "source": row[3], "size": len(plain.words(row[1]))}
        for row in rows
    ]
    assert_same_rows(
        [{name: row[name] for name in PLAN_COLUMNS[:3]} for row in actual], doc_sizes
    )
    sizes = {
        name: sum(row["size"] for row in doc_sizes if row["source"] == name)
        for name in schedules
    }
    targets = reference_targets(
        sizes, dict(zip(schedules, [3, 1, 2] * 2)), 1.5 * sum(sizes.values())
    )
    assert 1 < sum(targets[name] == 2 * sizes[name] for name in sizes) < len(sizes)

    by_source = defaultdict(list)
    grid = np.linspace(0, 1, 100_001)
    for row in actual:
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert row["taken"] == len(row["positions"]) * row["size"] <= 2 * row["size"]
        by_source[row["source"]] += [
            (position, row["size"]) for position in row["positions"]
        ]
    assert by_source.pop("void") == []
    for name, samples in by_source.items():
        positions, sample_sizes = np.array(sorted(samples)).T
        max_doc_size = max(row["size"] for row in doc_sizes if row["source"] == name)
        assert abs(sample_sizes.sum() - targets[name]) <= max_doc_size / 2
        cum_weights = np.interp(
            grid, np.linspace(0, 1, len(schedules[name])), schedules[name]
        ).cumsum()
        scheduled_words = (
            np.interp(positions, grid, cum_weights / cum_weights[-1]) * targets[name]
        )
        assert scheduled_words == pytest.approx(
            sample_sizes.cumsum() - sample_sizes / 2, abs=1
        )


def test_mix_is_sorted_and_independent_of_input_order(spark):
    rows = [(i, "a b c", "en", ["early", "late", "unlisted"][i % 3]) for i in range(30)]
    schedules = named_schedules({"early": (1, 0, 0), "late": (0, 0, 1)})
    mixed = results(
        curriculum.mix_documents(documents(spark, rows), schedules), "doc_id", "source"
    )
    assert [row["source"] for row in mixed] == ["early"] * 15 + ["late"] * 15
    steps_df = curriculum.assign_training_steps(
        curriculum.plan_mix(documents(spark, rows[::-1]), schedules)
    )
    assert sorted(steps_df.select("step", "doc_id").collect()) == [
        (step, row["doc_id"]) for step, row in enumerate(mixed)
    ]


def test_empty_table(spark):
    assert curriculum.mix_documents(
        documents(spark, []), round_robin_schedules((1,))
    ).isEmpty()
