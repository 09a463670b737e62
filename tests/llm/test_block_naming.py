"""Tests for exact deduplication by block naming against direct text comparison."""

import random
import re
from collections import defaultdict

from blogsieve.llm.block_naming import drop_exact_duplicates, find_exact_duplicates
from tests.llm import plain
from tests.llm.samples import documents, make_edge_case_rows, results
from tests.support import assert_same_rows, physical_plan


def reference_groups(rows: list[tuple]) -> list[list[tuple]]:
    """Return the rows of each duplicate group, with the retained row first."""
    groups = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (-len(row[1] or ""), plain.id_order(row[0]))
    ):
        groups["".join(plain.words(row[1]))].append(row)
    return list(groups.values())


def check_groups(spark, rows: list[tuple], **options) -> None:
    groups = reference_groups(rows)
    expected = [
        {
            "doc_id": row[0],
            "keep_id": group[0][0],
            "group_size": len(group),
            "kept": rank == 0,
        }
        for group in groups
        for rank, row in enumerate(group)
    ]
    grouped_df = find_exact_duplicates(documents(spark, rows), **options)
    actual = results(grouped_df, "identity", *expected[0])
    assert len({row.pop("identity") for row in actual}) == len(groups)
    assert_same_rows(actual, expected)


def test_groups_edge_case_and_long_texts(spark):
    block = "z" * 2048
    check_groups(
        spark,
        make_edge_case_rows([block, block + " ", block + "z", block * 2, "z " * 4096]),
    )


def test_groups_texts_with_shared_blocks_and_hot_keys(spark, tiny_tasks):
    rng = random.Random(5)
    texts = ["".join(rng.choices("aaé \n", k=rng.randint(0, 7))) for _ in range(300)]
    rows = [
        row
        for row in make_edge_case_rows(texts + ["aé aéa"] * 150)
        if len(row[1] or "") < 9
    ]
    check_groups(spark, rows, block_bytes=2)


def test_drop_exact_duplicates_returns_retained_rows_unchanged(spark, tiny_tasks):
    rows = make_edge_case_rows(["a b", "ab", "a  b", "c"])
    expected = [
        {"doc_id": group[0][0], "text": group[0][1]} for group in reference_groups(rows)
    ]
    deduped_df = drop_exact_duplicates(documents(spark, rows), block_bytes=8000)
    # Expect one shuffle for the texts and one for the retained keys.
    assert (
        len(re.findall(r"hashpartitioning\(.*row_key", physical_plan(deduped_df))) == 2
    )
    assert_same_rows(results(deduped_df, "doc_id", "text"), expected)


def test_empty_table(spark):
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()
