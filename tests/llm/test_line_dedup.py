"""Tests for line deduplication against brute-force all-pairs edit distances."""

import random

import pytest

from blogsieve.llm.line_dedup import drop_repeated_lines
from tests.llm import plain
from tests.llm.samples import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    results,
)
from tests.support import assert_same_rows


def reference_results(rows: list[tuple], max_edits: int, min_length: int) -> list[dict]:
    def is_similar(a: str, b: str) -> bool:
        comparable = (
            min(len(a), len(b)) >= min_length and abs(len(a) - len(b)) <= max_edits
        )
        return (
            comparable
            and bool(set(a) & set(b))
            and plain.levenshtein(a, b) <= max_edits
        )

    distinct_docs = sorted(
        {row[:2] for row in rows if row[1]}, key=lambda doc: plain.id_order(doc[0])
    )
    lines = sorted(
        {
            line
            for _, text in distinct_docs
            for line in text.split("\n")
            if plain.words(line)
        }
    )
    components = dict(zip(lines, plain.connected_components(lines, is_similar)))
    seen = set()
    removed = {}
    for doc in distinct_docs:
        for line_number, line in enumerate(doc[1].split("\n")):
            if line in components:
                if components[line] in seen:
                    removed.setdefault(doc, []).append(line_number)
                seen.add(components[line])

    def build_expected_row(doc_id: int | None, text: str | None) -> dict:
        removed_lines = removed.get((doc_id, text), [])
        deduped_text = text and "\n".join(
            x for i, x in enumerate(text.split("\n")) if i not in removed_lines
        )
        return {
            "doc_id": doc_id,
            "text": deduped_text,
            "removed_lines": removed_lines,
            "n_removed": len(removed_lines),
        }

    return [build_expected_row(*row[:2]) for row in rows]


def check_against_all_pairs(spark, max_edits: int, min_length: int) -> None:
    rng = random.Random(max_edits)
    alphabet = list("abcé😀")
    originals = [rng.choices(alphabet, k=length) for length in (9, 20, 21, 45, 140)]

    def make_line() -> str:
        return "".join(
            apply_random_edits(rng, rng.choice(originals), rng.randint(0, 6), alphabet)
        )

    texts = [
        "\n".join(rng.choice([make_line(), make_line(), "", "ok"]) for _ in range(6))
        for _ in range(40)
    ]
    rows = make_edge_case_rows(texts)
    expected = reference_results(rows, max_edits, min_length)
    actual_df = drop_repeated_lines(documents(spark, rows), max_edits, min_length)
    assert_same_rows(results(actual_df, *expected[0]), expected)
    assert expected != reference_results(rows, max_edits - 1, min_length)


def test_deduplicates_lines_within_three_edits(spark, task_sizes):
    check_against_all_pairs(spark, max_edits=3, min_length=20)


def test_deduplicates_short_lines_within_one_edit(spark):
    check_against_all_pairs(spark, max_edits=1, min_length=4)


def test_empty_table(spark):
    assert drop_repeated_lines(documents(spark, [])).isEmpty()


def test_rejects_min_length_too_short_for_max_edits(spark):
    with pytest.raises(ValueError, match="edits"):
        drop_repeated_lines(documents(spark, []), max_edits=3, min_length=3)
