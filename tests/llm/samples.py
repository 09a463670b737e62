"""Synthetic test documents: random text, near-duplicates and edge-case rows."""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blogsieve.session import create_small_df
from tests.support import collect_dicts

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Extra input columns for testing name collisions. Those named like the operators' internal columns
# must pass through unchanged, and those named like their result columns must be overwritten.
INTERNAL_COLUMN_NAMES = [
    "item",
    "digest",
    "value",
    "count",
    "words",
    "serial",
    "_salt",
    "_input0",
    "a.b",
]
RESULT_COLUMN_NAMES = [
    "score",
    "kept",
    "size",
    "row_key",
    "component_id",
    "n_tokens",
    "secrets",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\r",
    "one",
    "ONE",
    "One  two\x0bthree\n",
    "one two three",
    "ÉCOLE école 日本語 😀 İ",
    "no break in\x1cthis\x85word \x00 x\x00",
    "x" * 9000,
    "x" * 8999 + "y",
    "ab " * 3000,
]


def vocabulary(
    rng: random.Random, size: int, letters: str = "abcdefghiklmnoprstu"
) -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(2, 11))) for _ in range(size)]


def random_text(rng: random.Random, words: list[str], length: int) -> str:
    """Generate text by sampling ``words`` from a Zipf distribution."""
    return " ".join(
        rng.choices(words, [1 / rank for rank in range(1, len(words) + 1)], k=length)
    )


def apply_random_edits(
    rng: random.Random, items: list[str], n_edits: int, choices: list[str]
) -> list[str]:
    """Return a copy of ``items`` with random insertions, deletions and substitutions."""
    items = list(items)
    for _ in range(n_edits):
        pos = rng.randrange(len(items) + 1)
        items[pos : pos + rng.randint(0, 1)] = rng.choices(choices, k=rng.randint(0, 1))
    return items


def make_edge_case_rows(texts: list[str]) -> list[tuple]:
    """Build rows from ``texts`` and ``EDGE_CASE_TEXTS``, plus null ids and duplicate ids and rows."""
    langs = ["en", "en", None]
    sources = ["b", "a", None, "Z", "a", "é", "a"]
    rows = [
        (i - 2, text, langs[i % 3], sources[i % 7])
        for i, text in enumerate([*texts, *EDGE_CASE_TEXTS])
    ]
    null_id_rows = [
        (None, texts[0], None, None),
        (None, "without an id", "en", "a"),
        (None,) * 4,
    ]
    return [
        *rows,
        *null_id_rows,
        (1, "another text under a used id", "en", "b"),
        *rows[:2],
        rows[0],
    ]


def documents(spark, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from ``rows`` with all the name-collision columns added."""
    extra_cols = [
        F.lit("extra").alias(name)
        for name in [*INTERNAL_COLUMN_NAMES, *RESULT_COLUMN_NAMES]
    ]
    return (
        create_small_df(spark, rows, DOCUMENT_SCHEMA)
        .repartition(2)
        .select("*", *extra_cols)
    )


def results(df: DataFrame, *columns: str) -> list[dict]:
    """Collect ``columns`` of an operator's result, asserting passthrough columns are unchanged."""
    assert len(set(df.columns)) == len(df.columns)
    rows = collect_dicts(df)
    assert all(row[name] == "extra" for row in rows for name in INTERNAL_COLUMN_NAMES)
    return [{name: row[name] for name in columns} for row in rows]
