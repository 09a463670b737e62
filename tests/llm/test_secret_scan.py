"""Tests for known secret patterns against Python regexes, and the model on held-out tokens."""

import base64
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from blogsieve.llm.secret_scan import ASSIGNMENT_PATTERN, RandomnessModel, find_secrets
from blogsieve.session import create_small_df
from tests.llm.samples import documents, make_edge_case_rows, random_text, results
from tests.support import evaluate_expression


def reference_secret_spans(text: str) -> list[dict]:
    matches = {
        "assign": [
            m for m in re.finditer(ASSIGNMENT_PATTERN, text, re.ASCII) if len(m[2]) >= 6
        ],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
    }
    spans = [
        {"kind": kind, "start": match.start(), "end": match.end()}
        for kind in matches
        for match in matches[kind]
    ]
    return sorted(spans, key=lambda span: span["start"])


def test_known_pattern_spans_match_reference(spark):
    # All credentials here are fake test values.
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "toKen",
        "=",
        " : ",
        '"',
        "abcde",
        "f",
        "😀",
        " ",
    ]
    fragments += ["AKIA", "MADEUP12", "0123456789ab", "secret='hunter2'", "\n"]
    rng = random.Random(6)
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(200)]
    texts += ["token: token: abcdefg", "AKIA" + "1" * 24, "é token=abcdef " * 3000]
    rows = make_edge_case_rows(texts)
    actual = results(find_secrets(documents(spark, rows)), "text", "secrets")
    assert len(actual) == len(rows)
    for row in actual:
        pattern_spans = [span for span in row["secrets"] if span["kind"] != "random"]
        assert pattern_spans == reference_secret_spans(row["text"] or "")


def test_distinguishes_held_out_keys_from_identifiers(spark):
    rng = random.Random(7)
    syllables = [
        a + b for a in ["b", "d", "l", "m", "n", "r", "st", "th"] for b in "aeiou"
    ]
    words = ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(3000)]
    # Fake keys generated from random bytes.
    keys = [base64.urlsafe_b64encode(rng.randbytes(24)).decode() for _ in range(100)]
    identifiers = ["_".join(rng.sample(words, 5)) for _ in range(50)]
    identifiers += [name.title().replace("_", "") for name in identifiers]
    texts = [
        random_text(rng, words, 20_000),
        *(f"é {token}." for token in keys + identifiers),
    ]
    secrets_df = find_secrets(
        documents(spark, [(i, text, "en", "a") for i, text in enumerate(texts)])
    )
    flagged = {
        row.text[s.start : s.end] for row in secrets_df.collect() for s in row.secrets
    }
    assert flagged <= set(keys) and len(flagged) >= 95


def test_log_likelihood_ratio_matches_hand_computed_value(spark):
    rows = [
        ("ab", True),
        ("aa", False),
        ("a", False),
        (None, True),
        ("", True),
        ("b", None),
    ]
    model = RandomnessModel.train(
        create_small_df(spark, rows, "sample string, is_random boolean")
    )
    start_to_a = (2 / 68) / (3 / 69)
    a_to_b = (2 / 68) / (1 / 68)
    ratio = evaluate_expression(
        spark, model.log_likelihood_ratio(F.col("value")), ["ab"]
    )
    assert ratio == pytest.approx([math.log2(start_to_a * a_to_b)], abs=1e-3)


def test_empty_table(spark):
    assert find_secrets(documents(spark, [])).collect() == []
