"""Tests for held-out accuracy and toxic spans on synthetic texts with invented insult words."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from blogsieve.llm.toxicity import ToxicityModel
from blogsieve.session import create_small_df
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    random_text,
    results,
    vocabulary,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"
INSULT_PATTERN = re.compile(r"(?i)(?:zorx|wyvex|jyzz\w*)(?:\W+(?:zorx|wyvex|jyzz\w*))*")


def sample_texts(rng: random.Random, words: list[str], count: int) -> list[str]:
    texts = []
    for i in range(count):
        tokens = random_text(rng, words, rng.randint(5, 200)).split()
        for _ in range(0 if i % 4 else 2 + len(tokens) // 60):
            insult = rng.choice(["Zorx,", "“wyvex”", "jyzz" + rng.choice(words)])
            tokens.insert(rng.randrange(len(tokens)), insult)
        texts.append(" ".join(tokens))
    return texts


def test_held_out_scores_and_spans(spark):
    rng = random.Random(8)
    words = vocabulary(rng, 800, "abcdeéfghiklmnoprstu")
    texts = sample_texts(rng, words, 400)
    # Near-duplicates of a toxic text must not cause their benign words to be flagged as toxic.
    texts += [f"{texts[0]} rareword {word}" for word in words[:8]]
    training_rows = [(doc_id, text, "en", "a") for doc_id, text in enumerate(texts)]
    labels = [
        (doc_id, int(bool(INSULT_PATTERN.search(text))))
        for doc_id, text in enumerate(texts)
    ]
    labels += [(None, 1), (1, None), (0, 0), (900, 0), (901, 1)]
    model = ToxicityModel.train(
        documents(spark, [*training_rows, training_rows[0], (900, None, None, None)]),
        create_small_df(spark, labels, LABEL_SCHEMA),
    )

    rows = make_edge_case_rows(
        [
            *sample_texts(rng, words, 100),
            random_text(rng, words, 50_000),
            "rareword " * 3,
        ]
    )
    scored_rows = results(
        model.score(documents(spark, rows)), "text", "score", "toxic_words", "spans"
    )
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        spans = [
            {"start": m.start(), "end": m.end()}
            for m in INSULT_PATTERN.finditer(row["text"] or "")
        ]
        assert row["spans"] == spans
        assert 0.7 <= row["score"] <= 1 if spans else 0 <= row["score"] < 0.3
        assert row["toxic_words"] >= len(spans) / 2


@pytest.mark.parametrize(
    ("labels", "low", "high"), [([], 0.5, 0.5), ([(0, 0), (1, 0)], 0, 0.3)]
)
def test_training_without_toxic_texts(spark, labels, low, high):
    docs_df = documents(spark, make_edge_case_rows(["a b", "c d", "e f"]))
    model = ToxicityModel.train(docs_df, create_small_df(spark, labels, LABEL_SCHEMA))
    assert all(
        low <= row.score <= high and not row.spans
        for row in model.score(docs_df).collect()
    )


def test_training_on_texts_without_tokens():
    model = ToxicityModel.fit(pa.array(["", "?!"]), np.array([False, True]))
    assert model.assess(pa.array([""]))[0]["score"].as_py() == pytest.approx(0.5)


def test_empty_table(spark):
    docs_df = documents(spark, [])
    model = ToxicityModel.train(docs_df, create_small_df(spark, [(1, 1)], LABEL_SCHEMA))
    assert model.score(docs_df).collect() == []
