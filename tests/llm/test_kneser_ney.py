"""Tests for the Kneser-Ney language model against a dict-based textbook implementation."""

import math
import random
from collections import Counter, defaultdict

import pytest

from blogsieve.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    KneserNeyModel,
    estimate_discounts,
)
from tests.llm import plain
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    random_text,
    results,
    vocabulary,
)
from tests.support import assert_same_rows

START, END = " start", " end"


class ReferenceModel:
    def __init__(self, texts: list[str], order: int):
        self.order = order
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.tokens = Counter(ngram[-1] for ngram in counts.elements())
        self.followers = defaultdict(dict)
        self.discounts = {}
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts_of_counts = Counter(counts.values())
            discounts = estimate_discounts([counts_of_counts[n] for n in (1, 2, 3, 4)])
            self.discounts[length] = (0, *discounts)
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text: str | None) -> list[tuple]:
        tokens = [START] * (self.order - 1) + plain.words(text, fold_case=True) + [END]
        return list(zip(*(tokens[shift:] for shift in range(self.order))))

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.tokens) + 1)
        followers = self.followers.get(ngram[:-1])
        discounts = self.discounts[len(ngram)]
        if not followers:
            return self.probability(ngram[1:])
        count = followers.get(ngram[-1], 0)
        backoff_mass = sum(discounts[min(n, 3)] for n in followers.values())
        mass = (
            count
            - discounts[min(count, 3)]
            + backoff_mass * self.probability(ngram[1:])
        )
        return mass / sum(followers.values())

    def scores(self, text: str | None) -> dict:
        ngrams = self.grams(text)
        counts = [self.tokens[ngram[-1]] for ngram in ngrams]
        smoothed_total = self.tokens.total() + len(self.tokens) + 1
        score = sum(math.log10(self.probability(ngram)) for ngram in ngrams)
        return {
            "n_tokens": len(ngrams),
            "n_known": sum(count > 0 for count in counts),
            "base_score": sum(
                math.log10((count + 1) / smoothed_total) for count in counts
            ),
            "score": score,
            "perplexity": 10 ** (-score / len(ngrams)),
        }


def sample_texts() -> list[str]:
    rng = random.Random(1)
    words = vocabulary(rng, 400)
    return [random_text(rng, words, rng.randint(1, 150)) for _ in range(60)]


def check_scores(
    spark, train_rows: list[tuple], eval_rows: list[tuple], order: int
) -> KneserNeyModel:
    model = KneserNeyModel.train(documents(spark, train_rows), order)
    reference = ReferenceModel([text for _, text, *_ in train_rows], order)
    actual = results(
        model.score(documents(spark, eval_rows)), "doc_id", *reference.scores("")
    )
    assert_same_rows(
        actual, [{"doc_id": row[0], **reference.scores(row[1])} for row in eval_rows]
    )
    assert model.train_tokens == reference.tokens.total()
    return model


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts([60, 20, 10, 6]) == pytest.approx((0.6, 1.1, 1.56))
    for degenerate_counts in ([9, 0, 1, 1], [9, 1, 9, 1]):
        assert estimate_discounts(degenerate_counts) == FALLBACK_DISCOUNTS


def test_reference_probabilities_sum_to_one_per_context():
    texts = sample_texts()
    model = ReferenceModel(texts, 3)
    for context in [(START, START), tuple(texts[0].split()[:2]), ("never", "seen")]:
        total = sum(
            model.probability((*context, token)) for token in [*model.tokens, "unknown"]
        )
        assert total == pytest.approx(1)


def test_trigram_scores_of_seen_and_unseen_texts(spark, task_sizes):
    rows = make_edge_case_rows(sample_texts())
    model = check_scores(spark, rows[10:-8] + rows[-7:], rows, order=3)
    assert FALLBACK_DISCOUNTS not in model.discounts[1:]


@pytest.mark.parametrize("order", [1, 5])
def test_scores_match_reference_for_other_ngram_orders(spark, order):
    rows = make_edge_case_rows(sample_texts())
    check_scores(spark, rows[::2], rows, order)


def test_empty_tables(spark):
    model = check_scores(spark, [], make_edge_case_rows(["a b"]), order=2)
    assert model.score(documents(spark, [])).isEmpty()
