"""Tests for quality metrics against a Python reference, and filtering of synthetic prose and junk."""

import math
import random
import time
from collections import Counter
from functools import cache

import pytest
import regex

from blogsieve.llm import divergence
from blogsieve.llm.divergence import (
    CHARACTER_CLASSES,
    evaluate_quality,
    build_language_references,
)
from tests.llm import plain
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    random_text,
    results,
    vocabulary,
)
from tests.support import assert_same_rows, session_settings
from tests.test_data_volume import shuffle_totals

CHAR_CLASS_PATTERNS = [
    regex.compile(f"[{chars}]") for chars in ("a-z", " ", *CHARACTER_CLASSES, r"\s\S")
]


def char_histogram(text: str) -> Counter:
    histogram = Counter()
    for char, count in Counter(text).items():
        histogram[
            next(pattern for pattern in CHAR_CLASS_PATTERNS if pattern.match(char))
        ] += count
    return histogram


def distance(left: Counter, right: Counter) -> float:
    def entropy(probs) -> float:
        return -sum(prob * math.log2(prob) for prob in probs if prob)

    p, q = (
        [counts[key] / counts.total() for key in left | right]
        for counts in (left, right)
    )
    mixture_entropy = entropy((a + b) / 2 for a, b in zip(p, q))
    return math.sqrt(mixture_entropy - (entropy(p) + entropy(q)) / 2)


@cache
def plain_reference(texts: tuple[str, ...]) -> tuple[Counter, Counter, int]:
    def apply_weight(counts: Counter, size_cap: int) -> Counter:
        weight = math.ceil(1000 * size_cap / max(counts.total(), size_cap))
        return Counter({key: count * weight for key, count in counts.items()})

    word_counts = [Counter(plain.words(text.lower())) for text in texts]
    return (
        sum((apply_weight(char_histogram(text), 1000) for text in texts), Counter()),
        sum((apply_weight(counts, 200) for counts in word_counts), Counter()),
        sum(counts.total() for counts in word_counts),
    )


def common_word_histogram(counts: Counter, reference: Counter) -> Counter:
    common_words = sorted(reference, key=lambda word: (-reference[word], word))[:24]
    histogram = Counter({word: counts[word] for word in common_words})
    return histogram + Counter({None: counts.total() - histogram.total()})


def reference_metrics(text: str, reference_texts: list[str]) -> dict:
    words = plain.words(text)
    lines = [line for line in text.split("\n") if plain.words(line)]
    ngrams = list(zip(*(words[shift:] for shift in range(5))))
    ngram_counts = Counter(ngrams)
    repeated = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    ref_char_counts, ref_word_counts, n_ref_words = plain_reference(
        tuple(reference_texts)
    )
    char_histograms = [char_histogram(text), ref_char_counts]
    word_histograms = [
        common_word_histogram(counts, ref_word_counts)
        for counts in (Counter(plain.words(text.lower())), ref_word_counts)
    ]
    has_reference = n_ref_words >= 2000
    return {
        "n_words": len(words),
        "word_chars": len("".join(words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 10 or 100 * len(repeated) > 20 * len(words),
        "char_distance": (
            distance(*char_histograms) if has_reference and len(text) >= 100 else None
        ),
        "word_distance": (
            distance(*word_histograms) if has_reference and len(words) >= 50 else None
        ),
    }


def sample() -> tuple[list[tuple], list[str], list[str]]:
    """Return sample rows, the texts that must pass the filter, and those that must be rejected."""
    rng = random.Random(3)
    words = vocabulary(rng, 500)
    good = [
        random_text(rng, words, length) + "." for length in [12, 30, 60, 200, 900] * 6
    ]
    junk = [
        random_text(rng, words, 80).upper(),
        random_text(rng, words, 80).replace(" ", "### "),
        " ".join(rng.choices(words[100:], k=120)),
        " ".join(str(rng.random()) for _ in range(20)),
    ]
    repetitive = [
        "a b c d e",
        "a a a a a a",
        "a b c d e x a b c d e",
        "a b c d e x A b c d e f g h i j k",
        "line <1>\n\n \n \nline <1>\nline <1> \nline <1>\r\nline <1>",
        *(" ".join(rng.choices("ab", k=length)) for length in range(6, 40, 3)),
    ]
    rows = make_edge_case_rows(good + junk + repetitive) + [
        (900, junk[0] + " RARE", "xx", "a")
    ]
    return rows, [*good, junk[0] + " RARE"], junk


def test_metrics_match_reference(spark, task_sizes):
    rows, _, _ = sample()
    texts_by_lang = {
        lang: [row[1] or "" for row in rows if row[2] == lang] for _, _, lang, _ in rows
    }
    expected = [
        {"text": text, **reference_metrics(text or "", texts_by_lang[lang])}
        for _, text, lang, _ in rows
    ]
    assert_same_rows(
        results(evaluate_quality(documents(spark, rows)), *expected[0]), expected
    )


@pytest.mark.parametrize("compared_with", ["trusted texts", "the corpus"])
def test_keeps_prose_and_rejects_junk(spark, compared_with):
    rows, good, junk = sample()
    prose_rows = [row for row in rows if row[1] in good]
    if compared_with == "trusted texts":
        references = build_language_references(documents(spark, prose_rows))
    else:
        rows, references = rows + 2 * prose_rows, None
    quality_df = evaluate_quality(documents(spark, rows), references)
    actual = results(quality_df, "text", "base_failed", "kept")
    kept_texts = {row["text"] for row in actual if row["kept"]}
    assert kept_texts >= set(good)
    assert kept_texts.isdisjoint(
        junk + [row["text"] for row in actual if row["base_failed"]]
    )


def test_common_words_can_contain_commas_and_uppercase(spark):
    rng = random.Random(4)
    words = [",", "a,", "a", "a,b", "b", ",a", "É,", "é,", *vocabulary(rng, 100)]
    texts = [random_text(rng, words, 300) for _ in range(8)]
    rows = [(doc_id, text, "en", "a") for doc_id, text in enumerate(texts)]
    expected = [{"text": text, **reference_metrics(text, texts)} for text in texts]
    assert all(row["word_distance"] for row in expected)
    assert_same_rows(
        results(evaluate_quality(documents(spark, rows)), *expected[0]), expected
    )


def test_finding_common_words_does_not_shuffle_rare_words(spark):
    # Synthetic texts, each with 24 shared words and 500 unique words.
    words_expr = "transform(sequence(1, 524), at -> if(at <= 24, string(at), concat(id, '-', at)))"
    ids_df = spark.range(200, numPartitions=2)
    docs_df = ids_df.selectExpr(
        "'en' AS lang", f"array_join({words_expr}, ' ') AS text"
    )
    with shuffle_totals(spark) as shuffle_metrics:
        (reference,) = build_language_references(docs_df).collect()
    assert reference.common_words == sorted(map(str, range(1, 25)))
    assert reference.word_shares == pytest.approx([1 / 524] * 24 + [500 / 524])
    assert 0 < shuffle_metrics["rows"] < reference.reference_words / 4


@pytest.mark.parametrize(
    ("n_buckets", "broadcast_bytes"), [(4096, 10**6), (16, 10**6), (16, 0)]
)
def test_common_words_are_exact_in_low_count_buckets(
    spark, monkeypatch, n_buckets, broadcast_bytes
):
    monkeypatch.setattr(divergence, "_WORD_BUCKETS", n_buckets)
    tied_words = " ".join(f"w{i}" for i in range(1000))
    rows = [
        (1, tied_words, "en", "a"),
        (2, f"{tied_words} w77 W901", None, "a"),
        (3, None, "de", "a"),
    ]
    rows += [(4, "Seul", "fr", "a")] * 2 + [
        (None, "b a b", "", "a"),
        (5, " ", "en", "a"),
    ]
    with session_settings(spark, {"spark.blogsieve.broadcastBytes": broadcast_bytes}):
        references = build_language_references(
            documents(spark, rows), common_words=2
        ).collect()
    assert {row.language.lang: row[1:4] for row in references} == {
        "en": (1000, ["w0", "w1"], [1 / 1000, 1 / 1000, 998 / 1000]),
        None: (1002, ["w77", "w901"], [2 / 1002, 2 / 1002, 998 / 1002]),
        "fr": (2, ["seul"], [1, 0]),
        "": (3, ["b", "a"], [2 / 3, 1 / 3, 0]),
    }


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark, monkeypatch):
    monkeypatch.setattr(divergence, "_PLACE_BITS", (1 << 62) - 1)
    texts = [
        "a b c d e f g h i j k l",
        "a b c d e x a b c d e y z",
        "ab c d e f a bc d e f",
    ]
    rows = [(doc_id, text, "en", "a") for doc_id, text in enumerate(texts)]
    actual = (
        evaluate_quality(documents(spark, rows))
        .select("doc_id", "n_repeat_words")
        .collect()
    )
    assert sorted(actual) == [(0, 0), (1, 10), (2, 0)]


def test_word_counts_are_excluded_from_whole_stage_codegen(spark):
    quality_df = evaluate_quality(documents(spark, sample()[0]))
    quality_df.collect()
    plan = quality_df._jdf.queryExecution().executedPlan().toString().splitlines()
    count_nodes = [node for node in plan if " AS found#" in node]
    assert count_nodes and not any(
        regex.search(r"\*\(\d+\) Project", node) for node in count_nodes
    )


def test_large_text_is_processed_in_linear_time(spark):
    words = [f"w{i}" for i in range(300_000)]
    text = " ".join(words + words[:7])
    start = time.perf_counter()
    (row,) = (
        evaluate_quality(documents(spark, [(1, text, "en", "a")]))
        .drop("text")
        .collect()
    )
    assert (row.n_words, row.n_repeat_words) == (300_007, 14)
    assert time.perf_counter() - start < 90


def test_empty_table(spark):
    assert evaluate_quality(documents(spark, [])).isEmpty()
