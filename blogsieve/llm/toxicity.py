"""Toxic span detection and document scoring with a word-level conditional random field (CRF).

The CRF is trained on labelled tokens. When only document labels are available, token labels are
derived from markers: a small set of words and stems that best explain the toxic document labels.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blogsieve.llm.arrays import (
    chain,
    find_sorted,
    build_list_array,
    counts_to_offsets,
    counts_to_parent_indices,
    run_starts,
    slice_by_text_bytes,
)
from blogsieve.llm.crf import LinearChainCrf, minimise
from blogsieve.llm.rows import text_or_empty, with_struct_fields
from blogsieve.llm.storage import scratch_tables
from blogsieve.llm.words import BYTE_MASKS, Words

# A word's features are the whole word and its prefixes (stems) of these byte lengths. Feature
# hashing into a fixed-size table caps the broadcast model at 16 MB.
_STEM_BYTES = (4, 5, 6, 7, 8)
_FEATURE_BITS = 22

# Minimum number of toxic texts containing a marker, and its minimum lift over clean texts.
_MIN_MARKED_TEXTS, _MIN_LIFT = 3, 6
_MAX_MARKERS = 2000

_BATCH_BYTES = 2 << 20
_SCORE_SCHEMA = (
    "score double, toxic_words double, spans array<struct<start: bigint, end: bigint>>"
)


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    """Flag word bytes: all but non-alphanumeric ASCII, U+0080 to U+00BF and U+2000 to U+2FFF."""
    in_word = (data - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)
    for lead_byte, n_bytes in [(0xC2, 2), (0xE2, 3)]:
        in_word[np.flatnonzero(data == lead_byte)[:, None] + np.arange(n_bytes)] = False
    return in_word


def _feature_hashes(words: Words) -> Iterator[np.ndarray]:
    yield words.hashes()
    prefixes = words.heads()
    for size in _STEM_BYTES:
        yield chain(prefixes & BYTE_MASKS[size], np.array([size]))


def _extract_features(words: Words) -> np.ndarray:
    feature_indices = (
        hashes >> (64 - _FEATURE_BITS) for hashes in _feature_hashes(words)
    )
    return np.array([indices.astype(np.int32) for indices in feature_indices])


def _find_marker_candidates(
    hashes: np.ndarray, text_ids: np.ndarray, toxic: np.ndarray
) -> list[np.ndarray]:
    """Return the token indices of each feature that is overrepresented in toxic texts."""
    order = np.argsort(hashes, kind="stable")
    postings = order[run_starts(hashes[order], text_ids[order])]
    starts = run_starts(hashes[postings])
    toxic_counts = np.add.reduceat(toxic[text_ids[postings]], starts, dtype=np.int64)
    clean_counts = np.diff(starts, append=len(postings)) - toxic_counts
    has_min_lift = (
        toxic_counts * (~toxic).sum() >= _MIN_LIFT * (clean_counts + 0.5) * toxic.sum()
    )
    candidates = hashes[
        postings[starts[has_min_lift & (toxic_counts >= _MIN_MARKED_TEXTS)]]
    ]
    tokens, candidate_ids = find_sorted(candidates, hashes[order])
    return [
        order[tokens[a:b]]
        for a, b in pairwise([*run_starts(candidate_ids), len(tokens)])
    ]


def _inverse_duplicate_weights(words: Words) -> np.ndarray:
    """Weight each text by 1 / n, where n texts (mostly near-duplicates) share a bigram MinHash."""
    hashes = words.hashes()
    text_ids = counts_to_parent_indices(words.counts)
    same_text = text_ids[1:] == text_ids[:-1]
    signatures = np.full(len(words.counts), ~np.uint64(0))
    np.minimum.at(
        signatures, text_ids[1:][same_text], chain(hashes[:-1], hashes[1:])[same_text]
    )
    _, group_ids, group_sizes = np.unique(
        signatures, return_inverse=True, return_counts=True
    )
    return 1 / group_sizes[group_ids]


def label_tokens(words: Words, toxic: np.ndarray) -> np.ndarray:
    """Greedily select markers and label the tokens in toxic texts that match them.

    A text with k labelled tokens has a residual of 1 / (1 + k). Each step selects the marker that
    most reduces the total residual, weighted by its precision (the toxic fraction of its texts).
    Near-duplicates count as one text, so words they share only incidentally have almost no gain
    once the true markers are selected.
    """
    text_ids = counts_to_parent_indices(words.counts)
    labels = np.zeros(len(words.starts), bool)
    candidates = [
        indices
        for hashes in _feature_hashes(words)
        for indices in _find_marker_candidates(hashes, text_ids, toxic)
    ]
    if not candidates:
        return labels
    tokens = np.concatenate(candidates)
    candidate_ids = counts_to_parent_indices([len(indices) for indices in candidates])
    posting_starts = run_starts(candidate_ids, text_ids[tokens])
    candidate_ids = candidate_ids[posting_starts]
    posting_texts = text_ids[tokens[posting_starts]]
    precision = np.bincount(candidate_ids, toxic[posting_texts]) / (
        np.bincount(candidate_ids) + 1
    )
    weights = _inverse_duplicate_weights(words)[posting_texts]
    for _ in range(_MAX_MARKERS):
        n_labelled = np.bincount(text_ids[labels], minlength=len(toxic))[posting_texts]
        n_new = (
            np.add.reduceat(~labels[tokens], posting_starts, dtype=np.int64)
            * toxic[posting_texts]
        )
        reduction = 1 / (1 + n_labelled) - 1 / (1 + n_labelled + n_new)
        gains = precision**2 * np.bincount(candidate_ids, reduction * weights)
        if gains.max() < 0.03 * np.sqrt(toxic.sum()):
            break
        marker_tokens = candidates[gains.argmax()]
        labels[marker_tokens] = toxic[text_ids[marker_tokens]]
    return labels


def _calibration_features(marginals: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build per-text features: intercept, max marginal, log soft toxic count and log word count.

    Marginals are squared so that many small probabilities don't add up in a long text.
    """
    text_ids = counts_to_parent_indices(counts)
    max_marginals = np.zeros(len(counts))
    np.maximum.at(max_marginals, text_ids, marginals)
    soft_counts = np.bincount(text_ids, marginals**2, len(counts))
    return np.column_stack(
        [
            np.ones(len(counts)),
            max_marginals,
            np.log1p(soft_counts),
            np.log1p(counts) / 10,
        ]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _calibrate(
    features: np.ndarray, toxic: np.ndarray, penalty: float = 0.02
) -> np.ndarray:
    """Fit an L2-regularised logistic regression to the labels and return its coefficients."""

    def loss_and_gradient(coefs: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ coefs
        loss = (
            np.logaddexp(0, logits).sum()
            - logits[toxic].sum()
            + penalty / 2 * coefs @ coefs
        )
        return loss, features.T @ (_sigmoid(logits) - toxic) + penalty * coefs

    return minimise(loss_and_gradient, np.zeros(features.shape[1]), iterations=200)


def _spans(words: Words, flagged: np.ndarray) -> pa.ListArray:
    """Return each text's runs of flagged words as half-open code point ranges."""
    tokens = np.flatnonzero(flagged)
    text_ids = (
        np.searchsorted(counts_to_offsets(words.counts), tokens, side="right") - 1
    )
    span_starts = run_starts(tokens - np.arange(len(tokens)), text_ids)
    last_tokens = tokens[np.append(span_starts, len(tokens))[1:] - 1]
    text_starts = words.text_offsets[text_ids[span_starts]]
    ends = words.starts[last_tokens] + words.lengths[last_tokens]
    offsets = np.array([text_starts, words.starts[tokens[span_starts]], ends])
    # Convert byte offsets to code point offsets by subtracting UTF-8 continuation bytes.
    offsets -= np.searchsorted(np.flatnonzero(words.data >> 6 == 2), offsets)
    spans = pa.StructArray.from_arrays(list(offsets[1:] - offsets[0]), ["start", "end"])
    return build_list_array(
        np.bincount(text_ids[span_starts], minlength=len(words.counts)), spans
    )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Sample distinct labelled texts in reproducible random order, within both limits per label."""

    def limit_per_label(df: DataFrame, order: Column | str) -> DataFrame:
        clean, toxic = (
            df.filter(cond).orderBy(order).limit(max_rows)
            for cond in ("NOT toxic", "toxic")
        )
        return clean.union(toxic)

    sample_key = F.xxhash64("doc_id")
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    with scratch_tables(docs.sparkSession) as store:
        texts = store(
            docs.select("doc_id", text_or_empty().alias("text"))
            .join(
                F.broadcast(limit_per_label(doc_labels.dropna(), sample_key)), "doc_id"
            )
            # Exclude very large texts so that one cannot exhaust the byte budget.
            .filter(F.octet_length("text") <= max_bytes // 16)
            .groupBy("toxic", "text")
            .agg(F.xxhash64(F.min(sample_key), "text").alias("draw"))
        )
        sizes = texts.select("draw", "toxic", F.octet_length("text"))
        bytes_used, cutoffs = Counter(), {}
        for key, toxic, size in sorted(limit_per_label(sizes, "draw").collect()):
            bytes_used[toxic] += size
            if bytes_used[toxic] <= max_bytes:
                cutoffs[toxic] = key
        cutoff = F.when(F.col("toxic"), cutoffs.get(True)).otherwise(cutoffs.get(False))
        return texts.filter(F.col("draw") <= cutoff).toArrow().sort_by("draw")


class ToxicityModel(NamedTuple):
    """A word-level CRF tagger and the coefficients that map its marginals to a document score."""

    tagger: LinearChainCrf
    calibration: np.ndarray

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_rows: int = 2000,
        sample_bytes: int = 3 << 20,
    ) -> "ToxicityModel":
        """Train on the documents that have a ``toxic`` value of 0 or 1 in ``labels``.

        Uses at most ``sample_rows`` distinct texts and ``sample_bytes`` of text per label, and
        skips texts larger than ``sample_bytes // 16``. Null ids and labels are ignored, and an id
        with both labels is treated as toxic. With no labelled text, every score is 0.5; with only
        one class, scores are biased towards that class.
        """
        sample = _sample_training_data(docs, labels, sample_rows, sample_bytes)
        return cls.fit(
            sample["text"].combine_chunks(), sample["toxic"].to_numpy().astype(bool)
        )

    @classmethod
    def fit(cls, texts: pa.Array, toxic: np.ndarray) -> "ToxicityModel":
        """Fit the model to a sample of texts and their boolean labels."""
        if not len(texts):
            zero_weights = np.zeros(1 << _FEATURE_BITS, np.float32)
            return cls(
                LinearChainCrf(zero_weights, -np.inf, np.zeros((2, 2))), np.zeros(4)
            )
        words = Words.of(texts, _is_word_byte)
        features = _extract_features(words)
        labels = label_tokens(words, toxic)
        tagger = LinearChainCrf.fit(features, words.counts, labels, 1 << _FEATURE_BITS)
        doc_features = _calibration_features(
            tagger.marginals(features, words.counts), words.counts
        )
        return cls(tagger, _calibrate(doc_features, toxic))

    def assess(self, texts: pa.Array) -> pa.StructArray:
        """Compute the output columns of ``score`` for one batch of texts."""
        words = Words.of(texts, _is_word_byte)
        marginals = self.tagger.marginals(_extract_features(words), words.counts)
        expected_counts = np.bincount(
            counts_to_parent_indices(words.counts), marginals, len(texts)
        )
        columns = {
            "score": _sigmoid(
                _calibration_features(marginals, words.counts) @ self.calibration
            ),
            "toxic_words": expected_counts.astype(float),
            "spans": _spans(words, marginals >= 0.5),
        }
        return pa.record_batch(columns).to_struct_array()

    def score(self, docs: DataFrame) -> DataFrame:
        """Tag the full text of each document and add a ``score`` from 0 (clean) to 1 (toxic).

        ``toxic_words`` is the expected number of toxic words. ``spans`` are the runs of words with
        a toxic probability of at least 0.5, as zero-based, end-exclusive code point offsets. Null
        or empty text has no spans and gets the baseline score. Only the text column is read, so ids
        and duplicates don't matter. Empty input produces empty output.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (tuple(self.tagger), self.calibration)
        )

        @F.arrow_udf(_SCORE_SCHEMA)
        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tagger, calibration = broadcast_model.value
            model = ToxicityModel(LinearChainCrf(*tagger), calibration)
            for texts in batches:
                yield from (
                    model.assess(texts[chunk])
                    for chunk in slice_by_text_bytes(texts, _BATCH_BYTES)
                )

        return with_struct_fields(docs, score_batches("text"))
