"""Tests for the task-level array operations against pure Python references."""

import itertools

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blogsieve.llm.arrays import slice_by_weight, rebatch_by_group
from blogsieve.llm.crf import LinearChainCrf, forward_backward
from blogsieve.llm.edit_distance import Strings, edit_distances
from blogsieve.llm.hash_arrays import HashTable, MappedTable
from blogsieve.llm.shards import Shards, unpack_packets
from blogsieve.llm.words import Words
from tests.llm import plain


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aAbéÉ\x00 \n\x0b ", max_size=40), min_size=1))
def test_word_hashes_match_iff_words_match(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [plain.words(text, fold_case=True) for text in texts]
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
    pairs = set(zip(itertools.chain(*expected), words.hashes().tolist()))
    assert len(pairs) == len(dict(pairs)) == len({word_hash for _, word_hash in pairs})


@settings(deadline=None)
@given(st.lists(st.integers(0, 30), max_size=30), st.integers(1, 40))
def test_slice_by_weight_covers_input_and_respects_limit(weights, limit):
    parts = [weights[part] for part in slice_by_weight(weights, limit)]
    assert sum(parts, []) == weights
    assert all(part and sum(part[:-1]) <= limit for part in parts)


def test_rebatch_merges_groups_across_batches():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1], [1, 2], [2], [3, 4, 4])
    ]
    groups = [
        table["key"][start:end].to_pylist()
        for table, offsets in rebatch_by_group(batches, ["key"])
        for start, end in itertools.pairwise(offsets)
    ]
    assert groups == [[1, 1, 1], [2, 2], [3], [4, 4]]


def test_pack_routes_each_record_to_its_shard():
    values = np.random.default_rng(1).integers(-(2**62), 2**62, 500)
    packets = Shards(7, fan_out=8).pack(
        values % 7, {"value": values, "odd": values % 2 == 1}
    )
    for i, shard in enumerate(packets["route"].to_pylist()):
        records = unpack_packets(packets[i : i + 1])
        assert records["value"].tolist() == values[values % 7 == shard].tolist()
        assert (records["odd"] == records["value"] % 2).all()


def test_hash_table_lookup_finds_only_stored_keys(tmp_path):
    rng = np.random.default_rng(2)
    hashes = np.sort(rng.integers(0, 2**64, 600_000, np.uint64))
    stored_keys = hashes[::2]
    counts = rng.integers(1, 70_000, (300_000, 2))
    table = HashTable(str(tmp_path / "a folder"), Shards(2, fan_out=8), width=2)
    for shard in range(2):
        in_shard = table.shards.of(stored_keys) == shard
        table.write(shard, stored_keys[in_shard], list(counts[in_shard].T))
    actual = MappedTable(table)(hashes)
    assert (actual[::2] == counts).all() and not actual[1::2].any()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab😀\x00", max_size=7), min_size=4, max_size=4),
    st.sampled_from([0, 1, 20, 70]),
    st.sampled_from([0, 1, 3, 4, 9, 31]),
)
def test_banded_edit_distance_matches_full_levenshtein(affixes, n_repeats, limit):
    a, b = (affixes[i] + "abb" * n_repeats + affixes[i + 1] for i in (0, 2))
    actual = edit_distances(
        Strings.of(pa.array([a, b])), np.array([0, 1]), np.array([1, 0]), limit
    )
    assert actual.tolist() == [min(plain.levenshtein(a, b), limit + 1)] * 2


@pytest.mark.parametrize("spread", [2, 40])
def test_forward_backward_matches_brute_force_enumeration(spread):
    rng = np.random.default_rng(3)
    lengths = np.array([5, 0, 1, 9, 3] * 4)
    scores = rng.normal(0, spread, lengths.sum())
    transitions = rng.normal(0, 1, (2, 2))
    marginals = []
    transition_counts = np.zeros((2, 2))
    log_partition = 0.0
    for seq_scores in np.split(scores, np.cumsum(lengths)[:-1]):
        paths = np.array(
            [
                (0, *tags, 0)
                for tags in itertools.product((0, 1), repeat=len(seq_scores))
            ]
        )
        prev_tags, next_tags = paths[:, :-1], paths[:, 1:]
        weights = np.exp(
            paths[:, 1:-1] @ seq_scores + transitions[prev_tags, next_tags].sum(axis=1)
        )
        marginals.extend(weights @ paths[:, 1:-1] / weights.sum())
        np.add.at(
            transition_counts, (prev_tags, next_tags), weights[:, None] / weights.sum()
        )
        log_partition += np.log(weights.sum())
    posterior = forward_backward(scores, lengths, transitions)
    assert posterior.marginals == pytest.approx(marginals)
    assert posterior.transitions == pytest.approx(transition_counts)
    assert posterior.log_partition == pytest.approx(log_partition)


def test_crf_tags_ambiguous_token_from_context():
    plain_word, ambiguous, marker = range(3)
    tokens = [
        plain_word,
        ambiguous,
        plain_word,
        plain_word,
        marker,
        ambiguous,
        marker,
        plain_word,
    ]
    tags = np.array([0, 0, 0, 0, 1, 1, 1, 0], bool)
    crf = LinearChainCrf.fit(
        np.array([tokens * 20]), np.full(20, 8), np.tile(tags, 20), 3
    )
    assert crf.marginals(np.array([tokens]), np.array([8])) == pytest.approx(
        tags * 1.0, abs=0.1
    )
