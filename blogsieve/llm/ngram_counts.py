"""Corpus word and n-gram counts, stored in the hash tables of a Kneser-Ney model.

Only the highest-order n-grams are counted from the texts. Each shard then emits the statistics for
the next lower order: the number of distinct words preceding a suffix, and the counts following a
context. N-grams are sharded by their full hash, so frequent words or contexts do not cause skew.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blogsieve.llm.arrays import (
    chain,
    counts_to_offsets,
    ranges,
    run_starts,
    slice_by_text_bytes,
)
from blogsieve.llm.hash_arrays import HashTable, MappedTable
from blogsieve.llm.settings import CHUNK_BYTES
from blogsieve.llm.shards import PACKET_SCHEMA, Records, Shards, empty_packets
from blogsieve.llm.storage import short_lived_shuffles
from blogsieve.llm.words import Words

# Unknown words get id 0, the result of a failed lookup. End-of-text is treated as a regular token.
_START_ID, _FIRST_WORD_ID = 1, 2
_END_HASH = 0

# Fields stored per n-gram: its own count and, as a context, the sum of its followers' counts and
# how many of those are 1, 2 or more. Below the highest order, counts are continuation counts.
NGRAM_COUNT_FIELDS = ("count", "total", "once", "twice", "more")

Lookup = Callable[[np.ndarray], np.ndarray]


def _token_hashes(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    words = Words.of(texts)
    hashes = np.insert(words.hashes(), counts_to_offsets(words.counts)[1:], _END_HASH)
    return pa.array(hashes).dictionary_encode(), words.counts + 1


class Tokens(NamedTuple):
    """Texts as a flat array of ``ids`` with start padding; ``places`` indexes the real tokens."""

    ids: np.ndarray
    places: np.ndarray
    training_counts: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: Lookup, order: int) -> "Tokens":
        """Encode tokens as ids, left-padding each text with ``order - 1`` start tokens."""
        tokens, tokens_per_text = _token_hashes(texts)
        vocab_entries = vocabulary(tokens.dictionary.to_numpy()).take(
            tokens.indices.to_numpy(), axis=0
        )
        offsets = counts_to_offsets(tokens_per_text + order - 1)
        positions = ranges(offsets[:-1] + order - 1, tokens_per_text)
        ids = np.full(offsets[-1], _START_ID)
        ids[positions] = vocab_entries[:, 1]
        return cls(ids, positions, vocab_entries[:, 0], tokens_per_text)

    def gram_hashes(self, order: int) -> Iterator[np.ndarray]:
        """Yield the hashes of the n-grams ending at each position, for n from 1 to ``order``."""
        hashes = np.zeros(len(self.ids), np.uint64)
        for _ in range(order):
            hashes = chain(np.roll(hashes, 1), self.ids)
            yield hashes


class _Grams(NamedTuple):
    """Distinct n-grams sorted by hash, with one array per word position and per count field."""

    hashes: np.ndarray
    words: list[np.ndarray]
    counts: dict[str, np.ndarray]

    @classmethod
    def summed(cls, words: Sequence[np.ndarray], counts: Records) -> "_Grams":
        hashes = reduce(chain, words, np.zeros(len(words[0]), np.uint64))
        order = np.argsort(hashes)
        boundaries = np.append(run_starts(hashes[order]), len(order))
        sums = {
            name: np.diff(counts_to_offsets(values[order])[boundaries])
            for name, values in counts.items()
        }
        unique_indices = order[boundaries[:-1]]
        return cls(
            hashes[unique_indices], [word[unique_indices] for word in words], sums
        )

    def packed(self, shards: Shards) -> pa.Table:
        order = np.argsort(self.words[0])
        records = {f"word{i}": word for i, word in enumerate(self.words)} | self.counts
        records = {name: values[order] for name, values in records.items()}
        return shards.pack(shards.of(self.hashes[order]), records)


def _map_texts_to_packets(
    texts: DataFrame, build_packets: Callable[[pa.Array], pa.Table]
) -> DataFrame:
    max_bytes = CHUNK_BYTES.of(texts)

    def emit_packets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slice_by_text_bytes(batch["text"], max_bytes):
                yield from build_packets(batch["text"][part]).to_batches()

    return texts.mapInArrow(emit_packets, PACKET_SCHEMA)


def count_words(texts: DataFrame, folder: str) -> tuple[HashTable, int, int]:
    """Write each token's count and id. Return the table, the token count and the vocabulary size."""
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # A chunk of prose has about one distinct word per 30 bytes.
    table = HashTable(f"{folder}/words", Shards.for_keys(texts, text_bytes // 24), 2)

    def count_chunk(chunk: pa.Array) -> pa.Table:
        tokens, _ = _token_hashes(chunk)
        hashes = tokens.dictionary.to_numpy()
        counts = np.bincount(tokens.indices.to_numpy())
        return table.shards.pack(
            table.shards.of(hashes), {"count": counts, "hash": hashes}
        )

    def write_shard(shard: int, records: Records) -> pa.Table:
        empty = np.empty(0, np.int64)
        hashes, inverse = np.unique(
            records.get("hash", empty).view(np.uint64), return_inverse=True
        )
        counts = np.zeros(len(hashes), np.int64)
        np.add.at(counts, inverse, records.get("count", empty))
        # Give frequent words small ids, which compress well, without a global sort across shards.
        ranks = np.argsort(np.argsort(-counts, kind="stable"))
        table.write(
            shard, hashes, [counts, _FIRST_WORD_ID + ranks * table.shards.count + shard]
        )
        return pa.table({"tokens": [int(counts.sum())], "types": [len(hashes)]})

    shard_stats = table.shards.reduce(
        _map_texts_to_packets(texts, count_chunk),
        write_shard,
        "tokens bigint, types bigint",
    )
    with short_lived_shuffles(texts.sparkSession):
        [(num_tokens, vocab_size)] = shard_stats.agg(
            F.sum("tokens"), F.sum("types")
        ).collect()
    return table, num_tokens, vocab_size


def _write_shard_and_lower_order(
    tables: Sequence[HashTable], shard: int, records: Records
) -> pa.Table:
    """Write one shard of the last table and return packets of counts for the next lower order."""
    table = tables[-1]
    zeros = np.zeros(len(records.get("word0", ())), np.int64)
    ngrams = _Grams.summed(
        [records.pop(f"word{i}", zeros) for i in range(len(tables))],
        {name: records.pop(name, zeros) for name in NGRAM_COUNT_FIELDS[: table.width]},
    )
    table.write(shard, ngrams.hashes, list(ngrams.counts.values()))
    words = ngrams.words
    count = ngrams.counts["count"]
    del ngrams
    if len(tables) == 1:
        return empty_packets()
    context_counts = {
        "total": count,
        "once": count == 1,
        "twice": count == 2,
        "more": count > 2,
    }
    return pa.concat_tables(
        _Grams.summed(lower_order_words, counts).packed(tables[-2].shards)
        for lower_order_words, counts in [
            (words[1:], {"count": count > 0}),
            (words[:-1], context_counts),
        ]
    )


def count_ngrams(
    texts: DataFrame, folder: str, order: int, word_table: HashTable, num_tokens: int
) -> list[HashTable]:
    """Write the ``NGRAM_COUNT_FIELDS`` of all n-grams up to ``order``, one table per length."""
    tables = [
        HashTable(
            f"{folder}/grams-{length}",
            Shards.for_keys(texts, num_tokens) if length > 1 else word_table.shards,
            1 if length == order else len(NGRAM_COUNT_FIELDS),
        )
        for length in range(1, order + 1)
    ]
    vocabulary = MappedTable(word_table)

    def count_chunk(chunk: pa.Array) -> pa.Table:
        ids, positions, _, _ = Tokens.of(chunk, vocabulary, order)
        ngram_words = [ids[positions - lag] for lag in reversed(range(order))]
        ngrams = _Grams.summed(ngram_words, {"count": np.ones(len(positions), bool)})
        return ngrams.packed(tables[-1].shards)

    packets = _map_texts_to_packets(texts, count_chunk)
    for length in range(order, 0, -1):
        reducer = partial(_write_shard_and_lower_order, tables[:length])
        packets = tables[length - 1].shards.reduce(packets, reducer)
    with short_lived_shuffles(texts.sparkSession):
        packets.count()
    return tables
