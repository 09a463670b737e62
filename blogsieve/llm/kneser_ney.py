"""Perplexity under an interpolated modified Kneser-Ney model (Chen and Goodman, 1998).

Texts are tokenized on ASCII whitespace, with A-Z lowercased and one end token appended per text.
The model is not pruned: it stores every n-gram in the training texts.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blogsieve.llm.arrays import find_sorted, counts_to_offsets, slice_by_text_bytes
from blogsieve.llm.hash_arrays import HashTable, MappedTable, is_mounted
from blogsieve.llm.ngram_counts import (
    NGRAM_COUNT_FIELDS,
    Lookup,
    Tokens,
    count_ngrams,
    count_words,
)
from blogsieve.llm.rows import AliasedColumns, with_struct_fields
from blogsieve.llm.settings import CHUNK_BYTES, MAPPED_BYTES
from blogsieve.llm.shards import ChunkedTexts, Records, Shards
from blogsieve.llm.storage import write_shared_table
from blogsieve.session import new_shared_path
from blogsieve.sources.folders import Folder

_SCORE_TYPES = {
    "n_tokens": "bigint",
    "n_known": "bigint",
    "base_score": "double",
    "score": "double",
    "perplexity": "double",
}
_SCORE_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in _SCORE_TYPES.items())

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


def estimate_discounts(counts_of_counts: Sequence[int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from how many n-grams have counts 1 to 4."""
    n = [0, *counts_of_counts]
    if not all(n[1:5]):
        return FALLBACK_DISCOUNTS
    ratio = n[1] / (n[1] + 2 * n[2])
    discounts = tuple(k - (k + 1) * ratio * n[k + 1] / n[k] for k in (1, 2, 3))
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _collect_table_statistics(
    spark: SparkSession, tables: Sequence[HashTable]
) -> list[list[int]]:
    """Return each table's size in bytes, total count, and histogram of counts (1, 2, 3, 4, 5+)."""
    columns = ["length", "bytes", "total", *(f"n{count}" for count in range(1, 6))]

    def compute_shard_stats(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            for length, table in enumerate(tables, 1):
                if shard < table.shards.count:
                    array = table.open(shard)
                    counts = array.first_column(table.width).astype(np.int64)
                    histogram = np.bincount(counts.clip(max=5), minlength=6)[1:]
                    row = [
                        length,
                        sum(field.nbytes for field in array),
                        counts.sum(),
                        *histogram,
                    ]
                    yield pa.record_batch(
                        [[int(value)] for value in row], names=columns
                    )

    shard_ids = spark.range(max(table.shards.count for table in tables))
    shard_stats = shard_ids.mapInArrow(
        compute_shard_stats, ", ".join(f"{name} bigint" for name in columns)
    )
    return [
        list(row[1:])
        for row in sorted(shard_stats.groupBy("length").sum(*columns[1:]).collect())
    ]


def _lookup_in_responses(
    answers: Records, length: int, hashes: np.ndarray
) -> np.ndarray:
    """Look up n-gram counts in the responses from the model's shards, with zeros if not found."""
    rows = np.zeros((len(hashes), len(NGRAM_COUNT_FIELDS)), np.int64)
    if answers:
        indices = np.flatnonzero(answers["length"] == length)
        indices = indices[np.argsort(answers["hash"][indices])]
        found, positions = find_sorted(answers["hash"][indices], hashes.view(np.int64))
        rows[found] = np.column_stack(
            [answers[name][indices[positions]] for name in NGRAM_COUNT_FIELDS]
        )
    return rows


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model: references to its count tables, plus corpus-level statistics."""

    words: HashTable
    grams: Sequence[HashTable]
    discounts: Sequence[tuple[float, ...]]
    # The ``NGRAM_COUNT_FIELDS`` values for the empty (zero-word) context.
    empty_context: Sequence[int]
    train_tokens: int
    vocabulary_size: int
    stored_bytes: int

    @classmethod
    def train(
        cls, docs: DataFrame, order: int = 3, folder: str | None = None
    ) -> "KneserNeyModel":
        """Count the n-grams of all texts, and store them in ``folder`` or the shared folder.

        Null texts are treated as empty, and duplicate rows are counted each time. A model trained
        on empty input has an empty vocabulary and assigns probability 1 to every text.
        """
        if order < 1:
            raise ValueError("The order of a model is at least 1.")
        spark = docs.sparkSession
        texts = docs.select("text")
        folder = Folder(spark, folder or new_shared_path(spark, "language-model")).uri
        word_table, num_tokens, vocabulary_size = count_words(texts, folder)
        ngram_tables = count_ngrams(texts, folder, order, word_table, num_tokens)
        statistics = _collect_table_statistics(spark, ngram_tables)
        _, total, n1, n2, *n3_plus = statistics[0]
        return cls(
            word_table,
            ngram_tables,
            discounts=[estimate_discounts(row[2:]) for row in statistics],
            empty_context=(0, total, n1, n2, sum(n3_plus)),
            train_tokens=num_tokens,
            vocabulary_size=vocabulary_size,
            stored_bytes=sum(row[0] for row in statistics),
        )

    def _probabilities(
        self, tokens: Tokens, ngram_lookups: Sequence[Lookup]
    ) -> np.ndarray:
        """Interpolate each order, starting from a uniform distribution over the vocabulary and OOV."""
        probability = np.full(len(tokens.ids), 1 / (self.vocabulary_size + 1))
        contexts = np.array([self.empty_context])
        orders = zip(
            ngram_lookups, tokens.gram_hashes(len(ngram_lookups)), self.discounts
        )
        for lookup, hashes, discounts in orders:
            total = np.roll(contexts[:, 1], 1)
            backoff_mass = np.roll(
                sum(contexts[:, 2 + k] * discounts[k] for k in range(3)), 1
            )
            contexts = lookup(hashes)
            discounted_counts = contexts[:, 0] - np.array([0, *discounts]).take(
                contexts[:, 0], mode="clip"
            )
            np.divide(
                discounted_counts + backoff_mass * probability,
                total,
                out=probability,
                where=total > 0,
            )
        return probability[tokens.places]

    def _scores(
        self, texts: pa.Array, word_lookup: Lookup, ngram_lookups: Sequence[Lookup]
    ) -> pa.RecordBatch:
        tokens = Tokens.of(texts, word_lookup, len(ngram_lookups))
        sum_per_text = partial(
            np.add.reduceat, indices=counts_to_offsets(tokens.per_text)[:-1]
        )
        add_one_probs = (tokens.training_counts + 1) / (
            self.train_tokens + self.vocabulary_size + 1
        )
        score = sum_per_text(np.log10(self._probabilities(tokens, ngram_lookups)))
        columns = [
            tokens.per_text,
            sum_per_text(tokens.training_counts > 0, dtype=np.int64),
            sum_per_text(np.log10(add_one_probs)),
            score,
            10 ** (-score / tokens.per_text),
        ]
        return pa.record_batch(columns, names=list(_SCORE_TYPES))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (the log10 probability of the full text) and ``perplexity`` columns.

        ``n_tokens`` includes the end token, and ``n_known`` counts the tokens seen in training.
        ``base_score`` is an add-one smoothed unigram baseline. A null or empty text has only the
        end token. Rows are scored independently, so ids and duplicates have no effect. Empty input
        gives empty output.

        If the model is on a mounted file system and no larger than ``MAPPED_BYTES``, workers
        memory-map it and no shuffle is needed. Otherwise n-grams are shuffled to the model's shards.
        """
        if is_mounted(self.words.folder) and self.stored_bytes <= MAPPED_BYTES.of(docs):
            return self._score_in_place(docs)
        return self._score_by_shard(docs)

    def _score_in_place(self, docs: DataFrame) -> DataFrame:
        max_bytes = CHUNK_BYTES.of(docs) // 2 + 1

        @F.arrow_udf(_SCORE_SCHEMA)
        def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            word_lookup, *ngram_lookups = map(MappedTable, [self.words, *self.grams])
            for texts in batches:
                for text_slice in slice_by_text_bytes(texts, max_bytes):
                    yield self._scores(
                        texts[text_slice], word_lookup, ngram_lookups
                    ).to_struct_array()

        return with_struct_fields(docs, score_texts("text"))

    def _score_by_shard(self, docs: DataFrame) -> DataFrame:
        passthrough = AliasedColumns(docs)
        staged_docs = write_shared_table(
            docs.select(
                *passthrough.hidden, F.monotonically_increasing_id().alias("item")
            )
        )
        texts = ChunkedTexts.of(
            passthrough.restore(staged_docs, "item").select("item", "text")
        )
        order = len(self.grams)
        word_lookup = MappedTable(self.words)
        # Each route maps to one shard of one table. If requests outnumber a shard's keys, they are
        # split across several routes.
        shard_offsets = counts_to_offsets([table.shards.count for table in self.grams])
        routes = Shards.for_keys(docs, order * texts.text_bytes // 5)
        routes_per_shard = routes.count // int(shard_offsets[-1]) + 1
        routes = routes._replace(count=routes_per_shard * int(shard_offsets[-1]))

        def build_requests(chunk: pa.Table) -> tuple[np.ndarray, Records]:
            tokens = Tokens.of(chunk["text"].combine_chunks(), word_lookup, order)
            distinct_hashes = [
                np.unique(hashes) for hashes in tokens.gram_hashes(order)
            ]
            shard = np.concatenate(
                [t.shards.of(h) for t, h in zip(self.grams, distinct_hashes)]
            )
            length = np.repeat(
                np.arange(1, order + 1), [len(h) for h in distinct_hashes]
            )
            hashes = np.concatenate(distinct_hashes).view(np.int64)
            route = (shard_offsets[length - 1] + shard) * routes_per_shard + (
                hashes >> 32
            ) % routes_per_shard
            return route, {"hash": hashes, "length": length}

        def lookup_counts(_: int, requests: Records) -> tuple[np.ndarray, Records]:
            table = self.grams[requests["length"][0] - 1]
            rows = MappedTable(table)(requests["hash"].view(np.uint64))
            found = np.flatnonzero(rows.any(axis=1))
            counts = np.pad(
                rows[found], [(0, 0), (0, len(NGRAM_COUNT_FIELDS) - table.width)]
            )
            found_keys = {name: requests[name][found] for name in ("hash", "length")}
            return found, found_keys | dict(zip(NGRAM_COUNT_FIELDS, counts.T))

        def score_chunk(chunk: pa.Table, answers: Records) -> pa.Table:
            ngram_lookups = [
                partial(_lookup_in_responses, answers, length)
                for length in range(1, order + 1)
            ]
            scores = self._scores(
                chunk["text"].combine_chunks(), word_lookup, ngram_lookups
            )
            return pa.table(scores).append_column("item", chunk["item"])

        scored = texts.consult(
            routes,
            build_requests,
            lookup_counts,
            score_chunk,
            f"{_SCORE_SCHEMA}, item bigint",
        )
        return passthrough.restore(staged_docs.join(scored, "item"), *_SCORE_TYPES)
