"""Exact Jaccard similarity join on word shingles: the grouped prefix join of Bouros et al. (2012).

With all shingles sorted by ascending frequency, two similar sets must share a shingle in their
short prefixes. Sets with the same size and prefix form a group. Pairs of groups are filtered, and
only the remaining candidates are expanded into member pairs and verified on their full sets.

Shingles unique to one text are only counted, and most prefixes contain nothing else. The remaining
texts are bucketed into cells, keyed by the owner of each prefix shingle (the first text containing
it). A cluster of near duplicates is therefore compared in a few cells rather than once per shingle.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blogsieve.llm import tiles
from blogsieve.llm.arrays import (
    slice_by_weight,
    chain,
    build_list_array,
    unpack_list_array,
    counts_to_offsets,
    counts_to_parent_indices,
    ranges,
    run_starts,
)
from blogsieve.llm.rows import (
    AliasedColumns,
    fetch_rows,
    id_sort_key,
    row_key,
    text_digest,
    text_or_empty,
)
from blogsieve.llm.shards import ChunkedTexts
from blogsieve.llm.shared_keys import Keys, SharedKeys, map_with_shared_keys
from blogsieve.llm.storage import scratch_tables, write_shared_table
from blogsieve.llm.words import Words
from blogsieve.operators.skew import join_lookup

# ``shingles`` holds the shared shingles, rarest first. The first ``prefix`` of them are in the prefix.
_PREFIX_SCHEMA = (
    "item bigint, size bigint, prefix bigint, group bigint, "
    "shingles array<bigint>, cells array<bigint>"
)

_BYTES_PER_WORD = 6
_WORDS_PER_STEP = 1 << 20


def shingle_sets(texts: pa.Array, width: int) -> Keys:
    """Return each text's distinct shingles as 64-bit hashes. Short texts yield one shorter shingle."""
    words = Words.of(texts)
    padded_lengths = np.maximum(words.counts, width)
    starts = counts_to_offsets(padded_lengths)[:-1]
    padded = np.zeros(padded_lengths.sum() + width, np.uint64)
    padded[ranges(starts, words.counts)] = words.hashes()
    window_hashes = padded[:-width]
    for shift in range(1, width):
        window_hashes = chain(window_hashes, padded[shift : shift - width])

    counts = np.where(words.counts > 0, padded_lengths - width + 1, 0)
    rows = counts_to_parent_indices(counts)
    hashes = window_hashes[ranges(starts, counts)]
    for start, end in pairwise(counts_to_offsets(counts).tolist()):
        hashes[start:end].sort()
    distinct = run_starts(rows, hashes)
    return Keys(rows[distinct], hashes[distinct], np.ones(len(distinct), bool))


def _build_prefixes(
    threshold: Fraction, chunk: pa.Table, keys: Keys, shared: SharedKeys
) -> pa.Table:
    """Build each text's prefix record. Without a shared prefix shingle, both its arrays are empty."""
    count_per_row = partial(np.bincount, minlength=len(chunk))
    sizes = count_per_row(keys.rows)
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    prefix_lengths = (count_per_row(shared.rows) - min_overlap + 1).clip(0, sizes)

    rows, hashes, counts, owners = (
        values[prefix_lengths[shared.rows] > 0] for values in shared
    )
    order = np.lexsort((hashes, owners, counts, rows))
    hashes, owners = hashes[order], owners[order]
    prefix_indices = ranges(counts_to_offsets(count_per_row(rows))[:-1], prefix_lengths)

    group_keys = chain(sizes, prefix_lengths)
    np.add.at(group_keys, rows[prefix_indices], hashes[prefix_indices])
    owner_starts = prefix_indices[
        run_starts(rows[prefix_indices], owners[prefix_indices])
    ]
    return pa.table(
        {
            "item": chunk["item"],
            "size": sizes,
            "prefix": prefix_lengths,
            "group": group_keys.view(np.int64),
            "shingles": build_list_array(count_per_row(rows), hashes.view(np.int64)),
            "cells": build_list_array(
                count_per_row(rows[owner_starts]), owners[owner_starts]
            ),
        }
    )


def _intersection_sizes(
    counts: np.ndarray, elements: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each pair of sets. The sets are concatenated in ``elements``."""
    _, element_ids, frequencies = np.unique(
        elements, return_inverse=True, return_counts=True
    )
    is_shared = (frequencies > 1)[element_ids]
    bit = np.cumsum(frequencies > 1)[element_ids[is_shared]]
    bitsets = np.zeros((len(counts), bit.max(initial=0) // 64 + 1), np.uint64)
    np.add.at(
        bitsets,
        (counts_to_parent_indices(counts)[is_shared], bit >> 6),
        1 << (bit & 63).astype(np.uint64),
    )
    overlaps = np.empty(len(left), np.int64)
    step = _WORDS_PER_STEP // bitsets.shape[1] + 1
    for start in range(0, len(left), step):
        pair_slice = slice(start, start + step)
        overlaps[pair_slice] = np.bitwise_count(
            bitsets[left[pair_slice]] & bitsets[right[pair_slice]]
        ).sum(axis=1)
    return overlaps


class _GroupJoin:
    """Filters, expands and verifies candidate pairs within the tiles of one batch."""

    def __init__(self, batch: pa.Table, threshold: Fraction):
        self.threshold = threshold
        self.size, self.prefix, self.group, self.side, self.cell = (
            batch[name].to_numpy()
            for name in ("size", "prefix", "group", "side", "cell")
        )
        self.shared, self.shingles = unpack_list_array(batch["shingles"])
        self.first_shingle = counts_to_offsets(self.shared)
        cell_counts, cells = unpack_list_array(batch["cells"])
        is_lower = cells < np.repeat(self.cell, cell_counts)
        self.lower_cells = cells[is_lower]
        self.lower_counts = np.bincount(
            counts_to_parent_indices(cell_counts)[is_lower], minlength=len(batch)
        )
        self.first_lower = counts_to_offsets(self.lower_counts)

    def _suffices(
        self, overlap: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        union = self.size[left] + self.size[right] - overlap
        return overlap * self.threshold.denominator >= union * self.threshold.numerator

    def _sets(
        self, rows: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return (
            lengths[rows],
            self.shingles[ranges(self.first_shingle[rows], lengths[rows])],
        )

    def _group_pairs(self, representatives: np.ndarray) -> np.ndarray:
        """Return the group pairs that pass the filters and do not share a lower-numbered cell."""
        side = self.side[representatives]
        pairs = np.array(np.nonzero(np.triu(side[:, None] == -side)))
        pairs = pairs[
            :,
            self._suffices(
                self.shared[representatives][pairs].min(axis=0), *representatives[pairs]
            ),
        ]
        counts = self.lower_counts[representatives]
        if counts.any():
            cells = self.lower_cells[ranges(self.first_lower[representatives], counts)]
            cell_overlap = np.where(
                pairs[0] == pairs[1],
                counts[pairs[0]],
                _intersection_sizes(counts, cells, *pairs),
            )
            pairs = pairs[:, cell_overlap == 0]
        # Any overlap outside the prefixes' intersection must come after the prefix that ends first.
        prefix_overlap = _intersection_sizes(
            *self._sets(representatives, self.prefix), *pairs
        )
        max_suffix = (self.shared[representatives] - self.prefix[representatives])[
            pairs
        ].max(axis=0)
        is_candidate = (prefix_overlap > 0) & self._suffices(
            prefix_overlap + max_suffix, *representatives[pairs]
        )
        return pairs[:, is_candidate | (pairs[0] == pairs[1])]

    def links(self, start: int, end: int) -> Iterator[np.ndarray]:
        """Yield the pairs of rows in one tile that meet the similarity threshold."""
        rows = start + np.lexsort((self.group[start:end], self.side[start:end]))
        group_starts = run_starts(self.group[rows], self.side[rows])
        group_sizes = np.diff(group_starts, append=len(rows))
        pairs = self._group_pairs(rows[group_starts])
        for pair_slice in slice_by_weight(
            group_sizes[pairs].prod(axis=0), _WORDS_PER_STEP
        ):
            pair_counts = group_sizes[pairs[:, pair_slice]].prod(axis=0)
            groups = np.repeat(pairs[:, pair_slice], pair_counts, axis=1)
            candidates = group_starts[groups] + np.divmod(
                ranges(0, pair_counts), group_sizes[groups[1]]
            )
            candidates = candidates[:, candidates[0] < candidates[1]]
            if candidates.size:
                overlaps = _intersection_sizes(
                    *self._sets(rows, self.shared), *candidates
                )
                yield rows[candidates[:, self._suffices(overlaps, *rows[candidates])]]


def _find_similar_pairs(
    threshold: Fraction, batch: pa.Table, offsets: np.ndarray
) -> Iterator[np.ndarray]:
    join = _GroupJoin(batch, threshold)
    for start, end in pairwise(offsets.tolist()):
        if end - start > 1:
            yield from join.links(start, end)


def _classify_texts(
    docs: DataFrame, width: int, threshold: float, count_links: bool
) -> DataFrame:
    """Return each distinct text's ``digest``, ``copies``, counts and component's ``first`` row key."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle has at least one word, and the threshold lies in (0, 1]."
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    text_counts = (
        docs.select(row_key().alias("row_key"), text_or_empty().alias("text"))
        .groupBy("text")
        .agg(F.count("*").alias("copies"), F.min(id_sort_key()).alias("first"))
        .withColumns(
            {"item": F.monotonically_increasing_id(), "digest": text_digest("text")}
        )
    )
    with scratch_tables(docs.sparkSession) as materialize:
        distinct_texts = materialize(text_counts)
        texts = ChunkedTexts.of(distinct_texts.select("item", "text"))
        prefixes = materialize(
            map_with_shared_keys(
                texts,
                texts.text_bytes // _BYTES_PER_WORD,
                partial(shingle_sets, width=width),
                partial(_build_prefixes, exact_threshold),
                _PREFIX_SCHEMA,
            )
            .withColumn("cells", F.array_distinct("cells"))
            .join(distinct_texts.drop("text"), "item")
        )
        members = prefixes.drop("first", "digest").withColumn(
            "cell", F.explode("cells")
        )
        members = tiles.with_load(members, 8 * F.size("shingles").cast("long"))
        link_fn = tiles.count_links if count_links else tiles.link_components
        linked = materialize(
            link_fn(
                members, partial(_find_similar_pairs, exact_threshold), materialize
            ).join(prefixes.select("item", "first"), "item")
        )
        min_keys = materialize(
            linked.groupBy("component").agg(F.min("first").alias("first_linked"))
        )
        linked = join_lookup(
            linked.drop("first"), min_keys, ["component"], spread_by=["item"]
        )

        columns = ["digest", "copies", F.col("size").alias("n_shingles")]
        columns.append(F.coalesce("first_linked", "first")["row_key"].alias("first"))
        if count_links:
            duplicate_links = F.when(F.col("size") > 0, F.col("copies") - 1).otherwise(
                0
            )
            columns.append(
                (F.coalesce("links", F.lit(0)) + duplicate_links).alias("n_links")
            )
        return write_shared_table(
            prefixes.join(linked, "item", "left").select(*columns)
        )


def find_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, count_links: bool = True
) -> DataFrame:
    """Link documents whose ``width``-word shingle sets meet the Jaccard similarity ``threshold``.

    Adds ``n_shingles``, ``component_id`` (the smallest id in the row's connected component,
    including its own) and ``n_links``, the number of other rows it is directly linked to. Counting
    links compares all pairs in a near-duplicate cluster, in tasks of bounded size; without
    ``count_links``, a cluster takes linear time. Exact duplicates are compared once either way.

    Words are compared with A-Z lowercased, and shingles as 64-bit hashes. A text with fewer than
    ``width`` words is a single shingle. A null or blank text has no shingles and no links.
    Duplicate rows link to each other, and rows with the same id are separate documents. A null id
    is only the ``component_id`` if the component has no other id. Empty input gives empty output.
    """
    text_components = _classify_texts(docs, width, threshold, count_links)
    passthrough = AliasedColumns(docs)
    rows = docs.select(
        *passthrough.hidden, "doc_id", text_digest(text_or_empty()).alias("digest")
    )
    component_id = F.when(F.col("n_shingles") > 0, F.col("first.doc_id")).otherwise(
        F.col("doc_id")
    )
    salting_options = {
        "loads": text_components,
        "load": "copies",
        "spread_by": ["doc_id"],
    }
    classified = join_lookup(rows, text_components, ["digest"], **salting_options)
    return passthrough.restore(
        classified.withColumn("component_id", component_id),
        *["n_shingles", "component_id", "n_links"][: 2 + count_links],
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep only the row with the smallest id in each ``find_near_duplicates`` component, unchanged.

    Null or blank documents have no links, so each of them is kept once.
    """
    text_components = _classify_texts(docs, width, threshold, count_links=False)
    canonical_keys = text_components.filter("n_shingles > 0").select(
        F.col("first").alias("row_key")
    )
    blank_keys = docs.filter(~text_or_empty().rlike(r"[^\x20\x09-\x0D]")).select(
        row_key()
    )
    return fetch_rows(docs, row_key(), canonical_keys.union(blank_keys).distinct())
