"""Exact and fuzzy line deduplication, using the partition-based join of Li et al. (2011).

Each line is split into ``max_edits + 1`` segments, so any similar line contains at least one of
them unchanged and near its original position. Segments are indexed by line length and segment
number, and each line probes those indexes with the few substrings that could match a segment.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blogsieve.functions.columns import bind
from blogsieve.llm import tiles
from blogsieve.llm.arrays import (
    slice_by_weight,
    chain,
    counts_to_parent_indices,
    ranges,
    run_starts,
    slice_by_text_bytes,
)
from blogsieve.llm.edit_distance import MAX_LIMIT, Strings, edit_distances
from blogsieve.llm.rows import AliasedColumns, id_sort_key, row_key, text_digest
from blogsieve.llm.shards import ChunkedTexts
from blogsieve.llm.shared_keys import Keys, SharedKeys, map_with_shared_keys
from blogsieve.llm.storage import Store, scratch_tables, write_shared_table
from blogsieve.operators.skew import join_lookup

# Base of the polynomial substring hash. It is odd, so it has an inverse modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15

_CHARS_PER_STEP = 1 << 19
_CANDIDATES_PER_STEP = 1 << 20


def _substring_plan(max_edits: int) -> np.ndarray:
    """Return the length difference, segment number and shift of each substring to probe with.

    The length difference is how much shorter the other line is. At least one unchanged segment has
    no more edits than segments on either side, which bounds its shift from the left and the right.
    Entries with zero length difference and zero shift are the line's own segments.
    """
    plan = [
        (length_diff, segment, shift)
        for length_diff in range(max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]
    return np.array(plan).T


def _substring_hashes(lines: Strings, max_edits: int) -> np.ndarray:
    """Hash each planned substring of each line with its target line length and segment number."""
    length_diff, segment, shift = _substring_plan(max_edits)
    length = lines.lengths[:, None] - length_diff
    num_segments = max_edits + 1
    origin = lines.starts[:, None] + shift
    start, end = (origin + length * (segment + edge) // num_segments for edge in (0, 1))

    powers = np.cumprod(np.full(len(lines.chars), _HASH_BASE, np.uint64))
    prefix_sums = np.cumsum(lines.chars * powers)
    content_hashes = (prefix_sums[end - 1] - prefix_sums[start - 1]) * powers[::-1][
        start
    ]
    content_hashes *= pow(_HASH_BASE, -len(powers), 1 << 64)
    return chain(content_hashes, length * num_segments + segment).ravel()


def _segment_keys(lines: pa.Array | pa.ChunkedArray, max_edits: int) -> Keys:
    """Return keys for each line's own segments (indexed) and its other substrings (probe-only)."""
    length_diff, _, shift = _substring_plan(max_edits)
    parts = (
        Strings.of(lines[part]) for part in slice_by_text_bytes(lines, _CHARS_PER_STEP)
    )
    return Keys(
        np.repeat(np.arange(len(lines)), len(shift)),
        np.concatenate([_substring_hashes(part, max_edits) for part in parts]),
        np.tile((length_diff == 0) & (shift == 0), len(lines)),
    )


def _route_candidate_lines(chunk: pa.Table, _: Keys, shared: SharedKeys) -> pa.Table:
    """Route each line to the cell of each of its shared keys, given by the key's lowest item id."""
    order = np.lexsort((shared.owners, shared.rows))
    unique_indices = order[run_starts(shared.rows[order], shared.owners[order])]
    lines = chunk.select(["item", "text"]).take(shared.rows[unique_indices])
    return lines.append_column("cell", pa.array(shared.owners[unique_indices]))


def _find_similar_pairs(
    max_edits: int, batch: pa.Table, offsets: np.ndarray
) -> Iterator[np.ndarray]:
    """Probe each tile's segment index and yield the candidate pairs within ``max_edits``."""
    lines = Strings.of(batch["text"])
    side = batch["side"].to_numpy()
    rows, hashes, indexed = _segment_keys(batch["text"], max_edits)
    hashes = chain(hashes, counts_to_parent_indices(np.diff(offsets))[rows])
    index_keys = chain(hashes, side[rows])[indexed]
    probe_keys = chain(hashes, -side[rows])
    order = np.argsort(index_keys)
    index_rows = rows[indexed][order]
    start, end = (
        np.searchsorted(index_keys[order], probe_keys, edge)
        for edge in ("left", "right")
    )
    for part in slice_by_weight(end - start, _CANDIDATES_PER_STEP):
        hit_counts = end[part] - start[part]
        probe_rows = np.repeat(rows[part], hit_counts)
        match_rows = index_rows[ranges(start[part], hit_counts)]
        # Lines of equal length match in both directions, so keep only one.
        mask = (probe_rows < match_rows) | (
            lines.lengths[probe_rows] != lines.lengths[match_rows]
        )
        pair_ids = np.sort(probe_rows[mask] * len(batch) + match_rows[mask])
        pairs = np.array(np.divmod(pair_ids[run_starts(pair_ids)], len(batch)))
        yield pairs[:, edit_distances(lines, *pairs, max_edits) <= max_edits]


def _cluster_similar_lines(
    lines: DataFrame, max_edits: int, materialize: Store
) -> DataFrame:
    """Return the ``digest`` and connected ``component`` of each ``text`` with a near-duplicate."""
    distinct_lines = materialize(
        lines.distinct().withColumn("item", F.monotonically_increasing_id())
    )
    texts = ChunkedTexts.of(distinct_lines)
    candidates = map_with_shared_keys(
        texts,
        texts.rows * _substring_plan(max_edits).shape[1],
        partial(_segment_keys, max_edits=max_edits),
        _route_candidate_lines,
        "item bigint, text string, cell bigint",
    )
    weighted_candidates = tiles.with_load(candidates, F.octet_length("text"))
    members = materialize(weighted_candidates.withColumn("copies", F.lit(1)))
    digests = members.select("item", text_digest("text").alias("digest")).distinct()
    components = tiles.link_components(
        members, partial(_find_similar_pairs, max_edits), materialize
    )
    return materialize(components.join(digests, "item").drop("item"))


def find_repeated_lines(
    docs: DataFrame, max_edits: int = 3, min_length: int = 20
) -> DataFrame:
    """Return the lines that ``drop_repeated_lines`` removes, each with its first occurrence.

    Columns are ``row_key``, ``line_number`` (0-based), ``first_doc_id`` and ``first_line_number``.
    """
    if not 0 <= max_edits <= MAX_LIMIT or min_length <= max_edits:
        raise ValueError(f"Allow 0 to {MAX_LIMIT} edits, and fewer than min_length.")
    lines = docs.select(
        row_key().alias("row_key"),
        F.posexplode(F.split("text", "\n")).alias("line_number", "line"),
    ).filter(F.col("line").rlike(r"[^\x20\x09-\x0D]"))
    long_lines = lines.select(F.col("line").alias("text")).filter(
        F.length("text") >= min_length
    )
    key_cols = ["row_key", "line_number"]

    with scratch_tables(docs.sparkSession) as materialize:
        clusters = _cluster_similar_lines(long_lines, max_edits, materialize)
        occurrences = lines.select(*key_cols, text_digest("line").alias("digest"))
        occurrences = join_lookup(
            occurrences, clusters, ["digest"], "left", spread_by=key_cols
        )
        # An 8-byte component id cannot collide with a 16-byte digest.
        line_class = F.coalesce(F.unhex(F.lpad(F.hex("component"), 16, "0")), "digest")
        occurrences = materialize(
            occurrences.select(*key_cols, line_class.alias("line_class"))
        )

        sort_key = F.struct(id_sort_key().alias("id"), "line_number")
        first_occurrences = occurrences.groupBy("line_class").agg(
            F.count("*").alias("count"), F.min(sort_key).alias("first")
        )
        repeated_classes = materialize(
            first_occurrences.filter("count > 1").drop("count")
        )
        duplicates = join_lookup(
            occurrences, repeated_classes, ["line_class"], spread_by=key_cols
        )
        return write_shared_table(
            duplicates.filter(sort_key != F.col("first")).select(
                *key_cols,
                F.col("first.id.row_key.doc_id").alias("first_doc_id"),
                F.col("first.line_number").alias("first_line_number"),
            )
        )


def _remove_lines(lines: Column, line_numbers: Column) -> Column:
    kept_indices = F.array_except(
        F.sequence(F.lit(0), F.array_size(lines) - 1), line_numbers
    )
    return F.array_join(F.transform(kept_indices, lambda i: lines[i]), "\n")


def drop_repeated_lines(
    docs: DataFrame, max_edits: int = 3, min_length: int = 20
) -> DataFrame:
    """Deduplicate the lines of ``text`` within and across documents, keeping first occurrences.

    Two lines match if they are equal, or if both have at least ``min_length`` code points and are
    within ``max_edits`` insertions, deletions or substitutions. In each connected component of
    matches, the first line by ``doc_id`` (nulls last) and line number is kept. Adds
    ``removed_lines``, the 0-based numbers of the removed lines, and their count ``n_removed``.

    Lines are split on line feeds and may be of any length. Blank lines are always kept, null text
    stays null, and a text with all its lines removed becomes empty. Rows with the same id and text
    are treated as one document and get the same result. Empty input returns an empty result.
    """
    removed_lines = (
        find_repeated_lines(docs, max_edits, min_length)
        .groupBy("row_key")
        .agg(F.sort_array(F.collect_set("line_number")).alias("numbers"))
    )
    input_cols = AliasedColumns(docs)
    keyed_docs = docs.select(*input_cols.hidden, "text", row_key().alias("row_key"))
    line_numbers = F.col("numbers")
    deduped_text = bind(
        F.split("text", "\n"), lambda lines: _remove_lines(lines, line_numbers)
    )
    output_cols = {
        "text": F.when(line_numbers.isNull(), F.col("text")).otherwise(deduped_text),
        "removed_lines": F.coalesce(line_numbers, F.array()),
        "n_removed": F.coalesce(F.array_size(line_numbers), F.lit(0)).cast("long"),
    }
    return input_cols.restore(
        keyed_docs.join(removed_lines, "row_key", "left").withColumns(output_cols),
        *output_cols,
    )
