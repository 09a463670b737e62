"""Detection of the keys, such as shingles or segments, that each text shares with other texts."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from blogsieve.llm.arrays import find_sorted, counts_to_parent_indices, run_starts
from blogsieve.llm.shards import ChunkedTexts, Records, Shards


class Keys(NamedTuple):
    """Key hashes for a batch of texts, with their ``rows``. Keys not ``indexed`` are probe-only."""

    rows: np.ndarray
    hashes: np.ndarray
    indexed: np.ndarray


class SharedKeys(NamedTuple):
    """Repeated keys that are indexed at least once. ``owners`` holds each key's lowest item id."""

    rows: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray
    owners: np.ndarray


def _aggregate_by_key(records: Records) -> tuple[np.ndarray, np.ndarray, Records]:
    """Group records by key. Return the sort order, group start offsets and one record per key."""
    order = np.argsort(records["key"])
    starts = run_starts(records["key"][order])
    combiners = {"owner": np.minimum, "count": np.add, "indexed": np.maximum}
    aggregates = {
        name: ufunc.reduceat(records[name][order], starts)
        for name, ufunc in combiners.items()
    }
    return order, starts, {"key": records["key"][order[starts]], **aggregates}


def map_with_shared_keys(
    texts: ChunkedTexts,
    expected_keys: int,
    extract_keys: Callable[[pa.Array], Keys],
    finalize: Callable[[pa.Table, Keys, SharedKeys], pa.Table],
    schema: str,
) -> DataFrame:
    """Count keys across all texts, then call ``finalize`` with texts, their keys and shared keys.

    Keys are identified by their shard plus 32 hash bits. The rare collisions only inflate counts,
    and do so consistently for every text, so no shared key is missed.
    """
    shards = Shards.for_keys(texts.table, expected_keys)

    def truncate_hashes(hashes: np.ndarray) -> np.ndarray:
        return shards.of(hashes) << 32 | (hashes >> 32).astype(np.int64)

    def build_requests(chunk: pa.Table) -> tuple[np.ndarray, Records]:
        keys = extract_keys(chunk["text"].combine_chunks())
        *_, requests = _aggregate_by_key(
            {
                "key": truncate_hashes(keys.hashes),
                "owner": chunk["item"].to_numpy()[keys.rows],
                "count": np.ones(len(keys.rows), np.int32),
                "indexed": keys.indexed,
            }
        )
        return requests["key"] >> 32, requests

    def handle_requests(_: int, requests: Records) -> tuple[np.ndarray, Records]:
        order, starts, aggregates = _aggregate_by_key(requests)
        group_ids = counts_to_parent_indices(np.diff(starts, append=len(order)))
        shared = np.flatnonzero(
            ((aggregates["count"] > 1) & (aggregates["indexed"] > 0))[group_ids]
        )
        responses = {
            name: aggregates[name][group_ids[shared]]
            for name in ("key", "owner", "count")
        }
        return order[shared], responses

    def process_responses(chunk: pa.Table, responses: Records) -> pa.Table:
        responses = responses or dict.fromkeys(
            ["key", "owner", "count"], np.empty(0, np.int64)
        )
        keys = extract_keys(chunk["text"].combine_chunks())
        order = np.argsort(responses["key"])
        shared, positions = find_sorted(
            responses["key"][order], truncate_hashes(keys.hashes)
        )
        counts, owners = (
            responses[name][order[positions]] for name in ("count", "owner")
        )
        shared_keys = SharedKeys(keys.rows[shared], keys.hashes[shared], counts, owners)
        return finalize(chunk, keys, shared_keys)

    return texts.consult(
        shards, build_requests, handle_requests, process_responses, schema
    )
