"""A lookup table from 64-bit hashes to rows of counts, stored as memory-mapped sorted arrays.

Each shard is one Arrow file sorted by hash. A directory indexes the top 16 bits of each hash and
the next 32 bits are stored, so about one in 250 million lookups of an absent hash is a false
positive. Rows of counts are highly repetitive, so they are dictionary-encoded in one byte per hash.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from blogsieve.llm.arrays import chain, build_list_array, run_starts
from blogsieve.llm.shards import Shards
from blogsieve.sources.task_files import TaskFolder

# Escape code for a hash whose row is not in the dictionary of frequent rows and is stored separately.
_OWN_ROW = 255


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


class HashArray(NamedTuple):
    """One shard. ``rows`` is flat: the frequent rows, then the rows for the ``rare`` indices."""

    directory: np.ndarray
    tails: np.ndarray
    codes: np.ndarray
    rare: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, columns: list[np.ndarray]) -> "HashArray":
        """Encode distinct sorted hashes with their counts."""
        row_hashes = np.zeros(len(hashes), np.uint64)
        for column in columns:
            row_hashes = chain(row_hashes + 1, column)
        row_ids = pa.array(row_hashes).dictionary_encode().indices.to_numpy()
        frequencies = np.bincount(row_ids)
        frequent_ids = np.argsort(-frequencies, kind="stable")[:_OWN_ROW]
        code_by_id = np.full(len(frequencies), _OWN_ROW)
        index_by_id = np.zeros_like(frequencies)
        code_by_id[frequent_ids], index_by_id[row_ids] = np.arange(
            len(frequent_ids)
        ), np.arange(len(row_ids))
        codes = code_by_id.astype(np.uint8)[row_ids]
        rare_indices = np.flatnonzero(codes == _OWN_ROW)
        stored_indices = np.concatenate([index_by_id[frequent_ids], rare_indices])
        rows = np.column_stack([column[stored_indices] for column in columns])
        directory = np.searchsorted(
            hashes >> 48, np.arange((1 << 16) + 1, dtype=np.uint64)
        )
        tails = (hashes >> 16).astype(np.uint32)
        return cls(
            _downcast(directory),
            tails,
            codes,
            _downcast(rare_indices),
            _downcast(rows.ravel()),
        )

    def _rows_at(self, indices: np.ndarray, width: int) -> np.ndarray:
        row_indices = self.codes[indices].astype(np.int64)
        escaped = np.flatnonzero(row_indices == _OWN_ROW)
        row_indices[escaped] += np.searchsorted(
            self.rare, indices[escaped].astype(self.rare.dtype)
        )
        return self.rows.reshape(-1, width).take(row_indices, axis=0)

    def look_up(self, hashes: np.ndarray, width: int) -> np.ndarray:
        """Return the row of counts for each hash, or zeros if the hash is not found."""
        if not len(self.tails):
            return np.zeros((len(hashes), width), np.int64)
        buckets = (hashes >> 48).astype(np.int64)
        tails = (hashes >> 16).astype(np.uint32)
        index, end = (
            self.directory[buckets + offset].astype(np.int64) for offset in (0, 1)
        )
        for power in reversed(range(int((end - index).max()).bit_length())):
            probe = index + ((1 << power) - 1)
            index += (
                (probe < end) & (self.tails.take(probe, mode="clip") < tails)
            ) << power
        found = (index < end) & (self.tails.take(index, mode="clip") == tails)
        return self._rows_at(np.where(found, index, 0), width) * found[:, None]

    def first_column(self, width: int) -> np.ndarray:
        """Return the first count column for all hashes in the shard."""
        return self._rows_at(np.arange(len(self.codes)), width)[:, 0]


class HashTable(NamedTuple):
    """Table metadata: the storage location, the sharding and the number of counts per hash."""

    folder: str
    shards: Shards
    width: int

    def write(self, shard: int, hashes: np.ndarray, columns: list[np.ndarray]) -> None:
        """Write one shard. The write is atomic and idempotent, so task retries are safe."""
        arrays = HashArray.of(hashes, columns)._asdict()
        batch = pa.record_batch(
            {name: build_list_array([len(a)], a) for name, a in arrays.items()}
        )
        with TaskFolder(self.folder).create(f"shard-{shard}.arrow") as sink:
            with pa.ipc.new_file(sink, batch.schema) as writer:
                writer.write_batch(batch)

    def open(self, shard: int) -> HashArray:
        """Memory-map one shard, or read it into memory if the storage is not mounted."""
        folder = TaskFolder(self.folder)
        opener = (
            pa.memory_map if is_mounted(self.folder) else folder.files.open_input_file
        )
        with opener(f"{folder.path}/shard-{shard}.arrow") as source:
            batch = pa.ipc.open_file(source).get_batch(0)
        return HashArray(*(column.values.to_numpy() for column in batch.columns))


class MappedTable:
    """A per-task view of a whole table. Shards are memory-mapped lazily on first access."""

    def __init__(self, table: HashTable):
        self._table = table
        self._mapped: dict[int, HashArray] = {}

    def _shard(self, shard: int) -> HashArray:
        array = self._mapped.get(shard) or self._table.open(shard)
        if is_mounted(self._table.folder):
            self._mapped[shard] = array
        return array

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        """Return the row of counts for each hash, or zeros if the hash is not found."""
        shards = self._table.shards
        width = self._table.width
        shard_ids = shards.of(hashes).astype(np.min_scalar_type(shards.count))
        order = np.argsort(shard_ids, kind="stable")
        rows = np.empty((len(hashes), width), np.int64)
        for start, end in pairwise([*run_starts(shard_ids[order]), len(order)]):
            indices = order[start:end]
            rows[indices] = self._shard(int(shard_ids[indices[0]])).look_up(
                hashes[indices], width
            )
        return rows


def is_mounted(folder: str) -> bool:
    """Return whether the folder is on the workers' file system, which allows memory mapping."""
    return folder.startswith(("file:", "/"))
