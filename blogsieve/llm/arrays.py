"""Small NumPy and Arrow helpers for the work inside tasks."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_FACTOR = 0xBF58476D1CE4E5B9
_SECOND_FACTOR = 0x94D049BB133111EB


def chain(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """64-bit hashes of sequences, each extended by one more value."""
    mixed = hashes.astype(np.uint64)
    mixed *= _GOLDEN
    mixed += values.astype(np.uint64, copy=False)
    mixed ^= mixed >> 30
    mixed *= _FIRST_FACTOR
    mixed ^= mixed >> 27
    mixed *= _SECOND_FACTOR
    mixed ^= mixed >> 31
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where lists of these lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_parent_indices(counts: np.ndarray) -> np.ndarray:
    """For lists of these lengths laid end to end, the list that each element belongs to."""
    return np.repeat(np.arange(len(counts)), counts)


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, laid end to end."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The places at which a run of equal rows begins."""
    begins = np.zeros(len(columns[0]), bool)
    begins[:1] = True
    for column in columns:
        begins[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(begins)


def find_sorted(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the ``wanted`` values are among the sorted ``keys``, and where those are."""
    if not len(keys):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    # Most misses are settled by a table of the keys' low bits, without a search.
    low_bits = (16 << len(keys).bit_length()) - 1
    possible = np.zeros(low_bits + 1, bool)
    possible[keys & low_bits] = True
    asked = np.flatnonzero(possible[wanted & low_bits])
    places = np.searchsorted(keys, wanted[asked]).clip(max=len(keys) - 1)
    found = keys[places] == wanted[asked]
    return asked[found], places[found]


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices of even weight, none above ``limit`` by more than its last element."""
    if len(weights):
        offsets = counts_to_offsets(weights)
        share = offsets[-1] // (offsets[-1] // limit + 1) + 1
        starts = run_starts(offsets[:-1] // share).tolist()
        yield from map(slice, starts, [*starts[1:], len(weights)])


def slice_by_text_bytes(
    texts: pa.Array | pa.ChunkedArray, limit: int
) -> Iterator[slice]:
    """Consecutive slices with about ``limit`` bytes of text at most."""
    return slice_by_weight(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def build_list_array(counts: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Lists of these lengths from their elements."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def unpack_list_array(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The lengths and the elements of lists."""
    return pc.list_value_length(lists).to_numpy(), pc.list_flatten(lists).to_numpy()


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Cut sorted batches anew so that no group is split. Gives the groups' offsets as well."""
    unfinished = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*unfinished, batch])
        starts = run_starts(*(table[key].to_numpy() for key in keys))
        unfinished = table.slice(starts[-1]).to_batches()
        if len(starts) > 1:
            yield table.slice(0, starts[-1]), starts
    if unfinished:
        table = pa.Table.from_batches(unfinished)
        yield table, np.array([0, len(table)])
