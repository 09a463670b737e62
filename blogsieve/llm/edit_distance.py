"""Banded bit-parallel edit distance (Myers, 1999; Hyyrö, 2003), vectorised over string pairs."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from blogsieve.llm.arrays import counts_to_offsets

# The band of 2 * max_distance + 1 diagonals must fit in one 64-bit word.
MAX_LIMIT = 31

_COLUMNS_PER_STEP = 64
_PAIRS_PER_STEP = 1 << 14


class Strings(NamedTuple):
    """Strings stored as offsets and lengths into one code point array, padded at both ends."""

    chars: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array | pa.ChunkedArray) -> "Strings":
        """Decode an Arrow string array, which must not contain nulls."""
        padding = "\0" * (_COLUMNS_PER_STEP + 2 * MAX_LIMIT)
        joined = "".join([padding, *strings.to_pylist(), padding])
        lengths = pc.utf8_length(strings).to_numpy().astype(np.int64)
        chars = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        return cls(chars, len(padding) + counts_to_offsets(lengths)[:-1], lengths)


def _banded_edit_distances(
    strings: Strings, longer: np.ndarray, shorter: np.ndarray, max_distance: int
) -> np.ndarray:
    """Compute distances in a diagonal band of the DP matrix, one column per shorter-string char.

    Bit k of ``vert_pos`` and ``vert_neg`` marks a vertical delta of +1 or -1 between row
    ``column - max_distance + k`` and the row above. The distance is tracked along the diagonal
    that ends in the last cell. It never decreases along that diagonal, so a pair is pruned as soon
    as it exceeds ``max_distance``.
    """
    band_width = 2 * max_distance + 1
    word_type = np.min_scalar_type((1 << band_width) - 1).type
    band_mask = word_type((1 << band_width) - 1)
    above_first_row = word_type((1 << max_distance) - 1)
    row_windows = sliding_window_view(strings.chars, _COLUMNS_PER_STEP + band_width - 1)
    column_windows = sliding_window_view(strings.chars, _COLUMNS_PER_STEP)

    n_columns = strings.lengths[shorter]
    distances = strings.lengths[longer] - n_columns
    last_diagonal = word_type(1) << (
        max_distance + distances.clip(max=max_distance)
    ).astype(word_type)
    pairs, offset = np.arange(len(longer)), 0
    vert_neg = np.full(len(pairs), above_first_row)
    vert_pos = ~vert_neg
    while (
        is_active := (distances[pairs] <= max_distance) & (n_columns[pairs] > offset)
    ).any():
        pairs = pairs[is_active]
        vert_pos = vert_pos[is_active]
        vert_neg = vert_neg[is_active]
        row_chars = row_windows[
            strings.starts[longer[pairs]] + offset - max_distance
        ].T.copy()
        column_chars = column_windows[strings.starts[shorter[pairs]] + offset].T.copy()
        diag_zero_masks = np.zeros(column_chars.shape, word_type)
        for bit in range(band_width):
            diag_zero_masks |= (
                row_chars[bit : bit + _COLUMNS_PER_STEP] == column_chars
            ).astype(word_type) << bit
        for diag_zero in diag_zero_masks:
            diag_zero |= (((diag_zero & vert_pos) + vert_pos) ^ vert_pos) | vert_neg
            diag_zero &= band_mask
            horiz_pos = vert_neg | ~(diag_zero | vert_pos)
            horiz_neg = vert_pos & diag_zero
            shifted_diag_zero = diag_zero >> 1
            vert_pos = horiz_neg | ~(shifted_diag_zero | horiz_pos)
            vert_neg = shifted_diag_zero & horiz_pos
        in_bounds = (
            np.arange(offset, offset + _COLUMNS_PER_STEP)[:, None] < n_columns[pairs]
        )
        distances[pairs] += (
            ((diag_zero_masks & last_diagonal[pairs]) == 0) & in_bounds
        ).sum(axis=0)
        offset += _COLUMNS_PER_STEP
    return distances.clip(max=max_distance + 1)


def edit_distances(
    strings: Strings, left: np.ndarray, right: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the Levenshtein distance of each string pair, capped at ``max_distance + 1``."""
    swap = strings.lengths[left] < strings.lengths[right]
    longer = np.where(swap, right, left)
    shorter = np.where(swap, left, right)
    distances = np.empty(len(left), np.int64)
    for start in range(0, len(left), _PAIRS_PER_STEP):
        batch = slice(start, start + _PAIRS_PER_STEP)
        distances[batch] = _banded_edit_distances(
            strings, longer[batch], shorter[batch], max_distance
        )
    return distances
