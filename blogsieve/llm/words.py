"""Words as runs between ASCII white space, in SQL and as hashes of a whole Arrow batch."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from blogsieve.functions.columns import ASCII_SPACE, ColumnOrName
from blogsieve.llm.arrays import chain, counts_to_offsets, ranges

# Keeps the first 0 to 8 bytes of a little-endian 64-bit value.
BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def split_words(text: ColumnOrName) -> Column:
    """The words of a text. Looking for fixed characters is far faster than for a pattern."""
    for space in ASCII_SPACE.replace(" ", ""):
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def _is_not_space(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


class Words(NamedTuple):
    """The words of several texts as ranges of their UTF-8 bytes, with A-Z in lower case."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        in_word: Callable[[np.ndarray], np.ndarray] = _is_not_space,
    ) -> "Words":
        """Split the texts into runs of the bytes that ``in_word`` marks. Null has no words."""
        texts = texts.cast(pa.large_string()).fill_null("")
        # The padding keeps texts apart, and lets eight bytes be read at the end of any word.
        padding, nothing = (pa.scalar(value, texts.type) for value in (" " * 8, ""))
        padded = pc.binary_join_element_wise(texts, padding, nothing)
        # This needs the fresh array: of a slice that was cast, Arrow would lower the wrong bytes.
        _, offsets, data = pc.ascii_lower(padded).buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
        data = np.frombuffer(data, np.uint8, offsets[-1])
        edges = np.flatnonzero(np.diff(in_word(data), prepend=False))
        starts = edges[::2].copy()
        counts = np.diff(np.searchsorted(starts, offsets))
        return cls(data, offsets, starts, edges[1::2] - starts, counts)

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        unaligned = np.ndarray(
            max(len(self.data) - 7, 0), "<u8", self.data, strides=(1,)
        )
        return unaligned[starts] & BYTE_MASKS[np.minimum(lengths, 8)]

    def heads(self) -> np.ndarray:
        """The first eight bytes of each word as a number."""
        return self._read(self.starts, self.lengths)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word."""
        hashes = chain(self.lengths, self.heads())
        long = np.flatnonzero(self.lengths > 8)
        further = (self.lengths[long] - 1) // 8
        word = np.repeat(long, further)
        skipped = 8 * ranges(1, further)
        pieces = self._read(self.starts[word] + skipped, self.lengths[word] - skipped)
        tails = np.add.reduceat(chain(skipped, pieces), counts_to_offsets(further)[:-1])
        hashes[long] = chain(hashes[long], tails)
        return hashes
