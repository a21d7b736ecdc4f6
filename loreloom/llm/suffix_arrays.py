"""Suffix array over separator-terminated words for vectorized multi-pattern search."""

import numpy as np

from loreloom.llm.arrays import Ragged, changes, concat_ranges
from loreloom.llm.texts import eight_byte_windows

# Terminates every word. This byte never occurs in UTF-8, so no pattern can contain it.
SEPARATOR = 0xFF

_UNUSED_BYTES = np.array(
    [(1 << 8 * (8 - n_used)) - 1 for n_used in range(9)], np.uint64
)


class SuffixArray:
    """Suffix array of ``data``, sorted in eight-byte blocks up to each suffix's separator or ``depth`` bytes."""

    def __init__(self, data: np.ndarray, depth: int):
        self.blocks = eight_byte_windows(data, ">u8").astype(np.uint64)
        self.order = np.argsort(self.blocks[:-1])
        word_lengths = np.diff(np.flatnonzero(data == SEPARATOR), prepend=-1)
        bytes_to_separator = -concat_ranges(1 - word_lengths, word_lengths)
        ranks = np.arange(len(data))
        bucket_ids = np.zeros(len(data), np.int64)
        for offset in range(8, depth, 8):
            active = bytes_to_separator[self.order[ranks]] >= offset
            ranks = ranks[active]
            suffixes = self.order[ranks]
            bucket_ids = np.cumsum(
                changes(bucket_ids[active])
                | changes(self.blocks[suffixes + (offset - 8)])
            )
            block_order = np.argsort(self.blocks[suffixes + offset])
            bucket_order = (
                np.sort(bucket_ids[block_order] << 32 | np.arange(len(ranks)))
                & 0xFFFFFFFF
            )
            self.order[ranks] = suffixes[block_order[bucket_order]]

    def occurrences(self, patterns: Ragged) -> Ragged:
        """Return the match positions of each pattern. Patterns must be non-empty and at most ``depth`` bytes long."""
        blocks = eight_byte_windows(patterns.values, ">u8")
        lengths = patterns.lengths
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), len(self.order))
        for offset in range(0, lengths.max(), 8):
            rows = np.flatnonzero((lengths > offset) & (low < high))
            block = blocks[patterns.offsets[rows] + offset]
            mask = _UNUSED_BYTES[np.minimum(lengths[rows] - offset, 8)]
            low[rows] = self._first_from(block & ~mask, offset, low[rows], high[rows])
            high[rows] = self._first_from(
                (block | mask) + 1, offset, low[rows], high[rows]
            )
        return Ragged.of_lengths(self.order[concat_ranges(low, high - low)], high - low)

    def _first_from(
        self, targets: np.ndarray, offset: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Binary search each range for the first suffix whose block at byte ``offset`` is at least its target."""
        while len(rows := np.flatnonzero(low < high)):
            middle = (low[rows] + high[rows]) >> 1
            is_below = self.blocks[self.order[middle] + offset] < targets[rows]
            low[rows[is_below]], high[rows[~is_below]] = (
                middle[is_below] + 1,
                middle[~is_below],
            )
        return low
