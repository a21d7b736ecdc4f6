"""Ragged arrays: variable-length rows stored in flat arrays, so that tasks can vectorize over a whole batch."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from the previous value. The first element is always True."""
    is_changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_changed[1:])
    return is_changed


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed.view(np.int64)


def find(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in ``sorted_keys``, or -1 if it is missing."""
    if len(sorted_keys) == 0:
        return np.full(len(keys), -1)
    indices = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == keys, indices, -1)


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Split ``values`` into rows of the given lengths."""
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of_lists(cls, rows: Sequence[Sequence], dtype: type) -> "Ragged":
        """Build a ragged array from nested Python lists."""
        values = np.array([value for row in rows for value in row], dtype)
        return cls.of_lengths(values, np.array([len(row) for row in rows], np.int64))

    @classmethod
    def interleaved(cls, parts: Sequence[tuple[np.ndarray, "Ragged"]]) -> "Ragged":
        """Combine ``(row_indices, ragged)`` pairs into one array, restoring the original row order."""
        values = np.concatenate([part.values for _, part in parts])
        lengths = np.concatenate([part.lengths for _, part in parts])
        return cls.of_lengths(values, lengths).take(
            np.argsort(np.concatenate([indices for indices, _ in parts]))
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def rows(self) -> list[np.ndarray]:
        """Return a view of each row."""
        offsets = self.offsets.tolist()
        return [self.values[start:end] for start, end in zip(offsets, offsets[1:])]

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select the rows at ``indices``, in the given order."""
        lengths = self.lengths[indices]
        return Ragged.of_lengths(
            self.values[concat_ranges(self.offsets[indices], lengths)], lengths
        )

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def expand(self, table: "Ragged") -> "Ragged":
        """Replace each value with the elements of the ``table`` row that it indexes."""
        gathered = table.take(self.values)
        return Ragged(gathered.values, gathered.offsets[self.offsets])

    def sums(self) -> np.ndarray:
        """Sum each row of integers or booleans."""
        return np.diff(lengths_to_offsets(self.values)[self.offsets])

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )
