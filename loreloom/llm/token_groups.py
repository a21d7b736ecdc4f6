"""Groups of similar documents, stored as the union of their tokens plus a document-by-token bit matrix."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from loreloom.llm.arrays import Ragged, find

GROUP_TYPE = "struct<doc_ids: array<long>, sizes: array<long>, tokens: array<long>, bits: binary>"

_COLUMN_BATCH_SIZE = 1 << 14


def min_overlap(sizes: np.ndarray, threshold_pct: int) -> np.ndarray:
    """Return the minimum number of tokens each set must share with another to meet the Jaccard threshold."""
    return -(-sizes * threshold_pct // 100)


def _overlaps(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, left.shape[1], _COLUMN_BATCH_SIZE):
        left_batch, right_batch = (
            side[:, start : start + _COLUMN_BATCH_SIZE].astype(np.float32)
            for side in (left, right)
        )
        overlaps += (left_batch @ right_batch.T).astype(np.int64)
    return overlaps


def _meets_jaccard_threshold(
    overlaps: np.ndarray,
    left_sizes: np.ndarray,
    right_sizes: np.ndarray,
    threshold_pct: int,
) -> np.ndarray:
    return 100 * overlaps >= threshold_pct * (
        np.add.outer(left_sizes, right_sizes) - overlaps
    )


@dataclass(frozen=True)
class Group:
    """Bit-packed token sets of similar documents.

    ``tokens`` is the sorted union of the sets. Row ``i`` of ``bits`` marks the ``sizes[i]`` tokens of ``doc_ids[i]``.
    """

    doc_ids: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    bits: bytes

    @classmethod
    def of(cls, doc_ids: np.ndarray, token_sets: Ragged) -> "Group":
        """Build a group from token sets, all of which must be non-empty."""
        tokens, columns = np.unique(token_sets.values, return_inverse=True)
        has_token = np.zeros((len(token_sets), len(tokens)), bool)
        has_token[token_sets.owners, columns] = True
        return cls(
            doc_ids,
            token_sets.lengths,
            tokens,
            np.packbits(has_token, axis=1).tobytes(),
        )

    @classmethod
    def read(cls, column: pa.StructArray) -> Iterator["Group"]:
        """Deserialize the groups in a ``GROUP_TYPE`` column."""
        for row in column:
            yield cls(
                *(
                    row[name].values.to_numpy()
                    for name in ("doc_ids", "sizes", "tokens")
                ),
                row["bits"].as_py(),
            )

    def open(self) -> np.ndarray:
        """Unpack ``bits`` into a boolean document-by-token matrix."""
        packed_rows = np.frombuffer(self.bits, np.uint8).reshape(len(self.doc_ids), -1)
        return np.unpackbits(packed_rows, axis=1, count=len(self.tokens)).view(bool)

    def inner_links(self, threshold_pct: int) -> np.ndarray:
        """Return the adjacency matrix of member pairs that meet the Jaccard threshold, including self-loops."""
        has_token = self.open()
        shared = has_token[:, has_token.sum(axis=0) > 1]
        return _meets_jaccard_threshold(
            _overlaps(shared, shared), self.sizes, self.sizes, threshold_pct
        ) | np.eye(len(has_token), dtype=bool)

    def links_with(self, other: "Group", threshold_pct: int) -> np.ndarray:
        """Return a boolean matrix of the pairs between this group and ``other`` that meet the Jaccard threshold.

        Overlap with a group's token union is an upper bound on overlap with any of its documents, so ``other`` is
        unpacked and compared only for members whose overlap with its union is large enough.
        """
        links = np.zeros((len(self.doc_ids), len(other.doc_ids)), bool)
        other_indices = find(other.tokens, self.tokens)
        shared = self.open()[:, other_indices >= 0]
        is_candidate = shared.sum(axis=1) >= min_overlap(self.sizes, threshold_pct)
        if is_candidate.any():
            overlaps = _overlaps(
                shared[is_candidate], other.open()[:, other_indices[other_indices >= 0]]
            )
            links[is_candidate] = _meets_jaccard_threshold(
                overlaps, self.sizes[is_candidate], other.sizes, threshold_pct
            )
        return links

    def components(self, threshold_pct: int) -> Iterator[np.ndarray]:
        """Yield the row indices of each connected component, with edges from ``inner_links`` and equal ids."""
        adjacency = self.inner_links(threshold_pct) | np.equal.outer(
            self.doc_ids, self.doc_ids
        )
        unvisited = np.ones(len(adjacency), bool)
        while unvisited.any():
            component = adjacency[unvisited.argmax()]
            while (
                expanded := adjacency[component].any(axis=0)
            ).sum() > component.sum():
                component = expanded
            unvisited &= ~component
            yield np.flatnonzero(component)

    def prefixes(
        self, shared_tokens: np.ndarray, threshold_pct: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the ``shared_tokens`` in any member's long prefix and in any member's short prefix.

        The tokens must follow a global ordering, with unshared tokens ranked first. For two similar sets, the first
        common token is in the long prefix of the larger and the short prefix of the smaller (Xiao et al., 2008).
        """
        in_long_prefix, in_short_prefix = np.zeros((2, len(shared_tokens)), bool)
        for size, has_token in zip(
            self.sizes, self.open()[:, np.searchsorted(self.tokens, shared_tokens)]
        ):
            reversed_indices = np.flatnonzero(has_token)[::-1]
            in_long_prefix[reversed_indices[min_overlap(size, threshold_pct) - 1 :]] = (
                True
            )
            in_short_prefix[
                reversed_indices[
                    -(-2 * threshold_pct * size // (100 + threshold_pct)) - 1 :
                ]
            ] = True
        return in_long_prefix, in_short_prefix
