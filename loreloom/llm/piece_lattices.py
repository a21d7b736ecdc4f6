"""Token lattices over words, with segmentation for SentencePiece unigram and BPE models.

The words are concatenated and indexed by a suffix array. A binary search for each piece finds the range of its
occurrences, and each occurrence becomes a lattice edge. Edges are sorted by position and relaxed from left to right.
"""

from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from loreloom.llm.arrays import Ragged, concat_ranges
from loreloom.llm.suffix_arrays import SEPARATOR, SuffixArray
from loreloom.llm.texts import to_ragged_bytes

# Relaxation is vectorized across words, one byte offset at a time, up to this depth. Deeper edges are rare and
# are processed one by one.
_MAX_VECTORIZED_DEPTH = 32
_PAIR_CACHE_SIZE = 2_000_003

# An out-of-vocabulary character scores this much below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0


def _group_edges_by_depth(
    words: Ragged, starts: np.ndarray, piece_ids: np.ndarray
) -> list[np.ndarray]:
    """Pack edges as ``start << 32 | piece_id`` and group them by byte offset (depth) within the word.

    The last group holds all edges at or beyond ``_MAX_VECTORIZED_DEPTH``.
    """
    depths = np.minimum(concat_ranges(0, words.lengths), _MAX_VECTORIZED_DEPTH).astype(
        np.uint8
    )[starts]
    counts = np.bincount(depths, minlength=_MAX_VECTORIZED_DEPTH + 1)
    return Ragged.of_lengths(
        (starts << 32 | piece_ids)[np.argsort(depths, kind="stable")], counts
    ).rows()


class Lattice:
    """Base lattice for a vocabulary of ``size`` ids. ``ids`` maps each piece that can match text to its id.

    Subclasses implement ``relax``, which takes ``SEPARATOR``-terminated words. For each position it returns the last
    piece id in the encoding of the word prefix, or -1 if the prefix is empty or no piece covers the preceding byte.
    """

    def __init__(self, ids: dict[str, int], scores: dict[str, float], size: int):
        self.ids = ids
        self.scores = scores
        self.size = size
        self.widths = np.zeros(size, np.int64)
        self.widths[list(ids.values())] = [len(piece.encode()) for piece in ids]

    def _match_only(self, pieces: list[str]) -> None:
        self.patterns = pa.array(pieces, pa.large_string())
        self.pattern_ids = np.array([self.ids[piece] for piece in pieces], np.int32)

    def _occurrences(self, words: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and piece id of every match."""
        patterns = to_ragged_bytes(self.patterns)
        matches = SuffixArray(words.values, int(patterns.lengths.max())).occurrences(
            patterns
        )
        return matches.values, np.repeat(self.pattern_ids, matches.lengths)


class UnigramLattice(Lattice):
    """Viterbi segmentation: select the highest-scoring path, breaking ties by the longest last piece.

    Every character also gets an unknown-token edge. These edges use four extra ids, one per UTF-8 byte length.
    """

    def __init__(self, ids: dict[str, int], scores: dict[str, float], size: int):
        super().__init__(ids, scores, size)
        self._match_only(list(ids))
        self.widths = np.append(self.widths, [1, 2, 3, 4])
        self.gains = np.full(len(self.widths), min(scores.values()) - _UNKNOWN_PENALTY)
        self.gains[self.pattern_ids] = [scores[piece] for piece in ids]

    def _unknown_edges(self, words: Ragged) -> tuple[np.ndarray, np.ndarray]:
        char_starts = np.flatnonzero(words.values & 0xC0 != 0x80)
        char_indices = np.flatnonzero(words.values[char_starts] != SEPARATOR)
        return (
            char_starts[char_indices],
            self.size - 1 + np.diff(char_starts)[char_indices],
        )

    def relax(self, words: Ragged) -> np.ndarray:
        """Return the last piece id on the best path to each position."""
        best_scores = np.full(len(words.values), -np.inf)
        best_ids = np.full(len(words.values), -1, np.int32)
        best_scores[words.offsets[:-1]] = 0
        edge_arrays = zip(self._occurrences(words), self._unknown_edges(words))
        *shallow_levels, deep_edges = _group_edges_by_depth(
            words, *map(np.concatenate, edge_arrays)
        )
        for level in shallow_levels:
            # A character's piece and its unknown edge end at the same position, so they need separate writes.
            is_unknown = level & 0xFFFFFFFF >= self.size
            for edges in (level[~is_unknown], level[is_unknown]):
                starts = edges >> 32
                piece_ids = edges & 0xFFFFFFFF
                ends = starts + self.widths[piece_ids]
                path_score = best_scores[starts] + self.gains[piece_ids]
                improved = np.flatnonzero(path_score > best_scores[ends])
                best_scores[ends[improved]], best_ids[ends[improved]] = (
                    path_score[improved],
                    piece_ids[improved],
                )
        for edge in map(int, np.sort(deep_edges)):
            start, piece_id = divmod(edge, 1 << 32)
            end = start + self.widths.item(piece_id)
            path_score = best_scores.item(start) + self.gains.item(piece_id)
            if path_score > best_scores.item(end):
                best_scores[end], best_ids[end] = path_score, piece_id
        return np.where(best_ids < self.size, best_ids, -1)


class MergeLattice(Lattice):
    """BPE segmentation: select the edge that is compatible with the piece selected at its start position.

    Two pieces are compatible if BPE encodes their concatenation as the same two pieces. A sequence is the model's
    encoding if and only if every adjacent pair is compatible (Berglund and van der Merwe, 2023).
    """

    def __init__(self, ids: dict[str, int], scores: dict[str, float], size: int):
        super().__init__(ids, scores, size)
        self.spellings = {piece_id: piece for piece, piece_id in ids.items()}
        self._tabulate_merges()

    def _merges(self, text: str) -> Iterator[tuple[list[str], float]]:
        """Yield the symbols of ``text`` before each merge with its score, then the final symbols with ``-inf``."""
        symbols = list(text)
        while True:
            scores = [
                self.scores.get(left + right, -np.inf)
                for left, right in pairwise(symbols)
            ]
            best_score = max(scores, default=-np.inf)
            yield symbols, best_score
            if best_score == -np.inf:
                return
            i = scores.index(best_score)
            symbols = [*symbols[:i], symbols[i] + symbols[i + 1], *symbols[i + 2 :]]

    def _tabulate_merges(self) -> None:
        """Precompute the first symbol, last symbol and score at each merge step of every reachable piece."""
        histories = {piece: list(self._merges(piece)) for piece in self.ids}
        reachable = {
            piece: steps
            for piece, steps in histories.items()
            if steps[-1][0] == [piece]
        }
        self._match_only(list(reachable))
        self.first_step = np.zeros(self.size, np.int64)
        self.first_step[self.pattern_ids[1:]] = np.cumsum(
            [len(steps) for steps in reachable.values()]
        )[:-1]
        rows = [
            (self.ids[syms[0]], self.ids[syms[-1]], score)
            for steps in reachable.values()
            for syms, score in steps
        ]
        self.step_first, self.step_last, self.step_score = map(np.array, zip(*rows))
        merge_scores = {
            self.ids[piece[:split]] * self.size + self.ids[piece[split:]]: score
            for piece, score in self.scores.items()
            for split in range(1, len(piece))
            if piece[:split] in self.ids and piece[split:] in self.ids
        }
        self.joins, self.join_scores = pd.Index(list(merge_scores)), np.array(
            [*merge_scores.values(), -np.inf]
        )

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay each pair's merges in score order and return True where no cross-boundary merge takes priority."""
        is_compatible = np.ones(len(left), bool)
        pairs = np.arange(len(left))
        left = self.first_step[left]
        right = self.first_step[right]
        while len(pairs):
            cross_score = self.join_scores[
                self.joins.get_indexer(
                    self.step_last[left] * self.size + self.step_first[right]
                )
            ]
            left_score = self.step_score[left]
            right_score = self.step_score[right]
            is_merged = (cross_score > left_score) & (cross_score >= right_score)
            is_compatible[pairs[is_merged]] = False
            active = ~is_merged & (np.maximum(left_score, right_score) > -np.inf)
            left_first = left_score >= right_score
            pairs = pairs[active]
            left = (left + left_first)[active]
            right = (right + ~left_first)[active]
        return is_compatible

    @cached_property
    def _verdicts(self) -> np.ndarray:
        """Per-task cache of recently checked pairs, with the compatibility flag in the lowest bit of each entry."""
        return np.full(_PAIR_CACHE_SIZE, -1)

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) * self.size + right
        entries = self._verdicts[pair_keys % _PAIR_CACHE_SIZE]
        cache_misses = np.flatnonzero(entries >> 1 != pair_keys)
        codes, keys = pd.factorize(pair_keys[cache_misses])
        self._verdicts[keys % _PAIR_CACHE_SIZE] = new_entries = (
            keys << 1 | self._replay(*np.divmod(keys, self.size))
        )
        entries[cache_misses] = new_entries[codes]
        return (entries & 1).astype(bool)

    def forget(self) -> None:
        """Clear the pair cache, which is too large to be worth serializing to tasks."""
        vars(self).pop("_verdicts", None)

    def relax(self, words: Ragged) -> np.ndarray:
        """Return the last piece id in the BPE encoding of each word prefix."""
        widths = self.widths
        last_ids = np.full(len(words.values), -1, np.int32)
        *shallow_levels, deep_edges = _group_edges_by_depth(
            words, *self._occurrences(words)
        )
        for edges in shallow_levels:
            starts = edges >> 32
            piece_ids = edges & 0xFFFFFFFF
            previous = last_ids[starts]
            selected = np.flatnonzero(
                (previous < 0) | self._stay_apart(np.maximum(previous, 0), piece_ids)
            )
            last_ids[starts[selected] + widths[piece_ids[selected]]] = piece_ids[
                selected
            ]

        @lru_cache(1 << 16)
        def is_compatible(*pair: int) -> bool:
            symbols = [self.spellings[symbol_id] for symbol_id in pair]
            return list(self._merges("".join(symbols)))[-1][0] == symbols

        for edge in map(int, np.sort(deep_edges)):
            start, piece_id = divmod(edge, 1 << 32)
            if (previous := last_ids.item(start)) < 0 or is_compatible(
                previous, piece_id
            ):
                last_ids[start + widths[piece_id]] = piece_id
        return last_ids
