"""String similarity metrics not built into Spark, implemented as Arrow UDFs over candidate pairs."""

import re
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from loreloom.functions.core import ColumnOrName
from loreloom.functions.text import WHITE_SPACE, coalesce_text

_WORD = re.compile(f"[^{WHITE_SPACE}]+")

# Limits for the vectorized path: the machine word size, and a length cap so one long text cannot stall the batch.
_MACHINE_BITS, _MAX_STEPS = 64, 2000


def code_points(text: str) -> np.ndarray:
    """Convert the text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def common_subsequence_length(left: str, right: str) -> int:
    """Compute the longest common subsequence (LCS) length with the bit-parallel method of Crochemore et al. (2001)."""
    shorter, longer = sorted((left, right), key=len)
    alphabet = "".join(set(shorter))
    bit_rows = np.packbits(
        code_points(alphabet)[:, None] == code_points(longer), axis=1, bitorder="little"
    )
    match_masks = {
        char: int.from_bytes(bits.tobytes(), "little")
        for char, bits in zip(alphabet, bit_rows)
    }
    full_mask = unmatched = (1 << len(longer)) - 1
    for char in shorter:
        matches = unmatched & match_masks[char]
        unmatched = (unmatched + matches) | (unmatched - matches)
    return len(longer) - (unmatched & full_mask).bit_count()


def common_subsequence_lengths(pairs: Sequence[tuple[str, str]]) -> np.ndarray:
    """Compute LCS lengths for a batch, vectorizing across pairs whose shorter text fits in a machine-word bitmask."""
    texts = [sorted(pair, key=len) for pair in pairs]
    widths, steps = np.array(
        [[len(shorter), len(longer)] for shorter, longer in texts]
    ).T
    can_batch = (widths < _MACHINE_BITS) & (steps <= _MAX_STEPS)
    lengths = np.array(
        [
            0 if batched else common_subsequence_length(*pair)
            for pair, batched in zip(texts, can_batch)
        ]
    )

    rows = np.flatnonzero(can_batch)[np.argsort(-steps[can_batch])]
    patterns = code_points(
        "".join(texts[row][0].ljust(_MACHINE_BITS) for row in rows)
    ).reshape(-1, _MACHINE_BITS)
    chars = code_points("".join(texts[row][1] for row in rows))
    offsets = np.cumsum(steps[rows]) - steps[rows]
    unmatched = np.full(len(rows), ~np.uint64(0))
    for step, num_active in enumerate(
        np.searchsorted(-steps[rows], -np.arange(steps[rows].max(initial=0)))
    ):
        is_match = patterns[:num_active] == chars[offsets[:num_active] + step, None]
        state = unmatched[:num_active]
        matches = state & np.packbits(is_match, bitorder="little").view("<u8")
        state[:] = (state + matches) | (state - matches)
    lengths[rows] = np.bitwise_count(
        ~unmatched & ((1 << widths[rows].astype(np.uint64)) - 1)
    )
    return lengths


def word_set_ratios(
    left_texts: Sequence[str], right_texts: Sequence[str]
) -> np.ndarray:
    """Compute the token set ratio of each text pair, from 0 to 1, ignoring word order and duplicates.

    Three strings are compared by LCS: the sorted intersection of the word sets, and that intersection followed by
    each side's set difference. They share a prefix, so only the differences need to be aligned.
    """
    shared_lengths, diff_pairs = [], []
    for left, right in zip(left_texts, right_texts):
        left_words = set(_WORD.findall(left))
        right_words = set(_WORD.findall(right))
        shared_lengths.append(len(" ".join(left_words & right_words)))
        diff_pairs.append(
            (
                " ".join(sorted(left_words - right_words)),
                " ".join(sorted(right_words - left_words)),
            )
        )

    shared_len = np.array(shared_lengths)
    diff_len = np.array([[len(left), len(right)] for left, right in diff_pairs])
    prefix_len = shared_len + (shared_len > 0)
    shared_score = shared_len / np.maximum(
        shared_len + prefix_len + diff_len.min(axis=1), 1
    )
    pair_score = (prefix_len + common_subsequence_lengths(diff_pairs)) / np.maximum(
        2 * prefix_len + diff_len.sum(axis=1), 1
    )
    return np.where(
        diff_len.min(axis=1) > 0,
        2 * np.maximum(shared_score, pair_score),
        shared_len > 0,
    )


def gestalt_ratio(left: str, right: str) -> float:
    """Compute the Ratcliff/Obershelp similarity: twice the number of matched characters divided by the total length.

    Matches the longest common substring first (ties go to the earliest in ``left``, then in ``right``), then repeats
    on the segments before and after it.
    """
    num_matched, stack = 0, [(left, right)]
    while stack:
        left_part, right_part = stack.pop()
        start = size = position = 0
        while position + size < len(left_part):
            if left_part[position : position + size + 1] in right_part:
                start, size = position, size + 1
            else:
                position += 1
        if size:
            before, _, after = right_part.partition(left_part[start : start + size])
            num_matched += size
            stack += [(left_part[:start], before), (left_part[start + size :], after)]
    return 2 * num_matched / (len(left) + len(right)) if left or right else 1.0


def _pairwise(
    score_fn: Callable[[list, list], Sequence[float]],
    left: ColumnOrName,
    right: ColumnOrName,
) -> Column:
    @F.arrow_udf("double")
    def compare(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        return pa.array(
            score_fn(left_texts.to_pylist(), right_texts.to_pylist()), pa.float64()
        )

    # Mark the UDF nondeterministic so the optimizer does not copy it into a filter and evaluate it twice.
    return compare.asNondeterministic()(left, right)


def gestalt_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute ``gestalt_ratio`` for two non-null text columns."""
    return _pairwise(
        lambda left_texts, right_texts: list(
            map(gestalt_ratio, left_texts, right_texts)
        ),
        left,
        right,
    )


def word_set_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute ``word_set_ratios`` for two text columns, treating null as empty.

    Duplicate pairs within a batch are scored only once.
    """

    def score_batch(left_texts: list[str], right_texts: list[str]) -> list[float]:
        distinct_pairs = set(zip(left_texts, right_texts))
        ratios = dict(
            zip(distinct_pairs, word_set_ratios(*zip(*distinct_pairs)).tolist())
        )
        return [ratios[pair] for pair in zip(left_texts, right_texts)]

    return _pairwise(score_batch, coalesce_text(left), coalesce_text(right))
