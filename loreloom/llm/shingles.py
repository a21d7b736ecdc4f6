"""Word shingle sets and MinHash LSH signatures for finding similar sets."""

import numpy as np
import pyarrow as pa

from loreloom.llm.arrays import Ragged, changes, mix64, concat_ranges
from loreloom.llm.texts import word_hashes

BANDS, _HASHES_PER_BAND = 8, 3
_ODD_FACTORS = mix64(np.arange(1, BANDS * _HASHES_PER_BAND + 1)) | 1


def hash_word_ngrams(words: Ragged, width: int) -> Ragged:
    """Hash every n-gram of ``width`` words in each row. Shorter rows produce one hash, and empty rows produce none."""
    padded = np.insert(words.values, np.repeat(words.offsets[1:], width - 1), 0)
    n_windows = max(len(padded) - width + 1, 0)
    hashes = padded[:n_windows].copy()
    for shift in range(1, width):
        hashes *= _ODD_FACTORS[0]
        hashes += padded[shift : shift + n_windows]
    ngram_counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    starts = words.offsets[:-1] + (width - 1) * np.arange(len(words))
    return Ragged.of_lengths(
        mix64(hashes[concat_ranges(starts, ngram_counts)]), ngram_counts
    )


def distinct_in_rows(rows: Ragged) -> Ragged:
    """Return the distinct values of each row in ascending order."""
    sorted_rows = Ragged(rows.values.copy(), rows.offsets)
    for row in sorted_rows.rows():
        row.sort()
    is_first_occurrence = changes(sorted_rows.values)
    is_first_occurrence[rows.offsets[:-1][rows.lengths > 0]] = True
    return sorted_rows.where(is_first_occurrence)


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the distinct shingles of each text as sorted 64-bit hashes."""
    return distinct_in_rows(hash_word_ngrams(word_hashes(texts), width))


def band_signatures(sets: Ragged) -> Ragged:
    """Return the MinHash LSH band hashes of each non-empty set.

    Two sets with Jaccard similarity ``s`` collide in a given band with probability ``s ** 3``.
    """
    is_nonempty = sets.lengths > 0
    starts = sets.offsets[:-1][is_nonempty]
    min_hashes = np.stack(
        [np.minimum.reduceat(sets.values * factor, starts) for factor in _ODD_FACTORS],
        axis=1,
    )
    return Ragged.of_lengths(
        mix64(min_hashes).reshape(-1, _HASHES_PER_BAND).sum(axis=1), is_nonempty * BANDS
    )
