"""Line-level text features: length, character classes and repetition."""

import string
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from loreloom.llm.arrays import Ragged, changes, mix64, concat_ranges
from loreloom.llm.texts import (
    byte_lookup_table,
    hash_spans,
    translate,
    to_ragged_bytes,
    words,
)

# Bytes outside these classes, such as lowercase letters and spaces, are not counted.
_CHAR_CLASSES = [
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
]
_BYTE_TO_CLASS = sum(
    class_id * byte_lookup_table(chars.encode())
    for class_id, chars in enumerate(_CHAR_CLASSES, 1)
).astype(np.uint8)
_ENDS_SENTENCE = byte_lookup_table(b'.!?"')

N_FEATURES = 5 + 2 * (len(_CHAR_CLASSES) + 5)


class Lines(NamedTuple):
    """Source row index, line number, byte length and feature vector for each line that contains a word."""

    rows: np.ndarray
    numbers: np.ndarray
    lengths: np.ndarray
    features: np.ndarray


def _is_duplicate(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    return pd.Index(hashes + group_ids).duplicated()


def extract_line_features(texts: pa.Array) -> Lines:
    """Extract features for each line of ``texts`` that contains a word."""
    text_bytes = to_ragged_bytes(texts)
    word_spans = words(text_bytes)
    data = text_bytes.values
    word_lengths = word_spans.ends - word_spans.starts
    hashes = hash_spans(data, word_spans.starts, word_spans.ends)
    line_breaks = np.searchsorted(word_spans.starts, np.flatnonzero(data == 0x0A))
    lines = Ragged(hashes, np.union1d(line_breaks, word_spans.offsets))
    starts = word_spans.starts[lines.offsets[:-1]]
    ends = word_spans.ends[lines.offsets[1:] - 1]
    word_rows = Ragged(hashes, word_spans.offsets).owners
    rows = word_rows[lines.offsets[:-1]]
    lengths = ends - starts

    class_ids = translate(data, _BYTE_TO_CLASS)
    positions = np.flatnonzero(class_ids > 0)
    flat_indices = (
        (np.searchsorted(starts, positions, "right") - 1) * len(_CHAR_CLASSES)
        + class_ids[positions]
        - 1
    )
    class_counts = np.bincount(
        flat_indices, minlength=len(lines) * len(_CHAR_CLASSES)
    ).reshape(-1, len(_CHAR_CLASSES))

    def average_by_line(values: np.ndarray) -> np.ndarray:
        return Ragged(values, lines.offsets).sums() / lines.lengths

    def lag(values: np.ndarray) -> np.ndarray:
        return np.where(changes(word_rows), 0, np.roll(values, 1))

    trigram_hashes = hashes + mix64(lag(hashes + mix64(lag(hashes))))
    word_flags = [
        word_lengths == 1,
        (word_lengths == 2) | (word_lengths == 3),
        hashes == lag(hashes),
        _is_duplicate(hashes, lines.owners),
        _is_duplicate(trigram_hashes, word_rows),
    ]
    ratios = np.column_stack(
        [class_counts / lengths[:, None], *map(average_by_line, word_flags)]
    ).astype(np.float32)
    line_stats = [
        np.log(lengths),
        np.log(average_by_line(word_lengths)),
        1 / lines.lengths,
        _ENDS_SENTENCE[data[ends - 1]],
        _is_duplicate(lines.sums(), rows),
    ]
    line_numbers = concat_ranges(0, np.bincount(rows, minlength=len(texts)))
    return Lines(
        rows,
        line_numbers,
        lengths,
        np.hstack([np.array(line_stats, np.float32).T, ratios, np.sqrt(ratios)]),
    )
