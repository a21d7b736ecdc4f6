"""Noisy-channel decoding of words obfuscated by leetspeak, letter spacing or repeated characters.

Each character can decode to itself or to a letter it resembles, or be deleted if it repeats the previous character or
separates single letters. These candidates form a lattice, and the Viterbi algorithm finds the most likely path under
the channel costs and a character 4-gram model trained on the corpus's words. Most words are unambiguous; only the rest
are decoded, after deduplication within each slice.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loreloom.functions.core import ColumnOrName
from loreloom.llm.arrays import Ragged, changes, concat_ranges
from loreloom.llm.texts import (
    to_binary_array,
    byte_lookup_table,
    runs,
    iter_slices,
    apply_text_udf,
    translate,
    to_ragged_bytes,
)

# Candidate letters for each leetspeak digit or symbol.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
}
SPACERS = " .-_*"

# Channel costs in nats: keep a leetspeak character, substitute a letter, delete a repeat, delete a spacer.
_AS_SIGN = 4.0
_AS_LETTER = 3.0
_AS_REPEAT = 2.5
_AS_SPACER = 0.5

# Lattices are decoded in lockstep, one character per step, so longer spans are split into chunks of this length.
_MAX_LATTICE_LENGTH = 64

# The model has 32 symbols: 0 for end of word, then a-z, then five buckets for the bytes of non-ASCII letters.
_BITS, _ORDER = 5, 4
_HISTORY_MASK = (1 << _BITS * (_ORDER - 1)) - 1
_SYMBOLS = np.array(
    [
        27 + byte % 5 if byte > 127 else string.ascii_lowercase.find(chr(byte)) + 1
        for byte in range(256)
    ]
)
_IS_LATIN, _IS_LOOK_ALIKE, _IS_SPACER = (
    byte_lookup_table("".join(chars).encode())
    for chars in (string.ascii_lowercase, LEET_SUBSTITUTIONS, SPACERS)
)

# UTF-8 lead bytes and sequence lengths for the blocks of symbols, punctuation and emoji, which are not letters.
_SIGN_BLOCKS = {0xC2: 2, 0xE2: 3, 0xF0: 4}


def _build_channel_model() -> tuple[np.ndarray, np.ndarray]:
    """Return four candidates per byte and their costs: the byte itself, up to two letters, and deletion (0)."""
    candidates = np.zeros((256, 4), np.uint8)
    costs = np.full((256, 4), np.inf)
    candidates[:, 0], costs[:, 0] = np.arange(256), _IS_LOOK_ALIKE * _AS_SIGN
    for char, letters in LEET_SUBSTITUTIONS.items():
        for index, letter in enumerate(letters, 1):
            candidates[ord(char), index], costs[ord(char), index] = (
                ord(letter),
                _AS_LETTER,
            )
    costs[_IS_SPACER, -1] = _AS_SPACER
    return candidates, costs


_READINGS, _READING_COSTS = _build_channel_model()


def letter_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that belong to letters in lowercase text."""
    is_letter = translate(data, _SYMBOLS > 0)
    for lead_byte, length in _SIGN_BLOCKS.items():
        is_letter.put(
            np.flatnonzero(data == lead_byte)[:, None] + np.arange(length),
            False,
            mode="clip",
        )
    return is_letter


def _lowercase_and_terminate(texts: pa.Array) -> Ragged:
    """Lowercase each text and append a newline, so that words and lattices never cross text boundaries."""
    text = to_ragged_bytes(pc.utf8_lower(texts))
    return Ragged.of_lengths(
        np.insert(text.values, text.offsets[1:], 0x0A), text.lengths + 1
    )


def _find_ambiguous_spans(text: Ragged) -> Ragged:
    """Return the byte positions of words with leetspeak next to a letter, a tripled letter, or spaced-out letters."""
    data = text.values
    is_latin = translate(data, _IS_LATIN)
    is_look_alike = translate(data, _IS_LOOK_ALIKE)
    is_word_char = letter_mask(data) | is_look_alike
    is_isolated = is_word_char & ~np.roll(is_word_char, 1) & ~np.roll(is_word_char, -1)
    is_spacer = (
        translate(data, _IS_SPACER) & np.roll(is_isolated, 1) & np.roll(is_isolated, -1)
    )
    is_spacer &= np.roll(is_spacer, 2) | np.roll(is_spacer, -2)
    is_repeat = is_latin & (data == np.roll(data, 1))
    has_adjacent_letter = np.roll(is_latin, 1) | np.roll(is_latin, -1)
    is_ambiguous = ((is_look_alike | is_spacer) & has_adjacent_letter) | (
        is_repeat & np.roll(is_repeat, 1)
    )
    words = runs(is_word_char | is_spacer, text.offsets)
    word_indices = np.unique(
        np.searchsorted(words.ends, np.flatnonzero(is_ambiguous), "right")
    )
    starts = words.starts[word_indices]
    lengths = (words.ends - words.starts)[word_indices]
    chunk_starts = np.flatnonzero(concat_ranges(0, lengths) % _MAX_LATTICE_LENGTH == 0)
    return Ragged(
        concat_ranges(starts, lengths), np.append(chunk_starts, lengths.sum())
    )


@dataclass(frozen=True)
class Deobfuscator:
    """Noisy-channel decoder backed by a character n-gram model.

    ``costs[history, symbol]`` is the negative log-probability in nats. Each word starts with history 0.
    """

    costs: np.ndarray

    def restore(self, text: ColumnOrName) -> Column:
        """Lowercase the text and restore its obfuscated words. Null becomes an empty string."""
        return apply_text_udf(
            lambda texts: to_binary_array(self.restored(texts)).cast(pa.string()),
            "string",
            text,
        )

    def restored(self, texts: pa.Array) -> Ragged:
        """Return the deobfuscated texts as a ragged byte array."""
        text = _lowercase_and_terminate(texts)
        positions = _find_ambiguous_spans(text)
        spans = to_binary_array(
            Ragged(text.values[positions.values], positions.offsets)
        ).dictionary_encode()
        decoded = (
            self._decode(to_ragged_bytes(spans.dictionary))
            .take(spans.indices.to_numpy())
            .values
        )
        text.values[positions.values] = decoded
        dropped = np.union1d(positions.values[decoded == 0], text.offsets[1:] - 1)
        return Ragged(
            np.delete(text.values, dropped),
            text.offsets - np.searchsorted(dropped, text.offsets),
        )

    def _decode(self, spans: Ragged) -> Ragged:
        """Viterbi-decode each span, keeping the lowest-cost path per lattice and history. Deleted bytes decode to 0."""
        data, lengths = spans.values, spans.lengths
        lattice = np.arange(len(spans))
        history = np.zeros(len(spans), np.int64)
        cost = np.zeros(len(spans))
        backpointers, active = [], lattice
        while len(active):
            pos = spans.offsets[lattice[active]] + len(backpointers)
            channel_costs = _READING_COSTS[data[pos]]
            if backpointers:
                channel_costs[(data[pos] == data[pos - 1]) & (data[pos] < 128), -1] = (
                    _AS_REPEAT
                )
            path, choice = np.nonzero(np.isfinite(channel_costs))
            parent, pos, candidate = (
                active[path],
                pos[path],
                _READINGS[data[pos[path]], choice],
            )
            lattice = lattice[parent]
            context = history[parent]
            symbol = _SYMBOLS[candidate]
            cost = (
                cost[parent]
                + channel_costs[path, choice]
                + (candidate > 0) * self.costs[context, symbol]
            )
            history = np.where(
                candidate > 0,
                (symbol > 0) * ((context << _BITS | symbol) & _HISTORY_MASK),
                context,
            )
            is_final = lengths[lattice] == len(backpointers) + 1
            cost += is_final * self.costs[history, 0]
            state = lattice * (_HISTORY_MASK + 1) + history * ~is_final
            order = np.lexsort((cost, state))
            best = order[changes(state[order])]
            lattice = lattice[best]
            history = history[best]
            cost = cost[best]
            active = np.flatnonzero(~is_final[best])
            backpointers.append(
                (
                    parent[best],
                    pos[best],
                    candidate[best],
                    np.flatnonzero(is_final[best]),
                )
            )

        decoded = np.zeros(len(data), np.uint8)
        paths = active
        for parent, pos, candidate, finished in reversed(backpointers):
            paths = np.concatenate([paths, finished])
            decoded[pos[paths]] = candidate[paths]
            paths = parent[paths]
        return Ragged(decoded, spans.offsets)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << _BITS * _ORDER, np.int64)
    for batch in batches:
        for _, texts in iter_slices(batch["text"]):
            data = _lowercase_and_terminate(texts).values
            symbols = translate(data, _SYMBOLS.astype(np.uint8)) * letter_mask(data)
            ngrams = symbols.astype(np.int32)
            prev_symbols = np.roll(symbols, 1)
            for lag in range(1, _ORDER):
                ngrams |= prev_symbols.astype(np.int32) << _BITS * lag
                prev_symbols = np.roll(symbols, lag + 1) * (prev_symbols > 0)
            counts += np.bincount(ngrams, minlength=len(counts))
    observed = np.flatnonzero(counts[1:]) + 1
    yield pa.record_batch({"gram": observed, "count": counts[observed]})


def fit_deobfuscator(docs: DataFrame) -> Deobfuscator:
    """Fit the character model on ``text`` with Witten-Bell smoothing. It has 32^4 entries regardless of corpus size."""
    texts = docs.select(F.make_valid_utf8("text").alias("text"))
    partial_counts = texts.mapInArrow(_count_ngrams, "gram long, count long")
    totals = partial_counts.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros((1 << _BITS,) * _ORDER)
    counts.put(totals["gram"].to_numpy(), totals["count"].to_numpy())
    probs = np.full(1 << _BITS, 0.5**_BITS)
    for n_marginalized in reversed(range(_ORDER)):
        ngram_counts = counts.sum(axis=tuple(range(n_marginalized)))
        n_types = np.maximum(np.count_nonzero(ngram_counts, axis=-1, keepdims=True), 1)
        probs = (ngram_counts + n_types * probs) / (
            ngram_counts.sum(axis=-1, keepdims=True) + n_types
        )
    costs = -np.log(probs).astype(np.float32).reshape(-1, 1 << _BITS)
    costs[0, 0] = 0
    return Deobfuscator(costs)
