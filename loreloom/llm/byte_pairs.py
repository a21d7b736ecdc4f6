"""Byte-pair encoding (BPE) token counts and ids, with a fast path for pre-tokens that encode to a single token.

A vocabulary entry does not always encode to its own token, because other merges may apply first. Every entry is
therefore encoded once at load time, and those that yield a single token are cached. Pre-tokens found in that cache skip
merging. Only the rest are merged, after deduplication within each slice.
"""

import json
import re
import string
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loreloom.llm.arrays import Ragged, lengths_to_offsets
from loreloom.llm.texts import (
    byte_lookup_table,
    dictionary_encode_parts,
    apply_text_udf,
    translate,
    to_ragged_bytes,
)

# Slices are large because the cost scales with the number of distinct words per slice.
SLICE_BYTES = 8 << 20

# Vectorized merging takes one pass per byte of the longest pre-token. Longer ones are merged individually with a heap.
_MAX_VECTORIZED_LENGTH = 64

# Supported tokenizers use either byte-level pre-tokenization or these normalizers followed by this regex split.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_LATIN_WORD = "[A-Za-zÀ-ÖØ-öø-ÿ]+"

# Vocabularies map printable bytes to themselves and the remaining bytes, in order, to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = {
    byte: 0x100 + index for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}
_UNICODE_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_UNICODE.items()}


def _bytes_to_unicode(data: bytes) -> str:
    return data.decode("latin-1").translate(_BYTE_TO_UNICODE)


def _unicode_to_bytes(token: str) -> bytes:
    return token.translate(_UNICODE_TO_BYTE).encode("latin-1")


def _is_word_tokenizer(spec: dict) -> bool:
    """Return True for BPE over lowercase words and False for plain byte-level BPE. Raise ValueError otherwise."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    *leading, last = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    by_words = (
        leading == [_WORD_SPLIT]
        and (spec["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
    )
    by_bytes = not leading and spec["normalizer"] is None
    is_byte_level = last.get("type") == "ByteLevel" and not last["add_prefix_space"]
    unsupported = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    unsupported += [
        token[name]
        for token in spec["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    unsupported += [token["normalized"] and by_words for token in spec["added_tokens"]]
    is_supported = (
        by_bytes if last.get("use_regex", True) else by_words
    ) and is_byte_level
    if model["type"] != "BPE" or not is_supported or any(unsupported):
        raise ValueError(
            "only plain byte-level BPE and BPE over lower-case words are supported"
        )
    return by_words


class BytePairEncoder:
    """BPE encoder matching ``tokenizers`` for the file at ``path``, without inserted tokens, padding or truncation."""

    def __init__(self, path: str):
        spec_json = Path(path).read_text("utf-8")
        spec = json.loads(spec_json)
        self.by_words = _is_word_tokenizer(spec)
        self.tokenizer = Tokenizer.from_str(spec_json)
        vocabulary = spec["model"]["vocab"]
        word_suffix = spec["model"]["end_of_word_suffix"] or ""
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in spec["model"]["merges"]
        ]
        self.pairs = pd.Index(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in merges],
            dtype=np.int64,
        )
        self.products = np.array(
            [vocabulary[left + right] for left, right in merges], np.int32
        )
        self.inner_ids, self.final_ids = (
            np.array(
                [
                    vocabulary[_bytes_to_unicode(bytes([byte])) + suffix]
                    for byte in range(256)
                ],
                np.int32,
            )
            for suffix in ("", word_suffix)
        )

        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self.special_bytes = byte_lookup_table("".join(special_tokens).encode())
        self.special_starts = byte_lookup_table(
            bytes(content.encode()[0] for content in special_tokens)
        )
        longest_first = "|".join(
            map(re.escape, sorted(special_tokens, key=len, reverse=True))
        )
        self.special_pattern = re.compile(f"({longest_first or '(?!)'})")
        entries = [
            entry
            for entry in vocabulary
            if entry.endswith(word_suffix) and entry not in special_tokens
        ]
        token_cache = self._prove_whole(
            [_unicode_to_bytes(entry.removesuffix(word_suffix)) for entry in entries]
        )
        token_cache |= {
            content.encode(): token_id for content, token_id in special_tokens.items()
        }
        self.whole_tokens = pa.array(list(token_cache), pa.large_binary())
        self.whole_ids = np.array(list(token_cache.values()), np.int32)

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        part_ids, parts = self._encode_parts(texts)
        return parts.expand(part_ids)

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text."""
        part_ids, parts = self._encode_parts(texts)
        return pa.array(Ragged(part_ids.lengths[parts.values], parts.offsets).sums())

    def _prove_whole(self, entries: list[bytes]) -> dict[bytes, int]:
        merged = self._merge(to_ragged_bytes(pa.array(entries, pa.large_binary())))
        return {
            entry: int(ids[0])
            for entry, ids in zip(entries, merged.rows())
            if len(ids) == 1
        }

    def _encode_parts(self, texts: pa.Array) -> tuple[Ragged, Ragged]:
        text_bytes = to_ragged_bytes(texts)
        distinct_parts, parts = dictionary_encode_parts(
            text_bytes, self._sure_borders(text_bytes.values)
        )
        pre_tokens, pre_token_indices = self._pre_tokenize(
            distinct_parts.cast(pa.large_string())
        )
        return pre_token_indices.expand(self._encode_pre_tokens(pre_tokens)), parts

    def _sure_borders(self, data: np.ndarray) -> np.ndarray:
        """Mark bytes that always start a pre-token: the last whitespace of a run, and punctuation after a letter."""
        non_special = ~self.special_bytes
        is_space = byte_lookup_table(b" \n") & non_special
        is_letter = byte_lookup_table(string.ascii_letters.encode())
        is_punctuation = (
            byte_lookup_table(string.punctuation.replace("'", "").encode())
            & non_special
        )
        # Non-ASCII whitespace starts with one of the UTF-8 lead bytes C2, E1, E2 or E3.
        starts_non_space = byte_lookup_table(
            bytes([*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)])
        )
        is_boundary = np.zeros(len(data), bool)
        is_boundary[:-1] = translate(data[:-1], is_space) & translate(
            data[1:], starts_non_space & ~self.special_starts
        )
        is_boundary[1:] |= translate(data[:-1], is_letter) & translate(
            data[1:], is_punctuation
        )
        return is_boundary

    def _pre_tokenize(self, parts: pa.Array) -> tuple[pa.Array, Ragged]:
        """Return the pre-tokens as bytes and the pre-token indices of each part.

        A Latin word is a single pre-token; all other parts are split by the tokenizer.
        """
        is_word = pc.match_substring_regex(
            parts, f"^[ \n]?{_LATIN_WORD}$" if self.by_words else f"^ ?{_LATIN_WORD}$"
        )
        is_word = is_word.to_numpy(zero_copy_only=False)
        words = parts.filter(is_word)
        if self.by_words:
            words = pc.utf8_lower(pc.ascii_ltrim_whitespace(words))
        others = pa.array(
            [self._split(part) for part in parts.filter(~is_word).to_pylist()],
            pa.list_(pa.binary()),
        )
        pre_tokens = pa.concat_arrays(
            [words.cast(pa.large_binary()), others.flatten().cast(pa.large_binary())]
        )
        lengths = np.concatenate(
            [np.ones(len(words), np.int64), others.value_lengths().to_numpy()]
        )
        indices = Ragged.of_lengths(np.arange(len(pre_tokens)), lengths)
        return pre_tokens, Ragged.interleaved(
            [(np.argsort(~is_word, kind="stable"), indices)]
        )

    def _split(self, part: str) -> list[bytes]:
        pieces = []
        for index, segment in enumerate(self.special_pattern.split(part)):
            if index % 2:
                pieces.append(segment.encode())
            else:
                text = (
                    self.tokenizer.normalizer.normalize_str(segment)
                    if self.by_words
                    else segment
                )
                pieces += [
                    _unicode_to_bytes(piece)
                    for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
                ]
        return pieces

    def _encode_pre_tokens(self, pre_tokens: pa.Array) -> Ragged:
        cache_indices = (
            pc.index_in(pre_tokens, self.whole_tokens).fill_null(-1).to_numpy()
        )
        data = to_ragged_bytes(pre_tokens)
        is_cached = cache_indices >= 0
        is_long = data.lengths > _MAX_VECTORIZED_LENGTH
        cached, short, long = map(
            np.flatnonzero, (is_cached, ~is_cached & ~is_long, ~is_cached & is_long)
        )
        long_tokens = [
            self.tokenizer.model.tokenize(_bytes_to_unicode(row.tobytes()))
            for row in data.take(long).rows()
        ]
        return Ragged.interleaved(
            [
                (
                    cached,
                    Ragged(
                        self.whole_ids[cache_indices[cached]],
                        np.arange(len(cached) + 1),
                    ),
                ),
                (short, self._merge(data.take(short))),
                (
                    long,
                    Ragged.of_lists(
                        [[token.id for token in tokens] for tokens in long_tokens],
                        np.int32,
                    ),
                ),
            ]
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or ``len(self.pairs)`` if it has no merge rule."""
        ranks = self.pairs.get_indexer(left.astype(np.int64) << 32 | right)
        return np.where(ranks < 0, len(self.pairs), ranks).astype(np.int32)

    def _merge(self, data: Ragged) -> Ragged:
        """Apply BPE merges to all rows at once.

        Each pass merges the lowest-rank pair of every active row, taking the leftmost on ties. While merging, each row
        is terminated by a -1 sentinel.
        """
        ids = self.inner_ids[data.values]
        last = data.offsets[1:] - 1
        ids[last] = self.final_ids[data.values[last]]
        ids = np.insert(ids, data.offsets[1:], -1)
        ranks = self._rank(ids, np.roll(ids, -1))
        rows = np.arange(len(data))
        lengths = data.lengths + 1
        finished = []
        while len(rows) or not finished:
            best = np.minimum.reduceat(
                ranks.astype(np.int64) << 32 | np.arange(len(ids)),
                lengths_to_offsets(lengths)[:-1],
            )
            can_merge = best >> 32 < len(self.pairs)
            keep_mask = np.repeat(can_merge, lengths)
            done_ids = ids[~keep_mask]
            finished.append(
                (
                    rows[~can_merge],
                    Ragged.of_lengths(done_ids[done_ids >= 0], lengths[~can_merge] - 1),
                )
            )
            pos = best[can_merge] & 0xFFFFFFFF
            ids[pos] = self.products[ranks[pos]]
            ranks[pos - 1], ranks[pos] = self._rank(ids[pos - 1], ids[pos]), self._rank(
                ids[pos], ids[pos + 2]
            )
            keep_mask[pos + 1] = False
            ids = ids[keep_mask]
            ranks = ranks[keep_mask]
            rows = rows[can_merge]
            lengths = lengths[can_merge] - 1
        return Ragged.interleaved(finished)


def count_tokens(docs: DataFrame, encoder: BytePairEncoder) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` columns computed over the full ``text``, without a shuffle.

    Null text is treated as empty, and a special token's string within a text counts as that token. Rows are not
    deduplicated. Existing columns with these two names are overwritten; all others pass through.
    """
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.withColumns(
        {
            "n_bytes": n_bytes,
            "n_tokens": apply_text_udf(encoder.count, "long", "text", SLICE_BYTES),
        }
    )
