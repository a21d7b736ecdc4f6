"""SentencePiece encoding (via suffix-array matching) and decoding for BPE and unigram models.

Each distinct word in a batch of texts is encoded once, using the lattices in ``piece_lattices``. The ids match those of
the ``sentencepiece`` library, except where unigram paths tie within rounding error: the library accumulates scores in
single precision over the whole text, whereas this module gives a word the same best path regardless of its position.
"""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from loreloom.functions.core import ColumnOrName
from loreloom.llm.arrays import Ragged, changes
from loreloom.llm.piece_lattices import MergeLattice, UnigramLattice
from loreloom.llm.suffix_arrays import SEPARATOR
from loreloom.llm.texts import (
    to_binary_array,
    dictionary_encode_parts,
    slice_bounds,
    apply_text_udf,
    to_ragged_bytes,
)

_SPACE_MARK = "▁"
_INVALID_BYTE = re.compile("[\udc80-\udcff]")
_ID_BATCH_SIZE = 1 << 20

_PROBE = "Unbelievably  tokenised straightforwardness, internationalisations\n12 qzxjvkwy \U0010fffd"


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which only unigram models support."""
    try:
        return bool(model.nbest_encode_as_ids("a", 2))
    except RuntimeError:
        return False


class PieceCodec:
    """Encoder and decoder for the BPE or unigram model at ``path``. Pieces must not span word boundaries.

    Out-of-vocabulary characters are encoded as bytes or, without byte fallback, as one unknown token per run.
    """

    def __init__(self, path: str):
        self.model = model = SentencePieceProcessor(model_file=str(path))
        self.size = model.get_piece_size()
        pieces = [
            model.id_to_piece(i).replace(_SPACE_MARK, " ") for i in range(self.size)
        ]
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        self.ids = {
            piece: i
            for i, piece in enumerate(pieces)
            if not any(check(i) for check in special_checks)
        }
        if any(" " in piece.lstrip(" ") for piece in self.ids):
            raise ValueError("only models whose pieces stay within words are supported")
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        self.has_bytes = model.is_byte(int(self.byte_ids[0]))
        self._tabulate_surfaces(pieces)
        scores = {
            piece: model.get_score(piece_id) for piece, piece_id in self.ids.items()
        }
        if _is_unigram(model):
            self.lattice = UnigramLattice(self.ids, scores, self.size)
        else:
            self.lattice = MergeLattice(self.ids, scores, self.size)
            self._require_plain_merges()

    def _require_plain_merges(self) -> None:
        """Reject models that match text by rules other than BPE merges, by probing pieces that merges cannot reach."""
        probe = " ".join(
            [_PROBE, *sorted(self.ids.keys() - set(self.lattice.patterns.to_pylist()))]
        )
        if self._encode(pa.array([probe])).to_pylist() != [self.model.encode(probe)]:
            raise ValueError(
                "only unigram models and byte-pair models without user-defined pieces are supported"
            )
        self.lattice.forget()

    def encode(self, text: ColumnOrName) -> Column:
        """Encode the full text as token ids, without BOS or EOS tokens. Null or empty text returns an empty array."""
        return apply_text_udf(self._encode, "array<int>", text)

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode token ids to text.

        A null array decodes to an empty string, a null or out-of-range id to the unknown token, and invalid bytes to
        U+FFFD. With byte fallback, decoding restores any text as normalized by the model; U+2581 is treated as a space.
        """
        return F.arrow_udf(self._decode, "string")(ids)

    def encode_checked(self, text: ColumnOrName) -> Column:
        """Return a struct of ``ids`` and ``round_trip`` (whether they decode to the input), using a single UDF call."""

        def encode_and_verify(texts: pa.Array) -> pa.Array:
            ids = self._encode(texts)
            return pa.StructArray.from_arrays(
                [ids, pc.equal(self._decode(ids), texts)], ["ids", "round_trip"]
            )

        return apply_text_udf(
            encode_and_verify, "struct<ids: array<int>, round_trip: boolean>", text
        )

    def _tabulate_surfaces(self, pieces: list[str]) -> None:
        surfaces = [
            (piece if piece in self.ids else self.model.decode([i])).encode()
            for i, piece in enumerate(pieces)
        ]
        for byte, piece_id in enumerate(self.byte_ids if self.has_bytes else []):
            surfaces[piece_id] = bytes([byte])
        self.surfaces = Ragged.of_lists(surfaces, np.uint8)
        adds_dummy_prefix = self.model.normalize("a") != "a"
        self.loses_space = np.array(
            [adds_dummy_prefix and piece.startswith(" ") for piece in pieces]
        )

    def _encode_words(self, raw_words: Ragged) -> Ragged:
        words = Ragged.of_lengths(
            np.insert(raw_words.values, raw_words.offsets[1:], SEPARATOR),
            raw_words.lengths + 1,
        )
        last_ids = self.lattice.relax(words)
        widths = np.append(self.lattice.widths, 1)
        is_piece_end = np.zeros(len(last_ids), bool)
        positions = words.offsets[1:] - 1
        while len(positions):
            is_piece_end[positions] = True
            positions = positions - widths[last_ids[positions]]
            positions = positions[words.values[positions - 1] != SEPARATOR]
        ids = np.where(last_ids < 0, self.byte_ids[np.roll(words.values, 1)], last_ids)
        return Ragged(ids, words.offsets).where(is_piece_end)

    def _encode(self, texts: pa.Array) -> pa.Array:
        normalized = [
            self.model.normalize(text).replace(_SPACE_MARK, " ")
            for text in texts.to_pylist()
        ]
        text = to_ragged_bytes(pa.array(normalized, pa.large_string()))
        is_space = text.values == 0x20
        distinct_words, word_indices = dictionary_encode_parts(
            text, is_space & ~np.roll(is_space, 1)
        )
        ids = word_indices.expand(self._encode_words(to_ragged_bytes(distinct_words)))
        return (ids if self.has_bytes else self._one_unknown_per_run(ids)).to_arrow()

    def _one_unknown_per_run(self, ids: Ragged) -> Ragged:
        return ids.where(
            (ids.values != self.model.unk_id())
            | changes(ids.values)
            | changes(ids.owners)
        )

    def _decode(self, rows: pa.Array) -> pa.Array:
        lengths = rows.value_lengths().fill_null(0).to_numpy()
        texts = []
        for start, end in slice_bounds(lengths, _ID_BATCH_SIZE):
            ids = rows[start:end].flatten().fill_null(-1).to_numpy()
            ids = np.where((ids >= 0) & (ids < self.size), ids, self.model.unk_id())
            sequences = Ragged.of_lengths(ids, lengths[start:end])
            is_control = self.surfaces.lengths[ids] == 0
            # Split at control tokens: they produce no text, but a multi-byte character cannot span one.
            segment_offsets = np.union1d(sequences.offsets, np.flatnonzero(is_control))
            segments = to_binary_array(
                Ragged(ids, segment_offsets).expand(self.surfaces)
            ).to_pylist()
            segment_ranges = pairwise(
                np.searchsorted(segment_offsets, sequences.offsets)
            )
            for content_ids, (first, last) in zip(
                sequences.where(~is_control).rows(), segment_ranges
            ):
                text = "".join(map(_decode_utf8, segments[first:last]))
                texts.append(
                    text[1:] if self.loses_space[content_ids[:1]].any() else text
                )
        return pa.array(texts, pa.string())


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE.sub("\ufffd", data.decode(errors="surrogateescape"))
