"""Executor-side utilities for text batches: size-bounded slicing, byte access, word splitting and hashing.

Invalid UTF-8 bytes are replaced with U+FFFD before they reach the Python workers.
"""

from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loreloom.functions.core import ColumnOrName
from loreloom.llm.arrays import Ragged, mix64, lengths_to_offsets, concat_ranges

# Bytes of text a task processes at once, unless a single text is longer. Intermediate arrays are tens of times larger.
SLICE_BYTES = 2 << 20

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], np.uint64
).view(np.int64)


class Spans(NamedTuple):
    """Byte ranges within a batch. The spans of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the bytes in ``members``."""
    return np.isin(np.arange(256), list(members))


def translate(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Map bytes through a table of 256 one-byte entries. Equivalent to ``table[data]`` but several times faster."""
    return np.frombuffer(bytearray(data).translate(table.tobytes()), table.dtype)


def slice_bounds(lengths: np.ndarray, max_total: int) -> Iterator[tuple[int, int]]:
    """Yield ``(start, end)`` for consecutive slices, each with a total length of at most ``max_total`` or one row."""
    offsets, start = lengths_to_offsets(lengths), 0
    while start < len(lengths):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + max_total, "right")) - 1,
            start + 1,
        )
        yield start, end
        start = end


def iter_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, pa.Array]]:
    """Yield ``(start_row, slice)`` for consecutive slices of whole texts. Nulls become empty strings."""
    for start, end in slice_bounds(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, max_bytes
    ):
        # Rebase the offsets, because some Arrow kernels misread a slice whose bytes do not start at 0.
        yield start, to_binary_array(
            to_ragged_bytes(texts[start:end].fill_null(""))
        ).view(pa.large_string())


def apply_text_udf(
    function: Callable[[pa.Array], pa.Array],
    result_type: str,
    text: ColumnOrName,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``function`` to ``text`` as an Arrow UDF, one slice at a time. It must return one value per text."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(text_slice) for _, text_slice in iter_slices(texts, max_bytes)]
        )

    return F.arrow_udf(process_batch, result_type)(F.make_valid_utf8(text))


def map_slices(
    docs: DataFrame,
    function: Callable[[pa.RecordBatch, pa.Array], Mapping],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``function`` to each slice of ``docs`` and its ``text``. It must return the ``schema`` columns by name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in iter_slices(batch["text"], max_bytes):
                yield pa.record_batch(
                    dict(function(batch.slice(start, len(texts)), texts)),
                    schema=arrow_schema,
                )

    return docs.withColumn("text", F.make_valid_utf8("text")).mapInArrow(
        process_partition, schema
    )


def to_ragged_bytes(texts: pa.Array) -> Ragged:
    """Return a zero-copy view of the bytes in a string or binary array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(text: Ragged) -> pa.Array:
    """Convert ragged bytes to an Arrow binary array. The inverse of ``to_ragged_bytes``."""
    buffers = [None, pa.py_buffer(text.offsets), pa.py_buffer(text.values)]
    return pa.Array.from_buffers(pa.large_binary(), len(text), buffers)


def dictionary_encode_parts(
    text: Ragged, split_before: np.ndarray
) -> tuple[pa.Array, Ragged]:
    """Split texts before the flagged bytes. Return the distinct parts and each text's dictionary indices."""
    is_boundary = np.append(split_before, True)
    is_boundary[text.offsets] = True
    part_offsets = np.flatnonzero(is_boundary)
    parts = to_binary_array(Ragged(text.values, part_offsets)).dictionary_encode()
    return parts.dictionary, Ragged(
        parts.indices.to_numpy(), np.searchsorted(part_offsets, text.offsets)
    )


def runs(mask: np.ndarray, offsets: np.ndarray) -> Spans:
    """Find the maximal runs of true values in ``mask``, splitting at text boundaries."""
    is_first, is_last = mask.copy(), mask.copy()
    is_first[1:] &= ~mask[:-1]
    is_last[:-1] &= ~mask[1:]
    boundaries = offsets[(offsets > 0) & (offsets < len(mask))]
    is_first[boundaries], is_last[boundaries - 1] = (
        mask[boundaries],
        mask[boundaries - 1],
    )
    starts = np.flatnonzero(is_first)
    return Spans(starts, np.flatnonzero(is_last) + 1, np.searchsorted(starts, offsets))


def words(text: Ragged) -> Spans:
    """Return the spans of words delimited by ASCII whitespace."""
    return runs(
        (text.values != 0x20) & ((text.values < 0x09) | (text.values > 0x0D)),
        text.offsets,
    )


def eight_byte_windows(data: np.ndarray, dtype: str = "<i8") -> np.ndarray:
    """Return the 8-byte sliding window at each position as an integer, zero-padded at the end."""
    return np.ndarray(
        len(data) + 1,
        dtype,
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span."""
    windows = eight_byte_windows(data)
    lengths = ends - starts
    hashes = mix64(windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]) + lengths
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_spans] - 1) // 8
    block_indices = concat_ranges(1, n_extra_blocks)
    positions = np.repeat(starts[long_spans], n_extra_blocks) + 8 * block_indices
    blocks = (
        windows[positions]
        & _LOW_BYTE_MASKS[
            np.minimum(np.repeat(ends[long_spans], n_extra_blocks) - positions, 8)
        ]
    )
    hashes[long_spans] += Ragged.of_lengths(
        mix64(blocks ^ mix64(block_indices)), n_extra_blocks
    ).sums()
    return mix64(hashes)


def word_hashes(texts: pa.Array) -> Ragged:
    """Hash each word of each text after ASCII lowercasing."""
    text = to_ragged_bytes(pc.ascii_lower(texts))
    spans = words(text)
    return Ragged(hash_spans(text.values, spans.starts, spans.ends), spans.offsets)
