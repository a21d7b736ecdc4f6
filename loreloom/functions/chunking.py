"""Text chunking strategies for indexing. Each returns an array; use ``posexplode`` to number the chunks.

Sliding windows are extracted by a single regex that captures a full window in a lookahead, then consumes one stride.
This takes one pass, whereas ``substring`` would rescan the UTF-8 string from the start for every window.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from loreloom.functions.core import ColumnOrName
from loreloom.functions.text import (
    NON_SPACE,
    SPACE,
    collapse_spaces,
    find_all,
    lines,
    strip,
)

_CHARACTER = "(?s:.)"
_WORD = "(?:[^ ]++ ?+)"
_TOKEN = rf"(?:(?:[\p{{L}}\p{{M}}\p{{N}}&&\P{{IsHan}}]++|{NON_SPACE}){SPACE}*+)"


def _sliding_windows(
    text: ColumnOrName, unit: str, size: int, overlap: int, stop_at_end: bool
) -> Column:
    if not 0 <= overlap < size:
        raise ValueError(
            f"overlap must be at least 0 and below the size {size}, not {overlap}"
        )
    new_content_guard = rf"(?:\A|(?={unit}{{{overlap + 1}}}+))" if stop_at_end else ""
    return find_all(
        text,
        rf"\G{new_content_guard}(?=({unit}{{1,{size}}}+)){unit}{{1,{size - overlap}}}+",
        1,
    )


def stripped_windows(text: ColumnOrName, size: int = 900, overlap: int = 120) -> Column:
    """Return a stripped character window at every stride, dropping empty windows.

    The last window may be fully contained in the previous one.
    """
    windows = _sliding_windows(text, _CHARACTER, size, overlap, stop_at_end=False)
    return F.array_remove(F.transform(windows, lambda window: strip(window)), "")


def character_windows(
    text: ColumnOrName, size: int = 1200, overlap: int = 200
) -> Column:
    """Return unstripped windows of ``size`` code points, stopping once a window reaches the end of the text."""
    return _sliding_windows(text, _CHARACTER, size, overlap, stop_at_end=True)


def word_windows(text: ColumnOrName, size: int = 1200, overlap: int = 200) -> Column:
    """Return windows of ``size`` words joined by single spaces, stopping once a window reaches the last word."""
    windows = _sliding_windows(
        collapse_spaces(text), _WORD, size, overlap, stop_at_end=True
    )
    return F.transform(windows, lambda window: F.rtrim(window))


def token_windows(text: ColumnOrName, size: int = 200, overlap: int = 20) -> Column:
    """Return windows of ``size`` tokens with their original spacing. A token is a word, an ideograph or a symbol."""
    windows = _sliding_windows(strip(text), _TOKEN, size, overlap, stop_at_end=True)
    return F.transform(windows, lambda window: strip(window))


def count_tokens(text: ColumnOrName) -> Column:
    """Count tokens using the same tokenization as ``token_windows``."""
    return F.regexp_count(text, F.lit(_TOKEN))


def _packing_state(
    closed_chunks: Column, current_chunk: Column, size: Column
) -> Column:
    return F.struct(
        closed_chunks.alias("closed"),
        current_chunk.alias("current"),
        size.alias("load"),
    )


def _pack_chunks(items: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Fold ``items`` into chunks, tracking the closed chunks, the current chunk (null if none) and its size."""
    initial = _packing_state(
        F.array().cast("array<string>"), F.lit(None).cast("string"), F.lit(0)
    )
    return F.aggregate(
        items,
        initial,
        merge,
        lambda acc: F.array_compact(F.array_append(acc["closed"], acc["current"])),
    )


def chunk_by_paragraphs(text: ColumnOrName, max_length: int = 1200) -> Column:
    """Greedily pack paragraphs while the chunk, the next paragraph and one separator fit in ``max_length``.

    Paragraphs are joined with a blank line, so a chunk can exceed the limit by one code point. Oversized paragraphs
    are not split.
    """

    def add_paragraph(acc: Column, paragraph: Column) -> Column:
        closed_chunks = acc["closed"]
        current_chunk = acc["current"]
        size = acc["load"]
        length = F.length(paragraph)
        extended = _packing_state(
            closed_chunks,
            F.concat(current_chunk, F.lit("\n\n"), paragraph),
            size + 2 + length,
        )
        flushed = _packing_state(
            F.array_append(closed_chunks, current_chunk), paragraph, length
        )
        return F.when(
            current_chunk.isNotNull() & (size + length < max_length), extended
        ).otherwise(flushed)

    return _pack_chunks(
        F.array_remove(F.split(strip(text), rf"\n{SPACE}*\n"), ""), add_paragraph
    )


def chunk_by_lines(
    text: ColumnOrName, target_tokens: int = 800, code_points_per_token: int = 8
) -> Column:
    """Pack whole lines into chunks, closing each chunk once its estimated token count reaches ``target_tokens``."""

    def add_line(acc: Column, line: Column) -> Column:
        size = acc["load"] + F.greatest(
            (F.length(line) / code_points_per_token).cast("int"), F.lit(1)
        )
        chunk = F.concat_ws("\n", acc["current"], line)
        flushed = _packing_state(
            F.array_append(acc["closed"], chunk), F.lit(None).cast("string"), F.lit(0)
        )
        return F.when(size >= target_tokens, flushed).otherwise(
            _packing_state(acc["closed"], chunk, size)
        )

    return _pack_chunks(lines(text), add_line)
