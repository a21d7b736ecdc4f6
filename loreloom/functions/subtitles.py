"""Format SubRip (.srt) subtitle cues."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loreloom.functions.core import ColumnOrName
from loreloom.functions.text import render


def format_timecode(milliseconds: Column) -> Column:
    """Format integer milliseconds as HH:MM:SS,mmm. Hours do not wrap at 24."""
    hours, minutes, seconds = (
        F.call_function("div", milliseconds, F.lit(unit))
        for unit in (3_600_000, 60_000, 1000)
    )
    return F.format_string(
        "%02d:%02d:%02d,%03d", hours, minutes % 60, seconds % 60, milliseconds % 1000
    )


def cue(number: Column, start_ms: Column, end_ms: Column, text: ColumnOrName) -> Column:
    """Format a single cue. Empty lines inside the text are removed because they would terminate the cue."""
    return render(
        "{number}\n{start} --> {end}\n{text}\n\n",
        number=number,
        start=format_timecode(start_ms),
        end=format_timecode(end_ms),
        text=F.regexp_replace(text, r"\n+", "\n"),
    )
