"""Detect near-duplicate OCR lines and build an outline of each recording from its screen text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loreloom.functions.text import strip
from loreloom.jobs import job
from loreloom.operators.evaluation import with_computed
from loreloom.operators.joins import lookup
from loreloom.operators.near_duplicates import (
    first_distinct_lines,
    find_near_duplicate_pairs,
)
from loreloom.operators.ordering import first_per_group
from loreloom.operators.validation import require_range
from loreloom.sources.tables import read_table

MIN_LINE_LENGTH = 10
OUTLINE_FRAMES = 500
OUTLINE_LINES = 16


def normalize_lines(
    lines: DataFrame, min_line_length: int = MIN_LINE_LENGTH
) -> DataFrame:
    """Strip ``text``, drop lines shorter than ``min_line_length`` and add the lowercased text as ``form``."""
    require_range("min_line_length", min_line_length, 3, 50)
    filtered = with_computed(lines, stripped=strip("text")).where(
        F.length("stripped") >= min_line_length
    )
    return filtered.select(
        "media_id",
        "frame_path",
        "line_no",
        F.col("stripped").alias("text"),
        F.lower("stripped").alias("form"),
    )


def _filter_first_frames(lines: DataFrame, max_frames: int) -> DataFrame:
    """Keep the lines from each recording's first ``max_frames`` frames, ordered by path."""
    all_frames = lines.select("media_id", "frame_path").distinct()
    frames = first_per_group(all_frames, ["media_id"], ["frame_path"], max_frames)
    last_frames = frames.where(F.col("rank") >= max_frames).select(
        "media_id", F.col("frame_path").alias("last_frame")
    )
    joined = lookup(lines, last_frames, ["media_id"], "left")
    return joined.where(
        F.col("last_frame").isNull() | (F.col("frame_path") <= F.col("last_frame"))
    )


def unread_frames(lines: DataFrame, max_frames: int) -> DataFrame:
    """Return the recordings that ``build_outlines`` truncates, with the skipped frame count as ``frames_cut``."""
    skipped_counts = lines.groupBy("media_id").agg(
        (F.count_distinct("frame_path") - max_frames).alias("frames_cut")
    )
    return skipped_counts.where((F.col("frames_cut") > 0) & F.lit(max_frames > 0))


def build_outlines(
    lines: DataFrame,
    max_lines: int = OUTLINE_LINES,
    min_line_length: int = MIN_LINE_LENGTH,
    max_frames: int = OUTLINE_FRAMES,
) -> DataFrame:
    """Collect each recording's first distinct lines into the ``kept`` array.

    Only the first ``max_frames`` frames are considered; 0 disables the limit.
    """
    require_range("max_lines", max_lines, 4, 40)
    candidates = normalize_lines(
        _filter_first_frames(lines, max_frames) if max_frames else lines,
        min_line_length,
    )
    return first_distinct_lines(
        candidates, "media_id", ["frame_path", "line_no"], max_lines
    )


@job
def screen_outline(
    spark: SparkSession,
    data_dir: str,
    *,
    max_lines: int = OUTLINE_LINES,
    min_line_length: int = MIN_LINE_LENGTH,
    max_frames: int = OUTLINE_FRAMES,
) -> DataFrame:
    """Build an outline from each recording's first lines of screen text, skipping near duplicates of earlier lines."""
    outlines = build_outlines(
        read_table(spark, data_dir, "screen_lines"),
        max_lines,
        min_line_length,
        max_frames,
    )
    return outlines.select(
        "media_id", F.posexplode("kept").alias("index", "kept")
    ).select(
        "media_id",
        (F.col("index") + 1).alias("outline_no"),
        "kept.frame_path",
        "kept.line_no",
        F.col("kept.text").alias("line"),
    )


@job
def near_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of near-duplicate lines (OCR variants of the same text) across all frames of each recording."""
    return find_near_duplicate_pairs(
        normalize_lines(read_table(spark, data_dir, "screen_lines")), "media_id"
    )
