"""Trim dead time by deriving each video's keep segments from its silence and black-frame logs."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loreloom.functions.core import alias_columns
from loreloom.functions.numbers import clamp, is_finite, parse_decimal
from loreloom.functions.text import NON_SPACE, SPACE, find_all, coalesce_text
from loreloom.jobs import job
from loreloom.operators.intervals import with_cumulative_offsets, merge_intervals
from loreloom.operators.validation import validate, missing
from loreloom.plans.media.probes import read_videos
from loreloom.session import run_concurrently
from loreloom.sources.tables import read_table
from loreloom.sources.workspace import Workspace

# Per detector: (log column, start pattern, end pattern). Each log line yields at most one start and one end.
_NEXT_TOKEN = rf"[{SPACE}&&[^\r\n]]*({NON_SPACE}*)"
DETECTORS = {
    "silence": ("silence_log", r"silence_start:([^\r\n]*)", r"silence_end:([^|\r\n]*)"),
    "black": ("black_log", f"black_start:{_NEXT_TOKEN}", f"black_end:{_NEXT_TOKEN}"),
}

# In seconds: padding at a cut, minimum keep segment length, and fallback length for a video that is all dead time.
PADDING, MIN_KEEP, STUB = 0.1, 0.25, 2.0


def _parse_timestamps(log_col: str, pattern: str) -> Column:
    values = F.transform(
        find_all(coalesce_text(log_col), rf"{pattern}[^\r\n]*", 1),
        lambda text: parse_decimal(text),
    )
    return F.filter(values, lambda value: is_finite(value))


def detected_intervals() -> Column:
    """Parse the intervals in both detector logs, pairing the nth valid start with the nth valid end."""

    def parse_intervals(
        kind: str, log_col: str, start_pattern: str, end_pattern: str
    ) -> Column:
        pairs = F.arrays_zip(
            _parse_timestamps(log_col, start_pattern).alias("start_s"),
            _parse_timestamps(log_col, end_pattern).alias("end_s"),
        )
        complete_pairs = F.filter(
            pairs, lambda pair: pair["start_s"].isNotNull() & pair["end_s"].isNotNull()
        )
        return F.transform(
            complete_pairs,
            lambda pair, i: F.struct(
                *alias_columns(
                    kind=F.lit(kind),
                    interval_no=i + 1,
                    start_s=pair["start_s"],
                    end_s=pair["end_s"],
                )
            ),
        )

    return F.concat(
        *[parse_intervals(kind, *detector) for kind, detector in DETECTORS.items()]
    )


@job
def detector_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw logs of the silence and black-frame detectors into numbered time intervals."""
    return read_table(spark, data_dir, "media_files").select(
        "media_id", F.inline(detected_intervals())
    )


def _span(start: Column, end: Column) -> Column:
    return F.struct(*alias_columns(start_s=start, end_s=end))


def _keeps_around_drop() -> Column:
    """Return the keep segment before a dropped interval, plus the trailing segment after the last one.

    A video with no dead time has a single null interval and is kept in full.
    """
    duration, drop_start, drop_end, prev_end = (
        F.col(name) for name in ("duration", "start_s", "end_s", "resume")
    )

    def build_segment(gap: Column, start: Column, end: Column) -> Column:
        clamped = _span(clamp(start, 0.0, duration), clamp(end, 0.0, duration))
        return F.when(
            (gap > MIN_KEEP)
            & (end - start > MIN_KEEP)
            & (clamped["end_s"] > clamped["start_s"]),
            clamped,
        )

    zero = F.lit(0.0)
    preceding = build_segment(
        drop_start - prev_end,
        F.greatest(zero, prev_end - PADDING),
        F.greatest(prev_end, drop_start - PADDING),
    )
    trailing = F.when(
        F.col("is_last"),
        build_segment(duration - drop_end, drop_end + PADDING, duration),
    )
    return F.array_compact(
        F.array(preceding, trailing, F.when(drop_start.isNull(), _span(zero, duration)))
    )


def compute_keep_segments(videos: DataFrame) -> DataFrame:
    """Return numbered keep segments (the gaps between merged drop intervals) for each video with a ``duration``.

    Segments are shifted earlier by ``PADDING``, except the trailing one, which starts that much later. All steps
    share one shuffle on ``media_id``, and the row count per video is bounded by the logs in its single input row.
    """
    duration = F.col("duration")
    intervals = videos.where(duration.isNotNull()).select(
        "media_id", "duration", F.inline_outer(detected_intervals())
    )
    video_window = Window.partitionBy("media_id")
    ordered_window = video_window.orderBy("merged_no")
    drop_intervals = merge_intervals(intervals, ["media_id"]).withColumns(
        {
            "resume": F.lag("end_s", 1, 0.0).over(ordered_window),
            "is_last": F.lead("merged_no").over(ordered_window).isNull(),
        }
    )
    needs_fallback = F.col("is_last") & (F.sum(F.size("keeps")).over(video_window) == 0)
    fallback = F.array(_span(F.lit(0.0), F.least(F.lit(STUB), duration)))
    segments = (
        drop_intervals.withColumn("keeps", _keeps_around_drop())
        .withColumn("keeps", F.when(needs_fallback, fallback).otherwise(F.col("keeps")))
        .select("media_id", "merged_no", F.posexplode("keeps").alias("part", "keep"))
    )
    return segments.select(
        "media_id",
        F.row_number().over(video_window.orderBy("merged_no", "part")).alias("keep_no"),
        "keep.*",
    )


def trimmed_timeline(keep_segments: DataFrame) -> DataFrame:
    """Add each keep segment's ``offset_s`` in the trimmed video and the total trimmed duration ``total_s``."""
    return with_cumulative_offsets(keep_segments, ["media_id"], "keep_no")


def publish_cut_list(videos: DataFrame, workspace: Workspace) -> DataFrame:
    """Publish the keep segments of ``videos`` and quarantine videos without a duration."""
    cut_list, _ = run_concurrently(
        workspace.spark,
        lambda: workspace.publish("cut_list", compute_keep_segments(videos)),
        lambda: workspace.quarantine(
            "videos", validate(videos, missing("duration")), "media_id"
        ),
    )
    return cut_list


@job
def auto_trim_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each video's keep segments from its silence and black-frame logs, and write the cut list."""
    return publish_cut_list(read_videos(spark, data_dir), Workspace(spark, output_dir))
