"""Plan the bleeps, redactions and blurs that remove secrets and PII from published videos."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loreloom.functions.core import collect_in_order, alias_columns
from loreloom.functions.sensitive import SCREEN_PATTERNS, matched_kinds
from loreloom.functions.text import render
from loreloom.jobs import job
from loreloom.operators.evaluation import with_computed
from loreloom.operators.intervals import interval_join
from loreloom.operators.joins import lookup
from loreloom.operators.validation import require_range
from loreloom.plans.media.probes import (
    read_videos,
    read_video_files,
    with_duration,
    with_streams,
)
from loreloom.plans.media.screen_text import MIN_LINE_LENGTH
from loreloom.plans.media.speech import read_asr_segments
from loreloom.plans.media.trimming import publish_cut_list, trimmed_timeline
from loreloom.sources.tables import read_table, deduplicate
from loreloom.sources.workspace import Workspace

BLUR_RADIUS = 0.6

# Tolerance that keeps the radius inclusive despite rounding errors in frame timestamps.
_EPSILON = 1e-6
_LINE_SPAN = "{frame_path}#{line_no}"


def detect_pii(lines: DataFrame, min_line_length: int = MIN_LINE_LENGTH) -> DataFrame:
    """Return distinct screen lines containing PII, with the matched ``kinds``. Only matching rows are shuffled."""
    require_range("min_line_length", min_line_length, 3, 50)
    candidates = lines.where(F.length("text") >= min_line_length)
    detections = with_computed(
        candidates, kinds=matched_kinds("text", SCREEN_PATTERNS)
    ).where(F.size("kinds") > 0)
    return deduplicate(
        detections.select("media_id", "frame_path", "line_no", "t0", "bbox", "kinds"),
        "screen_lines",
    )


@job
def screen_pii_marks(
    spark: SparkSession, data_dir: str, *, min_line_length: int = MIN_LINE_LENGTH
) -> DataFrame:
    """Find screen lines that contain an email address, phone number or ID number."""
    return detect_pii(read_table(spark, data_dir, "screen_lines"), min_line_length)


def _read_pii_boxes(
    spark: SparkSession, data_dir: str, radius: float, min_line_length: int
) -> DataFrame:
    require_range("radius", radius, 0.2, 3)
    return detect_pii(
        read_table(spark, data_dir, "screen_lines").where(F.col("bbox").isNotNull()),
        min_line_length,
    )


def frames_to_blur(
    videos: DataFrame, detections: DataFrame, radius: float = BLUR_RADIUS
) -> DataFrame:
    """Return each frame within ``radius`` seconds of a PII detection, with the bounding ``boxes`` to blur.

    Each detection timestamp is exploded into nearby frames, so cost scales with detections rather than video length.
    """
    boxes_by_time = detections.groupBy("media_id", "t0").agg(
        collect_in_order("bbox", "frame_path", "line_no").alias("boxes")
    )
    timestamp = F.col("t0")
    fps = F.col("fps")
    duration = F.col("duration")
    padded_radius = radius + _EPSILON
    with_video = lookup(
        boxes_by_time, videos.select("media_id", "fps", "duration"), ["media_id"]
    )
    frame_range = F.sequence(
        F.greatest(F.floor((timestamp - padded_radius) * fps), F.lit(0)),
        F.ceil((timestamp + padded_radius) * fps),
    )
    frames = (
        with_video.where(timestamp.between(-padded_radius, duration + padded_radius))
        .withColumn("frame_no", F.explode(frame_range))
        .withColumn("t", F.col("frame_no") / fps)
        .where(
            (F.col("t") < duration) & (F.abs(timestamp - F.col("t")) <= padded_radius)
        )
    )
    return frames.groupBy("media_id", "frame_no", "t").agg(
        F.flatten(collect_in_order("boxes", "t0")).alias("boxes")
    )


@job
def auto_blur_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    radius: float = BLUR_RADIUS,
    min_line_length: int = MIN_LINE_LENGTH,
) -> DataFrame:
    """List the bounding boxes to blur in each video frame within ``radius`` seconds of on-screen PII."""
    detections = _read_pii_boxes(spark, data_dir, radius, min_line_length)
    frames = frames_to_blur(
        with_streams(read_videos(spark, data_dir)), detections, radius
    )
    return Workspace(spark, output_dir).publish("blur_list", frames)


def _null_bbox() -> Column:
    return F.lit(None).cast("array<int>")


def build_edit_list(
    keep_segments: DataFrame, detections: DataFrame, radius: float = BLUR_RADIUS
) -> DataFrame:
    """Build an edit list on the trimmed timeline: kept segments, full-length denoising and blurs for remaining PII."""

    def build_edits(
        df: DataFrame, op: str, start: Column, end: Column, **overrides: Column
    ) -> DataFrame:
        defaults = {
            "keep_no": F.col("keep_no"),
            "span": F.lit(""),
            "out_start": start,
            "out_end": end,
            "bbox": _null_bbox(),
        }
        return df.select(
            "media_id", *alias_columns(op=F.lit(op), **(defaults | overrides))
        )

    timeline = trimmed_timeline(keep_segments)
    offset = F.col("offset_s")
    total = F.col("total_s")
    zero = F.lit(0.0)
    retained_detections = interval_join(
        detections, timeline, ["media_id"], "t0", "t0"
    ).where(F.col("t0") < F.col("end_s"))
    output_time = offset + F.col("t0") - F.col("start_s")
    blur_start = F.greatest(zero, output_time - radius)
    blur_end = F.least(total, output_time + radius)
    return (
        build_edits(
            timeline, "keep", offset, offset + (F.col("end_s") - F.col("start_s"))
        )
        .union(
            build_edits(
                timeline.where(F.col("keep_no") == 1),
                "denoise",
                zero,
                total,
                keep_no=F.lit(0),
            )
        )
        .union(
            build_edits(
                retained_detections,
                "blur",
                blur_start,
                blur_end,
                span=render(_LINE_SPAN),
                bbox=F.col("bbox"),
            )
        )
    )


@job
def video_cleanup_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    radius: float = BLUR_RADIUS,
    min_line_length: int = MIN_LINE_LENGTH,
) -> DataFrame:
    """Plan the full cleanup of each video: trim dead time, denoise, then blur PII on the trimmed timeline."""
    workspace = Workspace(spark, output_dir)
    detections = _read_pii_boxes(spark, data_dir, radius, min_line_length)
    keep_segments = publish_cut_list(read_videos(spark, data_dir), workspace)
    return workspace.publish(
        "edit_list", build_edit_list(keep_segments, detections, radius)
    )


def redaction_plan(videos: DataFrame, speech: DataFrame, lines: DataFrame) -> DataFrame:
    """Return audio cleanup operations for every video and redaction operations for each span with sensitive data."""

    def build_operations(
        df: DataFrame,
        ops: list[str],
        span: Column,
        t0: Column,
        t1: Column,
        bbox: Column,
    ) -> DataFrame:
        return df.select(
            "media_id",
            *alias_columns(
                op=F.explode(F.lit(ops)), span=span, t0=t0, t1=t1, bbox=bbox
            ),
            "kinds",
        )

    def find_sensitive_spans(spans: DataFrame, table_name: str) -> DataFrame:
        with_terms = lookup(
            spans, videos.select("media_id", "extra_terms"), ["media_id"]
        )
        scanned = with_computed(
            with_terms, kinds=matched_kinds("text", extra_terms="extra_terms")
        )
        return deduplicate(scanned.where(F.size("kinds") > 0), table_name)

    full_videos = with_duration(videos).withColumn(
        "kinds", F.array().cast("array<string>")
    )
    sensitive_speech = find_sensitive_spans(speech, "speech_segments")
    sensitive_lines = find_sensitive_spans(lines, "screen_lines")
    zero = F.lit(0.0)
    start = F.col("start_s")
    end = F.col("end_s")
    return (
        build_operations(
            full_videos,
            ["denoise", "declick"],
            F.lit(""),
            zero,
            F.coalesce("duration", zero),
            _null_bbox(),
        )
        .union(
            build_operations(
                sensitive_speech,
                ["bleep", "redact_transcript"],
                render("{seg_no}"),
                start,
                end,
                _null_bbox(),
            )
        )
        .union(
            build_operations(
                sensitive_lines,
                ["blur"],
                render(_LINE_SPAN),
                F.col("t0"),
                F.col("t1"),
                F.col("bbox"),
            )
        )
    )


@job
def redaction_plan_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Plan where to bleep, redact and blur each video, and report the kinds of sensitive data found in it."""
    workspace = Workspace(spark, output_dir)
    speech = read_asr_segments(spark, data_dir)
    lines = read_table(spark, data_dir, "screen_lines")
    plan = workspace.publish(
        "redaction_plan",
        redaction_plan(read_video_files(spark, data_dir), speech, lines),
    )
    kinds_by_video = plan.select(
        "media_id", F.explode_outer("kinds").alias("kind")
    ).groupBy("media_id")
    workspace.publish(
        "reports/redactions",
        kinds_by_video.agg(F.sort_array(F.collect_set("kind")).alias("kinds")),
    )
    return plan
