"""Generate voice-over scripts from on-screen text and compute the speech rate that fits each video."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loreloom.functions.core import let, alias_columns
from loreloom.functions.numbers import clamp, round_half_even
from loreloom.functions.paths import stem
from loreloom.functions.text import render, strip, title_case, words
from loreloom.jobs import job
from loreloom.operators.joins import lookup
from loreloom.operators.validation import validate, missing, require_range
from loreloom.plans.media.probes import (
    file_metadata,
    read_media,
    read_videos,
    read_video_files,
    join_media_by_role,
)
from loreloom.plans.media.screen_text import (
    MIN_LINE_LENGTH,
    OUTLINE_FRAMES,
    OUTLINE_LINES,
    build_outlines,
    unread_frames,
)
from loreloom.sources.datasets import JSON_LINES
from loreloom.sources.tables import read_table
from loreloom.sources.workspace import Workspace

# Script template, and fallback steps for recordings with no readable text.
SCRIPT_TEMPLATE = (
    "{topic}{audience}: here’s a fast, practical walkthrough{tone}.\n"
    "You’ll learn what it is, why it matters, and exactly how to do it.\n"
    "- {steps}\n"
    "Recap: follow these steps in order and you’ll avoid the common pitfalls.\n"
    "Pause where needed, replay tricky parts, and try it now."
)
DEFAULT_STEPS = "Step 1: Open {topic}\n- Step 2: Configure the key option\n- Step 3: Validate and ship"
DEFAULT_TONE = "confident"
SCRIPT_STEPS = 10
FULL_OUTLINE_LINES = 18

# Script length settings.
DEFAULT_TARGET_SECONDS = 75
MIN_TARGET_SECONDS = 20
WORDS_PER_SECOND, MIN_SCRIPT_WORDS = 2.2, 60

# Speech rate: words-per-minute bounds, and the TTS engine's rate setting at its baseline WPM.
MIN_WPM, MAX_WPM = 110, 200
USUAL_RATE, USUAL_WPM = 180, 160
DEFAULT_NARRATION_SECONDS = 60


def with_speech_rate(scripts: DataFrame) -> DataFrame:
    """Add the word count (``words``) of ``script`` and the clamped ``wpm`` and TTS ``rate`` to fit ``seconds``."""
    wpm = clamp(
        F.floor(F.col("words") / F.greatest("seconds", F.lit(1)) * 60), MIN_WPM, MAX_WPM
    )
    return (
        scripts.withColumn("words", F.size(words("script")))
        .withColumn("wpm", wpm.cast("int"))
        .withColumn(
            "rate", F.floor(USUAL_RATE * (F.col("wpm") / USUAL_WPM)).cast("int")
        )
    )


def truncate_to_duration(draft: Column, seconds: Column) -> Column:
    """Truncate the draft to the word limit for ``seconds``. Line breaks are lost only if it is truncated."""
    max_words = F.greatest(
        F.floor(WORDS_PER_SECOND * seconds), F.lit(MIN_SCRIPT_WORDS)
    ).try_cast("int")
    truncated = let(
        words(draft),
        lambda tokens: F.when(
            F.size(tokens) > max_words, F.array_join(F.slice(tokens, 1, max_words), " ")
        ),
    )
    return F.coalesce(truncated, draft)


def draft_scripts(
    videos: DataFrame, video_outlines: DataFrame, audience: str, tone: str
) -> DataFrame:
    """Build each video's ``metadata``, ``topic`` (from its file name), ``outline`` and untruncated ``draft``."""
    video_metadata = videos.select(
        "media_id", *alias_columns(metadata=file_metadata(), stem=stem("path"))
    )
    topic = title_case(strip(F.regexp_replace(stem("stem"), "[_-]+", " ")))
    screen_text = F.col("kept.text")
    steps = F.coalesce(
        F.array_join(F.slice(screen_text, 1, SCRIPT_STEPS), "\n- "),
        render(DEFAULT_STEPS),
    )
    outline = F.coalesce(screen_text, F.array(render("Overview of {stem}")))
    with_outlines = video_metadata.withColumn("topic", topic).join(
        video_outlines, "media_id", "left"
    )
    style_args = {
        "audience": F.lit(audience and f" for {audience}"),
        "tone": F.lit(tone and f" in a {tone} tone"),
    }
    return with_outlines.withColumns(
        {
            "outline": outline,
            "draft": render(SCRIPT_TEMPLATE, steps=steps, **style_args),
        }
    ).drop("kept")


@job
def autoscript_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    target_seconds: int = DEFAULT_TARGET_SECONDS,
    max_lines: int = OUTLINE_LINES,
    min_line_length: int = MIN_LINE_LENGTH,
    max_frames: int = OUTLINE_FRAMES,
    audience: str = "",
    tone: str = DEFAULT_TONE,
) -> DataFrame:
    """Generate a voice-over script for each screen recording from its distinct lines of on-screen text."""
    require_range("target_seconds", target_seconds, MIN_TARGET_SECONDS, 900)
    workspace = Workspace(spark, output_dir)
    lines = read_table(spark, data_dir, "screen_lines")
    video_outlines = build_outlines(lines, max_lines, min_line_length, max_frames)
    workspace.publish("reports/unread_frames", unread_frames(lines, max_frames))
    script = truncate_to_duration(F.col("draft"), F.lit(target_seconds)).alias("script")
    scripts = draft_scripts(
        read_videos(spark, data_dir), video_outlines, audience, tone
    ).select("media_id", "metadata", "topic", "outline", script)
    return workspace.publish("voiceover_scripts", scripts, JSON_LINES).drop("metadata")


@job
def narration_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the speech rate that fits each script to its video and generate the output file names."""
    media = read_media(spark, data_dir).select(
        "media_id", "duration", stem("path").alias("stem")
    )
    with_video = join_media_by_role(
        read_table(spark, data_dir, "content_requests"), media, "video"
    )
    validated = validate(with_video, missing("script", "video"))
    requests = Workspace(spark, output_dir).quarantine(
        "narration_requests", validated, "job_id"
    )
    video_seconds = F.floor(round_half_even("video.duration", 2))
    seconds = F.coalesce(
        F.nullifzero("target_seconds"),
        F.nullifzero(video_seconds),
        F.lit(DEFAULT_NARRATION_SECONDS),
    )
    return with_speech_rate(requests.withColumn("seconds", seconds)).select(
        "job_id",
        "words",
        "seconds",
        "wpm",
        "rate",
        *alias_columns(
            narration_file=render("{video.stem}_narration.wav"),
            video_file=render("{video.stem}_narrated.mp4"),
        ),
    )


@job
def produce_full_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_frames: int = OUTLINE_FRAMES,
    audience: str = "",
    tone: str = DEFAULT_TONE,
) -> DataFrame:
    """Build narration plans from screen recordings: outline, script truncated to the target duration, speech rate."""
    workspace = Workspace(spark, output_dir)
    requests = read_table(spark, data_dir, "content_requests").select(
        "job_id", "video_id", "target_seconds"
    )
    with_video = join_media_by_role(
        requests, read_video_files(spark, data_dir).select("media_id"), "video"
    )
    workspace.quarantine(
        "production_requests", validate(with_video, missing("video")), "job_id"
    )

    requested_ids = requests.select(F.col("video_id").alias("media_id")).distinct()
    lines = lookup(
        read_table(spark, data_dir, "screen_lines"),
        requested_ids,
        ["media_id"],
        "left_semi",
    )
    workspace.publish("reports/unread_frames", unread_frames(lines, max_frames))
    video_outlines = build_outlines(lines, FULL_OUTLINE_LINES, max_frames=max_frames)
    drafts = draft_scripts(read_videos(spark, data_dir), video_outlines, audience, tone)
    scripts = (
        lookup(requests.withColumnRenamed("video_id", "media_id"), drafts, ["media_id"])
        .withColumn(
            "seconds", F.coalesce("target_seconds", F.lit(DEFAULT_TARGET_SECONDS))
        )
        .withColumns(
            {
                "script": truncate_to_duration(F.col("draft"), F.col("seconds")),
                "video_file": render("{stem}_full.mp4"),
            }
        )
    )
    columns = ["job_id", "seconds", "script", "words", "wpm", "rate", "video_file"]
    plans = with_speech_rate(scripts).select(*columns, "metadata", "outline")
    return workspace.publish("narration_plans", plans, JSON_LINES).select(columns)
