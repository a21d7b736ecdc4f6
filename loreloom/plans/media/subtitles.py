"""Generate subtitles from recognised speech, remap them to a trimmed timeline, or time them evenly from a script."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loreloom.functions.core import index_range, alias_columns
from loreloom.functions.numbers import is_finite
from loreloom.functions.subtitles import cue
from loreloom.functions.text import is_blank, render, split_sentences, strip
from loreloom.jobs import job
from loreloom.operators.evaluation import with_computed
from loreloom.operators.intervals import interval_join
from loreloom.operators.ordering import number_within_groups
from loreloom.operators.validation import validate
from loreloom.plans.media.probes import read_media, read_videos, join_media_by_role
from loreloom.plans.media.speech import read_asr_segments
from loreloom.plans.media.trimming import compute_keep_segments, trimmed_timeline
from loreloom.sources.tables import read_table, deduplicate
from loreloom.sources.workspace import Workspace

MIN_CUE_SECONDS = 1e-6
DEFAULT_SLIDES = 5
DEFAULT_KEY_PROMPT = "AI generated visual"


def read_timed_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deduplicated speech segments with non-blank text and a finite, positive duration, stripping the text."""
    has_valid_times = (
        is_finite("start_s") & is_finite("end_s") & (F.col("start_s") < F.col("end_s"))
    )
    segments = deduplicate(
        read_asr_segments(spark, data_dir).where(has_valid_times & ~is_blank("text")),
        "speech_segments",
    )
    return segments.select(
        "media_id", "seg_no", "start_s", "end_s", strip("text").alias("text")
    )


@job
def segment_subtitles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert speech segments into numbered cues that concatenate into each recording's subtitle file."""
    segments = read_timed_segments(spark, data_dir).where(F.col("start_s") >= 0)
    numbered = number_within_groups(
        segments, ["media_id"], ["start_s", "end_s", "seg_no"], "cue_no"
    )
    start_ms, end_ms = (
        F.round(F.col(name) * 1000).try_cast("long") for name in ("start_s", "end_s")
    )
    return numbered.select(
        "media_id",
        F.col("cue_no").cast("int"),
        "seg_no",
        cue(F.col("cue_no"), start_ms, end_ms, "text").alias("cue"),
    )


@job
def subtitle_export_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one SRT file per recording, cue by cue, and return each file's cue count and size."""
    cues = segment_subtitles(spark, data_dir).withColumn(
        "file", render("{media_id}.srt")
    )
    Workspace(spark, output_dir).publish_files(
        "speech_subtitle_files", cues, F.col("file"), "cue", order="cue_no"
    )
    return cues.groupBy("media_id", "file").agg(
        *alias_columns(cues=F.count("*"), size_bytes=F.sum(F.octet_length("cue")))
    )


def map_to_trimmed_timeline(segments: DataFrame, timeline: DataFrame) -> DataFrame:
    """Intersect speech segments with keep segments and map each overlap to the trimmed video's timeline."""
    speech = segments.withColumnsRenamed({"start_s": "from_s", "end_s": "to_s"})
    start = F.greatest("from_s", "start_s")
    end = F.least("to_s", "end_s")
    overlaps = interval_join(speech, timeline, ["media_id"], "from_s", "to_s").where(
        end - start > MIN_CUE_SECONDS
    )
    out_start, out_end = (
        F.col("offset_s") + time - F.col("start_s") for time in (start, end)
    )
    return overlaps.select(
        "media_id",
        "seg_no",
        "keep_no",
        *alias_columns(out_start=out_start, out_end=out_end),
        "text"
    )


@job
def trimmed_subtitles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remap speech cues to the trimmed video's timeline so they stay in sync after dead time is cut."""
    timeline = trimmed_timeline(compute_keep_segments(read_videos(spark, data_dir)))
    return map_to_trimmed_timeline(read_timed_segments(spark, data_dir), timeline)


def _milliseconds(seconds: Column) -> Column:
    """Convert seconds to decimal milliseconds, returning null on overflow (10^12 seconds or more)."""
    return (seconds.try_cast("decimal(27, 15)") * 1000).cast("decimal(27, 12)")


def evenly_spaced_subtitles(texts: Column, duration_s: Column) -> Column:
    """Build SRT content that divides ``duration_s`` equally among ``texts``, or null if the duration is null.

    Cue boundaries use decimal arithmetic, so an exact millisecond is never truncated to the previous one.
    """
    total_ms = _milliseconds(duration_s)

    def get_boundary_ms(cue_index: Column) -> Column:
        return F.call_function("div", total_ms * cue_index, F.size(texts))

    cues = F.transform(
        texts,
        lambda text, i: cue(i + 1, get_boundary_ms(i), get_boundary_ms(i + 1), text),
    )
    return F.when(total_ms.isNotNull(), F.array_join(cues, ""))


@job
def short_video_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Plan short videos from scripts: one image prompt per slide, and subtitles spread evenly over the voice track."""
    workspace = Workspace(spark, output_dir)
    requests = read_table(spark, data_dir, "content_requests").where(
        F.col("script").isNotNull()
    )
    joined = join_media_by_role(
        requests, read_media(spark, data_dir).select("media_id", "duration"), "voice"
    )
    sentences = F.col("said")
    key_prompts = F.transform(
        index_range(F.coalesce("slides", F.lit(DEFAULT_SLIDES))),
        lambda slide: F.coalesce(
            F.get(sentences, F.try_mod(slide, F.size(sentences))),
            F.lit(DEFAULT_KEY_PROMPT),
        ),
    )
    plans = with_computed(joined, said=split_sentences("script")).select(
        "job_id",
        *alias_columns(
            key_prompts=key_prompts,
            srt=evenly_spaced_subtitles(sentences, F.col("voice.duration")),
        )
    )
    published = workspace.publish("short_videos", plans)
    is_too_long = (
        F.col("voice.duration").isNotNull()
        & _milliseconds(F.col("voice.duration")).isNull()
    )
    workspace.quarantine(
        "short_videos",
        validate(joined, {"voice_too_long_to_time": is_too_long}),
        "job_id",
    )
    workspace.publish_files(
        "subtitle_files",
        published.where(F.col("srt").isNotNull()),
        render("{job_id}.srt"),
        "srt",
    )
    return published
