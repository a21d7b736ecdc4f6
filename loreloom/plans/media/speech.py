"""Build transcripts from recognised speech and fetched captions."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loreloom.functions.core import collect_in_order
from loreloom.functions.sensitive import matched_kinds
from loreloom.functions.text import (
    collapse_spaces,
    first_non_empty,
    non_empty,
    render,
    sentence_per_line,
)
from loreloom.jobs import job
from loreloom.operators.evaluation import with_computed
from loreloom.operators.joins import lookup
from loreloom.operators.transcripts import block_index, merge_segments
from loreloom.sources.tables import read_table
from loreloom.sources.workspace import Workspace

SPEECH_TRACK = "asr"
MAX_NO_SPEECH_PROBABILITY = 0.75
REDACTION_MARK = "[SENSITIVE]"

CAPTION_LANGUAGES = ("de", "en", "hi")
VIDEO_CODE = "([A-Za-z0-9_-]{11})"
SHORT_LINK_HOST = "clip.example"


def read_asr_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the speech recognition (ASR) segments, including redelivered duplicates."""
    return read_table(spark, data_dir, "speech_segments").where(
        F.col("track") == SPEECH_TRACK
    )


def spoken_text() -> Column:
    """Return a segment's text, or null if its no-speech probability exceeds the threshold."""
    no_speech_prob = F.col("no_speech_prob")
    return F.when(
        (no_speech_prob > MAX_NO_SPEECH_PROBABILITY) & ~F.isnan(no_speech_prob), None
    ).otherwise(F.col("text"))


@job
def transcript_merge_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge each recording's segments into a transcript, dropping non-speech and words repeated at boundaries."""
    workspace = Workspace(spark, output_dir)
    merged = merge_segments(
        read_asr_segments(spark, data_dir).withColumn("text", spoken_text()),
        "media_id",
        "seg_no",
    )
    transcripts = workspace.publish("transcripts", merged)
    workspace.publish_files(
        "transcript_files",
        transcripts,
        render("{media_id}.txt"),
        render("{transcript}\n"),
    )
    return transcripts


@job
def redacted_transcript(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build redacted transcripts for publishing, replacing each sensitive segment with a marker before merging."""
    media = read_table(spark, data_dir, "media_files")
    terms = media.where(F.size("extra_terms") > 0).select("media_id", "extra_terms")
    speech = lookup(
        read_asr_segments(spark, data_dir).withColumn("text", spoken_text()),
        terms,
        ["media_id"],
        "left",
    )
    flagged = with_computed(
        speech, redacted=F.size(matched_kinds("text", extra_terms="extra_terms")) > 0
    )
    redacted = flagged.withColumn(
        "text", F.when(F.col("redacted"), REDACTION_MARK).otherwise(F.col("text"))
    )
    return merge_segments(redacted, "media_id", "seg_no", "redacted").select(
        "media_id", "redacted", "transcript"
    )


def preferred_captions(segments: DataFrame, languages: list[str]) -> DataFrame:
    """Pick the first of ``languages`` available for each file and concatenate its captions into a ``transcript``.

    Captions are pre-aggregated by block, so the final aggregation collects a few strings instead of every segment.
    """
    candidates = segments.where(F.col("track").isin(languages))
    language_rank = F.array_position(F.lit(languages), F.col("track"))
    preferred_tracks = candidates.groupBy("media_id").agg(
        F.min_by("track", language_rank).alias("track")
    )
    blocks = (
        lookup(candidates, preferred_tracks, ["media_id", "track"], "left_semi")
        .groupBy("media_id", "track", block_index("seg_no"))
        .agg(
            F.sort_array(F.collect_set(F.struct("seg_no", "text")))["text"].alias(
                "texts"
            )
        )
        .withColumn("text", non_empty(collapse_spaces(F.array_join("texts", " "))))
    )
    transcript = sentence_per_line(F.array_join(collect_in_order("text", "block"), " "))
    return blocks.groupBy("media_id", F.col("track").alias("language")).agg(
        transcript.alias("transcript")
    )


@job
def caption_transcript_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    languages: list | None = None,
    short_link_host: str = SHORT_LINK_HOST,
) -> DataFrame:
    """Convert online video captions into readable transcripts, using the first preferred language available."""
    workspace = Workspace(spark, output_dir)
    patterns = (f"v={VIDEO_CODE}", f"{re.escape(short_link_host)}/{VIDEO_CODE}")
    video_code = first_non_empty(
        *[F.regexp_extract("source_url", pattern, 1) for pattern in patterns]
    )
    online_media = read_table(spark, data_dir, "media_files").where(
        F.col("source_url").isNotNull()
    )
    captions = preferred_captions(
        read_table(spark, data_dir, "speech_segments"),
        list(languages or CAPTION_LANGUAGES),
    )

    has_code = F.col("video_code").isNotNull()
    status = (
        F.when(~has_code, "bad_url")
        .when(F.col("language").isNull(), "no_transcript")
        .otherwise("ok")
    )
    joined = online_media.select("media_id", video_code.alias("video_code")).join(
        captions, "media_id", "left"
    )
    caption_columns = [
        F.when(has_code, F.col(name)).alias(name) for name in ("language", "transcript")
    ]
    transcripts = workspace.publish(
        "captions",
        joined.select(
            "media_id", status.alias("status"), "video_code", *caption_columns
        ),
    )

    # The video code alone is not a safe file name: two files may share it, and readers skip names starting with '_'.
    file_name = render("video-{video_code}.{media_id}.txt")
    valid_transcripts = transcripts.where(F.col("status") == "ok")
    workspace.publish_files(
        "caption_files", valid_transcripts, file_name, render("{transcript}\n")
    )
    return transcripts
