"""Plan audio/video muxing (trimming, padding, stretching and looping) and build the final video timeline."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loreloom.functions.core import alias_columns
from loreloom.functions.ids import fingerprint
from loreloom.functions.text import non_empty, strip
from loreloom.jobs import job
from loreloom.operators.inference import compute_missing
from loreloom.operators.validation import filter_valid, validate, missing
from loreloom.plans.media.probes import read_media, join_media_by_role, with_streams
from loreloom.session import materialize
from loreloom.sources.tables import read_table
from loreloom.sources.workspace import Workspace

# Maximum duration mismatch, in seconds, allowed without trimming or stretching.
TRIM_TOLERANCE, STRETCH_TOLERANCE = 0.1, 0.25

KEEP_VIDEO = "none"
TRIM_VIDEO_MODES = ("video", "cut_video")
TRIM_AUDIO_MODES = ("audio", "cut_audio")

TIMELINE_ROLES = ("video", "voice", "hook_video", "hook_voice", "music", "tail")
DISCLAIMER_SECONDS = 5.0
MIN_THUMBNAIL_SECONDS = 0.01


def resolve_request_inputs(
    requests: DataFrame, media: DataFrame, *roles: str
) -> DataFrame:
    """Normalize each request's cut ``mode`` and join its media files by role."""
    mode = F.coalesce(
        F.nullif(F.lower(strip(non_empty("cut_mode"))), F.lit("default")),
        F.lit(KEEP_VIDEO),
    )
    return join_media_by_role(
        requests.select(
            "job_id", mode.alias("mode"), *[f"{role}_id" for role in roles]
        ),
        media,
        *roles,
    )


def missing_duration_checks(*roles: str) -> dict[str, Column]:
    """Build validation checks that flag a missing file or null duration for each of ``roles``."""
    duration_checks = {
        f"no_duration_{role}": F.col(role).isNotNull()
        & F.col(f"{role}.duration").isNull()
        for role in roles
    }
    return missing(*roles) | duration_checks


def _read_request_inputs(spark: SparkSession, data_dir: str, *roles: str) -> DataFrame:
    durations = read_media(spark, data_dir).select("media_id", "duration")
    return resolve_request_inputs(
        read_table(spark, data_dir, "content_requests"), durations, *roles
    )


def merged_duration(video_s: Column, voice_s: Column) -> Column:
    """Return the muxed duration: the video duration in the default mode, otherwise the shorter of the two."""
    return F.when(F.col("mode") == KEEP_VIDEO, video_s).otherwise(
        F.least(video_s, voice_s)
    )


@job
def voice_mux_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the trim action, padding and output duration for each video and voice track pair."""
    validated = validate(
        materialize(_read_request_inputs(spark, data_dir, "video", "voice")),
        missing_duration_checks("video", "voice"),
    )
    requests = Workspace(spark, output_dir).quarantine(
        "mux_requests", validated, "job_id"
    )
    video_s = F.col("video.duration")
    voice_s = F.col("voice.duration")
    mode = F.col("mode")
    action = (
        F.when(
            mode.isin(*TRIM_VIDEO_MODES) & (video_s - voice_s > TRIM_TOLERANCE),
            "trim_video",
        )
        .when(
            mode.isin(*TRIM_AUDIO_MODES) & (voice_s - video_s > TRIM_TOLERANCE),
            "trim_audio",
        )
        .otherwise("none")
    )
    output_s = merged_duration(video_s, voice_s)
    pad_s = F.greatest(output_s - voice_s, F.lit(0.0))
    return requests.select(
        "job_id",
        "mode",
        *alias_columns(
            video_s=video_s,
            audio_s=voice_s,
            action=action,
            output_s=output_s,
            pad_s=pad_s,
        ),
    )


@job
def dub_audio_fit(
    spark: SparkSession, data_dir: str, *, tolerance: float = STRETCH_TOLERANCE
) -> DataFrame:
    """Compute the stretch ratio that fits each voice track to its video, and the background music loop count."""
    valid_requests = filter_valid(
        validate(
            _read_request_inputs(spark, data_dir, "video", "voice", "music"),
            missing_duration_checks("video", "voice"),
        )
    )
    video_s = F.col("video.duration")
    voice_s = F.col("voice.duration")
    voice_ms, music_ms = (
        F.round(seconds * 1000).try_cast("long")
        for seconds in (voice_s, F.col("music.duration"))
    )
    needs_stretch = F.abs(video_s - voice_s) > tolerance
    loop_count = F.when(music_ms >= voice_ms, 1).otherwise(
        F.call_function("div", voice_ms, music_ms) + 1
    )
    return valid_requests.select(
        "job_id",
        *alias_columns(
            stretched=needs_stretch,
            stretch_ratio=F.when(needs_stretch, video_s / voice_s).otherwise(1.0),
            music_loops=F.when(music_ms > 0, loop_count),
            music_ms=F.when(music_ms > 0, voice_ms),
        ),
    )


def build_timeline() -> Column:
    """Build the timeline steps: five consecutive segments, then background music spanning all but the tail."""
    durations = {
        "thumbnail": F.greatest(
            1 / F.col("hook_video.fps"), F.lit(MIN_THUMBNAIL_SECONDS)
        ),
        "hook": merged_duration(
            F.col("hook_video.duration"), F.col("hook_voice.duration")
        ),
        "disclaimer": F.lit(DISCLAIMER_SECONDS),
        "body": merged_duration(F.col("video.duration"), F.col("voice.duration")),
        "tail": F.col("tail.duration"),
    }
    boundaries = list(accumulate(durations.values(), initial=F.lit(0.0)))
    spans = dict(zip(durations, zip(boundaries, boundaries[1:])))
    spans["music"] = (boundaries[0], spans["body"][1])
    needs_silence = {
        "thumbnail": True,
        "disclaimer": True,
        "tail": ~F.col("tail.has_audio"),
    }

    def build_step(step_no: int, name: str) -> Column:
        start, end = spans[name]
        fields = alias_columns(
            start_s=start, end_s=end, add_silence=F.lit(needs_silence.get(name, False))
        )
        return F.struct(
            *alias_columns(step_no=F.lit(step_no), step=F.lit(name)), *fields
        )

    return F.array(
        *[build_step(step_no, name) for step_no, name in enumerate(spans, start=1)]
    )


@job
def full_merge_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the final timeline for each video: thumbnail, hook, disclaimer, body, tail and background music.

    Timelines are stored with a digest of their inputs, so reruns recompute only requests whose inputs changed.
    """
    workspace = Workspace(spark, output_dir)
    media = with_streams(read_media(spark, data_dir)).select(
        "media_id", "size_bytes", "modified_at", "duration", "fps", "has_audio"
    )
    inputs = materialize(
        resolve_request_inputs(
            read_table(spark, data_dir, "content_requests"), media, *TIMELINE_ROLES
        )
    )
    missing_hook_fps = (
        F.col("hook_video").isNotNull() & F.col("hook_video.fps").isNull()
    )
    validated = validate(
        inputs,
        {
            **missing_duration_checks(*TIMELINE_ROLES),
            "no_picture_hook_video": missing_hook_fps,
        },
    )
    requests = workspace.quarantine("merge_requests", validated, "job_id")
    requests_with_digest = requests.withColumn(
        "digest", fingerprint("mode", *TIMELINE_ROLES)
    )
    steps = build_timeline().alias("steps")

    def compute_timelines(df: DataFrame) -> DataFrame:
        return df.select("job_id", "digest", steps)

    table = workspace.table(
        "timelines", compute_timelines(requests_with_digest).schema, ["job_id"]
    )
    return compute_missing(
        table, requests_with_digest, ["job_id", "digest"], compute_timelines
    ).select("job_id", F.inline("steps"))
