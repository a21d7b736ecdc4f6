"""Parse media probe output and join media metadata to the requests that reference it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loreloom.functions.core import let, alias_columns
from loreloom.functions.json_values import array_at, parse_object, string_at
from loreloom.functions.numbers import (
    MEGABYTE,
    is_finite,
    parse_decimal,
    round_half_even,
)
from loreloom.functions.paths import base_name
from loreloom.functions.text import first_non_empty
from loreloom.jobs import job
from loreloom.operators.evaluation import with_computed
from loreloom.operators.joins import lookup
from loreloom.sources.tables import read_table

# Defaults for missing or out-of-range stream properties.
DEFAULT_FPS, MAX_FPS = 30.0, 240.0
DEFAULT_SAMPLE_RATE = 44100


def _get_string(document: Column | str, path: str) -> Column:
    return F.try_variant_get(document, path, "string")


def _get_integer(document: str, path: str) -> Column:
    """Extract an integer, which probes may encode as either a number or a string."""
    return _get_string(document, path).try_cast("int")


def _duration(report: str) -> Column:
    seconds = parse_decimal(_get_string(report, "$.format.duration"))
    return let(seconds, lambda value: F.when((value > 0) & is_finite(value), value))


def _first_stream(report: str, codec_type: str) -> Column:
    return F.get(
        F.filter(
            array_at(report, "$.streams"),
            lambda item: _get_string(item, "$.codec_type") == codec_type,
        ),
        0,
    )


def _frame_rate(stream: Column) -> Column:
    def parse_fraction(parts: Column) -> Column:
        return F.when(
            F.size(parts) == 2,
            F.try_divide(parse_decimal(parts[0]), parse_decimal(parts[1])),
        )

    fraction = first_non_empty(
        _get_string(stream, "$.r_frame_rate"), _get_string(stream, "$.avg_frame_rate")
    )
    rate = let(F.split(fraction, "/"), parse_fraction)
    return let(
        rate,
        lambda value: F.when((value > 0) & (value <= MAX_FPS), value).otherwise(
            DEFAULT_FPS
        ),
    )


def with_duration(media: DataFrame) -> DataFrame:
    """Add each file's parsed probe ``report`` and its ``duration`` (null unless positive and finite)."""
    return with_computed(
        with_computed(media, report=parse_object("probe")), duration=_duration("report")
    )


def with_streams(media: DataFrame) -> DataFrame:
    """Add the first video (``picture``) and audio (``sound``) streams, ``fps`` and ``has_audio``.

    Expects the output of ``with_duration``.
    """
    streams = with_computed(
        media,
        picture=_first_stream("report", "video"),
        sound=_first_stream("report", "audio"),
    )
    video_stream = F.col("picture")
    return with_computed(
        streams,
        fps=F.when(video_stream.isNotNull(), _frame_rate(video_stream)),
        has_audio=F.col("sound").isNotNull(),
    )


def read_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all media files and add their ``duration``."""
    return with_duration(read_table(spark, data_dir, "media_files"))


def read_video_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the video files without parsing their probes."""
    return read_table(spark, data_dir, "media_files").where(F.col("kind") == "video")


def read_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the video files and add their ``duration``."""
    return with_duration(read_video_files(spark, data_dir))


def file_metadata() -> Column:
    """Return a struct of a file's name, path, size and duration, formatted for display."""
    return F.struct(
        *alias_columns(
            filename=base_name("path"),
            path=F.col("path"),
            size_mb=round_half_even(F.col("size_bytes") / MEGABYTE, 2),
            duration_s=round_half_even("duration", 2),
        )
    )


def join_media_by_role(requests: DataFrame, media: DataFrame, *roles: str) -> DataFrame:
    """For each role, add a struct of that name holding the ``media`` row referenced by ``ROLE_id``, or null.

    All roles are resolved in a single join, where the few files shared by many requests are hot keys.
    """
    media_structs = media.select("media_id", F.struct("*").alias("file"))
    if len(roles) == 1:
        joined = lookup(
            requests.withColumn("media_id", F.col(f"{roles[0]}_id")),
            media_structs,
            ["media_id"],
            "left",
        )
        return joined.select(*requests.columns, F.col("file").alias(roles[0]))
    exploded = requests.select(
        "*",
        F.posexplode(F.array(*[f"{role}_id" for role in roles])).alias(
            "role", "media_id"
        ),
    )
    role_columns = [
        F.max(F.when(F.col("role") == i, F.col("file"))).alias(role)
        for i, role in enumerate(roles)
    ]
    return (
        lookup(exploded, media_structs, ["media_id"], "left")
        .groupBy(requests.columns)
        .agg(*role_columns)
    )


@job
def media_probe_props(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each probe into size, duration, video and audio properties, with safe defaults for missing values."""
    has_video = F.col("picture").isNotNull()
    default_layout = F.when(_get_integer("sound", "$.channels") == 1, "mono").otherwise(
        "stereo"
    )
    properties = {
        "width": _get_integer("picture", "$.width"),
        "height": _get_integer("picture", "$.height"),
        "fps": F.col("fps"),
        "has_audio": F.col("has_audio"),
        "sample_rate": F.coalesce(
            _get_integer("sound", "$.sample_rate"), F.lit(DEFAULT_SAMPLE_RATE)
        ),
        "layout": first_non_empty(
            string_at("sound", "$.channel_layout"), default_layout
        ),
    }
    status = (
        F.when(has_video, "ok")
        .when(F.col("report").isNull(), "bad_probe")
        .otherwise("no_video")
    )
    metadata = file_metadata()
    return with_streams(read_media(spark, data_dir)).select(
        "media_id",
        *alias_columns(
            size_mb=metadata["size_mb"],
            status=status,
            duration_s=metadata["duration_s"],
        ),
        *[F.when(has_video, value).alias(name) for name, value in properties.items()],
    )
