"""Build thumbnail generation briefs, select frames to extract and split videos into scenes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loreloom.functions.core import let, alias_columns, coalesce_array
from loreloom.functions.numbers import clamp, is_finite, round_half_even
from loreloom.functions.paths import stem, strip_query_string
from loreloom.functions.text import (
    cut,
    find_all,
    lines,
    coalesce_text,
    render,
    strip,
    words,
)
from loreloom.jobs import job
from loreloom.operators.evaluation import repeat_rows, with_computed
from loreloom.operators.validation import validate, missing
from loreloom.plans.media.probes import read_media, read_videos, join_media_by_role
from loreloom.plans.media.requests import request_checks
from loreloom.sources.datasets import CSV
from loreloom.sources.tables import read_table
from loreloom.sources.workspace import Workspace

# Topic precedence: a labelled line, then the first sufficiently long line, then the default.
TOPIC_LINE = r"(?imdU)^[^\S\n]*+(title|topic)\s*+:\s*(.+)"
MIN_TOPIC_LENGTH, MAX_TOPIC_LENGTH = 7, 140
DEFAULT_TOPIC = "YouTube Automation Tutorial"

# Headlines omit stop words and put priority words first, in the order listed.
STOP_WORDS = "the a an and or to for of in on with using from by how what why this that your you my is are be"
PRIORITY_WORDS = "n8n youtube automation ai agent workflow fastapi aws"
HEADLINE_WORDS = 4
MIN_HEADLINE_LENGTH = 8
MAX_HEADLINE_LENGTH = 28

BACKGROUND_PROMPT = (
    "A bold, uncluttered backdrop for a video thumbnail about {topic}. Keep the detail on the left and leave the right "
    "half plain for a headline. No lettering, logos or watermarks."
)

DEFAULT_THUMBNAILS = 5
DEFAULT_FIRST_THUMBNAIL_AT = 5.0


def with_topic(requests: DataFrame) -> DataFrame:
    """Add the ``topic`` extracted from ``script`` and its ``origin``: 'label', 'first_line' or 'default'."""
    stripped = F.transform(lines("script"), lambda line: strip(line))
    first_long_line = F.get(
        F.filter(stripped, lambda line: F.length(line) >= MIN_TOPIC_LENGTH), 0
    )
    candidates = with_computed(
        requests,
        label=strip(F.get(find_all("script", TOPIC_LINE, 2), 0)),
        first_line=strip(cut(first_long_line, MAX_TOPIC_LENGTH)),
    )
    origin = F.when(F.col("label").isNotNull(), "label").when(
        F.col("first_line").isNotNull(), "first_line"
    )
    return candidates.withColumns(
        {
            "topic": F.coalesce("label", "first_line", F.lit(DEFAULT_TOPIC)),
            "origin": origin.otherwise("default"),
        }
    )


@job
def script_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each script's topic from its labelled title line or first sufficiently long line, or use a default."""
    requests = read_table(spark, data_dir, "content_requests").where(
        F.col("script").isNotNull()
    )
    return with_topic(requests).select("job_id", "topic", "origin")


def build_headline(topic: Column) -> Column:
    """Build an uppercase headline from the topic's keywords, falling back to the truncated topic if too short."""

    def to_upper_array(text: str) -> Column:
        return F.split(F.lit(text.upper()), " ")

    def join_top_keywords(keywords: Column) -> Column:
        ordered = F.array_union(
            F.array_intersect(to_upper_array(PRIORITY_WORDS), keywords), keywords
        )
        return F.array_join(F.slice(ordered, 1, HEADLINE_WORDS), " ")

    tokens = F.transform(find_all(topic, "[A-Za-z0-9+-]+"), lambda word: F.upper(word))
    phrase = let(F.array_except(tokens, to_upper_array(STOP_WORDS)), join_top_keywords)
    valid_phrase = let(
        phrase, lambda text: F.when(F.length(text) >= MIN_HEADLINE_LENGTH, text)
    )
    return strip(
        cut(
            F.coalesce(valid_phrase, F.upper(cut(topic, MAX_HEADLINE_LENGTH))),
            MAX_HEADLINE_LENGTH,
        )
    )


@job
def thumbnail_brief_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive a thumbnail headline, short ID and image prompt from each script."""
    validated = validate(
        read_table(spark, data_dir, "content_requests"),
        request_checks("script", "noise_no"),
    )
    requests = Workspace(spark, output_dir).quarantine(
        "thumbnail_briefs", validated, "job_id"
    )
    return with_topic(requests).select(
        "job_id",
        "topic",
        *alias_columns(
            headline=build_headline(F.col("topic")),
            script_id=cut(F.md5("script"), 8),
            background_prompt=render(BACKGROUND_PROMPT),
        ),
    )


@job
def thumbnail_batch_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List each video's thumbnail timestamps and file names, spacing them evenly unless explicit times are given."""
    media = read_media(spark, data_dir).select(
        "media_id",
        *alias_columns(
            stem=stem("path"),
            length=F.coalesce(round_half_even("duration", 2), F.lit(0.0)),
        ),
    )
    duration = F.col("video.length")
    start = F.col("start")
    end = F.col("end")
    zero = F.lit(0.0)
    prepared = join_media_by_role(
        read_table(spark, data_dir, "content_requests"), media, "video"
    ).withColumns(
        {
            "given": F.filter(
                coalesce_array("thumb_times"), lambda time: is_finite(time)
            ),
            "evenly": F.greatest(
                F.coalesce(F.nullifzero("evenly_n"), F.lit(DEFAULT_THUMBNAILS)),
                F.lit(1),
            ),
            "start": F.coalesce("start_at", F.lit(DEFAULT_FIRST_THUMBNAIL_AT)),
            "end": F.coalesce("end_at", F.greatest(duration - 1, zero)),
        }
    )
    has_explicit_times = F.size("given") > 0
    has_range = is_finite(start) & is_finite(end) & (end > start)
    checks = {
        **missing("video"),
        "empty_range": F.col("video").isNotNull() & ~has_explicit_times & ~has_range,
    }
    requests = Workspace(spark, output_dir).quarantine(
        "thumbnail_batches", validate(prepared, checks), "job_id"
    )

    index = F.col("index").cast("int")
    even_time = round_half_even(start + index * ((end - start) / F.col("evenly")), 2)
    return repeat_rows(
        requests,
        F.when(has_explicit_times, F.size("given")).otherwise(F.col("evenly")),
        "index",
    ).select(
        "job_id",
        *alias_columns(
            thumb_no=index + 1,
            at_seconds=F.when(
                has_explicit_times, clamp(F.get("given", index), 0.0, duration)
            ).otherwise(even_time),
            file_name=F.format_string("%s_thumb_%02d.jpg", "video.stem", index + 1),
        ),
    )


def scenes(videos: DataFrame) -> DataFrame:
    """Split each video with a known duration at its cuts, producing scenes that cover it without gaps."""
    duration = F.col("duration")
    valid_cuts = F.filter(
        coalesce_array("scene_cuts"), lambda time: (time > 0) & (time < duration)
    )
    title_prefix = F.array_join(F.slice(words(coalesce_text("title")), 1, 2), "_")
    prepared = with_computed(
        videos.where(duration.isNotNull()),
        cuts=F.sort_array(F.array_distinct(valid_cuts)),
        folder=F.regexp_replace(title_prefix, r"[^\p{L}\p{N}_]", ""),
        clean_url=strip_query_string("source_url"),
    )
    spans = F.arrays_zip(
        F.array_prepend("cuts", 0.0).alias("start"),
        F.array_append("cuts", duration).alias("end"),
    )
    scene_number = F.col("index") + 1
    start = F.col("span.start")
    end = F.col("span.end")
    return prepared.select(
        "media_id", "folder", "clean_url", F.posexplode(spans).alias("index", "span")
    ).select(
        "media_id",
        *alias_columns(
            scene_number=scene_number,
            start_time_sec=start,
            end_time_sec=end,
            duration_sec=round_half_even(end - start, 2),
            thumbnail=F.format_string("scene_%03d.jpg", scene_number),
            clip=F.format_string("scene_%03d.mp4", scene_number),
        ),
        "folder",
        "clean_url",
    )


@job
def scene_export_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert detected cuts into a numbered scene table with thumbnail and clip names, and export it as CSV."""
    scene_table = scenes(read_videos(spark, data_dir))
    Workspace(spark, output_dir).dataset("scenes", CSV).write(scene_table)
    return scene_table
