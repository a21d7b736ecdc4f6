"""Raw table schemas and readers. Each table is a Parquet file or directory at ``DATA_DIR/NAME.parquet``."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from loreloom.session import configure_session

KEY_VALUE_PAIRS_TYPE = "array<struct<k: string, v: string>>"
_PROCESS_PROBE = "struct<rss_bytes: bigint, cpu_user_s: double, cpu_system_s: double>"


class TableSpec(NamedTuple):
    """A table's schema and deduplication key."""

    schema: str
    key: tuple[str, ...]


TABLES = {
    # Every version of the knowledge base files. PDF and Word files arrive as per-page text.
    "kb_files": TableSpec(
        "file_id bigint, folder string, path string, modified_at timestamp_ntz, size_bytes bigint, content binary, "
        "page_texts array<string>, pdf_info struct<title: string, author: string, subject: string, keywords: string>, "
        "url string, http_status int",
        ("file_id",),
    ),
    # Upserts to vector collections, ordered by write_seq. The vector is in one of three columns.
    "point_writes": TableSpec(
        "write_seq bigint, collection_name string, point_id string, written_at timestamp_ntz, vector array<float>, "
        "embedding array<float>, vec_values array<float>, text string, source string, chunk int, ext string, "
        f"title string, doc_id string, poc_key string, meta {KEY_VALUE_PAIRS_TYPE}",
        ("write_seq",),
    ),
    # Queries against a collection, with their embedding and any recorded web search results.
    "ask_requests": TableSpec(
        "request_id bigint, asked_at timestamp_ntz, collection_name string, question string, "
        f"question_vector array<float>, top_k int, ext string, filters {KEY_VALUE_PAIRS_TYPE}, poc_key_hint string, "
        "web_fallback string, has_web_key boolean, web_results array<struct<title: string, content: string>>",
        ("request_id",),
    ),
    # Issue tracker API responses; body is JSON.
    "issue_fetches": TableSpec(
        "fetch_id bigint, fetched_at timestamp_ntz, url string, http_status int, body string, "
        "collection_name string, search_vector array<float>",
        ("fetch_id",),
    ),
    # Proof-of-concept reports, with attachments, an LLM summary and a publish request.
    "poc_records": TableSpec(
        "record_id bigint, submitted_at timestamp_ntz, poc_key string, title string, goal string, context string, "
        "steps_taken array<string>, commands array<string>, issues array<string>, fixes array<string>, "
        "outcome string, time_spent_mins int, tags array<string>, links array<string>, llm_reply string, "
        f"docs array<struct<doc_id: string, text: string>>, unique_tag string, meta {KEY_VALUE_PAIRS_TYPE}, "
        "publish struct<video_file: string, summary: string, kb_permalink: string, scheduled_time: string, "
        "audience: string>",
        ("record_id",),
    ),
    # Video and audio files with raw probe (JSON) and detector output. Times are in seconds.
    "media_files": TableSpec(
        "media_id bigint, kind string, path string, size_bytes bigint, modified_at timestamp_ntz, probe string, "
        "title string, source_url string, silence_log string, black_log string, scene_cuts array<double>, "
        "extra_terms array<string>",
        ("media_id",),
    ),
    # Speech recognition output (track 'asr') and downloaded captions (track is the caption language).
    "speech_segments": TableSpec(
        "media_id bigint, track string, seg_no int, start_s double, end_s double, text string, "
        "no_speech_prob double, received_at timestamp_ntz",
        ("media_id", "track", "seg_no"),
    ),
    # OCR text from video frames; bbox is x, y, width and height.
    "screen_lines": TableSpec(
        "media_id bigint, frame_path string, line_no int, t0 double, t1 double, bbox array<int>, text string",
        ("media_id", "frame_path", "line_no"),
    ),
    # Requests to produce a video, its thumbnails and a blog post. Null settings use their defaults.
    "content_requests": TableSpec(
        "job_id bigint, requested_at timestamp_ntz, script string, video_id bigint, voice_id bigint, "
        "hook_video_id bigint, hook_voice_id bigint, music_id bigint, tail_id bigint, cut_mode string, "
        "noise_no bigint, slides int, sample_every double, scene_sensitivity double, target_seconds int, "
        "min_line_len int, max_lines int, tell_mode string, thumb_times array<double>, evenly_n int, "
        "start_at double, end_at double, blog_topic string, blog_draft string, keywords array<string>, "
        "search_reply string",
        ("job_id",),
    ),
    # Extracted directories of labelled reviews and their URL lists.
    "review_files": TableSpec("path string, content string", ("path",)),
    # Lines from rotated service logs.
    "log_lines": TableSpec(
        "host string, file_name string, line_no int, file_modified_at timestamp_ntz, line string",
        ("host", "file_name", "line_no"),
    ),
    # Calls to expensive functions, with their uncached results; args and response are JSON.
    "service_calls": TableSpec(
        "call_id bigint, started_at timestamp_ntz, host string, function_name string, tag string, args string, "
        "failed boolean, out_bytes bigint, response string, wall_s double, cpu_count int, "
        f"probe_start {_PROCESS_PROBE}, probe_end {_PROCESS_PROBE}, context_id string, cost decimal(10, 4)",
        ("call_id",),
    ),
    # A raw corpus, its benchmark questions, and fetched web pages.
    "documents": TableSpec("doc_id bigint, text string", ("doc_id",)),
    "benchmark": TableSpec("item_id bigint, text string", ("item_id",)),
    "pages": TableSpec("page_id bigint, url string, html string", ("page_id",)),
}


def _table_path(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a raw table, including duplicate rows."""
    return (
        configure_session(spark)
        .read.schema(TABLES[table_name].schema)
        .parquet(_table_path(data_dir, table_name))
    )


def deduplicate(df: DataFrame, table_name: str) -> DataFrame:
    """Deduplicate ``df`` on the key columns of ``table_name``, which it must still contain.

    This triggers a shuffle, so filter rows and prune columns first where possible.
    """
    return df.dropDuplicates(list(TABLES[table_name].key))


def read_distinct(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a raw table and deduplicate it by key."""
    return deduplicate(read_table(spark, data_dir, table_name), table_name)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a raw table as a streaming file source."""
    reader = configure_session(spark).readStream.schema(TABLES[table_name].schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source rejects a plain path to a single file, but accepts a glob matching a file or directory.
    return reader.parquet(_table_path(data_dir, f"{{{table_name}}}"))
