"""Transform raw call records into telemetry events, structured logs, samples and parsed responses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loreloom.functions.core import alias_columns
from loreloom.functions.json_values import (
    array_at,
    ascii_literal,
    at,
    number_at,
    build_json_object,
    parse_object,
)
from loreloom.functions.numbers import MEGABYTE, is_finite, round_half_even
from loreloom.functions.times import iso_milliseconds
from loreloom.jobs import job
from loreloom.operators.evaluation import with_computed
from loreloom.operators.ordering import number_within_groups
from loreloom.operators.validation import validate
from loreloom.session import materialize
from loreloom.sources.datasets import JSON_LINES, TEXT
from loreloom.sources.tables import read_distinct, read_table, deduplicate
from loreloom.sources.workspace import Workspace

MIN_WALL_SECONDS = 1e-9
EMBEDDING_FUNCTION = "embed_text"

# Minimum latency in milliseconds for calls with these tags to be recorded.
SLOW_ONLY_TAGS = {"thumbnail": 2000}

# Embedding response formats in order of precedence: (JSON path that identifies the format, JSON path to the vector).
REPLY_SHAPES = {
    "embedding": ("$.embedding", "$.embedding"),
    "data": ("$.data[0]", "$.data[0].embedding"),
    "embeddings": ("$.embeddings[0]", "$.embeddings[0]"),
}


def _log_level() -> Column:
    return F.when(F.col("failed"), "ERROR").otherwise("INFO")


def telemetry_events(calls: DataFrame, slow_only_tags: dict[str, int]) -> DataFrame:
    """Compute each call's latency, CPU utilization, and memory usage before and after the call."""
    wall_seconds = F.greatest(
        F.when(is_finite("wall_s"), F.col("wall_s")), F.lit(MIN_WALL_SECONDS)
    )
    before = F.col("probe_start")
    after = F.col("probe_end")
    cpu_seconds = (after["cpu_user_s"] + after["cpu_system_s"]) - (
        before["cpu_user_s"] + before["cpu_system_s"]
    )
    metrics = {
        "cpu_percent": cpu_seconds
        / wall_seconds
        * 100
        / F.coalesce(F.nullifzero("cpu_count"), F.lit(1)),
        "rss_mb_start": before["rss_bytes"] / MEGABYTE,
        "rss_mb_end": after["rss_bytes"] / MEGABYTE,
        "rss_mb_delta": (after["rss_bytes"] - before["rss_bytes"]) / MEGABYTE,
    }
    timed_calls = calls.withColumn("latency_ms", F.floor(wall_seconds * 1000))
    for tag, threshold in slow_only_tags.items():
        timed_calls = timed_calls.where(
            ~F.col("tag").eqNullSafe(tag) | (F.col("latency_ms") >= threshold)
        )
    return timed_calls.select(
        _log_level().alias("level"),
        "call_id",
        "function_name",
        "tag",
        F.when(F.col("failed"), "error").otherwise("ok").alias("status"),
        "latency_ms",
        *[round_half_even(value, 2).alias(name) for name, value in metrics.items()],
    )


@job
def resource_monitor_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    slow_only_tags: dict | None = None,
) -> DataFrame:
    """Publish telemetry events from each call's start and end probes, excluding fast thumbnail calls by default."""
    thresholds = SLOW_ONLY_TAGS if slow_only_tags is None else slow_only_tags
    events = telemetry_events(
        read_distinct(spark, data_dir, "service_calls"), thresholds
    )
    return (
        Workspace(spark, output_dir)
        .publish("telemetry_events", events, JSON_LINES)
        .drop("level")
    )


def log_record() -> Column:
    """Serialize a call as one line of ASCII JSON. Top-level nulls are omitted; cost is a string to keep precision."""
    context = {
        "ID": F.col("context_id"),
        "host": F.col("host"),
        "cost": F.col("cost").cast("string"),
    }
    return build_json_object(
        {
            "log_level": F.format_string('"%s"', _log_level()),
            "log_message": ascii_literal("function_name"),
            "tag": ascii_literal("tag"),
            "Context": build_json_object(
                {name: ascii_literal(value) for name, value in context.items()},
                keep_nulls=True,
            ),
            "TS": F.format_string('"%s"', iso_milliseconds("started_at")),
            "ID": ascii_literal("context_id"),
        }
    )


@job
def json_log_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write calls as structured JSON log records to text files partitioned by day."""
    calls = read_distinct(spark, data_dir, "service_calls")
    records = materialize(
        calls.select(
            "call_id",
            *alias_columns(line=log_record(), day=F.col("started_at").cast("date")),
        )
    )
    by_day = records.drop("call_id").hint("rebalance", "day")
    Workspace(spark, output_dir).dataset("call_logs", TEXT).write(
        by_day, partition_by=["day"]
    )
    return records.drop("day")


@job
def call_sampling(
    spark: SparkSession, data_dir: str, *, sample_rate: int = 10
) -> DataFrame:
    """Sample every ``sample_rate``-th call per host and function, ordered by start time."""
    if sample_rate < 1:
        raise ValueError(f"sample_rate must be at least 1, not {sample_rate}")
    calls = read_distinct(spark, data_dir, "service_calls").select(
        "call_id", "host", "function_name", "started_at"
    )
    numbered = number_within_groups(
        calls, ["host", "function_name"], ["started_at", "call_id"], "call_no"
    )
    sampled = numbered.where(F.col("call_no") % sample_rate == 0)
    return sampled.select("call_id", "host", "function_name", "call_no", "started_at")


def parse_embedding_replies(calls: DataFrame) -> DataFrame:
    """Parse each ``response`` into a ``vector``, its detected format (``shape``) and a parse ``status``.

    The first matching format is used, with no fallback to later formats if its vector is invalid.
    """

    def match_shape(shape: str, marker_path: str, vector_path: str) -> Column:
        return F.when(
            at("reply", marker_path).isNotNull(),
            F.struct(
                *alias_columns(shape=F.lit(shape), value=at("reply", vector_path))
            ),
        )

    first_match = F.coalesce(
        *[match_shape(shape, *paths) for shape, paths in REPLY_SHAPES.items()]
    )
    parsed = with_computed(
        with_computed(calls, reply=parse_object("response")), found=first_match
    )
    as_floats = F.transform(
        array_at("found.value", "$"),
        lambda element: number_at(element, "$").cast("float"),
    )
    numbers = F.col("numbers")
    status = (
        F.when(F.col("reply").isNull(), "malformed")
        .when(F.array_size(numbers) == 0, "empty")
        .when(F.forall(numbers, lambda number: number.isNotNull()), "ok")
        .otherwise("missing")
    )
    vector = F.when(F.col("status") == "ok", numbers)
    with_status = with_computed(parsed, numbers=as_floats).withColumn("status", status)
    return with_status.select(
        "call_id",
        "status",
        "found.shape",
        *alias_columns(dim=F.array_size(vector), vector=vector),
    )


@job
def embedding_response_parse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract vectors from embedding responses in the three supported formats, and quarantine invalid responses."""
    is_successful_embedding = (F.col("function_name") == EMBEDDING_FUNCTION) & ~F.col(
        "failed"
    )
    calls = deduplicate(
        read_table(spark, data_dir, "service_calls").where(is_successful_embedding),
        "service_calls",
    )
    responses = materialize(parse_embedding_replies(calls))
    error_conditions = {
        status: F.col("status") == status
        for status in ("malformed", "missing", "empty")
    }
    Workspace(spark, output_dir).quarantine(
        "embedding_replies", validate(responses, error_conditions), "call_id"
    )
    return responses
