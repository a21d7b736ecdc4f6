"""Rotated service log processing: telemetry parsing, latency percentiles, and retention checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loreloom.functions.core import alias_columns
from loreloom.functions.json_values import members, parse_object, string_at
from loreloom.functions.times import parse_iso_milliseconds
from loreloom.jobs import job
from loreloom.operators.evaluation import repartition_small_scan, with_computed
from loreloom.session import materialize
from loreloom.sources.tables import read_table, deduplicate
from loreloom.sources.workspace import Workspace

# Matches "TIME - LEVEL - LOGGER - MESSAGE - Line: N", capturing the text between the third and last separators.
LOG_LINE_PATTERN = r"(?s)\A(?>.*? - ){3}(.*) - Line: \d+\z"
EVENT_NAME = "resource_monitor"
CONTEXT_SCHEMA = "tag string, status string, latency_ms bigint"
PROCESS_SCHEMA = "cpu_percent_window double, rss_mb_start double, rss_mb_end double"

QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}

# The rank error of an estimate is at most the call count divided by this value.
QUANTILE_ACCURACY = 10_000
RETENTION_DAYS = 30


def parse_events(log_lines: DataFrame) -> DataFrame:
    """Parse and deduplicate telemetry events from batch or streaming ``log_lines``, skipping all other lines."""
    with_json = log_lines.where(F.col("line").contains("{"))
    messages = with_computed(
        with_json, message=parse_object(F.regexp_extract("line", LOG_LINE_PATTERN, 1))
    )
    telemetry_messages = with_computed(
        messages.where(
            F.try_variant_get("message", "$.log_message", "string") == EVENT_NAME
        ),
        ts=parse_iso_milliseconds(string_at("message", "$.TS")),
        function_name=string_at("message", "$.log_context.function"),
    )
    context = members("message", CONTEXT_SCHEMA, "$.log_context")
    process = members("message", PROCESS_SCHEMA, "$.log_context.proc")
    rss_growth = process["rss_mb_end"] - process["rss_mb_start"]
    events = telemetry_messages.dropna(subset=["ts", "function_name"]).select(
        "host",
        "file_name",
        "line_no",
        F.split("line", " - ", 3)[1].alias("level"),
        "ts",
        "function_name",
        *alias_columns(
            **context,
            cpu_percent=process["cpu_percent_window"],
            rss_mb_growth=rss_growth,
        ),
    )
    return deduplicate(events, "log_lines")


@job
def telemetry_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse typed telemetry events from the raw lines of rotated service logs."""
    return parse_events(
        repartition_small_scan(read_table(spark, data_dir, "log_lines"))
    )


@job
def latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each function's median and tail latency from mergeable sketches, to set slow-call thresholds."""
    events = telemetry_parse(spark, data_dir).where(F.col("latency_ms").isNotNull())
    percentiles = F.percentile_approx(
        "latency_ms", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    estimates = {name: percentiles[index] for index, name in enumerate(QUANTILES)}
    return events.groupBy("function_name").agg(
        *alias_columns(calls=F.count("*"), **estimates, max_ms=F.max("latency_ms"))
    )


def flag_expired_log_files(
    log_lines: DataFrame, retention_days: int = RETENTION_DAYS, as_of: str | None = None
) -> DataFrame:
    """Return each rotated log file with its timestamp and whether it is ``expired`` at ``as_of``.

    ``as_of`` defaults to the latest modification time across all files.
    """
    files = materialize(
        log_lines.groupBy("host", "file_name").agg(
            *alias_columns(
                lines=F.count_distinct("line_no"), modified_at=F.max("file_modified_at")
            )
        )
    )
    reference_time = (
        F.lit(as_of).cast("timestamp_ntz")
        if as_of
        else files.select(F.max("modified_at")).scalar()
    )
    file_name = F.col("file_name")
    year, month, day = (
        F.regexp_extract(file_name, r"_(\d{4})(\d\d)(\d\d)_[^_]*\z", group)
        for group in (1, 2, 3)
    )
    date_from_name = parse_iso_milliseconds(
        F.format_string("%s-%s-%sT00:00:00.000", year, month, day)
    )
    file_time = F.coalesce(date_from_name, "modified_at")
    return files.where(file_name.endswith(".log") & file_name.contains("_")).select(
        "host",
        "file_name",
        "lines",
        *alias_columns(
            file_time=file_time,
            dated_by=F.when(date_from_name.isNull(), "mtime").otherwise("name"),
            expired=file_time
            < reference_time - F.make_dt_interval(F.lit(retention_days)),
        ),
    )


@job
def log_retention_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    retention_days: int = RETENTION_DAYS,
    as_of: str | None = None,
) -> DataFrame:
    """Flag expired log files by the date in the file name, falling back to modification time. No files are deleted."""
    files = flag_expired_log_files(
        read_table(spark, data_dir, "log_lines"), retention_days, as_of
    )
    Workspace(spark, output_dir).publish(
        "expired_logs", files.where(F.col("expired")).drop("expired")
    )
    return files
