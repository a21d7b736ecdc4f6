"""Streaming service metrics: hourly telemetry and result cache savings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loreloom.functions.core import alias_columns
from loreloom.functions.times import start_of_hour
from loreloom.jobs import job
from loreloom.operators.joins import lookup
from loreloom.plans.services.cache import CALL_ORDER, has_output, with_call_hash
from loreloom.plans.services.logs import parse_events
from loreloom.session import materialize
from loreloom.sources.tables import stream_table, deduplicate
from loreloom.sources.workspace import Workspace
from loreloom.streaming.runner import run_stream

SLOW_CALL_MS = 2000

_CALL_SCHEMA = (
    "call_hash string, started_at timestamp_ntz, call_id bigint, wall_s double"
)
_ENTRY_SCHEMA = f"{_CALL_SCHEMA}, function_name string, out_bytes bigint, hits bigint, saved_s double"


def aggregate_hourly_metrics(
    events: DataFrame, slow_call_ms: int = SLOW_CALL_MS
) -> DataFrame:
    """Aggregate call, error and latency metrics per function and clock hour from batch or streaming events."""
    error_count = F.count_if(F.col("status") == "error")
    return events.groupBy(
        start_of_hour("ts").alias("window_start"), "function_name"
    ).agg(
        *alias_columns(
            calls=F.count("*"),
            errors=error_count,
            slow_calls=F.count_if(F.col("latency_ms") >= slow_call_ms),
            error_rate=error_count / F.count("*"),
            max_latency_ms=F.max("latency_ms"),
        )
    )


@job
def stream_telemetry_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    slow_call_ms: int = SLOW_CALL_MS,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream service logs into hourly call, error and slow-call counts per function. Late logs are never dropped."""
    workspace = Workspace(spark, output_dir)
    metrics = aggregate_hourly_metrics(
        parse_events(stream_table(spark, data_dir, "log_lines", files_per_batch)),
        slow_call_ms,
    )
    table = workspace.table(
        "hourly_telemetry", metrics.schema, ["window_start", "function_name"]
    )
    run_stream(
        metrics,
        workspace,
        "log_lines",
        lambda batch, label: table.upsert(materialize(batch), label),
        every,
    )
    return table.read()


def merge_cache_entries(
    calls: DataFrame, entries: DataFrame, no_output_calls: DataFrame
) -> DataFrame:
    """Merge new ``calls`` with the existing ``entries`` and ``no_output_calls`` for their hashes into updated entries.

    An entry can only be reassigned to an earlier call, so existing hits remain valid and are stored only as totals.
    Of the calls already processed, only the one that previously populated the entry and the no-output calls before it
    can become new hits.
    """
    sort_key = F.struct(*CALL_ORDER)
    joined_df = lookup(
        no_output_calls,
        entries.select("call_hash", sort_key.alias("holder")),
        ["call_hash"],
        "left",
    )
    uncounted = joined_df.where(
        F.col("holder").isNull() | (sort_key < F.col("holder"))
    ).drop("holder")
    candidates = calls.unionByName(entries, allowMissingColumns=True).unionByName(
        uncounted, allowMissingColumns=True
    )

    call_info = F.struct(
        sort_key.alias("position"), "wall_s", "function_name", "out_bytes"
    )
    owners = (
        candidates.where(F.col("out_bytes").isNotNull())
        .groupBy("call_hash")
        .agg(F.min(call_info).alias("holder"))
    )
    is_hit = sort_key > F.col("holder.position")
    totals = alias_columns(
        hits=F.zeroifnull(F.sum("hits")) + F.count_if(is_hit),
        saved_s=F.zeroifnull(F.sum("saved_s"))
        + F.sum(F.when(is_hit, F.col("wall_s")).otherwise(0.0)),
    )
    aggregated_df = (
        lookup(candidates, owners, ["call_hash"])
        .groupBy("call_hash", "holder")
        .agg(*totals)
    )
    return aggregated_df.select("*", "holder.*", "holder.position.*").select(
        entries.columns
    )


@job
def stream_call_cache(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the result cache index from a stream of calls, tracking the hit count and time saved per entry."""
    workspace = Workspace(spark, output_dir)
    index = workspace.table("cache_index", _ENTRY_SCHEMA, ["call_hash"], bucketed=True)
    no_output = workspace.table(
        "fruitless_calls", _CALL_SCHEMA, ["call_hash", "call_id"], bucketed=True
    )

    def upsert_batch(batch: DataFrame, label: str) -> None:
        calls = materialize(batch)
        hashes = calls.select("call_hash").distinct()
        # Upsert the index first so the merge does not read this batch's no-output calls as previously processed.
        index.upsert(
            merge_cache_entries(
                calls, index.read(matching=hashes), no_output.read(matching=hashes)
            ),
            label,
        )
        no_output.upsert(
            calls.where(F.col("out_bytes").isNull()).select(no_output.schema.names),
            label,
        )

    call_stream = stream_table(
        spark, data_dir, "service_calls", files_per_batch
    ).select(
        *CALL_ORDER,
        "function_name",
        "args",
        "wall_s",
        F.when(has_output(), F.col("out_bytes")).alias("out_bytes"),
    )
    hashed_calls = with_call_hash(deduplicate(call_stream, "service_calls")).where(
        F.col("call_hash").isNotNull()
    )
    run_stream(
        hashed_calls.drop("args"), workspace, "service_calls", upsert_batch, every
    )
    entries = index.read().withColumnRenamed("call_id", "stored_by")
    return entries.select(
        "call_hash", "function_name", "stored_by", "out_bytes", "hits", "saved_s"
    )
