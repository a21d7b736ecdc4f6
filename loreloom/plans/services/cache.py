"""A result cache for expensive calls, keyed by a hash of the function name and arguments to avoid recomputation."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loreloom.functions.core import alias_columns
from loreloom.functions.json_trees import to_canonical_json, load_object
from loreloom.jobs import job
from loreloom.operators.joins import lookup
from loreloom.operators.ordering import first_per_group
from loreloom.operators.validation import validate
from loreloom.session import materialize
from loreloom.sources.tables import read_distinct
from loreloom.sources.workspace import Workspace

# Excluded from the cache key because they affect how a call is made, not its result.
IGNORED_ARGUMENTS = ("self", "con", "conn", "client", "cursor", "session")

CALL_ORDER = ["started_at", "call_id"]
_ENTRY_SCHEMA = "call_hash string, function_name string, stored_at timestamp_ntz, stored_by bigint, out_bytes bigint"


def _canonical_call(function_name: str, args: str | None) -> str | None:
    arguments = load_object(args)
    if arguments is None:
        return None
    cache_key_args = {
        name: value
        for name, value in arguments.items()
        if name not in IGNORED_ARGUMENTS
    }
    return to_canonical_json({"args": cache_key_args, "function_name": function_name})


def with_call_hash(calls: DataFrame) -> DataFrame:
    """Add a ``call_hash`` column that is independent of JSON key order, whitespace and escaping in ``args``.

    The hash is null if ``args`` is not a JSON object.
    """

    @F.arrow_udf("string")
    def canonicalize_calls(names: pa.Array, arguments: pa.Array) -> pa.Array:
        return pa.array(
            map(_canonical_call, names.to_pylist(), arguments.to_pylist()), pa.string()
        )

    return calls.withColumn(
        "call_hash",
        F.sha1(canonicalize_calls.asNondeterministic()("function_name", "args")),
    )


def has_output() -> Column:
    """Return whether a call produced a cacheable result. Failed or empty results must never be served from cache."""
    return ~F.col("failed") & (F.coalesce("out_bytes", F.lit(0)) > 0)


def replay_calls(calls: DataFrame, workspace: Workspace) -> DataFrame:
    """Replay hashed calls against the workspace cache in start order, update it, and return each call's outcome.

    For each hash, the earliest call with output across all runs populates the entry and all later calls are cache
    hits, so reruns are idempotent.
    """
    cache = workspace.table("call_cache", _ENTRY_SCHEMA, ["call_hash"])
    call_position = F.struct(*CALL_ORDER)
    stored_by = F.col("stored_by")
    entry_position = F.struct("stored_at", "stored_by")
    first_calls = first_per_group(
        calls.where(has_output()), ["call_hash"], CALL_ORDER, 1
    )
    candidates = first_calls.join(
        cache.read().select("call_hash", "stored_at", "stored_by"), "call_hash", "left"
    )
    entry_columns = alias_columns(
        stored_at=F.col("started_at"), stored_by=F.col("call_id")
    )
    updates = candidates.where(stored_by.isNull() | (call_position < entry_position))
    cache.upsert(
        updates.select("call_hash", "function_name", *entry_columns, "out_bytes")
    )

    entries = cache.read().select("call_hash", "stored_by", "stored_at")
    is_cached = stored_by.isNotNull() & (call_position >= entry_position)
    outcome = (
        F.when(stored_by == F.col("call_id"), "stored")
        .when(is_cached, "hit")
        .when(F.col("failed"), "failed")
        .otherwise("empty")
    )
    return lookup(calls, entries, ["call_hash"], "left").select(
        "call_id",
        "call_hash",
        *alias_columns(outcome=outcome, served_by=F.when(is_cached, stored_by))
    )


@job
def cached_render_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay recorded calls against a persistent cache shared by all hosts, and report each call's outcome."""
    workspace = Workspace(spark, output_dir)
    calls = with_call_hash(read_distinct(spark, data_dir, "service_calls"))
    hashed = materialize(
        calls.select(*CALL_ORDER, "call_hash", "function_name", "failed", "out_bytes")
    )
    validated = validate(hashed, {"unreadable_arguments": F.col("call_hash").isNull()})
    return replay_calls(
        workspace.quarantine("service_calls", validated, "call_id"), workspace
    )
