"""Batch inference with expensive user functions, with per-row error capture and reuse of stored results."""

import time
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from loreloom.session import materialize
from loreloom.sources.datasets import KeyedTable


def map_with_retries(
    rows: DataFrame,
    load_func: Callable[[], Callable],
    input_cols: Sequence[str],
    result_type: str,
    *,
    attempts: int = 1,
    retry_seconds: float = 1.0,
    concurrency: int = 1,
) -> DataFrame:
    """Call a function on the ``input_cols`` of each row and add ``result`` and ``error`` columns.

    Each task gets the function from ``load_func`` once and keeps ``concurrency`` calls in flight. A call that raises,
    or returns something other than ``result_type``, is tried up to ``attempts`` times with exponential backoff.
    """
    outcome_schema = StructType.fromDDL(f"result {result_type}, error string")
    arrow_type = to_arrow_type(outcome_schema)

    def call_with_retries(func: Callable, args: tuple) -> dict:
        error = None
        for attempt in range(attempts):
            if attempt:
                time.sleep(retry_seconds * 2 ** (attempt - 1))
            try:
                return {
                    "result": pa.scalar(func(*args), arrow_type["result"].type).as_py()
                }
            except Exception as exc:
                error = f"{type(exc).__name__}: {exc}"
        return {"error": error.encode(errors="replace").decode()}

    @F.arrow_udf(outcome_schema)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = load_func()
        with ThreadPoolExecutor(concurrency) as pool:
            map_func = pool.map if concurrency > 1 else map
            for batch in batches:
                row_args = zip(*(column.to_pylist() for column in batch.flatten()))
                yield pa.array(
                    list(
                        map_func(lambda args: call_with_retries(func, args), row_args)
                    ),
                    arrow_type,
                )

    outcomes_df = rows.withColumn(
        "_outcome", process_batches.asNondeterministic()(F.struct(*input_cols))
    )
    return outcomes_df.select(*rows.columns, "_outcome.*")


def compute_missing(
    table: KeyedTable,
    input_df: DataFrame,
    on: Sequence[str],
    compute: Callable[[DataFrame], DataFrame],
    commits: int = 1,
    is_done: Column | None = None,
) -> DataFrame:
    """Compute and upsert results for the input rows missing from ``table``; return the results for all input rows.

    Stored rows that fail ``is_done`` are recomputed. With ``commits`` above 1, results are committed in that many
    batches, so an interruption loses at most one batch.
    """
    on = list(on)
    is_first_run = not table.exists
    completed_df = table.read() if is_done is None else table.read().where(is_done)
    pending_df = (
        input_df if is_first_run else input_df.join(completed_df, on, "left_anti")
    )
    if commits == 1:
        table.upsert(compute(pending_df))
    else:
        batched_df = materialize(
            pending_df.withColumn("_share", F.pmod(F.xxhash64(*on), F.lit(commits)))
        )
        for batch_id in range(commits):
            table.upsert(
                compute(batched_df.where(F.col("_share") == batch_id).drop("_share"))
            )
    return (
        table.read() if is_first_run else table.read().join(input_df, on, "left_semi")
    )
