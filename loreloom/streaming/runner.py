"""Run streaming queries that write to persistent tables with exactly-once semantics."""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from loreloom.session import is_local
from loreloom.sources.workspace import Workspace

# State never expires in these jobs, so keep it on disk in RocksDB rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A streaming query copies the session config on startup, so queries must start one at a time.
_START_LOCK = threading.Lock()


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _stream_settings(spark: SparkSession) -> dict[str, str]:
    """Return the settings for a streaming query, preferring user-configured values over the defaults.

    Each shuffle partition has its own state store and is never coalesced, so local mode defaults to one per core.
    """
    defaults = dict(STATE_SETTINGS)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return {key: spark.conf.get(key, value) for key, value in defaults.items()}


def run_stream(
    stream: DataFrame,
    workspace: Workspace,
    name: str,
    write_batch: Callable[[DataFrame, str], object],
    every: str | None = None,
) -> None:
    """Call ``write_batch`` with each micro-batch of new or updated rows and a label to use as its idempotency key.

    On restart, Spark replays the uncommitted batch with the same rows and label, so tables that already committed that
    label skip it. ``every`` is a trigger interval such as '1 minute'; if omitted, the query stops once it catches up.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = workspace.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        # Stateful queries disable adaptive query execution, but joins within a batch need it to handle skewed keys.
        with _override_settings(
            batch.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            write_batch(batch, f"{name}.{query_id}.{batch_id}")

    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", workspace.path(f"progress/{name}"))
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
    )
    with _START_LOCK, _override_settings(
        workspace.spark, _stream_settings(workspace.spark)
    ):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
