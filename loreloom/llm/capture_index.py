"""Global capture index, sorted by URL key and timestamp with a distributed merge sort.

Each task that reads archives sorts its own captures into a run. The runs are then range-partitioned, and each partition
does a k-way merge of its run segments with a loser tree. Partitioning uses the full sort key, so the captures of a
skewed URL can span multiple tasks.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loreloom.functions.core import ColumnOrName, alias_columns
from loreloom.llm.arrays import changes
from loreloom.operators.joins import lookup
from loreloom.operators.ordering import number_sorted_rows
from loreloom.session import materialize

RANGE_ROWS = 100_000

_URL_PATTERN = r"(?s)^https?://(?:[^/?#]*@)?(?:www\d*\.)?([^/?#:]*)(?::(?:80|443)(?!\d))?([^/?#]*)([^?#]*)\??([^#]*)"


def url_key(url: ColumnOrName) -> Column:
    """The sort-friendly form in which spellings of one address agree, such as ``com,example)/a?x=1&y=2``.

    It is in lower case, without scheme, user, ``www``, usual port and fragment, with the host reversed and the
    parameters sorted. Anything but a web address is only put in lower case, and null is empty.
    """
    lower_url = F.lower(F.coalesce(url, F.lit("")))
    host, port, path, query = (
        F.regexp_extract(lower_url, _URL_PATTERN, group) for group in range(1, 5)
    )
    sorted_query = F.array_join(
        F.sort_array(F.split(F.nullif(query, F.lit("")), "&")), "&"
    )
    authority = F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), ","), port, F.lit(")")
    )
    key = F.concat_ws(
        "?", F.concat(authority, F.when(path == "", "/").otherwise(path)), sorted_query
    )
    return F.when(lower_url.rlike("^https?://"), key).otherwise(lower_url)


def loser_tree_merge(runs: Sequence[Iterable]) -> Iterator:
    """Merge sorted runs with a loser tree, which takes one comparison per tree level for each item."""
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    n_runs = len(heads)

    def precedes(run: int, other: int) -> bool:
        return heads[run] is not None and (
            heads[other] is None or heads[run] < heads[other]
        )

    losers = [0] * n_runs
    winners = [0] * n_runs + list(range(n_runs))
    for node in range(n_runs - 1, 0, -1):
        left, right = winners[2 * node : 2 * node + 2]
        winners[node], losers[node] = (
            (right, left) if precedes(right, left) else (left, right)
        )
    winner = winners[1] if n_runs else None
    while n_runs and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = n_runs + winner
        while node := node // 2:
            if precedes(losers[node], winner):
                winner, losers[node] = losers[node], winner


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        entries = pa.Table.from_batches(batches)
        keys = entries["key"].to_pylist()
        run_offsets = [*np.flatnonzero(changes(entries["run"].to_numpy())), len(keys)]
        runs = [
            zip(keys[start:end], range(start, end))
            for start, end in zip(run_offsets, run_offsets[1:])
        ]
        yield from entries.take([row for _, row in loser_tree_merge(runs)]).to_batches(
            10_000
        )


def build_capture_index(
    records: DataFrame, rows_per_partition: int = RANGE_ROWS
) -> DataFrame:
    """Build a sorted index of ``records`` from ``read_archives``, which should be read without payloads.

    Adds ``url_key``, ``position`` (0-based, global), ``capture_no`` (1-based, per URL key) and ``n_captures``,
    overwriting existing columns with those names. Ties on key and timestamp are broken by record id, and null
    timestamps sort first. Duplicate rows each get their own position.
    """
    records = records.drop("position", "capture_no", "n_captures").withColumn(
        "url_key", url_key("url")
    )
    key_parts = [
        F.coalesce(F.col(name).cast("string"), F.lit(""))
        for name in ("url_key", "captured_at", "record_id")
    ]
    entries = records.select(
        *alias_columns(key=F.concat_ws("\0", *key_parts), capture=F.struct("*"))
    )
    run_columns = alias_columns(
        run=F.spark_partition_id(), place=F.monotonically_increasing_id()
    )
    runs = materialize(entries.sortWithinPartitions("key").select("*", *run_columns))
    n_partitions = max(
        -(-runs.count() // rows_per_partition),
        records.sparkSession.sparkContext.defaultParallelism,
    )
    partitioned_runs = runs.repartitionByRange(
        n_partitions, "key", "place"
    ).sortWithinPartitions("place")
    merged = partitioned_runs.mapInArrow(_merge_range, runs.schema)
    index = number_sorted_rows(merged, "position").select(
        "position", "capture", "capture.url_key"
    )
    url_stats = index.groupBy("url_key").agg(
        *alias_columns(first=F.min("position"), n_captures=F.count("*"))
    )
    capture_no = (F.col("position") - F.col("first") + 1).alias("capture_no")
    return lookup(index, url_stats, ["url_key"]).select(
        "capture.*", "position", capture_no, "n_captures"
    )
