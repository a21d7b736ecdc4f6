"""Top-N selection, deduplication and row numbering that avoid sorting a whole group in one task."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loreloom.functions.core import ColumnOrName
from loreloom.operators.joins import lookup
from loreloom.session import materialize

# monotonically_increasing_id() stores the per-partition row index in this many low bits, and the partition ID above.
_ROW_BITS = 33


def first_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based rank in ``rank_col``.

    Spark applies the limit before and after the shuffle, so a skewed group shuffles only ``limit`` rows per input task.
    The keys are reversed because Spark's sort is fast only on the leading column, and the last key usually has the
    highest cardinality.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*reversed(keys)).orderBy(*order_by)
    )
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= limit)


def deduplicate_within_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], column: str
) -> DataFrame:
    """Keep the first row for each value of the non-null ``column`` within each group.

    Intended for few distinct values per group. Unlike ``dropDuplicates``, this shares its shuffle and sort with a
    ranking over the same ``keys`` and ``order_by``.
    """
    preceding = (
        Window.partitionBy(*reversed(keys))
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_duplicate = F.array_contains(
        F.collect_set(column).over(preceding), F.col(column)
    )
    return (
        df.withColumn("_is_repeat", is_duplicate)
        .where(~F.col("_is_repeat"))
        .drop("_is_repeat")
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key: the one with the greatest ``order_by`` values."""
    return first_per_group(
        df, keys, [F.desc(name) for name in order_by], 1, "_recency"
    ).drop("_recency")


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], column: str
) -> DataFrame:
    """Sort by ``order_by``, which must have no ties, and add consecutive 0-based row numbers as ``column``."""
    return number_sorted_rows(df.orderBy(*order_by), column)


def number_sorted_rows(df: DataFrame, column: str) -> DataFrame:
    """Add consecutive 0-based row numbers as ``column``, following the existing partition and row order.

    Only one row count per partition is collected to the driver. Range partition boundaries come from sampling, so
    the sorted rows are materialized before they are counted.
    """
    with_ids = materialize(df.withColumn(column, F.monotonically_increasing_id()))
    partition_id = F.shiftright(column, _ROW_BITS).cast("int")
    row_counts = dict(with_ids.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=0
        )
    )
    partition_offset = F.from_json(F.lit(json.dumps(offsets)), "array<bigint>")[
        partition_id
    ]
    return with_ids.withColumn(
        column, partition_offset + F.col(column).bitwiseAND((1 << _ROW_BITS) - 1)
    )


def number_within_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], column: str
) -> DataFrame:
    """Compute ``row_number`` per non-null key, distributing large groups across multiple tasks."""
    numbered = number_rows(df, [*keys, *order_by], column)
    offsets = numbered.groupBy(*keys).agg(F.min(column).alias("_first"))
    return (
        lookup(numbered, offsets, keys)
        .withColumn(column, F.col(column) - F.col("_first") + 1)
        .drop("_first")
    )
