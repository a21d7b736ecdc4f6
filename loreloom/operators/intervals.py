"""Interval algebra on timelines. Intervals are rows with ``start_s`` and ``end_s`` in seconds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loreloom.functions.core import ColumnOrName, as_column
from loreloom.functions.numbers import clamp

# Later times are clamped to this slot, so an extreme end time cannot explode a row without bound.
_LAST_SLOT = 100_000


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], tolerance: float = 0.001
) -> DataFrame:
    """Merge the intervals of each key that overlap or lie within ``tolerance``; ``merged_no`` starts at 1.

    Other columns are assumed to be constant per key and are preserved.
    """
    other_aggs = [
        F.first(name).alias(name)
        for name in intervals.columns
        if name not in (*keys, "start_s", "end_s")
    ]
    window = Window.partitionBy(*keys).orderBy("start_s", "end_s")
    max_previous_end = F.max("end_s").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_new_group = F.when(
        F.col("start_s") <= max_previous_end + tolerance, 0
    ).otherwise(1)
    return (
        intervals.withColumn("_opens", starts_new_group)
        .withColumn(
            "merged_no",
            F.sum("_opens").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy(*keys, "merged_no")
        .agg(
            F.min("start_s").alias("start_s"),
            F.max("end_s").alias("end_s"),
            *other_aggs,
        )
    )


def with_cumulative_offsets(
    intervals: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Add ``offset_s`` (total duration of preceding intervals) and ``total_s`` (total of all intervals) per key."""
    duration = F.col("end_s") - F.col("start_s")
    window = Window.partitionBy(*keys).orderBy(order_by)
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return intervals.withColumns(
        {
            "offset_s": F.coalesce(F.sum(duration).over(preceding_frame), F.lit(0.0)),
            "total_s": F.sum(duration).over(full_frame),
        }
    )


def interval_join(
    events: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    event_start: str,
    event_end: str,
    slot_seconds: float = 30.0,
) -> DataFrame:
    """Join each event to the intervals with the same key that it overlaps or touches.

    Both sides are exploded into the time slots they cover and joined on key and slot, so a long recording is spread
    over many tasks and distant rows are never compared. To avoid duplicates, a pair is kept only in the slot where
    its overlap starts.
    """

    def to_slot(time: ColumnOrName) -> Column:
        return F.floor(clamp(as_column(time) / slot_seconds, 0, _LAST_SLOT))

    def explode_slots(df: DataFrame, start: str, end: str) -> DataFrame:
        return df.where(F.col(start) <= F.col(end)).withColumn(
            "_slot", F.explode(F.sequence(to_slot(start), to_slot(end)))
        )

    overlap_start = F.greatest(event_start, "start_s")
    overlap_end = F.least(event_end, "end_s")
    pairs_df = explode_slots(events, event_start, event_end).join(
        explode_slots(intervals, "start_s", "end_s"), [*keys, "_slot"]
    )
    return pairs_df.where(
        (overlap_start <= overlap_end) & (to_slot(overlap_start) == F.col("_slot"))
    ).drop("_slot")
