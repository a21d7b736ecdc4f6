"""Helpers that control where and how often expensive per-row expressions are evaluated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loreloom.functions.core import alias_columns
from loreloom.session import materialize


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns that are evaluated exactly once per row.

    With ``withColumn``, predicate pushdown inlines the expression into every filter that uses it, so a document
    would be parsed again for each condition. Generator output is never inlined, while filters on the other columns
    are still pushed down to the scan.
    """
    return df.select("*", F.inline(F.array(F.struct(*alias_columns(**columns)))))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files across all cores. Scans with enough parallelism are unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    is_small_scan = (
        df.rdd.getNumPartitions() <= parallelism and len(df.inputFiles()) < parallelism
    )
    return df.repartition(parallelism) if is_small_scan else df


def repartition_by_rows(df: DataFrame, rows_per_task: int) -> DataFrame:
    """Repartition small but expensive rows across all cores, with at most ``rows_per_task`` rows per task.

    Adaptive query execution sizes partitions by bytes and would use too few tasks.
    """
    materialized_df = materialize(df)
    return materialized_df.repartition(
        max(
            df.sparkSession.sparkContext.defaultParallelism,
            -(-materialized_df.count() // rows_per_task),
        )
    )


def hide_size_estimate(df: DataFrame) -> DataFrame:
    """Return the same rows without the planner's size estimate.

    Spark assumes that data read from a list of paths is as small as the list itself, and would broadcast it.
    An empty RDD has no estimate, so a union with one is broadcast only once its actual size is known at runtime.
    """
    spark = df.sparkSession
    return df.union(spark.createDataFrame(spark.sparkContext.emptyRDD(), df.schema))


def repeat_rows(
    df: DataFrame, times: Column, index_col: str, stride: int = 10_000
) -> DataFrame:
    """Repeat each row ``times`` times, with a zero-based index in ``index_col``.

    Exploding in chunks of ``stride`` keeps the intermediate arrays small.
    """
    bounded_df = df.withColumn("_last", times.cast("long") - 1).where(
        F.col("_last") >= 0
    )
    chunks_df = bounded_df.withColumn(
        "_from", F.explode(F.sequence(F.lit(0), "_last", F.lit(stride)))
    )
    indices = F.sequence("_from", F.least("_last", F.col("_from") + (stride - 1)))
    return chunks_df.withColumn(index_col, F.explode(indices)).drop("_last", "_from")
