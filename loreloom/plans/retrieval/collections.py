"""Vector collection maintenance: upserts, dimension consistency, re-embedding, and statistics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loreloom.functions.core import alias_columns
from loreloom.functions.vectors import divide_vector, norm
from loreloom.jobs import job
from loreloom.operators.joins import lookup
from loreloom.operators.ordering import latest_per_key
from loreloom.operators.points import (
    PAYLOAD,
    POINT_KEY,
    PointSet,
    validate_writes,
    is_valid_point,
    coalesce_vector_columns,
)
from loreloom.operators.validation import REASONS, rejected
from loreloom.plugins import Plugin
from loreloom.session import materialize, run_concurrently
from loreloom.sources.collections import CollectionStore, open_points
from loreloom.sources.tables import read_table, deduplicate
from loreloom.sources.workspace import Workspace


def apply_writes(
    store: CollectionStore, writes: DataFrame, label: str | None = None
) -> None:
    """Upsert a batch of writes into the store and quarantine the invalid ones.

    The highest ``write_seq`` takes precedence across batches, so batches can be replayed or arrive out of order.
    """
    invalid = deduplicate(
        rejected(validate_writes(writes)).select("write_seq", *POINT_KEY, REASONS),
        "point_writes",
    )
    quarantine = store.workspace.table(
        "quarantine/point_writes", invalid.schema, ["write_seq"], bucketed=True
    )
    if quarantine.exists:
        invalid = invalid.join(
            quarantine.read(matching=invalid.select("write_seq")),
            "write_seq",
            "left_anti",
        )
    points = PointSet.from_writes(writes).rows
    run_concurrently(
        writes.sparkSession,
        lambda: quarantine.upsert(invalid, label),
        lambda: store.upsert(points, label),
    )


@job
def point_upsert_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a batch of vector writes with last-write-wins semantics and return the stored points."""
    store = CollectionStore(Workspace(spark, output_dir))
    writes = read_table(spark, data_dir, "point_writes")
    if store.table.exists:
        applied = store.table.log().select("precedence.write_seq", *POINT_KEY)
        writes = lookup(writes, applied, applied.columns, "left_anti")
    apply_writes(store, writes)
    return store.points().rows.select(
        *POINT_KEY, "write_seq", "vector", "text", "source", "chunk", "ext"
    )


def dimension_history(writes: DataFrame) -> DataFrame:
    """Return each collection's latest ``dim``, the write at which it took effect, and the dimension change count.

    ``writes`` must have a ``dim`` column. The log is range-partitioned and changes are detected within each
    partition. Only partition summaries are compared across boundaries, so a skewed collection is never sorted in a
    single task.
    """
    write_dims = writes.select("collection_name", "write_seq", "dim").distinct()
    partitioned = write_dims.repartitionByRange(
        "collection_name", "write_seq"
    ).withColumn("stretch", F.spark_partition_id())
    previous_dim = F.lag("dim").over(
        Window.partitionBy("collection_name", "stretch").orderBy("write_seq")
    )
    partition_summaries = (
        partitioned.withColumn(
            "change", F.when(F.col("dim") != previous_dim, F.col("write_seq"))
        )
        .groupBy("collection_name", "stretch")
        .agg(
            *alias_columns(
                first_seq=F.min("write_seq"),
                first_dim=F.min_by("dim", "write_seq"),
                last_dim=F.max_by("dim", "write_seq"),
                changes=F.count("change"),
                last_change=F.max("change"),
            )
        )
    )
    previous_last_dim = F.lag("last_dim").over(
        Window.partitionBy("collection_name").orderBy("stretch")
    )
    return (
        partition_summaries.withColumn(
            "border_change",
            F.when(F.col("first_dim") != previous_last_dim, F.col("first_seq")),
        )
        .groupBy("collection_name")
        .agg(
            *alias_columns(
                dim=F.max_by("last_dim", "stretch"),
                recreations=F.sum("changes") + F.count("border_change"),
                since_write_seq=F.greatest(
                    F.min("first_seq"), F.max("last_change"), F.max("border_change")
                ),
            )
        )
    )


@job
def collection_recreate_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enforce one dimension per collection by recreating it on each dimension change, and report the points lost."""
    store = CollectionStore(Workspace(spark, output_dir))
    writes = coalesce_vector_columns(read_table(spark, data_dir, "point_writes")).where(
        is_valid_point()
    )
    write_dims = materialize(
        writes.select(*POINT_KEY, "write_seq", F.size("vector").alias("dim"))
    )
    history = materialize(dimension_history(write_dims))
    is_retained = F.col("write_seq") >= F.col("since_write_seq")

    def get_latest_writes(df: DataFrame) -> DataFrame:
        return lookup(
            latest_per_key(df, POINT_KEY, ["write_seq"]), history, ["collection_name"]
        )

    retained_writes = get_latest_writes(writes).where(is_retained)
    stored = store.upsert(
        retained_writes.select(
            *writes.columns, (F.col("recreations") > 0).alias("recreated")
        )
    )
    store.record_dimensions(stored, afresh="recreated")
    metrics = alias_columns(
        points=F.count_if(is_retained), points_lost=F.count_if(~is_retained)
    )
    return (
        get_latest_writes(write_dims.drop("dim")).groupBy(history.columns).agg(*metrics)
    )


@job
def vector_normalize(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """L2-normalize the stored vectors so that their dot product equals their cosine similarity."""
    with_norms = open_points(spark, data_dir, store_dir).rows.withColumn(
        "norm", norm("vector")
    )
    unit_vector = divide_vector("vector", F.col("norm")).cast("array<float>")
    return with_norms.select(*POINT_KEY, "norm", unit_vector.alias("unit_vector"))


def summarize_collections(writes: DataFrame) -> DataFrame:
    """Aggregate write outcomes and point statistics per collection. Vectors are reduced to their size at the scan."""
    projected = coalesce_vector_columns(writes).select(
        "collection_name",
        "write_seq",
        "written_at",
        "source",
        *alias_columns(
            point_id=F.when(is_valid_point(), F.col("point_id")), dim=F.size("vector")
        ),
    )
    # Rejected writes are grouped under a null point_id.
    point_stats = (
        deduplicate(projected, "point_writes")
        .groupBy(POINT_KEY)
        .agg(
            *alias_columns(
                writes=F.count("*"),
                written_at=F.max("written_at"),
                stored=F.when(
                    F.col("point_id").isNotNull(),
                    F.max(F.struct("write_seq", "source", "dim")),
                ),
            )
        )
    )
    rejected_count = F.sum(
        F.when(F.col("point_id").isNull(), F.col("writes")).otherwise(0)
    )
    return point_stats.groupBy("collection_name").agg(
        *alias_columns(
            writes=F.sum("writes"),
            rejected=rejected_count,
            overwritten=F.sum("writes") - rejected_count - F.count("point_id"),
            points=F.count("point_id"),
            sources=F.count_distinct("stored.source"),
            min_dim=F.min("stored.dim"),
            max_dim=F.max("stored.dim"),
            last_written_at=F.max("written_at"),
        )
    )


@job
def collection_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each collection's size, dimensions and write history."""
    return summarize_collections(read_table(spark, data_dir, "point_writes"))


@job
def model_embedding_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    provider: Plugin = "hashing?dim=384",
    batch_size: int = 64,
    store_dir: str | None = None,
) -> DataFrame:
    """Re-embed every stored chunk with another model and publish its collection at the new dimension.

    For a neural model, pass ``onnx?model=FILE&tokenizer=FILE`` or a custom provider. IDs and payloads are preserved.
    If ``output_dir`` is also the source store, searches use the old dimension until re-embedding completes.
    """
    chunks = open_points(spark, data_dir, store_dir).rows.select(
        *POINT_KEY, "write_seq", *PAYLOAD, F.size("vector").alias("previous_dim")
    )
    store = CollectionStore(Workspace(spark, output_dir))
    indexed = store.index(chunks, provider, recreate=True, batch_size=batch_size)
    return indexed.select(
        *POINT_KEY, "previous_dim", F.size("vector").alias("dim"), "vector"
    )


@job
def compact_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Compact a store, sorting by collection so that searches can skip other collections, and return point counts."""
    store = CollectionStore(Workspace(spark, store_dir))
    store.table.compact()
    store.catalog.compact()
    return (
        store.points()
        .rows.groupBy("collection_name", "dim")
        .agg(F.count("*").alias("points"))
    )
