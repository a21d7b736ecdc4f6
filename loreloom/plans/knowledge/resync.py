"""Sync stored collections with their source folders so that deleted text is no longer searchable."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loreloom.functions.core import alias_columns
from loreloom.functions.ids import point_id
from loreloom.functions.paths import base_name
from loreloom.jobs import job
from loreloom.operators.embedding import DEFAULT_PROVIDER
from loreloom.operators.joins import lookup
from loreloom.operators.ordering import first_per_group
from loreloom.operators.points import POINT_KEY
from loreloom.operators.validation import REASONS, filter_valid
from loreloom.plans.knowledge.csv_files import PREVIEW_RECORDS
from loreloom.plans.knowledge.files import FILE_KEY, VERSION_ORDER
from loreloom.plans.knowledge.folder_index import (
    validate_files,
    validate_latest_files,
    chunk_files,
)
from loreloom.plugins import Plugin, get_plugin_name
from loreloom.session import materialize, run_concurrently
from loreloom.sources.collections import CollectionStore, text_key
from loreloom.sources.folders import DEFAULT_READER, Folder
from loreloom.sources.tables import read_table, deduplicate
from loreloom.sources.workspace import Workspace


def _filter_file_points(points: DataFrame) -> DataFrame:
    """Select points created by folder indexing, so those written by clients or other jobs are not modified."""
    return points.where(
        F.col("file_id").isNotNull()
        & (F.col("point_id") == point_id("source", "chunk"))
    )


def diff_points(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two snapshots, returning each point's action, content and whether its text is new to the collection."""
    old = before.select(
        *POINT_KEY,
        F.struct("source", "chunk", F.sha1("text").alias("hash")).alias("old"),
    )
    existing_keys = before.select(text_key(), F.lit(True).alias("was_known")).distinct()
    new = lookup(
        after.select(*POINT_KEY, "source", "chunk", "text", "vector", text_key()),
        existing_keys,
        ["text_key"],
        "left",
    )
    action = (
        F.when(F.col("old").isNull(), "add")
        .when(F.col("text").isNull(), "retire")
        .when(F.sha1("text") == F.col("old.hash"), "keep")
        .otherwise("replace")
    )
    return new.join(old, POINT_KEY, "full").select(
        F.col("collection_name").alias("folder"),
        "point_id",
        *alias_columns(
            source=F.coalesce("source", "old.source"),
            chunk=F.coalesce("chunk", "old.chunk"),
            action=action,
        ),
        (F.col("text").isNotNull() & F.col("was_known").isNull()).alias("embedded"),
        "text",
        "vector",
    )


@job
def folder_resync_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    provider: Plugin = DEFAULT_PROVIDER,
) -> DataFrame:
    """Index each file's previous readable version, update it to the latest, and return the changes to the store.

    Only new text is embedded, and points that no longer belong to any file are deleted.
    """
    workspace = Workspace(spark, output_dir)
    store = CollectionStore(workspace)
    valid_files = deduplicate(
        filter_valid(validate_files(read_table(spark, data_dir, "kb_files"))),
        "kb_files",
    )
    recent_versions, _ = run_concurrently(
        spark,
        lambda: materialize(
            first_per_group(
                valid_files,
                FILE_KEY,
                [F.desc(name) for name in VERSION_ORDER],
                2,
                "age",
            )
        ),
        lambda: workspace.quarantine(
            "files", validate_latest_files(spark, data_dir), *FILE_KEY
        ),
    )
    latest_chunks, previous_chunks = (
        chunk_files(recent_versions.where(F.col("age") == rank)) for rank in (1, 2)
    )
    before = store.index(
        previous_chunks, provider, recreate=True, label="previous-files"
    )
    folders = recent_versions.select(
        F.col("folder").alias("collection_name")
    ).distinct()

    def filter_owned_points(points: DataFrame) -> DataFrame:
        return lookup(
            _filter_file_points(points), folders, ["collection_name"], "left_semi"
        )

    store.index(latest_chunks, provider, recreate=True, owned=filter_owned_points)
    return diff_points(
        before.withColumn("provider", F.lit(get_plugin_name(provider))),
        filter_owned_points(store.points().rows),
    )


@job
def resync_folder(
    spark: SparkSession,
    input_folder: str,
    store_dir: str,
    *,
    collection: str | None = None,
    reader: Plugin = DEFAULT_READER,
    provider: Plugin = DEFAULT_PROVIDER,
    max_records: int = PREVIEW_RECORDS,
) -> DataFrame:
    """Sync a stored collection with a filesystem folder: embed new text and delete points for removed text or files.

    Unreadable files are quarantined and their existing points are preserved.
    """
    workspace = Workspace(spark, store_dir)
    folder = Folder(spark, input_folder, collection)
    store = CollectionStore(workspace)
    validated_files = validate_files(materialize(folder.read(folder.list(), reader)))
    chunks = chunk_files(
        workspace.quarantine("files", validated_files, *FILE_KEY), max_records
    )
    unreadable_sources = validated_files.where(
        F.array_contains(REASONS, "unreadable")
    ).select(base_name("path").alias("source"))

    def filter_folder_points(points: DataFrame) -> DataFrame:
        return _filter_file_points(points).where(
            F.col("collection_name") == folder.name
        )

    def filter_owned_points(points: DataFrame) -> DataFrame:
        return filter_folder_points(points).join(
            unreadable_sources, "source", "left_anti"
        )

    before = filter_folder_points(store.points().rows)
    store.index(chunks, provider, recreate=True, owned=filter_owned_points)
    return diff_points(before, filter_folder_points(store.points().rows))
