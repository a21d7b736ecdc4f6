"""Streaming jobs for vector collections: file ingestion, point upserts and request routing."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loreloom.functions.core import alias_columns
from loreloom.functions.paths import extension
from loreloom.jobs import job
from loreloom.operators.embedding import DEFAULT_PROVIDER
from loreloom.operators.points import POINT_KEY, PointSet
from loreloom.operators.validation import REASONS, filter_valid, is_valid, rejected
from loreloom.plans.knowledge.files import FILE_KEY
from loreloom.plans.knowledge.folder_index import validate_files, chunk_files
from loreloom.plans.retrieval.answers import select_route
from loreloom.plans.retrieval.collections import apply_writes
from loreloom.plans.retrieval.requests import validate_requests
from loreloom.plans.retrieval.search import search_nearest_points
from loreloom.plugins import Plugin
from loreloom.session import materialize
from loreloom.sources.collections import CollectionStore, open_points
from loreloom.sources.folders import DEFAULT_READER, Folder
from loreloom.sources.tables import stream_table, deduplicate
from loreloom.sources.workspace import Workspace
from loreloom.streaming.runner import run_stream

WATCHED_SUFFIXES = (".md", ".txt", ".pdf", ".docx")

_ROUTE_SCHEMA = (
    "request_id bigint, route string, best_point_id string, best_score double"
)


def _is_watched() -> Column:
    return extension("path").isin(*WATCHED_SUFFIXES)


def _stored_chunks(store: CollectionStore) -> DataFrame:
    points = store.points().rows.withColumnRenamed("collection_name", "folder")
    return points.select("folder", "point_id", "source", "chunk", "file_id", "text")


@job
def stream_folder_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    provider: Plugin = DEFAULT_PROVIDER,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally index new or modified Markdown, text, PDF and Word files into collections.

    Points carry their source file's timestamp, so a late-arriving older version never overwrites newer data.
    """
    store = CollectionStore(Workspace(spark, output_dir))

    def index_batch(batch: DataFrame, label: str) -> None:
        store.index(chunk_files(batch), provider, recreate=True, label=label)

    files = stream_table(spark, data_dir, "kb_files", files_per_batch)
    run_stream(files.where(_is_watched()), store.workspace, "files", index_batch, every)
    return _stored_chunks(store)


@job
def watch_folder(
    spark: SparkSession,
    input_folder: str,
    store_dir: str,
    *,
    collection: str | None = None,
    reader: Plugin = DEFAULT_READER,
    provider: Plugin = DEFAULT_PROVIDER,
    every: str | None = None,
) -> DataFrame:
    """Index new or modified files in a file system folder. Each poll lists it and reads only unseen file versions."""
    workspace = Workspace(spark, store_dir)
    folder = Folder(spark, input_folder, collection)
    store = CollectionStore(workspace)
    seen = workspace.table(
        "seen_files", "folder string, file_id bigint, path string", FILE_KEY
    )

    def poll_folder(*_) -> None:
        new_files = materialize(
            folder.list()
            .where(_is_watched())
            .join(seen.read(), seen.schema.names, "left_anti")
        )
        if not new_files.isEmpty():
            validated_df = validate_files(materialize(folder.read(new_files, reader)))
            rejected_df = rejected(validated_df).select(*FILE_KEY, REASONS, "error")
            workspace.table(
                "quarantine/watched_files", rejected_df.schema, FILE_KEY
            ).upsert(rejected_df)
            store.index(
                chunk_files(filter_valid(validated_df)), provider, recreate=True
            )
            seen.upsert(new_files.select(seen.schema.names))

    if every:
        run_stream(
            spark.readStream.load(format="rate"), workspace, "looks", poll_folder, every
        )
    else:
        poll_folder()
    return _stored_chunks(store)


@job
def stream_point_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Apply a stream of vector writes to the stored collections. Late or replayed writes never overwrite newer ones."""
    workspace = Workspace(spark, output_dir)
    store = CollectionStore(workspace)
    writes = stream_table(spark, data_dir, "point_writes", files_per_batch)
    run_stream(writes, workspace, "point_writes", partial(apply_writes, store), every)
    return store.points().rows.select(
        *POINT_KEY, "write_seq", "written_at", "vector", "text"
    )


def route_requests(requests: DataFrame, points: PointSet) -> DataFrame:
    """Return the route and top hit for each distinct request. Invalid requests get a null hit and score."""
    validated_df = validate_requests(requests)
    top_hits = search_nearest_points(filter_valid(validated_df), points, 1).select(
        "request_id", "point_id", "score"
    )
    best_score = F.greatest("score", F.lit(0.0))
    return validated_df.join(top_hits, "request_id", "left").select(
        "request_id",
        *alias_columns(
            route=F.when(is_valid(), select_route(best_score)).otherwise("invalid"),
            best_point_id=F.col("point_id"),
            best_score=F.when(is_valid(), best_score),
        ),
    )


@job
def stream_ask_routing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate, score and route incoming questions against a snapshot of the points taken at startup.

    The points are resolved once and clustered by collection, so each micro-batch reads only the collections it queries.
    """
    workspace = Workspace(spark, output_dir)
    vectors = open_points(spark, data_dir, store_dir).rows.select(
        *POINT_KEY, "write_seq", "vector"
    )
    by_collection = vectors.hint("rebalance", "collection_name").sortWithinPartitions(
        "collection_name"
    )
    snapshot = workspace.publish("routing_points", by_collection)
    points = PointSet(snapshot, snapshot)
    routes = workspace.table("routes", _ROUTE_SCHEMA, ["request_id"])

    def route_batch(batch: DataFrame, label: str) -> None:
        routes.upsert(route_requests(materialize(batch), points), label)

    requests = stream_table(spark, data_dir, "ask_requests", files_per_batch).drop(
        "web_results", "filters"
    )
    run_stream(
        deduplicate(requests, "ask_requests"),
        workspace,
        "ask_requests",
        route_batch,
        every,
    )
    return routes.read()
