"""Index PDFs, web pages and notes together as paragraph-based chunks tagged with their source type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loreloom.functions.chunking import chunk_by_paragraphs
from loreloom.functions.core import alias_columns, pairs
from loreloom.functions.ids import point_id
from loreloom.functions.markup import html_to_markdown
from loreloom.functions.paths import has_suffix, is_top_level
from loreloom.functions.text import decode_dropping
from loreloom.jobs import job
from loreloom.operators.embedding import DEFAULT_PROVIDER
from loreloom.operators.joins import lookup
from loreloom.operators.ordering import latest_per_key
from loreloom.plans.knowledge.files import (
    FILE_KEY,
    VERSION_ORDER,
    read_latest_files,
    paged_text,
)
from loreloom.plans.knowledge.jsonl_files import parse_feed_lines
from loreloom.plugins import Plugin
from loreloom.sources.collections import CollectionStore
from loreloom.sources.folders import DEFAULT_READER, scan_folder
from loreloom.sources.tables import read_table
from loreloom.sources.workspace import Workspace

SOURCE_TYPES = ["pdf", "url", "text"]
CHUNK_LENGTH = 1200
MIN_COLLECTION_NAME = 3


def get_latest_pages(versions: DataFrame) -> DataFrame:
    """Return the ``text`` of each ``url`` whose latest fetch succeeded."""
    latest = latest_per_key(
        versions.where(F.col("url").isNotNull()), ["url"], VERSION_ORDER
    )
    fetched = latest.where(
        F.col("content").isNotNull() & (F.coalesce("http_status", F.lit(200)) < 400)
    )
    return fetched.select(
        "url", html_to_markdown(decode_dropping("content")).alias("text")
    )


def chunk_mixed_sources(files: DataFrame, pages: DataFrame) -> DataFrame:
    """Chunk the top-level PDFs and feed notes in ``files``, plus the ``pages`` that the feeds reference."""
    pdfs = files.where(is_top_level("path") & has_suffix("path", ".pdf"))
    feeds = parse_feed_lines(files)
    items_by_type = {
        "pdf": pdfs.withColumns(
            {"line_no": F.lit(0), "source": F.col("path"), "text": paged_text()}
        ),
        "url": lookup(feeds.drop("text"), pages, ["url"]).withColumn(
            "source", F.col("url")
        ),
        "text": feeds,
    }
    pdf_items, url_items, text_items = (
        items.select(
            *FILE_KEY, "line_no", F.lit(source_type).alias("type"), "source", "text"
        )
        for source_type, items in items_by_type.items()
    )
    chunk_texts = F.posexplode(chunk_by_paragraphs("text", CHUNK_LENGTH)).alias(
        "chunk", "text"
    )
    chunks = (
        pdf_items.union(url_items)
        .union(text_items)
        .select(*FILE_KEY, "line_no", "type", "source", chunk_texts)
    )
    return chunks.select(*FILE_KEY, "line_no", "type", "chunk", "source", "text")


def _load_mixed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    return chunk_mixed_sources(
        read_latest_files(spark, data_dir),
        get_latest_pages(read_table(spark, data_dir, "kb_files")),
    )


def index_mixed_chunks(
    chunks: DataFrame, workspace: Workspace, collection: str | None, provider: Plugin
) -> DataFrame:
    """Upsert chunks into ``collection`` (one collection per folder if None) and report counts by source type.

    Point IDs derive from the source file, line, type and chunk number, so they are unique and reruns are idempotent.
    """
    if collection is not None and len(collection) < MIN_COLLECTION_NAME:
        raise ValueError(
            f"a collection name needs at least {MIN_COLLECTION_NAME} characters, not {collection!r}"
        )
    points = chunks.withColumns(
        {
            "collection_name": F.lit(collection) if collection else F.col("folder"),
            "point_id": point_id(
                F.to_json(F.array(*FILE_KEY)), "line_no", "type", "chunk"
            ),
            "meta": pairs(type=F.col("type")),
        }
    )
    indexed = CollectionStore(workspace).index(points, provider)
    counts = indexed.groupBy("collection_name", "type").agg(
        F.count("*").alias("chunks")
    )
    workspace.publish("reports/source_types", counts)
    return indexed.select(chunks.columns)


@job
def mixed_source_ingest_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    collection: str | None = None,
    provider: Plugin = DEFAULT_PROVIDER,
) -> DataFrame:
    """Index the PDFs, web pages and notes in the knowledge folders in one run, skipping failed page fetches."""
    return index_mixed_chunks(
        _load_mixed_chunks(spark, data_dir),
        Workspace(spark, output_dir),
        collection,
        provider,
    )


@job
def ingest_mixed(
    spark: SparkSession,
    pdf_folder: str,
    jsonl_file: str,
    collection: str,
    store_dir: str,
    *,
    pages_dir: str | None = None,
    reader: Plugin = DEFAULT_READER,
    provider: Plugin = DEFAULT_PROVIDER,
) -> DataFrame:
    """Index a filesystem folder of PDFs and a JSON Lines feed into one collection.

    Feed URLs are looked up in the saved pages under ``pages_dir``; they are never fetched.
    """
    feed = scan_folder(spark, jsonl_file, collection, suffix=".jsonl")
    files = scan_folder(
        spark, pdf_folder, collection, suffix=".pdf", reader=reader
    ).unionByName(feed)
    pages = get_latest_pages(
        read_table(spark, pages_dir, "kb_files") if pages_dir else feed
    )
    return index_mixed_chunks(
        chunk_mixed_sources(files, pages),
        Workspace(spark, store_dir),
        collection,
        provider,
    )


@job
def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the item, chunk and character counts of a mixed ingest by folder and source type."""
    metrics = {
        "items": F.count_if(F.col("chunk") == 0),
        "sources": F.count_distinct("source"),
        "chunks": F.count("*"),
        "chars": F.sum(F.length("text")),
        "oversize": F.count_if(F.length("text") > CHUNK_LENGTH),
    }
    stats = (
        _load_mixed_chunks(spark, data_dir)
        .groupBy("folder", "type")
        .agg(*alias_columns(**metrics))
    )
    folders = read_table(spark, data_dir, "kb_files").select("folder").distinct()
    folder_type_pairs = folders.withColumn("type", F.explode(F.lit(SOURCE_TYPES)))
    return folder_type_pairs.join(stats, ["folder", "type"], "left").fillna(
        0, list(metrics)
    )
