"""Index folders as overlapping chunks and plan incremental re-indexing of changed files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loreloom.functions.chunking import count_tokens, stripped_windows, token_windows
from loreloom.functions.core import coalesce_array
from loreloom.functions.csv_text import records
from loreloom.functions.ids import point_id
from loreloom.functions.markup import html_to_markdown
from loreloom.functions.paths import base_name, extension, has_suffix, stem
from loreloom.functions.text import decode_dropping
from loreloom.jobs import job
from loreloom.operators.embedding import DEFAULT_PROVIDER
from loreloom.operators.evaluation import with_computed
from loreloom.operators.ordering import first_per_group, latest_per_key
from loreloom.operators.points import POINT_KEY
from loreloom.operators.validation import filter_valid, validate
from loreloom.plans.knowledge.csv_files import PREVIEW_RECORDS, preview_text
from loreloom.plans.knowledge.files import (
    FILE_KEY,
    UNSUPPORTED,
    VERSION_ORDER,
    is_readable,
    paged_text,
    plain_text,
    reader_name,
)
from loreloom.plugins import Plugin
from loreloom.session import materialize, run_concurrently
from loreloom.sources.collections import CollectionStore
from loreloom.sources.folders import DEFAULT_READER, scan_folder
from loreloom.sources.tables import read_table, deduplicate
from loreloom.sources.workspace import Workspace


def validate_files(files: DataFrame) -> DataFrame:
    """Flag files that are unsupported or unreadable by the built-in readers."""
    is_supported = reader_name() != UNSUPPORTED
    return validate(
        files,
        {"unsupported": ~is_supported, "unreadable": is_supported & ~is_readable()},
    )


def validate_latest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each file with its validation result.

    Validation runs before deduplication so that the quarantine query does not shuffle file contents.
    """
    return latest_per_key(
        validate_files(read_table(spark, data_dir, "kb_files")), FILE_KEY, VERSION_ORDER
    )


def _with_full_text(files: DataFrame) -> DataFrame:
    reader = F.col("reader")
    text = F.when(reader == "pages", paged_text()).when(
        reader == "html", html_to_markdown(plain_text())
    )
    return files.withColumn("reader", reader_name()).withColumn(
        "full_text", text.otherwise(plain_text())
    )


def chunk_files(files: DataFrame, max_records: int = PREVIEW_RECORDS) -> DataFrame:
    """Split readable files into points: overlapping chunks, or a single chunk per CSV file.

    Point IDs derive from the base name and chunk number; on collision, the chunk from the latest file is kept. A CSV
    chunk contains the first ``max_records`` records (0 means no limit), and ``records_cut`` counts those omitted.
    """
    is_csv = F.col("reader") == "csv"
    table = F.col("table")
    csv_chunks = F.array_compact(F.array(preview_text(table, max_records)))
    chunk_texts = F.when(is_csv, csv_chunks).otherwise(stripped_windows("full_text"))
    omitted_count = (
        F.greatest(F.array_size(table) - 1 - max_records, F.lit(0))
        if max_records
        else F.lit(0)
    )
    documents = _with_full_text(files).withColumns(
        {"source": base_name("path"), "ext": extension("path")}
    )
    chunks = with_computed(
        documents, table=F.when(is_csv, records(decode_dropping("content")))
    ).select(
        F.col("folder").alias("collection_name"),
        "source",
        "ext",
        F.col("modified_at").alias("written_at"),
        "file_id",
        omitted_count.alias("records_cut"),
        F.posexplode(chunk_texts).alias("chunk", "text"),
    )
    return latest_per_key(
        chunks.withColumn("point_id", point_id("source", "chunk")),
        POINT_KEY,
        ["written_at", "file_id"],
    )


def index_files(
    validated_files: DataFrame, workspace: Workspace, provider: Plugin, max_records: int
) -> DataFrame:
    """Index valid files into one collection per folder, and report counts of chunks and omitted CSV records."""
    chunks = chunk_files(filter_valid(validated_files), max_records)
    indexed, _ = run_concurrently(
        workspace.spark,
        lambda: CollectionStore(workspace).index(chunks, provider, recreate=True),
        lambda: workspace.quarantine("files", validated_files, *FILE_KEY),
    )
    points = indexed.withColumnRenamed("collection_name", "folder")
    metrics = F.count("*").alias("chunks_indexed"), F.sum("records_cut").alias(
        "csv_records_cut"
    )
    workspace.publish("reports/folders", points.groupBy("folder").agg(*metrics))
    return points.select(
        "folder", "point_id", "source", "chunk", "ext", "text", "vector"
    )


@job
def folder_ingest_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    provider: Plugin = DEFAULT_PROVIDER,
    max_records: int = PREVIEW_RECORDS,
) -> DataFrame:
    """Index the knowledge folders: parse files by type, chunk with overlap, embed, and upsert by stable ID."""
    return index_files(
        validate_latest_files(spark, data_dir),
        Workspace(spark, output_dir),
        provider,
        max_records,
    )


@job
def ingest_folder(
    spark: SparkSession,
    input_folder: str,
    store_dir: str,
    *,
    collection: str | None = None,
    reader: Plugin = DEFAULT_READER,
    provider: Plugin = DEFAULT_PROVIDER,
    max_records: int = PREVIEW_RECORDS,
) -> DataFrame:
    """Recursively index a filesystem folder into a stored collection. Reruns embed only changed text."""
    files = scan_folder(spark, input_folder, collection, reader=reader)
    return index_files(
        validate_files(materialize(files)),
        Workspace(spark, store_dir),
        provider,
        max_records,
    )


@job
def token_split_index_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    chunk_tokens: int = 200,
    overlap_tokens: int = 20,
    provider: Plugin = DEFAULT_PROVIDER,
) -> DataFrame:
    """Index the full text of each readable document in token-based chunks and return per-document statistics."""
    chunk_texts = token_windows("full_text", chunk_tokens, overlap_tokens)
    workspace = Workspace(spark, output_dir)
    valid_files = workspace.quarantine(
        "files", validate_latest_files(spark, data_dir), *FILE_KEY
    )
    chunks = _with_full_text(valid_files).select(
        F.col("folder").alias("collection_name"),
        F.col("path").alias("source"),
        stem("path").alias("doc_id"),
        extension("path").alias("ext"),
        F.posexplode(chunk_texts).alias("chunk", "text"),
    )
    points = chunks.withColumn("point_id", point_id(F.lit("tokens"), "source", "chunk"))
    document_stats = (
        CollectionStore(workspace)
        .index(points, provider)
        .withColumn("tokens", count_tokens("text"))
        .groupBy(
            F.col("collection_name").alias("folder"), F.col("source").alias("path")
        )
        .agg(
            F.count("*").alias("chunks"),
            (F.sum("tokens") - (F.count("*") - 1) * overlap_tokens).alias("tokens"),
            F.max("tokens").alias("max_chunk_tokens"),
        )
    )
    return workspace.publish("reports/documents", document_stats)


def diff_chunk_versions(versions: DataFrame) -> DataFrame:
    """Compare the two latest readable versions of each note file and return the action for each chunk position."""
    notes = versions.where(
        has_suffix("path", ".md", ".txt") & F.col("content").isNotNull()
    )
    newest_first = [F.desc(name) for name in VERSION_ORDER]
    recent_versions = first_per_group(
        deduplicate(notes, "kb_files"), FILE_KEY, newest_first, 2, "age"
    )
    chunks_by_rank = {
        rank: F.max(F.when(F.col("age") == rank, stripped_windows(plain_text())))
        for rank in (1, 2)
    }
    version_pairs = recent_versions.groupBy(FILE_KEY).agg(
        chunks_by_rank[1].alias("new"), coalesce_array(chunks_by_rank[2]).alias("old")
    )

    def classify_change(new: Column, old: Column) -> Column:
        action = (
            F.when(old.isNull(), "add")
            .when(new.isNull(), "stale")
            .when(new == old, "keep")
            .otherwise("replace")
        )
        needs_embedding = F.coalesce(F.array_contains("unseen", new), F.lit(False))
        return F.struct(
            action.alias("action"), needs_embedding.alias("needs_embedding")
        )

    changes = with_computed(version_pairs, unseen=F.array_except("new", "old")).select(
        *FILE_KEY,
        F.posexplode(F.zip_with("new", "old", classify_change)).alias(
            "chunk", "decision"
        ),
    )
    return changes.select(*FILE_KEY, "chunk", "decision.*")


@job
def incremental_reindex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the two latest versions of each note to find stale points and chunks that need a new embedding."""
    return diff_chunk_versions(read_table(spark, data_dir, "kb_files"))
