"""Index PDF and Markdown files as article chunks, each with a title and a slug."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loreloom.functions.chunking import character_windows, word_windows
from loreloom.functions.core import alias_columns, pairs, get_metadata_value
from loreloom.functions.ids import point_id
from loreloom.functions.markup import without_tags
from loreloom.functions.paths import extension, has_suffix, is_top_level, stem
from loreloom.functions.text import (
    first_non_empty,
    is_blank,
    coalesce_text,
    collapse_blank_lines,
    title_case,
)
from loreloom.jobs import job
from loreloom.operators.embedding import DEFAULT_PROVIDER
from loreloom.operators.evaluation import with_computed
from loreloom.operators.validation import validate
from loreloom.plans.knowledge.files import (
    FILE_KEY,
    read_latest_files,
    paged_text,
    parse_articles,
)
from loreloom.plugins import Plugin
from loreloom.sources.collections import CollectionStore
from loreloom.sources.workspace import Workspace

PDF_DETAILS = ("author", "subject", "keywords")


def title_from_slug(slug: Column) -> Column:
    """Convert a slug to a readable title, e.g. "getting_started-3d" to "Getting Started 3D"."""
    return title_case(F.translate(slug, "_-", "  "))


def index_articles(
    articles: DataFrame,
    kind: str,
    chunks: Column,
    workspace: Workspace,
    provider: Plugin,
) -> DataFrame:
    """Split each article's ``body`` into ``chunks`` and upsert them with its ``slug``, ``title`` and ``meta``.

    Articles without text, such as scanned documents, are quarantined. ``kind`` namespaces the point IDs to avoid
    collisions between jobs. Stale chunks of readable articles are deleted.
    """
    valid_articles = workspace.quarantine(
        kind, validate(articles, {"no_text": is_blank("body")}), *FILE_KEY
    )
    points = (
        valid_articles.select("*", F.posexplode(chunks).alias("chunk", "text"))
        .drop("body")
        .withColumns(
            {
                "point_id": point_id(F.lit(kind), "path", "chunk"),
                "ext": extension("path"),
            }
        )
    )
    column_mapping = {"folder": "collection_name", "path": "source", "slug": "doc_id"}
    readable_keys = (
        articles.where(F.col("body").isNotNull())
        .select(FILE_KEY)
        .withColumnsRenamed(column_mapping)
    )

    def filter_owned(stored_points: DataFrame) -> DataFrame:
        job_points = stored_points.where(
            F.col("point_id") == point_id(F.lit(kind), "source", "chunk")
        )
        return job_points.join(readable_keys, readable_keys.columns, "left_semi")

    indexed = CollectionStore(workspace).index(
        points.withColumnsRenamed(column_mapping), provider, owned=filter_owned
    )
    return indexed.withColumnsRenamed(
        {"text": "content", **{new: old for old, new in column_mapping.items()}}
    )


@job
def pdf_word_ingest_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    provider: Plugin = DEFAULT_PROVIDER,
) -> DataFrame:
    """Index each folder's top-level PDFs as overlapping word windows, deriving titles from the file names."""
    pdfs = read_latest_files(spark, data_dir).where(
        is_top_level("path") & has_suffix("path", ".pdf")
    )
    articles = with_computed(
        pdfs,
        slug=stem("path"),
        title=title_from_slug(stem("path")),
        body=without_tags(paged_text()),
    ).select(*FILE_KEY, "slug", "title", "body")
    indexed = index_articles(
        articles,
        "pdf_words",
        word_windows("body"),
        Workspace(spark, output_dir),
        provider,
    )
    return indexed.select(*FILE_KEY, "chunk", "slug", "title", "content")


@job
def pdf_article_ingest_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    provider: Plugin = DEFAULT_PROVIDER,
) -> DataFrame:
    """Index all PDFs as overlapping character windows, preserving paragraph breaks and document metadata."""
    pdfs = read_latest_files(spark, data_dir).where(has_suffix("path", ".pdf"))
    meta = {name: coalesce_text(f"pdf_info.{name}") for name in PDF_DETAILS}
    articles = with_computed(
        pdfs, slug=stem("path"), body=collapse_blank_lines(without_tags(paged_text()))
    ).select(
        *FILE_KEY,
        "slug",
        "body",
        *alias_columns(
            title=first_non_empty("pdf_info.title", "slug"), meta=pairs(**meta)
        ),
    )
    workspace = Workspace(spark, output_dir)
    indexed = index_articles(
        articles, "pdf_articles", character_windows("body"), workspace, provider
    )
    meta_cols = [get_metadata_value("meta", name).alias(name) for name in PDF_DETAILS]
    return indexed.select(*FILE_KEY, "chunk", "slug", "title", *meta_cols, "content")


@job
def markdown_article_ingest_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    provider: Plugin = DEFAULT_PROVIDER,
) -> DataFrame:
    """Index Markdown articles as word windows, with their front matter as filterable metadata.

    The title and slug come from the front matter, falling back to the file name.
    """
    slug = first_non_empty(get_metadata_value("metadata", "slug"), stem("path"))
    title = first_non_empty(
        get_metadata_value("metadata", "title"), title_from_slug(slug)
    )
    articles = parse_articles(read_latest_files(spark, data_dir)).select(
        *FILE_KEY,
        *alias_columns(
            slug=slug, title=title, meta=F.col("metadata"), body=without_tags("body")
        ),
    )
    indexed = index_articles(
        articles,
        "markdown",
        word_windows("body"),
        Workspace(spark, output_dir),
        provider,
    )
    return indexed.select(
        *FILE_KEY, "chunk", "slug", "title", F.col("meta").alias("metadata"), "content"
    )
