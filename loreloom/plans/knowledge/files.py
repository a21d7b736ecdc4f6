"""File inventory and per-format text readers for the knowledge folders."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loreloom.functions.markup import parse_front_matter, html_to_markdown
from loreloom.functions.paths import base_name, extension, has_suffix
from loreloom.functions.text import decode_dropping, normalize_line_endings
from loreloom.jobs import job
from loreloom.operators.evaluation import repartition_small_scan, with_computed
from loreloom.operators.joins import lookup
from loreloom.operators.ordering import latest_per_key
from loreloom.sources.tables import read_table

FILE_KEY = ["folder", "path"]
VERSION_ORDER = ["modified_at", "file_id"]

# The built-in reader for each file extension.
READERS = {
    ".md": "text",
    ".txt": "text",
    ".csv": "csv",
    ".html": "html",
    ".pdf": "pages",
    ".docx": "pages",
}
UNSUPPORTED = "unsupported"


def read_latest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest version of each file. Downstream filters on folder or path are still pushed down to the scan."""
    return latest_per_key(
        read_table(spark, data_dir, "kb_files"), FILE_KEY, VERSION_ORDER
    )


def reader_name() -> Column:
    """Return the reader name for a file's extension, or ``UNSUPPORTED`` if there is none."""
    readers = F.map_from_arrays(F.lit(list(READERS)), F.lit(list(READERS.values())))
    return F.coalesce(F.try_element_at(readers, extension("path")), F.lit(UNSUPPORTED))


def is_readable() -> Column:
    """Return whether the column that a file's reader requires, ``page_texts`` or ``content``, is non-null."""
    return F.when(reader_name() == "pages", F.col("page_texts").isNotNull()).otherwise(
        F.col("content").isNotNull()
    )


def plain_text() -> Column:
    """Decode a text file's content, dropping invalid bytes and normalizing line endings to LF."""
    return normalize_line_endings(decode_dropping("content"))


def paged_text() -> Column:
    """Concatenate the pages of a PDF or Word file with newlines. A page without text becomes an empty line."""
    return F.array_join("page_texts", "\n", "")


def describe_files(versions: DataFrame) -> DataFrame:
    """Return one summary row per file. Contents are reduced to two flags at the scan, so they are never shuffled."""
    stats = F.struct(
        *VERSION_ORDER,
        "size_bytes",
        is_readable().alias("readable"),
        F.is_valid_utf8(F.col("content").cast("string")).alias("valid_utf8"),
    )
    files = versions.groupBy(FILE_KEY).agg(
        F.max(stats).alias("newest"), F.count_distinct("file_id").alias("versions")
    )
    collision_flags = versions.groupBy("folder", base_name("path").alias("source")).agg(
        (F.min("path") != F.max("path")).alias("name_clash")
    )
    return lookup(
        files.withColumn("source", base_name("path")),
        collision_flags,
        ["folder", "source"],
    ).select(
        *FILE_KEY,
        "newest.file_id",
        "newest.size_bytes",
        "versions",
        "source",
        extension("path").alias("ext"),
        reader_name().alias("reader"),
        "newest.readable",
        "newest.valid_utf8",
        "name_clash",
    )


@job
def file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every file with its reader, flagging invalid UTF-8 and base name collisions.

    Chunk IDs are derived from base names, so two files with the same name in one folder would overwrite each other.
    """
    return describe_files(read_table(spark, data_dir, "kb_files"))


def parse_articles(files: DataFrame) -> DataFrame:
    """Parse each Markdown file into ``status``, ``metadata`` and ``body``."""
    articles = files.where(
        has_suffix("path", ".md", ".mdx") & F.col("content").isNotNull()
    )
    decoded = articles.select(*FILE_KEY, plain_text().alias("text"))
    return with_computed(decoded, article=parse_front_matter("text")).select(
        *FILE_KEY, "article.*"
    )


@job
def front_matter_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split Markdown articles into front matter and body. If the header is malformed, only the metadata is lost."""
    return parse_articles(read_latest_files(spark, data_dir))


@job
def html_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert fetched web pages to simplified Markdown, ready to be chunked by paragraph."""
    pages = repartition_small_scan(
        read_table(spark, data_dir, "pages").where(F.col("html").isNotNull())
    )
    return pages.select("page_id", "url", html_to_markdown("html").alias("text"))
