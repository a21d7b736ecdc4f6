"""Load JSON Lines feeds of notes and URLs in permissive or strict mode."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loreloom.functions.json_values import members, parse_object, limit_json_depth
from loreloom.functions.paths import has_suffix
from loreloom.functions.text import decode_dropping, is_blank, lines, non_empty, strip
from loreloom.jobs import job
from loreloom.operators.evaluation import with_computed
from loreloom.operators.joins import lookup
from loreloom.plans.knowledge.files import FILE_KEY, read_latest_files
from loreloom.sources.workspace import Workspace

ITEM_SCHEMA = "url string, text string, source string"
DEFAULT_SOURCE = "ad-hoc"


def parse_feed_lines(files: DataFrame) -> DataFrame:
    """Parse each .jsonl file into one row per line, with ``is_bad``, ``url``, ``text`` and ``source`` columns.

    A line is malformed (``is_bad``) if it is neither blank nor a single JSON object. An empty file produces one row
    with a null ``line_no``.
    """
    feeds = files.where(has_suffix("path", ".jsonl") & F.col("content").isNotNull())
    raw_lines = feeds.select(
        *FILE_KEY,
        F.posexplode_outer(lines(decode_dropping("content"))).alias("index", "line"),
    )
    fields = members("item", ITEM_SCHEMA)
    return with_computed(
        raw_lines, item=parse_object(limit_json_depth(strip("line")))
    ).select(
        *FILE_KEY,
        (F.col("index") + 1).alias("line_no"),
        (F.col("item").isNull() & ~is_blank("line")).alias("is_bad"),
        non_empty(fields["url"]).alias("url"),
        non_empty(fields["text"]).alias("text"),
        F.coalesce(fields["source"], F.lit(DEFAULT_SOURCE)).alias("source"),
    )


def route_items(files: DataFrame) -> DataFrame:
    """Emit a row of ``type`` 'url' for each line with a URL and a row of type 'text' for each line with text."""

    def build_item(item_type: str, source_col: str, text: Column) -> Column:
        item = F.struct(
            F.lit(item_type).alias("type"),
            F.col(source_col).alias("source"),
            text.alias("text"),
        )
        return F.when(F.col(item_type).isNotNull(), item)

    items = F.array(
        build_item("url", "url", F.lit(None).cast("string")),
        build_item("text", "source", F.col("text")),
    )
    return parse_feed_lines(files).select(
        *FILE_KEY, "line_no", F.inline(F.array_compact(items))
    )


@job
def jsonl_route(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route each feed item to the URL branch, the text branch or both, skipping malformed lines."""
    workspace = Workspace(spark, output_dir)
    items = workspace.publish(
        "feed_items", route_items(read_latest_files(spark, data_dir))
    )
    workspace.publish(
        "reports/feed_items", items.groupBy("type").agg(F.count("*").alias("items"))
    )
    return items


@job
def jsonl_strict_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load notes from feeds with no malformed lines and return the load status of each file."""
    workspace = Workspace(spark, output_dir)
    parsed = parse_feed_lines(read_latest_files(spark, data_dir))
    is_valid = F.count_if("is_bad") == 0
    load_report = parsed.groupBy(FILE_KEY).agg(
        F.when(is_valid, "loaded").otherwise("rejected").alias("status"),
        F.count_if("is_bad").alias("bad_lines"),
        F.min(F.when(F.col("is_bad"), F.col("line_no"))).alias("first_bad_line"),
        F.when(is_valid, F.count("text")).otherwise(0).alias("items_loaded"),
    )
    load_report = workspace.publish("reports/notes", load_report)
    loaded_files = load_report.where(F.col("status") == "loaded").select(FILE_KEY)
    notes = lookup(parsed.where(F.col("text").isNotNull()), loaded_files, FILE_KEY)
    workspace.publish("notes", notes.select(*FILE_KEY, "line_no", "source", "text"))
    return load_report
