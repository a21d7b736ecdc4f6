"""Process proof-of-concept write-ups into summaries, knowledge pages, indexed attachments and publishing packs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loreloom.functions.chunking import chunk_by_lines
from loreloom.functions.core import (
    collect_in_order,
    let,
    alias_columns,
    coalesce_array,
    pairs,
    get_metadata_value,
)
from loreloom.functions.ids import point_id
from loreloom.functions.text import (
    cut,
    first_non_empty,
    is_blank,
    lines,
    non_empty,
    coalesce_text,
    render,
    strip,
)
from loreloom.jobs import job
from loreloom.operators.embedding import DEFAULT_PROVIDER
from loreloom.operators.evaluation import with_computed
from loreloom.operators.validation import filter_valid, validate, missing
from loreloom.plugins import Plugin
from loreloom.sources.collections import CollectionStore
from loreloom.sources.tables import read_table
from loreloom.sources.workspace import Workspace

# Summary size limits and placeholders for missing fields.
TLDR_LENGTH = 160
BULLETS = 5
VOICEOVER_LENGTH = 600
NO_TLDR = "Summary unavailable."
NO_VOICEOVER = "In this POC..."
NO_TITLE, NO_BULLET = "POC done", "—"
RULE_VOICEOVER = "This quick POC demonstrates the setup, issues, fixes, and outcome."

# Knowledge page template. Each rendered list item includes its own trailing newline.
PAGE = (
    "# {title}\n**POC Key:** {poc_key}\n**Goal:** {goal}\n**Context:** {context}\n**TL;DR:** {tldr}\n"
    "## Steps\n{steps}## Commands\n```bash\n{commands}```\n## Issues & Fixes\n{fixed_issues}{outcome}"
    "## Links\n{links}## Tags\n`{tags}`"
)

# Required fields, templates and settings shared by all publishing packs.
PUBLISH_FIELDS = ("video_file", "summary", "kb_permalink", "scheduled_time", "audience")
VIDEO_TITLE_LENGTH = 55
VIDEO_DESCRIPTION = (
    "{summary}\n\nKB: {kb_permalink}\nTags: rag, llm, local, qdrant, ollama"
)
VIDEO_SETTINGS = {"visibility": "public", "language": "en", "category": "Education"}
PUBLISH_STEPS = ["upload_youtube", "get_youtube_url", "post_linkedin", "post_instagram"]
SOCIAL_POSTS = [
    "A new proof of concept, from set-up to result, with the problems we met on the way: <VIDEO_URL>",
    "We tried it so that you can skip the hard part. Full walkthrough: <VIDEO_URL>",
]


def validate_writeups(records: DataFrame) -> DataFrame:
    """Flag records with missing required fields."""
    return validate(records, missing("poc_key", "title", "goal"))


def _summary(method: str, tldr: Column, bullets: Column, voiceover: Column) -> Column:
    return F.struct(
        *alias_columns(
            method=F.lit(method),
            tldr=cut(tldr, TLDR_LENGTH),
            bullets=bullets,
            voiceover=voiceover,
        )
    )


def parse_model_summary(response: Column) -> Column:
    """Parse a free-text model response into a TL;DR line, bullets and a voice-over, in that order."""

    def build_summary(summary_lines: Column) -> Column:
        remaining_text = cut(
            F.array_join(
                F.slice(summary_lines, BULLETS + 2, F.size(summary_lines)), " "
            ),
            VOICEOVER_LENGTH,
        )
        voiceover = F.when(
            F.size(summary_lines) > BULLETS + 1, remaining_text
        ).otherwise(NO_VOICEOVER)
        return _summary(
            "model",
            F.coalesce(F.get(summary_lines, 0), F.lit(NO_TLDR)),
            F.slice(summary_lines, 2, BULLETS),
            voiceover,
        )

    non_blank_lines = F.filter(lines(response), lambda line: ~is_blank(line))
    return let(
        F.transform(non_blank_lines, lambda line: strip(strip(line, "-• "))),
        build_summary,
    )


def rule_based_summary() -> Column:
    """Build a summary from the record's goal, first step, first issue, first fix and outcome."""

    def format_first_item(prefix: str, array_column: str) -> Column:
        return F.when(
            F.size(array_column) > 0,
            F.concat(F.lit(prefix), coalesce_text(F.get(array_column, 0))),
        )

    candidate_bullets = F.array(
        F.concat(F.lit("Goal: "), non_empty("goal")),
        format_first_item("Setup: ", "steps_taken"),
        format_first_item("Issue: ", "issues"),
        format_first_item("Fix: ", "fixes"),
        F.concat(F.lit("Result: "), non_empty("outcome")),
    )
    bullets = F.slice(
        F.concat(F.array_compact(candidate_bullets), F.lit([NO_BULLET] * BULLETS)),
        1,
        BULLETS,
    )
    return _summary(
        "rule",
        first_non_empty("title", default=NO_TITLE),
        bullets,
        F.lit(RULE_VOICEOVER),
    )


def summary_with_fallback(response: Column) -> Column:
    """Parse the model's free-text response, falling back to the rule-based summary if it is null."""
    return F.when(response.isNotNull(), parse_model_summary(response)).otherwise(
        rule_based_summary()
    )


def render_knowledge_page(tldr: Column) -> Column:
    """Render a record as a Markdown knowledge page."""

    def render_list(template: str, items: Column | str) -> Column:
        return F.array_join(
            F.transform(items, lambda item: render(f"{template}\n", item=item)), ""
        )

    pair_count = F.least(
        F.size(coalesce_array("issues")), F.size(coalesce_array("fixes"))
    )
    issue_fix_lines = F.zip_with(
        "issues",
        "fixes",
        lambda issue, fix: render("{issue} → Fix: {fix}", issue=issue, fix=fix),
    )
    return render(
        PAGE,
        tldr=tldr,
        steps=render_list("1. {item}", "steps_taken"),
        commands=render_list("{item}", "commands"),
        fixed_issues=render_list(
            "- Issue: {item}", F.slice(issue_fix_lines, 1, pair_count)
        ),
        outcome=F.concat(F.lit("## Outcome\n"), non_empty("outcome"), F.lit("\n")),
        links=render_list("- {item}", "links"),
        tags=F.array_join("tags", ", ", ""),
    )


def summarize(records: DataFrame) -> DataFrame:
    """Build each record's summary and ``markdown`` page from its stored LLM response or the rule-based fallback."""
    summarized = with_computed(
        records, summary=summary_with_fallback(F.col("llm_reply"))
    )
    page = render_knowledge_page(F.col("summary.tldr"))
    return summarized.select(
        "record_id", "poc_key", "summary.*", page.alias("markdown")
    )


@job
def poc_summary_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each write-up's summary (TL;DR, bullets and voice-over) and knowledge page."""
    workspace = Workspace(spark, output_dir)
    records = workspace.quarantine(
        "writeups",
        validate_writeups(read_table(spark, data_dir, "poc_records")),
        "record_id",
    )
    return workspace.publish("writeup_summaries", summarize(records)).drop("markdown")


@job
def poc_markdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each write-up as a Markdown knowledge page that pairs its issues with their fixes."""
    records = filter_valid(
        validate_writeups(read_table(spark, data_dir, "poc_records"))
    )
    return summarize(records).select("record_id", "poc_key", "markdown")


def validate_attachments(records: DataFrame) -> DataFrame:
    """Explode records to one row per attachment, with its metadata and validation failure reasons.

    Records without attachments keep one row. A record-level ``unique_tag`` overrides the one in its metadata.
    """
    record_tag = non_empty("unique_tag")
    metadata = coalesce_array("meta")
    merged_metadata = F.concat(
        F.filter(metadata, lambda pair: ~pair["k"].eqNullSafe("unique_tag")),
        pairs(unique_tag=record_tag),
    )
    attachments = records.select(
        "record_id",
        "poc_key",
        F.coalesce(record_tag, get_metadata_value(metadata, "unique_tag")).alias(
            "unique_tag"
        ),
        F.when(record_tag.isNull(), metadata).otherwise(merged_metadata).alias("meta"),
        F.posexplode_outer("docs").alias("doc_no", "doc"),
    )
    is_attachment = F.col("doc_no").isNotNull()
    missing_doc_fields = {
        name: condition & is_attachment
        for name, condition in missing("doc.doc_id", "doc.text").items()
    }
    return validate(attachments, {**missing("poc_key"), **missing_doc_fields})


@job
def poc_docs_ingest_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    collection: str = "writeups",
    provider: Plugin = DEFAULT_PROVIDER,
) -> DataFrame:
    """Chunk write-up attachments by lines and index the chunks with the write-up's key and metadata."""
    workspace = Workspace(spark, output_dir)
    validated = validate_attachments(read_table(spark, data_dir, "poc_records"))
    attachments = workspace.quarantine("attachments", validated, "record_id", "doc_no")
    chunk_columns = F.posexplode(chunk_by_lines("doc.text")).alias("chunk", "text")
    chunks = attachments.withColumn("doc_id", F.col("doc.doc_id")).select(
        "*", chunk_columns
    )
    chunk_id = point_id(F.lit("attachment"), "record_id", "doc_no", "chunk")
    points = chunks.drop("doc").withColumns(
        {"collection_name": F.lit(collection), "point_id": chunk_id}
    )
    indexed = CollectionStore(workspace).index(points, provider)
    report = indexed.groupBy("record_id", "poc_key").agg(
        *alias_columns(
            chunks_indexed=F.count("*"),
            chunk_ids=collect_in_order("point_id", "doc_no", "chunk"),
            metadata_applied=F.any_value("meta"),
        )
    )
    workspace.publish("reports/attachments", report)
    return indexed.withColumnRenamed("chunk", "chunk_index").select(
        "record_id",
        "doc_no",
        "chunk_index",
        "poc_key",
        "doc_id",
        "unique_tag",
        "text",
        "point_id",
    )


@job
def publish_pack_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a video title, description, social posts and posting plan for each valid publish request."""
    records_to_publish = read_table(spark, data_dir, "poc_records").where(
        F.col("publish").isNotNull()
    )
    validated = validate(
        records_to_publish,
        missing("poc_key", *[f"publish.{name}" for name in PUBLISH_FIELDS]),
    )
    requests = Workspace(spark, output_dir).quarantine(
        "publish_requests", validated, "record_id"
    )
    return requests.select("record_id", "poc_key", "publish.*").select(
        "record_id",
        "poc_key",
        *alias_columns(
            title=cut("summary", VIDEO_TITLE_LENGTH),
            description=render(VIDEO_DESCRIPTION),
        ),
        *[F.lit(value).alias(name) for name, value in VIDEO_SETTINGS.items()],
        "scheduled_time",
        *alias_columns(
            plan_steps=F.lit(PUBLISH_STEPS), social_posts=F.lit(SOCIAL_POSTS)
        ),
    )
