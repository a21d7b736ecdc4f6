"""Transform raw issue tracker responses into records, knowledge items and plan documents."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from loreloom.functions.chunking import chunk_by_paragraphs
from loreloom.functions.core import (
    collect_in_order,
    alias_columns,
    coalesce_array,
    pairs,
)
from loreloom.functions.ids import point_id
from loreloom.functions.json_trees import (
    to_canonical_json,
    flatten_rich_text,
    load_object,
    get_nested,
    text_or_none,
)
from loreloom.functions.text import (
    first_non_empty,
    non_empty,
    coalesce_text,
    render,
    strip,
)
from loreloom.jobs import job
from loreloom.operators.embedding import DEFAULT_PROVIDER
from loreloom.operators.matrices import SQUARED_EUCLIDEAN
from loreloom.operators.ordering import latest_per_key
from loreloom.operators.points import PointSet
from loreloom.operators.validation import REASONS, filter_valid, validate, missing
from loreloom.plugins import Plugin
from loreloom.session import materialize, run_concurrently
from loreloom.sources.collections import CollectionStore, open_points
from loreloom.sources.tables import read_table
from loreloom.sources.workspace import Workspace

# Patterns for the issue key in a URL and the acceptance criteria heading (may match mid-word), plus the source URI scheme.
ISSUE_KEY_PATTERN = r"(?d)/([A-Z0-9]+-[0-9]+)(?:[/?#]|$)"
CRITERIA_PATTERN = r"(?iU)(acceptance\s*criteria|ac)[:\s]+([\s\S]+)"
SOURCE_SCHEME = "jira://"

# Path to each scalar attribute within the response's "fields" object.
ATTRIBUTES = {
    "title": ("summary",),
    "status": ("status", "name"),
    "assignee": ("assignee", "displayName"),
    "reporter": ("reporter", "displayName"),
}
RECORD_COLUMNS = [
    "title",
    "description",
    "acceptance_criteria",
    "status",
    "assignee",
    "reporter",
]

# Templates for the four knowledge items and the plan document.
SECTION_TEMPLATES = {
    "summary": "[{issue_key}] {title}\nStatus: {status}\nAssignee: {assignee}\nReporter: {reporter}",
    "description": "[{issue_key}] Description:\n{description}",
    "acceptance_criteria": "[{issue_key}] Acceptance Criteria:\n{acceptance_criteria}",
    "raw": "[{issue_key}] Raw JSON:\n",
}
DEFAULTS = {
    "status": "Unknown",
    "assignee": "Unassigned",
    "reporter": "Unknown",
    "acceptance_criteria": "N/A",
}
PLAN_TEMPLATE = (
    "# Plan for {plan_key}\n\n## Spec\n{title}\n\n{description}\n\n## Retrieved Context\n{context}\n"
    "## Proposed Next Steps\n"
    "1. Confirm acceptance criteria with stakeholders.\n"
    "2. Implement the smallest vertical slice.\n"
    "3. Add tests and docs."
)
PLAN_SOURCES = 5

# Markdown template for a standalone issue page.
PAGE = (
    "# {issue_key} — {title}\n\n**Status:** {status}\n**Assignee:** {assignee}\n**Reporter:** {reporter}\n\n"
    "## Description\n{description}\n\n## Acceptance Criteria\n{acceptance_criteria}"
)


def _parse_response(keep_body: bool) -> Column:
    """Parse the attributes and flattened description from ``body``, or return null if it is not a JSON object.

    Uses a Python UDF because descriptions can be arbitrarily nested and Spark's JSON parser limits nesting depth.
    """
    response_type = pa.struct(
        {name: pa.string() for name in (*ATTRIBUTES, "description", "body")}
    )

    def parse_body(body: str | None) -> dict | None:
        document = load_object(body)
        if document is None:
            return None
        raw_description = get_nested(document, "fields", "description")
        return {
            **{
                name: text_or_none(get_nested(document, "fields", *path))
                for name, path in ATTRIBUTES.items()
            },
            "description": (
                flatten_rich_text(raw_description)
                if isinstance(raw_description, dict)
                else text_or_none(raw_description)
            ),
            "body": to_canonical_json(document) if keep_body else None,
        }

    @F.arrow_udf(from_arrow_type(response_type))
    def parse_batch(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [parse_body(body) for body in bodies.to_pylist()], response_type
        )

    return parse_batch.asNondeterministic()("body")


def validate_fetches(fetches: DataFrame, keep_body: bool = False) -> DataFrame:
    """Add the ``issue_key``, parsed ``reply`` and validation failure reasons to each fetch."""
    parsed = fetches.withColumns(
        {
            "issue_key": non_empty(F.regexp_extract("url", ISSUE_KEY_PATTERN, 1)),
            "reply": _parse_response(keep_body),
        }
    )
    failure_conditions = {
        **missing("issue_key"),
        "error_status": F.col("http_status") >= 400,
        "bad_body": F.col("reply").isNull(),
    }
    return validate(parsed.drop("body"), failure_conditions)


def get_latest_issues(valid_fetches: DataFrame, whole_words: bool = False) -> DataFrame:
    """Return one record per issue from its latest valid fetch.

    With ``whole_words``, the criteria heading must start at a word boundary, so "almanac notes" does not match.
    """
    criteria_pattern = rf"\b{CRITERIA_PATTERN}" if whole_words else CRITERIA_PATTERN
    latest = (
        latest_per_key(valid_fetches, ["issue_key"], ["fetched_at", "fetch_id"])
        .select("*", "reply.*")
        .drop("reply")
    )
    cleaned = latest.withColumns(
        {
            "title": coalesce_text("title"),
            "description": strip(coalesce_text("description")),
        }
    )
    return cleaned.withColumn(
        "acceptance_criteria",
        strip(F.regexp_extract("description", criteria_pattern, 2)),
    )


@job
def rich_text_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the rich-text description of each successful tracker response to plain text, at any nesting depth."""
    fetches = validate_fetches(
        read_table(spark, data_dir, "issue_fetches").where(F.col("http_status") < 400)
    )
    description = strip(coalesce_text("reply.description")).alias("description")
    return fetches.where(F.col("reply").isNotNull()).select("fetch_id", description)


@job
def issue_parse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    whole_words: bool = False,
) -> DataFrame:
    """Parse tracker responses and return the latest record for each issue, with its acceptance criteria."""
    validated = validate_fetches(read_table(spark, data_dir, "issue_fetches"))
    materialized = materialize(
        validated.select("fetch_id", "fetched_at", "issue_key", "reply", REASONS)
    )
    valid_fetches = Workspace(spark, output_dir).quarantine(
        "issue_fetches", materialized, "fetch_id"
    )
    return get_latest_issues(valid_fetches, whole_words).select(
        "issue_key", "fetch_id", *RECORD_COLUMNS
    )


@job
def issue_markdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each issue as a Markdown page to commit when no plan document exists."""
    issues = get_latest_issues(
        filter_valid(validate_fetches(read_table(spark, data_dir, "issue_fetches")))
    )
    page = render(
        PAGE,
        **{
            name: first_non_empty(name, default="N/A")
            for name in RECORD_COLUMNS
            if name != "title"
        },
    )
    return issues.select(
        "issue_key",
        *alias_columns(file_path=render("docs/jira/{issue_key}.md"), markdown=page),
    )


def build_knowledge_items(issues: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode each issue into four knowledge items. Requires issues parsed with ``keep_body=True``.

    The 'raw' item has only a header in ``text``; its content is in ``raw_json``.
    """
    record_json = F.to_json(
        F.struct(F.col("issue_key").alias("key"), *RECORD_COLUMNS),
        {"ignoreNullFields": "false"},
    )
    raw_json = F.concat(
        F.left(record_json, F.length(record_json) - 1),
        F.lit(',"raw":'),
        "body",
        F.lit("}"),
    )
    fields_with_defaults = {
        name: first_non_empty(name, default=default)
        for name, default in DEFAULTS.items()
    }
    items = [
        F.struct(
            *alias_columns(
                section=F.lit(section),
                source=F.concat(
                    F.lit(SOURCE_SCHEME), "issue_key", F.lit(f"#{section}")
                ),
                text=render(template, **fields_with_defaults),
                raw_json=raw_json if section == "raw" else F.lit(None).cast("string"),
            )
        )
        for section, template in SECTION_TEMPLATES.items()
    ]
    return issues.select("issue_key", *passthrough_columns, F.inline(F.array(*items)))


@job
def issue_kb_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each issue into four knowledge items: summary, description, acceptance criteria and raw record."""
    validated = validate_fetches(
        read_table(spark, data_dir, "issue_fetches"), keep_body=True
    )
    return build_knowledge_items(get_latest_issues(filter_valid(validated)))


def build_plan_documents(issues: DataFrame, points: PointSet) -> DataFrame:
    """Build a plan per issue that lists its nearest sources and is named after the top-ranked issue among them."""
    query_columns = alias_columns(vector=F.col("search_vector"), k=F.lit(PLAN_SOURCES))
    queries = issues.select("issue_key", "collection_name", *query_columns)
    hits = points.search(
        queries, "issue_key", payload=["source"], metric=SQUARED_EUCLIDEAN
    )
    sources_by_issue = hits.groupBy("issue_key").agg(
        collect_in_order(F.coalesce("source", F.lit("?")), "rank").alias("sources")
    )

    top_issue_source = F.get(
        F.filter("sources", lambda source: source.startswith(SOURCE_SCHEME)), 0
    )
    plan_key = first_non_empty(
        F.regexp_extract(top_issue_source, f"{SOURCE_SCHEME}([^/#]*)", 1),
        default="TASK",
    )
    context = F.array_join(
        F.transform("sources", lambda source: render("- {source}\n", source=source)), ""
    )
    issues_with_sources = issues.join(
        sources_by_issue, "issue_key", "left"
    ).withColumns({"sources": coalesce_array("sources"), "plan_key": plan_key})
    return issues_with_sources.select(
        "issue_key",
        "sources",
        "plan_key",
        *alias_columns(
            branch=render("auto/{plan_key}"),
            file_path=render("docs/jira/{plan_key}-plan.md"),
            request_title=render("{issue_key}: {title}"),
            plan_doc=render(PLAN_TEMPLATE, context=context),
        ),
    )


def _item_points(issues: DataFrame) -> DataFrame:
    chunks = build_knowledge_items(issues, "collection_name", "title").select(
        "collection_name",
        "source",
        "title",
        *alias_columns(doc_id=F.col("issue_key"), meta=pairs(section=F.col("section"))),
        F.posexplode(chunk_by_paragraphs(render("{text}{raw_json}"))).alias(
            "chunk", "text"
        ),
    )
    return chunks.withColumn("point_id", point_id("source", "chunk"))


@job
def issue_to_plan_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    store_dir: str | None = None,
    provider: Plugin = DEFAULT_PROVIDER,
) -> DataFrame:
    """Parse and index issues, retrieve context, and publish plans with a branch name, file path and request title.

    Context comes from the points that were stored before the run, so an issue never retrieves its own new items.
    """
    workspace = Workspace(spark, output_dir)
    points = open_points(spark, data_dir, store_dir)
    validated = materialize(
        validate_fetches(read_table(spark, data_dir, "issue_fetches"), keep_body=True)
    )
    issues = materialize(get_latest_issues(filter_valid(validated)))

    def write_plans() -> DataFrame:
        plans = workspace.publish("issue_plans", build_plan_documents(issues, points))
        workspace.publish_files(
            "issue_plan_documents", plans, render("{issue_key}-plan.md"), "plan_doc"
        )
        return plans

    plans, _, _ = run_concurrently(
        spark,
        write_plans,
        lambda: workspace.quarantine("issue_fetches", validated, "fetch_id"),
        lambda: CollectionStore(workspace).index(_item_points(issues), provider),
    )
    return plans
