"""Build prompts, citations, source lists and routing decisions from search hits."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loreloom.functions.core import (
    collect_in_order,
    alias_columns,
    coalesce_array,
    pairs,
)
from loreloom.functions.text import (
    cut,
    first_non_empty,
    is_blank,
    coalesce_text,
    render,
    replace,
    strip,
    strip_end,
)
from loreloom.functions.vectors import is_valid_vector
from loreloom.jobs import job
from loreloom.operators.points import PointSet
from loreloom.operators.validation import REASONS, filter_valid
from loreloom.plans.retrieval.requests import (
    MAX_TOP_K,
    as_queries,
    validate_requests,
    validate_searchable,
    read_requests,
)
from loreloom.plans.retrieval.search import (
    hybrid_search,
    search_nearest_points,
    load_searchable_points,
)
from loreloom.session import materialize, run_concurrently
from loreloom.sources.collections import open_points
from loreloom.sources.workspace import Workspace

# Minimum top score for a question to be considered answerable from the collection.
STRONG_MATCH_THRESHOLD = 0.35

# Size limits for prompts and responses: hit counts, and text lengths in code points.
LISTED_SOURCES = 5
FILTERED_HITS = 6
PASSAGES = 10
WEB_RESULTS = 3
CITED_LENGTH = 900
WEB_SNIPPET_LENGTH = 1000
CONTEXT_LENGTH = 6000

# Prompt templates and canned responses.
NO_ANSWER = "I don’t know"
CITED_PROMPT = "Question: {question}\n\nContext:\n{context}"
CONTEXT_PROMPT = "Context:\n{context}\n\nUser Question:\n{question}\n\nAnswer:"
WEB_PROMPT = (
    "Use the following web snippets to answer.\n\n{context}\n\nQ: {question}\nA:"
)
FILTERED_REPLY = "Top relevant notes:\n{notes}\n\nUse filters for exact POC key."
SEARCH_TEXT = "Represent this sentence for searching relevant passages: {question}"
PASSAGE_TEMPLATE = (
    "- Article Title: {title} -- Article Slug: {doc_id} -- Article Content: {text}"
)
PASSAGES_PROMPT = (
    "\nThe following are relevant passages:\n<retrieved-data>\n{passages}\n</retrieved-data>\n\n"
    "Here's the original user prompt, answer with help of the retrieved passages:\n"
    "<user-prompt>\n{question}\n</user-prompt>\n"
)

# Filter keys that map to payload columns; all other keys are matched against point metadata.
COLUMN_FILTERS = ("poc_key", "doc_id")


def _materialize_requests(validated: DataFrame, *extra_columns: str) -> DataFrame:
    """Project validated requests to the common search columns plus ``extra_columns`` and materialize them.

    This avoids repeating the scan and shuffle for quarantine, tile sizing, search and response building.
    """
    return materialize(
        validated.select(
            "request_id", "collection_name", "question_vector", *extra_columns, REASONS
        )
    )


def with_hits(requests: DataFrame, hits: DataFrame, hit_expr: Column) -> DataFrame:
    """Add a ``hits`` array of ``hit_expr`` values in rank order, empty for requests with no hits."""
    hits_by_request = hits.groupBy("request_id").agg(
        collect_in_order(hit_expr, "rank").alias("hits")
    )
    return requests.join(hits_by_request, "request_id", "left").withColumn(
        "hits", coalesce_array("hits")
    )


def build_cited_prompts(requests: DataFrame, points: PointSet) -> DataFrame:
    """Build a prompt with numbered passages for each request, or return the fixed answer if it has no hits."""
    numbered_passage = render(
        "[{rank}] {passage}",
        passage=cut(replace(strip("text"), "\n", " "), CITED_LENGTH),
    )
    citation = F.struct("source", "chunk", F.round("exact_score", 4).alias("score"))
    requests_with_hits = with_hits(
        requests,
        hybrid_search(requests, points),
        F.struct(*alias_columns(block=numbered_passage, used=citation)),
    )
    has_hits = F.size("hits") > 0
    return requests_with_hits.select(
        "request_id",
        F.when(
            has_hits, render(CITED_PROMPT, context=F.array_join("hits.block", "\n\n"))
        ).alias("prompt"),
        F.col("hits.used").alias("used_chunks"),
        F.when(~has_hits, NO_ANSWER).alias("fixed_answer"),
    )


@job
def ask_cited_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    store_dir: str | None = None,
    index_dir: str | None = None,
) -> DataFrame:
    """Build prompts with numbered citations for a table of questions using hybrid retrieval."""
    validated = validate_searchable(read_requests(spark, data_dir))
    validated = _materialize_requests(validated, "question", "ext")
    prompts, _ = run_concurrently(
        spark,
        lambda: build_cited_prompts(
            filter_valid(validated),
            load_searchable_points(spark, data_dir, store_dir, index_dir),
        ),
        lambda: Workspace(spark, output_dir).quarantine(
            "cited_requests", validated, "request_id"
        ),
    )
    return prompts


def select_route(best_score: Column) -> Column:
    """Route a ``validate_requests`` row: 'kb' on a strong match, else 'web' if available, else 'weak_kb'."""
    can_use_web = F.col("web_fallback") & F.col("has_web_key")
    return (
        F.when(best_score >= STRONG_MATCH_THRESHOLD, "kb")
        .when(can_use_web, "web")
        .otherwise("weak_kb")
    )


def source_fields() -> list[Column]:
    """Return the payload columns for ``source_line``. Each fallback column is null unless its primary field is empty."""
    return alias_columns(
        doc_id=F.when(F.col("point_id") == "", F.col("doc_id")),
        title=F.col("title"),
        source=F.when(coalesce_text("title") == "", F.col("source")),
    )


def source_line() -> Column:
    """Format a hit as a ``line`` in the source list."""
    return render(
        "- [{id}] {name} (score={printed})",
        id=first_non_empty("point_id", "doc_id", render("s{rank}")),
        name=first_non_empty("title", "source", default="Untitled"),
        printed=F.format_number("score", 6),
    ).alias("line")


def routing_columns() -> list[Column]:
    """Derive ``best_score``, ``route`` and ``sources`` from a ``hits`` array with ``score`` and ``line`` fields."""
    best_score = F.greatest(F.array_max("hits.score"), F.lit(0.0))
    lines = first_non_empty(
        F.array_join(F.slice("hits.line", 1, LISTED_SOURCES), "\n"), default="(none)"
    )
    return alias_columns(
        best_score=best_score,
        route=select_route(best_score),
        sources=render("Sources:\n{lines}", lines=lines),
    )


@job
def ask_routed_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    store_dir: str | None = None,
) -> DataFrame:
    """Route each valid question to the knowledge base or to web search by its best score, and list its sources."""
    validated = validate_requests(read_requests(spark, data_dir))
    validated = _materialize_requests(validated, "top_k", "web_fallback", "has_web_key")
    requests = Workspace(spark, output_dir).quarantine(
        "ask_requests", validated, "request_id"
    )
    points = open_points(spark, data_dir, store_dir)
    source_limit = F.least("top_k", F.lit(LISTED_SOURCES))
    hits = search_nearest_points(
        requests, points, source_limit, payload=source_fields(), max_k=LISTED_SOURCES
    )
    return with_hits(requests, hits, F.struct("score", source_line())).select(
        "request_id", *routing_columns()
    )


def _encode_metadata_pairs(metadata: Column) -> Column:
    """Encode each key-value pair as a string, or null if the key or value is null.

    The length prefix prevents collisions such as ("ab", "c") and ("a", "bc").
    """
    return F.transform(
        metadata,
        lambda pair: F.concat(F.length(pair["k"]), F.lit(":"), pair["k"], pair["v"]),
    )


def filtered_search(
    requests: DataFrame, points: PointSet, k: int = FILTERED_HITS
) -> DataFrame:
    """Find each request's ``k`` nearest points matching all its filters. ``poc_key_hint`` overrides the ``poc_key`` filter."""
    filters = coalesce_array("filters")
    filters_with_hint = F.concat(
        F.filter(filters, lambda pair: ~pair["k"].eqNullSafe("poc_key")),
        pairs(poc_key=F.col("poc_key_hint")),
    )
    effective_filters = F.when(
        F.col("poc_key_hint") != "", filters_with_hint
    ).otherwise(filters)
    point_metadata = F.concat(
        F.filter(coalesce_array("meta"), lambda pair: ~pair["k"].isin(*COLUMN_FILTERS)),
        pairs(**{name: F.col(name) for name in COLUMN_FILTERS}),
    )
    queries = as_queries(requests, k, tags=_encode_metadata_pairs(effective_filters))
    return points.search(
        queries,
        "request_id",
        payload=["poc_key", "doc_id", "chunk"],
        point_tags=_encode_metadata_pairs(point_metadata),
    )


@job
def ask_filtered_job(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Answer each question with citations of the nearest points that satisfy all its metadata filters."""
    requests = read_requests(spark, data_dir).where(is_valid_vector("question_vector"))
    hits = filtered_search(requests, open_points(spark, data_dir, store_dir))
    citation = F.struct(
        *alias_columns(
            poc_key=coalesce_text("poc_key"),
            chunk_id=F.col("point_id"),
            doc_id=coalesce_text("doc_id"),
        )
    )
    note = render("• {doc_id}#{number}", number=F.coalesce("chunk", F.lit(0)))
    return with_hits(
        requests, hits, F.struct(*alias_columns(citation=citation, note=note))
    ).select(
        "request_id",
        F.col("hits.citation").alias("citations"),
        render(FILTERED_REPLY, notes=F.array_join("hits.note", "\n")).alias(
            "answer_markdown"
        ),
    )


@job
def ask_passages_job(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Build a prompt for each question that lists the ten nearest article passages with their titles and slugs."""
    requests = filter_valid(
        validate_searchable(read_requests(spark, data_dir))
    ).withColumn("question", strip("question"))
    points = open_points(spark, data_dir, store_dir)
    hits = search_nearest_points(
        requests, points, PASSAGES, payload=["title", "doc_id", "text"]
    )
    return with_hits(requests, hits, render(PASSAGE_TEMPLATE)).select(
        "request_id",
        F.size("hits").alias("passages"),
        render(SEARCH_TEXT).alias("search_text"),
        render(PASSAGES_PROMPT, passages=F.array_join("hits", "\n")).alias("prompt"),
    )


def _join_snippets(snippets: Column) -> Column:
    return F.array_join(F.transform(snippets, lambda snippet: strip(snippet)), "\n\n")


def context_prompt(texts: Column, max_length: int = CONTEXT_LENGTH) -> Column:
    """Build a prompt for ``question`` using ``texts`` as context."""
    return render(
        CONTEXT_PROMPT, context=strip_end(cut(_join_snippets(texts), max_length))
    )


def web_prompt(max_length: int = CONTEXT_LENGTH) -> Column:
    """Build a prompt for ``question`` using the top ``web_results`` as context."""
    snippets = F.transform(
        F.slice("web_results", 1, WEB_RESULTS),
        lambda result: render(
            "{title}\n{start}",
            title=result["title"],
            start=cut(result["content"], WEB_SNIPPET_LENGTH),
        ),
    )
    return render(
        WEB_PROMPT,
        context=strip_end(cut(_join_snippets(snippets), max_length)),
        question=strip("question"),
    )


@job
def bounded_context_prompt(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    max_length: int = CONTEXT_LENGTH,
) -> DataFrame:
    """Build a prompt for each valid question from its retrieved text, truncating the context to ``max_length``."""
    requests = filter_valid(validate_requests(read_requests(spark, data_dir)))
    points = open_points(spark, data_dir, store_dir)
    hits = search_nearest_points(
        requests, points, payload=["text"], max_k=MAX_TOP_K
    ).where(F.col("text") != "")
    requests_with_hits = with_hits(requests, hits, F.col("text")).withColumn(
        "joined", _join_snippets(F.col("hits"))
    )
    return requests_with_hits.withColumn(
        "context", strip_end(cut("joined", max_length))
    ).select(
        "request_id",
        F.size("hits").alias("chunks"),
        (F.length("joined") > max_length).alias("truncated"),
        "context",
        context_prompt(F.col("hits"), max_length).alias("prompt"),
    )


@job
def web_fallback_prompt(
    spark: SparkSession, data_dir: str, *, max_length: int = CONTEXT_LENGTH
) -> DataFrame:
    """Build a fallback prompt for each question from its top stored web search results."""
    requests = read_requests(spark, data_dir).where(
        F.col("web_results").isNotNull() & ~is_blank("question")
    )
    snippet_count = F.least(F.size("web_results"), F.lit(WEB_RESULTS))
    return requests.select(
        "request_id",
        *alias_columns(snippets=snippet_count, prompt=web_prompt(max_length)),
    )
