"""Defaults and validation rules for question requests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loreloom.functions.core import alias_columns
from loreloom.functions.text import is_truthy, coalesce_text, strip
from loreloom.functions.vectors import is_valid_vector
from loreloom.jobs import job
from loreloom.operators.validation import (
    REASONS,
    filter_valid,
    validate,
    is_valid,
    missing,
)
from loreloom.session import run_concurrently
from loreloom.sources.tables import read_distinct
from loreloom.sources.workspace import Workspace

DEFAULT_TOP_K = 5
MAX_TOP_K = 10


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate the question requests."""
    return read_distinct(spark, data_dir, "ask_requests")


def requested_k() -> Column:
    """Return the request's ``top_k``, defaulting to ``DEFAULT_TOP_K`` and clamped to at least 1."""
    return F.greatest(F.coalesce("top_k", F.lit(DEFAULT_TOP_K)), F.lit(1))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Strip ``question``, default ``top_k``, parse ``web_fallback`` as a boolean, and add validation errors."""
    normalized = requests.withColumns(
        {
            "question": strip(coalesce_text("question")),
            "top_k": F.coalesce("top_k", F.lit(DEFAULT_TOP_K)),
            "web_fallback": is_truthy("web_fallback"),
        }
    )
    error_conditions = {
        "empty_question": F.col("question") == "",
        "top_k_range": ~F.col("top_k").between(1, MAX_TOP_K),
    }
    return validate(normalized, error_conditions)


def validate_searchable(requests: DataFrame) -> DataFrame:
    """Flag requests that lack the question or valid vector needed for search and prompting, without normalizing."""
    return validate(
        requests,
        {**missing("question"), "unusable_vector": ~is_valid_vector("question_vector")},
    )


def as_queries(
    requests: DataFrame, k: Column | int, **extra_columns: Column
) -> DataFrame:
    """Convert requests to the query schema of ``PointSet.search``. ``extra_columns`` are passed through to the hits."""
    return requests.select(
        "request_id",
        "collection_name",
        *alias_columns(vector=F.col("question_vector"), k=F.lit(k), **extra_columns)
    )


@job
def ask_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalize question requests, publish the valid ones, and quarantine the rest with all their errors."""
    workspace = Workspace(spark, output_dir)
    validated = validate_requests(read_requests(spark, data_dir))
    run_concurrently(
        spark,
        lambda: workspace.quarantine("ask_requests", validated, "request_id"),
        lambda: workspace.publish("accepted_ask_requests", filter_valid(validated)),
    )
    return validated.select(
        "request_id",
        "question",
        "top_k",
        "web_fallback",
        *alias_columns(errors=F.col(REASONS), valid=is_valid())
    )
