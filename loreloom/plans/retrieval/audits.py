"""Retrieval audits: hits lost to post-filtering, exposed secrets, and knowledge gaps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loreloom.functions.core import alias_columns
from loreloom.functions.text import normalize_for_comparison
from loreloom.functions.vectors import is_valid_vector
from loreloom.jobs import job
from loreloom.operators.points import POINT_KEY
from loreloom.operators.validation import filter_valid
from loreloom.plans.knowledge.privacy import find_sensitive_rows
from loreloom.plans.retrieval.answers import STRONG_MATCH_THRESHOLD, with_hits
from loreloom.plans.retrieval.requests import (
    as_queries,
    validate_searchable,
    read_requests,
)
from loreloom.plans.retrieval.search import (
    HYBRID_HITS,
    MIN_SCORE,
    OVERFETCH,
    search_nearest_points,
)
from loreloom.sources.collections import open_points


@job
def filter_placement_loss(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    k: int = HYBRID_HITS
) -> DataFrame:
    """Measure the hits each request loses when its file-type filter is applied after candidate selection.

    Each request is searched twice in a single pass, with and without its filter. A hit counts as lost if it appears
    in the pre-filtered results but not among the unfiltered candidates.
    """
    requests = read_requests(spark, data_dir).where(
        (F.col("ext") != "") & is_valid_vector("question_vector")
    )
    is_filtered = F.col("is_filtered")
    queries = as_queries(
        requests.withColumn("is_filtered", F.explode(F.lit([True, False]))),
        F.when(is_filtered, k).otherwise(OVERFETCH * k),
        is_filtered=is_filtered,
        tags=F.when(is_filtered, F.array(F.lower("ext"))),
    )
    hits = open_points(spark, data_dir, store_dir).search(
        queries,
        "request_id",
        "is_filtered",
        point_tags=F.array(F.lower("ext")),
        min_score=MIN_SCORE,
        count_candidates=True,
    )
    filtered_ids = F.filter("hits", lambda hit: hit["is_filtered"])["point_id"]
    unfiltered_ids = F.filter("hits", lambda hit: ~hit["is_filtered"])["point_id"]
    compared = with_hits(
        requests, hits, F.struct("is_filtered", "point_id", "candidates")
    ).withColumns(
        {
            "hits_before": F.size(filtered_ids),
            "lost_ids": F.array_except(filtered_ids, unfiltered_ids),
        }
    )
    return compared.select(
        "request_id",
        F.coalesce(F.array_max("hits.candidates"), F.lit(0)).alias("candidates"),
        "hits_before",
        (F.col("hits_before") - F.size("lost_ids")).alias("hits_after"),
        "lost_ids",
    )


@job
def served_secret_audit(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """List stored chunks that contain secrets, with the retrieval count and best rank of each."""
    points = open_points(spark, data_dir, store_dir)
    hits = search_nearest_points(read_requests(spark, data_dir), points)
    exposure = hits.groupBy(POINT_KEY).agg(
        *alias_columns(served=F.count("*"), best_rank=F.min("rank"))
    )
    secrets = find_sensitive_rows(points.rows).select(*POINT_KEY, "source", "kinds")
    return secrets.join(exposure, POINT_KEY, "left").fillna(0, ["served"])


@job
def knowledge_gap_report(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """List questions with no strong match, grouped by collection and normalized text, to prioritize ingestion."""
    requests = filter_valid(validate_searchable(read_requests(spark, data_dir)))
    top_hits = search_nearest_points(
        requests, open_points(spark, data_dir, store_dir), 1
    ).select("request_id", "score")
    scored = requests.join(top_hits, "request_id", "left").withColumns(
        {
            "score": F.greatest("score", F.lit(0.0)),
            "question": normalize_for_comparison("question"),
        }
    )
    gaps = scored.where(
        (F.col("score") < STRONG_MATCH_THRESHOLD) & (F.col("question") != "")
    )
    return gaps.groupBy("collection_name", "question").agg(
        *alias_columns(
            asks=F.count("*"),
            best_score=F.max("score"),
            first_asked_at=F.min("asked_at"),
            last_asked_at=F.max("asked_at"),
        )
    )
