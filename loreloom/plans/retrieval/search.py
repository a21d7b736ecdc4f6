"""Vector search and hybrid (vector and lexical) search over stored points."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loreloom.functions.similarity import word_set_similarity
from loreloom.functions.text import cut, non_empty, render
from loreloom.jobs import job
from loreloom.operators.matrices import SQUARED_EUCLIDEAN
from loreloom.operators.ordering import first_per_group, deduplicate_within_groups
from loreloom.operators.points import PointSet
from loreloom.plans.retrieval.requests import as_queries, read_requests, requested_k
from loreloom.sources.collections import open_points
from loreloom.sources.vector_index import open_indexed_points

# Hybrid retrieval settings: hits returned, candidates fetched per hit, minimum cosine similarity, and score weights.
HYBRID_HITS = 6
OVERFETCH = 6
MIN_SCORE = 0.25
VECTOR_WEIGHT, WORDING_WEIGHT = 0.6, 0.4


def load_searchable_points(
    spark: SparkSession, data_dir: str, store_dir: str | None, index_dir: str | None
) -> PointSet:
    """Load the stored points for exact search, or for approximate search if ``index_dir`` is set."""
    points = open_points(spark, data_dir, store_dir)
    return open_indexed_points(points, index_dir) if index_dir else points


def search_nearest_points(
    requests: DataFrame, points: PointSet, k: Column | int | None = None, **options
) -> DataFrame:
    """Return the ``k`` nearest points in each request's collection. ``k`` defaults to the request's ``top_k``."""
    queries = as_queries(requests, requested_k() if k is None else k)
    return points.search(
        queries, "request_id", **{"max_k": k if isinstance(k, int) else None, **options}
    )


@job
def vector_topk(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Run an exact top-k cosine similarity search for each question within its collection."""
    hits = search_nearest_points(
        read_requests(spark, data_dir), open_points(spark, data_dir, store_dir)
    )
    return hits.select("request_id", "rank", "point_id", "score")


@job
def ask_preview_job(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Search by squared Euclidean distance and preview each hit with its rank, source and truncated text."""
    points = open_points(spark, data_dir, store_dir)
    hits = search_nearest_points(
        read_requests(spark, data_dir),
        points,
        metric=SQUARED_EUCLIDEAN,
        payload=["source", "text"],
    )
    preview = render("[{rank}] {source}\n{start}...", start=cut("text", 600))
    return hits.select(
        "request_id",
        "rank",
        "point_id",
        F.col("score").alias("distance"),
        preview.alias("preview"),
    )


def hybrid_search(
    requests: DataFrame,
    points: PointSet,
    k: int = HYBRID_HITS,
    min_score: float = MIN_SCORE,
    filter_first: bool = False,
) -> DataFrame:
    """Return each request's top ``k`` points with payloads, ranked by a ``blend`` of cosine and ``fuzzy`` text scores.

    Only the ``OVERFETCH * k`` nearest points are candidates. They are post-filtered by file type, so fewer than ``k``
    may remain. Set ``filter_first`` to pre-filter during the search instead.
    """
    queries = as_queries(
        requests.where(F.col("question").isNotNull()),
        OVERFETCH * k,
        question=F.col("question"),
        wanted_ext=F.lower(non_empty("ext")),
    )
    if filter_first:
        queries = queries.withColumn("tags", F.array_compact(F.array("wanted_ext")))
    file_types = F.array(F.lower("ext")) if filter_first else None
    matches_file_type = F.col("wanted_ext").isNull() | (
        F.lower("ext") == F.col("wanted_ext")
    )
    column_options = {
        "payload": ["text", "source", "chunk"],
        "carry": ["ext"],
        "point_tags": file_types,
    }
    filter_options = {
        "keep": matches_file_type,
        "min_score": min_score,
        "max_k": OVERFETCH * k,
    }
    # Score lexical similarity at the text join so that Spark can then prune question and text unless the caller
    # selects them.
    candidates = (
        points.search(
            queries, "request_id", drop_copies=False, **filter_options, **column_options
        )
        .withColumnRenamed("rank", "vector_rank")
        .withColumn("fuzzy", word_set_similarity("question", "text"))
        .withColumn(
            "blend", VECTOR_WEIGHT * F.col("score") + WORDING_WEIGHT * F.col("fuzzy")
        )
    )
    sort_order = [F.desc("blend"), "vector_rank"]
    if points.has_copies:
        candidates = deduplicate_within_groups(
            candidates, ["request_id"], sort_order, "vector_rank"
        )
    return first_per_group(candidates, ["request_id"], sort_order, k)


@job
def hybrid_retrieve(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    index_dir: str | None = None,
    k: int = HYBRID_HITS,
    min_score: float = MIN_SCORE,
    filter_first: bool = False,
) -> DataFrame:
    """Run a vector search with a score threshold, filter by file type, and rerank by cosine and lexical similarity."""
    points = load_searchable_points(spark, data_dir, store_dir, index_dir)
    hits = hybrid_search(
        read_requests(spark, data_dir), points, k, min_score, filter_first
    )
    return hits.select("request_id", "rank", "point_id", "score", "fuzzy", "blend")
