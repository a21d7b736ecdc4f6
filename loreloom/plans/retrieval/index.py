"""Approximate nearest neighbour (ANN) search with an inverted file (IVF) index: queries probe a subset of cells."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loreloom.functions.core import alias_columns
from loreloom.jobs import job
from loreloom.plans.retrieval.requests import read_requests
from loreloom.plans.retrieval.search import search_nearest_points
from loreloom.sources.collections import open_points
from loreloom.sources.vector_index import (
    DEFAULT_REACH,
    GROUP_KEY,
    VectorIndex,
    open_indexed_points,
)
from loreloom.sources.workspace import Workspace


@job
def vector_index_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    store_dir: str | None = None,
) -> DataFrame:
    """Train and store an index for each collection, and return its cells with their centroids and point IDs."""
    index = VectorIndex(Workspace(spark, output_dir)).refresh(
        open_points(spark, data_dir, store_dir), rebuild=True
    )
    members = index.new_members.groupBy(*GROUP_KEY, "cell").agg(
        F.sort_array(F.collect_list("point_id")).alias("point_ids")
    )
    return index.centres.join(members, [*GROUP_KEY, "cell"]).select(
        *GROUP_KEY, "cell", "centre", "point_ids"
    )


@job
def ann_search(
    spark: SparkSession,
    data_dir: str,
    index_dir: str | None = None,
    *,
    store_dir: str | None = None,
    reach: float = DEFAULT_REACH,
) -> DataFrame:
    """Refresh the index in ``index_dir`` and use it to find the approximate nearest neighbours of each question.

    Scores are exact cosine similarities. A higher ``reach`` probes more cells and improves recall.
    """
    points = open_indexed_points(
        open_points(spark, data_dir, store_dir), index_dir, reach
    )
    return search_nearest_points(read_requests(spark, data_dir), points).select(
        "request_id", "rank", "point_id", "score"
    )


@job
def ann_recall_report(
    spark: SparkSession,
    data_dir: str,
    index_dir: str | None = None,
    *,
    store_dir: str | None = None,
    reach: float = DEFAULT_REACH,
) -> DataFrame:
    """Report ANN recall against exact search per collection, to guide index tuning or rebuilds.

    An ANN hit counts as correct if it scores at least as high as the request's lowest-scoring exact hit.
    """
    ann_hits = ann_search(spark, data_dir, index_dir, store_dir=store_dir, reach=reach)
    exact_hits = search_nearest_points(
        read_requests(spark, data_dir), open_points(spark, data_dir, store_dir)
    )
    thresholds = exact_hits.groupBy("request_id", "collection_name").agg(
        *alias_columns(bar=F.min("score"), wanted=F.count("*"))
    )
    per_request = (
        thresholds.join(ann_hits, "request_id", "left")
        .groupBy("request_id", "collection_name", "wanted")
        .agg(F.count_if(F.col("score") >= F.col("bar")).alias("right"))
    )
    return per_request.groupBy("collection_name").agg(
        *alias_columns(
            requests=F.count("*"),
            exact_hits=F.sum("wanted"),
            right_hits=F.sum("right"),
            recall=F.sum("right") / F.sum("wanted"),
        )
    )
