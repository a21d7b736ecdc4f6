"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loreloom.operators.joins import lookup
from loreloom.session import materialize


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.stack(F.lit(2), "node", "other", "other", "node").alias("node", "other")
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add ``least``, the minimum of each node and its neighbours.

    Neighbours are never collected into a list, so high-degree nodes are safe.
    """
    return lookup(
        edges,
        edges.groupBy("node").agg(F.least(F.min("other"), "node").alias("least")),
        ["node"],
    )


def _is_star_forest(edges: DataFrame) -> bool:
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("least"), F.count("*").alias("degree"))
    )
    return (
        degrees.where((F.col("least") < F.col("node")) & (F.col("degree") > 1)).count()
        == 0
    )


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its ``root``, the smallest node in its component."""
    node, neighbour = F.col("node"), F.col("other")
    edges = edge_list.select(
        F.greatest(*edge_list.columns).alias("node"),
        F.least(*edge_list.columns).alias("other"),
    )
    while not _is_star_forest(
        edges := materialize(edges.where(node != neighbour).distinct())
    ):
        large_star = (
            _with_min_neighbour(_symmetrize_edges(edges))
            .where(neighbour > node)
            .select("other", "least")
        )
        small_star = _with_min_neighbour(large_star.toDF("node", "other"))
        edges = small_star.select(F.explode(F.array(node, neighbour)), "least").toDF(
            "node", "other"
        )
    return edges.toDF("node", "root")
