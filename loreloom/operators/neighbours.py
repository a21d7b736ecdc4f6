"""Exact batch k-nearest-neighbour search over a DataFrame of queries.

Queries and points in the same group are partitioned into tiles of bounded size. Each tile is scored by matrix
multiplication and emits only the top ``k`` per query, so the cross join is never materialized. If a group spans
several tiles, their partial results are merged. Scores are rounded to six decimals and ties are broken by ascending
point key, which makes the result independent of the partitioning.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loreloom.functions.core import ColumnOrName
from loreloom.operators.joins import JoinSide, Tiles, lookup, partition_into_tiles
from loreloom.operators.matrices import COSINE, METRICS, top_k_pairs, rank_within_runs
from loreloom.operators.ordering import first_per_group
from loreloom.session import materialize


@dataclass(frozen=True)
class SearchConfig:
    """Settings and entry points for a nearest-neighbour search.

    Queries have ``query_key``, ``vector`` and a positive ``k``; points have ``point_key`` and ``vector``. All vectors
    must be valid, and only those of equal dimension are compared. If both sides have a string array ``tags``, a query
    matches only the points that have all of its tags. If queries have an array ``cells``, each is compared only with
    the points whose ``cell`` is in it. Other columns of both sides are passed through to the hits, which add:

    * ``rank``, starting at 1;
    * ``score``, the rounded cosine similarity (descending) or squared distance (ascending), and ``exact_score``;
    * ``candidates``, if ``count_candidates`` is set: the number of points compared with the query whose cosine
      similarity is at least ``min_score``.

    Partial results are limited to the largest ``k`` before the shuffle. Setting ``max_k`` to a known upper bound
    avoids the aggregation that computes it.
    """

    query_key: Sequence[str]
    point_key: Sequence[str]
    metric: str = COSINE
    min_score: float | None = None
    count_candidates: bool = False
    max_k: int | None = None
    tile_queries: int = 4096
    tile_points: int = 16384

    def __post_init__(self):
        if self.metric not in METRICS:
            raise ValueError(
                f"metric must be one of {sorted(METRICS)}, not {self.metric!r}"
            )
        if self.min_score is not None and self.metric != COSINE:
            raise ValueError("min_score applies to cosine only")

    def within_groups(
        self,
        queries: DataFrame,
        points: DataFrame,
        on: Sequence[str],
        points_for_sizing: DataFrame | None = None,
        payloads: DataFrame | None = None,
        hit_filter: Column | str = "true",
        join_fn: Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame] = lookup,
    ) -> DataFrame:
        """Return each query's nearest neighbours among the points that match it on the join keys ``on``.

        ``payloads`` holds the wide columns of the points. To keep them out of the tile shuffle, ``join_fn`` joins them
        to the final hits that satisfy ``hit_filter``, on the columns that ``payloads`` shares with ``points``.
        """
        tiles = partition_into_tiles(
            JoinSide(queries, self.query_key, self.tile_queries),
            JoinSide(points, self.point_key, self.tile_points, points_for_sizing),
            on,
            prune=True,
        )
        left, right = (
            side.withColumn("_length", F.size("vector"))
            for side in (tiles.left, tiles.right)
        )
        hits = Tiles(left, right, [*tiles.key, "_length"], tiles.is_split).apply(
            *self.tile_scorer(queries, points)
        )
        hits = (self.merge(hits, queries) if tiles.is_split else hits).where(hit_filter)
        if payloads is None:
            return hits
        return join_fn(
            hits,
            tiles.prune(payloads),
            [name for name in payloads.columns if name in points.columns],
        )

    def over_corpus(self, queries: DataFrame, points: DataFrame, k: int) -> DataFrame:
        """Return each query's top ``k`` hits among all points, whose vectors must have the same dimension.

        If the queries fit in one tile, they are broadcast and the corpus is scored without being shuffled. Each task
        keeps a running top ``k``. Leave wide columns out of ``points`` and join them to the hits instead.
        """
        queries = queries.withColumn("k", F.lit(k))
        query_table = queries.limit(self.tile_queries + 1).toArrow()
        if len(query_table) > self.tile_queries:
            keyed_sides = (
                materialize(side.withColumn("_corpus", F.lit(0)))
                for side in (queries, points)
            )
            return self.within_groups(*keyed_sides, ["_corpus"]).drop("_corpus")

        queries_bc = queries.sparkSession.sparkContext.broadcast(query_table)
        score_tile, schema = self.tile_scorer(queries, points)
        arrow_schema = to_arrow_schema(schema).append(pa.field("query_row", pa.int64()))
        score_order = ("score", "descending" if self.metric == COSINE else "ascending")
        sort_keys = [
            ("query_row", "ascending"),
            score_order,
            *((name, "ascending") for name in self.point_key),
        ]

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            top_hits = arrow_schema.empty_table()
            for batch in batches:
                if len(batch) and len(queries_bc.value):
                    batch_hits = pa.table(
                        score_tile(queries_bc.value, pa.table(batch)),
                        schema=arrow_schema,
                    )
                    top_hits = pa.concat_tables([top_hits, batch_hits]).sort_by(
                        sort_keys
                    )
                    top_hits = top_hits.filter(
                        rank_within_runs(top_hits["query_row"].to_numpy()) < k
                    )
            yield from top_hits.drop_columns("query_row").to_batches()

        return first_per_group(
            points.mapInArrow(score_batches, schema),
            self.query_key,
            self._best_first(),
            k,
        )

    def merge(self, hits: DataFrame, queries: DataFrame) -> DataFrame:
        """Re-rank partial results from disjoint sets of points and keep the top ``k`` per query."""
        # Spark only pushes a window group limit below the shuffle when the limit is a constant.
        max_k = self.max_k or queries.agg(F.zeroifnull(F.max("k"))).first()[0]
        query_window = Window.partitionBy(*self.query_key)
        merged_cols = {
            "rank": F.row_number().over(query_window.orderBy(*self._best_first()))
        }
        if self.count_candidates:
            merged_cols["candidates"] = F.sum(
                F.when(F.col("rank") == 1, F.col("candidates"))
            ).over(query_window)
        return hits.withColumns(merged_cols).where(
            (F.col("rank") <= F.col("k")) & (F.col("rank") <= max_k)
        )

    def _best_first(self) -> list[ColumnOrName]:
        return [
            F.desc("score") if self.metric == COSINE else F.asc("score"),
            *self.point_key,
        ]

    def tile_scorer(
        self, queries: DataFrame, points: DataFrame
    ) -> tuple[Callable, StructType]:
        """Return a function that computes the hits for one tile, and its output schema."""
        query_cols = [
            name for name in queries.columns if name not in ("vector", "tags", "cells")
        ]
        point_cols = [
            name
            for name in points.columns
            if name not in ("vector", "tags", *query_cols)
        ]
        score_ddl = "rank int, score double, exact_score double" + (
            ", candidates long" if self.count_candidates else ""
        )
        schema = StructType(
            [*queries.select(query_cols).schema, *points.select(point_cols).schema]
        )
        schema = StructType([*schema, *StructType.fromDDL(score_ddl)]).toNullable()
        tiebreak_order = [(name, "ascending") for name in self.point_key]
        settings = (self.metric, self.min_score, self.count_candidates)

        def score_tile(tile_queries: pa.Table, tile_points: pa.Table) -> dict:
            tile_points = tile_points.sort_by(tiebreak_order)
            hits = top_k_pairs(tile_queries, tile_points, *settings)
            hits |= {
                name: tile_queries[name].take(hits["query_row"]) for name in query_cols
            }
            return hits | {
                name: tile_points[name].take(hits["point_row"]) for name in point_cols
            }

        return score_tile, schema
