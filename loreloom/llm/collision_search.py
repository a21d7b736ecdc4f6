"""Approximate nearest neighbour search using query-aware LSH with collision counting (QALSH; Huang et al., 2015).

Each shard of vectors is projected onto many random lines, with one sorted array per line. A vector collides with a
query on a line if it falls in a window centred on the query's projection. Virtual rehashing widens all windows as the
search radius grows, reusing the same arrays. Once a vector's collision count reaches the threshold, its exact distance
is computed. A query terminates when its k-th nearest candidate is within the radius.
"""

import math
from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loreloom.llm.arrays import concat_ranges
from loreloom.operators.joins import JoinSide, partition_into_tiles
from loreloom.operators.ordering import first_per_group

# Window half-width as a multiple of the radius, and the minimum growth factor of the radius.
_HALF_WIDTH, _GROWTH = 1.2, 1.1

# Windows are padded by this fraction of the query's norm to absorb rounding error in the projections.
_EPSILON = 1e-9

# A full scan of the vectors' ranks is about this many times cheaper per entry than an incremental count update.
_SWEEP_ADVANTAGE = 30


def collision_threshold(lines: int, miss_probability: float) -> int:
    """Return the collision count that a vector within the radius fails to reach with at most ``miss_probability``.

    Assumes independent projections.
    """
    collision_probability = math.erf(_HALF_WIDTH / math.sqrt(2))
    pmf = np.ones(1)
    for _ in range(lines):
        pmf = np.convolve(pmf, [1 - collision_probability, collision_probability])
    return max(int(np.searchsorted(np.cumsum(pmf), miss_probability)), 1)


def _random_projections(dimension: int, lines: int, seed: int) -> np.ndarray:
    """Sample directions from random orthogonal frames, so collision counts vary less than with independent lines."""
    shape = (-(-lines // dimension), dimension, min(dimension, lines))
    frames = np.linalg.qr(np.random.default_rng(seed).standard_normal(shape)).Q
    return np.concatenate(frames, axis=1).T[:lines] * math.sqrt(dimension)


class _Shard:
    """In-memory index of sorted projections for one shard of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, directions: np.ndarray):
        self.ids = ids
        self.vectors = vectors
        self.directions = directions
        self.projections = directions @ vectors.T
        order = np.argsort(self.projections, axis=1).astype(
            np.min_scalar_type(len(ids))
        )
        self.members = order.ravel()
        self.places = np.empty_like(order)
        np.put_along_axis(self.places, order, np.arange(len(ids)), axis=1)
        self.projections.sort(axis=1)
        self.line_starts = len(ids) * np.arange(len(directions))

    def windows(self, centres: np.ndarray, half_width: np.ndarray) -> np.ndarray:
        """Return the start and end offsets into ``members`` of each query's window on each line."""
        bounds = [
            [
                np.searchsorted(line, centre - half_width, "left"),
                np.searchsorted(line, centre + half_width, "right"),
            ]
            for line, centre in zip(self.projections, centres.T)
        ]
        return np.transpose(bounds) + self.line_starts

    def first_radius(
        self, centres: np.ndarray, windows: np.ndarray, k: int
    ) -> np.ndarray:
        """Estimate the initial search radius, at which a typical window contains about ``k`` entries."""
        bounds = np.clip(
            windows[:, :1] + [[-k - 1], [k]],
            self.line_starts,
            self.line_starts + len(self.ids) - 1,
        )
        return (
            np.median(
                np.abs(self.projections.ravel()[bounds] - centres[:, None]).min(axis=1),
                axis=1,
            )
            / _HALF_WIDTH
        )

    def collisions(
        self, counts: np.ndarray, windows: np.ndarray, widened: np.ndarray
    ) -> np.ndarray:
        """Return a query's collision counts for the ``widened`` windows.

        Updates the counts incrementally when there are few new entries; otherwise a full scan is faster.
        """
        n_added = np.abs(widened - windows).ravel()
        if n_added.sum() * _SWEEP_ADVANTAGE < len(self.members):
            new_members = self.members[
                concat_ranges(np.concatenate([widened[0], windows[1]]), n_added)
            ]
            return counts + np.bincount(new_members, minlength=len(counts))
        start, width = np.array(
            [widened[0] - self.line_starts, widened[1] - widened[0]], self.places.dtype
        )[:, :, None]
        return (
            (self.places - start < width).view(np.uint8).sum(axis=0, dtype=counts.dtype)
        )

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        threshold: int,
        skip_own: bool,
    ) -> list:
        """Return the ids and exact distances of each query's ``k`` nearest candidates."""
        centres = queries @ self.directions.T
        padding = _EPSILON * np.linalg.norm(queries, axis=1)
        windows = self.windows(centres, padding)
        windows[:, 1] = windows[:, 0]
        radius = self.first_radius(centres, windows, k) + padding
        # Projections are far from Gaussian in very low dimensions, so widen windows to keep the collision probability.
        half_width = _HALF_WIDTH * (1 + 1 / queries.shape[1])
        lines = len(self.directions)
        counts = np.zeros((len(queries), len(self.ids)), np.min_scalar_type(lines))
        # Half-width, as a multiple of a vector's distance, at which each collision count is expected.
        width_at = np.array(
            [
                NormalDist().inv_cdf(0.5 + (count + 0.5) / (2 * lines + 2))
                for count in range(lines + 1)
            ]
        )
        top_k = [(self.ids[:0], np.zeros(0))] * len(queries)
        kth = max(len(self.ids) - k - 1, 0)
        kth_distance = np.full(len(queries), np.inf)
        active = np.arange(len(queries))
        while len(active):
            for row, widened in zip(
                active,
                self.windows(
                    centres[active], half_width * radius[active] + padding[active]
                ),
            ):
                new_counts = self.collisions(counts[row], windows[row], widened)
                candidates = np.flatnonzero(
                    (new_counts >= threshold) & (counts[row] < threshold)
                )
                counts[row], windows[row] = new_counts, widened
                if len(
                    candidates := (
                        candidates[self.ids[candidates] != query_ids[row]]
                        if skip_own
                        else candidates
                    )
                ):
                    exact = np.sqrt(
                        np.square(self.vectors[candidates] - queries[row]).sum(axis=1)
                    )
                    ids = np.append(top_k[row][0], self.ids[candidates])
                    distances = np.append(top_k[row][1], exact)
                    nearest = np.lexsort((ids, distances))[:k]
                    top_k[row] = ids[nearest], distances[nearest]
                    kth_distance[row] = (
                        distances[nearest[-1]] if len(nearest) == k else np.inf
                    )
            active = active[
                (kth_distance[active] > radius[active])
                & (counts[active].min(axis=1) < threshold)
            ]
            scale = (
                width_at[threshold]
                / width_at[
                    np.partition(counts[active].astype(np.int32), kth, axis=1)[:, kth]
                ]
            )
            radius[active] = np.minimum(
                _GROWTH * np.maximum(scale, 1) * radius[active], kth_distance[active]
            )
        return top_k


def _search_tile(
    k: int,
    lines: int,
    threshold: int,
    seed: int,
    skip_own: bool,
    queries: pa.Table,
    rows: pa.Table,
) -> dict:
    def unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        vectors = (
            table["embedding"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(table), -1)
        )
        return table["vec_id"].to_numpy(), vectors.astype(np.float64)

    ids, vectors = unpack(rows)
    query_ids, query_vectors = unpack(queries)
    shard = _Shard(ids, vectors, _random_projections(vectors.shape[1], lines, seed))
    neighbour_ids, distances = zip(
        *shard.search(query_ids, query_vectors, k, threshold, skip_own)
    )
    repeated_query_ids = np.repeat(query_ids, list(map(len, neighbour_ids)))
    return {
        "query_id": repeated_query_ids,
        "vec_id": np.concatenate(neighbour_ids),
        "score": np.concatenate(distances),
    }


def _build_join_side(vectors: DataFrame, tile_rows: int) -> JoinSide:
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)
    )
    valid = vectors.where(
        F.col("vec_id").isNotNull()
        & squared_norm.between(math.ulp(0), np.finfo(float).max / 4)
    )
    deduped = valid.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )
    dimension = F.size("embedding").alias("dimension")
    return JoinSide(
        deduped.select("*", dimension),
        ["vec_id"],
        tile_rows,
        census=valid.select(dimension),
    )


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    skip_own: bool = True,
    lines: int = 192,
    miss_probability: float = 0.05,
    shard_rows: int = 8192,
    block_queries: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Find the approximate ``k`` nearest ``vectors`` for each query. Both inputs need ``vec_id`` and ``embedding``.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the exact Euclidean distance; ties go to the
    smaller id. Every vector is indexed, every query block is searched against every shard, and candidates are not
    capped. ``miss_probability`` is an approximate upper bound on the probability of missing a true neighbour.
    ``skip_own`` excludes the vector with the same id as the query.

    Rows with a null id are dropped, as are vectors that are null, zero, or contain a null or non-finite element. Only
    vectors of the same dimension are compared. Rows are deduplicated by id, keeping the lexicographically smallest
    vector. Other columns are ignored.
    """
    tiles = partition_into_tiles(
        _build_join_side(queries, block_queries),
        _build_join_side(vectors, shard_rows),
        ["dimension"],
    )
    search = partial(
        _search_tile,
        k,
        lines,
        collision_threshold(lines, miss_probability),
        seed,
        skip_own,
    )
    matches = tiles.apply(
        search, StructType.fromDDL("query_id long, vec_id long, score double")
    )
    return first_per_group(matches, ["query_id"], ["score", "vec_id"], k).select(
        "query_id", "rank", "vec_id", "score"
    )
