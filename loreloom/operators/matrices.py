"""Executor-side matrix operations on a single bounded-size tile of vectors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

COSINE = "cosine"
SQUARED_EUCLIDEAN = "squared_euclidean"
SCORE_STEP = 1e-6

# Maximum number of elements in an intermediate matrix.
_BLOCK_CELLS = 1 << 21
_LANE_DEPTH = 16
_LARGE_DUPLICATE_GROUP_SIZE = 64


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to the rows of a double-precision matrix."""
    return np.asarray(pc.list_flatten(vectors), np.float64).reshape(len(vectors), -1)


def normalize_rows(rows: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def blocks(rows: int, width: int) -> Iterator[slice]:
    """Split ``rows`` rows into slices sized so that a block of ``width`` columns fits in ``_BLOCK_CELLS``."""
    step = max(1, _BLOCK_CELLS // width)
    return (slice(start, start + step) for start in range(0, rows, step))


def _round_scores(values: np.ndarray) -> np.ndarray:
    """Round to six decimals, half away from zero. Adding 0.0 converts negative zero to zero."""
    return np.trunc(values * 1e6 + np.copysign(0.5, values)) / 1e6 + 0.0


class _Cosine:
    """Cosine similarity. ``left @ right.T`` estimates it to within ``error``; ``exact`` scores selected pairs."""

    sign = 1

    def __init__(self, queries: np.ndarray, points: np.ndarray, precise: bool):
        self.queries = normalize_rows(queries)
        self.points = normalize_rows(points)
        dtype = np.float64 if precise else np.float32
        self.left, self.right = self.queries.astype(dtype), self.points.astype(dtype)
        self.error = (points.shape[1] + 2) * np.finfo(dtype).eps

    def exact(self, query_rows: np.ndarray, point_rows: np.ndarray) -> np.ndarray:
        return (self.queries[query_rows] * self.points[point_rows]).sum(axis=1)


class _SquaredEuclidean:
    """Squared Euclidean distance. ``left @ right.T`` is the negated distance plus a per-query constant.

    The product is prone to catastrophic cancellation, so it always uses double precision.
    """

    sign = -1

    def __init__(self, queries: np.ndarray, points: np.ndarray, precise: bool):
        self.queries, self.points = queries, points
        sq_norms = np.square(points).sum(axis=1)
        self.left = np.column_stack([2 * queries, -np.ones(len(queries))])
        self.right = np.column_stack([points, sq_norms])
        self.error = (
            2
            * (points.shape[1] + 2)
            * np.finfo(float).eps
            * (sq_norms.max() + np.square(queries).sum(1).max())
        )

    def exact(self, query_rows: np.ndarray, point_rows: np.ndarray) -> np.ndarray:
        return np.square(self.queries[query_rows] - self.points[point_rows]).sum(axis=1)


METRICS = {COSINE: _Cosine, SQUARED_EUCLIDEAN: _SquaredEuclidean}


def _build_tag_index(
    point_tags: pa.ChunkedArray, query_tags: pa.ChunkedArray
) -> dict[str, np.ndarray]:
    """Build an inverted index from each queried tag to the row indices of the points that have it."""
    tag_rows = pa.table(
        {"tag": pc.list_flatten(point_tags), "row": pc.list_parent_indices(point_tags)}
    )
    queried = tag_rows.filter(
        pc.is_in(tag_rows["tag"], pc.list_flatten(query_tags), skip_nulls=True)
    )
    postings = queried.group_by("tag", use_threads=False).aggregate([("row", "list")])
    return {
        tag.as_py(): rows.values.to_numpy()
        for tag, rows in zip(postings["tag"], postings["row_list"])
    }


def _mask_untagged(
    scores: np.ndarray, query_tags: list, tag_index: dict[str, np.ndarray]
) -> None:
    for row, required_tags in zip(scores, query_tags):
        for tag in required_tags or ():
            tagged_points = tag_index.get(tag, [])
            tagged_scores = row[tagged_points]
            row.fill(-np.inf)
            row[tagged_points] = tagged_scores


def rank_within_runs(sorted_values: np.ndarray) -> np.ndarray:
    """Return each value's zero-based position within its run of equal values."""
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)


def _find_duplicate_groups(vectors: np.ndarray) -> list[np.ndarray]:
    """Return the sorted row indices of each large group of identical vectors."""
    row_bytes = vectors.view(f"V{vectors.strides[0]}").ravel()
    order = np.argsort(row_bytes, kind="stable")
    bounds = np.flatnonzero(
        np.r_[True, row_bytes[order[1:]] != row_bytes[order[:-1]], True]
    )
    return [
        order[bounds[group] : bounds[group + 1]]
        for group in np.flatnonzero(np.diff(bounds) > _LARGE_DUPLICATE_GROUP_SIZE)
    ]


def _mask_excess_duplicates(
    scores: np.ndarray, duplicate_group: np.ndarray, count: int
) -> None:
    """Mask all but each query's first ``count`` eligible duplicates. The rest would only inflate the shortlist."""
    duplicate_scores = scores.take(duplicate_group, axis=1)
    duplicate_scores[
        np.cumsum(duplicate_scores > -np.inf, axis=1, dtype=np.int32) > count
    ] = -np.inf
    scores[:, duplicate_group] = duplicate_scores


def _iter_comparison_blocks(
    queries: pa.Table, points: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of the queries and points to compare.

    The queries that probe a cell are paired with that cell's points. Without ``cells``, all pairs are compared.
    """
    if "cells" not in queries.column_names:
        yield np.arange(len(queries)), np.arange(len(points))
        return
    query_rows = pc.list_parent_indices(queries["cells"]).to_numpy()
    probed_cells = pc.list_flatten(queries["cells"]).to_numpy()
    point_cells = points["cell"].to_numpy()
    for cell in np.intersect1d(probed_cells, point_cells):
        yield query_rows[probed_cells == cell], np.flatnonzero(point_cells == cell)


def _iter_score_blocks(
    scorer: _Cosine | _SquaredEuclidean,
    queries: pa.Table,
    points: pa.Table,
    count_threshold: float | None,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray | int]]:
    """Yield query rows, point rows, estimated scores, and per-query counts of scores at or above ``count_threshold``.

    Columns are padded to a multiple of ``_LANE_DEPTH``. Padding, points excluded by a query's tag filter and excess
    duplicates score negative infinity.
    """
    k_values = queries["k"].to_numpy()
    has_tags = "tags" in queries.column_names
    buffer = np.empty(max(_BLOCK_CELLS, len(points) + _LANE_DEPTH), scorer.left.dtype)
    for query_rows, point_rows in _iter_comparison_blocks(queries, points):
        duplicate_groups = _find_duplicate_groups(scorer.points[point_rows])
        if duplicate_groups and not has_tags and count_threshold is None:
            # The same duplicates are eligible for every query, so drop the excess before the matrix multiplication.
            point_rows, duplicate_groups = (
                np.delete(
                    point_rows,
                    np.concatenate(
                        [group[k_values.max() :] for group in duplicate_groups]
                    ),
                ),
                [],
            )
        right = scorer.right[
            np.append(point_rows, np.zeros(-len(point_rows) % _LANE_DEPTH, int))
        ]
        tag_index = (
            _build_tag_index(points["tags"].take(point_rows), queries["tags"])
            if has_tags
            else None
        )

        for rows in (
            query_rows[block] for block in blocks(len(query_rows), len(right))
        ):
            scores = buffer[: len(rows) * len(right)].reshape(len(rows), -1)
            np.matmul(scorer.left[rows], right.T, out=scores)
            scores[:, len(point_rows) :] = -np.inf
            if has_tags:
                _mask_untagged(
                    scores, queries["tags"].take(rows).to_pylist(), tag_index
                )
            counts = (
                0
                if count_threshold is None
                else np.count_nonzero(scores >= count_threshold, axis=1)
            )
            for group in duplicate_groups:
                _mask_excess_duplicates(scores, group, k_values[rows].max())
            yield rows, point_rows, scores, counts


class _Shortlist:
    """Top-k candidate pairs that score no more than ``slack`` below their query's threshold.

    ``wanted`` holds each query's k. ``bars`` holds the thresholds, which start at ``score_floor`` and rise to a
    score that at least k points are known to reach.
    """

    def __init__(self, wanted: np.ndarray, score_floor: float, slack: float):
        self.wanted = wanted.astype(np.int64)
        self.bars = np.full(len(wanted), score_floor)
        self.slack = slack
        self.found = [(np.empty(0, int), np.empty(0, int), np.empty(0))]

    def add(
        self, query_rows: np.ndarray, point_rows: np.ndarray, scores: np.ndarray
    ) -> None:
        """Add the candidates from a block of scores.

        Columns are split into strided groups (lanes). The lane maxima raise the thresholds, and only lanes whose
        maximum reaches the resulting cutoff are scanned.
        """
        k_values = self.wanted[query_rows]
        depth = _LANE_DEPTH
        while depth > 1 and scores.shape[1] // depth < 2 * k_values.max():
            depth //= 2
        lanes = scores.reshape(len(scores), depth, -1)
        maxima = lanes.max(axis=1)
        num_lanes = maxima.shape[1]
        eligible_rows = np.flatnonzero(k_values <= maxima.shape[1])
        kth_maxima = np.sort(maxima, axis=1)[
            eligible_rows, num_lanes - k_values[eligible_rows]
        ]
        self.bars[query_rows[eligible_rows]] = np.maximum(
            self.bars[query_rows[eligible_rows]], kth_maxima
        )

        cutoffs = self.bars[query_rows, None] - self.slack
        rows, lane_ids = np.divmod(np.flatnonzero(maxima >= cutoffs), num_lanes)
        lane_scores = lanes[rows, :, lane_ids]
        hits, offsets = np.nonzero(lane_scores >= cutoffs[rows])
        self.found.append(
            (
                query_rows[rows[hits]],
                point_rows[offsets * num_lanes + lane_ids[hits]],
                lane_scores[hits, offsets],
            )
        )

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Raise each query's threshold to its k-th best score and return the remaining query and point rows."""
        rows, columns, scores = map(np.concatenate, zip(*self.found))
        score_order = np.argsort(-scores)
        order = score_order[
            np.argsort(
                rows[score_order].astype(np.min_scalar_type(len(self.bars))),
                kind="stable",
            )
        ]
        kth_indices = order[
            rank_within_runs(rows[order]) + 1 == self.wanted[rows[order]]
        ]
        self.bars[rows[kth_indices]] = scores[kth_indices]
        is_candidate = scores >= self.bars[rows] - self.slack
        return rows[is_candidate], columns[is_candidate]


def top_k_pairs(
    queries: pa.Table,
    points: pa.Table,
    metric: str,
    min_score: float | None,
    count_candidates: bool,
) -> dict[str, np.ndarray]:
    """Return each query's top ``k`` points as ``query_row``, ``point_row``, scores, rank and candidate count.

    Ties go to the earlier point. Candidates are shortlisted by matrix multiplication and then rescored exactly, pair
    by pair, so a score does not depend on the other rows in the tile.
    """
    scorer = METRICS[metric](
        to_matrix(queries["vector"]),
        to_matrix(points["vector"]),
        precise=count_candidates,
    )
    k_values = queries["k"].to_numpy()
    candidate_counts = np.zeros(len(queries), np.int64)
    score_floor = (
        np.finfo(float).min if min_score is None else min_score - SCORE_STEP / 2
    )
    shortlist = _Shortlist(k_values, score_floor, SCORE_STEP + 2 * scorer.error)
    for rows, columns, estimates, counts in _iter_score_blocks(
        scorer, queries, points, score_floor if count_candidates else None
    ):
        shortlist.add(rows, columns, estimates)
        candidate_counts[rows] += counts

    rows, columns = shortlist.pairs()
    exact_scores = np.empty(len(rows))
    for block in blocks(len(rows), scorer.points.shape[1]):
        exact_scores[block] = scorer.exact(rows[block], columns[block])
    scores = _round_scores(exact_scores)

    order = np.lexsort((columns, -scorer.sign * scores, rows))
    ranks = rank_within_runs(rows[order]) + 1
    is_hit = (ranks <= k_values[rows[order]]) & (exact_scores[order] >= score_floor)
    result = {
        "query_row": rows,
        "point_row": columns,
        "score": scores,
        "exact_score": exact_scores,
    }
    result["candidates"] = candidate_counts[rows]
    return {name: values[order[is_hit]] for name, values in result.items()} | {
        "rank": ranks[is_hit]
    }
