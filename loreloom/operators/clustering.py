"""Spherical k-means over many groups at once. A group of n points is split into at most ceil(sqrt(n)) cells (clusters).

A group that fits in one task is clustered locally. Larger groups are partitioned and clustered together: in each
iteration, every partition is paired with its group's centres and returns one partial sum per cell. Both paths select
the same seeds, use exact integer sums and check convergence per group, so a group's cells depend only on its points.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loreloom.functions.core import collect_in_order, alias_columns
from loreloom.functions.vectors import divide_vector, norm
from loreloom.operators.joins import JoinSide, Tiles, lookup, partition_into_tiles
from loreloom.operators.matrices import blocks, to_matrix, normalize_rows
from loreloom.operators.neighbours import SearchConfig
from loreloom.operators.ordering import number_within_groups
from loreloom.session import materialize

MAX_TASK_POINTS = 32768

# A group has converged when updating its centres would raise the mean cosine similarity by less than this. Every
# further iteration raises it by at least this much, and it cannot exceed 1, so termination is guaranteed.
CONVERGENCE_TOLERANCE = 0.008

_DIRECTION_SCALE = 1e5
_FIXED_POINT = float(1 << 24)


class Cells(NamedTuple):
    """The result of clustering groups of points into cells, numbered from 0 within each group.

    ``centres`` has one row per cell, with its ``centre``, ``size`` and ``cohesion`` (the members' mean cosine
    similarity to the centre). ``members`` has the points, each with its assigned ``cell``.
    """

    centres: DataFrame
    members: DataFrame


class _Assignment(NamedTuple):
    """The result of a k-means assignment step.

    ``occupied`` lists the non-empty cells, and ``cells`` is each row's index into it. ``sizes``, ``closeness`` and
    ``totals`` are each non-empty cell's point count, cosine similarity sum and vector sum.
    """

    occupied: np.ndarray
    cells: np.ndarray
    sizes: np.ndarray
    closeness: np.ndarray
    totals: np.ndarray


def _assign(vectors: np.ndarray, centres: np.ndarray) -> _Assignment:
    nearest = np.concatenate(
        [
            (vectors[block] @ centres.T).argmax(axis=1)
            for block in blocks(len(vectors), len(centres))
        ]
    )
    occupied, cells, sizes = np.unique(nearest, return_inverse=True, return_counts=True)
    vector_sums = np.add.reduceat(
        vectors[np.argsort(cells, kind="stable")], np.cumsum(sizes) - sizes
    )
    return _Assignment(
        occupied,
        cells,
        sizes,
        (vector_sums * centres[occupied]).sum(axis=1),
        vector_sums,
    )


def _quantize_unit_vectors(vectors: pa.Array, scale: float) -> np.ndarray:
    return np.rint(normalize_rows(to_matrix(vectors)) * scale)


def _hash_directions(vectors: pa.Array) -> pa.Array:
    """Hash each vector's direction. The directions with the lowest hashes are used as seeds."""
    directions = _quantize_unit_vectors(vectors, _DIRECTION_SCALE).astype(np.int64)
    return pa.array(
        directions
        @ np.random.default_rng(0).integers(1 << 63, size=directions.shape[1])
    )


def _seed_centres(vectors: pa.Array) -> pa.Array:
    return pa.array(
        list(normalize_rows(_quantize_unit_vectors(vectors, _DIRECTION_SCALE)))
    )


def _run_kmeans(vectors: pa.Array) -> tuple[np.ndarray, _Assignment]:
    """Run Lloyd's algorithm within a single task."""
    quantized = _quantize_unit_vectors(vectors, _FIXED_POINT)
    seed_indices = np.unique(_hash_directions(vectors), return_index=True)[1][
        : math.isqrt(len(quantized) - 1) + 1
    ]
    centres = to_matrix(_seed_centres(vectors.take(seed_indices)))
    while True:
        assignment = _assign(quantized, centres)
        centres = centres[assignment.occupied]
        norms = np.linalg.norm(assignment.totals, axis=1, keepdims=True)
        if (
            norms.sum() - assignment.closeness.sum()
            < CONVERGENCE_TOLERANCE * len(quantized) * _FIXED_POINT
        ):
            return centres, assignment
        centres = np.divide(assignment.totals, norms, out=centres, where=norms > 0)


def _extend_schema(df: DataFrame, fields_ddl: str) -> StructType:
    return StructType([*df.schema, *StructType.fromDDL(fields_ddl)]).toNullable()


def _cluster_locally(points: DataFrame, group_cols: Sequence[str], key: str) -> Cells:
    def cluster_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(key)
        centres, assignment = _run_kmeans(group["vector"])
        cohesion = assignment.closeness / _FIXED_POINT / assignment.sizes
        summaries = pa.StructArray.from_arrays(
            [pa.array(list(centres)), assignment.sizes, cohesion],
            ["centre", "size", "cohesion"],
        )
        # Attach each cell's summary to its first member only; it is null for the other rows.
        null_mask = np.ones(len(group), bool)
        null_mask[np.unique(assignment.cells, return_index=True)[1]] = False
        with_cell = group.append_column("cell", pa.array(assignment.cells, pa.int32()))
        return with_cell.append_column(
            "summary", summaries.take(pa.array(assignment.cells, mask=null_mask))
        )

    schema = _extend_schema(
        points,
        "cell int, summary struct<centre: array<double>, size: bigint, cohesion: double>",
    )
    clustered = materialize(
        points.groupBy(*group_cols).applyInArrow(cluster_group, schema)
    )
    return Cells(
        clustered.where(F.col("summary").isNotNull()).select(
            *group_cols, "cell", "summary.*"
        ),
        clustered.drop("summary"),
    )


def _apply_vector_udf(
    function: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``function`` to the ``vector`` column, batching by dimension because it requires equal-length vectors."""

    def apply_by_length(vectors: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy()
        results = pa.concat_arrays(
            [
                function(vectors.filter(lengths == length))
                for length in np.unique(lengths)
            ]
        )
        return results.take(np.argsort(np.argsort(lengths, kind="stable")))

    return F.arrow_udf(apply_by_length, result_type)("vector")


def _select_seeds(points: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Select up to ``ceil(sqrt(count))`` distinct directions per group as initial centres, in hash order."""
    distinct = points.withColumn(
        "draw", _apply_vector_udf(_hash_directions, "long")
    ).dropDuplicates(["draw", *group_cols])
    seeds = number_within_groups(distinct, group_cols, ["draw"], "cell").where(
        F.col("cell") <= F.ceil(F.sqrt("count"))
    )
    centre = _apply_vector_udf(_seed_centres, "array<double>")
    return materialize(
        seeds.select(
            *group_cols,
            "count",
            *alias_columns(cell=F.col("cell").cast("int"), centre=centre)
        )
    )


def _make_partial_aggregator(
    group_cols: Sequence[str],
) -> Callable[[pa.Table, pa.Table], dict]:
    def compute_partial_sums(points: pa.Table, centres: pa.Table) -> dict:
        centres = centres.sort_by("cell")
        assignment = _assign(
            _quantize_unit_vectors(points["vector"], _FIXED_POINT),
            to_matrix(centres["centre"]),
        )
        sums = np.column_stack([assignment.sizes, assignment.totals]).astype(np.int64)
        return {
            name: centres[name].take(assignment.occupied)
            for name in (*group_cols, "cell")
        } | {"sums": list(sums)}

    return compute_partial_sums


def _assign_partition(points: pa.Table, centres: pa.Table) -> dict:
    centres = centres.sort_by("cell")
    assignment = _assign(
        _quantize_unit_vectors(points["vector"], _FIXED_POINT),
        to_matrix(centres["centre"]),
    )
    return dict(
        zip(points.column_names, points.columns),
        cell=centres["cell"].take(assignment.occupied[assignment.cells]),
    )


def _cluster_distributed(
    points: DataFrame, group_cols: Sequence[str], key: str, points_per_partition: int
) -> Cells:
    """Run Lloyd's algorithm across tasks. ``points`` must have a ``count`` column with the size of each group."""
    n_partitions = F.ceil(F.col("count") / points_per_partition)
    partitioned = points.withColumn("part", F.pmod(F.xxhash64(key), n_partitions))

    def build_tiles(centres: DataFrame) -> Tiles:
        return Tiles(
            partitioned,
            centres.withColumn(
                "part", F.explode(F.sequence(F.lit(0), n_partitions - 1))
            ),
            [*group_cols, "part"],
            True,
        )

    centres = _select_seeds(points, group_cols)
    sums_schema = _extend_schema(
        centres.select(*group_cols, "cell"), "sums array<bigint>"
    )
    group_window = Window.partitionBy(*group_cols)
    vector_sum = F.col("total")
    cosine_sum = F.col("closeness")
    sum_norm = F.col("length")
    while True:
        partial_sums = (
            build_tiles(centres)
            .apply(_make_partial_aggregator(group_cols), sums_schema)
            .select(*group_cols, "cell", F.posexplode("sums"))
        )
        merged_sums = partial_sums.groupBy(*group_cols, "cell", "pos").agg(
            F.sum("col").alias("sum")
        )
        sums = collect_in_order("sum", "pos")
        cell_totals = merged_sums.groupBy(*group_cols, "cell").agg(
            *alias_columns(
                size=sums[0],
                total=divide_vector(
                    F.slice(sums, 2, F.size(sums)), F.lit(_FIXED_POINT)
                ),
            )
        )
        dot_product = F.aggregate(
            F.zip_with(vector_sum, "centre", lambda a, b: a * b),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )
        cell_stats = cell_totals.join(centres, [*group_cols, "cell"]).withColumns(
            {"closeness": dot_product, "length": norm(vector_sum)}
        )
        gain = F.sum(sum_norm - cosine_sum).over(group_window) / F.sum("size").over(
            group_window
        )
        cells = materialize(
            cell_stats.withColumn("moves", gain >= CONVERGENCE_TOLERANCE)
        )
        if cells.where("moves").isEmpty():
            break
        new_centre = F.when(
            F.col("moves") & (sum_norm > 0), divide_vector(vector_sum, sum_norm)
        ).otherwise(F.col("centre"))
        centres = cells.select(*group_cols, "count", "cell", new_centre.alias("centre"))

    cells = cells.withColumn(
        "cell", F.row_number().over(group_window.orderBy("cell")) - 1
    )
    members = build_tiles(cells).apply(
        _assign_partition, _extend_schema(points.drop("count"), "cell int")
    )
    return Cells(
        cells.select(
            *group_cols,
            "cell",
            "centre",
            "size",
            (cosine_sum / F.col("size")).alias("cohesion")
        ),
        members,
    )


def cluster(
    points: DataFrame,
    group_cols: Sequence[str],
    key: str,
    max_task_points: int = MAX_TASK_POINTS,
) -> Cells:
    """Cluster each group of ``points`` into cells by cosine similarity.

    ``points`` must be materialized, and the vectors in each group must be valid and have the same dimension.
    """
    large_groups = (
        points.groupBy(*group_cols).count().where(F.col("count") > max_task_points)
    )
    if large_groups.isEmpty():
        return _cluster_locally(points, group_cols, key)
    local = _cluster_locally(
        lookup(points, large_groups, group_cols, "left_anti"), group_cols, key
    )
    distributed = _cluster_distributed(
        materialize(lookup(points, large_groups, group_cols)),
        group_cols,
        key,
        max_task_points // 2,
    )
    return Cells(
        local.centres.unionByName(distributed.centres),
        local.members.unionByName(distributed.members),
    )


def _select_probe_cells(
    unit_vectors: np.ndarray, k: np.ndarray, centres: pa.Table, probe_factor: float
) -> np.ndarray:
    """Return a query-by-cell boolean mask of the cells to probe."""
    cosines = unit_vectors @ to_matrix(centres["centre"]).T
    cohesion = centres["cohesion"].to_numpy()
    sizes = centres["size"].to_numpy()
    expected = cohesion * cosines
    stddev = np.sqrt(
        np.clip(1 - cohesion**2, 0, 1)
        * np.clip(1 - cosines**2, 0, 1)
        / unit_vectors.shape[1]
    )
    order = np.argsort(-cosines, axis=1)
    needs_candidates = np.cumsum(sizes[order], axis=1) - sizes[order] < 4.0 * k[:, None]
    is_nearest = np.empty(cosines.shape, bool)
    np.put_along_axis(
        is_nearest,
        order,
        needs_candidates | (np.arange(len(sizes)) < probe_factor * len(sizes) ** 0.5),
        axis=1,
    )
    return is_nearest | (
        expected + probe_factor * stddev >= expected.max(axis=1, keepdims=True)
    )


def route_to_cells(
    queries: DataFrame,
    centres: DataFrame,
    group_cols: Sequence[str],
    config: SearchConfig,
    probe_factor: float,
) -> DataFrame:
    """Replicate each query per ``shard`` to probe in its group, with the ``cells`` that could hold a nearest neighbour.

    ``centres`` has one row per cell and shard.

    A member's cosine similarity to the query is estimated as the centre's similarity times the cell's cohesion, with
    an error that depends on the cell's spread. A cell is probed if its estimate is within ``probe_factor`` standard
    deviations of the best cell's, so a query on a clear topic probes few cells and an ambiguous one probes more. The
    nearest cells, covering well over ``k`` points, are always probed.
    """
    columns = queries.columns

    def route_tile(tile_queries: pa.Table, tile_centres: pa.Table) -> dict:
        tile_centres = tile_centres.sort_by("shard")
        _, first_rows, cell_indices = np.unique(
            tile_centres["cell"].to_numpy(), return_index=True, return_inverse=True
        )
        unit_vectors = normalize_rows(to_matrix(tile_queries["vector"]))
        distinct_cells = tile_centres.take(first_rows)
        probe_masks = [
            _select_probe_cells(
                unit_vectors[block],
                tile_queries["k"][block].to_numpy(),
                distinct_cells,
                probe_factor,
            )[:, cell_indices]
            for block in blocks(len(unit_vectors), len(tile_centres))
        ]
        query_rows, centre_rows = np.nonzero(np.concatenate(probe_masks))
        shards = np.unique(tile_centres["shard"].to_numpy(), return_inverse=True)[1][
            centre_rows
        ]
        starts = np.flatnonzero(
            np.diff(query_rows, prepend=-1) | np.diff(shards, prepend=-1)
        )
        cells = pa.ListArray.from_arrays(
            np.append(starts, len(query_rows)),
            tile_centres["cell"].to_numpy()[centre_rows],
        )
        replicated_queries = {
            name: tile_queries[name].take(query_rows[starts]) for name in columns
        }
        return replicated_queries | {
            "shard": tile_centres["shard"].take(centre_rows[starts]),
            "cells": cells,
        }

    tiles = partition_into_tiles(
        JoinSide(queries, config.query_key, config.tile_queries),
        JoinSide(centres, ["cell"], config.tile_points),
        group_cols,
    )
    return tiles.apply(
        route_tile, _extend_schema(queries, "shard string, cells array<int>")
    )
