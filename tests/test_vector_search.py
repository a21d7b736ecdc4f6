"""Tests for exact search against a brute-force reference, index invariants and approximate search."""

import math
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from loreloom.operators import matrices
from loreloom.operators.clustering import cluster, route_to_cells
from loreloom.operators.matrices import COSINE, SQUARED_EUCLIDEAN, normalize_rows
from loreloom.operators.neighbours import SearchConfig
from loreloom.plans.retrieval.index import ann_search
from loreloom.sources.vector_index import GROUP_KEY, VectorIndex
from loreloom.sources.workspace import Workspace
from tests.models.basics import group_rows, sort_rows
from tests.support import (
    append_raw_rows,
    assert_same_rows,
    make_dataframe,
    collect_rows,
)

SMALL_TILES = {"tile_queries": 7, "tile_points": 150}
POINTS_SCHEMA = "key string, point int, vector array<float>, tags array<string>"
QUERIES_SCHEMA = "key string, query int, k int, vector array<float>, tags array<string>"
MEMBERS_SCHEMA = "collection_name string, dim int, point_id string, vector array<float>"


def vectors(
    seed: int, count: int, dim: int = 8, num_clusters: int = 12
) -> list[list[float]]:
    rng = np.random.default_rng(seed)
    centroids = np.random.default_rng(0).normal(size=(num_clusters, dim))[
        rng.integers(num_clusters, size=count)
    ]
    return (centroids + 0.4 * rng.normal(size=(count, dim))).astype(np.float32).tolist()


@pytest.fixture(scope="module")
def points() -> list[dict]:
    """Points skewed to one hot key, with about a third duplicates, plus near-duplicates that tie only after rounding."""
    distinct = vectors(1, 400)
    near_duplicates = [
        np.float32([distinct[0][0] + step * 1e-4, *distinct[0][1:]]).tolist()
        for step in range(1, 30)
    ]
    rows = [
        ("hot", vector)
        for vector in near_duplicates
        + distinct
        + distinct[:1] * 200
        + vectors(2, 9, dim=3)
    ]
    rows += [("cold", vector) for vector in distinct[:3]] + [("unasked", distinct[0])]
    return [
        dict(key=key, point=i, vector=v, tags=[f"a{i % 2}", f"b{i % 7}"])
        for i, (key, v) in enumerate(rows)
    ]


@pytest.fixture(scope="module")
def queries(points) -> list[dict]:
    query_vectors = [points[29]["vector"], *vectors(3, 20), *vectors(4, 2, dim=3)]
    rows = [("hot", vector) for vector in query_vectors] + [
        ("cold", query_vectors[1]),
        ("unknown", query_vectors[1]),
    ]
    tags = [["b3"], None, [], ["a1", "b2"], ["none"], [None]]
    return [
        dict(
            key=key, query=i, k=(5, 1, 40, 900)[i % 4], vector=vector, tags=tags[i % 6]
        )
        for i, (key, vector) in enumerate(rows)
    ]


def brute_force_search(
    queries, points, metric=COSINE, min_score=-math.inf, tagged=False
):
    for query in queries:
        query_vector = np.array(query["vector"])
        candidates = []
        for point in points:
            matches_tags = not tagged or set(query["tags"] or ()) <= set(point["tags"])
            if matches_tags and (point["key"], len(point["vector"])) == (
                query["key"],
                len(query_vector),
            ):
                cosine = (
                    query_vector
                    @ point["vector"]
                    / np.linalg.norm(query_vector)
                    / np.linalg.norm(point["vector"])
                )
                score = round(
                    float(
                        cosine
                        if metric == COSINE
                        else np.square(query_vector - point["vector"]).sum()
                    ),
                    6,
                )
                candidates += [
                    (-score if metric == COSINE else score, point["point"], score)
                ] * (score >= min_score)
        for rank, (_, point, score) in enumerate(
            sorted(candidates)[: query["k"]], start=1
        ):
            extra_fields = {"candidates": len(candidates)} if tagged else {}
            yield dict(
                query=query["query"],
                rank=rank,
                point=point,
                score=score,
                **extra_fields,
            )


@pytest.mark.parametrize("metric", [COSINE, SQUARED_EUCLIDEAN])
@pytest.mark.parametrize("tiling", [{}, SMALL_TILES])
@pytest.mark.parametrize("largest_k", [5, 900])
def test_search_matches_brute_force_for_any_tiling(
    spark, queries, points, metric, tiling, largest_k
):
    capped_queries = [query | {"k": min(query["k"], largest_k)} for query in queries]
    hits_df = SearchConfig(["query"], ["point"], metric, **tiling).within_groups(
        make_dataframe(spark, QUERIES_SCHEMA, capped_queries).drop("tags"),
        make_dataframe(spark, POINTS_SCHEMA, points),
        ["key"],
    )
    assert_same_rows(
        collect_rows(hits_df), brute_force_search(capped_queries, points, metric)
    )


def test_tag_and_score_filters_apply_before_top_k(spark, queries, points):
    config = SearchConfig(
        ["query"], ["point"], min_score=0.25, count_candidates=True, **SMALL_TILES
    )
    hits_df = config.within_groups(
        make_dataframe(spark, QUERIES_SCHEMA, queries),
        make_dataframe(spark, POINTS_SCHEMA, points),
        ["key"],
    )
    assert_same_rows(
        collect_rows(hits_df),
        brute_force_search(queries, points, min_score=0.25, tagged=True),
    )


@pytest.mark.parametrize(
    "tiling", [{}, SMALL_TILES], ids=["broadcast", "too many to broadcast"]
)
def test_corpus_search(spark, queries, points, tiling):
    query_rows, corpus = (
        [r | {"key": "", "k": 4} for r in rows if len(r["vector"]) == 8]
        for rows in (queries, points)
    )
    hits_df = SearchConfig(["query"], ["point"], min_score=0.9, **tiling).over_corpus(
        make_dataframe(spark, "query int, vector array<float>", query_rows),
        make_dataframe(spark, "point int, vector array<float>", corpus),
        4,
    )
    assert_same_rows(
        collect_rows(hits_df), brute_force_search(query_rows, corpus, min_score=0.9)
    )


@pytest.mark.parametrize("block_cells", [500, 1 << 21])
def test_top_k_pairs_matches_brute_force_on_random_tiles(monkeypatch, block_cells):
    monkeypatch.setattr(matrices, "_BLOCK_CELLS", block_cells)
    rng = np.random.default_rng(1)
    for _ in range(300):
        size = rng.choice([1, 17, 130, 900])
        dim = rng.choice([1, 2, 64])
        metric = rng.choice(list(matrices.METRICS))
        # Small integers produce many ties, and about 40% of the rows are duplicates.
        samples = (
            rng.normal(size=(size + 9, dim))
            if rng.random() < 0.6
            else rng.integers(1, 4, (size + 9, dim)) * 1.0
        )
        samples[rng.random(size + 9) < 0.4] = samples[0]
        query_vectors, point_vectors = samples[:9], samples[9:]
        point_cells, point_tags = rng.integers(3, size=(2, size))
        columns, candidate_mask = {
            "vector": list(query_vectors),
            "k": rng.choice([1, 2, 5, 36], 9),
        }, np.ones((9, size), bool)
        if rng.random() < 0.4:
            columns["cells"] = [
                np.flatnonzero(rng.random(4) < 0.5) for _ in query_vectors
            ]
            candidate_mask &= [
                np.isin(point_cells, cells) for cells in columns["cells"]
            ]
        if rng.random() < 0.4:
            columns["tags"] = [[str(tag)] for tag in rng.integers(4, size=9)]
            candidate_mask &= np.array(columns["tags"]) == point_tags.astype(str)
        tile = pa.table(
            {
                "vector": list(point_vectors),
                "cell": point_cells,
                "tags": [[str(tag)] for tag in point_tags],
            }
        )
        chunked_queries = pa.Table.from_batches(
            pa.table(columns).to_batches(max_chunksize=4)
        )
        actual = matrices.top_k_pairs(chunked_queries, tile, metric, None, False)

        distances = (
            -normalize_rows(query_vectors) @ normalize_rows(point_vectors).T
            if metric == COSINE
            else ((query_vectors[:, None] - point_vectors) ** 2).sum(2)
        )
        nearest = [
            order[mask[order]]
            for order, mask in zip(
                np.argsort(distances.round(6), kind="stable"), candidate_mask
            )
        ]
        expected = [
            (row, point)
            for row, k in enumerate(columns["k"])
            for point in nearest[row][:k]
        ]
        assert list(zip(actual["query_row"], actual["point_row"])) == expected


def test_unknown_metric_raises():
    with pytest.raises(ValueError, match="metric"):
        SearchConfig(["query"], ["point"], "manhattan")


def assert_index_converged(cells: list[dict], stored_points: list[dict]) -> None:
    point_groups = group_rows(
        [point | {"dim": len(point["vector"])} for point in stored_points],
        "collection_name dim",
    )
    cell_groups = group_rows(sort_rows(cells, "cell"), "collection_name dim")
    assert cell_groups.keys() == point_groups.keys()
    remaining_gain = 0.0
    for group_key, members in point_groups.items():
        group_cells = cell_groups[group_key]
        unit_vectors = dict(
            zip(
                (m["point_id"] for m in members),
                normalize_rows(np.array([m["vector"] for m in members])),
            )
        )
        max_cells = math.ceil(math.sqrt(len(members)))
        num_directions = len({tuple(v.round(5)) for v in unit_vectors.values()})
        assert min(max_cells / 2, num_directions) <= len(group_cells) <= max_cells
        assert [cell["cell"] for cell in group_cells] == list(range(len(group_cells)))
        assert sorted(
            point_id for cell in group_cells for point_id in cell["point_ids"]
        ) == sorted(unit_vectors)
        centroids = np.array([cell["centre"] for cell in group_cells])
        assert np.allclose(np.linalg.norm(centroids, axis=1), 1)
        for cell in group_cells:
            cell_vectors = np.array(
                [unit_vectors[point_id] for point_id in cell["point_ids"]]
            )
            cosines = cell_vectors @ centroids.T
            assert np.all(cosines[:, cell["cell"]] >= cosines.max(axis=1) - 1e-5)
            remaining_gain += (
                np.linalg.norm(cell_vectors.sum(axis=0))
                - cosines[:, cell["cell"]].sum()
            )
    assert remaining_gain / len(stored_points) < 0.01


@pytest.fixture(scope="module")
def members() -> list[dict]:
    collinear = [[1.0, 0.0], [-1.0, 0.0], [2.0, 0.0]]
    groups = {
        "hot": vectors(5, 2000, 16, 40),
        "copies": collinear * 200,
        "small": vectors(6, 30),
        "one": [[1.0]],
    }
    return [
        dict(collection_name=name, dim=len(vector), point_id=str(i), vector=vector)
        for name, group_vectors in groups.items()
        for i, vector in enumerate(group_vectors)
    ]


@pytest.fixture(scope="module")
def index(spark, members):
    return cluster(
        make_dataframe(spark, MEMBERS_SCHEMA, members),
        GROUP_KEY,
        "point_id",
        max_task_points=500,
    )


def collect_index_cells(index) -> list[dict]:
    members_by_cell = group_rows(
        sort_rows(collect_rows(index.members), "point_id"), "collection_name dim cell"
    )
    return [
        centroid
        | {
            "point_ids": [
                row["point_id"] for row in members_by_cell[tuple(centroid.values())[:3]]
            ]
        }
        for centroid in sort_rows(collect_rows(index.centres), "collection_name cell")
    ]


def test_distributed_clustering_converges_deterministically(spark, index, members):
    cells = collect_index_cells(index)
    assert_index_converged(cells, members)
    assert all(cell["size"] == len(cell["point_ids"]) for cell in cells)
    reordered_df = make_dataframe(spark, MEMBERS_SCHEMA, members[::-1]).repartition(3)
    assert (
        collect_index_cells(
            cluster(reordered_df, GROUP_KEY, "point_id", max_task_points=500)
        )
        == cells
    )
    assert_same_rows(
        collect_index_cells(cluster(reordered_df, GROUP_KEY, "point_id")), cells
    )


def test_ann_search_probes_few_cells_with_high_recall(spark, index, members, tmp_path):
    query_rows = [
        dict(key="hot", query=i, k=5 if i else 700, vector=v)
        for i, v in enumerate(vectors(7, 60, 16, 40))
    ]
    requests_df = make_dataframe(
        spark, "query long, key string, k int, vector array<float>", query_rows
    ).toDF("request_id", "collection_name", "k", "vector")
    config = SearchConfig(
        ["request_id"], ["point_id"], tile_queries=25, tile_points=400
    )
    vector_index = VectorIndex(Workspace(spark, tmp_path / "ü x"))
    vector_index.publish(index, spark.range(0), "first", shard_points=100)
    ann_hits = group_rows(
        collect_rows(vector_index.search(requests_df, config)), "request_id"
    )
    corpus = [
        dict(key=row["collection_name"], point=row["point_id"], vector=row["vector"])
        for row in members
    ]
    exact_hits = group_rows(brute_force_search(query_rows, corpus), "query")
    assert {key: len(hits) for key, hits in ann_hits.items()} == {
        key: len(hits) for key, hits in exact_hits.items()
    }
    assert (
        np.mean(
            [
                np.mean(
                    [
                        hit["score"] >= exact_hits[key][-1]["score"]
                        for hit in ann_hits[key]
                    ]
                )
                for key in exact_hits
            ]
        )
        >= 0.95
    )

    queries_df = requests_df.selectExpr(
        "request_id", "collection_name", "5 AS k", "vector", "16 AS dim"
    )
    routes = collect_rows(
        route_to_cells(
            queries_df,
            index.centres.selectExpr("*", "'only' AS shard"),
            GROUP_KEY,
            config,
            1.5,
        )
    )
    assert np.mean([len(route["cells"]) for route in routes]) < math.sqrt(2000) / 3


def test_refresh_is_incremental_and_search_reads_only_probed_shards(spark, tmp_path):
    def make_write(seq: int, collection: str, point_id: str, vector: list) -> dict:
        return dict(
            write_seq=seq, collection_name=collection, point_id=point_id, vector=vector
        )

    def append_and_search(*writes: dict) -> dict:
        data_dir = append_raw_rows(tmp_path / "da ta", "point_writes", writes)
        return dict(
            ann_search(spark, data_dir, tmp_path / "index")
            .select("point_id", "score")
            .collect()
        )

    def get_shard_paths() -> dict:
        return dict(
            VectorIndex(Workspace(spark, tmp_path / "index"))
            .centres.select("collection_name", "shards")
            .collect()
        )

    append_raw_rows(
        tmp_path / "da ta",
        "ask_requests",
        [dict(request_id=1, collection_name="edited", question_vector=[1, 0])],
    )
    assert append_and_search(
        make_write(1, "edited", "a", [1, 0]), make_write(2, "quiet", "q", [1, 0])
    ) == {"a": 1.0}
    shards_before = get_shard_paths()
    Path(shards_before["quiet"][0].removeprefix("file:")).write_bytes(
        b"damaged by the test"
    )
    assert append_and_search(
        make_write(3, "edited", "a", [0, 1]), make_write(4, "edited", "b", [2, 0])
    ) == {"a": 0.0, "b": 1.0}
    assert (
        get_shard_paths()["quiet"]
        == shards_before["quiet"]
        != get_shard_paths()["edited"]
    )
