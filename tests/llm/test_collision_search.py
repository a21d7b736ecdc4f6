"""Test collision-counting nearest neighbour search against a brute-force scan."""

import numpy as np
import pytest

from loreloom.llm.collision_search import nearest_neighbours
from loreloom.llm.queries import embedding_neighbours
from tests.llm.corpus import data_dir, table
from tests.support import make_dataframe, collect_rows

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def recall(hits: list[dict], vectors: np.ndarray, query_ids) -> float:
    true_positives = 0
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        query_hits = sorted(
            (hit["rank"], hit["score"], hit["vec_id"])
            for hit in hits
            if hit["query_id"] == query_id
        )
        ranks, scores, ids = map(list, zip(*query_hits))
        assert ranks == list(range(1, 11)) and sorted(zip(scores, ids)) == list(
            zip(scores, ids)
        )
        assert scores == pytest.approx(distances[ids], rel=1e-12)
        true_positives += len(set(ids) & set(np.argsort(distances, kind="stable")[:10]))
    return true_positives / (10 * len(query_ids))


def test_recall_on_embeddings_table(spark):
    vectors = np.array(
        [
            row["embedding"]
            for row in sorted(
                table("embeddings", "sf0.1"), key=lambda row: row["vec_id"]
            )
        ]
    )
    assert (
        recall(
            collect_rows(embedding_neighbours(spark, data_dir("sf0.1"))),
            vectors,
            range(0, len(vectors), 100),
        )
        >= 0.95
    )


@pytest.mark.parametrize("dimension", [1, 2, 5, 300])
def test_recall_across_shards_with_duplicates_and_mixed_scales(spark, dimension):
    rng = np.random.default_rng(dimension)
    vectors = (
        rng.normal(size=(1200, dimension)) * 10.0 ** rng.integers(-3, 4, (1200, 1))
    ).astype(np.float32)
    vectors[::3] = vectors[0]
    df = make_dataframe(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    hits = nearest_neighbours(
        df.where("vec_id % 20 = 0"), df, shard_rows=300, block_queries=40
    )
    assert recall(collect_rows(hits), vectors.astype(float), range(0, 1200, 20)) >= 0.95


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid = [
        (1, [1, 0]),
        (1, [1, 0]),
        (3, [0, 1]),
        (2, [0, -1]),
        (4, [1e30, 0]),
        (5, [1, 1, 1]),
    ]
    invalid = [
        (None, [1, 1]),
        (6, None),
        (7, []),
        (8, [0, 0]),
        (9, [1, None]),
        (10, [np.nan, 1]),
        (11, [np.inf, 1]),
    ]
    df = make_dataframe(spark, VECTOR_SCHEMA, valid + invalid).selectExpr(
        "*", "1 AS score", "2 AS dimension"
    )
    hits = collect_rows(
        nearest_neighbours(df.where("vec_id NOT IN (2, 3, 4)"), df).orderBy("rank")
    )
    assert [(hit["query_id"], hit["vec_id"]) for hit in hits] == [
        (1, 2),
        (1, 3),
        (1, 4),
    ]
    assert collect_rows(nearest_neighbours(df.limit(0), df.limit(0))) == []
