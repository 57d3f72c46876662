"""Test approximate nearest neighbour search against brute-force search."""

from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import neighbours, queries
from tallyhouse.llm.neighbours import SearchConfig, nearest_neighbours
from tallyhouse.llm.pstable import HashTables
from tests.llm.corpus import make_df, with_clashing_columns

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def recall(result: list, vectors: np.ndarray, k: int) -> float:
    """Return mean recall@k over every 20th vector, asserting that scores, ranks and ordering are exact."""
    vectors = vectors.astype(np.float32).astype(float)
    recalls = []
    for query_id in range(0, len(vectors), 20):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        matches = sorted(row for row in result if row.query_id == query_id)
        ids = [row.vec_id for row in matches]
        assert [row.rank for row in matches] == list(range(1, k + 1))
        assert [row.score for row in matches] == pytest.approx(scores[ids], rel=1e-12)
        assert ids == sorted(set(ids), key=lambda vec_id: (-scores[vec_id], vec_id))
        recalls.append(
            len(np.intersect1d(ids, np.argsort(-scores, kind="stable")[:k])) / k
        )
    return np.mean(recalls)


def search(
    spark, vectors: np.ndarray, k: int, config: SearchConfig = SearchConfig()
) -> list:
    vectors_df = make_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    return nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), k, config
    ).collect()


def test_recall_holds_outside_tuning_sample_with_varying_norms(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(30, 24))[
        rng.integers(30, size=6_000)
    ] + 0.6 * rng.normal(size=(6_000, 24))
    vectors *= rng.lognormal(0, 0.3, size=(6_000, 1))
    assert (
        recall(search(spark, vectors, 20, SearchConfig(tuning_queries=64)), vectors, 20)
        >= 0.9
    )


def test_splits_duplicate_and_near_duplicate_clusters_into_tiles(
    spark, split_hot_groups, monkeypatch
):
    monkeypatch.setattr(neighbours, "TILE_NUMBERS", 1_000)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(900, 8))
    vectors[::3], vectors[1::3] = vectors[0], vectors[1] + 0.01 * rng.normal(
        size=(300, 8)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    result = search(spark, vectors, 5)
    assert recall(result, vectors, 5) >= 0.9
    assert [row.vec_id for row in sorted(result) if row.query_id in (0, 60)] == [
        3,
        6,
        9,
        12,
        15,
        0,
        3,
        6,
        9,
        12,
    ]


def test_multi_stage_merge_matches_single_stage_merge(spark, monkeypatch):
    vectors = np.random.default_rng(3).normal(size=(600, 8))
    expected = search(spark, vectors, 5)
    original_merge = neighbours._merge
    shard_counts = []

    def merge_spy(candidate_lists, num_shards, index):
        shard_counts.append(num_shards)
        return original_merge(candidate_lists, num_shards, index)

    for name, value in {
        "TILE_NUMBERS": 1_000,
        "LISTS_PER_MERGE": 4,
        "_merge": merge_spy,
    }.items():
        monkeypatch.setattr(neighbours, name, value)
    assert sorted(search(spark, vectors, 5)) == sorted(expected)
    assert shard_counts[0] > shard_counts[1] > 1


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (0, [1, 0]),
        (1, [2, 5]),
        (1, [2, 5]),
        (1, [9, 9]),
        (2, [2]),
        (3, [-1, 0]),
        (None, [7, 7]),
    ]
    rows += [
        (20 * n, invalid)
        for n, invalid in enumerate(
            [None, [], [0, 0], [1, None], [nan, 1], [inf, 1], [-inf, inf]], 1
        )
    ]
    vectors = with_clashing_columns(
        make_df(spark, rows, VECTOR_SCHEMA), "length", "score", "place"
    )
    result = nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), 20)
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert sorted(map(tuple, result.collect())) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, -1.0),
    ]


@pytest.mark.parametrize("count", [0, 1])
def test_returns_no_neighbours_for_fewer_than_two_vectors(spark, count):
    assert search(spark, np.ones((count, 3)), 20) == []


def test_probes_buckets_in_order_of_distance_from_query():
    tables = HashTables(dimensions=6, tables=1, projections=4, width=1.5, probes=30)
    point = np.linspace(-1, 1, 6)[None]
    query_bucket, offsets = (part[0, 0] for part in tables._locate(point))
    perturbations = np.array(list(product([-1, 0, 1], repeat=4)))
    costs = np.where(
        perturbations < 0, offsets**2, perturbations * (1 - offsets) ** 2
    ).sum(axis=1)
    expected_buckets = query_bucket + perturbations[np.argsort(costs)] @ tables._steps
    assert (
        tables.probe_sequences(point)[0, 0].tolist() == expected_buckets[:30].tolist()
    )


def test_query_achieves_90_percent_recall(spark, sample_data):
    embeddings = pq.read_table(f"{sample_data}/embeddings.parquet").sort_by("vec_id")
    assert embeddings["vec_id"].to_pylist() == list(range(len(embeddings)))
    result = queries.nearest_neighbours(spark, sample_data).collect()
    assert recall(result, np.array(embeddings["embedding"].to_pylist()), 20) >= 0.9
