"""Tests for nearest-neighbour vector search, checked against brute force."""

import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridmarket.llm.neighbours import (
    DEFAULT_SETTINGS,
    SearchSettings,
    exact_neighbours,
    nearest_neighbours,
)
from gridmarket.llm.stable_hashing import HashTables, TuningSample
from tests.llm.corpora import to_sorted_tuples, with_clashing_columns

INVALID_VECTORS = [None, [0.0] * 4, [1.0, None], [math.nan, 1.0], [math.inf], []]
INVALID_ROWS = [(9000 + 20 * i, vector) for i, vector in enumerate(INVALID_VECTORS)]


def search(spark, rows, k, settings=DEFAULT_SETTINGS, search_fn=nearest_neighbours):
    df = with_clashing_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>").coalesce(3)
    )
    return search_fn(df.filter(F.col("vec_id") % 20 == 0), df, k, settings).collect()


def reference_neighbours(vectors, k):
    for query_id in range(0, len(vectors), 20):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        top_k = sorted(
            set(range(len(vectors))) - {query_id},
            key=lambda vec_id: (-scores[vec_id], vec_id),
        )[:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id].item())
            for rank, vec_id in enumerate(top_k, 1)
        )


@pytest.fixture(scope="module")
def vectors():
    """Random vectors whose norms vary tenfold. A sixth are copies of one vector and another sixth are near-duplicates."""
    rng = np.random.default_rng(1)
    matrix = rng.standard_normal((1500, 16)) * rng.uniform(0.3, 3, (1500, 1))
    matrix[::6] = matrix[0]
    matrix[3::6] = matrix[0] + 0.01 * rng.standard_normal((250, 16))
    return matrix.astype(np.float32).astype(float)


def test_meets_recall_with_exact_scores_regardless_of_tile_size(spark, vectors):
    rows = [
        *enumerate(vectors.tolist()),
        *INVALID_ROWS,
        (None, [9.0] * 16),
        (5, vectors[5].tolist()),
    ]
    results = search(spark, rows, 10, SearchSettings(trial_queries=30))
    ground_truth = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in reference_neighbours(vectors, 10)
    }
    assert len(results) == len(ground_truth)
    assert len(
        ground_truth & {(row.query_id, row.vec_id) for row in results}
    ) >= 0.9 * len(ground_truth)
    assert all(
        row.score == (vectors[row.query_id] * vectors[row.vec_id]).sum()
        for row in results
    )
    sorted_results = sorted(
        results, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    assert [row.rank for row in sorted_results] == list(range(1, 11)) * 75

    assert to_sorted_tuples(
        search(
            spark,
            rows,
            10,
            SearchSettings(trial_queries=30, tile_rows=200, tile_queries=30),
        )
    ) == to_sorted_tuples(results)


def test_tiled_exact_search_matches_brute_force(spark, vectors):
    settings = SearchSettings(tile_rows=300, tile_queries=20)
    results = search(
        spark, list(enumerate(vectors.tolist())), 10, settings, exact_neighbours
    )
    assert to_sorted_tuples(results) == to_sorted_tuples(
        reference_neighbours(vectors, 10)
    )


def test_returns_all_valid_rows_when_fewer_than_k(spark):
    rows = [
        (0, [1.0, 0.0]),
        (1, [-1.0, 0.0]),
        (3, [0.0, 2.0]),
        (2, [0.0, -1.0]),
        (4, [0.5]),
        *INVALID_ROWS,
    ]
    results = search(
        spark, rows, 20, SearchSettings(n_tables=2, n_probes=1, min_recall=0.1)
    )
    assert to_sorted_tuples(results) == [
        (0, 1, 4, 0.5),
        (0, 2, 2, 0.0),
        (0, 3, 3, 0.0),
        (0, 4, 1, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0]), *INVALID_ROWS]])
def test_returns_empty_result_without_valid_neighbours(spark, rows):
    assert search(spark, rows, 20) == []


def test_probes_are_ordered_by_distance_to_bucket_boundaries():
    tables = HashTables.draw(5, 1.0, 1, 3, 27)
    query = np.array([0.6, 0.0, -0.8, 0.0, 0.0])
    projected = query @ tables.directions[0, :5] + tables.shifts[0]
    slots = np.floor(projected).astype(int)

    def probe_cost(perturbation):
        return np.square(
            np.choose(np.add(perturbation, 1), [projected % 1, 0, 1 - projected % 1])
        ).sum()

    expected = [
        (slots + perturbation) @ tables.mixers[0]
        for perturbation in sorted(product((-1, 0, 1), repeat=3), key=probe_cost)
    ]
    assert tables.probes(query[None], 0)[0].tolist() == expected


def test_clustered_vectors_need_few_candidates():
    rng = np.random.default_rng(2)
    embeddings = np.repeat(
        rng.standard_normal((400, 32)), 10, axis=0
    ) + 0.2 * rng.standard_normal((4000, 32))
    embeddings /= np.linalg.norm(embeddings, axis=1)[:, None]
    neighbour_indices = np.argsort(-embeddings[::40] @ embeddings.T, axis=1)[:, 1:6]
    sample = TuningSample(
        embeddings[::40],
        embeddings[neighbour_indices.ravel()],
        np.repeat(np.arange(100), 5),
        embeddings,
    )
    assert sample.scored_share(sample.cheapest_tables(1.0, 8, 32, 0.95)) < 0.03
