"""Tests for nearest neighbour search and near-duplicate vector detection against brute force."""

from itertools import combinations

import numpy as np
import pytest

from playlake.llm.embedding_dedup import near_duplicate_vectors
from playlake.llm.forest import ProjectionForest
from playlake.llm.neighbours import find_nearest_neighbours
from tests.llm.made_up import reference_connected_components
from tests.support import assert_rows, collect_rows

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [1.0, float("inf")],
]


def test_search_visits_each_leaf_once_starting_with_query_leaves():
    points = np.random.default_rng(0).normal(size=(400, 6))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    forest = ProjectionForest.fit(points, 1.0, trees=3, depth=4, seed=0)
    leaves = list(forest.search(points[0]))
    assert (
        sorted(leaves) == list(range(3 * 16))
        and leaves[:3] == forest.leaves_of(points[:1])[0].tolist()
    )


@pytest.mark.parametrize(
    "rows_per_task", [8_192, 50], ids=["whole leaves", "leaves in parts"]
)
def test_recall_generalizes_beyond_trial_queries(embeddings, rows_per_task):
    rng = np.random.default_rng(0)
    points = (
        (rng.normal(size=(3_000, 12)) * rng.uniform(0.2, 3, (3_000, 1)))
        .astype(np.float32)
        .astype(float)
    )
    vectors = embeddings(list(enumerate(points.tolist())))
    queries = vectors.filter("vec_id % 10 = 0")
    result = find_nearest_neighbours(
        vectors, queries, 10, trees=4, trial_queries=60, rows_per_task=rows_per_task
    )

    dot_products = points @ points.T
    np.fill_diagonal(dot_products, -np.inf)
    ranked = np.array(sorted(collect_rows(result.rows))).reshape(300, 10, 4)
    query_ids = ranked[..., 0].astype(int)
    neighbour_ids = ranked[..., 2].astype(int)
    np.testing.assert_allclose(
        ranked[..., 3], dot_products[query_ids, neighbour_ids], rtol=1e-12
    )
    assert (ranked[..., 1] == np.arange(1, 11)).all() and (
        np.diff(ranked[..., 3]) < 0
    ).all()
    assert (
        ranked[..., 3] >= np.sort(dot_products[::10])[:, [-10]] - 1e-9
    ).mean() >= 0.9
    assert result.trial_recall >= 0.95 and result.leaves_per_query < 4 * 16 / 2


def test_breaks_ties_by_smallest_id_and_ignores_invalid_rows(embeddings):
    duplicates = [(vec_id, [0.1, 0.7]) for vec_id in range(10, 60)]
    other_rows = (None, [9.0, 9.0]), (7, [8.0]), (7, [6.0]), (8, [-1.0, 0])
    vectors = embeddings(
        [*enumerate(INVALID_VECTORS), *duplicates, duplicates[1], *other_rows]
    )
    neighbours = find_nearest_neighbours(
        vectors, vectors.filter("vec_id IN (0, 1, 2, 3, 4, 5, 8, 11)"), 3
    ).rows
    assert_rows(
        neighbours.drop("score"),
        (8, 1, 10),
        (8, 2, 11),
        (8, 3, 12),
        (11, 1, 7),
        (11, 2, 10),
        (11, 3, 12),
    )


@pytest.mark.parametrize("count", [0, 1, 2])
def test_returns_all_neighbours_when_fewer_than_k_exist(embeddings, count):
    vectors = embeddings([(vec_id, [2.0]) for vec_id in range(count)])
    assert_rows(
        find_nearest_neighbours(vectors, vectors).rows,
        *[(0, 1, 1, 4.0), (1, 1, 0, 4.0)] * (count == 2),
    )


@pytest.mark.parametrize(("width", "cell_size"), [(20, 8_192), (20, 16), (3, 40)])
def test_edges_and_components_match_brute_force(embeddings, width, cell_size):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(30, width))[np.minimum(rng.integers(0, 45, 500), 29)]
    points = (
        centres + rng.normal(size=centres.shape) * rng.uniform(0.05, 0.5, (500, 1))
    ).astype(np.float32)
    points = np.vstack(
        [points, points[:20], 4 * points[:20], *[points[:1]] * 30]
    ).astype(float)
    ids = [*rng.permutation(len(points) - 2).tolist(), None, 0]
    rows = [
        *zip(ids, points.tolist()),
        *((-1 - i, vector) for i, vector in enumerate(INVALID_VECTORS * 2)),
    ]

    norms = np.linalg.norm(points, axis=1)
    cosines = points @ points.T / np.outer(norms, norms)
    ids = [vec_id for vec_id, _ in rows]
    edges = (
        pair for pair in combinations(range(len(points)), 2) if cosines[pair] >= 0.9
    )
    expected = [
        (vec_id, count, min_id, vec_id == min_id)
        for vec_id, (min_id, count) in zip(
            ids, reference_connected_components(ids, edges)
        )
    ]
    assert_rows(
        near_duplicate_vectors(embeddings(rows), cell_size=cell_size, sample_size=100),
        *expected,
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no usable row"])
def test_finds_no_duplicates_without_valid_vectors(embeddings, rows):
    assert_rows(
        near_duplicate_vectors(embeddings(rows)), *[(1, 0, 1, True)] * len(rows)
    )
