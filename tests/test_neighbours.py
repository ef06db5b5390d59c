"""Tests for nearest-neighbour search against a brute-force reference implementation."""

import numpy as np
import pytest

from paysieve.operators.neighbours import APPROXIMATE_RECALL, nearest_neighbours
from paysieve.plans.preparation import approx_fraud_neighbours
from paysieve.plans.preparation_sql import FRAUD_NEAREST_NEIGHBOURS
from tests.support import assert_same_rows, run_sql, vectors


def brute_force_knn(points: np.ndarray, k: int = 5) -> tuple[np.ndarray, np.ndarray]:
    distances = np.array([np.linalg.norm(point - points, axis=1) for point in points])
    np.fill_diagonal(distances, np.inf)
    indices = np.argsort(distances, axis=1, kind="stable")[:, : min(k, len(points) - 1)]
    return indices, np.take_along_axis(distances, indices, axis=1)


def search(spark, points: np.ndarray, **options) -> tuple[np.ndarray, np.ndarray]:
    pairs = nearest_neighbours(
        vectors(spark, points).drop("fraud"), **options
    ).toPandas()
    pairs = pairs.sort_values(["id", "neighbour_rank"])
    shape = (len(points), -1)
    return pairs.neighbour_id.to_numpy(int).reshape(
        shape
    ), pairs.distance.to_numpy().reshape(shape)


def test_partitioned_search_is_exact_with_duplicates_ties_and_outliers(spark):
    rng = np.random.default_rng(0)
    points = rng.permutation(
        np.vstack(
            [
                rng.normal(size=(250, 4)),
                np.full((250, 4), 0.5),
                rng.integers(0, 3, size=(150, 4)),
                1e4 + 1e-6 * rng.normal(size=(100, 4)),
                1e3 * rng.normal(size=(12, 4)),
            ]
        )
    )
    neighbours, distances = search(spark, points, block_rows=30)
    expected_neighbours, expected_distances = brute_force_knn(points)
    assert (neighbours == expected_neighbours).all()
    assert distances == pytest.approx(expected_distances)


@pytest.mark.parametrize("block_rows", [2, 100])
def test_search_returns_all_other_points_when_fewer_than_k(spark, block_rows):
    points = np.array([[0.0], [1.0], [5.0], [1.0]])
    assert (
        search(spark, points, block_rows=block_rows)[0] == brute_force_knn(points)[0]
    ).all()


def test_approximate_search_is_exact_on_small_fraud_set(spark, awkward_dir):
    expected = run_sql(awkward_dir, FRAUD_NEAREST_NEIGHBOURS)
    assert_same_rows(approx_fraud_neighbours(spark, awkward_dir), expected)


@pytest.mark.parametrize("dimensions", [3, 27])
def test_approximate_search_has_high_recall(spark, dimensions):
    points = np.random.default_rng(1).normal(size=(1_500, dimensions))
    neighbours, distances = search(
        spark, points, block_rows=100, recall=APPROXIMATE_RECALL
    )
    assert neighbours.shape == (1_500, 5)
    assert distances == pytest.approx(
        np.linalg.norm(points[neighbours] - points[:, None], axis=2)
    )
    assert (distances <= brute_force_knn(points)[1][:, [-1]] + 1e-12).mean() >= 0.95
