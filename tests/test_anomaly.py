"""Tests for unsupervised anomaly detection on synthetic clusters with injected outliers."""

from dataclasses import replace

import numpy as np
import pytest
from paysieve.operators import blocks
from tests.support import vectors


@pytest.fixture(scope="module")
def points():
    """Return clusters of 1,500 and 500 points. Constant and duplicate features make the covariance singular."""
    centres = np.repeat([-1.0, 2.0], [1_500, 500])[:, None]
    samples = np.random.default_rng(0).normal(centres, 0.3, (2_000, 8))
    samples[:, 6], samples[:, 7] = samples[:, 0], 0.0
    return samples


def assert_outliers_score_highest(score_fn, points):
    outliers = 12.0 * np.random.default_rng(1).choice([-1, 1], size=(5, 8))
    assert np.isfinite(score_fn(outliers)).all()
    assert score_fn(outliers).min() > score_fn(points).max()


def test_tree_reduction_sums_correctly_with_empty_partitions(spark, monkeypatch):
    monkeypatch.setattr(blocks, "REDUCTION_FAN_IN", 3)
    samples = np.arange(16.0).reshape(8, 2)
    total = blocks.sum_over_partitions(
        vectors(spark, samples).repartition(11, "id"), lambda x: x.sum(axis=0)
    )
    assert total.tolist() == samples.sum(axis=0).tolist()
