"""Tests for binned gradient boosting against MLlib's implementation, using synthetic vectors."""

import numpy as np
import pytest
from pyspark import RDD

from paysieve.models import binned_trees, boosting
from paysieve.models.binning import BinnedRows
from paysieve.models.boosting import BoostedModel
from paysieve.operators import oversampling
from paysieve.operators.blocks import repartition_for_mllib, has_mllib_vectors
from paysieve.runtime import spooled
from tests.support import vectors
from tests.test_classifiers import make_noisy_dataset


def predict_scores(model, df):
    return model.score(df).toPandas().sort_values("id").score.to_numpy()


def test_binned_boosting_matches_mllib_regardless_of_partitioning(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(binned_trees, "MAX_CHAINED_TREES", 2)
    # Deeper nodes have so few rows that split gains tie, and MLlib's choice then depends on rounding error.
    monkeypatch.setattr(boosting, "MAX_DEPTH", 3)
    df = spooled(vectors(spark, *make_noisy_dataset(14_000, seed=1)))
    expected = predict_scores(BoostedModel.fit_trees(repartition_for_mllib(df), 4), df)
    actual = predict_scores(BoostedModel.fit_trees(df, 4), df)
    assert actual == pytest.approx(expected, abs=1e-8)

    repartitioned_model = BoostedModel.fit(df.repartition(5), df, max_rounds=4)
    repartitioned_model.save(str(tmp_path))
    assert np.array_equal(
        predict_scores(BoostedModel.load(spark, str(tmp_path)), df), actual
    )
    labels = df.select("id", "fraud").toPandas().sort_values("id").fraud.to_numpy()
    loss = -np.log(np.abs(1 - labels - actual)).mean()
    assert repartitioned_model.validation_curve[-1].logloss == pytest.approx(loss)


def test_each_node_has_correct_mean_gradient_and_optimal_split(spark):
    points, labels = make_noisy_dataset(1_500, seed=2)
    binned = BinnedRows.of(vectors(spark, points, labels), 32)
    weights = [1.0, 0.3, 0.3]
    goes_left = np.hstack(
        [points[:, [feature]] <= edges for feature, edges in enumerate(binned.edges)]
    )
    signs = 2.0 * labels - 1
    margins = np.zeros(len(labels))
    targets = signs
    for weight, tree in zip(
        weights, binned_trees.fit_boosted_trees(binned, weights, 6), strict=True
    ):
        indices_by_node = {1: np.arange(len(labels))}
        for node_id, node in sorted(tree.items()):
            indices = indices_by_node[node_id]
            assert (node.n_rows, node.total) == pytest.approx(
                (len(indices), targets[indices].sum())
            )
            n_left = goes_left[indices].sum(axis=0)
            left_residual_sums = (
                targets[indices] - targets[indices].mean()
            ) @ goes_left[indices]
            best_gain = (
                left_residual_sums**2 / np.maximum(n_left * (len(indices) - n_left), 1)
            ).max()
            assert max(node.gain, 0) == pytest.approx(
                best_gain if node_id < 64 else 0, abs=1e-8
            )
            if node.feature < 0:
                margins[indices] += weight * targets[indices].mean()
            else:
                left_mask = (
                    points[indices, node.feature]
                    <= binned.edges[node.feature][node.last_bin]
                )
                indices_by_node |= {
                    2 * node_id: indices[left_mask],
                    2 * node_id + 1: indices[~left_mask],
                }
        targets = 4 * signs / (1 + np.exp(2 * signs * margins))


def test_binned_ensemble_is_truncated_at_early_stopping_round(spark, monkeypatch):
    monkeypatch.setattr(boosting, "stopping_round", lambda _: 1)
    points, labels = make_noisy_dataset(200, seed=3)
    df = vectors(spark, points, labels)
    boosted = BoostedModel.fit(df, df, max_rounds=2)
    loss = -np.log(np.abs(1 - labels - predict_scores(boosted, df))).mean()
    assert boosted.model.getNumTrees == 1
    assert [point.logloss for point in boosted.validation_curve] == pytest.approx(
        [loss]
    )


def test_large_oversampled_dataset_skips_mllib_layout_and_has_same_rows(
    spark, monkeypatch
):
    df = vectors(spark, *make_noisy_dataset(100, seed=1))
    under_limit_df = oversampling.oversample(df).rows
    monkeypatch.setattr(oversampling, "MAX_LAID_OUT_ROWS", 100)
    over_limit_df = oversampling.oversample(df).rows
    assert has_mllib_vectors(under_limit_df) and not has_mllib_vectors(over_limit_df)
    assert repartition_for_mllib(over_limit_df).collect() == under_limit_df.collect()


def test_trees_share_cached_rdd_without_changing_results(spark, monkeypatch):
    binned = BinnedRows.of(vectors(spark, *make_noisy_dataset(600, seed=4)), 32)
    weights = [1.0] + [0.3] * 5
    persisted_rdds = []
    original_persist = RDD.persist

    def persist_spy(rdd, storage_level):
        persisted_rdds.append(rdd)
        return original_persist(rdd, storage_level)

    monkeypatch.setattr(RDD, "persist", persist_spy)
    trees = binned_trees.fit_boosted_trees(binned, weights, 3)
    assert len(persisted_rdds) == 2 and not any(rdd.is_cached for rdd in persisted_rdds)
    monkeypatch.setattr(binned_trees, "TREES_PER_CACHING", 1)
    assert trees == binned_trees.fit_boosted_trees(binned, weights, 3)
