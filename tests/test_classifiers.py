"""Tests for the supervised classifiers, using synthetic vectors."""

from collections.abc import Callable

import numpy as np
import pytest
from paysieve.models.boosting import BoostedModel, stopping_round
from paysieve.operators.blocks import repartition_for_mllib
from paysieve.operators.sampling import balanced_weight
from paysieve.schema import MODEL_INPUTS
from paysieve.sources.storage import MissingOutputError
from tests.support import brute_force_average_precision, vectors


def make_noisy_dataset(n_rows: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate labelled data with two informative features, one duplicate, one constant and the rest noise."""
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(n_rows, len(MODEL_INPUTS)))
    points[:, 2], points[:, 3] = points[:, 0], 0.0
    return points, (
        2 * points[:, 0] - points[:, 1] + rng.normal(size=n_rows) > 3
    ).astype(int)


def solve_with_newton(
    points: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, Callable]:
    """Fit class-weighted L2 logistic regression; return the coefficients (intercept last) and objective function."""
    design = np.c_[points, np.ones(len(points))]
    weights = (len(labels) / 2 / np.bincount(labels))[labels]
    ridge = np.diag([1.0] * 27 + [0.0])
    beta = np.zeros(28)
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ beta))
        hessian = (design.T * weights * p * (1 - p)) @ design + ridge
        beta -= np.linalg.solve(
            hessian, design.T @ (weights * (p - labels)) + ridge @ beta
        )

    def objective(coefs: np.ndarray) -> float:
        return (
            weights @ np.logaddexp(0, (1 - 2 * labels) * (design @ coefs))
            + coefs @ ridge @ coefs / 2
        )

    return beta, objective


@pytest.mark.parametrize(
    ("curve", "expected"),
    [
        ([1, 2, 3, 4], None),
        ([1, 1, 1], 3),
        ([1, 3, 2, 3, 9], 4),
        ([1, 0, 2, 0], None),
        ([], None),
    ],
)
def test_early_stopping_triggers_after_patience_rounds_without_improvement(
    curve, expected
):
    assert stopping_round(curve, patience=2) == expected


def test_boosting_reduces_loss_each_round_and_stops_on_validation_metric(
    spark, tmp_path
):
    points, labels = make_noisy_dataset(1_500, seed=1)
    val_points, val_labels = make_noisy_dataset(300, seed=2)
    train_df = repartition_for_mllib(vectors(spark, points, labels))
    val_df = vectors(spark, val_points, val_labels)
    boosted = BoostedModel.fit(train_df, val_df, max_rounds=24)
    n_rounds = boosted.model.getNumTrees
    curve = [point.average_precision for point in boosted.validation_curve]
    assert n_rounds == len(curve) == (stopping_round(curve) or 24)

    def collect_scores_by_round(df):
        scores = boosted.score_by_round(df).toPandas()
        return scores.pivot(index="round_no", columns="id", values="score").to_numpy()

    train_losses = -np.log(np.abs(1 - labels - collect_scores_by_round(train_df))).mean(
        axis=1
    )
    assert n_rounds > 10 and (np.diff(train_losses) < 0).all()
    val_scores = collect_scores_by_round(val_df)
    expected_curve = [
        brute_force_average_precision(val_labels, scores) for scores in val_scores
    ]
    assert curve == pytest.approx(expected_curve)
    val_losses = -np.log(np.abs(1 - val_labels - val_scores)).mean(axis=1)
    assert [point.logloss for point in boosted.validation_curve] == pytest.approx(
        val_losses
    )

    boosted.save(str(tmp_path))
    reloaded_predictions = (
        BoostedModel.load(spark, str(tmp_path))
        .score(val_df)
        .toPandas()
        .sort_values("id")
    )
    assert reloaded_predictions.score.to_numpy() == pytest.approx(val_scores[-1])
    splits = boosted.split_counts(spark).toPandas()
    assert splits.split_count.sum() == (boosted.model.totalNumNodes - n_rounds) / 2


def test_missing_model_error_includes_model_name(spark, tmp_path):
    with pytest.raises(MissingOutputError, match="boosted_trees model"):
        BoostedModel.load(spark, str(tmp_path))
