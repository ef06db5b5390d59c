"""Tests for exact metrics against hand-calculated values and for binned metric error bounds."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from paysieve.functions.confusion import apply_threshold
from paysieve.operators import binned_metrics, metrics
from paysieve.plans import evaluation, evaluation_sql
from paysieve.runtime import create_local_table
from tests.support import brute_force_average_precision, brute_force_roc_auc, run_sql

SCORE_SCHEMA = "model string, score double, fraud int"


@pytest.fixture(scope="module")
def six_rows(spark):
    rows = [
        ("m", *pair)
        for pair in [(0.9, 1), (0.8, 0), (0.7, 1), (0.7, 0), (0.4, 1), (0.1, 0)]
    ]
    prediction = apply_threshold(col("score"), 0.4, inclusive=True)
    return create_local_table(spark, rows, SCORE_SCHEMA).withColumn(
        "fraud_predicted", prediction
    )


@pytest.fixture(scope="module")
def logs():
    """Return labels and per-model scores with similar rankings but hard-to-bin distributions."""
    rng = np.random.default_rng(0)
    labels = (rng.random(4_000) < 0.1).astype(int)
    signal = rng.normal(2.0 * labels)
    return labels, {
        "smooth": 1 / (1 + np.exp(-signal)),
        "near zero": np.exp(20 * (signal - 8)),
        "near one": 1 - 1e-9 * np.exp(-signal),
        "in one bin": 0.3 + 1e-9 * signal,
        "zero or one": (signal > 1).astype(float),
    }


@pytest.fixture(scope="module")
def scored(spark, logs):
    labels, scores = logs
    rows = [
        (model, *pair)
        for model in scores
        for pair in zip(scores[model], labels, strict=True)
    ]
    return create_local_table(spark, rows, SCORE_SCHEMA)


def test_evaluate_returns_expected_metrics(six_rows):
    row = metrics.evaluate(six_rows).first()
    assert (row.tn, row.fp, row.fn, row.tp) == (1, 2, 0, 3)
    assert [row[name] for name in metrics.RATE_METRICS] == pytest.approx(
        [1, 1 / 3, 0.75]
    )
    assert [row[name] for name in metrics.AREA_METRICS] == pytest.approx(
        [11 / 18, 0.7, 2 / 3, 0.6]
    )


def test_tune_thresholds_maximises_f2(six_rows):
    best = metrics.tune_thresholds(six_rows).first()
    assert (best.threshold, best.f2) == (0.4, pytest.approx(15 / 17))


def test_evaluate_returns_no_rows_for_empty_input(six_rows):
    assert metrics.evaluate(six_rows.where("score > 1")).count() == 0


def test_binned_auc_and_average_precision_are_within_tolerance(logs, scored):
    labels, scores = logs
    estimates = binned_metrics.estimate_areas(scored).collect()
    assert sorted(row.model for row in estimates) == sorted(scores)
    for row in estimates:
        assert row.roc_auc == pytest.approx(
            brute_force_roc_auc(labels, scores[row.model]), rel=0.002
        )
        assert row.average_precision == pytest.approx(
            brute_force_average_precision(labels, scores[row.model]), rel=0.01
        )


def test_binned_thresholds_are_near_optimal_with_exact_counts(logs, scored):
    labels, scores = logs
    estimates = binned_metrics.estimate_best_thresholds(scored).collect()
    assert sorted(row.model for row in estimates) == sorted(scores)
    for row in estimates:
        flagged = scores[row.model] >= np.r_[row.threshold, scores[row.model]][:, None]
        tp = flagged[:, labels == 1].sum(axis=1)
        predicted_positives = flagged.sum(axis=1)
        assert (row.tp, row.tp + row.fp) == (tp[0], predicted_positives[0])
        assert (
            row.f2 >= (5 * tp / (4 * labels.sum() + predicted_positives)).max() - 0.005
        )


def test_binned_jobs_handle_models_with_single_class_labels(spark, awkward_dir):
    def index_by_model(table):
        return table.to_pandas().set_index("model").sort_index()

    areas = index_by_model(evaluation.approx_curve_areas(spark, awkward_dir).toArrow())
    exact = index_by_model(run_sql(awkward_dir, evaluation_sql.ROC_AUC))
    assert areas.roc_auc.tolist() == pytest.approx(
        exact.roc_auc.tolist(), rel=0.002, nan_ok=True
    )
    thresholds = index_by_model(
        evaluation.approx_f2_threshold(spark, awkward_dir).toArrow()
    )
    exact = index_by_model(run_sql(awkward_dir, evaluation_sql.BEST_F2_THRESHOLD))
    assert thresholds.f2.tolist() == pytest.approx(exact.f2.tolist(), abs=0.005)
