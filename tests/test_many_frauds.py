"""Tests for oversampling when fraud rows exceed the broadcast limit, using synthetic vectors."""

import re

import numpy as np

from paysieve.operators import lookup, oversampling
from tests.support import vectors


def test_oversampling_above_broadcast_limit_returns_same_samples_without_join(
    spark, monkeypatch
):
    fraud_df = vectors(
        spark, np.random.default_rng(0).normal(size=(8, 4)), np.ones(8, int)
    )
    class_counts = 30_008, 8
    expected = sorted(
        oversampling.generate_synthetic_frauds(fraud_df, class_counts).collect()
    )
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 1_000)
    samples = oversampling.generate_synthetic_frauds(fraud_df, class_counts)
    assert len(expected) == 30_000 and sorted(samples.collect()) == expected
    assert not re.search(
        "Exchange|Join", samples._jdf.queryExecution().executedPlan().toString()
    )
