"""Tests for training from exports, evaluation curves, backtesting and retraining."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from paysieve.operators.preparation import PreparedData
from paysieve.plans.preparation import stratified_split
from tests.awkward import make_edge_case_payments
from tests.support import write_table_file, create_df


@pytest.fixture(scope="module")
def root(tmp_path_factory) -> Path:
    """Create a directory for job outputs and ``drifted``, whose batch has a new fraud pattern."""
    root_dir = tmp_path_factory.mktemp("lifecycle")
    history = make_edge_case_payments(300)
    new_frauds = [
        {**row, "bankfees": 77.0}
        for row in make_edge_case_payments(40, seed=1, prefix="f")
    ]
    write_table_file(root_dir / "drifted", "payments", history)
    write_table_file(root_dir / "drifted", "batch_fraud", new_frauds + history[:5])
    write_table_file(
        root_dir / "drifted",
        "batch_nonfraud",
        make_edge_case_payments(45, seed=2, prefix="h"),
    )
    return root_dir


def test_preparation_deduplicates_ids_and_prefers_fraud_label(spark):
    rows = make_edge_case_payments(30)
    duplicates = [*rows[:3], *[{**row, "fraud": 1} for row in rows[:2]]]
    features = PreparedData.from_payments(
        create_df(spark, rows + duplicates)
    ).features.toPandas()
    assert len(features) == features.id.nunique() == 30
    assert features.set_index("id").fraud[[row["id"] for row in rows[:2]]].all()
