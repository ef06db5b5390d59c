"""Tests for the cluster resource usage of concurrent model fits, using synthetic vectors."""

import pytest

from paysieve.models import binning, boosting
from paysieve.operators import blocks
from paysieve.operators.oversampling import BalancedSet
from tests.support import vectors
from tests.test_classifiers import make_noisy_dataset


def test_medium_fits_share_cores_and_large_fit_uses_all_cores():
    assert 5 < 5 * binning._choose_task_count(1_500_000, cores=12) <= 12
    assert binning._choose_task_count(15_000_000, cores=12) == 12


def test_validation_split_avoids_shuffle_and_sort(spark, monkeypatch):
    monkeypatch.setattr(
        blocks, "laid_out", lambda *_: pytest.fail("The rows were laid out.")
    )
    monkeypatch.setattr(boosting, "oversample", lambda df: BalancedSet(df, (0, 0)))
    train_df, validation_df = boosting.split_train_validation(
        vectors(spark, *make_noisy_dataset(100, seed=1))
    )
    assert (train_df.count(), validation_df.count()) == (80, 20)
    assert train_df.join(validation_df, "id").isEmpty()
