"""Tests for per-task overhead when summing over partitions, using synthetic vectors."""

import gc

import numpy as np

from paysieve.operators.blocks import sum_over_partitions
from tests.support import vectors


def test_partition_sums_run_in_workers_with_gc_freeze_applied(spark):
    df = vectors(spark, np.ones((40, 2))).repartition(4)
    task_counts = sum_over_partitions(
        df, lambda _: np.array([1.0, gc.get_freeze_count() > 10_000])
    )
    assert task_counts.tolist() == [4, 4]
