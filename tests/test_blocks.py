"""Tests for training data partitioning."""

import numpy as np

from paysieve.operators import blocks
from tests.support import settings, vectors


def test_partition_count_is_unchanged_for_ten_times_the_rows(spark):
    df = vectors(spark, np.arange(60).reshape(30, 2))
    repartitioned_dfs = [
        blocks.repartition_for_mllib(df, n_rows) for n_rows in (2_000_000, 20_000_000)
    ]
    assert [
        (result_df.rdd.getNumPartitions(), result_df.count())
        for result_df in repartitioned_dfs
    ] == [(12, 30)] * 2


def test_partition_count_bounds_partition_size_and_is_multiple_of_parallelism(spark):
    assert [
        blocks.choose_mllib_partition_count(spark, n_rows)
        for n_rows in (0, 200_000, 10**9)
    ] == [4, 8, 504]
    with settings(spark, {blocks.FIT_TASKS_CONF_KEY: 100}):
        assert blocks.choose_mllib_partition_count(spark, 20_000_000) == 100
