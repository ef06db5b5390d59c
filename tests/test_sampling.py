"""Tests for train/test splits, cross-validation folds and oversampling."""

import numpy as np
import pytest

from paysieve.operators.oversampling import oversample, generate_synthetic_frauds
from paysieve.operators.sampling import (
    balanced_weight,
    class_sizes,
    with_folds,
    with_split,
)
from paysieve.plans.preparation import (
    smote_oversample,
    stratified_folds,
    stratified_split,
)
from paysieve.plans.preparation_sql import FRAUD_NEAREST_NEIGHBOURS
from paysieve.sources.tables import read_payments
from tests.support import assert_same_rows, run_sql, get_shared_tables_dir, vectors


def labels(spark, n_nonfraud, n_fraud):
    return spark.range(n_nonfraud + n_fraud).selectExpr(
        "string(id) AS id", f"int(id < {n_fraud}) AS fraud"
    )


@pytest.mark.parametrize(
    ("sizes", "test_sizes"),
    [((30_005, 15), (9_002, 5)), ((2, 1), (1, 0)), ((5, 0), (2, 0)), ((0, 0), (0, 0))],
)
def test_split_holds_out_30_percent_of_each_class_rounded_half_up(
    spark, sizes, test_sizes
):
    assert (
        class_sizes(with_split(labels(spark, *sizes)).where("split = 'test'"))
        == test_sizes
    )


@pytest.mark.parametrize("n_fraud", [1, 3, 23])
def test_fold_sizes_differ_by_at_most_one(spark, n_fraud):
    folds = with_folds(labels(spark, 20_002, n_fraud)).toPandas()
    for _, rows in folds.groupby("fraud"):
        sizes = np.bincount(rows.fold, minlength=5)
        assert len(sizes) == 5 and sizes.max() - sizes.min() <= 1


def test_split_depends_on_seed_but_not_partitioning(spark):
    df = labels(spark, 500, 20)
    assert_same_rows(
        with_split(df), with_split(df.repartition(3).sortWithinPartitions("id"))
    )
    assert set(with_split(df).collect()) != set(with_split(df, seed=7).collect())


def test_split_and_folds_are_independent_of_time_and_sender(spark):
    data_dir = get_shared_tables_dir("sf0.01")
    rows = (
        read_payments(spark, data_dir)
        .selectExpr("id", "sender_id", "month(timestamp) AS month")
        .join(stratified_split(spark, data_dir), "id")
        .join(stratified_folds(spark, data_dir), ["id", "fraud"])
        .toPandas()
    )
    assert (rows.class_rows == rows.groupby("fraud").id.transform("size")).all()
    assert (rows.class_test_rows == (3 * rows.class_rows + 5) // 10).all()
    for column in ("month", "sender_id"):
        for _, group in (
            rows.groupby(column).filter(lambda g: len(g) >= 1_000).groupby(column)
        ):
            assert 0.25 < (group.split == "test").mean() < 0.35
            assert group.fold.value_counts(normalize=True).between(0.15, 0.25).all()


@pytest.mark.parametrize(
    ("sizes", "weights"), [((3, 1), {2 / 3, 2}), ((3, 0), {0.5}), ((0, 0), set())]
)
def test_balanced_weights_handle_missing_class(spark, sizes, weights):
    rows = labels(spark, *sizes).select(balanced_weight(*sizes)).collect()
    assert {weight for (weight,) in rows} == weights


def test_smote_interpolates_between_fraud_and_uniformly_sampled_neighbour(spark):
    points = np.random.default_rng(0).normal(size=(4_020, 3))
    df = vectors(spark, points, [1] * 10 + [0] * 4_010)
    samples = generate_synthetic_frauds(df, class_sizes(df))
    assert_same_rows(
        samples.drop("features"),
        generate_synthetic_frauds(df.repartition(3), (4_010, 10)).drop("features"),
    )

    samples = samples.toPandas()
    assert sorted(samples.sample_no) == list(range(1, 4_001))
    base = points[samples.base_id.to_numpy(int)]
    neighbour = points[samples.neighbour_id.to_numpy(int)]
    gaps = samples.gap.to_numpy()
    assert np.stack(samples.features) == pytest.approx(
        base + gaps[:, None] * (neighbour - base)
    )
    assert np.histogram(gaps, bins=4, range=(0, 1))[0] == pytest.approx(
        [1_000] * 4, rel=0.15
    )
    pair_counts = samples.groupby(["base_id", "neighbour_id"]).size()
    assert len(pair_counts) == 50 and pair_counts.between(45, 120).all()


@pytest.mark.parametrize(
    ("sizes", "balanced"), [((9, 2), (9, 9)), ((9, 1), (9, 1)), ((3, 5), (3, 5))]
)
def test_oversampling_balances_classes_when_possible(spark, sizes, balanced):
    points = np.arange(sum(sizes))[:, None]
    result = oversample(vectors(spark, points, np.repeat([0, 1], sizes)))
    assert (result.real_sizes, class_sizes(result.rows)) == (sizes, balanced)


def test_smote_job_writes_balanced_dataset(spark, awkward_dir, tmp_path):
    samples = smote_oversample(spark, awkward_dir, str(tmp_path)).toPandas()
    neighbours = run_sql(awkward_dir, FRAUD_NEAREST_NEIGHBOURS).to_pandas()
    assert set(samples.base_id + samples.neighbour_id) <= set(
        neighbours.id + neighbours.neighbour_id
    )
    balanced = spark.read.parquet(f"{tmp_path}/v000001/balanced").toPandas()
    assert balanced.id.is_unique and len(balanced) == 300 + len(samples)
    assert balanced.fraud.mean() == 0.5
