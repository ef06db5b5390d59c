"""Tests for the cost of binning a large oversampled dataset, using synthetic vectors."""

from paysieve.models import binning
from paysieve.operators import oversampling
from tests.support import vectors
from tests.test_classifiers import make_noisy_dataset


def test_bin_edge_sampling_generates_only_sampled_synthetic_rows(spark, monkeypatch):
    monkeypatch.setattr(oversampling, "MAX_LAID_OUT_ROWS", 100)
    oversampled_df = oversampling.oversample(
        vectors(spark, *make_noisy_dataset(200, seed=1))
    ).rows
    plans = []
    original_to_arrow = type(oversampled_df).toArrow

    def to_arrow_spy(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_to_arrow(df)

    monkeypatch.setattr(type(oversampled_df), "toArrow", to_arrow_spy)
    sample = binning._sample_for_bin_edges(oversampled_df, 0.1, 4)
    plan_lines = plans[-1].splitlines()
    (range_index,) = [i for i, line in enumerate(plan_lines) if "Range (" in line]
    assert (
        "xxhash64(concat(synthetic-" in plan_lines[range_index - 1]
        and "zip_with" not in plans[-1]
    )
    assert (
        set()
        < set(map(tuple, sample))
        < {tuple(row.features) for row in oversampled_df.collect()}
    )
