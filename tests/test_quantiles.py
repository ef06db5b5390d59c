"""Tests for exact and approximate quantiles."""

import numpy as np
import pytest

from paysieve.operators import quantiles
from paysieve.plans.exploration import approx_class_quartiles
from paysieve.plans.features import approx_outlier_flags
from paysieve.runtime import create_local_table
from paysieve.sources.tables import read_payments
from tests.support import get_shared_tables_dir

PROBABILITIES = {
    "least": 0.0,
    "rare": 0.0001,
    "q1": 0.25,
    "median": 0.5,
    "top": 0.999,
    "most": 1.0,
}


@pytest.mark.parametrize("max_bracket_rows", [quantiles.MAX_BRACKET_ROWS, 5])
def test_exact_quantiles_match_numpy(spark, monkeypatch, max_bracket_rows):
    monkeypatch.setattr(quantiles, "MAX_BRACKET_ROWS", max_bracket_rows)
    rng = np.random.default_rng(0)
    groups = {
        "long tail": rng.lognormal(5, 3, 60_000),
        "mostly zero": rng.normal(size=20_000) * (rng.random(20_000) < 0.3),
        "two halves": np.repeat([1.0, 3.0], 5_000),
        "constant": np.full(50, 0.1),
        **{f"{n} rows": rng.normal(size=n) for n in (1, 2, 3, 6, 999, 1_001)},
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    df = create_local_table(spark, rows, "name string, value double")
    result = quantiles.exact_quantiles(df, ["name"], PROBABILITIES).collect()
    assert {row.name for row in result} == set(groups)
    for name, *actual in result:
        assert actual == pytest.approx(
            np.quantile(groups[name], list(PROBABILITIES.values())), rel=1e-12
        )


def assert_close_in_rank(values, estimate, p):
    assert (values < estimate).sum() <= (p + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (p - 0.001) * len(values) - 1


def test_approximate_class_quartiles_are_within_rank_tolerance(spark):
    data_dir = get_shared_tables_dir("sf0.01")
    payments = read_payments(spark, data_dir).na.fill(0).toPandas()
    summary = approx_class_quartiles(spark, data_dir).collect()
    assert len(summary) == 8
    for row in summary:
        values = payments.loc[payments.fraud == row.fraud, row.feature]
        assert (row.n, row.minimum, row.maximum) == (
            len(values),
            values.min(),
            values.max(),
        )
        for name, p in quantiles.QUARTILES.items():
            assert_close_in_rank(values, row[name], p)


def test_approximate_outlier_flags_match_iqr_bounds(spark, awkward_dir):
    flags = approx_outlier_flags(spark, awkward_dir).toPandas()
    (q1,), (q3,) = flags.q1.unique(), flags.q3.unique()
    assert_close_in_rank(flags.amount, q1, 0.25)
    assert_close_in_rank(flags.amount, q3, 0.75)
    within_bounds = flags.amount.between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
    assert (flags.amount_outlier == ~within_bounds).all()
