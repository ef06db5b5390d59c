"""Tests for Student's t-distribution against closed-form solutions."""

import math

import pytest
from pyspark.sql.functions import col, lit

from paysieve.functions.student import two_sided_p_value
from paysieve.operators.profiling import t_tests_by_class
from paysieve.runtime import create_local_table
from tests.support import create_df, make_payment


def compute_p_values(spark, dof, t_values):
    t_values_df = create_local_table(spark, [(t,) for t in t_values], "t double")
    return [
        row[0]
        for row in t_values_df.select(two_sided_p_value(col("t"), lit(dof))).collect()
    ]


@pytest.mark.parametrize(
    ("df", "closed_form", "largest"),
    [
        (1, lambda t: 2 / math.pi * math.atan2(1, t), 1e9),
        (2, lambda t: 2 / (2 + t * t + t * math.sqrt(2 + t * t)), 1e9),
        (10**17, lambda t: math.erfc(t / math.sqrt(2)), 36.0),
    ],
)
def test_p_values_match_closed_forms(spark, df, closed_form, largest):
    t_values = [0.0, 1e-6, -0.5, 1.96, -12.0, largest]
    expected = [closed_form(abs(t)) for t in t_values]
    assert compute_p_values(spark, df, t_values) == pytest.approx(
        expected, rel=1e-9, abs=0
    )


def test_p_value_underflows_to_zero_and_propagates_null(spark):
    assert compute_p_values(spark, 10**6, [37.5, 500.0, None]) == [0.0, 0.0, None]


@pytest.mark.parametrize("labels", [[], [0, 0, 0], [0, 1], [0, 0, 0, 1, 1]])
def test_t_test_returns_null_for_missing_class_or_zero_variance(spark, labels):
    rows = [
        make_payment(str(n), amount=0.1 + label, fraud=label)
        for n, label in enumerate(labels)
    ]
    (result,) = t_tests_by_class(create_df(spark, rows), ["amount"]).collect()
    assert (result.df, result.t_statistic, result.p_value) == (
        len(labels) - 2,
        None,
        None,
    )
