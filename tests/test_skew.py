"""Tests that salted joins return the same rows as unsalted joins."""

import pytest

from paysieve.operators import lookup
from paysieve.operators.skew import lookup_join
from tests.support import assert_same_rows


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, monkeypatch, how):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", -1)
    skewed_key_expr = "get(array(0L, 0L, -1L, NULL, id % 70), int(id % 5)) AS key"
    skewed_df = spark.range(5_000).selectExpr("id", skewed_key_expr)
    lookup_df = spark.range(50).selectExpr("id AS key", "id * id AS value")
    assert_same_rows(
        lookup_join(skewed_df, lookup_df, ["key"], ["id"], how),
        skewed_df.join(lookup_df, "key", how),
    )
