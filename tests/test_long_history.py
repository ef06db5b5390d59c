"""Tests for sort partitioning of large histories, using synthetic payments."""

from paysieve.operators import ordered
from paysieve.operators.history import with_history


def test_large_history_uses_more_sort_partitions_without_changing_features(
    spark, monkeypatch
):
    payments = spark.range(600).selectExpr(
        "string(id) AS id",
        "string(id % 90) AS sender_id",
        "string(id % 4) AS receiver_id",
        "if(id % 7 = 0, 'PaymentFailedV0', 'PaymentSucceededV0') AS status",
        "timestamp_seconds(id % 200) AS timestamp",
    )
    expected = sorted(with_history(payments).collect())
    monkeypatch.setattr(ordered, "SORTED_PARTITION_ROWS", 30)
    actual_df = with_history(payments)
    assert actual_df.rdd.getNumPartitions() == 20
    assert sorted(actual_df.collect()) == expected
