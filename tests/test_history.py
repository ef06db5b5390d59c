"""Tests for sender history features against a brute-force reference implementation."""

from datetime import timedelta

import pytest

from paysieve.operators.history import (
    HISTORY_FEATURES,
    with_incremental_history,
    with_history,
)
from paysieve.schema import STATUS_FAILED
from tests.awkward import BULK_RUN_TIMESTAMP, make_edge_case_payments
from tests.support import create_df, make_payment


def brute_force_history_features(payments: list[dict]) -> dict[str, tuple]:
    result = {}
    for payment in payments:
        current_ts = payment["timestamp"]
        sender_history = [
            other
            for other in payments
            if other["sender_id"] == payment["sender_id"]
            and (other["timestamp"], other["id"]) <= (current_ts, payment["id"])
        ]
        prior_pair_times = [
            p["timestamp"]
            for p in sender_history
            if p["receiver_id"] == payment["receiver_id"] and p is not payment
        ]
        failure_times = [
            p["timestamp"] for p in sender_history if p["status"] == STATUS_FAILED
        ]
        result[payment["id"]] = (
            len(prior_pair_times),
            (current_ts - max(prior_pair_times, default=current_ts)).total_seconds(),
            len(failure_times),
            (
                current_ts
                - max(
                    (ts for ts in failure_times if ts < current_ts), default=current_ts
                )
            ).seconds,
        )
    return result


def collect_features_by_id(df) -> dict[str, tuple]:
    return {row[0]: row[1:] for row in df.select("id", *HISTORY_FEATURES).collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_sliced_history_matches_brute_force(spark, tiny_slices, seed):
    payments = make_edge_case_payments(400, seed)
    assert collect_features_by_id(
        with_history(create_df(spark, payments))
    ) == brute_force_history_features(payments)


def test_time_since_last_failure_ignores_failures_with_same_timestamp(
    spark, tiny_slices
):
    payments = [
        make_payment(f"run{n:03d}", status=STATUS_FAILED, timestamp=BULK_RUN_TIMESTAMP)
        for n in range(200)
    ]
    payments.append(
        make_payment(
            "before",
            status=STATUS_FAILED,
            timestamp=BULK_RUN_TIMESTAMP - timedelta(seconds=7),
        )
    )
    payments.append(
        make_payment(
            "after", timestamp=BULK_RUN_TIMESTAMP + timedelta(days=1, seconds=5.9)
        )
    )
    result = collect_features_by_id(with_history(create_df(spark, payments)))
    assert result == brute_force_history_features(payments)
    assert result["run199"] == (200, 0.0, 201, 7)
    assert result["after"] == (201, 86_405.9, 201, 5)


def test_incremental_history_matches_full_recompute(spark, tiny_slices):
    history_rows = make_edge_case_payments(300, seed=7)
    new_rows = [
        row
        for row in make_edge_case_payments(100, seed=8, prefix="p0")
        if row["timestamp"] >= BULK_RUN_TIMESTAMP
    ]
    expected = brute_force_history_features(history_rows + new_rows)
    actual = collect_features_by_id(
        with_incremental_history(
            create_df(spark, history_rows), create_df(spark, new_rows)
        )
    )
    assert actual == {row["id"]: expected[row["id"]] for row in new_rows}
