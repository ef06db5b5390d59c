"""Test profiling and error report jobs against hand-calculated results for six synthetic payments."""

import math
from statistics import NormalDist

import pytest

from paysieve.cli import discover_jobs
from paysieve.schema import STATUS_FAILED
from tests.support import write_table_file, make_payment, parse_utc

# With nulls filled with 0, the amounts are 0, 10, 20, 30, 40 and 200, giving IQR outlier bounds of -25 and 75.
PAYMENTS = [
    make_payment(
        "a",
        amount=10.0,
        timestamp=parse_utc("2025-05-12 09:59:00"),
        status=STATUS_FAILED,
        bankfees=None,
    ),
    make_payment(
        "b",
        amount=20.0,
        timestamp=parse_utc("2025-05-12 09:59:30"),
        status=STATUS_FAILED,
        bankfees=1.0,
    ),
    make_payment(
        "c", amount=40.0, timestamp=parse_utc("2025-05-12 10:00:00.5"), fraud=1
    ),
    make_payment(
        "d",
        amount=None,
        timestamp=parse_utc("2025-05-12 22:00:00"),
        fraud=1,
        sender_id="B",
    ),
    make_payment(
        "e", amount=30.0, sender_id="C", sender_age=None, status=None, bankfees=1.0
    ),
    make_payment("f", amount=200.0, sender_id="D", status=STATUS_FAILED, bankfees=2.0),
]
SCORES = {
    "m1": {"a": 0.9, "b": 0.5, "c": 0.8, "d": 0.1, "e": 0.2, "f": 0.7},
    "m2": {"a": 0.6, "c": 0.4, "d": 0.2, "f": None},
    "m3": {"a": 0.1},
}


@pytest.fixture(scope="module")
def rows_of(spark, tmp_path_factory):
    """Return a function that runs a job and collects the rows matching a condition as sorted tuples."""
    data_dir = tmp_path_factory.mktemp("worked")
    score_rows = [
        {"id": pid, "model": m, "score": s}
        for m, scores in SCORES.items()
        for pid, s in scores.items()
    ]
    write_table_file(data_dir, "payments", PAYMENTS)
    write_table_file(data_dir, "payment_scores", score_rows + score_rows[:1])
    write_table_file(
        data_dir,
        "batch_nonfraud",
        [make_payment("x", amount=60.0), make_payment("y", amount=1.0)],
    )
    write_table_file(data_dir, "batch_fraud", [make_payment("y", amount=100.0)])

    def run_job(job_name: str, condition: str = "true") -> list[tuple]:
        rows = (
            discover_jobs()[job_name](spark, str(data_dir))
            .where(condition)
            .toArrow()
            .to_pylist()
        )
        return sorted(tuple(row.values()) for row in rows)

    return run_job


def approx_rows(*rows: tuple) -> list:
    return [pytest.approx(row) for row in rows]


def test_null_profile(rows_of):
    assert rows_of("null_profile", "null_count > 0") == [
        ("amount", "double", 1, 5, 0),
        ("bankfees", "double", 1, 5, 1),
        ("sender_age", "int", 1, 5, 0),
        ("status", "string", 1, 5, 0),
    ]


def test_box_stats(rows_of):
    assert rows_of("box_stats", "feature = 'amount'") == [
        (0, "amount", 4, 10, 17.5, 25, 72.5, 72.5, 0, 1),
        (1, "amount", 2, 0, 10, 20, 30, 40, 0, 0),
    ]


def test_outlier_rate_by_class(rows_of):
    expected = [("amount", 0, 4, 1, 25), ("amount", 1, 2, 0, 0)]
    assert rows_of("outlier_rate_by_class", "feature = 'amount'") == expected


def test_correlation_by_class(rows_of):
    actual = rows_of(
        "correlation_by_class", "feature_a = 'amount' AND feature_b = 'bankfees'"
    )
    expected_nonfraud_corr = (55 + 135) / math.sqrt(
        2 * (55**2 + 45**2 + 35**2 + 135**2)
    )
    assert [row[-1] for row in actual] == [pytest.approx(expected_nonfraud_corr), None]


def test_category_fraud_counts(rows_of):
    assert rows_of("category_fraud_counts") == [
        ("flowname", "f1", 6, 2, 1),
        ("status", "0", 1, 0, 3),
        ("status", "PaymentFailedV0", 3, 0, 1),
        ("status", "PaymentSucceededV0", 2, 2, 2),
    ]


def test_pair_counts(rows_of):
    assert rows_of("pair_counts", "sender_id IN ('A', 'C')") == [
        (0, "A", 40, "X", 30, 10, 2),
        (0, "C", 0, "X", 30, -30, 1),
        (1, "A", 40, "X", 30, 10, 1),
    ]


def test_fraud_time_histogram(rows_of):
    assert rows_of("fraud_time_histogram", "n_fraud > 0") == approx_rows(
        ("hour", 0, 10, 10.5, 1),
        ("hour", 23, 21.5, 22, 1),
        ("weekday", 3, -1 / 14, 1 / 14, 2),
    )


def test_fraud_time_density(rows_of):
    bandwidth = math.sqrt(72) * 2**-0.2
    density = (
        NormalDist(10, bandwidth).pdf(10) + NormalDist(22, bandwidth).pdf(10)
    ) / 2
    assert rows_of("fraud_time_density", "point_no IN (0, 199)") == approx_rows(
        ("hour", 0, 10, bandwidth, density), ("hour", 199, 22, bandwidth, density)
    )


def test_failure_streaks(rows_of):
    failure_timestamps = PAYMENTS[0]["timestamp"], PAYMENTS[1]["timestamp"]
    assert rows_of("failure_streaks") == [
        ("A", "a", *failure_timestamps, 2, "c", 1, 30.5)
    ]


def test_batch_drift_report(rows_of):
    pooled_variance = (28_000 + 800) / 6
    t_statistic = (50 - 80) / math.sqrt(pooled_variance * (1 / 6 + 1 / 2))
    expected = approx_rows(("amount", 50, 80, t_statistic, 100 / 6, 50))
    assert rows_of("batch_drift_report", "feature = 'amount'") == expected


def test_classification_report(rows_of):
    assert rows_of("classification_report", "model = 'm1'") == approx_rows(
        ("m1", "0", 2 / 3, 1 / 2, 4 / 7, 4, 1 / 2),
        ("m1", "1", 1 / 3, 1 / 2, 2 / 5, 2, 1 / 2),
        ("m1", "macro avg", 1 / 2, 1 / 2, 17 / 35, 6, 1 / 2),
        ("m1", "weighted avg", 5 / 9, 1 / 2, 18 / 35, 6, 1 / 2),
    )


def test_shared_errors(rows_of):
    expected = [("a", 0, 10, 3, 2, "m1,m2", False), ("d", 1, 0, 2, 2, "m1,m2", True)]
    assert rows_of("shared_errors") == expected


def test_error_profile(rows_of):
    assert rows_of("error_profile", "model = 'm1'") == [
        ("m1", "fn", 1, 0, 0, 0, 0, 0),
        ("m1", "fp", 2, 210, 105, 0, 0, 0),
        ("m1", "tn", 2, 50, 25, 15, 15, 0),
        ("m1", "tp", 1, 40, 40, 30.5, 30, 0),
    ]
