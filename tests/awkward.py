"""Small edge-case datasets. All accounts, payments and malformed lines are synthetic."""

import random
from datetime import timedelta

from paysieve.schema import STATUS_FAILED, RAW_COLUMNS, STATUS_SUCCEEDED
from paysieve.sources.shards import HEADER
from tests.support import make_payment, parse_utc

BULK_RUN_TIMESTAMP = parse_utc("2025-06-01 00:00:00")
STATUSES = (
    [STATUS_SUCCEEDED] * 6
    + [STATUS_FAILED] * 4
    + [None, STATUS_FAILED + " ", STATUS_FAILED.lower(), ""]
)
FLOWS = ["f1"] * 5 + ["f2", "F1", " f1", "0", None, 'a "b", c', "～", "\U0001f600"]


def make_edge_case_payments(n: int, seed: int = 0, prefix: str = "p") -> list[dict]:
    """Generate payments with nulls, tied timestamps and skew (one sender has a third of the rows)."""
    rng = random.Random(seed)
    accounts = [f"u{i}" for i in range(12)]
    rows = []
    for i in rng.sample(range(n), n):
        offset = timedelta(
            days=rng.randint(-40, 40), microseconds=rng.choice([0, 1, 5_900_000])
        )
        sender_age = rng.choice([None, 19, 40, 66, 67, 80])
        rows.append(
            make_payment(
                f"{prefix}{i:04d}",
                sender_id=rng.choice(accounts + ["payout"] * 6),
                receiver_id=rng.choice(accounts + ["shop"] * 4),
                amount=rng.choice(
                    [None, 0.0, -5.0, 1e6, *[rng.lognormvariate(5, 1)] * 16]
                ),
                status=rng.choice(STATUSES),
                flowname=rng.choice(FLOWS),
                bankfees=0.1 if sender_age == 19 else rng.choice([None, 0.0, 0.0, 2.5]),
                timestamp=BULK_RUN_TIMESTAMP
                + rng.choice([timedelta(0), offset, offset / 7]),
                sender_age=120 + seed if i == 0 else sender_age,
                receiver_age=rng.choice([None, 18, 45, 70]),
                fraud=int(rng.random() < 0.08),
            )
        )
    return rows


def make_edge_case_feed(n: int) -> list[dict]:
    """Generate an unordered feed with late rows, duplicates and corrections, even to sender and time."""
    rng = random.Random(1)
    rows = []
    corrections = make_edge_case_payments(n, seed=6, prefix="live")[: n // 3]
    for i, row in enumerate(
        make_edge_case_payments(n, seed=5, prefix="live") + corrections
    ):
        delay = timedelta(
            seconds=rng.choice([-5, 2, 3600, 90_000]), microseconds=i // n
        )
        rows.append({**row, "received_at": row["timestamp"] + delay})
    rows[0]["flowname"] = "unseen"
    rows += rows[:10]
    rng.shuffle(rows)
    return rows


def make_edge_case_scores(payments: list[dict]) -> list[dict]:
    """Generate scores with ties, nulls, duplicates, an unmatched id and single-class models."""
    rng = random.Random(2)
    rows = [{"id": "stranger", "model": "coarse", "score": 0.9}]
    for row in payments:
        fine_score = min(1.0, rng.random() * 0.8 + 0.3 * row["fraud"])
        scores = {
            "fine": rng.choice([fine_score] * 9 + [None]),
            "coarse": round(fine_score * 4) / 4,
            "flat": 0.5,
        }
        scores["only_fraud" if row["fraud"] else "only_honest"] = rng.random()
        rows += [
            {"id": row["id"], "model": model, "score": score}
            for model, score in scores.items()
        ]
    return rows + rows[:50]


def to_csv_line(row: dict, **overrides: str) -> str:
    """Format a payment as a CSV export line, overriding the given fields with raw text."""
    fields = {name: "" if row[name] is None else str(row[name]) for name in RAW_COLUMNS}
    return ",".join({**fields, **overrides}.values())


def make_edge_case_files() -> dict[str, list[str]]:
    """Return export lines by file name, including malformed lines, duplicates and files to ignore."""
    valid_lines = [
        to_csv_line(row) for row in make_edge_case_payments(60, seed=3, prefix="line")
    ]
    sample = make_payment("sample", status=STATUS_FAILED)
    malformed_lines = [
        "",
        HEADER,
        "junk" * 500,
        to_csv_line(sample) + ",extra",
        to_csv_line(sample, sender_id=""),
        *[to_csv_line(sample, amount=text) for text in ("NaN", " 5", "5 kr", "5d")],
        *[
            to_csv_line(sample, sender_age=text)
            for text in ("4.0", "2147483648", "unknown")
        ],
        to_csv_line(sample, timestamp="2025-02-30 10:00:00+00:00"),
        to_csv_line(sample, timestamp="2025-03-09 24:00:00+00:00"),
        to_csv_line(sample, timestamp="2025-03-09 10:00:00"),
        to_csv_line(sample, timestamp=""),
    ]
    non_utc_line = to_csv_line(
        sample, id="shifted", timestamp="2025-03-01 00:30:00.000001+02:00"
    )
    return {
        "a_nonfraud_0.csv": [
            HEADER,
            *valid_lines[:30],
            *malformed_lines,
            non_utc_line,
            *[to_csv_line(sample)] * 20,
        ],
        "a_nonfraud_1.csv": [
            HEADER.replace("bankfees", "bankfee"),
            *valid_lines[25:45],
        ],
        "a_nonfraud_2.csv": [HEADER],
        "a b+c_fraud.csv": [*valid_lines[40:50], "cut,short"],
        "a_fraud_nonfraud_3.csv": ["", *valid_lines[50:]],
        "_fraud.csv": [HEADER, valid_lines[3], "hidden,junk"],
        "._nonfraud_é 4.csv": [HEADER, *valid_lines[4:14]],
        "_=_fraud.csv": [HEADER, valid_lines[5]],
        "a_nonfraud.csv": [HEADER, valid_lines[0], "stray"],
        "a_fraud.csv.tmp": [HEADER, valid_lines[1]],
        "a_FRAUD.CSV": [HEADER, valid_lines[2]],
    }


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Generate rows for all six input tables."""
    payments = make_edge_case_payments(300)
    new_rows = make_edge_case_payments(80, seed=4, prefix="new")
    new_rows[1]["flowname"], new_rows[75]["flowname"] = "unseen", "also unseen"
    updated_rows = [{**row, "amount": 1.0} for row in payments[:30]]
    return {
        "payments": payments,
        "batch_nonfraud": new_rows[:72] + new_rows[:5] + updated_rows[:20],
        "batch_fraud": new_rows[68:] + new_rows[78:] + updated_rows[15:],
        "payment_feed": make_edge_case_feed(90),
        "payment_scores": make_edge_case_scores(payments),
        "shard_lines": [
            {"file_name": name, "line_no": line_no, "line_text": text}
            for name, lines in make_edge_case_files().items()
            for line_no, text in enumerate(lines, start=1)
        ],
    }
