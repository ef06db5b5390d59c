"""Tests for secret scanning and linking of credential parts."""

import hashlib
import random
import re
from paysieve.llm.jobs import secret_scan
from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    has_same_rows,
)

# All credentials in this file are fake test values.
FAKE_ACCESS_KEY_ID = "AKIA" + "TEST" * 4
FAKE_SECRET_KEY = "Zx9" + "madeUpKey/" * 3 + "0aB"
FAKE_HEX_TOKEN = "0123456789abcdef" * 2

STRONG_PATTERNS = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)


def test_secret_scan_matches_reference_regex_scan(spark, tmp_path):
    rng = random.Random(3)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        ":",
        "=",
        " = '",
        '"',
        " ",
        "\n",
        "😀",
    ]
    fragments += [
        "abc",
        "abcdefg",
        FAKE_ACCESS_KEY_ID,
        FAKE_ACCESS_KEY_ID[:-1],
        FAKE_HEX_TOKEN,
        FAKE_HEX_TOKEN[:23],
        "token:token:abcdefg",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=40))) for doc_id in range(150)
    ] + make_edge_case_documents()
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    def build_expected_row(doc_id, text):
        spans = sorted(
            (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
            for pattern_index, (kind, pattern, group, min_length) in enumerate(
                STRONG_PATTERNS
            )
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        counts = [
            sum(matched_index == pattern_index for _, matched_index, _ in spans)
            for pattern_index in range(3)
        ]
        return (
            doc_id,
            *counts,
            hashlib.sha256(",".join(span[2] for span in spans).encode()).hexdigest(),
        )

    actual = secret_scan(spark, str(tmp_path)).collect()
    assert has_same_rows(
        [row[:5] for row in actual], [build_expected_row(*row) for row in rows]
    )
    assert all(row.spans.count("assign") == row.n_assign for row in actual)


def test_assignment_span_includes_name_but_min_length_applies_to_value(spark, tmp_path):
    rows = [(1, "😀 token=abcdef password=short")]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    [actual] = secret_scan(spark, str(tmp_path)).collect()
    assert (actual.n_assign, actual.spans) == (1, "assign:2:14")
    assert actual.base_sha256 == hashlib.sha256(b"assign:2:14").hexdigest()
