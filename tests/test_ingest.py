"""Tests for CSV ingestion, CSV output and the stored payment history."""

import pytest
from paysieve.plans.reports import prediction_report
from paysieve.schema import SchemaError
from paysieve.sources import shards
from paysieve.sources.tables import read_payments
from tests.awkward import to_csv_line
from tests.support import (
    assert_same_rows,
    create_df,
    make_payment,
    read_csv_files,
)


def test_reads_crlf_line_endings_and_preserves_nulls_when_fill_disabled(
    spark, tmp_path
):
    row = make_payment("a", bankfees=None, status=None, fraud=1)
    (tmp_path / "x_fraud.csv").write_bytes(
        f"{shards.HEADER}\r\n{to_csv_line(row)}\r\n".encode()
    )
    payments = shards.to_labelled_payments(
        shards.read_shards(spark, str(tmp_path)), fill=False
    )
    assert_same_rows(payments, create_df(spark, [row]))


def test_report_preserves_rank_order_across_part_files(
    spark, awkward_dir, tiny_slices, tmp_path
):
    prediction_report(spark, awkward_dir, str(tmp_path))
    partition_dir = tmp_path / "v000001" / "ranked_report" / "model=coarse"
    assert len(list(partition_dir.glob("part-*"))) > 1
    assert read_csv_files(partition_dir).fraud_rank.tolist() == list(range(1, 301))


def test_schema_validation_reports_all_errors(spark, tmp_path):
    invalid_df = create_df(spark, [make_payment("a")]).selectExpr(
        "* EXCEPT (amount, fraud)", "string(amount) AS amount"
    )
    invalid_df.write.parquet(f"{tmp_path}/payments.parquet")
    with pytest.raises(
        SchemaError, match="amount should be double but is string; fraud .* missing"
    ):
        read_payments(spark, str(tmp_path))
