"""Tests for streaming query restarts and the sink table they maintain."""

import pytest
from paysieve.streaming import results_sql
from paysieve.streaming.arrivals import stream_feed_upsert, stream_shard_ingest
from paysieve.streaming.monitors import (
    stream_daily_confusion,
    stream_flow_fraud_rates,
    stream_outlier_counts,
)
from tests.awkward import make_edge_case_tables
from tests.support import assert_same_rows, write_table_file, run_sql


def test_shard_ingest_deduplicates_across_runs_and_quarantines_malformed_lines(
    spark, tmp_path
):
    lines = make_edge_case_tables()["shard_lines"]
    output_dir = f"{tmp_path}/out"
    for batch in (lines[::2], lines[1::2]):
        write_table_file(tmp_path, "shard_lines", batch)
        ingested_df = stream_shard_ingest(spark, str(tmp_path), output_dir)
    assert_same_rows(
        ingested_df, run_sql(tmp_path, results_sql.DISTINCT_SHARD_PAYMENTS)
    )
    quarantine = spark.read.parquet(f"{output_dir}/quarantine").toPandas()
    assert quarantine[quarantine.line_text == "cut,short"].file_name.tolist() == [
        "a b+c_fraud.csv"
    ]
    assert "stray" not in set(quarantine.line_text)
