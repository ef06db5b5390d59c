"""Tests for physical plan properties that affect job scalability."""

import re

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from paysieve.cli import discover_jobs
from paysieve.operators import history, lookup, skew
from paysieve.operators.cleaning import drop_duplicate_rows, fill_nulls, upsert_labelled
from paysieve.operators.features import build_feature_table
from paysieve.operators.reports import ranked_report
from paysieve.sources.tables import (
    read_batch,
    read_labelled_scores,
    read_payments,
    stream_table,
)
from tests.support import write_table_file, create_df, make_payment, settings, parse_utc


@pytest.fixture
def explain(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan, with auto-broadcast disabled."""

    def get_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 999,
        },
    ):
        yield get_plan


def test_feature_table_shuffles_payments_once_without_python_udfs(
    spark, awkward_dir, explain
):
    plan = explain(build_feature_table(fill_nulls(read_payments(spark, awkward_dir))))
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((\w+)#\d+, (\w+)", plan)
    assert shuffle_keys == [("sender_id", "_slice")]
    assert not re.search("Python|Cartesian|NestedLoop|SortMergeJoin", plan)


def test_stratified_folds_avoid_shuffle_and_prune_columns(spark, awkward_dir, explain):
    plan = explain(discover_jobs()["stratified_folds"](spark, awkward_dir))
    assert "Exchange" not in plan
    assert "ReadSchema: struct<id:string,fraud:int>" in plan


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        ("fraud_to_older_receivers", "EqualTo(fraud,1)"),
        ("fraud_party_failures", "EqualNullSafe(status,PaymentFailedV0)"),
        ("confusion_metrics", "IsNotNull(score)"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, awkward_dir, explain, job, pushed):
    assert pushed in explain(discover_jobs()[job](spark, awkward_dir))


@pytest.mark.parametrize("side", [lookup.broadcast_if_small, lookup.broadcast_summary])
def test_table_is_broadcast_only_below_size_limit(spark, explain, monkeypatch, side):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 5_000)
    for text_length, expect_broadcast in ((10, True), (1_000, False)):
        lookup_df = spark.range(20).selectExpr(
            "id", f"repeat('x', {text_length}) AS text"
        )
        plan = explain(spark.range(99).join(side(lookup_df), "id"))
        assert ("BroadcastHashJoin" in plan) == expect_broadcast


def test_small_batch_upsert_does_not_shuffle_wide_history_rows(
    spark, awkward_dir, explain
):
    history_df = read_payments(spark, awkward_dir).withColumn(
        "merge_action", lit("kept")
    )
    plan = explain(upsert_labelled(history_df, read_batch(spark, awkward_dir)))
    wide_scan, id_scan = [
        line for line in plan.splitlines() if "payments.parquet" in line
    ]
    assert "Exchange hash" not in plan[: plan.index(wide_scan)]
    assert id_scan.endswith("ReadSchema: struct<id:string>")


def test_report_is_ranked_and_sorted_in_one_shuffle(
    spark, awkward_dir, tiny_slices, explain
):
    report = ranked_report(read_labelled_scores(spark, awkward_dir))
    assert "rangepartitioning" not in explain(report)
    rows = report.select("model", "fraud_rank", spark_partition_id()).collect()
    assert rows == sorted(rows) and len({row[2] for row in rows}) > 8


def test_skewed_sender_history_is_distributed_without_broadcast_or_aqe(
    spark, monkeypatch
):
    join_results = []

    def spy_lookup_join(*args):
        join_results.append(skew.lookup_join(*args))
        return join_results[-1]

    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(history, "lookup_join", spy_lookup_join)
    history_df = create_df(spark, [make_payment(f"old{n}") for n in range(3_000)])
    new_df = create_df(
        spark, [make_payment("new", timestamp=parse_utc("2025-06-01 00:00:00"))]
    )
    conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, conf):
        assert (
            history.with_incremental_history(history_df, new_df)
            .first()
            .transaction_frequency
            == 3_000
        )
        partition_counts = (
            join_results[0].groupBy(spark_partition_id()).count().collect()
        )
    assert max(row["count"] for row in partition_counts) < 1_000


def test_stream_is_partially_deduplicated_before_shuffle(spark, tmp_path):
    write_table_file(
        tmp_path, "payments", [make_payment("flood")] * 20_000 + [make_payment("other")]
    )
    deduped_df = drop_duplicate_rows(stream_table(spark, str(tmp_path), "payments"))
    writer = deduped_df.writeStream.format("noop").option(
        "checkpointLocation", f"{tmp_path}/state"
    )
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert (
        state.numRowsTotal == 2 and state.customMetrics["numDroppedDuplicateRows"] < 5
    )
