"""Streaming jobs that maintain running aggregates for service monitoring."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, unix_micros

from paysieve.functions.arithmetic import outside
from paysieve.functions.clock import HOUR, truncate_to_hour, utc_date
from paysieve.functions.payment import is_failure
from paysieve.operators.cleaning import fill_nulls
from paysieve.operators.metrics import confusion_matrix
from paysieve.operators.quantiles import outlier_fences
from paysieve.operators.reports import label_scores
from paysieve.operators.statistics import FENCE_COLUMNS
from paysieve.runtime import new_shared_path, run_concurrently
from paysieve.sources.storage import load_table, publish_once, write_table
from paysieve.sources.tables import read_payments, stream_table
from paysieve.streaming.deliveries import Ledger, accepted_rows
from paysieve.streaming.keyed_table import KeyedTable
from paysieve.streaming.running import for_each_micro_batch, upsert_aggregate

HOURLY_COUNTS_SCHEMA = (
    "hour_start timestamp, n_payments long, n_failed long, n_outliers long, n_late long"
)
LATENESS_THRESHOLD = HOUR


def stream_flow_fraud_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each flow's fraud rate as labelled payments arrive."""
    by_flow = fill_nulls(stream_table(spark, data_dir, "payments")).groupBy("flowname")
    rates_df = by_flow.agg(
        count("*").alias("n_payments"),
        F.sum("fraud").alias("n_fraud"),
        avg("fraud").alias("flow_fraud_rate"),
        F.max("timestamp").alias("last_payment_at"),
    )
    return upsert_aggregate(
        rates_df, ["flowname"], output_dir or new_shared_path(spark), "flow_rates"
    )


def stream_daily_confusion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a daily confusion matrix per screening model to detect stale decision thresholds."""
    scores_df = stream_table(spark, data_dir, "payment_scores")
    labelled_df = label_scores(scores_df, read_payments(spark, data_dir))
    daily_df = confusion_matrix(
        labelled_df, utc_date(col("timestamp")).alias("payment_date")
    ).drop("f1")
    keys = ["model", "payment_date"]
    return upsert_aggregate(
        daily_df, keys, output_dir or new_shared_path(spark), "daily_confusion"
    )


def stream_outlier_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count live payments per hour: total, failed, outliers by the historical fences, and late."""
    output_dir = output_dir or new_shared_path(spark)
    fences = _load_or_fit_fences(spark, data_dir, f"{output_dir}/fences")
    conditions = {
        "n_payments": lit(True),
        "n_failed": is_failure(),
        "n_outliers": outside(col("amount"), *fences),
        "n_late": unix_micros("received_at") - unix_micros("timestamp")
        > LATENESS_THRESHOLD,
    }
    ledger = Ledger(spark, f"{output_dir}/payments")
    hourly_table = KeyedTable(
        spark, f"{output_dir}/hours", ["hour_start"], HOURLY_COUNTS_SCHEMA
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes = ledger.changes(batch_df, batch_id)
        deltas_df = _count_by_hour(changes.accepted, conditions, +1).union(
            _count_by_hour(changes.withdrawn, conditions, -1)
        )
        previous_df = hourly_table.read(before=batch_id).join(
            deltas_df, "hour_start", "left_semi"
        )
        totals_df = (
            previous_df.union(deltas_df)
            .groupBy("hour_start")
            .agg(*[F.sum(name).alias(name) for name in conditions])
        )
        run_concurrently(
            spark,
            lambda: hourly_table.upsert(totals_df, batch_id),
            lambda: ledger.record(changes.accepted, changes.withdrawn, batch_id),
        )

    feed_df = accepted_rows(stream_table(spark, data_dir, "payment_feed"))
    for_each_micro_batch(feed_df, output_dir, process_batch)
    return hourly_table.read().where("n_payments > 0")


def _load_or_fit_fences(
    spark: SparkSession, data_dir: str, fences_dir: str
) -> list[Column]:
    """Fit outlier fences to the history on the first run, then reuse them so counts are comparable."""

    def fit_fences(version_dir: str) -> None:
        history_df = fill_nulls(read_payments(spark, data_dir))
        write_table(outlier_fences(history_df, ["amount"]), f"{version_dir}/amount")

    version_dir = publish_once(spark, fences_dir, fit_fences)
    fence_row = load_table(spark, f"{version_dir}/amount", "fence table").first()
    return [
        lit(fence_row[name] if fence_row else None).cast("double")
        for name in FENCE_COLUMNS
    ]


def _count_by_hour(
    payments: DataFrame, conditions: dict[str, Column], sign: int
) -> DataFrame:
    by_hour = fill_nulls(payments).groupBy(
        truncate_to_hour(col("timestamp")).alias("hour_start")
    )
    return by_hour.agg(
        *[
            (sign * count_if(condition)).alias(name)
            for name, condition in conditions.items()
        ]
    )
