"""Jobs that compute individual feature groups over the payment history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from paysieve.functions.arithmetic import tukey_fences, outside
from paysieve.functions.payment import (
    age_gap,
    calendar_features,
    fee_ratio,
    status_code,
)
from paysieve.operators import statistics
from paysieve.operators.cleaning import fill_nulls
from paysieve.operators.flows import compute_flow_fraud_rates
from paysieve.operators.history import (
    HISTORY_FEATURES,
    HISTORY_INPUTS,
    with_incremental_history,
    with_history,
)
from paysieve.operators.lookup import broadcast_summary
from paysieve.operators.quantiles import approximate_quartiles
from paysieve.runtime import checkpoint_table
from paysieve.schema import LABELLED_COLUMNS, NUMERIC_COLUMNS
from paysieve.sources.tables import read_batch, read_payments


def row_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill numeric nulls and derive each payment's status code, fee ratio and age gap."""
    return fill_nulls(read_payments(spark, data_dir)).select(
        "id",
        *NUMERIC_COLUMNS,
        status_code().alias("status_code"),
        fee_ratio().alias("fee_per_transaction"),
        age_gap().alias("age_diff_sender_receiver"),
    )


def calendar_pension_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive hour, weekday, day and, for pensioners, days since the pension payment date."""
    features = calendar_features()
    return read_payments(spark, data_dir).withColumns(features).select("id", *features)


def global_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag amount outliers and compute global z-scores for amount and ages."""
    payments = fill_nulls(read_payments(spark, data_dir))
    scored = statistics.with_global_zscores(
        payments, statistics.fit_statistics(payments)
    )
    return _select_id_and_new_columns(scored)


def group_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores for amount, fee and sender age, grouped by sender or receiver age."""
    payments = fill_nulls(read_payments(spark, data_dir))
    scored = statistics.with_group_zscores(payments, statistics.fit_moments(payments))
    return _select_id_and_new_columns(scored)


def approx_outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag amount outliers using Tukey fences from approximate quartiles, saving one scan."""
    amounts = fill_nulls(read_payments(spark, data_dir)).select("id", "amount")
    quartiles = amounts.agg(*approximate_quartiles("amount")).first()
    q1, q3 = (lit(quartiles[name]).cast("double") for name in ("q1", "q3"))
    is_outlier = outside(col("amount"), *tukey_fences(q1, q3).values())
    return amounts.withColumns(
        {"q1": q1, "q3": q3, "amount_outlier": is_outlier.cast("int")}
    )


def flow_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each payment to its flow's payment count and fraud rate."""
    payments = fill_nulls(read_payments(spark, data_dir))
    enriched = payments.join(
        broadcast_summary(compute_flow_fraud_rates(payments)), "flowname"
    )
    return enriched.select("id", "flowname", "flow_payments", "flow_fraud_rate")


def pair_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute payment frequency and time since the previous payment per sender-receiver pair."""
    return with_history(read_payments(spark, data_dir)).select(
        "id",
        "sender_id",
        "receiver_id",
        "transaction_frequency",
        "transaction_time_diff",
    )


def running_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running count of failed payments per sender, including the current row."""
    history = with_history(read_payments(spark, data_dir))
    return history.select("id", "sender_id", "sender_total_failed_transactions")


def seconds_since_last_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seconds between each payment and its sender's previous failed payment."""
    history = with_history(read_payments(spark, data_dir))
    return history.select(
        "id", "last_failed_at", "elapsed_seconds", "seconds_diff_last_failed"
    )


def incremental_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute history features for the batch's new payments, accounting for stored payments."""
    history = read_payments(spark, data_dir)
    new_rows = (
        read_batch(spark, data_dir)
        .select(*HISTORY_INPUTS)
        .join(history, "id", "left_anti")
    )
    return with_incremental_history(history, checkpoint_table(new_rows)).select(
        "id", *HISTORY_FEATURES
    )


def _select_id_and_new_columns(payments: DataFrame) -> DataFrame:
    return payments.select(
        "id", *[c for c in payments.columns if c not in LABELLED_COLUMNS]
    )
