"""DuckDB SQL equivalents of the streaming jobs' results after all input is processed."""

from paysieve.plans.common_sql import (
    CONFUSION_CELLS,
    FIRST_DELIVERIES,
    IS_FAILURE,
    LABELLED_SCORES,
    PAYMENTS,
    UTC_TIME,
    outlier_fences_sql,
    fill_nulls_sql,
    safe_divide_sql,
    history_features_sql,
)
from paysieve.plans.ingest_sql import SHARD_PAYMENTS

DISTINCT_SHARD_PAYMENTS = f"SELECT DISTINCT * FROM {SHARD_PAYMENTS}"

LATEST_FEED_STATES = """
SELECT * EXCLUDE (received_at), min(received_at) OVER (PARTITION BY id) AS first_received_at,
    received_at AS last_received_at
FROM payment_feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1
"""

FEED_HISTORIES = f"""
SELECT id, transaction_frequency, transaction_time_diff, sender_total_failed_transactions,
    seconds_diff_last_failed
FROM {history_features_sql(FIRST_DELIVERIES)}
"""

HOURLY_OUTLIER_COUNTS = f"""
SELECT date_trunc('hour', {UTC_TIME}) AT TIME ZONE 'UTC' AS hour_start, count(*) AS n_payments,
    count(*) FILTER ({IS_FAILURE}) AS n_failed,
    count(*) FILTER (amount < lower_fence OR amount > upper_fence) AS n_outliers,
    count(*) FILTER (epoch_us(received_at) - epoch_us("timestamp") > 3600000000) AS n_late
FROM {fill_nulls_sql(FIRST_DELIVERIES)} LEFT JOIN {outlier_fences_sql(PAYMENTS)} ON feature = 'amount'
GROUP BY ALL
"""

FLOW_FRAUD_RATES = f"""
SELECT flowname, count(*) AS n_payments, sum(fraud)::BIGINT AS n_fraud,
    avg(fraud) AS flow_fraud_rate, max("timestamp") AS last_payment_at
FROM {PAYMENTS} GROUP BY flowname
"""

DAILY_CONFUSION = f"""
SELECT *, {safe_divide_sql("tp", "tp + fn")} AS sensitivity, {safe_divide_sql("tn", "tn + fp")} AS specificity
FROM (SELECT model, {UTC_TIME}::DATE AS payment_date, {CONFUSION_CELLS}
      FROM {LABELLED_SCORES} GROUP BY ALL)
"""
