"""DuckDB SQL equivalents of the individual feature group jobs."""

from paysieve.plans.common_sql import (
    BATCH,
    FEATURES,
    IS_FAILURE,
    PAYMENTS,
    calendar_features_sql,
    history_features_sql,
)

ROW_FEATURES = f"""
SELECT id, amount, bankfees, sender_age, receiver_age, status AS status_code, fee_per_transaction,
    age_diff_sender_receiver
FROM {FEATURES}
"""

CALENDAR_PENSION_FEATURES = f"""
SELECT id, "hour", weekday, "day", is_pension, pension_pay_day, pensionpaid_transaction_days_diff
FROM {calendar_features_sql("payments")}
"""

GLOBAL_ZSCORES = f"""
SELECT id, amount_outlier, amount_zscore, sender_age_zscore, receiver_age_zscore FROM {FEATURES}
"""

GROUP_ZSCORES = f"""
SELECT id, amount_zscore_sender_age, amount_zscore_receiver_age, bankfees_zscore_sender_age,
    bankfees_zscore_receiver_age, sender_age_zscore_receiver_age
FROM {FEATURES}
"""

FLOW_FRAUD_RATE = f"""
SELECT id, flowname, count(*) OVER flow AS flow_payments, avg(fraud) OVER flow AS flow_fraud_rate
FROM {PAYMENTS} WINDOW flow AS (PARTITION BY flowname)
"""

PAIR_HISTORY = f"""
SELECT id, sender_id, receiver_id, transaction_frequency, transaction_time_diff
FROM {history_features_sql("payments")}
"""

RUNNING_FAILURES = f"""
SELECT id, sender_id, sender_total_failed_transactions FROM {history_features_sql("payments")}
"""

SECONDS_SINCE_LAST_FAILURE = f"""
WITH failures AS (SELECT DISTINCT sender_id, "timestamp" FROM payments WHERE {IS_FAILURE})
SELECT id, failures."timestamp" AS last_failed_at,
    coalesce((epoch_us(payments."timestamp") - epoch_us(last_failed_at)) // 1000000, 0)
        AS elapsed_seconds,
    elapsed_seconds % 86400 AS seconds_diff_last_failed
FROM payments ASOF LEFT JOIN failures
    ON payments.sender_id = failures.sender_id AND payments."timestamp" > failures."timestamp"
"""

INCREMENTAL_HISTORY_FEATURES = f"""
WITH everything AS (
    SELECT *, false AS is_new FROM payments
    UNION ALL SELECT *, true FROM {BATCH} WHERE id NOT IN (SELECT id FROM payments)
)
SELECT id, transaction_frequency, transaction_time_diff, sender_total_failed_transactions,
    seconds_diff_last_failed
FROM {history_features_sql("everything")} WHERE is_new
"""
