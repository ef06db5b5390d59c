"""DuckDB SQL equivalents of the report jobs."""

from paysieve.plans.common_sql import FEATURES, LABELLED_SCORES
from paysieve.plans.evaluation_sql import BEST_F2_THRESHOLD
from paysieve.schema import RAW_COLUMNS

_RAW_SELECT_LIST = ", ".join(f's."{name}"' for name in RAW_COLUMNS)
_FRAUD_RANK = (
    "row_number() OVER (PARTITION BY model ORDER BY score DESC, id) AS fraud_rank"
)

PREDICTION_REPORT = f"""
SELECT model, {_RAW_SELECT_LIST}, fraud, fraud_predicted, score AS fraud_predicted_proba, {_FRAUD_RANK}
FROM {LABELLED_SCORES} AS s
"""

SUSPECTED_FRAUD_LIST = f"""
SELECT model, id, sender_id, receiver_id, "timestamp", amount, fraud, score, threshold,
    {_FRAUD_RANK}
FROM {LABELLED_SCORES} JOIN ({BEST_F2_THRESHOLD}) USING (model) WHERE score >= threshold
"""

FALSE_PREDICTIONS = f"""
SELECT model, {_RAW_SELECT_LIST}, f.amount AS amount_dev, f.status AS status_dev, f.flowname AS flowname_dev,
    f.bankfees AS bankfees_dev, f.sender_age AS sender_age_dev, f.receiver_age AS receiver_age_dev,
    f.fraud AS fraud_dev,
    f.* EXCLUDE (id, amount, status, flowname, bankfees, sender_age, receiver_age, fraud),
    s.fraud, fraud_predicted
FROM {LABELLED_SCORES} AS s JOIN {FEATURES} AS f ON s.id = f.id WHERE s.fraud != fraud_predicted
"""

SHARED_ERRORS = f"""
SELECT id, fraud, amount, count(*)::INT AS n_models,
    count(*) FILTER (fraud != fraud_predicted)::INT AS n_wrong,
    string_agg(model, ',' ORDER BY model) FILTER (fraud != fraud_predicted) AS wrong_models,
    n_wrong = n_models AS all_wrong
FROM {LABELLED_SCORES} GROUP BY id, fraud, amount HAVING n_wrong >= 2
"""

ERROR_PROFILE = f"""
SELECT model,
    if(s.fraud = fraud_predicted, 't', 'f') || if(fraud_predicted = 1, 'p', 'n') AS outcome,
    count(*) AS n_payments, sum(s.amount) AS total_amount, avg(s.amount) AS mean_amount,
    avg(transaction_time_diff) AS mean_transaction_time_diff,
    avg(seconds_diff_last_failed) AS mean_seconds_diff_last_failed,
    avg(pensionpaid_transaction_days_diff) AS mean_pensionpaid_transaction_days_diff
FROM {LABELLED_SCORES} AS s JOIN {FEATURES} USING (id) GROUP BY ALL
"""
