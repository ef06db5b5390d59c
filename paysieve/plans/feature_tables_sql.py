"""DuckDB SQL equivalents of the feature table jobs."""

from paysieve.plans.common_sql import (
    BATCH,
    FEATURES,
    FIRST_DELIVERIES,
    PAYMENTS,
    feature_table_sql,
    outlier_fences_sql,
    fill_nulls_sql,
)
from paysieve.schema import MODEL_INPUTS

FIT_FLOW_DICTIONARY = f"""
SELECT flowname, (row_number() OVER (ORDER BY flowname) - 1)::INT AS flow_code
FROM (SELECT DISTINCT flowname FROM {PAYMENTS})
"""

ENCODE_BATCH_FLOWS = f"""
SELECT id, flowname, coalesce(flow_code, -1) AS flow_code
FROM {fill_nulls_sql(BATCH)} LEFT JOIN ({FIT_FLOW_DICTIONARY}) USING (flowname)
"""

FIT_FEATURE_STATISTICS = f"""
WITH p AS {PAYMENTS}, observed(feature, grouped_by, group_value, value) AS (
    SELECT 'amount', 'all', 0, amount FROM p
    UNION ALL SELECT 'sender_age', 'all', 0, sender_age FROM p
    UNION ALL SELECT 'receiver_age', 'all', 0, receiver_age FROM p
    UNION ALL SELECT 'amount', 'sender_age', sender_age, amount FROM p
    UNION ALL SELECT 'amount', 'receiver_age', receiver_age, amount FROM p
    UNION ALL SELECT 'bankfees', 'sender_age', sender_age, bankfees FROM p
    UNION ALL SELECT 'bankfees', 'receiver_age', receiver_age, bankfees FROM p
    UNION ALL SELECT 'sender_age', 'receiver_age', receiver_age, sender_age FROM p
), moments AS (
    SELECT feature, grouped_by, group_value, count(*) AS n, avg(value) AS mean,
        stddev_samp(value) AS std
    FROM observed GROUP BY ALL
)
SELECT moments.*, lower_fence, upper_fence
FROM moments LEFT JOIN {outlier_fences_sql("p")} AS fence
    ON fence.feature = moments.feature AND fence.feature = 'amount' AND grouped_by = 'all'
"""

BUILD_TRAINING_TABLE = f"SELECT * FROM {FEATURES}"

TRANSFORM_NEW_BATCH = f"SELECT * FROM {feature_table_sql(fill_nulls_sql(BATCH), fill_nulls_sql(BATCH), PAYMENTS)}"

FROZEN_FEED_FEATURES = f"""
SELECT * FROM {feature_table_sql(fill_nulls_sql(FIRST_DELIVERIES), PAYMENTS, PAYMENTS, ["id", *MODEL_INPUTS])}
"""
