"""DuckDB SQL reference implementations of the profiling jobs."""

from paysieve.plans.common_sql import (
    BATCH,
    FEATURES,
    IS_FAILURE,
    PAYMENTS,
    outlier_fences_sql,
    fill_nulls_sql,
    melt_sql,
    calendar_features_sql,
)
from paysieve.plans.exploration import BOX_PLOT_COLUMNS
from paysieve.schema import LABELLED_SCHEMA, MODEL_INPUTS

_IS_OUTLIER = "(value < lower_fence OR value > upper_fence)"
_FRAUD_TIMES = melt_sql(
    calendar_features_sql("(SELECT * FROM payments WHERE fraud = 1)"),
    ["hour", "weekday"],
)


def _t_tests(values: str, in_first_sample: str) -> str:
    """Build a per-feature t-test subquery with sample sizes (n1, n2), means (m1, m2) and t-statistic."""
    return f"""(
        SELECT *,
            (m1 - m2) / nullif(sqrt((n1 * v1 + n2 * v2) / (n1 + n2 - 2) * (1 / n1 + 1 / n2)), 0)
                AS t_statistic
        FROM (SELECT feature, count(a) AS n1, avg(a) AS m1, var_pop(a) AS v1,
                     count(b) AS n2, avg(b) AS m2, var_pop(b) AS v2
              FROM (SELECT feature, if({in_first_sample}, value, NULL) AS a,
                           if({in_first_sample}, NULL, value) AS b
                    FROM {values})
              GROUP BY feature)
    )"""


NULL_PROFILE = " UNION ALL ".join(f"""
    SELECT '{field.name}' AS column_name, '{field.dataType.simpleString()}' AS data_type,
        count(*) FILTER ("{field.name}" IS NULL) AS null_count,
        count("{field.name}") AS non_null_count,
        count(*) FILTER ("{field.name}" IS NULL AND {IS_FAILURE}) AS nulls_on_failed
    FROM payments""" for field in LABELLED_SCHEMA)

CLASS_BALANCE = """
SELECT count(*) AS n_payments, count(*) FILTER (fraud = 1) AS n_fraud,
    count(*) FILTER (fraud = 0) AS n_nonfraud, 100 * avg(fraud) AS fraud_percent
FROM payments
"""

DESCRIBE_BY_CLASS = f"""
SELECT fraud, feature, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS std,
    min(value) AS minimum, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3, max(value) AS maximum
FROM {melt_sql(PAYMENTS)} GROUP BY ALL
"""

# DuckDB has no t-distribution function, so this query omits the p-value.
CLASS_T_STATISTICS = " UNION ALL ".join(
    f"""
    SELECT '{null_rule}' AS null_rule, feature, n1 AS n_nonfraud, n2 AS n_fraud, n1 + n2 - 2 AS df,
        t_statistic
    FROM {_t_tests(melt_sql(table), "fraud = 0")}"""
    for null_rule, table in (
        ("filled", PAYMENTS),
        ("dropped", "(SELECT * FROM payments WHERE COLUMNS(*) IS NOT NULL)"),
    )
)

IQR_OUTLIER_ROWS = f"""
SELECT feature, id, fraud, value AS feature_value, lower_fence, upper_fence
FROM {melt_sql(PAYMENTS)} JOIN {outlier_fences_sql(PAYMENTS)} USING (feature) WHERE {_IS_OUTLIER}
"""

OUTLIER_RATE_BY_CLASS = f"""
SELECT feature, fraud, count(*) AS n, count(*) FILTER ({_IS_OUTLIER}) AS n_outliers,
    100 * n_outliers / n AS outlier_percent
FROM {melt_sql(PAYMENTS)} JOIN {outlier_fences_sql(PAYMENTS)} USING (feature) GROUP BY feature, fraud
"""

CORRELATION_BY_CLASS = f"""
SELECT fraud, a.feature AS feature_a, b.feature AS feature_b,
    CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
         THEN corr(a.value, b.value) END AS correlation
FROM {melt_sql(PAYMENTS)} AS a JOIN {melt_sql(PAYMENTS)} AS b USING (id, fraud) GROUP BY ALL
"""

CATEGORY_FRAUD_COUNTS = f"""
SELECT column_name, category, count(*) AS n_payments, sum(fraud)::BIGINT AS n_fraud,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) AS frequency_rank
FROM (SELECT fraud, unnest(['status', 'flowname']) AS column_name,
             unnest([status, flowname]) AS category
      FROM {PAYMENTS})
GROUP BY column_name, category
"""

PAIR_COUNTS = f"""
SELECT fraud, sender_id, sender_age, receiver_id, receiver_age,
    sender_age - receiver_age AS age_diff_sender_receiver, count(*) AS n_payments
FROM {PAYMENTS} GROUP BY ALL
"""

BOX_STATS = f"""
WITH points AS {melt_sql(FEATURES, BOX_PLOT_COLUMNS)}, boxes AS (
    SELECT fraud, feature, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
        quantile_cont(value, 0.75) AS q3, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM points GROUP BY fraud, feature
)
SELECT fraud, feature, count(*) AS n, least(min(value) FILTER (value >= low), q1) AS whisker_low,
    q1, median, q3, greatest(max(value) FILTER (value <= high), q3) AS whisker_high,
    count(*) FILTER (value < low) AS n_below, count(*) FILTER (value > high) AS n_above
FROM points JOIN boxes USING (fraud, feature) GROUP BY fraud, feature, q1, median, q3
"""

FRAUD_TIME_HISTOGRAM = f"""
WITH times AS {_FRAUD_TIMES}, spans AS (
    SELECT feature, if(feature = 'hour', 24, 7) AS k,
        min(value) - if(min(value) = max(value), 0.5, 0) AS lo,
        max(value) + if(min(value) = max(value), 0.5, 0) AS hi
    FROM times GROUP BY feature
), bins AS (SELECT *, unnest(range(k))::INT AS bin_no FROM spans)
SELECT feature, bin_no, lo + (hi - lo) * bin_no / k AS bin_start,
    lo + (hi - lo) * (bin_no + 1) / k AS bin_end,
    count(*) FILTER (least(floor((value - lo) * k / (hi - lo)), k - 1) = bin_no) AS n_fraud
FROM bins JOIN times USING (feature) GROUP BY ALL
"""

FRAUD_TIME_DENSITY = f"""
WITH times AS {_FRAUD_TIMES}, spans AS (
    SELECT feature, min(value) AS lo, max(value) AS hi,
        stddev_samp(value) * pow(count(*), -0.2) AS bandwidth
    FROM times GROUP BY feature HAVING lo < hi
), grid AS (
    SELECT *, lo + (hi - lo) * point_no / 199 AS x
    FROM (SELECT *, unnest(range(200))::INT AS point_no FROM spans)
)
SELECT feature, point_no, x, bandwidth,
    avg(exp(-0.5 * pow((x - value) / bandwidth, 2)) / (bandwidth * sqrt(2 * pi()))) AS density
FROM grid JOIN times USING (feature) GROUP BY ALL
"""

FEATURE_SCREENING = f"""
SELECT feature, m1 AS mean_nonfraud, m2 AS mean_fraud, t_statistic
FROM {_t_tests(melt_sql(FEATURES, MODEL_INPUTS), "fraud = 0")}
"""

BATCH_DRIFT_REPORT = f"""
WITH sides AS (
    SELECT *, true AS is_history FROM {melt_sql(PAYMENTS)}
    UNION ALL SELECT *, false FROM {melt_sql(fill_nulls_sql(BATCH))}
), outliers AS (
    SELECT feature, 100 * avg({_IS_OUTLIER}::INT) FILTER (is_history) AS history_outlier_percent,
        100 * avg({_IS_OUTLIER}::INT) FILTER (NOT is_history) AS batch_outlier_percent
    FROM sides JOIN {outlier_fences_sql(PAYMENTS)} USING (feature) GROUP BY feature
)
SELECT feature, m1 AS history_mean, m2 AS batch_mean, t_statistic, history_outlier_percent,
    batch_outlier_percent
FROM {_t_tests("sides", "is_history")} JOIN outliers USING (feature)
"""
