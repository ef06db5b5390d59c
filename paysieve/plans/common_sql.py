"""DuckDB SQL fragments shared by the reference queries."""

from collections.abc import Sequence

from paysieve.schema import FEATURE_COLUMNS, NUMERIC_COLUMNS

IS_FAILURE = "status IS NOT DISTINCT FROM 'PaymentFailedV0'"
UTC_TIME = 'make_timestamp(epoch_us("timestamp"))'

BATCH = """(
    SELECT DISTINCT *, 1 AS fraud FROM batch_fraud
    UNION ALL
    SELECT DISTINCT *, 0 FROM batch_nonfraud WHERE id NOT IN (SELECT id FROM batch_fraud)
)"""

FIRST_DELIVERIES = """(
    SELECT * FROM payment_feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at) = 1
)"""


def fill_nulls_sql(table: str) -> str:
    """Build a subquery that fills a payment table's numeric nulls with 0 and string nulls with '0'."""
    return f"""(
        SELECT * REPLACE (
            coalesce(amount, 0) AS amount, coalesce(bankfees, 0) AS bankfees,
            coalesce(sender_age, 0) AS sender_age, coalesce(receiver_age, 0) AS receiver_age,
            coalesce(status, '0') AS status, coalesce(flowname, '0') AS flowname)
        FROM {table}
    )"""


PAYMENTS = fill_nulls_sql("payments")

LABELLED_SCORES = f"""(
    SELECT *, (score > 0.5)::INT AS fraud_predicted
    FROM (SELECT DISTINCT * FROM payment_scores WHERE score IS NOT NULL) JOIN {PAYMENTS} USING (id)
)"""

CONFUSION_CELLS = """
    count(*) FILTER (fraud = 0 AND fraud_predicted = 0) AS tn,
    count(*) FILTER (fraud = 0 AND fraud_predicted = 1) AS fp,
    count(*) FILTER (fraud = 1 AND fraud_predicted = 0) AS fn,
    count(*) FILTER (fraud = 1 AND fraud_predicted = 1) AS tp"""


def safe_divide_sql(numerator: str, denominator: str) -> str:
    """Build a division expression that returns 0 when the result is undefined."""
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def melt_sql(table: str, columns: Sequence[str] = NUMERIC_COLUMNS) -> str:
    """Build a subquery that unpivots ``columns`` into (id, fraud, feature, value) rows."""
    names = ", ".join(f"'{name}'" for name in columns)
    values = ", ".join(f'"{name}"::DOUBLE' for name in columns)
    return f"""(
        SELECT id, fraud, unnest([{names}]) AS feature, unnest([{values}]) AS value FROM {table}
    )"""


def outlier_fences_sql(table: str) -> str:
    """Build a subquery for the IQR outlier fences of a null-filled table's numeric columns."""
    return f"""(
        SELECT feature, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
        FROM (SELECT feature, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
              FROM {melt_sql(table)} GROUP BY feature)
    )"""


def history_features_sql(table: str) -> str:
    """Build a subquery that adds sender-receiver and failure history features to a payment table."""
    return f"""(
        SELECT *,
            row_number() OVER pair - 1 AS transaction_frequency,
            coalesce((us - lag(us) OVER pair) / 1e6, 0) AS transaction_time_diff,
            count(failed_us) OVER sender AS sender_total_failed_transactions,
            max(failed_us) OVER earlier AS last_failed_us,
            coalesce((us - max(failed_us) OVER earlier) // 1000000, 0) % 86400
                AS seconds_diff_last_failed
        FROM (SELECT *, epoch_us("timestamp") AS us,
                     CASE WHEN {IS_FAILURE} THEN epoch_us("timestamp") END AS failed_us,
                     row_number() OVER (ORDER BY "timestamp", id, whole_row) AS place
              FROM {table} AS whole_row)
        WINDOW pair AS (PARTITION BY sender_id, receiver_id ORDER BY place),
            sender AS (PARTITION BY sender_id ORDER BY place),
            earlier AS (PARTITION BY sender_id ORDER BY us
                        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    )"""


def calendar_features_sql(table: str) -> str:
    """Build a subquery that adds calendar and pension features to a payment table."""
    return f"""(
        WITH dated AS (
            SELECT *, {UTC_TIME} AS utc, coalesce(sender_age >= 67, false)::INT AS is_pension
            FROM {table}
        ), due AS (
            SELECT *,
                (date_trunc('month', utc) - to_months(if(day(utc) = 1, 2, 1)))::DATE + 19 AS due_on
            FROM dated
        ), paid AS (
            SELECT *, if(isodow(due_on) = 5, due_on - 1, due_on) AS pension_pay_day FROM due
        )
        SELECT *,
            hour(utc)::INT AS "hour", (isodow(utc) - 1)::INT AS weekday, day(utc)::INT AS "day",
            (is_pension * (utc::DATE - pension_pay_day - 1))::INT
                AS pensionpaid_transaction_days_diff
        FROM paid
    )"""


def feature_table_sql(
    table: str, fitted: str, coded: str, columns: Sequence[str] = FEATURE_COLUMNS
) -> str:
    """Build the feature subquery for a null-filled table.

    Statistics are fitted on the ``fitted`` table and flow codes on the ``coded`` table.
    """
    moments = ", ".join(
        f"avg({name}) AS mean_{name},"
        f" CASE WHEN min({name}) < max({name}) THEN stddev_samp({name}) END AS std_{name}"
        for name in NUMERIC_COLUMNS
    )

    def zscore_sql(name: str, stats_table: str) -> str:
        return f"coalesce((p.{name} - {stats_table}.mean_{name}) / {stats_table}.std_{name}, 0)"

    return f"""(
        WITH fitted AS {fitted},
        codes AS (
            SELECT flowname, (row_number() OVER (ORDER BY flowname) - 1)::INT AS code
            FROM (SELECT DISTINCT flowname FROM {coded})
        ),
        rates AS (
            SELECT coalesce(code, -1) AS code, avg(fraud) AS rate
            FROM fitted LEFT JOIN codes USING (flowname) GROUP BY ALL
        ),
        fence AS (SELECT * FROM {outlier_fences_sql("fitted")} WHERE feature = 'amount'),
        overall AS (SELECT avg(fraud) AS rate, {moments} FROM fitted),
        by_sender AS (SELECT sender_age AS age, {moments} FROM fitted GROUP BY 1),
        by_receiver AS (SELECT receiver_age AS age, {moments} FROM fitted GROUP BY 1),
        derived AS (
            SELECT p.* EXCLUDE (status, flowname),
                CASE status WHEN 'PaymentFailedV0' THEN 0 WHEN 'PaymentSucceededV0' THEN 1
                    ELSE -1 END AS status,
                coalesce(codes.code, -1) AS flowname,
                coalesce(rates.rate, overall.rate) AS flow_fraud_rate,
                (amount < lower_fence OR amount > upper_fence)::INT AS amount_outlier,
                {zscore_sql("amount", "overall")} AS amount_zscore,
                {zscore_sql("sender_age", "overall")} AS sender_age_zscore,
                {zscore_sql("receiver_age", "overall")} AS receiver_age_zscore,
                {zscore_sql("amount", "by_sender")} AS amount_zscore_sender_age,
                {zscore_sql("amount", "by_receiver")} AS amount_zscore_receiver_age,
                {zscore_sql("bankfees", "by_sender")} AS bankfees_zscore_sender_age,
                {zscore_sql("bankfees", "by_receiver")} AS bankfees_zscore_receiver_age,
                {zscore_sql("sender_age", "by_receiver")} AS sender_age_zscore_receiver_age,
                {safe_divide_sql("bankfees", "amount")} AS fee_per_transaction,
                sender_age - receiver_age AS age_diff_sender_receiver
            FROM {calendar_features_sql(history_features_sql(table))} AS p
            LEFT JOIN fence ON true
            LEFT JOIN overall ON true
            LEFT JOIN by_sender ON by_sender.age = p.sender_age
            LEFT JOIN by_receiver ON by_receiver.age = p.receiver_age
            LEFT JOIN codes ON codes.flowname = p.flowname
            LEFT JOIN rates ON rates.code = coalesce(codes.code, -1)
        )
        SELECT {", ".join(f'"{name}"' for name in columns)} FROM derived
    )"""


FEATURES = feature_table_sql(PAYMENTS, fitted=PAYMENTS, coded=PAYMENTS)
