"""DuckDB SQL equivalents of the investigation jobs."""

from paysieve.plans.common_sql import IS_FAILURE, PAYMENTS

_FRAUD_PARTIES = """(
    SELECT DISTINCT unnest([sender_id, receiver_id]) AS party_id FROM payments WHERE fraud = 1
)"""

FRAUD_TO_OLDER_RECEIVERS = f"""
SELECT * EXCLUDE (fraud), sender_age - receiver_age AS age_diff_sender_receiver
FROM {PAYMENTS} WHERE fraud = 1 AND sender_age < receiver_age
"""

FRAUD_PARTY_FAILURES = f"""
SELECT * FROM (
    SELECT *, sender_id IN {_FRAUD_PARTIES} AS sender_involved,
        receiver_id IN {_FRAUD_PARTIES} AS receiver_involved
    FROM {PAYMENTS} WHERE {IS_FAILURE}
) WHERE sender_involved OR receiver_involved
"""

FAILURE_STREAKS = f"""
WITH ordered AS (
    SELECT *, row_number() OVER (PARTITION BY sender_id ORDER BY "timestamp", id) AS place
    FROM payments
), runs AS (
    SELECT sender_id, arg_min(id, place) AS first_id, min("timestamp") AS started_at,
        max("timestamp") AS ended_at, count(*) AS n_failures, max(place) + 1 AS place
    FROM (SELECT *, place - row_number() OVER (PARTITION BY sender_id ORDER BY place) AS run
          FROM ordered WHERE {IS_FAILURE})
    GROUP BY sender_id, run HAVING count(*) >= 2
)
SELECT sender_id, first_id, started_at, ended_at, n_failures, id AS next_id, fraud AS next_fraud,
    (epoch_us("timestamp") - epoch_us(ended_at)) / 1e6 AS seconds_to_next
FROM runs LEFT JOIN ordered USING (sender_id, place)
"""

FRAUD_CIRCLES = f"""
WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([sender_id, receiver_id]) AS a, unnest([receiver_id, sender_id]) AS b
    FROM payments WHERE fraud = 1
), reach(party_id, other) AS (
    SELECT a, a FROM links UNION SELECT party_id, b FROM reach JOIN links ON other = a
), members AS (
    SELECT party_id, min(other) AS circle_id, count(*) AS circle_parties
    FROM reach GROUP BY party_id
), totals AS (
    SELECT circle_id, count(*) AS circle_frauds, sum(amount) AS circle_amount
    FROM {PAYMENTS} JOIN members ON sender_id = party_id WHERE fraud = 1 GROUP BY circle_id
)
SELECT party_id, circle_id, circle_parties, circle_frauds, circle_amount
FROM members JOIN totals USING (circle_id)
"""

FRAUD_PARTY_DISTANCE = f"""
WITH RECURSIVE reached(party_id, hops) USING KEY (party_id) AS (
    SELECT party_id, 0 FROM {_FRAUD_PARTIES}
    UNION ALL
    SELECT DISTINCT receiver_id, hops + 1 FROM reached JOIN payments ON sender_id = party_id
    WHERE status = 'PaymentSucceededV0'
        AND receiver_id NOT IN (SELECT party_id FROM recurring.reached)
)
SELECT party_id, hops
FROM (SELECT DISTINCT unnest([sender_id, receiver_id]) AS party_id FROM payments)
LEFT JOIN reached USING (party_id)
"""
