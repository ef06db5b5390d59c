"""DuckDB SQL equivalents of the ingestion jobs."""

from paysieve.plans.common_sql import BATCH, PAYMENTS, fill_nulls_sql

VALIDATED_LINES = r"""(
    SELECT *, CASE
        WHEN len(f) != 10 THEN 'bad_shape'
        WHEN '' IN (f[1], f[2], f[3]) THEN 'bad_key'
        WHEN NOT regexp_full_match(f[4], '([+-]?(\d+\.?\d*|\.\d+))?')
            OR NOT regexp_full_match(f[7], '([+-]?(\d+\.?\d*|\.\d+))?')
            OR f[9] != '' AND try_cast(regexp_extract(f[9], '^[+-]?\d+$') AS INT) IS NULL
            OR f[10] != '' AND try_cast(regexp_extract(f[10], '^[+-]?\d+$') AS INT) IS NULL
            THEN 'bad_number'
        WHEN NOT regexp_full_match(f[8],
                '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?[+-]\d\d:\d\d')
            OR try_cast(f[8] AS TIMESTAMPTZ) IS NULL THEN 'bad_timestamp'
        ELSE 'good' END AS verdict
    FROM (SELECT *, string_split(line_text, ',') AS f FROM shard_lines)
)"""

_PARSED_LINES = f"""(
    SELECT f[1] AS id, f[2] AS sender_id, f[3] AS receiver_id, try_cast(f[4] AS DOUBLE) AS amount,
        nullif(f[5], '') AS status, nullif(f[6], '') AS flowname,
        try_cast(f[7] AS DOUBLE) AS bankfees, try_cast(f[8] AS TIMESTAMPTZ) AS "timestamp",
        try_cast(f[9] AS INT) AS sender_age, try_cast(f[10] AS INT) AS receiver_age, fraud
    FROM {VALIDATED_LINES}
    JOIN (VALUES (0, '*_nonfraud_*.csv'), (1, '*_fraud*.csv')) AS family(fraud, pattern)
        ON file_name GLOB pattern
    WHERE line_no != 1 AND verdict = 'good'
)"""

SHARD_PAYMENTS = fill_nulls_sql(_PARSED_LINES)

SHARD_VALIDATION_REPORT = f"""
SELECT file_name,
    CASE WHEN file_name GLOB '*_nonfraud_*.csv' THEN 'nonfraud'
         WHEN file_name GLOB '*_fraud*.csv' THEN 'fraud' ELSE 'ignored' END AS family,
    bool_or(line_no = 1 AND line_text =
        'id,sender_id,receiver_id,amount,status,flowname,bankfees,timestamp,sender_age,receiver_age'
    ) AS header_ok,
    count(*) FILTER (line_no != 1) AS data_lines,
    count(*) FILTER (line_no != 1 AND verdict = 'good') AS good_lines,
    count(*) FILTER (line_no != 1 AND verdict = 'bad_shape') AS bad_shape,
    count(*) FILTER (line_no != 1 AND verdict = 'bad_key') AS bad_key,
    count(*) FILTER (line_no != 1 AND verdict = 'bad_number') AS bad_number,
    count(*) FILTER (line_no != 1 AND verdict = 'bad_timestamp') AS bad_timestamp
FROM {VALIDATED_LINES} GROUP BY file_name
"""

RAW_SNAPSHOT_EXPORT = f"""
SELECT row_number() OVER (ORDER BY "timestamp", id) AS row_no, * FROM {PAYMENTS}
"""

MERGE_BATCH_INTO_HISTORY = f"""
SELECT * EXCLUDE (fraud, confirmed), greatest(fraud, confirmed::INT) AS fraud,
    if(confirmed AND fraud = 0, 'relabeled', 'kept') AS merge_action
FROM (SELECT *, id IN (SELECT id FROM batch_fraud) AS confirmed FROM payments)
UNION ALL
SELECT *, 'inserted' FROM {BATCH} WHERE id NOT IN (SELECT id FROM payments)
"""
