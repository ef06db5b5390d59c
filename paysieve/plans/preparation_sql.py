"""DuckDB SQL equivalents of the preparation jobs that do not use random sampling."""

from paysieve.plans.common_sql import FEATURES, melt_sql
from paysieve.plans.feature_tables_sql import TRANSFORM_NEW_BATCH
from paysieve.schema import MODEL_INPUTS


def _standardize_sql(features: str) -> str:
    """Build SQL that unpivots features and standardises them by the historical mean and std."""
    return f"""(
        SELECT id, fraud, feature, (value - mean) / std AS value
        FROM {melt_sql(features, MODEL_INPUTS)}
        JOIN (SELECT feature, avg(value) AS mean,
                     if(min(value) = max(value), 1, stddev_pop(value)) AS std
              FROM {melt_sql(FEATURES, MODEL_INPUTS)} GROUP BY feature) USING (feature)
    )"""


_PIVOT_COLUMNS = ", ".join(
    f"""max(value) FILTER (feature = '{name}') AS "{name}" """ for name in MODEL_INPUTS
)

STANDARDIZE_BATCH = f"""
WITH batch AS ({TRANSFORM_NEW_BATCH}) SELECT id, {_PIVOT_COLUMNS} FROM {_standardize_sql("batch")} GROUP BY id
"""

CLASS_WEIGHTS = """
SELECT id, fraud, count(*) OVER () / (2 * count(*) OVER class) AS balanced_weight,
    if(fraud = 0, 1, count(*) FILTER (fraud = 0) OVER () / count(*) OVER class) AS positive_weight
FROM payments WINDOW class AS (PARTITION BY fraud)
"""

FRAUD_NEAREST_NEIGHBOURS = f"""
WITH frauds AS (
    SELECT id, list(value ORDER BY feature) AS vector FROM {_standardize_sql(FEATURES)}
    WHERE fraud = 1 GROUP BY id
), distances AS (
    SELECT a.id, b.id AS neighbour_id, list_distance(a.vector, b.vector) AS distance
    FROM frauds AS a JOIN frauds AS b ON a.id != b.id
)
SELECT id,
    row_number() OVER (PARTITION BY id ORDER BY distance, neighbour_id)::INT AS neighbour_rank,
    neighbour_id, distance
FROM distances QUALIFY neighbour_rank <= 5
"""
