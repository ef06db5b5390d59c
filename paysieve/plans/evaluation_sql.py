"""DuckDB SQL reference implementations of the evaluation jobs."""

from paysieve.plans.common_sql import CONFUSION_CELLS, LABELLED_SCORES, safe_divide_sql

_THRESHOLD_METRICS = f"""(
    SELECT *, tp / (tp + fp) AS "precision", {safe_divide_sql("tp", "tp + fn")} AS recall,
        5 * tp / (5 * tp + 4 * fn + fp) AS f2
    FROM (SELECT model, score AS threshold,
              (sum(sum(fraud)) OVER flagged)::BIGINT AS tp,
              (sum(sum(1 - fraud)) OVER flagged)::BIGINT AS fp,
              (sum(sum(fraud)) OVER (PARTITION BY model))::BIGINT - tp AS fn,
              (sum(sum(1 - fraud)) OVER (PARTITION BY model))::BIGINT - fp AS tn
          FROM {LABELLED_SCORES} GROUP BY model, score
          WINDOW flagged AS (PARTITION BY model ORDER BY score DESC))
)"""


def _mean_rank(score: str) -> str:
    window = f"OVER (PARTITION BY model ORDER BY {score})"
    return f"(rank() {window} + count(*) {window}) / 2"


def _rank_sum_auc(rank_col: str) -> str:
    return f"(sum({rank_col} * fraud) - n_fraud * (n_fraud + 1) / 2) / nullif(n_fraud * n_nonfraud, 0)"


CONFUSION_METRICS = f"""
SELECT *, {safe_divide_sql("tp", "tp + fn")} AS sensitivity, {safe_divide_sql("tn", "tn + fp")} AS specificity,
    {safe_divide_sql("2 * tp", "2 * tp + fp + fn")} AS f1
FROM (SELECT model, {CONFUSION_CELLS} FROM {LABELLED_SCORES} GROUP BY model)
"""

CLASSIFICATION_REPORT = f"""
WITH counts AS (
    SELECT model, class, count(*) FILTER (fraud = class) AS support,
        count(*) FILTER (fraud_predicted = class) AS predicted,
        count(*) FILTER (fraud = class AND fraud_predicted = class) AS hits,
        avg((fraud = fraud_predicted)::INT) AS accuracy
    FROM (SELECT *, unnest([0, 1]) AS class FROM {LABELLED_SCORES}) GROUP BY ALL
), classes AS (
    SELECT model, class::VARCHAR AS report_line, {safe_divide_sql("hits", "predicted")} AS "precision",
        {safe_divide_sql("hits", "support")} AS recall,
        {safe_divide_sql("2 * hits", "predicted + support")} AS f1, support, accuracy
    FROM counts
)
SELECT * FROM classes
UNION ALL
SELECT model, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT,
    min(accuracy)
FROM classes GROUP BY model
UNION ALL
SELECT model, 'weighted avg', sum("precision" * support) / sum(support),
    sum(recall * support) / sum(support), sum(f1 * support) / sum(support), sum(support)::BIGINT,
    min(accuracy)
FROM classes GROUP BY model
"""

ROC_AUC = f"""
SELECT model, count(*) FILTER (fraud = 1) AS n_fraud, count(*) FILTER (fraud = 0) AS n_nonfraud,
    {_rank_sum_auc("by_score")} AS roc_auc, {_rank_sum_auc("by_label")} AS roc_auc_labels
FROM (SELECT *, {_mean_rank("score")} AS by_score, {_mean_rank("fraud_predicted")} AS by_label
      FROM {LABELLED_SCORES})
GROUP BY model
"""

AVERAGE_PRECISION = f"""
SELECT *, row_number() OVER (ORDER BY average_precision DESC NULLS LAST, model)::INT AS model_rank
FROM (
    SELECT model, count(*) FILTER (fraud = 1) AS n_fraud,
        avg(by_score) FILTER (fraud = 1) AS average_precision,
        avg(by_label) FILTER (fraud = 1) AS average_precision_labels
    FROM (SELECT *, avg(fraud) OVER (PARTITION BY model ORDER BY score DESC) AS by_score,
                 avg(fraud) OVER (PARTITION BY model ORDER BY fraud_predicted DESC) AS by_label
          FROM {LABELLED_SCORES})
    GROUP BY model
)
"""

PR_CURVE = (
    f'SELECT model, threshold, tp, fp, "precision", recall FROM {_THRESHOLD_METRICS}'
)

BEST_F2_THRESHOLD = f"""
SELECT model, threshold, f2, "precision", recall, tn, fp, fn, tp FROM {_THRESHOLD_METRICS}
QUALIFY row_number() OVER (PARTITION BY model ORDER BY f2 DESC, threshold) = 1
"""

PERCENTILE_FLAGS = """
WITH scores AS (SELECT DISTINCT * FROM payment_scores WHERE score IS NOT NULL), cuts AS (
    SELECT model, quantile_cont(score, 0.0001) AS low_cut, quantile_cont(score, 0.999) AS high_cut
    FROM scores GROUP BY model
)
SELECT model, id, score, low_cut, high_cut, (score < low_cut)::INT AS low_flag,
    (score > high_cut)::INT AS high_flag
FROM scores JOIN cuts USING (model)
"""
