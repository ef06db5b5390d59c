"""Evaluation metrics for fraud classifiers.

The input has one row per ``model`` and payment, with the label ``fraud``, a ``score``
(higher means more likely fraud) and the prediction ``fraud_predicted``. Rows are first
aggregated by distinct score, so tied scores form a single row and a single curve point.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, max_by, struct, try_divide

from paysieve.functions import confusion
from paysieve.functions.confusion import CONFUSION_CELLS
from paysieve.operators.lookup import broadcast_summary, materialize_summary
from paysieve.operators.ordered import with_row_number, with_running_sums
from paysieve.runtime import checkpoint_table

RATE_METRICS = ("sensitivity", "specificity", "f1")
AREA_METRICS = (
    "roc_auc",
    "average_precision",
    "roc_auc_labels",
    "average_precision_labels",
)


def confusion_matrix(predictions: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute confusion counts and ``RATE_METRICS``, grouped by model and any extra ``keys``."""
    return with_rates(
        predictions.groupBy("model", *keys).agg(*confusion.confusion_counts())
    )


def with_rates(counts: DataFrame) -> DataFrame:
    """Add the ``RATE_METRICS`` to a DataFrame of confusion counts."""
    rates = (confusion.sensitivity(), confusion.specificity(), confusion.f_score())
    return counts.withColumns(dict(zip(RATE_METRICS, rates, strict=True)))


def classification_report_from_counts(counts: DataFrame, *keys: str) -> DataFrame:
    """Compute per-class precision, recall and F1, with their macro and weighted averages."""

    def class_metrics(tp_column: str, fn_column: str, fp_column: str) -> Column:
        return struct(
            confusion.cell_rate(tp_column, fp_column).alias("precision"),
            confusion.cell_rate(tp_column, fn_column).alias("recall"),
            confusion.f_score(hits=tp_column, misses=fn_column, alarms=fp_column).alias(
                "f1"
            ),
            expr(f"{tp_column} + {fn_column}").alias("support"),
        )

    def weighted_average_sql(non_fraud_weight: str, fraud_weight: str) -> str:
        return ", ".join(
            f"honest.{name} * {non_fraud_weight} + fraud.{name} * {fraud_weight} AS {name}"
            for name in ("precision", "recall", "f1")
        )

    report_rows_sql = f"""
        struct('0' AS report_line, honest.*),
        struct('1' AS report_line, fraud.*),
        struct('macro avg' AS report_line, {weighted_average_sql("0.5D", "0.5D")}, n AS support),
        struct('weighted avg' AS report_line,
               {weighted_average_sql("honest.support / n", "fraud.support / n")}, n AS support)
    """
    metrics_by_class = {
        "honest": class_metrics("tn", "fp", "fn"),
        "fraud": class_metrics("tp", "fn", "fp"),
    }
    return counts.withColumns(
        {**metrics_by_class, "n": expr("tn + fp + fn + tp")}
    ).selectExpr(
        "model", *keys, f"inline(array({report_rows_sql}))", "(tn + tp) / n AS accuracy"
    )


def class_count_aggregates() -> list[Column]:
    """Return aggregates that count fraud (``frauds``) and non-fraud (``honest``) payments."""
    return [
        expr("count_if(fraud = 1) AS frauds"),
        expr("count_if(fraud = 0) AS honest"),
    ]


def class_counts_by_threshold(
    predictions: DataFrame, *extra_aggregates: Column
) -> DataFrame:
    """Count each class per model and distinct score, with the score aliased as ``threshold``."""
    by_threshold = predictions.groupBy("model", col("score").alias("threshold"))
    return checkpoint_table(
        by_threshold.agg(*class_count_aggregates(), *extra_aggregates)
    )


def with_cumulative_counts(threshold_counts: DataFrame) -> DataFrame:
    """Add the true (``caught``) and false (``stopped``) positives at or above each threshold."""
    sum_columns = {"caught": col("frauds"), "stopped": col("honest")}
    return with_running_sums(
        threshold_counts, ["model"], [-col("threshold")], sum_columns
    )


def curve_area_aggregates() -> list[Column]:
    """Return aggregates over cumulative counts: class sizes, ROC AUC and average precision.

    Ties count as half in the ROC AUC. Average precision is step-wise, unlike MLlib's
    ``areaUnderPR``, which interpolates between thresholds.
    """
    return [
        expr("sum(frauds) AS n_fraud"),
        expr("sum(honest) AS n_nonfraud"),
        expr(
            "try_divide(sum(honest * (caught - frauds / 2)), double(sum(frauds)) * sum(honest))"
        ).alias("roc_auc"),
        expr(
            "try_divide(sum(frauds * (caught / (caught + stopped))), sum(frauds))"
        ).alias("average_precision"),
    ]


def logloss() -> Column:
    """Return the mean log loss (base e) as an aggregate over per-threshold ``loss`` sums."""
    return expr("sum(loss) / sum(frauds + honest)").alias("logloss")


def evaluate(predictions: DataFrame) -> DataFrame:
    """Compute class sizes, confusion counts, ``RATE_METRICS`` and ``AREA_METRICS`` per model.

    The ``*_labels`` metrics use the 0/1 predictions in place of the scores.
    """
    curve = with_cumulative_counts(
        class_counts_by_threshold(predictions, *confusion.confusion_counts())
    )
    totals = curve.groupBy("model").agg(
        *curve_area_aggregates(), *[F.sum(c).alias(c) for c in CONFUSION_CELLS]
    )
    fraud_rate = expr("n_fraud / (n_fraud + n_nonfraud)")
    precision_sum = col("tp") * confusion.precision() + col("fn") * fraud_rate
    return with_rates(totals).withColumns(
        {
            "roc_auc_labels": expr(
                "(try_divide(tp, n_fraud) + try_divide(tn, n_nonfraud)) / 2"
            ),
            "average_precision_labels": try_divide(precision_sum, "n_fraud"),
        }
    )


def threshold_metrics(threshold_counts: DataFrame) -> DataFrame:
    """Compute confusion counts, precision, recall and F2 for flagging ``score >= threshold``."""
    totals = threshold_counts.groupBy("model").agg(
        F.sum("frauds").alias("n_fraud"), F.sum("honest").alias("n_nonfraud")
    )
    counts = with_cumulative_counts(threshold_counts).join(
        broadcast_summary(totals), "model"
    )
    counts = counts.selectExpr(
        "*",
        "n_nonfraud - stopped AS tn",
        "stopped AS fp",
        "n_fraud - caught AS fn",
        "caught AS tp",
    )
    return counts.withColumns(
        {
            "precision": confusion.precision(),
            "recall": confusion.sensitivity(),
            "f2": confusion.f_score(2),
        }
    )


def select_best_thresholds(curve: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Select the threshold with the highest F2 per model, breaking ties by lowest threshold."""
    candidate = struct("threshold", "f2", "precision", "recall", *CONFUSION_CELLS)
    best = max_by(candidate, struct("f2", -col("threshold"))).alias("best")
    best_per_model = curve.groupBy("model").agg(best, *extra_aggregates)
    return best_per_model.select("model", "best.*", *best_per_model.columns[2:])


def tune_thresholds(predictions: DataFrame) -> DataFrame:
    """Find the threshold that maximizes F2 among each model's distinct scores."""
    return select_best_thresholds(
        threshold_metrics(class_counts_by_threshold(predictions))
    )


def pr_curve_with_best_threshold(predictions: DataFrame) -> DataFrame:
    """Compute each model's PR curve and average precision; ``is_cut`` marks the best F2."""
    curve = checkpoint_table(threshold_metrics(class_counts_by_threshold(predictions)))
    best_thresholds = select_best_thresholds(
        curve, *curve_area_aggregates()
    ).selectExpr("model", "threshold AS best", "average_precision")
    return curve.join(broadcast_summary(best_thresholds), "model").selectExpr(
        *[
            "model",
            "threshold",
            "n_fraud",
            "n_nonfraud",
            "tp",
            "fp",
            "precision",
            "recall",
            "f2",
        ],
        "average_precision",
        "threshold = best AS is_cut",
    )


def with_model_rank(evaluation: DataFrame) -> DataFrame:
    """Rank models by descending average precision, with nulls last and ties broken by name."""
    order_by = [isnull("average_precision"), -col("average_precision"), "model"]
    ranked = with_row_number(
        materialize_summary(evaluation), [], order_by, "model_rank"
    )
    return ranked.withColumn("model_rank", col("model_rank").cast("int"))
