"""Jobs that evaluate the screening models in the score log against historical labels."""

from pyspark.sql import DataFrame, SparkSession

from paysieve.operators import binned_metrics, metrics
from paysieve.operators.reports import clean_scores, with_score_quantiles
from paysieve.sources.tables import read_labelled_scores, read_table

# Scores beyond these per-model quantiles are flagged as extreme.
TAIL_QUANTILES = {"low_cut": 0.0001, "high_cut": 0.999}


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, sensitivity, specificity and F1 at the fixed threshold."""
    return metrics.confusion_matrix(read_labelled_scores(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's per-class and averaged precision, recall and F1, plus accuracy."""
    return metrics.classification_report_from_counts(confusion_metrics(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC from its scores and from its predicted labels."""
    evaluation = metrics.evaluate(read_labelled_scores(spark, data_dir))
    return evaluation.select(
        "model", "n_fraud", "n_nonfraud", "roc_auc", "roc_auc_labels"
    )


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models by exact average precision (step-wise area under the precision-recall curve)."""
    evaluation = metrics.evaluate(read_labelled_scores(spark, data_dir))
    return metrics.with_model_rank(
        evaluation.select(
            "model", "n_fraud", "average_precision", "average_precision_labels"
        )
    )


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision and recall at every distinct score threshold."""
    curve = metrics.threshold_metrics(
        metrics.class_counts_by_threshold(read_labelled_scores(spark, data_dir))
    )
    return curve.select("model", "threshold", "tp", "fp", "precision", "recall")


def best_f2_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each model's threshold to maximise F2, which weights a false negative as four false positives."""
    return metrics.tune_thresholds(read_labelled_scores(spark, data_dir))


def approx_curve_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC within 0.2% and average precision within 1%, without sorting the score log."""
    return binned_metrics.estimate_areas(read_labelled_scores(spark, data_dir))


def approx_f2_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a threshold per model with F2 within 0.005 of the optimum, without sorting the score log."""
    return binned_metrics.estimate_best_thresholds(
        read_labelled_scores(spark, data_dir)
    ).selectExpr(
        "model",
        "tn + fp + fn + tp AS n_payments",
        "fn + tp AS n_fraud",
        "threshold",
        "tp",
        "fp",
        "fn",
        "f2",
    )


def percentile_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag scores in either extreme tail of their model's score distribution. No labels are required."""
    scores = clean_scores(read_table(spark, data_dir, "payment_scores"))
    return with_score_quantiles(scores, TAIL_QUANTILES).selectExpr(
        "model",
        "id",
        "score",
        *TAIL_QUANTILES,
        "int(score < low_cut) AS low_flag",
        "int(score > high_cut) AS high_flag",
    )
