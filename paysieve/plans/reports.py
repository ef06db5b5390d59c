"""Jobs that build investigation and error analysis reports from the score log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from paysieve.functions.confusion import confusion_cell_name
from paysieve.functions.payment import calendar_features
from paysieve.operators import metrics, reports
from paysieve.operators.cleaning import fill_nulls
from paysieve.operators.features import build_feature_table
from paysieve.operators.history import with_history
from paysieve.operators.lookup import broadcast_summary
from paysieve.runtime import checkpoint_table
from paysieve.sources.storage import publish, write_csv
from paysieve.sources.tables import read_labelled_scores, read_payments, read_table

SUSPECT_COLUMNS = (
    "id",
    "sender_id",
    "receiver_id",
    "timestamp",
    "amount",
    "fraud",
    "score",
)
ERROR_PROFILE_COLUMNS = (
    "amount",
    "transaction_time_diff",
    "seconds_diff_last_failed",
    "pensionpaid_transaction_days_diff",
)


def prediction_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each model's scored payments with their raw columns, ranked by fraud probability."""
    report = reports.ranked_report(read_labelled_scores(spark, data_dir))
    return _publish_per_model(report, output_dir, "ranked_report")


def suspected_fraud_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each model's ranked payments that score at or above its F2-optimal threshold."""
    scored = checkpoint_table(
        read_labelled_scores(spark, data_dir).select("model", *SUSPECT_COLUMNS)
    )
    thresholds = metrics.tune_thresholds(scored).select("model", "threshold")
    suspects = scored.join(broadcast_summary(thresholds), "model").where(
        "score >= threshold"
    )
    return _publish_per_model(reports.with_fraud_rank(suspects), output_dir, "suspects")


def false_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return false negatives and false positives with their raw columns and all features."""
    features = build_feature_table(fill_nulls(read_payments(spark, data_dir)))
    return reports.get_misclassified_payments(
        read_labelled_scores(spark, data_dir), features
    )


def shared_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments misclassified by multiple models."""
    return reports.find_shared_errors(read_labelled_scores(spark, data_dir))


def error_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate count, total amount and feature means by model and confusion matrix cell."""
    payments = with_history(fill_nulls(read_payments(spark, data_dir)))
    score_log = read_table(spark, data_dir, "payment_scores")
    scored = reports.label_scores(score_log, payments.withColumns(calendar_features()))
    return scored.groupBy("model", confusion_cell_name().alias("outcome")).agg(
        count("*").alias("n_payments"),
        F.sum("amount").alias("total_amount"),
        *[avg(name).alias(f"mean_{name}") for name in ERROR_PROFILE_COLUMNS],
    )


def _publish_per_model(
    ranked: DataFrame, output_dir: str | None, report_name: str
) -> DataFrame:
    ranked = checkpoint_table(ranked)
    with publish(ranked.sparkSession, output_dir) as folder:
        sorted_report = ranked.sortWithinPartitions("model", "fraud_rank")
        write_csv(sorted_report, f"{folder}/{report_name}", folder_per="model")
    return ranked
