"""Reports that join scores to their payments, for fraud investigation and error analysis."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    bool_and,
    col,
    collect_list,
    count,
    count_if,
    sort_array,
    when,
)

from paysieve.functions.confusion import apply_threshold
from paysieve.operators.cleaning import drop_duplicate_rows
from paysieve.operators.lookup import broadcast_summary
from paysieve.operators.ordered import with_row_number
from paysieve.operators.quantiles import exact_quantiles
from paysieve.runtime import spooled
from paysieve.schema import FEATURE_COLUMNS, LABELLED_COLUMNS, RAW_COLUMNS

REPORT_COLUMNS = (
    *LABELLED_COLUMNS,
    "fraud_predicted",
    "fraud_predicted_proba",
    "fraud_rank",
)


def clean_scores(score_log: DataFrame) -> DataFrame:
    """Drop failed screenings (null scores) and deduplicate a batch or streaming score log."""
    return drop_duplicate_rows(score_log.where(col("score").isNotNull()))


def label_scores(score_log: DataFrame, payments: DataFrame) -> DataFrame:
    """Apply the fixed decision threshold to the cleaned scores and inner join them to payments."""
    predictions = clean_scores(score_log).withColumn(
        "fraud_predicted", apply_threshold(col("score"))
    )
    return predictions.join(payments, "id")


def is_misclassified() -> Column:
    """Return a predicate that is true where the prediction differs from the label."""
    return col("fraud") != col("fraud_predicted")


def with_fraud_rank(scored: DataFrame) -> DataFrame:
    """Rank from 1 and sort each model's rows by descending score, breaking ties by id."""
    order_by = [-col("score"), "id"]
    return with_row_number(
        spooled(scored), ["model"], order_by, "fraud_rank", sort=True
    )


def ranked_report(scored_payments: DataFrame) -> DataFrame:
    """Rank the scored payments and select ``model`` and the ``REPORT_COLUMNS``."""
    ranked = with_fraud_rank(scored_payments).withColumnRenamed(
        "score", "fraud_predicted_proba"
    )
    return ranked.select("model", *REPORT_COLUMNS)


def get_misclassified_payments(
    scored_payments: DataFrame, features: DataFrame
) -> DataFrame:
    """Return misclassified payments with their raw columns and features.

    Features whose names collide with a raw column get the suffix ``_dev``.
    """
    columns = [name for name in FEATURE_COLUMNS if name != "id"]
    aliases = {
        name: f"{name}_dev" if name in LABELLED_COLUMNS else name for name in columns
    }
    renamed = features.selectExpr(
        "id", *[f"{old} AS {new}" for old, new in aliases.items()]
    )
    errors = scored_payments.where(is_misclassified()).join(renamed, "id")
    return errors.selectExpr(
        "model", *RAW_COLUMNS, *aliases.values(), "fraud", "fraud_predicted"
    )


def find_shared_errors(scored_payments: DataFrame, min_models: int = 2) -> DataFrame:
    """Return payments misclassified by at least ``min_models`` models, listing those models."""
    wrong_models = sort_array(collect_list(when(is_misclassified(), col("model"))))
    error_summary = scored_payments.groupBy("id", "fraud", "amount").agg(
        count("*").cast("int").alias("n_models"),
        count_if(is_misclassified()).cast("int").alias("n_wrong"),
        array_join(wrong_models, ",").alias("wrong_models"),
        bool_and(is_misclassified()).alias("all_wrong"),
    )
    return error_summary.where(col("n_wrong") >= min_models)


def with_score_quantiles(
    scored: DataFrame,
    probabilities: Mapping[str, float],
    reference_df: DataFrame | None = None,
) -> DataFrame:
    """Add exact score quantiles per model, computed over ``reference_df`` (default: ``scored``)."""
    values = (scored if reference_df is None else reference_df).selectExpr(
        "model", "score AS value"
    )
    quantiles = exact_quantiles(values, ["model"], probabilities)
    return scored.join(broadcast_summary(quantiles), "model", "left")
