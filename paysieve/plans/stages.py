"""Shared pipeline stages and I/O for the artifacts passed between jobs."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from paysieve.functions.confusion import DEFAULT_THRESHOLD, apply_threshold
from paysieve.models.boosting import BoostedModel
from paysieve.models.classifier import Classifier
from paysieve.models.supervised import FraudScorer, get_classifier_class, train_all
from paysieve.operators import metrics, reports
from paysieve.operators.cleaning import fill_nulls
from paysieve.operators.flows import DICTIONARY_COLUMNS
from paysieve.operators.preparation import NON_FEATURE_COLUMNS, PreparedData
from paysieve.operators.sampling import holdout_rows, training_rows
from paysieve.runtime import checkpoint_table, run_concurrently
from paysieve.schema import LABELLED_COLUMNS
from paysieve.sources.storage import (
    get_current_version,
    glob_paths,
    load_table,
    publish_once,
    list_published_versions,
    write_csv,
    write_table,
    write_tables,
)
from paysieve.sources.tables import read_payments


def store_flow_dictionary(flows: DataFrame, folder: str) -> DataFrame:
    """Write the fitted flow name-to-code mapping and return it as read back from storage."""
    return write_table(flows.select(*DICTIONARY_COLUMNS), f"{folder}/flow_dictionary")


def load_flow_dictionary(spark: SparkSession, dictionary_dir: str) -> DataFrame:
    """Load the dictionary published by ``fit_flow_dictionary`` or ``build_training_table``."""
    folder = get_current_version(spark, dictionary_dir, "flow dictionary")
    return load_table(spark, f"{folder}/flow_dictionary", "flow dictionary")


def find_latest_model_folder(
    spark: SparkSession, model_dir: str, model_cls: type[Classifier]
) -> str:
    """Find the latest version with this model type, as types can be retrained independently."""
    for folder in reversed(list_published_versions(spark, model_dir)):
        if glob_paths(spark, f"{folder}/*/{model_cls.name}"):
            return folder
    return get_current_version(spark, model_dir, "model")


def load_scorer(
    spark: SparkSession, model_dir: str, model_cls: type[Classifier] = BoostedModel
) -> FraudScorer:
    """Read the model that a training job published, with its feature state and scaler."""
    return FraudScorer.load(
        spark, find_latest_model_folder(spark, model_dir, model_cls), model_cls
    )


def train_scorer_if_missing(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    model_cls: type[Classifier] = BoostedModel,
) -> str:
    """Train a model on ``payments`` if none is published yet, and return ``model_dir``."""

    def train(folder: str) -> None:
        data = PreparedData.from_payments(read_payments(spark, data_dir))
        train_and_store(data, model_cls.train, folder)

    publish_once(spark, model_dir, train)
    return model_dir


def train_and_store(
    data: PreparedData, train_fn: Callable[[DataFrame], Classifier], folder: str
) -> DataFrame:
    """Train one model, save it with its preprocessor to ``folder``, and return its scores."""
    spark = data.features.sparkSession
    classifier, _ = run_concurrently(
        spark,
        lambda: train_fn(training_rows(data.vectors())),
        lambda: data.preprocessor.save(spark, folder),
    )
    return store_classifier(data, classifier, folder).drop("model")


def train_and_store_all(data: PreparedData, folder: str) -> DataFrame:
    """Train and save all three supervised models; return their scores with a ``model`` column."""
    spark = data.features.sparkSession
    classifiers, _ = run_concurrently(
        spark,
        lambda: train_all(training_rows(data.vectors())),
        lambda: data.preprocessor.save(spark, folder),
    )
    save_steps = [
        partial(store_classifier, data, classifier, folder)
        for classifier in classifiers
    ]
    return reduce(DataFrame.union, run_concurrently(spark, *save_steps))


def store_classifier(
    data: PreparedData, classifier: Classifier, folder: str
) -> DataFrame:
    """Save a model, its explanations, evaluation reports and the threshold tuned on the test set.

    Returns every payment's score. Only test rows are ranked.
    """
    report_folder = f"{folder}/reports/{classifier.name}"
    vectors = data.vectors()
    test_scores = checkpoint_table(
        classifier.score(holdout_rows(vectors).drop("split"))
    )

    def write_pr_curve_and_threshold() -> None:
        curve = write_table(
            metrics.pr_curve_with_best_threshold(test_scores),
            f"{report_folder}/pr_curve",
        )
        write_table(
            curve.where("is_cut").select("threshold"),
            f"{folder}/cuts/{classifier.name}",
        )

    scored_payments = test_scores.drop("fraud").join(data.payments, "id")
    report, *_ = run_concurrently(
        vectors.sparkSession,
        lambda: write_evaluation_reports(
            scored_payments, data.features, DEFAULT_THRESHOLD, report_folder
        ),
        write_pr_curve_and_threshold,
        lambda: write_tables(classifier.explanations(vectors), report_folder),
        lambda: classifier.save(folder),
    )
    train_scores = classifier.score(training_rows(vectors)).selectExpr(
        "model",
        *NON_FEATURE_COLUMNS,
        "fraud_predicted",
        "score AS fraud_predicted_proba",
    )
    ranked = report.withColumns({"model": lit(classifier.name), "split": lit("test")})
    ranked = ranked.select(*train_scores.columns, "fraud_rank")
    return ranked.unionByName(train_scores, allowMissingColumns=True)


def score_at_stored_threshold(
    payments: DataFrame, model_dir: str, model: str, folder: str
) -> DataFrame:
    """Rank and flag null-filled payments using a saved model and threshold, and write the report.

    Labels are optional. If present, the confusion matrix is also written.
    """
    spark = payments.sparkSession
    model_cls = get_classifier_class(model)
    version_dir = find_latest_model_folder(spark, model_dir, model_cls)
    scorer = FraudScorer.load(spark, version_dir, model_cls)
    (threshold,) = load_table(
        spark, f"{version_dir}/cuts/{model}", f"{model} cut"
    ).first() or [DEFAULT_THRESHOLD]
    scored = scorer.score(scorer.features(payments)).join(payments, "id")
    report = checkpoint_table(
        reports.with_fraud_rank(scored).select(
            "model",
            *[name for name in LABELLED_COLUMNS if name in payments.columns],
            apply_threshold(col("score"), threshold, inclusive=True).alias(
                "fraud_predicted"
            ),
            col("score").alias("fraud_predicted_proba"),
            "fraud_rank",
            lit(threshold).alias("threshold"),
        )
    )
    write_csv(report, f"{folder}/ranked_report")
    if "fraud" in report.columns:
        write_table(metrics.confusion_matrix(report, "threshold"), f"{folder}/metrics")
    return report


def evaluate_batch(scorer: FraudScorer, batch: DataFrame, folder: str) -> DataFrame:
    """Score and evaluate a labelled batch. Its labels affect the threshold but not the scores."""
    batch = write_table(fill_nulls(batch), f"{folder}/payments")
    features = write_table(scorer.features(batch), f"{folder}/features")
    scores = scorer.score(features, ["id", "fraud"])
    best = metrics.tune_thresholds(scores).first()
    threshold = best.threshold if best else DEFAULT_THRESHOLD
    predictions = scores.withColumn(
        "fraud_predicted", apply_threshold(col("score"), threshold, inclusive=True)
    )
    return write_evaluation_reports(
        predictions.drop("fraud").join(batch, "id"), features, threshold, folder
    )


def write_evaluation_reports(
    scored_payments: DataFrame, features: DataFrame, threshold: float, folder: str
) -> DataFrame:
    """Write one model's ranked report, metrics and misclassified rows; return the report."""
    report = checkpoint_table(reports.ranked_report(scored_payments))
    scored = report.withColumnRenamed("fraud_predicted_proba", "score")

    def write_metrics() -> None:
        evaluation = metrics.evaluate(scored).withColumn("threshold", lit(threshold))
        write_table(evaluation, f"{folder}/metrics")

    run_concurrently(
        report.sparkSession,
        write_metrics,
        lambda: write_csv(report.drop("model"), f"{folder}/ranked_report"),
        lambda: write_table(
            reports.get_misclassified_payments(scored, features),
            f"{folder}/misclassified",
        ),
    )
    return report.drop("model")
