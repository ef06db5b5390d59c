"""Jobs that split, scale, weight and rebalance the payment history for training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from paysieve.operators import sampling
from paysieve.operators.cleaning import fill_nulls
from paysieve.operators.features import FeatureState, build_feature_table
from paysieve.operators.history import with_history
from paysieve.operators.lookup import broadcast_summary
from paysieve.operators.neighbours import APPROXIMATE_RECALL, nearest_neighbours
from paysieve.operators.oversampling import (
    generate_synthetic_frauds,
    append_synthetic_frauds,
)
from paysieve.operators.preparation import (
    NON_FEATURE_COLUMNS,
    PreparedData,
    prepare_unsplit_vectors,
)
from paysieve.operators.scaling import Scaler
from paysieve.runtime import checkpoint_table, run_concurrently
from paysieve.sources.storage import publish, write_table
from paysieve.sources.tables import read_batch, read_payments


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out exactly 30% of each class for testing, using a reproducible random split."""
    split = sampling.with_split(_read_labels(spark, data_dir))
    class_counts = split.groupBy("fraud").agg(
        count("*").alias("class_rows"),
        count_if(col("split") == "test").alias("class_test_rows"),
    )
    with_counts = split.join(broadcast_summary(class_counts), "fraud")
    return with_counts.select(*NON_FEATURE_COLUMNS, "class_rows", "class_test_rows")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign payments to five shuffled folds, stratified by class."""
    return sampling.with_folds(_read_labels(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight payments so that the fraud and non-fraud classes have equal total weight."""
    labels = _read_labels(spark, data_dir)
    class_counts = sampling.class_sizes(labels)
    return labels.withColumns(
        {
            "balanced_weight": sampling.balanced_weight(*class_counts),
            "positive_weight": sampling.positive_weight(*class_counts),
        }
    )


def prepare_training_set(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the split, scaled inputs shared by all models, and save the fitted preprocessor."""
    data = PreparedData.from_payments(read_payments(spark, data_dir))
    scaled = data.preprocessor.scaler.scaled_columns(data.features, NON_FEATURE_COLUMNS)
    with publish(spark, output_dir) as folder:
        prepared, _ = run_concurrently(
            spark,
            lambda: write_table(scaled, f"{folder}/prepared"),
            lambda: data.preprocessor.save(spark, folder),
        )
    return prepared


def standardize_batch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a scaler on historical features, save it, and apply it to the batch features."""
    payments = fill_nulls(read_payments(spark, data_dir))
    state, history, batch = run_concurrently(
        spark,
        lambda: FeatureState.fit(payments),
        lambda: with_history(payments),
        lambda: checkpoint_table(fill_nulls(read_batch(spark, data_dir))),
    )
    scaler, batch_features = run_concurrently(
        spark,
        lambda: Scaler.fit(state.transform(history)),
        lambda: build_feature_table(batch, dictionary=state.flows),
    )
    with publish(spark, output_dir) as folder:
        scaler.save(spark, f"{folder}/scaler")
    return Scaler.load(spark, f"{folder}/scaler").scaled_columns(batch_features, ["id"])


def fraud_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each fraud's five exact nearest neighbours within the fraud class."""
    return nearest_neighbours(_build_fraud_vectors(spark, data_dir))


def approx_fraud_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each fraud's five approximate nearest neighbours within a very large fraud class."""
    return nearest_neighbours(
        _build_fraud_vectors(spark, data_dir), recall=APPROXIMATE_RECALL
    )


def smote_oversample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SMOTE-balanced history and return the synthetic frauds with their provenance."""
    vectors = prepare_unsplit_vectors(read_payments(spark, data_dir))
    synthetic_frauds = generate_synthetic_frauds(vectors, sampling.class_sizes(vectors))
    with publish(spark, output_dir) as folder:
        write_table(
            append_synthetic_frauds(vectors, synthetic_frauds), f"{folder}/balanced"
        )
    return synthetic_frauds


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_payments(spark, data_dir).select("id", "fraud")


def _build_fraud_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    vectors = prepare_unsplit_vectors(read_payments(spark, data_dir))
    return checkpoint_table(vectors.where("fraud = 1").select("id", "features"))
