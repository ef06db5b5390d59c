"""Jobs that build complete feature tables and the fitted state they depend on.

A job that needs saved state takes the ``output_dir`` of the job that fitted it. If
that directory is omitted, the job first fits the state on ``payments`` and saves it.
"""

from pyspark.sql import DataFrame, SparkSession

from paysieve.operators.cleaning import fill_nulls
from paysieve.operators.features import FeatureState, build_feature_table
from paysieve.operators.flows import DICTIONARY_COLUMNS, encode_flows, fit_flows
from paysieve.operators.history import with_history
from paysieve.operators.statistics import fit_statistics
from paysieve.plans.stages import load_flow_dictionary, store_flow_dictionary
from paysieve.runtime import checkpoint_table, new_shared_path, run_concurrently
from paysieve.sources.storage import (
    get_current_version,
    export_csv,
    publish,
    write_table,
)
from paysieve.sources.tables import read_batch, read_feed, read_payments


def fit_flow_dictionary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the dictionary that maps each payment flow to an integer code."""
    flows = fit_flows(fill_nulls(read_payments(spark, data_dir)))
    with publish(spark, output_dir) as version_dir:
        return store_flow_dictionary(flows, version_dir)


def encode_batch_flows(
    spark: SparkSession, data_dir: str, *, dictionary_dir: str | None = None
) -> DataFrame:
    """Encode the batch's flows with the saved dictionary, mapping unseen flows to -1."""
    dictionary = _load_or_fit_dictionary(spark, data_dir, dictionary_dir)
    batch = fill_nulls(read_batch(spark, data_dir))
    return encode_flows(batch, dictionary).select("id", *DICTIONARY_COLUMNS)


def fit_feature_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the means, standard deviations and outlier fences of the payment history."""
    statistics = fit_statistics(fill_nulls(read_payments(spark, data_dir)))
    with publish(spark, output_dir) as version_dir:
        return write_table(statistics, f"{version_dir}/statistics")


def build_training_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the feature table from the labelled payment history and save it with the fitted state."""
    payments = fill_nulls(read_payments(spark, data_dir))
    state, payments_with_history = run_concurrently(
        spark, lambda: FeatureState.fit(payments), lambda: with_history(payments)
    )
    with publish(spark, output_dir) as version_dir:
        features, *_ = run_concurrently(
            spark,
            lambda: export_csv(
                state.transform(payments_with_history), f"{version_dir}/features"
            ),
            lambda: write_table(payments, f"{version_dir}/payments"),
            lambda: store_flow_dictionary(state.flows, version_dir),
            lambda: state.save(f"{version_dir}/feature_state"),
        )
    return features


def transform_new_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    dictionary_dir: str | None = None,
) -> DataFrame:
    """Build features for the labelled batch using saved flow codes and statistics fitted on the batch."""
    dictionary = _load_or_fit_dictionary(spark, data_dir, dictionary_dir)
    batch = fill_nulls(read_batch(spark, data_dir))
    with publish(spark, output_dir) as version_dir:
        features = build_feature_table(
            write_table(batch, f"{version_dir}/payments"), dictionary
        )
        return export_csv(features, f"{version_dir}/features")


def frozen_feed_features(
    spark: SparkSession, data_dir: str, *, state_dir: str | None = None
) -> DataFrame:
    """Build the model inputs of unlabelled live payments from a stored feature state."""
    if state_dir is None:
        state_dir = new_shared_path(spark)
        fitted_state = FeatureState.fit(fill_nulls(read_payments(spark, data_dir)))
        with publish(spark, state_dir) as version_dir:
            fitted_state.save(f"{version_dir}/feature_state")
    version_dir = get_current_version(spark, state_dir, "feature state")
    state, feed = run_concurrently(
        spark,
        lambda: FeatureState.load(spark, f"{version_dir}/feature_state"),
        lambda: with_history(checkpoint_table(fill_nulls(read_feed(spark, data_dir)))),
    )
    return state.transform(feed)


def _load_or_fit_dictionary(
    spark: SparkSession, data_dir: str, dictionary_dir: str | None
) -> DataFrame:
    if dictionary_dir is None:
        dictionary_dir = new_shared_path(spark)
        fit_flow_dictionary(spark, data_dir, dictionary_dir)
    return load_flow_dictionary(spark, dictionary_dir)
