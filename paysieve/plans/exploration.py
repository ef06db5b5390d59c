"""Jobs that profile the labelled history. Unless one says otherwise, null numbers count as 0."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from paysieve.functions.payment import age_gap, calendar_features
from paysieve.operators import distributions, profiling
from paysieve.operators.cleaning import fill_nulls
from paysieve.operators.features import build_feature_table
from paysieve.operators.history import with_history
from paysieve.operators.quantiles import melt, outlier_fences
from paysieve.runtime import checkpoint_table, run_concurrently
from paysieve.schema import MODEL_INPUTS, NUMERIC_COLUMNS
from paysieve.sources.storage import publish, write_table
from paysieve.sources.tables import read_batch, read_payments

BOX_PLOT_COLUMNS = (
    *NUMERIC_COLUMNS,
    "age_diff_sender_receiver",
    "transaction_time_diff",
    "pensionpaid_transaction_days_diff",
    "seconds_diff_last_failed",
)
TIME_BINS = {"hour": 24, "weekday": 7}


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values of each column, and how many of them are on failed payments."""
    return profiling.null_counts(read_payments(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how rare fraud is."""
    return profiling.class_counts(read_payments(spark, data_dir))


def describe_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise amount, fee and ages per class, with exact quartiles."""
    return profiling.describe_by_class(
        _read_filled_payments(spark, data_dir), NUMERIC_COLUMNS
    )


def approx_class_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise amount, fee and ages per class in a single scan, with approximate quartiles."""
    return profiling.sketch_by_class(
        _read_filled_payments(spark, data_dir), NUMERIC_COLUMNS
    )


def class_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the classes differ in amount, fee and ages, with nulls filled or dropped."""
    payments = read_payments(spark, data_dir)

    def tested(rule: str, rows: DataFrame) -> DataFrame:
        tests = profiling.t_tests_by_class(rows, NUMERIC_COLUMNS)
        return tests.select(lit(rule).alias("null_rule"), "*").drop(
            "mean_nonfraud", "mean_fraud"
        )

    return tested("filled", fill_nulls(payments)).union(
        tested("dropped", payments.na.drop())
    )


def iqr_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the payments whose amount, fee or ages lie outside the interquartile fences."""
    payments = _read_filled_payments(spark, data_dir)
    values = melt(payments, NUMERIC_COLUMNS, ["id", "fraud"])
    marked = profiling.flag_outliers(values, outlier_fences(payments, NUMERIC_COLUMNS))
    return marked.where("is_outlier").selectExpr(
        "feature", "id", "fraud", "value AS feature_value", "lower_fence", "upper_fence"
    )


def outlier_rate_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show what share of each class the outlier rule catches, per numeric column."""
    return profiling.outlier_rates(
        _read_filled_payments(spark, data_dir), NUMERIC_COLUMNS
    )


def correlation_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how amount, fee and ages move together in the two classes."""
    return profiling.correlations_by_class(
        _read_filled_payments(spark, data_dir), NUMERIC_COLUMNS
    )


def category_fraud_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments and frauds per status and per flow, ranked by frequency."""
    return profiling.category_counts(
        _read_filled_payments(spark, data_dir), ["status", "flowname"]
    )


def pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show who pays whom how often, with both ages, per class."""
    return profiling.party_pair_counts(_read_filled_payments(spark, data_dir))


def exploratory_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the eight main profile tables, and return the summary per class and column."""
    parts = (
        describe_by_class,
        null_profile,
        class_balance,
        class_t_test,
        outlier_rate_by_class,
        correlation_by_class,
        category_fraud_counts,
        pair_counts,
    )
    with publish(spark, output_dir) as folder:

        def store(job) -> DataFrame:
            return write_table(job(spark, data_dir), f"{folder}/{job.__name__}")

        summary, *_ = run_concurrently(spark, *[partial(store, job) for job in parts])
    return summary


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give the numbers behind per-class box plots of raw and derived features."""
    derived = with_history(_read_filled_payments(spark, data_dir)).withColumns(
        {"age_diff_sender_receiver": age_gap(), **calendar_features()}
    )
    plotted = checkpoint_table(derived.select("fraud", *BOX_PLOT_COLUMNS))
    return profiling.box_plots_by_class(plotted, BOX_PLOT_COLUMNS)


def fraud_time_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show at which hours and on which weekdays fraud happens."""
    bins = distributions.compute_histograms(
        _read_fraud_times(spark, data_dir), TIME_BINS
    )
    return bins.withColumnRenamed("n", "n_fraud")


def fraud_time_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth the hours and weekdays of fraud into density curves."""
    return distributions.estimate_densities(
        _read_fraud_times(spark, data_dir), list(TIME_BINS)
    )


def feature_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check how well each model input separates the classes, before any training."""
    tests = profiling.t_tests_by_class(
        build_feature_table(_read_filled_payments(spark, data_dir)), MODEL_INPUTS
    )
    return tests.select("feature", "mean_nonfraud", "mean_fraud", "t_statistic")


def batch_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the batch with the history, to see whether the stored statistics still fit."""
    batch = fill_nulls(read_batch(spark, data_dir))
    return profiling.measure_drift(
        _read_filled_payments(spark, data_dir), batch, NUMERIC_COLUMNS
    )


def _read_filled_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill_nulls(read_payments(spark, data_dir))


def _read_fraud_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_payments(spark, data_dir)
        .where("fraud = 1")
        .withColumns(calendar_features())
    )
