"""Summary statistics that compare fraud and non-fraud payments."""

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_samp,
    greatest,
    least,
    lit,
    when,
)

from paysieve.functions.arithmetic import (
    tukey_fences,
    outside,
    stable_mean,
    stable_stddev,
)
from paysieve.functions.payment import age_gap, is_failure
from paysieve.functions.student import (
    degrees_of_freedom,
    sample_summary,
    t_statistic,
    two_sided_p_value,
)
from paysieve.operators.lookup import broadcast_summary, materialize_summary
from paysieve.operators.ordered import with_row_number
from paysieve.operators.quantiles import (
    QUARTILES,
    approximate_quartiles,
    exact_quantiles,
    melt,
    outlier_fences,
)
from paysieve.runtime import create_local_table


def null_counts(payments: DataFrame) -> DataFrame:
    """Return each column's type, null and non-null counts, and null count on failed payments."""
    struct_exprs = ", ".join(
        f"('{name}' AS column_name, '{data_type}' AS data_type,"
        f" count(*) - count(`{name}`) AS null_count, count(`{name}`) AS non_null_count,"
        f" count_if(_failed AND `{name}` IS NULL) AS nulls_on_failed)"
        for name, data_type in payments.dtypes
    )
    return payments.withColumn("_failed", is_failure()).selectExpr(
        f"inline(array({struct_exprs}))"
    )


def class_counts(payments: DataFrame) -> DataFrame:
    """Return one row with the size of each class and the fraud percentage."""
    return payments.selectExpr(
        "count(*) AS n_payments",
        "count_if(fraud = 1) AS n_fraud",
        "count_if(fraud = 0) AS n_nonfraud",
        "100 * avg(fraud) AS fraud_percent",
    )


def describe_by_class(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles per class and column."""
    value = col("value")
    moments = [stable_mean(value).alias("mean"), stable_stddev(value).alias("std")]
    summary = exact_quantiles(
        melt(df, columns, ["fraud"]),
        ["fraud", "feature"],
        QUARTILES,
        [*_count_min_max_aggregates(), *moments],
    )
    return summary.select(
        "fraud", "feature", "n", "mean", "std", "minimum", *QUARTILES, "maximum"
    )


def sketch_by_class(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, min, max and approximate quartiles per class and column in a single scan."""
    grouped = melt(df, columns, ["fraud"]).groupBy("fraud", "feature")
    summary = grouped.agg(*_count_min_max_aggregates(), *approximate_quartiles("value"))
    return summary.select("fraud", "feature", "n", "minimum", *QUARTILES, "maximum")


def t_tests_by_class(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute class sizes, class means and a t-test of non-fraud minus fraud for each column."""
    summaries = _two_sample_summaries(
        melt(df, columns, ["fraud"]), columns, col("fraud") == 0
    )
    nonfraud, fraud = col("first"), col("second")
    return summaries.select(
        "feature",
        nonfraud["n"].alias("n_nonfraud"),
        fraud["n"].alias("n_fraud"),
        nonfraud["mean"].alias("mean_nonfraud"),
        fraud["mean"].alias("mean_fraud"),
        degrees_of_freedom(nonfraud, fraud).alias("df"),
        t_statistic(nonfraud, fraud).alias("t_statistic"),
    ).withColumn("p_value", two_sided_p_value(col("t_statistic"), col("df")))


def flag_outliers(values: DataFrame, fences_by_feature: DataFrame) -> DataFrame:
    """Join long-format values to their feature's Tukey fences and add ``is_outlier``."""
    with_fences = values.join(broadcast_summary(fences_by_feature), "feature", "left")
    is_outlier = outside(col("value"), col("lower_fence"), col("upper_fence"))
    return with_fences.withColumn("is_outlier", is_outlier)


def outlier_rates(payments: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute outlier counts and rates per column and class, using the whole table's fences."""
    flagged = flag_outliers(
        melt(payments, columns, ["fraud"]), outlier_fences(payments, columns)
    )
    return flagged.groupBy("feature", "fraud").agg(
        count("*").alias("n"),
        count_if("is_outlier").alias("n_outliers"),
        _outlier_percent(lit(True)).alias("outlier_percent"),
    )


def measure_drift(
    history: DataFrame, batch: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compare each column's mean and outlier rate with ``history``, using the historical fences."""
    values = melt(history, columns).withColumn("is_history", lit(True))
    values = values.unionByName(
        melt(batch, columns).withColumn("is_history", lit(False))
    )
    is_history = col("is_history")
    summaries = _two_sample_summaries(
        flag_outliers(values, outlier_fences(history, columns)),
        columns,
        is_history,
        _outlier_percent(is_history).alias("history_outlier_percent"),
        _outlier_percent(~is_history).alias("batch_outlier_percent"),
    )
    return summaries.select(
        "feature",
        col("first.mean").alias("history_mean"),
        col("second.mean").alias("batch_mean"),
        t_statistic(col("first"), col("second")).alias("t_statistic"),
        "history_outlier_percent",
        "batch_outlier_percent",
    )


def correlations_by_class(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the Pearson correlation matrix per class in long format; null for constant columns."""
    pairs = list(combinations(columns, 2))
    moments = df.groupBy("fraud").agg(
        *[stable_stddev(col(name)).alias(f"std_{name}") for name in columns],
        *[covar_samp(a, b).alias(f"cov_{a}_{b}") for a, b in pairs],
    )

    def covariance_expr(a: str, b: str) -> str:
        if a == b:
            return f"std_{a} * std_{b}"
        return f"cov_{a}_{b}" if (a, b) in pairs else f"cov_{b}_{a}"

    struct_exprs = ", ".join(
        f"('{a}' AS feature_a, '{b}' AS feature_b,"
        f" try_divide({covariance_expr(a, b)}, std_{a} * std_{b}) AS correlation)"
        for a, b in product(columns, repeat=2)
    )
    return moments.selectExpr("fraud", f"inline(array({struct_exprs}))")


def category_counts(payments: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count payments and frauds per value of each categorical column, ranked by frequency."""
    counts = (
        payments.unpivot("fraud", list(columns), "column_name", "category")
        .groupBy("column_name", "category")
        .agg(count("*").alias("n_payments"), F.sum("fraud").alias("n_fraud"))
    )
    order_by = [-col("n_payments"), "category"]
    return with_row_number(
        materialize_summary(counts), ["column_name"], order_by, "frequency_rank"
    )


def party_pair_counts(payments: DataFrame) -> DataFrame:
    """Count payments by class, sender, receiver and their ages."""
    pairs = payments.groupBy(
        "fraud", "sender_id", "sender_age", "receiver_id", "receiver_age"
    )
    return pairs.agg(
        age_gap().alias("age_diff_sender_receiver"), count("*").alias("n_payments")
    )


def box_plots_by_class(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts per class and column."""
    keys = ["fraud", "feature"]
    values = melt(df, columns, ["fraud"])
    quartiles = exact_quantiles(values, keys, QUARTILES)
    value = col("value")
    lower, upper = tukey_fences(col("q1"), col("q3")).values()
    grouped = values.join(broadcast_summary(quartiles), keys).groupBy(*keys, *QUARTILES)
    return grouped.agg(
        count("*").alias("n"),
        least(F.min(when(value >= lower, value)), "q1").alias("whisker_low"),
        greatest(F.max(when(value <= upper, value)), "q3").alias("whisker_high"),
        count_if(value < lower).alias("n_below"),
        count_if(value > upper).alias("n_above"),
    ).select(
        *keys, "n", "whisker_low", *QUARTILES, "whisker_high", "n_below", "n_above"
    )


def _count_min_max_aggregates() -> list[Column]:
    return [
        count("*").alias("n"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
    ]


def _outlier_percent(condition: Column) -> Column:
    return 100 * avg(when(condition, col("is_outlier").cast("int")))


def _two_sample_summaries(
    values: DataFrame,
    columns: Sequence[str],
    in_first_sample: Column,
    *extra_aggs: Column,
) -> DataFrame:
    """Return ``first`` and ``second`` sample summaries for every feature, even one with no rows."""
    placeholders = create_local_table(
        values.sparkSession, [(name,) for name in columns], "feature string"
    )
    grouped = values.unionByName(placeholders, allowMissingColumns=True).groupBy(
        "feature"
    )
    return grouped.agg(
        sample_summary(when(in_first_sample, col("value"))).alias("first"),
        sample_summary(when(~in_first_sample, col("value"))).alias("second"),
        *extra_aggs,
    )
