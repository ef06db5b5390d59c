"""Means, standard deviations and IQR fences for payment z-scores and outlier flags."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from paysieve.functions.arithmetic import outside, stable_mean, stable_stddev, zscore
from paysieve.operators.lookup import broadcast_summary, materialize_summary
from paysieve.operators.quantiles import outlier_fences
from paysieve.runtime import run_concurrently

GLOBAL_GROUP = "all"
FENCE_COLUMNS = ("lower_fence", "upper_fence")


@dataclass(frozen=True)
class StatisticsConfig:
    """Specifies the statistics to compute for each column. The defaults match the feature table.

    ``fenced`` columns get an outlier flag and ``overall`` columns a global z-score. Each
    ``(column, group)`` pair in ``within`` gets a z-score grouped by the integer ``group`` column.
    """

    fenced: tuple[str, ...] = ("amount",)
    overall: tuple[str, ...] = ("amount", "sender_age", "receiver_age")
    within: tuple[tuple[str, str], ...] = (
        ("amount", "sender_age"),
        ("amount", "receiver_age"),
        ("bankfees", "sender_age"),
        ("bankfees", "receiver_age"),
        ("sender_age", "receiver_age"),
    )


DEFAULT_STATISTICS_CONFIG = StatisticsConfig()


def fit_moments(
    payments: DataFrame, config: StatisticsConfig = DEFAULT_STATISTICS_CONFIG
) -> DataFrame:
    """Compute ``n``, ``mean`` and sample ``std`` per ``feature``, ``grouped_by`` and ``group_value``."""
    global_pairs = [
        (name, GLOBAL_GROUP) for name in dict.fromkeys(config.fenced + config.overall)
    ]
    structs_sql = ", ".join(
        f"('{name}' AS feature, '{group_col}' AS grouped_by,"
        f" {0 if group_col == GLOBAL_GROUP else group_col} AS group_value, double({name}) AS value)"
        for name, group_col in [*global_pairs, *config.within]
    )
    value = col("value")
    return (
        payments.selectExpr(f"inline(array({structs_sql}))")
        .groupBy("feature", "grouped_by", "group_value")
        .agg(
            count("*").alias("n"),
            stable_mean(value).alias("mean"),
            stable_stddev(value).alias("std"),
        )
    )


def fit_statistics(
    payments: DataFrame, config: StatisticsConfig = DEFAULT_STATISTICS_CONFIG
) -> DataFrame:
    """Compute ``fit_moments`` and add ``FENCE_COLUMNS`` to the global row of each ``fenced`` column."""
    moments, fences = run_concurrently(
        payments.sparkSession,
        lambda: materialize_summary(fit_moments(payments, config)),
        lambda: broadcast_summary(outlier_fences(payments, config.fenced)),
    )
    fences = fences.withColumn("grouped_by", lit(GLOBAL_GROUP))
    statistics = moments.join(fences, ["feature", "grouped_by"], "left")
    return materialize_summary(statistics.select(*moments.columns, *FENCE_COLUMNS))


def with_global_zscores(
    payments: DataFrame,
    statistics: DataFrame,
    config: StatisticsConfig = DEFAULT_STATISTICS_CONFIG,
) -> DataFrame:
    """Add ``<column>_outlier`` and ``<column>_zscore`` using the fitted global statistics."""
    rows = statistics.where(col("grouped_by") == GLOBAL_GROUP).collect()
    stats_by_feature = {row.feature: row.asDict() for row in rows}

    def apply_stats(func: Callable[..., Column], name: str, *fields: str) -> Column:
        literals = [
            lit(stats_by_feature.get(name, {}).get(field)).cast("double")
            for field in fields
        ]
        return func(col(name), *literals)

    flags = {
        f"{c}_outlier": apply_stats(outside, c, *FENCE_COLUMNS).cast("int")
        for c in config.fenced
    }
    zscores = {
        f"{c}_zscore": apply_stats(zscore, c, "mean", "std") for c in config.overall
    }
    return payments.withColumns(flags | zscores)


def with_group_zscores(
    payments: DataFrame,
    moments: DataFrame,
    config: StatisticsConfig = DEFAULT_STATISTICS_CONFIG,
) -> DataFrame:
    """Add ``<column>_zscore_<group>`` using the fitted per-group statistics, or 0 if undefined."""
    moments = broadcast_summary(moments)
    for name, group_col in config.within:
        group_stats = moments.where(
            f"feature = '{name}' AND grouped_by = '{group_col}'"
        )
        payments = (
            payments.join(
                group_stats.selectExpr(f"group_value AS {group_col}", "mean", "std"),
                group_col,
                "left",
            )
            .withColumn(
                f"{name}_zscore_{group_col}", zscore(col(name), col("mean"), col("std"))
            )
            .drop("mean", "std")
        )
    return payments
