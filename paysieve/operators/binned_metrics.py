"""Approximate curve metrics from binned scores, for datasets too large to sort.

A single scan counts scores into equal-width log-odds bins, which preserve resolution
near 0 and 1. Only the ordering within a bin is lost, and the bin counts bound the
resulting error. Models whose error bound exceeds the tolerance fall back to exact
computation, so the tolerances hold for any score distribution.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from paysieve.operators import metrics
from paysieve.operators.lookup import broadcast_summary, materialize_summary

BINS_PER_LOG_ODDS = 256
MAX_LOG_ODDS = 40.0

ROC_AUC_RELATIVE_TOLERANCE = 0.002
PRECISION_RELATIVE_TOLERANCE = 0.01
F2_TOLERANCE = 0.005


def binned_threshold_counts(scored_df: DataFrame) -> DataFrame:
    """Binned version of ``metrics.class_counts_by_threshold`` for scores in [0, 1].

    ``threshold`` is the bin's minimum score; ``mixed`` is 1 if it has multiple distinct scores.
    """
    log_odds = (
        f"coalesce(ln(score) - log1p(-score), if(score > 0.5, 1, -1) * {MAX_LOG_ODDS}D)"
    )
    bin_no = expr(
        f"floor(greatest({log_odds}, -{MAX_LOG_ODDS}D) * {BINS_PER_LOG_ODDS})"
    )
    bins_df = scored_df.groupBy("model", bin_no.alias("bin_no")).agg(
        F.min("score").alias("threshold"),
        expr("int(min(score) < max(score))").alias("mixed"),
        *metrics.class_count_aggregates(),
    )
    return materialize_summary(bins_df.drop("bin_no"))


def estimate_areas(scored_df: DataFrame) -> DataFrame:
    """Return class counts, ROC AUC and average precision per model, within the tolerances above."""
    # Precision at a fraud row is highest if it ranks above the bin's legitimate rows, lowest if below.
    best_precision = "caught / (caught + stopped - honest)"
    worst_precision = "(caught - frauds + 1) / (caught - frauds + 1 + stopped)"
    precision_spread = (
        f"if(frauds > 0, mixed * frauds * ({best_precision} - {worst_precision}), 0)"
    )
    roc_error_bound = "try_divide(sum(mixed * frauds * (honest / 2)), double(sum(frauds)) * sum(honest))"

    def compute_areas(counts_df: DataFrame, *extra_aggs: Column) -> DataFrame:
        return (
            metrics.with_cumulative_counts(counts_df)
            .groupBy("model")
            .agg(*metrics.curve_area_aggregates(), *extra_aggs)
        )

    estimates_df = compute_areas(
        binned_threshold_counts(scored_df),
        expr(roc_error_bound).alias("roc_doubt"),
        expr(f"try_divide(sum({precision_spread}), sum(frauds))").alias(
            "precision_doubt"
        ),
    )
    exceeds_tolerance = expr(
        f"roc_doubt > {ROC_AUC_RELATIVE_TOLERANCE} * (roc_auc - roc_doubt) OR"
        f" precision_doubt > {PRECISION_RELATIVE_TOLERANCE} * (average_precision - precision_doubt)"
    )
    return _fall_back_to_exact(
        exceeds_tolerance, estimates_df, scored_df, compute_areas
    ).drop("roc_doubt", "precision_doubt")


def estimate_best_thresholds(scored_df: DataFrame) -> DataFrame:
    """Approximate ``metrics.select_best_thresholds`` to within ``F2_TOLERANCE`` of the best F2.

    The counts reported for the selected threshold are exact.
    """
    # At best, a threshold inside a bin flags all of its fraud rows and none of its legitimate rows.
    f2_upper_bound = expr(
        "max(try_divide(5 * tp, 5 * tp + 4 * fn + fp - mixed * honest))"
    )
    estimates_df = metrics.select_best_thresholds(
        metrics.threshold_metrics(binned_threshold_counts(scored_df)),
        f2_upper_bound.alias("ceiling"),
    )
    exceeds_tolerance = col("ceiling") - col("f2") > F2_TOLERANCE
    return _fall_back_to_exact(
        exceeds_tolerance,
        estimates_df,
        scored_df,
        lambda counts_df: metrics.select_best_thresholds(
            metrics.threshold_metrics(counts_df)
        ),
    ).drop("ceiling")


def _fall_back_to_exact(
    exceeds_tolerance: Column,
    estimates_df: DataFrame,
    scored_df: DataFrame,
    metric_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Recompute out-of-tolerance estimates by applying ``metric_fn`` to the unbinned counts."""
    estimates_df = materialize_summary(estimates_df)
    exceeds_tolerance = exceeds_tolerance.eqNullSafe(True)
    fallback_models_df = estimates_df.where(exceeds_tolerance).select("model")
    if fallback_models_df.isEmpty():
        return estimates_df
    fallback_scores_df = scored_df.join(
        broadcast_summary(fallback_models_df), "model", "left_semi"
    )
    exact_df = metric_fn(metrics.class_counts_by_threshold(fallback_scores_df))
    return estimates_df.where(~exceeds_tolerance).unionByName(
        exact_df, allowMissingColumns=True
    )
