"""Histograms and kernel density estimates."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, stddev_samp, when

from paysieve.operators.lookup import broadcast_summary, materialize_summary
from paysieve.operators.quantiles import melt

DENSITY_POINTS = 200


def compute_histograms(df: DataFrame, bins: Mapping[str, int]) -> DataFrame:
    """Count rows (``n``) per equal-width bin over each column's range, including empty bins.

    The last bin includes the maximum. A constant column's range is padded by 0.5 on each side.
    """
    values = melt(df, list(bins))
    padding = when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    n_bins = coalesce(*[when(col("feature") == name, k) for name, k in bins.items()])
    ranges = materialize_summary(
        values.groupBy("feature").agg(
            (F.min("value") - padding).alias("low"),
            (F.max("value") + padding).alias("high"),
            n_bins.alias("n_bins"),
        )
    )
    bin_no = expr(
        "int(least(floor((value - low) * n_bins / (high - low)), n_bins - 1))"
    )
    values_with_range = values.join(broadcast_summary(ranges), "feature")
    counts = values_with_range.groupBy("feature", bin_no.alias("bin_no")).count()
    all_bins = ranges.selectExpr("*", "explode(sequence(0, n_bins - 1)) AS bin_no")
    return all_bins.join(counts, ["feature", "bin_no"], "left").selectExpr(
        "feature",
        "bin_no",
        "low + (high - low) * bin_no / n_bins AS bin_start",
        "low + (high - low) * (bin_no + 1) / n_bins AS bin_end",
        "coalesce(count, 0) AS n",
    )


def estimate_densities(
    df: DataFrame, columns: Sequence[str], n_points: int = DENSITY_POINTS
) -> DataFrame:
    """Compute a Gaussian KDE with Scott's bandwidth over each non-constant column's range."""
    values = melt(df, columns)
    kde_params = values.groupBy("feature").agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        (stddev_samp("value") * F.pow(count("*"), -1 / 5)).alias("bandwidth"),
    )
    grid_values = (
        values.groupBy("feature", "value")
        .count()
        .join(broadcast_summary(kde_params.where("low < high")), "feature")
        .selectExpr("*", f"explode(sequence(0, {n_points - 1})) AS point_no")
        .selectExpr("*", f"low + (high - low) * point_no / {n_points - 1} AS x")
    )
    kernel = expr("exp(-pow((x - value) / bandwidth, 2) / 2) / bandwidth") / math.sqrt(
        math.tau
    )
    return grid_values.groupBy("feature", "point_no", "x", "bandwidth").agg(
        (F.sum(kernel * col("count")) / F.sum("count")).alias("density")
    )
