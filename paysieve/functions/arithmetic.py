"""Arithmetic expressions that handle edge cases such as zero divisors and constant columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    lit,
    stddev_pop,
    stddev_samp,
    try_divide,
    when,
)

IQR_MULTIPLIER = 1.5


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def zscore(value: Column, mean: Column, std: Column) -> Column:
    """Return the z-score, or 0 if the standard deviation is 0 or any input is null."""
    return safe_divide(value - mean, std)


def tukey_fences(q1: Column, q3: Column) -> dict[str, Column]:
    """Return Tukey's outlier fences as the columns ``lower_fence`` and ``upper_fence``."""
    margin = IQR_MULTIPLIER * (q3 - q1)
    return {"lower_fence": q1 - margin, "upper_fence": q3 + margin}


def outside(value: Column, lower: Column, upper: Column) -> Column:
    """Return true if ``value`` is strictly below ``lower`` or strictly above ``upper``."""
    return (value < lower) | (value > upper)


def stable_mean(value: Column) -> Column:
    """Aggregate function: return the mean, with no rounding error for a constant column."""
    return when(F.min(value) == F.max(value), F.min(value)).otherwise(avg(value))


def stable_stddev(value: Column, *, population: bool = False) -> Column:
    """Aggregate function: return the standard deviation, exactly 0 for a constant column.

    Floating-point error from merging partial aggregates can give a constant column a tiny
    non-zero standard deviation, and dividing by that would amplify noise into large scores.
    """
    std = stddev_pop(value) if population else stddev_samp(value)
    return std * (F.min(value) != F.max(value)).cast("int")
