"""Student's two-sample t-test with pooled variance."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    count,
    exp,
    lit,
    log1p,
    sequence,
    sqrt,
    struct,
    when,
)

from paysieve.functions.arithmetic import stable_mean, stable_stddev

MIN_P_VALUE = 1e-300

_LOG_STEP = 0.1
_STEPS_PER_SIDE = 450


def sample_summary(value: Column) -> Column:
    """Aggregate into a struct of ``n``, ``mean`` and ``scatter`` (sum of squared deviations)."""
    n = count(value)
    sum_of_squares = n * F.pow(stable_stddev(value, population=True), 2)
    return struct(
        n.alias("n"), stable_mean(value).alias("mean"), sum_of_squares.alias("scatter")
    )


def degrees_of_freedom(sample_a: Column, sample_b: Column) -> Column:
    """Return the degrees of freedom for a t-test between two sample summaries."""
    return sample_a["n"] + sample_b["n"] - 2


def t_statistic(sample_a: Column, sample_b: Column) -> Column:
    """Return the t-statistic for mean A minus mean B.

    The result is null if either sample is empty or both have zero variance.
    """
    pooled_variance = (sample_a["scatter"] + sample_b["scatter"]) / degrees_of_freedom(
        sample_a, sample_b
    )
    standard_error = sqrt(
        pooled_variance / sample_a["n"] + pooled_variance / sample_b["n"]
    )
    has_variance = sample_a["scatter"] + sample_b["scatter"] > 0
    return when(has_variance, (sample_a["mean"] - sample_b["mean"]) / standard_error)


def two_sided_p_value(t: Column, dof: Column) -> Column:
    """Return the two-sided p-value of a t-statistic, accurate to about twelve digits."""
    p = _tail_area(F.abs(t), dof) / _tail_area(lit(0.0), dof)
    return (
        when(t.isNull(), None).when(p < MIN_P_VALUE, 0.0).when(p > 1, 1.0).otherwise(p)
    )


def _tail_area(lower_bound: Column, dof: Column) -> Column:
    """Integrate the t density above ``lower_bound``, up to a factor that depends only on ``dof``.

    The trapezoid rule on a logarithmic grid converges geometrically here. It needs
    no gamma function, so it is as accurate for 10^12 rows as for ten.
    """

    def add_term(acc: Column, step: Column) -> Column:
        offset = (1 + lower_bound) * F.pow(lit(math.exp(_LOG_STEP)), step)
        return acc + offset * exp(
            -(dof + 1) / 2 * log1p(F.pow(lower_bound + offset, 2) / dof)
        )

    steps = sequence(lit(-_STEPS_PER_SIDE), lit(_STEPS_PER_SIDE))
    return aggregate(steps, lit(0.0), add_term)
