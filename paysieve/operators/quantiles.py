"""Exact and approximate quantiles of the column ``value``, per group.

Spark's exact ``percentile`` holds every distinct value of a group in one task.
Clamping the values to a bracket around the quantile doesn't change the quantile,
but limits that task to the few values inside the bracket. Quantile sketches narrow
the bracket by a factor of about 200 per scan, so only aggregates are shuffled.
"""

import json
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    floor,
    from_json,
    greatest,
    least,
    lit,
    percentile,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from paysieve.functions.arithmetic import tukey_fences
from paysieve.operators.lookup import broadcast_summary, materialize_summary

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# The sketch's relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000
GRID_CELLS = 1_000
MAX_BRACKET_ROWS = 250_000


def melt(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot numeric columns into ``feature`` and ``value`` rows."""
    as_doubles = df.selectExpr(
        *keep, *[f"double({name}) AS {name}" for name in columns]
    )
    return as_doubles.unpivot(list(keep), list(columns), "feature", "value")


def approximate_quartiles(value: Column | str) -> list[Column]:
    """Return aggregate expressions for ``q1``, ``median`` and ``q3`` that share one sketch."""
    sketch = percentile_approx(value, list(QUARTILES.values()), SKETCH_ACCURACY)
    return [sketch[index].alias(name) for index, name in enumerate(QUARTILES)]


def exact_quantiles(
    values: DataFrame,
    keys: Sequence[str],
    probabilities: Mapping[str, float],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per group, with a linearly interpolated quantile column per probability.

    ``extra_aggs`` are additional aggregates to compute in the final scan.
    """
    unbounded = _bracket_struct(lit(-math.inf), lit(math.inf), lit(math.inf))
    bracketed = values.withColumns({name: unbounded for name in probabilities})
    while True:
        brackets = materialize_summary(
            bracketed.groupBy(*keys).agg(
                *[
                    _narrow_bracket(col(name), p).alias(name)
                    for name, p in probabilities.items()
                ]
            )
        )
        bracketed = values.join(broadcast_summary(brackets), list(keys))
        too_wide = " OR ".join(
            f"{name}.rows > {MAX_BRACKET_ROWS}" for name in probabilities
        )
        if brackets.where(too_wide).isEmpty():
            break
    return bracketed.groupBy(*keys).agg(
        *extra_aggs,
        *[
            percentile(
                least(greatest("value", f"{name}.low"), f"{name}.high"), p
            ).alias(name)
            for name, p in probabilities.items()
        ],
    )


def outlier_fences(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Tukey's ``lower_fence`` and ``upper_fence`` per ``feature`` from exact quartiles."""
    quartiles = exact_quantiles(
        melt(df, columns), ["feature"], {"q1": 0.25, "q3": 0.75}
    )
    return quartiles.withColumns(tukey_fences(col("q1"), col("q3"))).drop("q1", "q3")


def _bracket_struct(low: Column, high: Column, n_rows: Column) -> Column:
    return struct(low.alias("low"), high.alias("high"), n_rows.alias("rows"))


def _narrow_bracket(bracket: Column, p: float) -> Column:
    """Return an aggregate for a tighter bracket containing both values adjacent to quantile ``p``.

    Values strictly inside the current bracket are sketched into equal-frequency bins.
    One extra bin on each side gives a margin of ten times the sketch's maximum error.
    """
    value = col("value")
    low = bracket["low"]
    high = bracket["high"]
    inner_value = when((value > low) & (value < high), value)
    levels_json = json.dumps([i / GRID_CELLS for i in range(GRID_CELLS + 1)])
    edges = percentile_approx(
        inner_value, from_json(lit(levels_json), "array<double>"), SKETCH_ACCURACY
    )

    rows_per_bin = count(inner_value) / GRID_CELLS
    target_rank = p * (count(value) - 1) - count_if(value <= low)
    low_index = floor(try_divide(target_rank - 1, rows_per_bin)) - 1
    high_index = ceil(try_divide(target_rank + 2, rows_per_bin)) + 1
    new_low = when(low_index >= 0, edges[least(low_index, lit(GRID_CELLS))])
    new_high = when(high_index <= GRID_CELLS, edges[greatest(high_index, lit(0))])
    return _bracket_struct(
        coalesce(new_low, F.min(low)), coalesce(new_high, F.max(high)), 5 * rows_per_bin
    )
