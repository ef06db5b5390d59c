"""Skew-tolerant row numbers and running sums within groups.

A plain window sends each group to one task, which fails when one sender or one
model accounts for much of the table. This module samples the data to find large
groups and range-partitions them into consecutive *slices*. Windows then run per
slice, and each slice starts with an extra *offset* row holding the total of the
preceding slices.

Slice boundaries are literals, so a row's slice depends only on that row. The table
is shuffled once, task retries are deterministic, and the result does not depend on
the choice of boundaries.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    from_json,
    get,
    inline,
    lag,
    lit,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from paysieve.functions.draws import SEED
from paysieve.operators.lookup import MAX_SUMMARY_ROWS

SLICE_COLUMN = "_slice"
MIN_SLICE_ROWS_SETTING = "spark.paysieve.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 25_000
SLICES_PER_PARTITION = 4
# Sorting this many payments takes about 100 MB of memory.
SORTED_PARTITION_ROWS = 200_000

# Together these cap the sample at a million rows.
MAX_SLICES = 50_000
SAMPLES_PER_SLICE = 20

_BEFORE_TIES, _AMONG_TIES, _AFTER_TIES = range(3)
_LOWEST_POSITION = "{}"
_LOSSLESS_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
_UNBOUNDED_PRECEDING = Window.unboundedPreceding


@dataclass(frozen=True)
class SlicedTable:
    """A table with ``SLICE_COLUMN`` added, and the rows of its multi-slice groups, if any."""

    rows: DataFrame
    split_rows: DataFrame | None
    n_slices: int


def repartition_for_sort(df: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Repartition by ``keys``, exceeding the session's partition count if sorts would spill."""
    n_partitions = math.ceil(n_rows / SORTED_PARTITION_ROWS)
    if n_partitions <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartition(*keys)
    return df.repartition(n_partitions, *keys)


def slice_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    n_rows: int | None = None,
) -> SlicedTable:
    """Split each group into slices, numbered in ascending ``order_by`` order.

    Rows that tie on the first ordering column either share a slice or occupy slices that
    contain no other rows, so "strictly earlier" can be evaluated per slice.
    Pass ``n_rows``, an upper bound on the row count, to avoid a count.
    """
    keyed_df = df.withColumns(
        {"_position": _position(keys, order_by), "_group": xxhash64(lit(0), *keys)}
    )
    n_rows = df.count() if n_rows is None else n_rows
    slice_rows = _rows_per_slice(df.sparkSession, n_rows)
    boundaries = (
        _sample_slice_boundaries(keyed_df, slice_rows) if n_rows > slice_rows else []
    )

    positions = [_LOWEST_POSITION, *[boundary.position for boundary in boundaries]]
    rows = _with_slice(keyed_df, positions)
    if not boundaries:
        return SlicedTable(rows, None, 1)
    split_groups = ", ".join({f"{boundary.group}L" for boundary in boundaries})
    split_rows = _with_slice(keyed_df.where(f"_group IN ({split_groups})"), positions)
    return SlicedTable(rows, split_rows, len(positions))


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    terms: Mapping[str, Column],
    *,
    n_rows: int | None = None,
    sort: bool = False,
    previous: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add a running sum of each term within its group, including the current row.

    With ``sort``, intended for a few large groups, consecutive slices go to consecutive
    partitions, so the same shuffle also sorts the output by ``keys`` and ``order_by``.
    ``previous`` adds columns lagged by one row; they are null at the start of each slice.
    """
    previous = previous or {}
    if n_rows is None and df.isLocal():
        n_rows = (
            MAX_SUMMARY_ROWS  # A materialized summary has already been size-checked.
        )
    sliced = slice_groups(
        df.withColumns({**terms, **previous}), keys, order_by, n_rows=n_rows
    )
    rows = sliced.rows.withColumn("_is_row", lit(True))
    if sliced.split_rows is not None:
        preceding_slices = (
            Window.partitionBy(*keys)
            .orderBy(SLICE_COLUMN)
            .rowsBetween(_UNBOUNDED_PRECEDING, -1)
        )
        offsets = sliced.split_rows.groupBy(*keys, SLICE_COLUMN).agg(
            *[F.sum(F.sum(name)).over(preceding_slices).alias(name) for name in terms],
            lit(False).alias("_is_row"),
        )
        rows = rows.unionByName(offsets, allowMissingColumns=True)

    # Slices come in groups of three, two of which hold only the ties around a boundary.
    rows = rows.withColumn("_stretch", expr(f"int({SLICE_COLUMN} DIV 3)"))
    if sort:
        rows = rows.repartitionById(sliced.n_slices // 3 + 1, "_stretch")
    else:
        rows = rows.repartition(*keys, SLICE_COLUMN)
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN, "_stretch").orderBy(
        "_is_row", *order_by
    )
    running_window = slice_window.rowsBetween(_UNBOUNDED_PRECEDING, Window.currentRow)
    summed = rows.withColumns(
        {name: F.sum(name).over(running_window) for name in terms}
        | {name: lag(name).over(slice_window) for name in previous}
    )
    return summed.where("_is_row").drop("_is_row", "_stretch", SLICE_COLUMN)


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    *,
    n_rows: int | None = None,
    sort: bool = False,
) -> DataFrame:
    """Add a 1-based row number within each group. Negate a numeric column to sort descending."""
    return with_running_sums(
        df, keys, order_by, {output_col: lit(1)}, n_rows=n_rows, sort=sort
    )


def _position(keys: Sequence[str], order_by: Sequence[Column | str]) -> Column:
    """Build a sort key struct whose ``side`` field lets a boundary fall before or after ties."""
    columns = [
        col(field) if isinstance(field, str) else field for field in (*keys, *order_by)
    ]
    fields = [column.alias(f"field{index}") for index, column in enumerate(columns)]
    fields.insert(len(keys) + 1, lit(_AMONG_TIES).alias("side"))
    return struct(*fields)


def _rows_per_slice(spark: SparkSession, n_rows: int) -> int:
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    min_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))
    return max(
        min_rows,
        math.ceil(n_rows / min(MAX_SLICES, SLICES_PER_PARTITION * n_partitions)),
    )


def _sample_slice_boundaries(keyed_df: DataFrame, slice_rows: int) -> list[Row]:
    """Return the ``group`` and JSON-encoded ``position`` of each boundary, in ascending order.

    About one in every ``slice_rows`` rows of a group is selected, so small groups get none. Each
    selected row yields three boundaries: before its ties, at the row itself and after its ties.
    """
    stride = min(SAMPLES_PER_SLICE, slice_rows)
    stride_filter = f"filter(sample, (_, index) -> (index + 1) % {stride} = 0)"
    split_points = (
        keyed_df.select("_group", "_position")
        .sample(stride / slice_rows, SEED)
        .groupBy("_group")
        .agg(sort_array(collect_list("_position")).alias("sample"))
        .selectExpr("_group AS group", f"explode({stride_filter}) AS chosen")
    )
    sides = (_BEFORE_TIES, _AMONG_TIES, _AFTER_TIES)
    boundaries = array(*[col("chosen").withField("side", lit(side)) for side in sides])
    return (
        split_points.select(explode(boundaries).alias("cut"), "group")
        .agg(inline(sort_array(collect_set(struct("cut", "group")))))
        .select("group", to_json("cut", _LOSSLESS_JSON_OPTIONS).alias("position"))
        .collect()
    )


def _with_slice(keyed_df: DataFrame, boundaries: Sequence[str]) -> DataFrame:
    """Add the slice number, which is the count of boundaries at or before each row.

    Uses a binary search with one projection per level.
    """
    array_type = ArrayType(keyed_df.schema["_position"].dataType)
    keyed_df = keyed_df.withColumn(SLICE_COLUMN, lit(0))
    for bit in reversed(range(len(boundaries).bit_length())):
        level_json = ",".join(boundaries[2**bit - 1 :: 2 ** (bit + 1)])
        boundary = get(
            from_json(lit(f"[{level_json}]"), array_type, _LOSSLESS_JSON_OPTIONS),
            SLICE_COLUMN,
        )
        next_bit = when(boundary <= col("_position"), 1).otherwise(0)
        keyed_df = keyed_df.withColumn(
            SLICE_COLUMN, expr(f"2 * {SLICE_COLUMN}") + next_bit
        )
    return keyed_df.drop("_position", "_group")
