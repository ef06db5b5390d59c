"""Hilbert curve sharding over multiple metadata columns.

Rows that are close on the curve are close in every dimension, so each shard has a small bounding
box and a filter on any dimension can skip most files. Only built-in Spark functions are used.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    expr,
    get,
    getbit,
    lit,
    shiftright,
    struct,
    when,
)

from paysieve.llm.rows import unique_column_name, with_struct_fields
from paysieve.operators.ordered import with_row_number, with_running_sums
from paysieve.runtime import spooled, run_concurrently
from paysieve.sources.storage import glob_paths

INDEX_BITS = 62


def assign_shards(
    rows: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    *,
    tie_breakers: Sequence[str] = ("doc_id",),
    bits: int = 8,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot``, the row's zero-based position in its shard.

    Each numeric or string dimension is bucketed into at most ``2**bits`` quantile cells. Rows are
    sorted by curve index and split into shards whose sizes differ by at most one, even if most
    rows share a cell. Nulls sort first in each dimension. Ties are broken by ``tie_breakers``,
    and duplicate rows get consecutive slots. With fewer rows than shards, some shards are empty.
    Empty input produces empty output.
    """
    if n_shards < 1 or not 0 < bits * len(dimensions) <= INDEX_BITS:
        raise ValueError(
            f"Sharding needs a shard, and 1 to {INDEX_BITS} bits over all dimensions."
        )
    n_rows = rows.count()
    cells_per_dim = run_concurrently(
        rows.sparkSession,
        *[
            partial(_compute_quantile_cells, rows, name, n_rows, bits)
            for name in dimensions
        ],
    )
    axes = [
        _lookup_coordinate(col(name), cells)
        for name, cells in zip(dimensions, cells_per_dim, strict=True)
    ]
    tie_cols = {f"tie{i}": col(name) for i, name in enumerate(tie_breakers)}
    points = rows.select(
        struct("*").alias("row"),
        *[column.alias(name) for name, column in tie_cols.items()],
        *[axis.alias(f"axis{i}") for i, axis in enumerate(axes)],
    )
    indexed = with_curve_index(points, [f"axis{i}" for i in range(len(axes))], bits)
    sort_keys = ["curve_index", *tie_cols]
    ranked = with_row_number(indexed, [], sort_keys, "place", n_rows=n_rows, sort=True)

    shard_expr = f"(place - 1) * {n_shards} DIV {max(n_rows, 1)}"
    shard_offset_expr = f"(({shard_expr}) * {n_rows} + {n_shards - 1}) DIV {n_shards}"
    name = unique_column_name(rows, "_placement")
    assigned = ranked.selectExpr(
        "row.*",
        f"struct(curve_index, int({shard_expr}) AS shard, place - 1 - {shard_offset_expr} AS slot)"
        f" AS {name}",
    )
    return with_struct_fields(assigned, col(name)).drop(name)


def with_curve_index(points: DataFrame, axes: Sequence[str], bits: int) -> DataFrame:
    """Replace the coordinate columns (longs below ``2**bits``) with their Hilbert ``curve_index``.

    Starting at the coarsest level, the lower bits are inverted or swapped to match the orientation
    of their sub-cube. The interleaved bits then form a Gray code of the index (Skilling,
    "Programming the Hilbert curve", 2004).
    """
    first_axis = col(axes[0])
    for level in reversed(range(1, bits)):
        low_mask = 2**level - 1
        for name in axes:
            axis = col(name)
            is_bit_set = getbit(axis, lit(level)) == 1
            swap_mask = first_axis.bitwiseXOR(axis).bitwiseAND(low_mask)
            updates = {
                name: when(is_bit_set, axis).otherwise(axis.bitwiseXOR(swap_mask))
            }
            updates[axes[0]] = first_axis.bitwiseXOR(
                when(is_bit_set, low_mask).otherwise(swap_mask)
            )
            points = points.withColumns(updates)

    interleaved = " | ".join(
        f"shiftleft(shiftright({name}, {level}) & 1L, {level * len(axes) + offset})"
        for level in range(bits)
        for offset, name in enumerate(reversed(axes))
    )
    points = points.withColumn("curve_index", expr(interleaved)).drop(*axes)
    index = col("curve_index")
    for step in range((bits * len(axes) - 1).bit_length()):
        prefix_xor = index.bitwiseXOR(shiftright(index, 2**step))
        points = points.withColumn("curve_index", prefix_xor)
    return points


def write_shards(sharded_df: DataFrame, dimensions: Sequence[str], path: str) -> None:
    """Write ``rows``, partitioned by shard in slot order, and ``bounds``, the min/max per shard.

    The output of ``assign_shards`` is already sorted and isn't shuffled again. A large shard is
    written by multiple tasks, each covering a segment of the curve with its own bounding box.
    """
    spark = sharded_df.sparkSession
    rows_path = f"{path}/rows"
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        rows_path
    )
    if not glob_paths(spark, f"{rows_path}/shard=*"):
        sharded_df.limit(0).write.mode("append").parquet(
            rows_path
        )  # Readers still need the schema.
    bound_aggs = [
        struct(F.min(name).alias("low"), F.max(name).alias("high")).alias(name)
        for name in dimensions
    ]
    spark.read.parquet(rows_path).groupBy("shard").agg(*bound_aggs).write.parquet(
        f"{path}/bounds"
    )


def read_bounding_box(
    spark: SparkSession, path: str, box: Mapping[str, tuple]
) -> DataFrame:
    """Read the rows within inclusive ``(low, high)`` ranges, pruning shards that can't match."""
    bounds, rows = spark.read.parquet(f"{path}/bounds"), spark.read.parquet(
        f"{path}/rows"
    )
    for name, (low, high) in box.items():
        bounds = bounds.where((col(name)["low"] <= high) & (col(name)["high"] >= low))
        rows = rows.where(col(name).between(low, high))
    return rows.where(col("shard").isin([row.shard for row in bounds.collect()]))


def _compute_quantile_cells(
    rows: DataFrame, dimension: str, n_rows: int, bits: int
) -> list[Row]:
    """Return the ``coordinate`` and ``lowest`` value of each quantile cell, using exact ranks."""
    counts = spooled(
        rows.groupBy(col(dimension).alias("value")).agg(count("*").alias("n"))
    )
    ranked = with_running_sums(counts, [], ["value"], {"up_to": col("n")})
    scaled_midrank = expr(f"(2 * up_to - n) * {2**bits} DIV {2 * max(n_rows, 1)}")
    cells = ranked.where("value IS NOT NULL").groupBy(
        scaled_midrank.alias("coordinate")
    )
    return sorted(cells.agg(F.min("value").alias("lowest")).collect())


def _lookup_coordinate(value: Column, cells: Sequence[Row]) -> Column:
    """Binary-search for the coordinate of the last cell whose lower bound is at most ``value``."""
    if not cells:
        return lit(0).cast("long")
    lower_bounds = lit([cell.lowest for cell in cells])
    insertion_point = aggregate(
        lit([2**bit for bit in reversed(range(len(cells).bit_length()))]),
        lit(0),
        lambda acc, step: when(
            get(lower_bounds, acc + step - 1) <= value, acc + step
        ).otherwise(acc),
    )
    return lit([0, *[cell.coordinate for cell in cells]])[insertion_point].cast("long")
