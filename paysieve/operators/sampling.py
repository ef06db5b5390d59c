"""Deterministic train/test splits, cross-validation folds and class weights.

Each row gets a seeded hash of its id (the ``ticket`` column), and each class is split
in hash order. Only the few boundary rows are collected. Rows are then assigned by comparison
with literals, so split sizes are exact without shuffling or sorting the full table.
"""

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, lit, shiftright, try_divide, when

from paysieve.functions.draws import UNIFORM_BITS, SEED, draw
from paysieve.operators.lookup import broadcast_summary
from paysieve.operators.ordered import with_row_number
from paysieve.runtime import create_local_table

TEST_FRACTION = Fraction(3, 10)
N_FOLDS = 5
BUCKET_BITS = 8

_BOUNDARY_POSITION_SCHEMA = (
    "stratum int, share_no int, bucket long, bucket_rows long, rank_in_bucket long"
)


class _BoundaryPosition(NamedTuple):
    stratum: int
    share_no: int
    bucket: int
    bucket_rows: int
    rank_in_bucket: int


def in_sample(
    df: DataFrame, fraction: Fraction, purpose: str, seed: int = SEED
) -> Column:
    """Return a predicate selecting ``fraction`` of each class in ``df``, rounded half up."""
    return (
        _assign_split_index(df, [fraction], col("fraud"), draw("id", purpose, seed))
        == 0
    )


def with_split(
    df: DataFrame, test_fraction: Fraction = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a ``split`` column: ``'test'`` for ``test_fraction`` of each class, else ``'train'``."""
    is_test = in_sample(df, test_fraction, "split", seed)
    return df.withColumn("split", when(is_test, "test").otherwise("train"))


def with_folds(
    df: DataFrame, n_folds: int = N_FOLDS, *, stratified: bool = True, seed: int = SEED
) -> DataFrame:
    """Add a zero-based ``fold`` column. Fold sizes differ by at most 1 (per class if ``stratified``)."""
    fractions = [Fraction(fold, n_folds) for fold in range(1, n_folds)]
    stratum = col("fraud") if stratified else lit(0)
    return df.withColumn(
        "fold", _assign_split_index(df, fractions, stratum, draw("id", "folds", seed))
    )


def training_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return df.where(col("split") == "train")


def holdout_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the test split."""
    return df.where(col("split") == "test")


def class_sizes(df: DataFrame) -> tuple[int, int]:
    """Return the non-fraud and fraud row counts."""
    return tuple(df.selectExpr("count_if(fraud = 0)", "count_if(fraud = 1)").first())


def balanced_weight(n_nonfraud: int, n_fraud: int) -> Column:
    """Return sample weights that sum to half the total row count for each class."""
    class_size = when(col("fraud") == 1, n_fraud).otherwise(n_nonfraud)
    return try_divide(lit((n_nonfraud + n_fraud) / 2), class_size)


def positive_weight(n_nonfraud: int, n_fraud: int) -> Column:
    """Return sample weights of 1 for non-fraud rows, with fraud rows weighted to the same total."""
    return when(col("fraud") == 1, n_nonfraud / max(n_fraud, 1)).otherwise(1.0)


def _assign_split_index(
    df: DataFrame, fractions: Sequence[Fraction], stratum: Column, id_hash: Column
) -> Column:
    """Return each row's split index within its stratum, given ascending cumulative ``fractions``."""
    hashed_df = df.select(stratum.alias("stratum"), id_hash.alias("ticket"), "id")
    split_index = lit(0)
    for boundary in _find_boundary_rows(hashed_df, fractions):
        at_or_after = (id_hash > boundary.ticket) | (
            (id_hash == boundary.ticket) & (col("id") >= boundary.id)
        )
        split_index += ((stratum == boundary.stratum) & at_or_after).cast("int")
    return split_index


def _find_boundary_rows(
    hashed_df: DataFrame, fractions: Sequence[Fraction]
) -> list[Row]:
    """Collect the first row after each fraction of each stratum in hash order, if one exists.

    A histogram of the hashes identifies the buckets containing these rows, so only those are ranked.
    """
    hashed_df = hashed_df.withColumn(
        "bucket", shiftright("ticket", UNIFORM_BITS - BUCKET_BITS)
    )
    histogram = sorted(hashed_df.groupBy("stratum", "bucket").count().collect())
    positions = [
        position
        for _, buckets in groupby(histogram, key=attrgetter("stratum"))
        for position in _locate_boundaries(list(buckets), fractions)
    ]
    positions_df = create_local_table(
        hashed_df.sparkSession, positions, _BOUNDARY_POSITION_SCHEMA
    )
    ranked_df = with_row_number(
        hashed_df.join(broadcast_summary(positions_df), ["stratum", "bucket"]),
        ["stratum", "share_no"],
        ["ticket", "id"],
        "rank",
        n_rows=sum(position.bucket_rows for position in positions),
    )
    return (
        ranked_df.where("rank = rank_in_bucket")
        .select("stratum", "ticket", "id")
        .collect()
    )


def _locate_boundaries(
    buckets: Sequence[Row], fractions: Sequence[Fraction]
) -> Iterator[_BoundaryPosition]:
    """Yield the position of the first row after each fraction in one stratum's histogram."""
    n_rows = sum(size for _, _, size in buckets)
    bucket_start = 0
    offsets = [math.floor(fraction * n_rows + Fraction(1, 2)) for fraction in fractions]
    for stratum, bucket, size in buckets:
        for fraction_index, offset in enumerate(offsets):
            if bucket_start <= offset < bucket_start + size:
                yield _BoundaryPosition(
                    stratum, fraction_index, bucket, size, offset - bucket_start + 1
                )
        bucket_start += size
