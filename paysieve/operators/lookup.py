"""Broadcast join helpers that check a table's actual size first.

Tables that are too large fall back to a shuffle join. For skewed join keys, use ``skew``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, broadcast, lit, octet_length, zeroifnull
from pyspark.sql.types import ArrayType, StringType, StructField

from paysieve.runtime import checkpoint_table

MAX_SUMMARY_ROWS = 20_000
MAX_BROADCAST_BYTES = 32 * 2**20

_WORD_BYTES = 8


def materialize_summary(summary: DataFrame) -> DataFrame:
    """Materialize a summary as a local DataFrame if it is small, otherwise as a checkpoint.

    A summary has one row per flow, age, model or similar key, so it is nearly always small.
    """
    if summary.isLocal():
        return summary
    summary = checkpoint_table(summary)
    head = summary.limit(MAX_SUMMARY_ROWS + 1).toArrow()
    if head.num_rows > MAX_SUMMARY_ROWS or head.nbytes > MAX_BROADCAST_BYTES:
        return summary
    return summary.sparkSession.createDataFrame(head, summary.schema)


def broadcast_summary(summary: DataFrame) -> DataFrame:
    """Materialize a summary for a join, adding a broadcast hint only if it is small."""
    summary = materialize_summary(summary)
    return broadcast(summary) if summary.isLocal() else summary


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Checkpoint a flat table that grows with the input, and broadcast it only if it is small."""
    table = checkpoint_table(table)
    return broadcast(table) if is_broadcastable(table) else table


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a flat, materialized table's estimated size is within the broadcast limit."""
    size_bytes = (
        df.agg(F.sum(sum(_field_size_bytes(field) for field in df.schema))).first()[0]
        or 0
    )
    return size_bytes <= MAX_BROADCAST_BYTES


def _field_size_bytes(field: StructField) -> Column:
    """Estimate the per-row size in bytes of a numeric, string or numeric array field."""
    if isinstance(field.dataType, StringType):
        return _WORD_BYTES + zeroifnull(octet_length(field.name))
    if isinstance(field.dataType, ArrayType):
        return _WORD_BYTES * (1 + zeroifnull(array_size(field.name)))
    return lit(_WORD_BYTES)
