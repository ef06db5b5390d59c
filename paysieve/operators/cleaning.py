"""Null filling, batch labelling, deduplication and upserts."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, struct

from paysieve.operators.lookup import broadcast_if_small
from paysieve.runtime import spooled
from paysieve.schema import LABELLED_COLUMNS, NUMERIC_COLUMNS, RAW_COLUMNS

# Default value for each nullable column.
NULL_FILL_VALUES = {**dict.fromkeys(NUMERIC_COLUMNS, 0), "status": "0", "flowname": "0"}


def fill_nulls(payments: DataFrame) -> DataFrame:
    """Fill nulls with 0 in numeric columns and ``'0'`` in string columns."""
    return payments.na.fill(NULL_FILL_VALUES)


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Drop exact duplicate rows from a batch or streaming DataFrame.

    Spark deduplicates before the shuffle in batch queries, but not in streaming ones. Streams
    are therefore deduplicated per Arrow batch first, so a heavily repeated row can't skew one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    if df.isStreaming:
        df = df.mapInArrow(deduplicate_batches, df.schema)
    return df.distinct()


def label_batch(non_frauds: DataFrame, frauds: DataFrame) -> DataFrame:
    """Return one labelled row per id. A payment present in both inputs is labelled as fraud."""
    non_frauds = non_frauds.withColumn("fraud", lit(0))
    frauds = frauds.withColumn("fraud", lit(1))
    return deduplicate_payments(non_frauds.unionByName(frauds))


def deduplicate_payments(payments: DataFrame) -> DataFrame:
    """Deduplicate by id, preferring fraud rows and breaking ties by the other columns, ascending."""
    preferred_row = F.min(struct(-col("fraud"), *LABELLED_COLUMNS[1:])).alias("row")
    return (
        payments.groupBy("id")
        .agg(preferred_row)
        .select("id", "row.*")
        .select(*LABELLED_COLUMNS)
    )


def ensure_unique_ids(payments: DataFrame) -> DataFrame:
    """Apply ``deduplicate_payments`` only if there are duplicate ids.

    Intended for inputs whose ids are expected to be unique: the check shuffles only the ids.
    """
    duplicate_ids = payments.groupBy("id").count().where("count > 1")
    return (
        spooled(deduplicate_payments(payments)) if duplicate_ids.count() else payments
    )


def keep_first_deliveries(feed: DataFrame) -> DataFrame:
    """Return the row with the earliest ``received_at`` for each id."""
    return deduplicate_by_key(feed, ["id"], min_by, "received_at")


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[[Column, str], Column],
    order_by: str,
) -> DataFrame:
    """Keep one row per key, selected by ``agg_func`` (``min_by`` or ``max_by``) on ``order_by``.

    Uses an aggregate rather than a window so that duplicates are combined before the shuffle.
    """
    row = struct(*[name for name in df.columns if name not in keys])
    return (
        df.groupBy(*keys)
        .agg(agg_func(row, order_by).alias("row"))
        .select(*keys, "row.*")
    )


def upsert_labelled(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch with one row per id into a history that has a ``merge_action`` column.

    Existing payments keep their raw columns, and their label can only change from 0 to 1.
    Unchanged rows also keep their ``merge_action``, so the upsert is idempotent.
    The history is joined only to the batch's ids, so it isn't shuffled when the batch is small.
    """
    batch = spooled(batch)
    fraud_ids = broadcast_if_small(
        batch.where("fraud = 1").selectExpr("id", "1 AS confirmed")
    )
    relabelled = history.join(fraud_ids, "id", "left").selectExpr(
        *RAW_COLUMNS,
        "greatest(fraud, confirmed) AS fraud",
        "if(confirmed > fraud, 'relabeled', merge_action) AS merge_action",
    )
    existing_ids = history.select("id").join(
        broadcast_if_small(batch.select("id")), "id", "left_semi"
    )
    inserted = batch.join(existing_ids, "id", "left_anti").withColumn(
        "merge_action", lit("inserted")
    )
    return relabelled.unionByName(inserted)
