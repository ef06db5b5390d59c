"""Per-round score counts for boosted trees, without exploding to one row per payment and tree.

Tasks pre-aggregate equal scores before the shuffle. The metrics don't depend on the order of
legitimate payments between two adjacent frauds, so legitimate payments in a narrow margin bucket
with no fraud are merged into one threshold. Losses are summed from the exact scores.
"""

from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor

from paysieve.operators.blocks import to_matrix
from paysieve.runtime import spooled

MIN_PROBABILITY = 1e-15
BATCHES_PER_BLOCK = 10

# Together these cap the buckets at 65,537 per tree. Margins outside the range are never merged.
CELLS_PER_UNIT = 4_096
MAX_MERGED_MARGIN = 8

_MARGIN_COUNTS_SCHEMA = (
    "round_no int, margin double, frauds long, honest long, loss double"
)


def staged_threshold_counts(
    leaves_df: DataFrame, leaf_values: Sequence[np.ndarray]
) -> DataFrame:
    """Sum ``frauds``, ``honest`` and ``loss`` by ``round_no`` and ``threshold``.

    ``leaves_df`` has the ``fraud`` label and each row's leaf indices in ``leaves``.
    ``leaf_values`` holds each leaf's margin contribution, one array per tree. Thresholds that
    contain fraud rows keep their exact score.
    """
    fraud_counts_df = spooled(_count_by_margin(leaves_df, leaf_values, 1))
    bucket = floor(col("margin") * CELLS_PER_UNIT).cast("int")
    fraud_buckets_df = (
        fraud_counts_df.where(F.abs("margin") <= MAX_MERGED_MARGIN)
        .select("round_no", bucket)
        .distinct()
    )
    rounds, buckets = (
        column.to_numpy() for column in fraud_buckets_df.toArrow().columns
    )
    fraud_buckets = [
        buckets[rounds == tree_index + 1] for tree_index in range(len(leaf_values))
    ]
    return spooled(
        fraud_counts_df.union(
            _count_by_margin(leaves_df, leaf_values, 0, fraud_buckets)
        )
        .groupBy("round_no", expr("1 / (1 + exp(-2 * margin))").alias("threshold"))
        .agg(*[F.sum(name).alias(name) for name in ("frauds", "honest", "loss")])
    )


def _count_by_margin(
    leaves_df: DataFrame,
    leaf_values: Sequence[np.ndarray],
    label: int,
    fraud_buckets: Sequence[np.ndarray] = (),
) -> DataFrame:
    """Count one class's rows by block, round and margin.

    If ``fraud_buckets`` is given, margins are merged within each of the other buckets.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrices = (to_matrix(batch["leaves"]) for batch in batches if batch.num_rows)
        for block in batched(matrices, BATCHES_PER_BLOCK):
            leaf_indices = np.vstack(block)
            running_margins = np.zeros(len(leaf_indices))
            for tree_index, values in enumerate(leaf_values):
                running_margins += values[leaf_indices[:, tree_index].astype(np.intp)]
                margins, counts = np.unique(running_margins, return_counts=True)
                likelihood = np.abs(1 - label - 1 / (1 + np.exp(-2 * margins)))
                loss = -counts * np.log(np.maximum(likelihood, MIN_PROBABILITY))
                if fraud_buckets:
                    coarse_margins = _coarsen_margins(
                        margins, fraud_buckets[tree_index]
                    )
                    margins, group_starts = np.unique(coarse_margins, return_index=True)
                    counts = np.add.reduceat(counts, group_starts)
                    loss = np.add.reduceat(loss, group_starts)
                yield pa.record_batch(
                    {
                        "round_no": np.full(len(margins), tree_index + 1, np.int32),
                        "margin": margins,
                        "frauds": counts * label,
                        "honest": counts * (1 - label),
                        "loss": loss,
                    }
                )

    return (
        leaves_df.where(col("fraud") == label)
        .select("leaves")
        .mapInArrow(count_partition, _MARGIN_COUNTS_SCHEMA)
    )


def _coarsen_margins(margins: np.ndarray, fraud_buckets: np.ndarray) -> np.ndarray:
    """Round margins in fraud-free buckets to the bucket midpoint, preserving sort order."""
    buckets = np.floor(margins * CELLS_PER_UNIT).astype(np.int64)
    keep_exact = (np.abs(margins) >= MAX_MERGED_MARGIN) | np.isin(
        buckets, fraud_buckets
    )
    return np.where(keep_exact, margins, (buckets + 0.5) / CELLS_PER_UNIT)
