"""Convert and partition feature vectors for training, as MLlib vectors or NumPy blocks."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from paysieve.runtime import checkpoint_table, freeze_worker_gc

# Task launch overhead, expressed as the number of rows an estimator processes in the same time.
TASK_OVERHEAD_ROWS = 4_000
# Partition even the smallest datasets so they use the same distributed algorithm as large ones.
MIN_PARTITIONS = 4
MAX_PARTITION_ROWS = 100_000
REDUCTION_FAN_IN = 64

FIT_TASKS_CONF_KEY = "spark.paysieve.fitTasks"
DEFAULT_FIT_TASKS = 12
MAX_MLLIB_PARTITION_ROWS = 2_000_000

_PARTIAL_SUM_SCHEMA = "part int, total array<double>"


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a matrix, one row per array."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def has_mllib_vectors(rows: DataFrame) -> bool:
    """Return whether ``features`` holds MLlib vectors rather than arrays."""
    return isinstance(rows.schema["features"].dataType, VectorUDT)


def with_mllib_vectors(rows: DataFrame) -> DataFrame:
    """Convert ``features`` from arrays to MLlib vectors if needed."""
    if has_mllib_vectors(rows):
        return rows
    return rows.withColumn("features", array_to_vector("features"))


def choose_partition_count(n_rows: int) -> int:
    """Balance work per task against launch overhead, as training makes hundreds of scans."""
    balanced_count = math.sqrt(n_rows / TASK_OVERHEAD_ROWS)
    return math.ceil(max(MIN_PARTITIONS, balanced_count, n_rows / MAX_PARTITION_ROWS))


def choose_mllib_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Choose few, large partitions: full task waves, unless fewer partitions suffice.

    The wave size is set by ``FIT_TASKS_CONF_KEY``. At every tree level, each partition loads the
    latest trees and shuffles one histogram per node, regardless of its row count. MLlib streams
    the rows, so a partition does not have to fit in a single matrix.
    """
    tasks_per_wave = int(spark.conf.get(FIT_TASKS_CONF_KEY, str(DEFAULT_FIT_TASKS)))
    n_waves = max(1, math.ceil(n_rows / (tasks_per_wave * MAX_MLLIB_PARTITION_ROWS)))
    return min(choose_partition_count(n_rows), tasks_per_wave * n_waves)


def laid_out(rows: DataFrame, n_partitions: int) -> DataFrame:
    """Repartition by ``id``, sort within partitions and checkpoint, for a deterministic layout.

    Estimators sample and batch by row position, so this makes a seeded fit reproducible across
    clusters and file layouts.
    """
    return checkpoint_table(
        rows.repartition(n_partitions, "id").sortWithinPartitions("id")
    )


def repartition_for_mllib(rows: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Convert ``features`` to MLlib vectors and repartition deterministically with ``laid_out``."""
    n_partitions = choose_mllib_partition_count(
        rows.sparkSession, rows.count() if n_rows is None else n_rows
    )
    return laid_out(with_mllib_vectors(rows), n_partitions)


@contextmanager
def for_numpy(rows: DataFrame, n_rows: int | None = None) -> Iterator[DataFrame]:
    """Yield ``features``, deterministically partitioned and cached for ``sum_over_partitions``."""
    n_partitions = choose_partition_count(rows.count() if n_rows is None else n_rows)
    features_df = (
        laid_out(rows.select("id", "features"), n_partitions)
        .select("features")
        .persist()
    )
    try:
        yield features_df
    finally:
        features_df.unpersist()


def apply_score_function(score: Callable[[np.ndarray], np.ndarray]) -> Column:
    """Apply ``score``, which maps a matrix to one value per row, to ``features`` as an Arrow UDF."""

    @arrow_udf("double")
    def score_block(features: pa.Array) -> pa.Array:
        return pa.array(score(to_matrix(features)))

    return score_block("features")


def sum_over_partitions(
    rows: DataFrame, partition_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply ``partition_fn`` to each partition's ``features`` matrix and sum the result vectors.

    Expects rows partitioned by ``laid_out``. Uses a fixed-order tree reduction, so no task
    receives more than ``REDUCTION_FAN_IN`` vectors and the sum is bitwise reproducible.
    """

    def compute_partial_sum(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        freeze_worker_gc()
        blocks = [to_matrix(batch["features"]) for batch in batches if batch.num_rows]
        if blocks:
            partition_id = pa.array([TaskContext.get().partitionId()], pa.int32())
            yield pa.record_batch(
                {"part": partition_id, "total": [partition_fn(np.vstack(blocks))]}
            )

    def merge_partials(key: tuple[pa.Scalar, ...], partials: pa.Table) -> pa.Table:
        return pa.table(
            {
                "part": pa.array([key[0].as_py()], pa.int32()),
                "total": [_sum_partials(partials)],
            }
        )

    partials_df = rows.select("features").mapInArrow(
        compute_partial_sum, _PARTIAL_SUM_SCHEMA
    )
    n_partials = rows.rdd.getNumPartitions()
    while n_partials > REDUCTION_FAN_IN:
        parent_key = expr(f"part DIV {REDUCTION_FAN_IN}").alias("parent")
        partials_df = partials_df.groupBy(parent_key).applyInArrow(
            merge_partials, _PARTIAL_SUM_SCHEMA
        )
        n_partials = math.ceil(n_partials / REDUCTION_FAN_IN)
    collected = partials_df.toArrow()
    if not collected.num_rows:
        raise ValueError("There are no rows to fit on.")
    return _sum_partials(collected)


def sum_arrays(arrays: RDD) -> np.ndarray:
    """Sum an RDD of same-shaped arrays, using ``treeReduce`` when there are many partitions."""
    depth = math.ceil(math.log(arrays.getNumPartitions(), REDUCTION_FAN_IN))
    return arrays.treeReduce(np.add, depth) if depth > 1 else arrays.reduce(np.add)


def _sum_partials(partials: pa.Table) -> np.ndarray:
    return to_matrix(partials.sort_by("part")["total"]).sum(axis=0)
