"""Bin large training sets into one byte per feature, using the same bin edges as MLlib.

Tree training only needs each value's bin index. Binning rows in the stage that produces them
avoids shuffling, sorting and storing the feature vectors, which are ten times larger.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, xxhash64

from paysieve.functions.draws import SEED
from paysieve.operators.blocks import to_matrix, choose_mllib_partition_count
from paysieve.runtime import checkpoint_table

MIN_EDGE_SAMPLE_ROWS = 10_000
BLOCK_ROWS = 2**17
CHUNK_ROWS = 10_000
MIN_TASKS = 2
# Below this size, task startup costs more than aggregating the rows and delays concurrent fits.
MIN_TASK_ROWS = 800_000
MAX_TASK_ROWS = 3_000_000


@dataclass(frozen=True)
class BinnedRows:
    """A binned training set. Each of ``blocks`` is a ``[feature, row]`` bin matrix with labels."""

    blocks: RDD
    edges: list[np.ndarray]
    n_rows: int
    n_bins: int

    @classmethod
    def of(cls, df: DataFrame, n_bins: int, total_rows: int | None = None) -> Self:
        """Bin the ``features`` array. If ``df`` is a fold, ``total_rows`` is the full set's size."""
        spark, n_rows = df.sparkSession, df.count()
        if not n_rows:
            raise ValueError("There are no rows to fit on.")
        fraction = min(1.0, max(n_bins**2, MIN_EDGE_SAMPLE_ROWS) / n_rows)
        sample = _sample_for_bin_edges(
            df, fraction, choose_mllib_partition_count(spark, total_rows or n_rows)
        )
        edges = [
            _compute_bin_edges(values, fraction * n_rows, n_bins) for values in sample.T
        ]

        def bin_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), CHUNK_ROWS):
                    yield _bin_chunk(batch.slice(start, CHUNK_ROWS), edges)

        chunks_df = df.select("fraud", "features").mapInArrow(
            bin_batches, "bins binary, labels binary"
        )
        n_tasks = _choose_task_count(n_rows, spark.sparkContext.defaultParallelism)
        checkpointed_df = checkpoint_table(chunks_df.repartition(n_tasks))
        return cls(
            checkpointed_df.rdd.mapPartitions(_concat_chunks), edges, n_rows, n_bins
        )


def _choose_task_count(n_rows: int, cores: int) -> int:
    full_wave_tasks = cores * math.ceil(n_rows / (cores * MAX_TASK_ROWS))
    return max(MIN_TASKS, min(full_wave_tasks, n_rows // MIN_TASK_ROWS))


def _sample_for_bin_edges(
    df: DataFrame, fraction: float, n_partitions: int
) -> np.ndarray:
    """Reproduce MLlib's positional sample of vectors from ``laid_out`` rows, sorting only ids."""
    spark = df.sparkSession
    ids_jdf = (
        df.select("id").repartition(n_partitions, "id").sortWithinPartitions("id")._jdf
    )
    # Use the JVM RDD sampler: the Python and Spark SQL samplers pick other rows for the same seed.
    seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(SEED).nextInt()
    sampled_jrdd = ids_jdf.javaRDD().sample(False, fraction, seed)
    sampled_ids = DataFrame(
        spark._jsparkSession.createDataFrame(sampled_jrdd, ids_jdf.schema()), spark
    )
    sampled_ids = checkpoint_table(sampled_ids)
    # Unlike a join, a filter is pushed down to the source, so unsampled vectors aren't computed.
    hashes = [f"{value}L" for (value,) in sampled_ids.select(xxhash64("id")).collect()]
    prefiltered_df = df.where(f"xxhash64(id) IN ({', '.join(hashes)})")
    sample_df = prefiltered_df.join(broadcast(sampled_ids), "id", "semi")
    return to_matrix(sample_df.select("features").toArrow()["features"])


def _compute_bin_edges(
    sample: np.ndarray, expected_size: float, n_bins: int
) -> np.ndarray:
    """Return the midpoints that split one feature's sample into equal-frequency bins.

    As in MLlib, a sample smaller than ``expected_size`` is padded with zeros.
    """
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    n_zeros = expected_size - counts.sum()
    if n_zeros > 100 * np.finfo(float).eps * counts.sum():
        zero_index = np.searchsorted(values, 0)
        values = np.insert(values, zero_index, 0)
        counts = np.insert(counts.astype(float), zero_index, n_zeros)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < n_bins:
        return midpoints
    edge_indices = []
    cumulative_counts = counts.cumsum().tolist()
    target = stride = expected_size / n_bins
    for index in range(len(midpoints)):
        if abs(cumulative_counts[index] - target) < abs(
            cumulative_counts[index + 1] - target
        ):
            edge_indices.append(index)
            target += stride
    return midpoints[edge_indices]


def _bin_chunk(chunk: pa.RecordBatch, edges: list[np.ndarray]) -> pa.RecordBatch:
    features = np.ascontiguousarray(to_matrix(chunk["features"]).T)
    if not np.isfinite(features).all():
        raise ValueError("Model inputs must be finite.")
    bins = np.array(list(map(np.searchsorted, edges, features)), np.uint8)
    labels = chunk["fraud"].to_numpy().astype(np.uint8)
    return pa.record_batch({"bins": [bins.tobytes()], "labels": [labels.tobytes()]})


def _concat_chunks(pieces: Iterator[Row]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for chunks in batched(pieces, BLOCK_ROWS // CHUNK_ROWS):
        bins = [
            np.frombuffer(chunk.bins, np.uint8).reshape(-1, len(chunk.labels))
            for chunk in chunks
        ]
        yield np.hstack(bins), np.hstack(
            [np.frombuffer(chunk.labels, np.uint8) for chunk in chunks]
        )
