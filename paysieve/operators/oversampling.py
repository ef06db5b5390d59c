"""Class balancing with synthetic fraud samples (Chawla et al., "SMOTE", JAIR 2002).

The input must have the columns ``id``, ``fraud`` and ``features``, an array of scaled values.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    size,
    sort_array,
)

from paysieve.functions.draws import SEED, draw, hash_uniform
from paysieve.operators.blocks import MAX_PARTITION_ROWS, repartition_for_mllib
from paysieve.operators.lookup import is_broadcastable
from paysieve.operators.neighbours import N_NEIGHBOURS, nearest_neighbours
from paysieve.operators.ordered import with_row_number
from paysieve.operators.sampling import class_sizes
from paysieve.runtime import checkpoint_table, create_local_table, spooled

NEIGHBOUR_RECALL_SETTING = "spark.paysieve.neighbourRecall"
SYNTHETIC_ID_PREFIX = "synthetic-"
# Up to this size, task launch overhead dominates fit time, and MLlib tasks need no Python workers.
MAX_LAID_OUT_ROWS = 500_000
# Approximate cap on how many of a segment's sample numbers are collected into one row.
SAMPLES_PER_LIST = 256

_SEGMENT_KEYS = ["base_no", "neighbour_rank"]
_SAMPLE_SCHEMA = "sample_no long, base_id string, neighbour_id string, gap double, features array<double>"


@dataclass(frozen=True)
class BalancedSet:
    """Real and synthetic training rows, with the class sizes before oversampling."""

    rows: DataFrame
    real_sizes: tuple[int, int]


def generate_synthetic_frauds(
    df: DataFrame, sizes: tuple[int, int], k: int = N_NEIGHBOURS, seed: int = SEED
) -> DataFrame:
    """Generate enough synthetic frauds to balance the classes.

    Each sample is interpolated on the segment between a real fraud and one of its neighbours.
    ``sizes`` is the result of ``class_sizes(df)``. All random draws are derived from the sample
    number, so generation is distributed across partitions even when there are few real frauds.
    """
    spark = df.sparkSession
    n_nonfraud, n_fraud = sizes
    n_samples = n_nonfraud - n_fraud
    if n_samples <= 0 or n_fraud < 2:
        return create_local_table(spark, [], _SAMPLE_SCHEMA)

    frauds = checkpoint_table(df.where("fraud = 1").select("id", "features"))
    recall = float(spark.conf.get(NEIGHBOUR_RECALL_SETTING, "1"))
    bases = with_row_number(
        frauds.toDF("id", "base"), [], ["id"], "base_no", n_rows=n_fraud
    )
    segments = checkpoint_table(
        nearest_neighbours(frauds, k, recall=recall)
        .join(bases, "id")
        .join(frauds.toDF("neighbour_id", "neighbour"), "neighbour_id")
    )

    n_neighbours = min(k, n_fraud - 1)
    n_partitions = max(
        spark.sparkContext.defaultParallelism, n_samples // MAX_PARTITION_ROWS
    )
    draws = spark.range(1, n_samples + 1, numPartitions=n_partitions).select(
        col("id").alias("sample_no"),
        (1 + draw("id", "base", seed) % n_fraud).alias("base_no"),
        (1 + draw("id", "neighbour", seed) % n_neighbours).alias("neighbour_rank"),
    )
    if is_broadcastable(segments):
        joined = draws.join(broadcast(segments), _SEGMENT_KEYS)
    else:
        joined = _materialize_segment_join(
            draws, segments, n_fraud * n_neighbours, n_partitions
        )
    # Use one expression per feature because, unlike ``zip_with``, these support codegen.
    (n_features,) = frauds.select(size("features")).first()
    interpolated = [
        f"base[{i}] + gap * (neighbour[{i}] - base[{i}])" for i in range(n_features)
    ]
    return joined.withColumn("gap", hash_uniform("sample_no", "gap", seed)).selectExpr(
        "sample_no",
        "id AS base_id",
        "neighbour_id",
        "gap",
        f"array({', '.join(interpolated)}) AS features",
    )


def append_synthetic_frauds(df: DataFrame, samples: DataFrame) -> DataFrame:
    """Union the real rows with the samples, which are labelled as fraud and given synthetic ids."""
    synthetic = samples.selectExpr(
        f"concat('{SYNTHETIC_ID_PREFIX}', sample_no) AS id", "1 AS fraud", "features"
    )
    return df.select("id", "fraud", "features").unionByName(synthetic)


def oversample(df: DataFrame, seed: int = SEED) -> BalancedSet:
    """Oversample the fraud class to match the number of non-fraud rows.

    A small dataset is repartitioned for MLlib. A large one keeps its array column and is not
    materialized, because each estimator builds its own, more compact copy.
    """
    sizes = class_sizes(df)
    balanced = append_synthetic_frauds(
        df, generate_synthetic_frauds(df, sizes, seed=seed)
    )
    n_rows = 2 * max(sizes)
    if n_rows <= MAX_LAID_OUT_ROWS:
        balanced = repartition_for_mllib(balanced, n_rows)
    return BalancedSet(balanced, sizes)


def _materialize_segment_join(
    draws: DataFrame, segments: DataFrame, n_segments: int, n_partitions: int
) -> DataFrame:
    """Join draws to segments and materialize the result so estimators can rescan without a shuffle.

    Each segment is stored with its sample numbers, which take far less space than vectors.
    """
    list_no = expr(f"sample_no DIV {SAMPLES_PER_LIST * n_segments}").alias("list_no")
    grouped = draws.repartition(n_partitions, *_SEGMENT_KEYS).groupBy(
        *_SEGMENT_KEYS, list_no
    )
    sample_lists = grouped.agg(sort_array(collect_list("sample_no")).alias("samples"))
    materialized = spooled(
        sample_lists.join(segments, _SEGMENT_KEYS).drop(*_SEGMENT_KEYS, "list_no")
    )
    return materialized.withColumn("sample_no", explode("samples")).drop("samples")
