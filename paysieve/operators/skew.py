"""Many-to-one joins that spread skewed keys across tasks, regardless of session configuration."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    log2,
    pmod,
    sequence,
    when,
    xxhash64,
)

from paysieve.operators.lookup import is_broadcastable
from paysieve.runtime import checkpoint_table, spooled

GROUP_SIZE_COLUMN = "_group_rows"
MIN_ROWS_PER_SALT = 100
SALTS_PER_PARTITION = 4


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join a flat lookup table with one row per key: broadcast if small, else salted."""
    lookup_df = checkpoint_table(lookup_df)
    if is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), list(join_keys), how)
    key_counts = df.groupBy(*join_keys).agg(count("*").alias(GROUP_SIZE_COLUMN))
    return salted_join(
        df,
        spooled(key_counts.join(lookup_df, list(join_keys), how)),
        join_keys,
        salt_cols,
        how,
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a materialised lookup table with one row per key, salting the hot keys.

    ``lookup_df`` must hold each key's row count in ``df`` as ``GROUP_SIZE_COLUMN``. A key above the
    per-salt row target is split into a power-of-two number of salts by hashing ``salt_cols``, and
    its lookup row is replicated for each salt. Hot key hashes are inlined in the query plan; there
    are at most ``SALTS_PER_PARTITION`` of them per shuffle partition.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_rows, max_group_size = lookup_df.agg(
        F.sum(GROUP_SIZE_COLUMN), F.max(GROUP_SIZE_COLUMN)
    ).first()
    rows_per_salt = max(
        MIN_ROWS_PER_SALT,
        math.ceil((n_rows or 0) / (SALTS_PER_PARTITION * n_partitions)),
    )
    key_hash = f"xxhash64({', '.join(join_keys)})"
    n_salts = lit(1)
    if n_rows and max_group_size > rows_per_salt:
        hot_keys = lookup_df.where(col(GROUP_SIZE_COLUMN) > rows_per_salt)
        by_exponent = hot_keys.groupBy(
            ceil(log2(col(GROUP_SIZE_COLUMN) / rows_per_salt))
        )
        for exponent, hashes in sorted(
            by_exponent.agg(collect_set(expr(key_hash))).collect()
        ):
            hash_literals = ", ".join(f"{value}L" for value in hashes)
            n_salts = when(
                expr(f"{key_hash} IN ({hash_literals})"), 2**exponent
            ).otherwise(n_salts)

    salted_df = df.withColumn("_salt", pmod(xxhash64(*salt_cols), n_salts).cast("int"))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop(
        "_salt", GROUP_SIZE_COLUMN
    )
