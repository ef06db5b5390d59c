"""Deterministic pseudo-random values derived by hashing a row's key.

Unlike ``rand()``, the results are stable across partitioning, row order and
task retries.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

SEED = 42
UNIFORM_BITS = 53


def draw(key: Column | str, salt: str, seed: int = SEED) -> Column:
    """Hash ``key`` to a uniform ``UNIFORM_BITS``-bit integer, independently for each salt."""
    return shiftrightunsigned(xxhash64(lit(f"{salt}:{seed}"), key), 64 - UNIFORM_BITS)


def hash_uniform(key: Column | str, salt: str, seed: int = SEED) -> Column:
    """Hash ``key`` to a uniform value in [0, 1)."""
    return draw(key, salt, seed) / float(2**UNIFORM_BITS)
