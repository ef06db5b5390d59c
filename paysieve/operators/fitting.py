"""Limit concurrent model fits so that their cached training data fits in memory.

An estimator scans its cached rows hundreds of times. If concurrent fits evict each other's data
to disk, every scan has to read and deserialize it again, which is far slower than queueing.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Condition

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame, SparkSession

CACHED_ROW_BYTES = 300
# Leave the remaining memory for sorts and joins that run concurrently with the fits.
CACHE_MEMORY_FRACTION = 0.6

_cache_reservations: list[int] = []
_cache_reservations_changed = Condition()


def fit_when_cache_available(estimator: Estimator, rows: DataFrame) -> Model:
    """Fit an MLlib estimator once ``room_to_cache`` has reserved memory for its training rows."""
    with room_to_cache(rows):
        return estimator.fit(rows)


@contextmanager
def room_to_cache(rows: DataFrame) -> Iterator[None]:
    """Reserve cache memory for ``rows``, blocking until they fit or no other fit is running.

    Not reentrant: calls must not be nested.
    """
    required_bytes = CACHED_ROW_BYTES * rows.count()
    budget_bytes = cache_budget_bytes(rows.sparkSession)
    with _cache_reservations_changed:
        _cache_reservations_changed.wait_for(
            lambda: not _cache_reservations
            or sum(_cache_reservations) + required_bytes <= budget_bytes
        )
        _cache_reservations.append(required_bytes)
    try:
        yield
    finally:
        with _cache_reservations_changed:
            _cache_reservations.remove(required_bytes)
            _cache_reservations_changed.notify_all()


def cache_budget_bytes(spark: SparkSession) -> float:
    """Return how many bytes of the cluster's storage memory concurrent fits may use."""
    memory_statuses = spark._jsc.sc().getExecutorMemoryStatus().valuesIterator()
    total_bytes = 0
    while memory_statuses.hasNext():
        total_bytes += memory_statuses.next()._1()
    return CACHE_MEMORY_FRACTION * total_bytes
