"""Exact top-k vector search with multi-resolution pruning on segment statistics.

Split two vectors into segments of length ``l``, with means ``m`` and standard deviations ``s``:

    |q - x|^2  >=  sum of  l * ((m_q - m_x)^2 + (s_q - s_x)^2)

This lower bound tightens as the segments shrink (Hwang, Han and Ahn, CVPR 2012). Because
``q . x = (|q|^2 + |x|^2 - |q - x|^2) / 2``, it also gives an upper bound on the inner product. A
pair is pruned at the first resolution where it can't reach the query's k-th score; the remaining
pairs are scored exactly.

Queries and candidates are partitioned into blocks of bounded size, and each task searches one
pair of blocks. Neither side is broadcast, and a task emits at most k rows per query.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from paysieve.llm.batches import value_lengths, expand_run_lengths
from paysieve.runtime import spooled, run_concurrently

BLOCK_COMPONENTS = 2**21
MAX_SQUARED_NORM = 2.0**60
QUERY_BATCH_SIZE = 64
FIRST_CANDIDATES, CANDIDATES_AT_ONCE = 32, 1_024

_MATCH_DTYPE = np.dtype(
    [("query", np.int64), ("vec_id", np.int64), ("score", np.int64)]
)


def quantise_vector(vector: Column | str, scale: int) -> Column:
    """Quantise each component to ``floor(scale * x)``, as a long.

    Returns null if the vector or a component is null or not finite, or if the squared norm would
    exceed ``MAX_SQUARED_NORM``, beyond which a score could overflow a long.
    """
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    return when(squared_norm <= MAX_SQUARED_NORM, transform(scaled, lambda x: floor(x)))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    by_distance: bool = False,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and a ``vector`` from ``quantise_vector``; other columns are
    ignored. The score is the inner product, or the negative squared distance if ``by_distance``
    is set. Ties go to the smaller id. A query never matches its own id, and gets fewer than ``k``
    rows if there are too few candidates.

    Rows with a null id or vector are dropped, and shorter vectors are zero-padded. Duplicate
    candidates match once per row, duplicate queries are deduplicated, and different vectors with
    the same query id are ranked separately. An empty input gives an empty result.
    """
    (queries, n_query_blocks), (candidates, n_candidate_blocks) = run_concurrently(
        queries.sparkSession,
        lambda: _prepare_vectors(queries, 1, block_components),
        lambda: _prepare_vectors(candidates, k, block_components),
    )
    cores = queries.sparkSession.sparkContext.defaultParallelism
    n_candidate_blocks = max(n_candidate_blocks, math.ceil(2 * cores / n_query_blocks))

    def assign_block(n_blocks: int) -> Column:
        return pmod(xxhash64("vec_id", "vector"), lit(n_blocks)).cast("int")

    def explode_blocks(n_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(n_blocks - 1)))

    def search_block(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        matches = BlockSearch(query_block, candidate_block, k, by_distance).run()
        query_keys = query_block.select(["vec_id", "version"]).take(matches["query"])
        columns = [*query_keys.columns, matches["vec_id"], matches["score"]]
        return pa.table(columns, names=["query_id", "version", "vec_id", "score"])

    query_df = queries.withColumns(
        {"row": assign_block(n_query_blocks), "version": xxhash64("vector")}
    )
    candidate_df = candidates.withColumn("row", explode_blocks(n_query_blocks))
    rank_window = Window.partitionBy("query_id", "version").orderBy(
        desc("score"), "vec_id"
    )
    return (
        query_df.withColumn("column", explode_blocks(n_candidate_blocks))
        .groupBy("row", "column")
        .cogroup(
            candidate_df.withColumn("column", assign_block(n_candidate_blocks)).groupBy(
                "row", "column"
            )
        )
        .applyInArrow(
            search_block, "query_id long, version long, vec_id long, score long"
        )
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .where(col("rank") <= k)
    )


def _prepare_vectors(
    vectors: DataFrame, max_copies: int, block_components: int
) -> tuple[DataFrame, int]:
    """Drop nulls and cap duplicates at ``max_copies``; return the rows and their block count."""
    valid_df = vectors.selectExpr("bigint(vec_id) AS vec_id", "vector").dropna()
    copies = explode(sequence(lit(1), least("count", lit(max_copies))))
    counts_df = valid_df.groupBy("vec_id", "vector").count()
    prepared_df = spooled(counts_df.withColumn("count", copies).drop("count"))
    n_rows, width = prepared_df.agg(count("*"), F.max(array_size("vector"))).first()
    return prepared_df, max(1, math.ceil(n_rows * (width or 1) / block_components))


def segment_statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Return the scaled mean and standard deviation of each segment.

    The mapping preserves norms and never increases a distance.
    """
    segments = vectors.reshape(len(vectors), vectors.shape[1] // length, length)
    return math.sqrt(length) * np.hstack([segments.mean(axis=2), segments.std(axis=2)])


@dataclass(frozen=True)
class _Block:
    ids: np.ndarray
    vectors: np.ndarray
    squared_norms: np.ndarray
    statistics: list[np.ndarray]

    @classmethod
    def of(cls, table: pa.Table, width: int) -> "_Block":
        """Build a block with segment statistics ordered from coarse to fine.

        Segment lengths are 2, 4, 16, 64 ... components, up to a quarter of the width.
        """
        lengths = [
            4**power for power in range(10, 0, -1) if 4**power <= width / 4
        ] + [2]
        list_array = table["vector"].combine_chunks()
        vectors = np.zeros((len(table), -(-width // lengths[0]) * lengths[0]), np.int64)
        vectors[expand_run_lengths(value_lengths(list_array))] = list_array.flatten()
        statistics = [segment_statistics(vectors, length) for length in lengths]
        return cls(
            table["vec_id"].to_numpy(), vectors, np.vecdot(vectors, vectors), statistics
        )


class BlockSearch:
    """Top-k search of one query block against one candidate block.

    ``n_exact`` counts the pairs that were not pruned and had to be scored exactly.
    """

    def __init__(
        self, queries: pa.Table, candidates: pa.Table, k: int, by_distance: bool
    ) -> None:
        width = max(
            value_lengths(table["vector"]).max(initial=1)
            for table in (queries, candidates)
        )
        self._queries = _Block.of(queries, width)
        self._candidates = _Block.of(candidates, width)
        self._k, self._by_distance = k, by_distance
        self._kth_score = np.full(len(queries), np.iinfo(np.int64).min)
        self.n_exact = 0

    def run(self) -> np.ndarray:
        """Return the top matches as records of ``query`` (row index), ``vec_id`` and ``score``."""
        results = [np.empty(0, _MATCH_DTYPE)]
        for queries in _doubling_ranges(
            len(self._queries.ids), QUERY_BATCH_SIZE, QUERY_BATCH_SIZE
        ):
            best = np.empty(0, _MATCH_DTYPE)
            n_candidates = len(self._candidates.ids)
            for candidates in _doubling_ranges(
                n_candidates, FIRST_CANDIDATES, CANDIDATES_AT_ONCE
            ):
                matches = self._scored(*self._survivors(queries, candidates))
                best = self._best_of(np.concatenate([best, matches]))
            results.append(best)
        return np.concatenate(results)

    def _survivors(
        self, rows: np.ndarray, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs that pass every bound. Fully pruned vectors skip the finer bounds."""
        queries = self._queries
        candidates = self._candidates
        active = queries.ids[rows, None] != candidates.ids[columns]
        max_squared_norm = candidates.squared_norms[columns].max()
        for query_stats, candidate_stats in zip(
            queries.statistics, candidates.statistics, strict=True
        ):
            upper_bound = self._score(
                query_stats[rows] @ candidate_stats[columns].T, rows[:, None], columns
            )
            tolerance = 1e-9 * (queries.squared_norms[rows] + max_squared_norm)
            active &= upper_bound >= (self._kth_score[rows] - tolerance)[:, None]
            active_rows = active.any(axis=1)
            active_columns = active.any(axis=0)
            rows = rows[active_rows]
            columns = columns[active_columns]
            active = active[active_rows][:, active_columns]
        row_idx, column_idx = np.nonzero(active)
        return rows[row_idx], columns[column_idx]

    def _scored(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Score pairs (grouped by row) exactly; keep those that reach their query's k-th score."""
        self.n_exact += len(rows)
        products = np.empty(len(rows), np.int64)
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(rows, prepend=-1)), len(rows)]
        ):
            candidate_vectors = self._candidates.vectors[columns[start:end]]
            products[start:end] = candidate_vectors @ self._queries.vectors[rows[start]]
        scores = self._score(products, rows, columns)
        keep = scores >= self._kth_score[rows]
        fields = [rows[keep], self._candidates.ids[columns[keep]], scores[keep]]
        return np.rec.fromarrays(fields, dtype=_MATCH_DTYPE)

    def _score(
        self, products: np.ndarray, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        if not self._by_distance:
            return products
        norms = (
            self._queries.squared_norms[rows] + self._candidates.squared_norms[columns]
        )
        return 2 * products - norms

    def _best_of(self, matches: np.ndarray) -> np.ndarray:
        matches = matches[
            np.lexsort([matches["vec_id"], -matches["score"], matches["query"]])
        ]
        rank = np.arange(len(matches)) - np.searchsorted(
            matches["query"], matches["query"]
        )
        kth_matches = matches[rank == self._k - 1]
        self._kth_score[kth_matches["query"]] = kth_matches["score"]
        return matches[rank < self._k]


def _doubling_ranges(n: int, size: int, max_size: int) -> Iterator[np.ndarray]:
    """Yield ``range(n)`` in batches of doubling size, so the first thresholds are cheap to find."""
    start = 0
    while start < n:
        yield np.arange(start, min(start + size, n))
        start = start + size
        size = min(2 * size, max_size)
