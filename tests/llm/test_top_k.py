"""Tests for exact top-k vector search against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from paysieve.llm.jobs import nearest_vectors
from paysieve.llm.jobs_sql import NEAREST_VECTORS
from paysieve.llm.top_k import BlockSearch, quantise_vector, segment_statistics, top_k
from paysieve.runtime import create_local_table
from tests.llm.support import has_same_rows, with_conflicting_columns
from tests.support import assert_same_rows, run_sql, get_shared_tables_dir

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, candidates, k, by_distance=False):
    def score(left, right):
        pairs = zip(left, right, strict=False)
        return sum(-((a - b) ** 2) if by_distance else a * b for a, b in pairs)

    for query_id, query in queries:
        ranked = sorted(
            (-score(query, vector), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        )


def test_distance_lower_bounds_tighten_with_shorter_segments():
    left, right = np.random.default_rng(1).normal(size=(2, 200, 64))
    bounds = [
        (
            (segment_statistics(left, length) - segment_statistics(right, length)) ** 2
        ).sum(axis=1)
        for length in (64, 16, 4, 2)
    ]
    assert (
        np.diff([*bounds, ((left - right) ** 2).sum(axis=1)], axis=0) >= -1e-9
    ).all()


def test_prunes_most_pairs_of_clustered_vectors():
    rng = np.random.default_rng(2)
    points = rng.integers(-99, 99, (20, 64))[np.arange(4000) % 20]
    columns = {
        "vec_id": range(4000),
        "vector": list(points + rng.integers(-9, 9, points.shape)),
    }
    search = BlockSearch(
        pa.table(columns)[:100], pa.table(columns), 5, by_distance=False
    )
    assert len(search.run()) == 500 and search.n_exact < 0.1 * 100 * 4000


@pytest.mark.parametrize("by_distance", [False, True])
def test_handles_multiple_blocks_ties_and_heavily_duplicated_vector(spark, by_distance):
    points = np.random.default_rng(3).integers(-3, 4, (450, 19))
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    queries_df, candidates_df = (
        create_local_table(spark, subset, VECTOR_SCHEMA) for subset in (rows[::4], rows)
    )
    result_df = top_k(
        queries_df, candidates_df, 4, by_distance=by_distance, block_components=1_500
    )
    assert has_same_rows(
        result_df.collect(), brute_force_top_k(rows[::4], rows, 4, by_distance)
    )


def test_handles_edge_case_vectors_and_conflicting_columns(spark):
    valid_rows = [
        (1, [1.5, -0.25]),
        (2, [3.0]),
        (3, []),
        (4, [2e8, 1.0]),
        *[(5, [1.0, 1.0, 1.0])] * 2,
    ]
    invalid_vectors = [None, [None, 1.0], [math.nan, 1.0], [-math.inf], [1e30]]
    rows = [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 1.0])]
    df = create_local_table(spark, rows, "vec_id long, vector array<double>")
    df = with_conflicting_columns(
        df.withColumn("vector", quantise_vector("vector", 2)), ["score"]
    )
    quantised_rows = [
        (vec_id, [math.floor(2 * x) for x in vector]) for vec_id, vector in valid_rows
    ]
    assert has_same_rows(
        top_k(df, df, 9).collect(),
        brute_force_top_k(quantised_rows[:-1], quantised_rows, 9),
    )
    assert top_k(df, df.limit(0), 3).collect() == []
    assert top_k(df.limit(0), df, 3).collect() == []


def test_job_matches_sql_on_shared_embeddings(spark):
    data_dir = get_shared_tables_dir("sf0.01")
    assert_same_rows(
        nearest_vectors(spark, data_dir), run_sql(data_dir, NEAREST_VECTORS)
    )
