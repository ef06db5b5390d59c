"""K-nearest-neighbour search by Euclidean distance, without a cross join.

Sampled pivots partition the space into Voronoi *cells*, and nearby cells are grouped into
*regions*. A query point is shuffled to a region as a single *probe* that lists the cells to search
there. The first pass searches the nearest cells, which gives an upper bound on the neighbour
distance. The second pass searches the cells that cannot be pruned by that bound, using either the
hyperplane between two pivots or the cell's *extent*, its covering radius (Lu et al.,
"Efficient Processing of k Nearest Neighbor Joins using MapReduce", VLDB 2012). Each task splits
its cells into *subclusters* of a few points and prunes those with the same two bounds.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    dense_rank,
    lit,
    percentile_approx,
    row_number,
)

from paysieve.functions.draws import draw, hash_uniform
from paysieve.operators.blocks import to_matrix
from paysieve.runtime import checkpoint_table, create_local_table, run_concurrently

N_NEIGHBOURS = 5
APPROXIMATE_RECALL = 0.97
CALIBRATION_POINTS = 1_000

SUBCLUSTER_ROWS = 12
FIRST_PASS_CELLS = 2
MIN_REGIONS = 4
BLOCK_ROWS = 20_000
# Pivots are serialized with the tasks. At this cap, enough for 10 billion points, they take 22 MB.
MAX_CELLS = 100_000

_MAX_MATRIX_ENTRIES = 2**18
_ROUNDING_TOLERANCE = 1e-10
_PROBE_SCHEMA = "id string, features array<double>, region int, cells array<int>, depths array<float>"
_MATCH_SCHEMA = "id string, neighbour_id string, distance double, depth float"


def nearest_neighbours(
    points: DataFrame,
    k: int = N_NEIGHBOURS,
    *,
    recall: float = 1.0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the ``k`` nearest other rows for each ``id`` by ``features``; the lower id wins ties.

    With ``recall`` below 1, points skip cells that only overlap the outer part of their search
    radius. The cutoff is calibrated to the target recall by an exact search on a sample.
    ``points`` is scanned several times, so it should be materialized.
    """
    spark = points.sparkSession
    n_points = points.count()
    if not n_points:
        return _top_k_matches(create_local_table(spark, [], _MATCH_SCHEMA), k).drop(
            "depth"
        )
    points = points.select("id", "features")
    cells = Cells.draw(points, n_points, block_rows)
    first_pass_probes, (candidates, extents, sizes) = run_concurrently(
        spark,
        lambda: _build_probes(
            points.withColumn("radius", lit(math.inf)), cells, cells.first_wave
        ),
        lambda: _candidates(points, cells, k),
    )
    search = partial(
        _search_regions, candidates=candidates, sizes=sizes, k=k, block_rows=block_rows
    )
    first_pass_matches = checkpoint_table(_top_k_matches(search(first_pass_probes), k))

    def refine_matches(condition: Column, max_depth: float) -> DataFrame:
        matches = first_pass_matches.where(condition)
        radii = matches.where(col("neighbour_rank") == k).selectExpr(
            "id", "distance AS radius"
        )
        depth_fn = partial(cells.second_wave, extents=extents, max_depth=max_depth)
        queries = (
            points.where(condition)
            .join(radii, "id", "left")
            .na.fill({"radius": math.inf})
        )
        second_pass_matches = search(_build_probes(queries, cells, depth_fn))
        return _top_k_matches(
            matches.drop("neighbour_rank").unionByName(second_pass_matches), k
        )

    max_depth = 1.0
    if recall < 1 < n_points:
        in_sample = hash_uniform("id", "calibration") < CALIBRATION_POINTS / n_points
        margin_of_error = 2 * math.sqrt(
            recall * (1 - recall) / min(n_points, CALIBRATION_POINTS)
        )
        depth_quantile = percentile_approx("depth", min(1.0, recall + margin_of_error))
        (max_depth,) = refine_matches(in_sample, 1.0).agg(depth_quantile).first()
    return refine_matches(lit(True), max_depth).drop("depth")


@dataclass(frozen=True)
class Cells:
    """Voronoi cells defined by about ``sqrt(n_points)`` pivots, ordered by ``regions``.

    Each search pass (``first_wave``, ``second_wave``) returns a *depth* per point and cell: the
    lower bound on the distance to the cell as a fraction of the point's search radius, from 0
    to 1, or infinity if the cell can be skipped.
    """

    pivots: np.ndarray
    regions: np.ndarray

    @classmethod
    def draw(cls, points: DataFrame, n_points: int, block_rows: int) -> "Cells":
        """Sample distinct feature vectors as pivots; the sample depends only on their values."""
        n_cells = min(MAX_CELLS, max(MIN_REGIONS, math.isqrt(n_points)))
        shuffled = (
            points.select("features").distinct().orderBy(draw("features", "pivots"))
        )
        pivots = to_matrix(shuffled.limit(n_cells).toArrow()["features"])
        return cls.around(pivots, max(MIN_REGIONS, math.ceil(n_points / block_rows)))

    @classmethod
    def around(cls, pivots: np.ndarray, n_regions: int) -> "Cells":
        groups = _bisect_pivots(pivots, min(n_regions, len(pivots)))
        regions = np.repeat(
            np.arange(len(groups), dtype=np.int32), [len(g) for g in groups]
        )
        return cls(np.vstack(groups), regions)

    def first_wave(self, points: np.ndarray, radii: np.ndarray) -> np.ndarray:
        return np.where(
            _nearest_cells_mask(*_squared_distances(points, self.pivots)), 0, np.inf
        )

    def second_wave(
        self,
        points: np.ndarray,
        radii: np.ndarray,
        extents: np.ndarray,
        max_depth: float,
    ) -> np.ndarray:
        sq_dists, tolerance = _squared_distances(points, self.pivots)
        lower_bounds = _distance_lower_bounds(sq_dists, tolerance, self.pivots, extents)
        depths = (
            lower_bounds / np.maximum(radii, _ROUNDING_TOLERANCE)[:, None]
        ).astype(np.float32)
        already_searched = _nearest_cells_mask(sq_dists, tolerance / 2)
        return np.where(already_searched | (depths > max_depth), np.inf, depths)


def _nearest_cells_mask(sq_dists: np.ndarray, tolerance: np.ndarray) -> np.ndarray:
    return (
        sq_dists - tolerance
        <= _nth_smallest(sq_dists + tolerance, FIRST_PASS_CELLS)[:, None]
    )


def _nth_smallest(values: np.ndarray, n: int) -> np.ndarray:
    """Return the ``n``-th smallest value of each row, or infinity if it has fewer than ``n``."""
    has_enough = n <= values.shape[1]
    return (
        np.partition(values, n - 1)[:, n - 1]
        if has_enough
        else np.full(len(values), np.inf)
    )


def _assign_to_pivots(
    points: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest pivot and the distance to it."""
    chunks = np.array_split(
        points, math.ceil(len(points) * len(pivots) / _MAX_MATRIX_ENTRIES)
    )
    pivot_ids = np.concatenate(
        [_squared_distances(chunk, pivots)[0].argmin(axis=1) for chunk in chunks]
    )
    return pivot_ids.astype(np.int32), np.linalg.norm(
        points - pivots[pivot_ids], axis=1
    )


def _distance_lower_bounds(
    sq_dists: np.ndarray, tolerance: np.ndarray, pivots: np.ndarray, extents: np.ndarray
) -> np.ndarray:
    """Return a lower bound on the distance from each query to the points of each pivot.

    Uses the tighter of the hyperplane bound and the bound given by the pivot's extent.
    """
    sq_lower = np.maximum(sq_dists - tolerance, 0)
    sq_upper = sq_dists + tolerance
    pivot_dists = np.sqrt(
        np.add(*_squared_distances(pivots[sq_upper.argmin(axis=1)], pivots))
    )
    hyperplane_dists = (sq_lower - sq_upper.min(axis=1, keepdims=True)) / (
        2 * pivot_dists
    )
    return np.maximum(np.maximum(hyperplane_dists, np.sqrt(sq_lower) - extents), 0)


def _bisect_pivots(pivots: np.ndarray, n_groups: int) -> list[np.ndarray]:
    """Recursively split pivots along the first principal component into groups of similar size."""
    if n_groups == 1:
        return [pivots]
    centred = pivots - pivots.mean(axis=0)
    ordered = pivots[
        np.argsort(centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1])
    ]
    n_left = n_groups // 2
    split = len(pivots) * n_left // n_groups
    return _bisect_pivots(ordered[:split], n_left) + _bisect_pivots(
        ordered[split:], n_groups - n_left
    )


def _split_batches(
    batches: Iterator[pa.RecordBatch], cells: Cells
) -> Iterator[pa.RecordBatch]:
    step = max(1, _MAX_MATRIX_ENTRIES // len(cells.pivots))
    return (
        batch.slice(start, step)
        for batch in batches
        for start in range(0, len(batch), step)
    )


def _candidates(
    points: DataFrame, cells: Cells, k: int
) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Return the points with their assigned cells, the cell extents and the region sizes.

    Duplicate vectors are capped at the ``k + 1`` lowest ids, since the rest can never be neighbours.
    """

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches, cells):
            cell, extent = _assign_to_pivots(to_matrix(batch["features"]), cells.pivots)
            columns = [*batch.columns, cells.regions[cell], cell, extent]
            yield pa.record_batch(
                columns, names=[*batch.column_names, "region", "cell", "extent"]
            )

    duplicate_rank = row_number().over(Window.partitionBy("features").orderBy("id"))
    capped = points.withColumn("copy_no", duplicate_rank).where(col("copy_no") <= k + 1)
    schema = "id string, features array<double>, region int, cell int, extent double"
    assigned = checkpoint_table(capped.drop("copy_no").mapInArrow(assign_cells, schema))
    cell_stats = assigned.groupBy("cell").agg(F.max("extent"), count("*")).toArrow()
    cell, extent, size = (column.to_numpy() for column in cell_stats.columns)
    extents = np.bincount(cell, extent, len(cells.pivots))
    return (
        assigned.drop("extent"),
        extents,
        np.bincount(cells.regions[cell], size, len(cells.pivots)),
    )


def _build_probes(
    points: DataFrame,
    cells: Cells,
    depth_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> DataFrame:
    """Return one probe per point and region in which ``depth_fn`` selects cells to search."""

    def expand_to_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches, cells):
            depths = depth_fn(to_matrix(batch["features"]), batch["radius"].to_numpy())
            row, cell = np.nonzero(np.isfinite(depths))
            region = cells.regions[cell]
            offsets = np.flatnonzero(
                np.diff(row, prepend=-1) | np.diff(region, prepend=-1)
            )
            to_list_array = partial(
                pa.ListArray.from_arrays, np.append(offsets, len(row))
            )
            yield (
                batch.take(row[offsets])
                .add_column(2, "region", pa.array(region[offsets]))
                .add_column(3, "cells", to_list_array(cell.astype(np.int32)))
                .add_column(
                    4, "depths", to_list_array(depths[row, cell].astype(np.float32))
                )
            )

    return checkpoint_table(
        points.mapInArrow(expand_to_probes, f"{_PROBE_SCHEMA}, radius double")
    )


def _search_regions(
    visits: DataFrame, candidates: DataFrame, sizes: np.ndarray, k: int, block_rows: int
) -> DataFrame:
    """Match the probes in ``visits`` against the candidates in their region.

    Large regions are split into a grid of blocks to limit skew.
    """
    grids = [
        (
            region,
            math.ceil(n_probes / block_rows),
            math.ceil(sizes[region] / (2 * block_rows)),
        )
        for region, n_probes in visits.groupBy("region").count().collect()
        if sizes[region]
    ]
    grid_shapes = create_local_table(
        visits.sparkSession, grids, "region int, height int, width int"
    )
    blocks = (
        visits.unionByName(candidates, allowMissingColumns=True)
        .join(broadcast(grid_shapes), "region")
        .selectExpr(
            "*",
            "pmod(xxhash64(id), if(cell IS NULL, height, width)) AS own",
            "explode(sequence(0, if(cell IS NULL, width, height) - 1)) AS other",
        )
        .selectExpr(
            "*", "if(cell IS NULL, own * width + other, other * width + own) AS block"
        )
        .drop("height", "width", "own", "other")
    )
    n_blocks = max(1, sum(height * width for _, height, width in grids))
    grouped = blocks.repartition(n_blocks, "region", "block").groupBy("region", "block")
    matches = grouped.applyInArrow(lambda block: _match_block(block, k), _MATCH_SCHEMA)
    return matches.where("id != neighbour_id")


def _match_block(block: pa.Table, k: int) -> pa.Table:
    """Return each probe's ``k + 1`` nearest candidates in its cells, allowing for a self-match."""
    probes = block.filter(block["cell"].is_null()).combine_chunks()
    candidates = block.filter(block["cell"].is_valid()).sort_by("id")
    matches = [
        (np.empty(0, int), np.empty(0, int), np.empty(0), np.empty(0, np.float32))
    ]
    if len(probes) and len(candidates):
        left = to_matrix(probes["features"])
        right = to_matrix(candidates["features"])
        radii = probes["radius"].to_numpy()
        for rows, depths, columns in _group_probes_by_cell(
            probes, candidates["cell"].to_numpy()
        ):
            for row, column, distances in _pairs_within_radius(
                left[rows], right[columns], radii[rows], k + 1
            ):
                matches.append((rows[row], columns[column], distances, depths[row]))
    rows, columns, distances, depths = map(np.concatenate, zip(*matches, strict=True))
    order = np.lexsort((columns, distances, rows))
    top_k = order[np.arange(len(rows)) - np.searchsorted(rows[order], rows[order]) <= k]
    ids = probes["id"].take(rows[top_k]), candidates["id"].take(columns[top_k])
    names = ["id", "neighbour_id", "distance", "depth"]
    return pa.table([*ids, distances[top_k], depths[top_k]], names)


def _group_probes_by_cell(
    visits: pa.Table, candidate_cells: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield probe indices, probe depths and candidate indices per cell, in chunks of probes."""
    cell_lists = visits["cells"].chunk(0)
    depths = visits["depths"].chunk(0).flatten().to_numpy()
    rows = cell_lists.value_parent_indices().to_numpy()
    cells = cell_lists.flatten().to_numpy()
    by_cell = np.argsort(cells)
    for start, end in pairwise(
        np.flatnonzero(np.diff(cells[by_cell], prepend=-1, append=-1))
    ):
        columns = np.flatnonzero(candidate_cells == cells[by_cell[start]])
        if n_chunks := math.ceil(
            (end - start) * len(columns) / (SUBCLUSTER_ROWS * _MAX_MATRIX_ENTRIES)
        ):
            for chunk in np.array_split(by_cell[start:end], n_chunks):
                yield rows[chunk], depths[chunk], columns


def _pairs_within_radius(
    left: np.ndarray, right: np.ndarray, radii: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield indices and distances of pairs that may be within the radius and in the top ``k``.

    Each query searches its nearest subcluster first and tightens its radius after every
    subcluster. Pairs are shortlisted with a matrix product, which loses precision, so their
    distances are recomputed directly.
    """
    pivots = right[::SUBCLUSTER_ROWS]
    pivot_ids, pivot_dists = _assign_to_pivots(right, pivots)
    subclusters = [
        np.flatnonzero(pivot_ids == pivot_id) for pivot_id in range(len(pivots))
    ]
    sq_dists, tolerance = _squared_distances(left, pivots)
    lower_bounds = _distance_lower_bounds(
        sq_dists,
        tolerance,
        pivots,
        np.array([pivot_dists[c].max(initial=0) for c in subclusters]),
    )
    sq_radii = np.minimum(radii**2, _nth_smallest(sq_dists + tolerance, k))
    nearest = sq_dists.argmin(axis=1)
    top_k = np.full((len(left), k), np.inf)
    for is_nearest, (pivot_id, columns) in product(
        (True, False), enumerate(subclusters)
    ):
        rows = np.flatnonzero(
            ((nearest == pivot_id) == is_nearest)
            & (lower_bounds[:, pivot_id] ** 2 <= sq_radii)
        )
        pair_sq_dists, tolerance = _squared_distances(left[rows], right[columns])
        top_k[rows] = np.sort(np.hstack([top_k[rows], pair_sq_dists + tolerance]))[
            :, :k
        ]
        sq_radii[rows] = np.minimum(sq_radii[rows], top_k[rows, -1])
        row, column = np.nonzero(pair_sq_dists - tolerance <= sq_radii[rows, None])
        row, column = rows[row], columns[column]
        yield row, column, np.linalg.norm(left[row] - right[column], axis=1)


def _squared_distances(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return squared distances via a matrix product, and a conservative rounding error bound."""
    norms = np.vecdot(left, left)[:, None] + np.vecdot(right, right)
    return norms - 2 * left @ right.T, _ROUNDING_TOLERANCE * (1 + norms)


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` nearest matches for each point.

    Matches are deduplicated because rounding can make both passes find the same one.
    """
    rank = dense_rank().over(
        Window.partitionBy("id").orderBy("distance", "neighbour_id")
    )
    ranked = matches.withColumn("neighbour_rank", rank).where(
        col("neighbour_rank") <= k
    )
    grouped = ranked.groupBy("id", "neighbour_rank", "neighbour_id", "distance")
    return grouped.agg(F.min("depth").alias("depth"))
