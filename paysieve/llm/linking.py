"""Find connected components of similar members in each group without materialising all pairs.

Each task compares the members of a block, skips pairs that are already connected, and emits only
a spanning forest. Large groups are hash-partitioned into blocks of bounded size, and a few members
(the anchors) are replicated to every block. Members connected to the largest anchor component (the
core) are thereby connected across blocks, which resolves a group of near-duplicates in linear time.
Only the remaining unanchored members are then compared with every block, so no link is missed.
That step is quadratic for groups with many unanchored members, so callers can supply a fallback.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    col,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from paysieve.llm.batches import counts_to_offsets, slice_by_size
from paysieve.operators.skew import GROUP_SIZE_COLUMN, salted_join
from paysieve.runtime import spooled

BLOCK_MEMBERS = 512
N_ANCHORS = 16
MAX_UNANCHORED_BATCHES = 4

# Takes two arrays of row indices and returns a boolean mask of the similar pairs.
SimilarityFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Similarity:
    """A batched similarity check.

    ``prepare`` receives the payloads of complete blocks, about ``rows_at_once`` rows per call.
    """

    prepare: Callable[[pa.Array], SimilarityFn]
    rows_at_once: int


def required_block_count(n_members: Column) -> Column:
    """Return the minimum number of blocks needed for a group of ``n_members``."""
    return ceil(n_members / BLOCK_MEMBERS)


def find_spanning_links(
    members: DataFrame,
    similarity: Similarity,
    fallback: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return (``node``, ``root``) edges with the same connectivity as a group's similar pairs.

    ``members`` has the columns ``group``, ``node`` and ``payload``, plus the group's size
    (``n_members``) and required block count (``n_blocks``).

    ``fallback``, if given, computes the links for groups whose unanchored members fill more than
    ``MAX_UNANCHORED_BATCHES`` block-sized batches. It receives all members of those groups, with
    each group's smallest node in the ``first`` column.
    """
    member_hash = xxhash64("group", "node")
    anchor_stride = greatest(expr(f"n_members DIV {N_ANCHORS}"), 4 * col("n_blocks"))
    assigned = members.withColumns(
        {
            "home": pmod(member_hash, "n_blocks"),
            "anchor": (col("n_blocks") > 1)
            & (pmod(xxhash64(member_hash), anchor_stride) == 0),
            "anchored": lit(False),
        }
    )
    blocks = when(col("anchor"), _index_sequence("n_blocks")).otherwise(array("home"))
    assigned = assigned.withColumn("block", explode(blocks))
    linked = spooled(_apply_per_block(assigned, similarity, _link_within_blocks))

    links = linked.select("node", "root")
    split_members = linked.where("n_blocks > 1 AND block = home").drop("root")
    if not split_members.where("NOT anchored").count():
        return links

    groups = spooled(_find_unresolved_groups(split_members))
    unresolved = salted_join(split_members, groups, ["group"], ["node"])
    needs_fallback = col("n_batches") > MAX_UNANCHORED_BATCHES
    if fallback and groups.where(needs_fallback).count():
        links = links.union(fallback(unresolved.where(needs_fallback)))
        unresolved = unresolved.where(~needs_fallback)
    return links.union(_link_across_blocks(unresolved, similarity))


def _find_unresolved_groups(split: DataFrame) -> DataFrame:
    """Return the groups with unanchored members and how many block-sized batches those fill."""
    n_batches = ceil(F.max("n_blocks") * count_if(~col("anchored")) / F.count("*"))
    groups = split.groupBy("group").agg(n_batches, F.min("node"), F.count("*"))
    return groups.toDF("group", "n_batches", "first", GROUP_SIZE_COLUMN).where(
        "n_batches > 0"
    )


def _link_across_blocks(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Hash unanchored members into batches and compare each batch with every block in its group."""
    batch_id = pmod(xxhash64("node"), "n_batches")
    home_keys = transform(
        _index_sequence("n_batches"), lambda batch: array(batch, "home")
    )
    probe_keys = transform(
        _index_sequence("n_blocks"), lambda block: array(batch_id, block)
    )
    keys = when(col("anchored"), home_keys).otherwise(
        array_union(home_keys, probe_keys)
    )
    replicated = members.select(
        "group", "node", "payload", "anchored", explode(keys).alias("block")
    )
    return _apply_per_block(replicated, similarity, _link_unanchored_members).select(
        "node", "root"
    )


def _index_sequence(column: str) -> Column:
    return sequence(lit(0), col(column) - 1)


def _apply_per_block(
    members: DataFrame,
    similarity: Similarity,
    link_fn: Callable[[pa.RecordBatch, np.ndarray, SimilarityFn], pa.RecordBatch],
) -> DataFrame:
    """Apply ``link_fn``, which adds the ``root`` column, to batches of complete blocks."""
    blocks = members.withColumn("block_key", xxhash64("group", "block"))
    schema = blocks.withColumn("root", col("node")).schema.toNullable()

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _rebatch_by_block(batches, similarity.rows_at_once):
            yield link_fn(
                rows, np.asarray(rows["block_key"]), similarity.prepare(rows["payload"])
            )

    sorted_blocks = blocks.repartition("block_key").sortWithinPartitions(
        "block_key", "node"
    )
    return sorted_blocks.mapInArrow(link_partition, schema).drop("block_key")


def _rebatch_by_block(
    batches: Iterator[pa.RecordBatch], n_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``block_key`` into about ``n_rows`` rows, never splitting a block."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        _, sizes = np.unique(rows["block_key"], return_counts=True)
        starts = counts_to_offsets(sizes[:-1])
        yield from (
            rows[starts[s.start] : starts[s.stop]]
            for s in slice_by_size(sizes[:-1], n_rows)
        )
        pending = [rows[starts[-1] :]]
    yield from (rows for rows in pending if len(rows))


def _link_within_blocks(
    rows: pa.RecordBatch, blocks: np.ndarray, similar: SimilarityFn
) -> pa.RecordBatch:
    """Find each block's components and mark members connected to the core as ``anchored``.

    The core is the largest connected component among the anchors alone. All blocks of a group
    have the same anchors in the same order, so they all select the same core.
    """
    anchors = np.flatnonzero(rows["anchor"])
    anchor_roots = find_component_roots(
        blocks[anchors], lambda a, b: similar(anchors[a], anchors[b])
    )
    by_size = anchors[
        np.argsort(-np.bincount(anchor_roots, minlength=len(anchors)), stable=True)
    ]
    core_roots = by_size[np.unique(blocks[by_size], return_index=True)[1]]

    roots = find_component_roots(blocks, similar)
    row_idx = np.arange(len(rows))
    is_split = np.asarray(rows["n_blocks"]) > 1
    updates = {
        "anchored": pa.array(np.isin(roots, roots[core_roots])),
        "payload": rows["payload"].take(pa.array(row_idx, mask=~is_split)),
        "root": rows["node"].take(roots),
    }
    columns = dict(zip(rows.column_names, rows.columns, strict=True))
    return pa.record_batch(columns | updates).filter(is_split | (roots != row_idx))


def _link_unanchored_members(
    rows: pa.RecordBatch, blocks: np.ndarray, similar: SimilarityFn
) -> pa.RecordBatch:
    """Find each block's components, treating its anchored members as already connected."""
    anchored = np.flatnonzero(rows["anchored"])
    initial_roots = np.arange(len(rows))
    initial_roots[anchored] = anchored[
        np.searchsorted(blocks[anchored], blocks[anchored])
    ]
    roots = find_component_roots(blocks, similar, initial_roots)
    return rows.append_column("root", rows["node"].take(roots)).filter(
        roots != initial_roots
    )


def find_component_roots(
    blocks: np.ndarray, similar: SimilarityFn, initial_roots: np.ndarray | None = None
) -> np.ndarray:
    """Return each row's root: the first row of its connected component within its block.

    ``blocks`` must be sorted. Iteration ``d`` compares row ``i`` with row ``i + d`` unless they
    already share a root. A block is skipped once it forms a single component.
    """
    rows = np.arange(len(blocks))
    roots = rows.copy() if initial_roots is None else initial_roots.copy()
    starts = np.searchsorted(blocks, blocks)
    ends = np.searchsorted(blocks, blocks, "right")
    for distance in count(1):
        rows = rows[rows + distance < ends[rows]]
        if not len(rows):
            break
        candidates = rows[roots[rows] != roots[rows + distance]]
        matches = candidates[similar(candidates, candidates + distance)]
        if len(matches):
            roots = _union_roots(roots, matches, matches + distance)
            n_unmerged = np.bincount(starts, roots != starts, len(blocks))
            rows = rows[n_unmerged[starts[rows]] > 0]
    return roots


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair's components under the smaller root (union-find with path compression)."""
    while (roots[left] != roots[right]).any():
        pairs = np.stack([roots[left], roots[right]])
        np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
