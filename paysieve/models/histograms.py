"""Histogram-based tree growing, with one Spark job per tree level.

The root is node 1, and node ``n`` has children ``2n`` and ``2n + 1``. A node's histogram holds
row counts and target sums by feature and bin. Targets are integers, so sums are exact in any
order and the resulting tree does not depend on partitioning.
"""

from collections.abc import Callable, Collection, Iterator
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from paysieve.operators.blocks import sum_arrays
from paysieve.runtime import freeze_worker_gc

ROOT = 1

# Near the root, boolean masks over full columns are faster than gathering rows by index.
_MASKED_NODES = 2**7

Block = tuple[np.ndarray, ...]
Tests = dict[int, tuple[int, int]]


class Node(NamedTuple):
    """A node's row count and target sum. In a split node, bins up to ``last_bin`` go left."""

    n_rows: int
    total: float
    feature: int = -1
    last_bin: int = -1
    gain: float = -1.0


Tree = dict[int, Node]


def get_split_conditions(tree: Tree) -> Tests:
    """Map each split node's ID to its feature and the last bin of its left branch."""
    return {
        node_id: (node.feature, node.last_bin)
        for node_id, node in tree.items()
        if node.feature >= 0
    }


def rows_by_node(
    bins: np.ndarray, tests: Tests, target_nodes: Collection[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each target node's ID and row indices. No target may be a descendant of another."""
    path_nodes = {
        node_id >> shift
        for node_id in target_nodes
        for shift in range(node_id.bit_length())
    }
    stack = [(ROOT, np.ones(bins.shape[1], bool))]
    while stack:
        node_id, rows = stack.pop()
        if rows.dtype == bool and (node_id in target_nodes or node_id >= _MASKED_NODES):
            rows = np.flatnonzero(rows)
        if node_id in target_nodes:
            yield node_id, rows
            continue
        feature, last_bin = tests[node_id]
        if rows.dtype == bool:
            right_mask = rows & (bins[feature] > last_bin)
            child_rows = rows ^ right_mask, right_mask
        else:
            right_mask = bins[feature][rows] > last_bin
            child_rows = rows[~right_mask], rows[right_mask]
        stack += [
            child
            for child in enumerate(child_rows, 2 * node_id)
            if child[0] in path_nodes
        ]


def build_histogram(bins: np.ndarray, targets: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute row counts and target sums by feature and bin.

    Both are accumulated in one pass, as the real and imaginary parts of a complex number.
    """
    terms = np.empty(len(targets), complex)
    terms.real, terms.imag = 1, targets
    sums = np.zeros((len(bins), n_bins), complex)
    for feature in range(len(bins)):
        np.add.at(sums[feature], bins[feature].astype(np.intp), terms)
    return np.array([sums.real, sums.imag]).astype(np.int64)


def label_histograms(
    n_bins: int, tests: Tests, nodes: list[int], blocks: Iterator[Block]
) -> Iterator[np.ndarray]:
    """Yield the histograms of ``nodes`` for each block of bins and labels."""
    node_indices = {node_id: index for index, node_id in enumerate(nodes)}
    for bins, labels in blocks:
        sums = np.zeros((len(nodes), 2, len(bins), n_bins), np.int64)
        for node_id, rows in rows_by_node(bins, tests, node_indices):
            if len(rows):
                node_bins = bins if node_id == ROOT else bins.take(rows, axis=1)
                sums[node_indices[node_id]] = build_histogram(
                    node_bins, labels[rows], n_bins
                )
        yield sums


def split_node(
    tree: Tree,
    node_id: int,
    histogram: np.ndarray,
    gain_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> list[int]:
    """Apply the highest-gain split in place and return the child IDs, if any, smaller child first.

    Ties are broken by the lowest feature index, then the lowest bin.
    """
    left = histogram.cumsum(axis=2)
    right = left[:, :, -1:] - left
    tree[node_id] = Node(*left[:, 0, -1].tolist())
    features, last_bins = np.nonzero((histogram[0] > 0) & (right[0] > 0))
    left, right = left[:, features, last_bins], right[:, features, last_bins]
    gains = gain_fn(left, right)
    if not (gains > 0).any():
        return []
    best = gains.argmax()
    tree[node_id] = Node(
        *tree[node_id][:2],
        int(features[best]),
        int(last_bins[best]),
        float(gains[best])
    )
    tree[2 * node_id], tree[2 * node_id + 1] = (
        Node(*side[:, best].tolist()) for side in (left, right)
    )
    return sorted((2 * node_id, 2 * node_id + 1), key=lambda child: tree[child].n_rows)


def grow_by_level(
    blocks: RDD,
    histogram_fn: Callable[[Tests, list[int], Iterator], Iterator[np.ndarray]],
    gain_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    should_split: Callable[[int, Node], bool],
) -> Tree:
    """Grow a tree level by level, splitting the root and every node that passes ``should_split``.

    Uses histogram subtraction: only the smaller child is aggregated over the blocks, and its
    sibling's histogram is derived from the parent's.
    """
    tree: Tree = {}
    level = _aggregate_histograms(blocks, histogram_fn, {}, [ROOT])
    while True:
        children = [
            split_node(tree, node_id, hist, gain_fn) for node_id, hist in level.items()
        ]
        smaller_children = [
            pair[0]
            for pair in children
            if any(should_split(node_id, tree[node_id]) for node_id in pair)
        ]
        if not smaller_children:
            return tree
        child_hists = _aggregate_histograms(
            blocks, histogram_fn, get_split_conditions(tree), smaller_children
        )
        child_hists |= {
            node_id ^ 1: level[node_id // 2] - hist
            for node_id, hist in child_hists.items()
        }
        level = {
            node_id: hist
            for node_id, hist in child_hists.items()
            if should_split(node_id, tree[node_id])
        }


def _aggregate_histograms(
    blocks: RDD, histogram_fn: Callable, tests: Tests, nodes: list[int]
) -> dict[int, np.ndarray]:
    def aggregate_partition(records: Iterator) -> Iterator[np.ndarray]:
        freeze_worker_gc()
        return histogram_fn(tests, nodes, records)

    return dict(
        zip(nodes, sum_arrays(blocks.mapPartitions(aggregate_partition)), strict=True)
    )
