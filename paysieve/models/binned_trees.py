"""MLlib-compatible training of gradient-boosted trees and decision trees on ``BinnedRows``."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
from pyspark import StorageLevel

from paysieve.models.binning import BinnedRows
from paysieve.models.bundles import (
    RowSelector,
    bundle_histograms,
    iter_bundled_blocks,
    bundled_records,
    make_node_finder,
)
from paysieve.models.histograms import (
    Block,
    Node,
    Tests,
    Tree,
    grow_by_level,
    build_histogram,
    label_histograms,
    rows_by_node,
    split_node,
    get_split_conditions,
)

# Re-caching all rows is much slower than applying a few pending trees to the rows being scanned.
TREES_PER_CACHING = 4
# Recompute the margins from the stored bins after this many trees to keep the RDD lineage short.
MAX_CHAINED_TREES = 25 * TREES_PER_CACHING
MAX_SUBTREE_ROWS = 1_000_000
MIN_SUBTREES = 32
GRADIENT_BITS = 33

# A tree's split conditions and each leaf's contribution to the margin.
BoostingStep = tuple[Tests, dict[int, float]]


def fit_boosted_trees(
    binned: BinnedRows, weights: Sequence[float], max_depth: int
) -> list[Tree]:
    """Fit one regression tree per weight: first on the signed labels, then on logistic gradients."""
    # Gradients lie in [-4, 4]. At this fixed-point scale, any sum of them fits in 64 bits.
    scale = 2.0 ** min(GRADIENT_BITS, 60 - binned.n_rows.bit_length())
    base_rdd = binned.blocks.mapPartitions(bundled_records)
    trees = []
    steps = []
    cached_rdds = []
    n_applied = 0
    try:
        for weight in weights:
            n_chained = len(trees) % MAX_CHAINED_TREES
            if n_chained % TREES_PER_CACHING == 0:
                source, pending_steps = (
                    (cached_rdds[-1], steps[n_applied:])
                    if n_chained
                    else (base_rdd, steps[:])
                )
                blocks, n_applied = source.mapPartitions(
                    partial(_with_margins, pending_steps)
                ), len(steps)
                cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            # At a margin of 0, the gradients are twice the signed labels.
            targets = partial(_quantised_gradients, scale if trees else scale / 2)
            histograms = partial(
                _histograms_after_steps, steps[n_applied:], binned.n_bins, targets
            )
            tree = grow_by_level(
                blocks,
                histograms,
                _variance_gains,
                lambda node_id, _: node_id < 2**max_depth,
            )
            trees.append(
                {node_id: _unscale_node(node, scale) for node_id, node in tree.items()}
            )
            leaves = {
                node_id: node for node_id, node in trees[-1].items() if node.feature < 0
            }
            leaf_values = {
                node_id: leaf.total / leaf.n_rows * weight
                for node_id, leaf in leaves.items()
            }
            steps.append((get_split_conditions(tree), leaf_values))
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for blocks in cached_rdds:
            blocks.unpersist()
    return trees


def grow_gini_tree(binned: BinnedRows, max_depth: int) -> Tree:
    """Fit a classification tree whose node totals are fraud counts.

    Follows Panda et al., "PLANET", VLDB 2009. Large nodes are split level by level. The rows of
    each small node are then shuffled once to a task that builds its subtree locally, which avoids
    sending histograms for the many deep nodes.
    """
    binned.blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        return _prune_tree(_grow_unpruned_gini_tree(binned, max_depth))
    finally:
        binned.blocks.unpersist()


def is_majority_fraud(node: Node) -> bool:
    """Return whether fraud is the majority class in a classification tree node."""
    return 2 * node.total > node.n_rows


def _grow_unpruned_gini_tree(binned: BinnedRows, max_depth: int) -> Tree:
    n_bins = binned.n_bins
    max_local_rows = min(MAX_SUBTREE_ROWS, binned.n_rows // MIN_SUBTREES)

    def is_splittable(node_id: int, node: Node) -> bool:
        return node_id < 2**max_depth and 0 < node.total < node.n_rows

    tree = grow_by_level(
        binned.blocks,
        partial(label_histograms, n_bins),
        _gini_gains,
        lambda node_id, node: is_splittable(node_id, node)
        and node.n_rows > max_local_rows,
    )
    splits = get_split_conditions(tree)
    subtree_roots = [
        node_id
        for node_id, node in tree.items()
        if is_splittable(node_id, node) and node.n_rows <= max_local_rows
    ]
    root_indices = {node_id: index for index, node_id in enumerate(subtree_roots)}

    def key_by_subtree(block: Block) -> Iterator[tuple[int, Block]]:
        bins, labels = block
        for node_id, rows in rows_by_node(bins, splits, root_indices):
            if len(rows):
                yield node_id, (bins.take(rows, axis=1), labels[rows])

    def grow_subtree(group: tuple[int, Iterable[Block]]) -> list[tuple[int, tuple]]:
        root_id, blocks = group
        subtree: Tree = {}
        pending = [(root_id, *map(np.hstack, zip(*blocks, strict=True)))]
        while pending:
            node_id, bins, labels = pending.pop()
            for child in split_node(
                subtree, node_id, build_histogram(bins, labels, n_bins), _gini_gains
            ):
                if is_splittable(child, subtree[child]):
                    in_child = (
                        bins[subtree[node_id].feature] > subtree[node_id].last_bin
                    ) == bool(child % 2)
                    pending.append(
                        (child, bins.compress(in_child, axis=1), labels[in_child])
                    )
        return [(node_id, tuple(node)) for node_id, node in subtree.items()]

    if subtree_roots:
        n_tasks = min(len(subtree_roots), 4 * binned.blocks.getNumPartitions())
        grouped_blocks = binned.blocks.flatMap(key_by_subtree).groupByKey(
            n_tasks, lambda node_id: root_indices[node_id]
        )
        tree |= {
            node_id: Node(*fields)
            for node_id, fields in grouped_blocks.flatMap(grow_subtree).collect()
        }
    return tree


def _with_lazy_margins(steps: Sequence[BoostingStep], records: Iterable) -> Iterator:
    """Replace each chunk's margins with a function that applies ``steps`` to selected rows."""
    leaf_steps = [np.array(list(leaf_values.values())) for _, leaf_values in steps]
    for bundles, chunks in iter_bundled_blocks(records):
        finders = [
            make_node_finder(bundles, splits, list(leaf_values))
            for splits, leaf_values in steps
        ]
        yield bundles
        for codes, labels, *cached_margins in chunks:
            base_margins = (
                cached_margins[0] if cached_margins else np.zeros(len(labels))
            )
            yield codes, labels, partial(
                _compute_margins, finders, leaf_steps, codes, base_margins
            )
        yield None


def _compute_margins(
    finders: Sequence[Callable],
    leaf_steps: Sequence[np.ndarray],
    codes: np.ndarray,
    before: np.ndarray,
    rows: RowSelector,
) -> np.ndarray:
    margins = before[rows].copy()
    if finders:
        selected_codes = (
            codes[:, rows] if isinstance(rows, slice) else codes.take(rows, 1)
        ).astype(np.intp)
        for find_leaves, leaf_values in zip(finders, leaf_steps, strict=True):
            for leaf_rows, leaf_indices in find_leaves(selected_codes):
                margins[leaf_rows] += leaf_values.take(leaf_indices)
    return margins


def _with_margins(steps: Sequence[BoostingStep], records: Iterable) -> Iterator:
    for bundles, chunks in iter_bundled_blocks(_with_lazy_margins(steps, records)):
        yield bundles
        for codes, labels, get_margins in chunks:
            yield codes, labels, get_margins(slice(None))
        yield None


def _histograms_after_steps(
    steps: Sequence[BoostingStep],
    n_bins: int,
    targets: Callable[[Block, RowSelector], np.ndarray],
    tests: Tests,
    nodes: Sequence[int],
    records: Iterable,
) -> Iterator[np.ndarray]:
    return bundle_histograms(
        n_bins, targets, tests, nodes, _with_lazy_margins(steps, records)
    )


def _quantised_gradients(scale: float, stretch: Block, rows: RowSelector) -> np.ndarray:
    _, labels, get_margins = stretch
    signs = 2.0 * labels[rows] - 1
    return np.rint(
        4 * scale * signs / (1 + np.exp(2 * signs * get_margins(rows)))
    ).astype(np.int64)


def _unscale_node(node: Node, scale: float) -> Node:
    gain = node.gain if node.feature < 0 else node.gain / scale**2
    return node._replace(total=node.total / scale, gain=gain)


def _variance_gains(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    n_rows = left[0] + right[0]
    return (
        (left[0] / n_rows)
        * (right[0] / n_rows)
        * (left[1] / left[0] - right[1] / right[0]) ** 2
    )


def _gini_gains(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    def gini(n_rows: np.ndarray, n_frauds: np.ndarray) -> np.ndarray:
        return 1 - ((n_rows - n_frauds) / n_rows) ** 2 - (n_frauds / n_rows) ** 2

    parent = left + right
    return (
        gini(*parent)
        - left[0] / parent[0] * gini(*left)
        - right[0] / parent[0] * gini(*right)
    )


def _prune_tree(tree: Tree) -> Tree:
    """Merge sibling leaves that predict the same class, from the bottom up."""
    for node_id in sorted(get_split_conditions(tree), reverse=True):
        left = tree[2 * node_id]
        right = tree[2 * node_id + 1]
        if (
            left.feature < 0
            and right.feature < 0
            and is_majority_fraud(left) == is_majority_fraud(right)
        ):
            del tree[2 * node_id], tree[2 * node_id + 1]
            tree[node_id] = Node(*tree[node_id][:2])
    return tree
