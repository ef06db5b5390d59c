"""Feature bundling: dictionary-encode correlated binned features to speed up boosting scans.

Correlated features have few distinct bin combinations. A *bundle* holds the dictionary of
combinations observed in a block, and a row's *code* is its index in that dictionary. Rows are
aggregated by code, and the results are then expanded into per-feature histograms. The encoding
is lossless; uncorrelated features just produce smaller bundles.

A partition stores each block as its bundles, its rows in *chunks*, and a ``None`` sentinel.
Chunk-sized records reach a task much faster than large ones and fit in the CPU cache.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, takewhile

import numpy as np

from paysieve.models.histograms import ROOT, Block, Tests

MAX_CODES = 2**13
BLOCKS_PER_BUNDLING = 16
PROBE_ROWS = 16_000
STRETCH_ROWS = 2**15

_BYTE_VALUES = 2**8
_NODES_PER_WORD = 64

# Feature indices and their codebook: a matrix of bins with one column per code.
Bundle = tuple[list[int], np.ndarray]
RowSelector = slice | np.ndarray


def bundled_records(blocks: Iterator[Block]) -> Iterator:
    """Merge blocks of bins and labels, then yield their bundles and chunks of codes and labels."""
    for batch in batched(blocks, BLOCKS_PER_BUNDLING):
        bins, labels = map(np.hstack, zip(*batch, strict=True))
        bundles, codes = _bundle_features(bins)
        yield bundles
        for start in range(0, len(labels), STRETCH_ROWS):
            yield codes[:, start : start + STRETCH_ROWS].copy(), labels[
                start : start + STRETCH_ROWS
            ]
        yield None


def iter_bundled_blocks(
    records: Iterable,
) -> Iterator[tuple[list[Bundle], Iterator[Block]]]:
    """Yield each block's bundles and chunks. Exhaust the chunks before reading the next block."""
    records = iter(records)
    for bundles in records:
        yield bundles, takewhile(bool, records)


def bundle_histograms(
    n_bins: int,
    target_fn: Callable[[Block, RowSelector], np.ndarray],
    splits: Tests,
    nodes: Sequence[int],
    records: Iterable,
) -> Iterator[np.ndarray]:
    """Yield each block's row counts and integer target sums by node, feature and bin."""
    for bundles, chunks in iter_bundled_blocks(records):
        find_node_rows = make_node_finder(bundles, splits, nodes)
        code_histograms = [
            np.zeros((2, bins.shape[1] * len(nodes)), np.int64) for _, bins in bundles
        ]
        for chunk in chunks:
            for rows, node_indices in find_node_rows(chunk[0]):
                targets = target_fn(chunk, rows)
                for codes, (counts, totals) in zip(
                    chunk[0], code_histograms, strict=True
                ):
                    flat_indices = codes[rows].astype(np.intp)
                    if len(nodes) > 1:
                        flat_indices *= len(nodes)
                        flat_indices += node_indices
                    np.add.at(counts, flat_indices, 1)
                    np.add.at(totals, flat_indices, targets)
        yield _unbundle_histograms(bundles, code_histograms, len(nodes), n_bins)


def make_node_finder(
    bundles: Sequence[Bundle], splits: Tests, nodes: Sequence[int]
) -> Callable[[np.ndarray], Iterator[tuple[RowSelector, np.ndarray]]]:
    """Build a function that maps codes to the rows in ``nodes`` and each row's index in ``nodes``.

    Each code has a bitmask of the nodes whose split conditions it satisfies. No node may be a
    descendant of another, so ANDing a row's masks leaves at most one bit set (Lucchese et al.,
    "QuickScorer", SIGIR 2015).
    """
    bitmasks = [
        _node_bitmasks(bundles, splits, batch)
        for batch in batched(nodes, _NODES_PER_WORD)
    ]

    def find_node_rows(codes: np.ndarray) -> Iterator[tuple[RowSelector, np.ndarray]]:
        for word_index, (full_mask, masks_by_bundle) in enumerate(bitmasks):
            rows = slice(None)
            bits = np.full(codes.shape[1], full_mask)
            for bundle_index, code_masks in masks_by_bundle.items():
                bits &= code_masks.take(codes[bundle_index])
            if not bits.all():
                rows = np.flatnonzero(bits > 0)
            yield rows, np.bitwise_count(bits[rows] - 1) + np.intp(
                word_index * _NODES_PER_WORD
            )

    return find_node_rows


def _bundle_features(bins: np.ndarray) -> tuple[list[Bundle], np.ndarray]:
    """Bundle features greedily, picking the one that adds the fewest codes on a row sample."""
    n_rows = bins.shape[1]
    n_bins = int(bins.max()) + 1
    stride = max(1, n_rows // PROBE_ROWS)
    sample = bins[:, ::stride].copy()
    remaining = list(range(len(bins)))
    bundles = []
    bundle_codes = []
    while remaining:
        features = []
        codebook = np.empty((0, 1), np.uint8)
        codes = np.zeros(n_rows, np.uint16)
        while remaining:
            keys = codes * np.intp(n_bins)
            sample_keys = keys[::stride].copy()
            _, best_feature = min(
                (np.count_nonzero(_observed_code_mask(sample_keys + sample[f])), f)
                for f in remaining
            )
            keys += bins[best_feature]
            seen = _observed_code_mask(keys)
            if np.count_nonzero(seen) > MAX_CODES:
                break
            prev_codes, new_bins = np.divmod(np.flatnonzero(seen), n_bins)
            codebook = np.vstack([codebook[:, prev_codes], new_bins.astype(np.uint8)])
            codes = (seen.cumsum() - 1).astype(np.uint16).take(keys)
            features.append(best_feature)
            remaining.remove(best_feature)
        bundles.append((features, np.ascontiguousarray(codebook)))
        bundle_codes.append(codes)
    return bundles, np.array(bundle_codes)


def _observed_code_mask(codes: np.ndarray) -> np.ndarray:
    seen = np.zeros(codes.max() + 1, bool)
    seen[codes] = True
    return seen


def _node_bitmasks(
    bundles: Sequence[Bundle], splits: Tests, nodes: Sequence[int]
) -> tuple[np.generic, dict[int, np.ndarray]]:
    """Return the all-nodes mask and per-code masks of reachable nodes for bundles used in splits."""
    all_bits = 2 ** len(nodes) - 1
    full_mask = np.min_scalar_type(all_bits).type(all_bits)
    masks_by_feature = {}
    masks_by_bundle = {}
    for node_index, node_id in enumerate(nodes):
        while node_id != ROOT:
            feature, last_bin = splits[node_id // 2]
            if feature not in masks_by_feature:
                masks_by_feature[feature] = np.full(_BYTE_VALUES, full_mask)
            sibling_bins = (
                slice(last_bin + 1) if node_id % 2 else slice(last_bin + 1, None)
            )
            masks_by_feature[feature][sibling_bins] &= all_bits - 2**node_index
            node_id //= 2
    for bundle_index, (features, codebook) in enumerate(bundles):
        if masks := [
            masks_by_feature[f].take(codebook[i])
            for i, f in enumerate(features)
            if f in masks_by_feature
        ]:
            masks_by_bundle[bundle_index] = np.bitwise_and.reduce(masks)
    return full_mask, masks_by_bundle


def _unbundle_histograms(
    bundles: Sequence[Bundle],
    code_histograms: Sequence[np.ndarray],
    n_nodes: int,
    n_bins: int,
) -> np.ndarray:
    n_features = sum(len(features) for features, _ in bundles)
    sums = np.zeros((2, n_features, n_nodes * n_bins), np.int64)
    for (features, codebook), histogram in zip(bundles, code_histograms, strict=True):
        nonzero = np.flatnonzero(histogram[0] > 0)
        (counts, totals), (codes, node_offsets) = histogram.take(nonzero, 1), np.divmod(
            nonzero, n_nodes
        )
        node_offsets *= n_bins
        for feature, bins in zip(features, codebook, strict=True):
            flat_indices = node_offsets + bins.take(codes)
            np.add.at(sums[0, feature], flat_indices, counts)
            np.add.at(sums[1, feature], flat_indices, totals)
    return sums.reshape(2, n_features, n_nodes, n_bins).transpose(2, 0, 1, 3)
