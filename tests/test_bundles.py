"""Tests for feature-bundle histograms against per-feature histograms, using synthetic bins."""

import numpy as np
import pytest

from paysieve.models import bundles
from paysieve.models.histograms import label_histograms


def make_correlated_bins(n_rows: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate bins for three groups of nine correlated features, plus random labels."""
    rng = np.random.default_rng(seed)
    sources = rng.integers(0, 200, (3, n_rows))
    bins = [(source + offset) // 7 for source in sources for offset in range(9)]
    return np.array(bins, np.uint8), rng.integers(0, 2, n_rows, np.uint8)


def test_correlated_features_compress_losslessly_into_bounded_records():
    bins, labels = make_correlated_bins(70_000, seed=0)
    feature_bundles, *chunks, _ = bundles.bundled_records(iter([(bins, labels)]))
    codes = np.hstack([chunk_codes for chunk_codes, _ in chunks])
    assert codes.nbytes < bins.nbytes / 3
    assert max(len(chunk_labels) for _, chunk_labels in chunks) == bundles.STRETCH_ROWS
    assert sorted(
        feature for features, _ in feature_bundles for feature in features
    ) == list(range(27))
    for (features, codebook), bundle_codes in zip(feature_bundles, codes, strict=True):
        assert np.array_equal(codebook[:, bundle_codes], bins[features])


@pytest.mark.parametrize(
    "nodes", [[1], [3], [4, 11, 7], range(64, 128), range(128, 256)]
)
def test_bundle_histograms_match_per_feature_histograms(monkeypatch, nodes):
    monkeypatch.setattr(bundles, "BLOCKS_PER_BUNDLING", 2)
    monkeypatch.setattr(bundles, "STRETCH_ROWS", 3_000)
    rng = np.random.default_rng(1)
    uncorrelated = rng.integers(0, 32, (27, 12_000), np.uint8), np.ones(
        12_000, np.uint8
    )
    blocks = [
        make_correlated_bins(9_000, 2),
        make_correlated_bins(50, 3),
        uncorrelated,
        uncorrelated,
        make_correlated_bins(1, 4),
    ]
    splits = {
        node_id: (int(rng.integers(27)), int(rng.integers(8, 24)))
        for node_id in range(1, 128)
    }
    records = bundles.bundled_records(iter(blocks))
    actual = bundles.bundle_histograms(
        32, lambda chunk, rows: chunk[1][rows], splits, list(nodes), records
    )
    assert np.array_equal(
        sum(actual), sum(label_histograms(32, splits, list(nodes), iter(blocks)))
    )
