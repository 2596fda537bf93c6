"""Tests that histograms of bundled features match those computed one feature at a time."""

import numpy as np
import pytest

from payweir.ml.bundles import FeatureBundles, bundle_features, by_cell


def make_features_with_flags(num_rows: int) -> np.ndarray:
    """Build four independent features, a copy of each, six sparse flags and a constant."""
    rng = np.random.default_rng(5)
    dense_bins = rng.integers(0, 32, (4, num_rows))
    flags = rng.random((6, num_rows)) < 0.001
    bins = np.vstack([dense_bins, dense_bins, flags, np.zeros((1, num_rows), int)])
    return (2 * bins + rng.integers(0, 2, num_rows)).astype(np.uint8)


@pytest.mark.parametrize("size", [0, 1, 50_000])
def test_sums_are_exact_with_and_without_bundles(size):
    cells = make_features_with_flags(size)
    rng = np.random.default_rng(6)
    row_indices = np.flatnonzero(rng.random(size) < 0.8)
    # Use weights large enough that their sums exceed double precision.
    weights = rng.integers(2**46, size=len(row_indices))
    expected = [
        [weights[feature_cells[row_indices] == cell].sum() for cell in range(64)]
        for feature_cells in cells
    ]
    assert by_cell(cells.T[row_indices], weights).tolist() == expected
    assert (
        FeatureBundles(*bundle_features(cells))
        .by_cell(len(cells), row_indices, weights)
        .tolist()
        == expected
    )


def test_sparse_flags_and_correlated_features_share_bundles():
    assert FeatureBundles(
        *bundle_features(make_features_with_flags(50_000))
    ).codes.shape == (50_000, 2)
