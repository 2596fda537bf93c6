"""Speed up histogram aggregation by bundling features.

Flags and correlated features have low joint cardinality. They are grouped into a bundle, and each
combination of their cells observed in a block is dictionary-encoded. Rows are aggregated by code
once per bundle, then rolled up by feature and cell. The choice of bundles does not affect results.

See :mod:`payweir.ml.bins` for the definitions of blocks and cells.
"""

import sys
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

from payweir.ml.bins import NUM_BINS, take_unchecked

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Large enough for any two features, since both their cells encode the same label.
CODES_PER_BUNDLE = 4096

_CELLS_PER_FEATURE = 2 * NUM_BINS
_ROWS_PER_BATCH = 1 << 14


def bundle_features(cells: np.ndarray) -> tuple:
    """Build the :class:`FeatureBundles` fields as a plain tuple to store with the block."""
    remaining = list(range(len(cells)))
    codes = []
    members = []
    cell_indices = []
    total_codes = 0
    # Start with the most evenly distributed features; the others fill the remaining capacity.
    remaining.sort(
        key=lambda feature_idx: np.bincount(cells[feature_idx], minlength=1).max()
    )
    while remaining:
        bundle_codes, feature_indices, num_codes = _build_bundle(cells, remaining)
        representative_rows = np.zeros(num_codes, np.intp)
        representative_rows[bundle_codes] = np.arange(len(bundle_codes))
        for feature_idx in feature_indices:
            remaining.remove(feature_idx)
            members.append(total_codes + np.arange(num_codes))
            cell_indices.append(
                cells[feature_idx, representative_rows].astype(np.intp)
                + feature_idx * _CELLS_PER_FEATURE
            )
        codes.append(bundle_codes + total_codes)
        total_codes += num_codes
    members = np.hstack(members)
    cell_indices = np.hstack(cell_indices)
    dtype = np.min_scalar_type(total_codes)
    order = cell_indices.argsort(kind="stable")
    filled, starts = np.unique(cell_indices[order], return_index=True)
    return (
        np.array(codes, dtype).T.copy(),
        total_codes,
        members[order].astype(dtype),
        starts,
        filled,
    )


def _build_bundle(
    cells: np.ndarray, candidates: list[int]
) -> tuple[np.ndarray, list[int], int]:
    """Grow a bundle from the first candidate. Return row codes, feature indices and code count."""
    code_offsets, feature_indices, num_codes = np.zeros(cells.shape[1], np.intp), [], 1

    def mark_observed_combinations(feature_idx: int) -> np.ndarray:
        seen = np.zeros(num_codes * _CELLS_PER_FEATURE, bool)
        seen[code_offsets + cells[feature_idx]] = True
        return seen

    while candidates:
        feature_indices.append(candidates[0])
        seen = mark_observed_combinations(feature_indices[-1])
        code_offsets = take_unchecked(
            (seen.cumsum() - 1) * _CELLS_PER_FEATURE,
            code_offsets + cells[feature_indices[-1]],
        )
        num_codes = int(np.count_nonzero(seen))
        cardinalities = sorted(
            (np.count_nonzero(mark_observed_combinations(idx)), idx)
            for idx in candidates[1:]
        )
        candidates = [
            idx for cardinality, idx in cardinalities if cardinality <= CODES_PER_BUNDLE
        ]
    return code_offsets // _CELLS_PER_FEATURE, feature_indices, num_codes


class FeatureBundles(NamedTuple):
    """Dictionary-encoded feature bundles for one block.

    ``codes`` is indexed by row and bundle, with ``size`` distinct codes across all bundles.
    ``members`` lists the codes for each non-empty cell in ``filled``, at the offsets in ``starts``.
    """

    codes: np.ndarray
    size: int
    members: np.ndarray
    starts: np.ndarray
    filled: np.ndarray

    def by_cell(
        self, num_features: int, row_indices: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Compute :func:`by_cell` for the selected rows using bundles; faster for many rows."""
        sums_by_code = np.zeros(self.size, np.int64)
        histogram = np.zeros((num_features, _CELLS_PER_FEATURE), np.int64)
        for start in range(0, len(row_indices), _ROWS_PER_BATCH):
            batch = slice(start, start + _ROWS_PER_BATCH)
            for codes in self.codes.take(row_indices[batch], axis=0).T:
                np.add.at(sums_by_code, codes.astype(np.intp), weights[batch])
        histogram.ravel()[self.filled] = np.add.reduceat(
            take_unchecked(sums_by_code, self.members), self.starts
        )
        return histogram


def by_cell(row_cells: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sum integer ``weights`` by feature and cell. ``row_cells`` has shape (rows, features)."""
    num_features = row_cells.shape[1]
    histogram = np.zeros((num_features, _CELLS_PER_FEATURE), np.int64)
    cell_indices = row_cells + _CELLS_PER_FEATURE * np.arange(num_features)
    np.add.at(histogram.ravel(), cell_indices.ravel(), weights.repeat(num_features))
    return histogram
