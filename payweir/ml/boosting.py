"""Gradient-boosted trees for large datasets (Friedman, 2002), following MLlib's algorithm.

The first tree fits labels encoded as -1 and 1; later trees fit the gradient of the log loss. Splits
maximise weighted variance reduction over 32 bins per feature. Only the smaller sibling's histogram
is aggregated; the other is derived by subtracting it from the parent's. Histograms hold integers,
so partitioning and row order never affect a tree.

Launching a pass costs more than aggregating most nodes, so a bounded sample predicts the splits
and a single pass aggregates the predicted nodes at every level. Final splits and leaf values use
only full-data histograms. A mispredicted split triggers another pass for its subtree, so the sample
affects the number of passes but not the resulting tree.

Data structures:

* Block: row keys, cells (bin and label codes) and margins, optionally followed by the fields of
  its ``FeatureBundles``.
* Path: identifies a node by the ``(feature index, threshold, side)`` of each ancestor split. The
  threshold is the highest cell that goes left.
* Histogram: a node's totals, indexed by statistic (row count or residual magnitude), label,
  feature and bin.
* Tree: ``(levels, values)``. Each level holds the feature index and threshold for every node
  position, and ``values`` holds the leaf values. An unsplit node sends all rows left.
"""

import sys
from collections.abc import Callable, Sequence
from functools import partial, reduce
from operator import or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payweir.functions.numeric import random_bits
from payweir.ml.bins import (
    NUM_BINS,
    bin_features,
    take_unchecked,
    build_training_blocks,
)
from payweir.ml.blocks import prepare_worker, summed
from payweir.ml.bundles import FeatureBundles, bundle_features, by_cell
from payweir.ml.settings import ModelSettings
from payweir.workspace import EvolvingRDD

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A node's index within its level must fit in one byte.
MAX_BOOSTING_DEPTH = 8
# Cached margins are updated at this interval. In between, each pass reapplies the pending trees.
TREES_PER_UPDATE = 6
RESIDUAL_SCALE = 1 << 26
# Below this size, task startup takes longer than the aggregation itself.
MIN_ROWS_PER_TASK = 300_000
# Approximate size of the sample used to predict splits, and the number of trees between resamples.
FORECAST_ROWS = 50_000
TREES_PER_FORECAST = 18

_ALL_LEFT = 2 * NUM_BINS
# At this batch size, the residual sum fits in an int64's low bits and the count in its high bits.
_ROWS_PER_BATCH = 1 << 16
_RESIDUAL_BITS = 45
_FORECAST_RESIDUAL_BITS = 39
# Minimum number of rows for aggregating a node by feature bundle.
_BUNDLE_SAMPLE_ROWS = 1_000
_REUSED_BYTES = 30 << 20


class Boosting(NamedTuple):
    """Boosting parameters: number of trees, per-tree subsampling rate and fraud class weight."""

    trees: int
    row_share: float
    fraud_weight: float


class BoostedModel(Model, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Gradient-boosted tree model that appends a ``probability`` vector of class probabilities."""

    borders = Param(Params._dummy(), "borders", "the upper ends of each feature's bins")
    trees = Param(Params._dummy(), "trees", "the trees' levels and values")

    def __init__(self, **params):
        super().__init__()
        self._set(**params)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        bin_edges = self.getOrDefault(self.borders)
        trees = self.getOrDefault(self.trees)

        @F.arrow_udf("double")
        def predict_margins(vectors: pa.Array) -> pa.Array:
            rows = (
                vectors.flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(-1, len(bin_edges))
            )
            return pa.array(
                _update_margins(
                    trees, bin_features(rows.T, bin_edges), np.zeros(len(rows))
                )
            )

        margin = predict_margins(F.array(*self.getInputCols()).cast("array<double>"))
        probabilities = F.expr(
            "array(1 / (1 + exp(2 * _margin)), 1 / (1 + exp(-2 * _margin)))"
        )
        scored_df = dataset.withColumn("_margin", margin)
        return scored_df.withColumn("probability", array_to_vector(probabilities)).drop(
            "_margin"
        )


def train_boosted_trees(
    train_df: DataFrame,
    size: int,
    boosting: Boosting,
    settings: ModelSettings,
    features: Sequence[str],
    id_columns: Sequence[str],
) -> BoostedModel:
    """Train on all ``size`` rows. Sampling is deterministic given the seed and ``id_columns``."""
    if boosting.trees < 1 or not (
        0 < boosting.row_share <= 1 and 0 < settings.learning_rate <= 1
    ):
        raise ValueError(
            "Boosting needs a tree, and a row share and a learning rate in (0, 1]."
        )
    sampling_key = random_bits(f"{settings.seed}:boosting", *id_columns)
    bin_edges, blocks = build_training_blocks(
        train_df, size, sampling_key, features, MIN_ROWS_PER_TASK
    )
    rng = np.random.default_rng(settings.seed % 2**64)
    trees, recent, max_depth = [], [], settings.boosting_max_depth
    initial_blocks = blocks.map(
        lambda block: (*block, np.zeros(len(block[0])), *bundle_features(block[1]))
    )
    with EvolvingRDD(train_df.sparkSession, initial_blocks) as state:

        def aggregate_histograms(salt: int, paths: list[tuple]) -> np.ndarray:
            aggregate_block = partial(
                _compute_block_histograms,
                recent,
                not trees,
                salt,
                boosting.row_share,
                paths,
            )
            return _decompress_histograms(
                summed(
                    state.current.map(aggregate_block).map(_compress_histograms),
                    _merge_histograms,
                )
            )

        for salt in rng.integers(2**64, size=boosting.trees, dtype=np.uint64) | 1:
            if len(recent) == TREES_PER_UPDATE:
                state.update(partial(_update_block_margins, recent))
                recent = []
            if len(trees) == 1 or len(trees) % TREES_PER_FORECAST == 0:
                latest, sample_fraction = (
                    trees[-TREES_PER_FORECAST:],
                    FORECAST_ROWS / size,
                )
                samples = state.current.map(
                    partial(_sample_informative_rows, recent, latest, sample_fraction)
                )
                forecast = _Forecast(*map(np.hstack, zip(*samples.collect())))
            forecast.begin_tree(not trees, salt, boosting.row_share)
            compute_histograms = partial(aggregate_histograms, salt)
            levels, leaf_means = _grow_tree(
                compute_histograms, forecast, max_depth, boosting.fraud_weight
            )
            tree = (
                levels,
                (leaf_means * (settings.learning_rate if trees else 1)).tolist(),
            )
            trees.append(tree)
            recent.append(tree)
            forecast.add_tree(tree)
    return BoostedModel(inputCols=list(features), borders=bin_edges, trees=trees)


class _Split(NamedTuple):
    """A node's best split, with the row count and weighted mean residual of each child."""

    axis: int
    last_cell: int
    rows: list[float]
    means: list[float]

    def children(self, path: tuple) -> list[tuple]:
        return [(*path, (self.axis, self.last_cell, side)) for side in (0, 1)]


def _find_best_split(sums: np.ndarray, fraud_weight: float) -> _Split:
    left_sums = sums.cumsum(axis=-1)
    (legit_counts, fraud_counts), (legit_residuals, fraud_residuals) = np.stack(
        [left_sums, left_sums[..., -1:] - left_sums], axis=2
    )
    weights = legit_counts + fraud_weight * fraud_counts
    means = (
        (fraud_weight * fraud_residuals - legit_residuals)
        / RESIDUAL_SCALE
        / np.maximum(weights, 1e-300)
    )
    # Variance reduction, up to a factor that is constant within a node.
    gains = weights[0] * weights[1] * np.square(means[0] - means[1])
    feature_idx, split_bin = divmod(int(gains.argmax()), NUM_BINS)
    should_split = gains[feature_idx, split_bin] > np.square(weights[0, 0, -1] * 1e-12)
    best_idx = slice(None), feature_idx, split_bin if should_split else NUM_BINS - 1
    threshold = 2 * split_bin + 1 if should_split else _ALL_LEFT
    return _Split(
        feature_idx,
        threshold,
        (legit_counts[best_idx] + fraud_counts[best_idx]).tolist(),
        means[best_idx].tolist(),
    )


def _grow_tree(
    compute_histograms: Callable,
    forecast: "_Forecast",
    max_depth: int,
    fraud_weight: float,
) -> tuple[list, np.ndarray]:
    """Grow one tree and return its levels and the weighted mean residual of each leaf.

    ``compute_histograms`` makes one pass over all rows to aggregate the requested nodes.
    """

    def get_splittable_children(path: tuple, split: _Split) -> list[tuple]:
        """Return the children eligible for further splitting, smaller child first."""
        if split.last_cell == _ALL_LEFT or len(path) + 1 == max_depth:
            return []
        return split.children(path)[:: 1 if split.rows[0] <= split.rows[1] else -1]

    def predict_required_nodes(siblings: list[tuple]) -> list[tuple]:
        """Return the first sibling and the smaller node of each predicted descendant pair."""
        pairs = [siblings]
        for pair in pairs:
            for path in pair:
                if len(path) + 1 < max_depth:
                    pairs.append(
                        get_splittable_children(
                            path, _find_best_split(forecast.sums(path), fraud_weight)
                        )
                    )
        return [pair[0] for pair in pairs if pair]

    histograms = {}
    splits = {}
    pending_paths = predict_required_nodes([()])
    while pending_paths:
        histograms.update(zip(pending_paths, compute_histograms(pending_paths)))
        pending_paths, queue = [], [()]
        for path in queue:
            if path not in splits:
                splits[path] = _find_best_split(histograms[path], fraud_weight)
                forecast.learn(path, histograms[path])
            siblings = get_splittable_children(path, splits[path])
            for node, sibling in zip(siblings, siblings[::-1]):
                if node in histograms and sibling not in histograms:
                    histograms[sibling] = histograms[path] - histograms[node]
            if all(child in histograms for child in siblings):
                queue += siblings
            else:
                pending_paths += predict_required_nodes(siblings)
    return _group_splits_by_level(splits)


def _group_splits_by_level(splits: dict[tuple, _Split]) -> tuple[list, np.ndarray]:
    height = 1 + max(map(len, splits))
    levels = [[[0, _ALL_LEFT]] * 2**depth for depth in range(height)]
    leaf_means = np.zeros(2**height)
    for path, split in splits.items():
        node_idx = sum(side << shift for shift, (*_, side) in enumerate(reversed(path)))
        levels[len(path)][node_idx] = [split.axis, split.last_cell]
        for side, child in enumerate(split.children(path)):
            if child not in splits:
                leaf_means[(2 * node_idx + side) << (height - len(child))] = (
                    split.means[side]
                )
    return levels, leaf_means


class _NodeMembership:
    """Caches a block's row mask for each node and computes node histograms."""

    def __init__(self, block: tuple):
        self.cells = block[1]
        self._bundles = FeatureBundles(*block[3:]) if block[3:] else None
        self._masks = {(): np.ones(self.cells.shape[1], bool)}

    def mask(self, path: tuple) -> np.ndarray:
        if path not in self._masks:
            feature_idx, threshold, side = path[-1]
            branch_mask = (np.greater if side else np.less_equal)(
                self.cells[feature_idx], threshold
            )
            self._masks[path] = self.mask(path[:-1]) & branch_mask
        return self._masks[path]

    def sums(
        self, packed_stats: np.ndarray, path: tuple, residual_bits: int = _RESIDUAL_BITS
    ) -> np.ndarray:
        row_indices = np.flatnonzero(self.mask(path))
        histogram = np.zeros((2, 2, len(self.cells), NUM_BINS), np.int64)
        for start in range(0, len(row_indices), _ROWS_PER_BATCH):
            batch = row_indices[start : start + _ROWS_PER_BATCH]
            if self._bundles and len(batch) >= _BUNDLE_SAMPLE_ROWS:
                packed_sums = self._bundles.by_cell(
                    len(self.cells), batch, take_unchecked(packed_stats, batch)
                )
            else:
                packed_sums = by_cell(
                    take_unchecked(self.cells, batch).T,
                    take_unchecked(packed_stats, batch),
                )
            sums_by_label = packed_sums.reshape(-1, NUM_BINS, 2).transpose(2, 0, 1)
            histogram[0] += sums_by_label >> residual_bits
            histogram[1] += sums_by_label & (1 << residual_bits) - 1
        return histogram


def _residual_magnitudes(cells: np.ndarray, margins: np.ndarray) -> np.ndarray:
    scaled_labels = 4 * (cells[0] & 1).view(np.int8) - 2
    return 4 / (1 + np.exp(np.minimum(scaled_labels * margins, 700)))


def _words(block: tuple, is_first: bool, salt: int, row_share: float) -> np.ndarray:
    """Pack a count of 1 and the residual magnitude into an int64 per row, or 0 if not sampled."""
    keys, cells, margins, *_ = block
    magnitudes = (
        np.ones(len(keys)) if is_first else _residual_magnitudes(cells, margins)
    )
    packed_stats = np.rint(magnitudes * RESIDUAL_SCALE).astype(np.int64) + (
        1 << _RESIDUAL_BITS
    )
    return (
        packed_stats
        if row_share == 1
        else packed_stats * (keys * salt < int(row_share * 2**64))
    )


def _compute_block_histograms(
    recent: list,
    is_first: bool,
    salt: int,
    row_share: float,
    paths: list[tuple],
    block: tuple,
) -> np.ndarray:
    """Compute a block's histograms for ``paths``, first adding ``recent`` trees to its margins."""
    prepare_worker(_REUSED_BYTES)
    membership = _NodeMembership(block)
    active_mask = (
        membership.mask(()) if () in paths else reduce(or_, map(membership.mask, paths))
    )
    if 4 * np.count_nonzero(active_mask) < len(active_mask):
        block = _select_block_rows(np.flatnonzero(active_mask), block)
        membership = _NodeMembership(block)
    packed_stats = _words(
        _update_block_margins(recent, block), is_first, salt, row_share
    )
    return np.array([membership.sums(packed_stats, path) for path in paths])


def _select_block_rows(rows: np.ndarray, block: tuple) -> tuple:
    codes = [bundle_codes.take(rows, axis=0) for bundle_codes in block[3:4]]
    return *(take_unchecked(field, rows) for field in block[:3]), *codes, *block[4:]


def _compress_histograms(sums: np.ndarray) -> tuple:
    """Compress histograms for transfer to the driver, since most of their bytes are zero."""
    nonzero_mask = sums.ravel() != 0
    values = take_unchecked(sums.ravel(), np.flatnonzero(nonzero_mask))
    return (
        sums.shape,
        np.packbits(nonzero_mask),
        pa.compress(values, "zstd", asbytes=True),
    )


def _decompress_histograms(sums: tuple | np.ndarray) -> np.ndarray:
    if isinstance(sums, np.ndarray):
        return sums
    shape, bitmap, values = sums
    nonzero_indices = np.flatnonzero(np.unpackbits(bitmap).view(bool))
    histograms = np.zeros(shape, np.int64)
    values = pa.decompress(values, 8 * len(nonzero_indices), "zstd", asbytes=True)
    histograms.ravel()[nonzero_indices] = np.frombuffer(values, np.int64)
    return histograms


def _merge_histograms(
    first: tuple | np.ndarray, second: tuple | np.ndarray
) -> np.ndarray:
    return _decompress_histograms(first) + _decompress_histograms(second)


def _sample_informative_rows(
    recent: list, latest: list, share: float, block: tuple
) -> tuple:
    """Importance-sample up to a ``share`` of a block's rows, with inverse-probability weights.

    Rows with large residuals, or whose class is rare in their leaves of the ``latest`` trees,
    influence splits the most and have the highest sampling probability.
    """
    keys, cells, margins = block = _update_block_margins(recent, block[:3])
    squared_errors = np.square(_residual_magnitudes(cells, margins)) + 1e-300
    rarity = np.full(len(keys), 1e-9)
    for levels, _ in latest:
        leaf_class_ids = 2 * _places(levels, cells).astype(np.intp) + (cells[0] & 1)
        rarity += 1 / take_unchecked(np.bincount(leaf_class_ids), leaf_class_ids)
    probabilities = np.minimum(
        share
        * (2 + squared_errors / squared_errors.mean() + rarity / rarity.mean())
        / 4,
        1,
    )
    cumulative_counts = np.floor(probabilities.cumsum() + int(keys[0]) / 2**64 % 1)
    row_indices = np.flatnonzero(np.diff(cumulative_counts, prepend=0))
    return *(take_unchecked(field, row_indices) for field in block), 1 / take_unchecked(
        probabilities, row_indices
    )


class _Forecast:
    """Estimates node histograms from a weighted sample.

    Successive trees share many nodes, so each estimate is corrected by that node's last error.
    """

    def __init__(
        self, keys: np.ndarray, cells: np.ndarray, margins: np.ndarray, rows: np.ndarray
    ):
        # Integer weights totalling about 2**22 and 16-bit residuals fit together in a packed int64.
        self._weight_of_row = 2**22 / max(rows.sum(), 1)
        self._weights = np.ceil(rows * self._weight_of_row).astype(np.int64)
        self._sample = (keys, cells, margins, *bundle_features(cells))
        self._errors = {}

    def begin_tree(self, is_first: bool, salt: int, row_share: float) -> None:
        packed_stats = _words(self._sample, is_first, salt, row_share)
        counts = packed_stats >> _RESIDUAL_BITS
        residuals = packed_stats & (1 << _RESIDUAL_BITS) - 1
        step = (residuals.max(initial=0) >> 16) + 1
        self._words = self._weights * (
            (counts << _FORECAST_RESIDUAL_BITS) + residuals // step
        )
        self._scales = np.reshape([1, step], (2, 1, 1, 1)) / self._weight_of_row
        self._nodes, self._sums = _NodeMembership(self._sample), {}

    def sums(self, path: tuple) -> np.ndarray:
        if path not in self._sums:
            sibling = path and (*path[:-1], (*path[-1][:2], 1 - path[-1][2]))
            if sibling in self._sums and path[:-1] in self._sums:
                self._sums[path] = self._sums[path[:-1]] - self._sums[sibling]
            else:
                self._sums[path] = self._nodes.sums(
                    self._words, path, _FORECAST_RESIDUAL_BITS
                )
        estimate = self._sums[path] * self._scales + self._errors.get(
            frozenset(path), 0
        )
        return estimate * (estimate[0] > 0.5)

    def learn(self, path: tuple, exact_histogram: np.ndarray) -> None:
        if path in self._sums:
            self._errors[frozenset(path)] = np.float32(
                exact_histogram - self._sums[path] * self._scales
            )

    def add_tree(self, tree: tuple) -> None:
        self._sample = _update_block_margins([tree], self._sample)


def _places(
    levels: list, cells: np.ndarray, depth: int = 0, place: int = 0
) -> np.ndarray:
    """Return each row's leaf index, traversing from node index ``place`` at level ``depth``."""
    if depth == len(levels):
        return np.full(cells.shape[1], place, np.uint8)
    feature_idx, threshold = levels[depth][place]
    if threshold == _ALL_LEFT:
        return _places(levels, cells, depth + 1, 2 * place)
    # Vectorised uint8 arithmetic on all rows is faster than filtering the rows for each node.
    goes_right = (cells[feature_idx] > threshold).view(np.uint8)
    if depth + 1 == len(levels):
        goes_right += 2 * place
        return goes_right
    left, right = (
        _places(levels, cells, depth + 1, 2 * place + side) for side in (0, 1)
    )
    right -= left
    right *= goes_right
    left += right
    return left


def _update_margins(trees: list, cells: np.ndarray, margins: np.ndarray) -> np.ndarray:
    for levels, leaf_values in trees:
        margins = margins + take_unchecked(
            np.asarray(leaf_values), _places(levels, cells)
        )
    return margins


def _update_block_margins(trees: list, block: tuple) -> tuple:
    keys, cells, margins, *bundles = block
    return keys, cells, _update_margins(trees, cells, margins), *bundles
