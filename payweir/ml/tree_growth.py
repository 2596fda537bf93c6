"""Train the trees of a random forest without storing per-row state for each tree.

Large nodes are split using histograms aggregated across all tasks, with one pass per level. The
rows of a smaller node are shuffled to a single task, which grows its entire subtree. Subtrees are
trained in rounds of bounded size, and each round's shuffle is cleaned up before the next. Sampling
is hash-based and counts are integers, so the trees do not depend on how the rows are partitioned
or on whether a node is split locally or across tasks.

Each pass builds histograms of all features for only the smaller of two siblings; the other's are
derived by subtraction from the parent's. Histograms pass from one level's shuffle to the next and
are never collected to the driver.

See :mod:`payweir.ml.bins` for blocks and cells. A block ends with its ``FeatureBundles`` fields.
"""

import math
import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial
from operator import add
from typing import NamedTuple

import numpy as np
from pyspark import RDD, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from payweir.ml.bins import NUM_BINS, take_unchecked
from payweir.ml.blocks import prepare_worker
from payweir.ml.bundles import FeatureBundles, by_cell
from payweir.workspace import scratch_path

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A node with at most this fraction of the rows, clamped to the limits below, is grown in one task.
SUBTREE_ROW_FRACTION = 1 / 64
MIN_SUBTREE_ROWS = 30_000
MAX_SUBTREE_ROWS = 250_000
# A lot is a batch of subtrees that are grown together, level by level.
ROWS_PER_LOT = 100_000
LOTS_PER_TASK = 16
# Count features in pairs or larger bundles when a node has at least this many rows in a block.
ROWS_FOR_PAIRS = 1_000
# Each cached split bitmap takes one bit per row of a block.
SPLIT_CACHE_SIZE = 1024

# The root is number 1, and node n has children 2n and 2n + 1. A row goes to the right child if
# its feature ``axis`` is above ``bin``. Leaves have a negative axis. ``rows`` holds class counts.
NODE_DTYPE = np.dtype(
    [
        ("tree", "<i4"),
        ("number", "<i8"),
        ("axis", "<i2"),
        ("bin", "u1"),
        ("rows", "<i8", 2),
    ]
)

_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
_POISSON_LOOKUP = np.searchsorted(
    _POISSON_CDF, (np.arange(1 << 16) + 0.5) / (1 << 16)
).astype(np.uint8)


class TreeGrower(NamedTuple):
    """Tree training settings. ``salts`` has an odd random seed per tree; ``width`` is the feature count."""

    salts: np.ndarray
    width: int
    class_weights: tuple[float, float]
    max_depth: int
    min_leaf_rows: int
    min_split_rows: int

    def draws(self, keys: np.ndarray, tree: int) -> np.ndarray:
        """Return how many times each row appears in a tree's bootstrap sample."""
        return take_unchecked(
            _POISSON_LOOKUP, (keys * self.salts[tree] >> 48).view(np.int64)
        )

    def tried(self, nodes: np.ndarray) -> np.ndarray:
        """Sample ``ceil(sqrt(width))`` candidate split features for each node."""
        node_seeds = _mix64(
            self.salts[nodes["tree"]] + nodes["number"].astype(np.uint64)
        )
        order = _mix64(
            node_seeds[:, None] + np.arange(self.width, dtype=np.uint64)
        ).argsort(axis=1)
        return order[:, : math.ceil(math.sqrt(self.width))]

    def impurity(self, rows: np.ndarray) -> np.ndarray:
        """Return half the Gini impurity times the total weight, given class counts on the last axis."""
        legit = rows[..., 0] * self.class_weights[0]
        fraud = rows[..., 1] * self.class_weights[1]
        return legit * fraud / np.maximum(legit + fraud, 1e-300)

    def may_split(self, nodes: np.ndarray) -> np.ndarray:
        num_legit, num_fraud = nodes["rows"].T
        is_eligible = (
            (num_legit > 0)
            & (num_fraud > 0)
            & (num_legit + num_fraud >= self.min_split_rows)
        )
        return is_eligible & (nodes["number"] < 1 << self.max_depth)

    def split(
        self, nodes: np.ndarray, candidate_features: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find each node's best split from its histograms. Return the updated nodes and their children."""
        left = counts.reshape(*candidate_features.shape, NUM_BINS, 2).cumsum(axis=2)
        total = left[:, 0, -1]
        right = total[:, None, None] - left
        split_impurity = self.impurity(left) + self.impurity(right)
        min_child_rows = np.minimum(
            left[..., 0] + left[..., 1], right[..., 0] + right[..., 1]
        )
        split_impurity[min_child_rows < self.min_leaf_rows] = np.inf
        best_candidate, bins = np.divmod(
            split_impurity.reshape(len(nodes), -1).argmin(axis=1), NUM_BINS
        )
        best = np.arange(len(nodes)), best_candidate, bins
        has_gain = split_impurity[best] < self.impurity(total) * (1 - 1e-12)
        nodes = nodes.copy()
        nodes["axis"], nodes["bin"] = np.where(
            has_gain, [candidate_features[best[:2]], bins], [[-1], [0]]
        )
        nodes["rows"] = total
        children = nodes[has_gain].repeat(2)
        children["number"] = 2 * children["number"] + np.arange(len(children)) % 2
        children["axis"], children["bin"] = -1, 0
        children["rows"] = np.hstack([left[best], right[best]])[has_gain].reshape(-1, 2)
        return nodes, children


def _mix64(bits: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    bits = (bits ^ bits >> 30) * 0xBF58476D1CE4E5B9
    bits = (bits ^ bits >> 27) * 0x94D049BB133111EB
    return bits ^ bits >> 31


def grow_trees(
    spark: SparkSession, blocks: RDD, rows: int, growth: TreeGrower
) -> DataFrame:
    """Train on blocks totalling ``rows`` rows. Return several chunks of serialised ``nodes`` per ``tree``."""
    sc = spark.sparkContext
    path = scratch_path(spark)
    schema = "tree int, nodes binary"

    def write_nodes(node_chunks: RDD) -> None:
        serialised = node_chunks.mapValues(lambda nodes: nodes.tobytes())
        spark.createDataFrame(serialised, schema).write.parquet(path, mode="append")

    limit = min(max(rows * SUBTREE_ROW_FRACTION, MIN_SUBTREE_ROWS), MAX_SUBTREE_ROWS)
    top, roots = _grow_top_levels(blocks, growth, limit)
    write_nodes(sc.parallelize(_group_nodes_by_tree(top).items()))
    sizes = roots["rows"].sum(axis=1)
    batch_ids = np.unique(
        (sizes.cumsum() - sizes) // ROWS_PER_LOT, return_inverse=True
    )[1]
    # Every round scans all blocks, so size it to cover at least two trees' worth of rows.
    num_partitions = 2 * max(
        sc.defaultParallelism, math.ceil(rows / (ROWS_PER_LOT * LOTS_PER_TASK))
    )
    round_ids = (sizes.cumsum() - sizes) // (
        ROWS_PER_LOT * LOTS_PER_TASK * num_partitions
    )
    for round_id in np.unique(round_ids):
        round_roots = roots[round_ids == round_id]
        round_top = top[np.isin(top["tree"], round_roots["tree"])]
        row_chunks = blocks.flatMap(
            partial(
                _pieces,
                growth,
                round_top,
                round_roots,
                batch_ids[round_ids == round_id],
            )
        )
        partitioned = row_chunks.partitionBy(num_partitions, int)
        write_nodes(
            partitioned.mapPartitions(
                partial(_grow_subtree_batches, growth, round_roots)
            )
        )
        partitioned.cleanShuffleDependencies(blocking=True)
    return spark.read.schema(schema).parquet(path)


def _grow_top_levels(
    blocks: RDD, growth: TreeGrower, limit: float
) -> tuple[np.ndarray, np.ndarray]:
    """Split siblings with over ``limit`` rows combined. Return finished nodes and pending subtree roots."""
    large = np.zeros(len(growth.salts), NODE_DTYPE)
    large["tree"], large["number"] = np.arange(len(large)), 1
    top = large[:0]
    small = []
    counted = large
    parent_histograms = None
    previous_shuffle = None
    num_partitions = max(blocks.getNumPartitions(), blocks.context.defaultParallelism)
    while len(large):
        by_tree = _group_nodes_by_tree(large)
        partials = blocks.flatMap(
            partial(_compute_block_histograms, growth, top[top["axis"] >= 0], counted)
        )
        summed = (
            partials.union(parent_histograms) if parent_histograms else partials
        ).reduceByKey(_merge_histograms, num_partitions)
        histograms = summed.map(
            partial(_build_level_histograms, by_tree, _group_nodes_by_tree(counted))
        )
        splits = histograms.map(partial(_split_level, growth, by_tree)).collect()
        if previous_shuffle:
            previous_shuffle.cleanShuffleDependencies()
        nodes, children = map(np.concatenate, zip(*splits))
        is_splittable = growth.may_split(children)
        sizes = children["rows"].sum(axis=1)
        is_large_pair = (sizes * is_splittable).reshape(-1, 2).sum(axis=1) > limit
        is_large = is_splittable & is_large_pair.repeat(2)
        left_indices = 2 * np.flatnonzero(is_large_pair)
        top = np.concatenate([top, nodes, children[~is_splittable]])
        small.append(children[is_splittable & ~is_large])
        large = children[is_large]
        counted = children[
            left_indices + (sizes[left_indices + 1] < sizes[left_indices])
        ]
        parent_histograms = histograms.flatMap(
            partial(_get_parent_histograms, by_tree, _group_nodes_by_tree(counted))
        )
        previous_shuffle = summed
    previous_shuffle.cleanShuffleDependencies()
    roots = np.concatenate(small)
    return top, roots[np.argsort(roots["tree"], kind="stable")]


def _merge_histograms(first: tuple, second: tuple) -> tuple:
    """Sum two of a tree's (node histograms, parent histograms) pairs element-wise."""
    return tuple(map(add, first, second))


def _build_level_histograms(
    large: dict, counted: dict, summed: tuple
) -> tuple[int, np.ndarray]:
    """Return histograms for a tree's ``large`` nodes, deriving siblings of ``counted`` by subtraction."""
    tree, (histograms, parent_histograms) = summed
    node_ids = large[tree]["number"]
    counted_ids = counted[tree]["number"]
    pair_indices = np.searchsorted(counted_ids // 2, node_ids // 2)
    is_sibling = (counted_ids[pair_indices] != node_ids).astype(np.intp)
    return (
        tree,
        np.stack([histograms, parent_histograms - histograms])[
            is_sibling, pair_indices
        ],
    )


def _get_parent_histograms(
    large: dict, children: dict, level: tuple
) -> Iterator[tuple]:
    tree, histograms = level
    if tree in children:
        parent_indices = np.searchsorted(
            large[tree]["number"], children[tree]["number"] // 2
        )
        yield tree, (0, histograms[parent_indices])


def _split_level(
    growth: TreeGrower, by_tree: dict, level: tuple
) -> tuple[np.ndarray, np.ndarray]:
    tree, histograms = level
    candidates = growth.tried(by_tree[tree])
    return growth.split(
        by_tree[tree],
        candidates,
        histograms[np.arange(len(candidates))[:, None], candidates],
    )


def _group_nodes_by_tree(nodes: np.ndarray) -> dict[int, np.ndarray]:
    nodes = nodes.take(np.argsort(nodes["tree"], kind="stable"))
    trees, starts = np.unique(nodes["tree"], return_index=True)
    return dict(zip(trees.tolist(), np.split(nodes, starts[1:])))


def _make_split_bitmap_lookup(cells: np.ndarray) -> Callable[[int, int], np.ndarray]:
    """Return a cached lookup, shared by all trees, of the bitmap of a block's rows right of a split."""

    @lru_cache(SPLIT_CACHE_SIZE)
    def get_right_bitmap(feature: int, split_bin: int) -> np.ndarray:
        return np.packbits(cells[feature] > 2 * split_bin + 1)

    return get_right_bitmap


def _iter_node_row_indices(
    rows_above: Callable, drawn: np.ndarray, top: np.ndarray, nodes: np.ndarray
) -> Iterator[np.ndarray]:
    """Route the ``drawn`` rows through one tree's ``top`` splits and yield each node's row indices."""
    splits = {
        node_id: split for node_id, *split in top[["number", "axis", "bin"]].tolist()
    }
    bitmaps = {1: np.packbits(drawn)}
    for target_id in nodes["number"].tolist():
        for node_id in (
            target_id >> shift for shift in reversed(range(target_id.bit_length()))
        ):
            if node_id not in bitmaps:
                goes_right = rows_above(*splits[node_id // 2])
                bitmaps[node_id] = bitmaps[node_id // 2] & (
                    goes_right if node_id % 2 else ~goes_right
                )
        yield _get_set_bit_indices(bitmaps[target_id])


def _get_set_bit_indices(bitmap: np.ndarray) -> np.ndarray:
    """Return the indices of the set bits. For a sparse bitmap, unpack only the nonzero bytes."""
    is_nonzero = bitmap != 0
    if 3 * np.count_nonzero(is_nonzero) > len(bitmap):
        return np.unpackbits(bitmap).view(bool).nonzero()[0]
    (byte_indices,) = is_nonzero.nonzero()
    (bit_indices,) = (
        np.unpackbits(take_unchecked(bitmap, byte_indices)).view(bool).nonzero()
    )
    return take_unchecked(byte_indices, bit_indices >> 3) << 3 | bit_indices & 7


def _compute_block_histograms(
    growth: TreeGrower, top: np.ndarray, counted: np.ndarray, block: tuple
) -> Iterator[tuple]:
    """For each tree, yield a block's bootstrap-weighted counts by ``counted`` node, feature and cell."""
    prepare_worker()
    (keys, cells), bundles, top_by_tree = (
        block[:2],
        FeatureBundles(*block[2:]),
        _group_nodes_by_tree(top),
    )
    row_major = np.ascontiguousarray(cells.T)
    iter_row_indices = partial(
        _iter_node_row_indices,
        _make_split_bitmap_lookup(cells),
        np.ones(len(keys), bool),
    )
    for tree, nodes in _group_nodes_by_tree(counted).items():
        histograms = np.empty((len(nodes), growth.width, 2 * NUM_BINS), np.int64)
        for node_index, rows in enumerate(
            iter_row_indices(top_by_tree.get(tree, top[:0]), nodes)
        ):
            weights = growth.draws(take_unchecked(keys, rows), tree).astype(np.int64)
            if len(rows) >= ROWS_FOR_PAIRS:
                histograms[node_index] = bundles.by_cell(growth.width, rows, weights)
            else:
                histograms[node_index] = by_cell(row_major.take(rows, axis=0), weights)
        yield tree, (histograms, 0)


def _pieces(
    growth: TreeGrower,
    top: np.ndarray,
    roots: np.ndarray,
    lots: np.ndarray,
    block: tuple,
) -> Iterator[tuple]:
    """Yield a block's sampled rows under ``roots``, keyed by batch: root indices, sizes, weights, cells."""
    prepare_worker()
    (keys, cells), top_by_tree = block[:2], _group_nodes_by_tree(top)
    row_major = np.ascontiguousarray(cells.T)
    iter_row_indices = partial(_iter_node_row_indices, _make_split_bitmap_lookup(cells))
    for tree, top_nodes in top_by_tree.items():
        weights = growth.draws(keys, tree)
        root_indices = np.flatnonzero(roots["tree"] == tree)
        rows_by_root = dict(
            zip(
                root_indices,
                iter_row_indices(weights > 0, top_nodes, roots[root_indices]),
            )
        )
        for batch_id in np.unique(lots[root_indices]).tolist():
            batch_root_indices = root_indices[lots[root_indices] == batch_id]
            subtree_rows = [
                rows_by_root[root_index] for root_index in batch_root_indices
            ]
            rows = np.concatenate(subtree_rows)
            sizes = list(map(len, subtree_rows))
            yield batch_id, (
                batch_root_indices,
                sizes,
                take_unchecked(weights, rows),
                row_major.take(rows, axis=0),
            )


def _grow_subtree_batches(
    growth: TreeGrower, roots: np.ndarray, pieces: Iterable[tuple]
) -> Iterator[tuple]:
    prepare_worker()
    chunks_by_batch = defaultdict(list)
    for batch_id, chunk in pieces:
        chunks_by_batch[batch_id].append(chunk)
    while chunks_by_batch:
        root_indices, sizes, weights, cells = map(
            np.concatenate, zip(*chunks_by_batch.popitem()[1])
        )
        root_indices, node_indices = np.unique(root_indices, return_inverse=True)
        subtree_nodes = _grow_subtrees(
            growth, roots[root_indices], node_indices.repeat(sizes), weights, cells
        )
        yield from _group_nodes_by_tree(subtree_nodes).items()


def _grow_subtrees(
    growth: TreeGrower,
    nodes: np.ndarray,
    node_indices: np.ndarray,
    sample_counts: np.ndarray,
    cells: np.ndarray,
) -> np.ndarray:
    """Grow the subtrees rooted at ``nodes``. ``cells`` is row-major; ``node_indices`` maps rows to nodes."""
    row_offsets, weights, finished = (
        np.arange(len(cells)) * growth.width,
        sample_counts.astype(float),
        [],
    )
    cells = cells.ravel()
    while len(nodes):
        candidates = growth.tried(nodes)
        histogram_offsets = node_indices * (2 * NUM_BINS)
        histograms = np.empty((*candidates.shape, 2 * NUM_BINS))
        for candidate_index, features in enumerate(candidates.T):
            flat_indices = histogram_offsets + take_unchecked(
                cells, row_offsets + take_unchecked(features, node_indices)
            )
            flat_counts = np.bincount(flat_indices, weights, len(nodes) * 2 * NUM_BINS)
            histograms[:, candidate_index] = flat_counts.reshape(len(nodes), -1)
        nodes, children = growth.split(nodes, candidates, histograms)
        is_splittable = growth.may_split(children)
        finished += [nodes, children[~is_splittable]]
        child_indices = np.full((len(nodes), 2), -1)
        child_indices[nodes["axis"] >= 0] = np.where(
            is_splittable, is_splittable.cumsum() - 1, -1
        ).reshape(-1, 2)
        values = take_unchecked(
            cells,
            row_offsets + take_unchecked(np.maximum(nodes["axis"], 0), node_indices),
        )
        goes_right = values > take_unchecked(2 * nodes["bin"] + 1, node_indices)
        node_indices = take_unchecked(
            child_indices.ravel(), 2 * node_indices + goes_right
        )
        active_rows = np.flatnonzero(node_indices >= 0)
        node_indices, row_offsets, weights = (
            take_unchecked(column, active_rows)
            for column in (node_indices, row_offsets, weights)
        )
        nodes = children[is_splittable]
    return np.concatenate(finished)
