"""Distributed random forest (Breiman, 2001) for large datasets, with trees stored in a DataFrame.

Follows MLlib's algorithm: 32 bins per feature, a Poisson bootstrap of all rows for each tree, Gini
impurity, and pruning of sibling leaves that predict the same class.
"""

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payweir.functions.numeric import random_bits
from payweir.ml.bins import (
    NUM_BINS,
    ROWS_PER_BLOCK,
    to_binned_blocks,
    bin_features,
    take_unchecked,
    build_training_blocks,
)
from payweir.ml.bundles import bundle_features
from payweir.ml.dataset import ClassCounts
from payweir.ml.settings import ModelSettings
from payweir.ml.tree_growth import NODE_DTYPE, TreeGrower, grow_trees
from payweir.workspace import materialize, scratch_path, scratch_scope

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_DEPTH = 30
DRAWS_PER_TREE_FILE = 20_000_000
# Each broadcast node takes 19 bytes per worker. Larger forests are scored in groups of trees.
MAX_BROADCAST_NODES = 2_500_000
NODES_PER_GROUP = 500_000
# Votes are fixed-point integers, so their sum does not depend on aggregation order.
VOTE_SCALE = 1 << 44

_NODE_DATA_EXPR = """named_struct(
    'id', id, 'impurityStats', array(legit, fraud), 'leftChild', left,
    'rightChild', if(left < 0, -1, left + 1),
    'split', named_struct(
        'featureIndex', axis, 'leftCategoriesOrThreshold', if(left < 0, array(), array(cut)))
) AS nodeData"""


class ForestModel(Model, HasInputCols, MLReadable, MLWritable):
    """Appends ``probability``, the class probabilities averaged over all trees.

    ``trees`` has one row per ``tree``, with its ``nodes`` sorted by node number.
    """

    borders = Param(Params._dummy(), "borders", "the upper ends of each feature's bins")
    classWeights = Param(
        Params._dummy(), "classWeights", "the weight of a row, by label"
    )
    importances = Param(
        Params._dummy(), "importances", "shares of the impurity decrease"
    )
    nodeCounts = Param(
        Params._dummy(), "nodeCounts", "the number of nodes of each tree"
    )

    def __init__(self, trees: DataFrame | None = None, **params):
        super().__init__()
        self.trees, self._shared = trees, None
        self._set(**params)

    @property
    def featureImportances(self) -> DenseVector:
        return DenseVector(self.getOrDefault(self.importances))

    @property
    def totalNumNodes(self) -> int:
        return sum(self.getOrDefault(self.nodeCounts))

    def write(self) -> DefaultParamsWriter:
        return _ForestWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ForestReader(cls)

    def nodes(self) -> DataFrame:
        """Return one row per node, with MLlib's ``treeID`` and ``nodeData`` columns."""
        thresholds = np.array(
            [np.resize(edges, NUM_BINS) for edges in self.getOrDefault(self.borders)]
        )
        explode_nodes = partial(
            _iter_node_batches, thresholds, self.getOrDefault(self.classWeights)
        )
        schema = "tree int, id int, left int, axis int, cut double, legit double, fraud double"
        return self.trees.mapInArrow(explode_nodes, schema).selectExpr(
            "tree AS treeID", _NODE_DATA_EXPR
        )

    def fraud_probability(self, values: Sequence[Column]) -> Column:
        """Return the fraud probability for feature ``values``, broadcasting the trees only once."""
        if self._shared is None:
            sc = self.trees.sparkSession.sparkContext
            self._shared = sc.broadcast(self._walkable_trees().collect())
        broadcast_trees = self._shared
        bin_edges = self.getOrDefault(self.borders)

        @F.arrow_udf("bigint")
        def sum_votes(vectors: pa.Array) -> pa.Array:
            rows = (
                vectors.flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(-1, len(bin_edges))
            )
            return pa.array(
                _sum_tree_votes(broadcast_trees.value, bin_features(rows.T, bin_edges))
            )

        return sum_votes(F.array(*values).cast("array<double>")) / self._all_votes()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if self.totalNumNodes <= MAX_BROADCAST_NODES:
            feature_columns = list(map(F.col, self.getInputCols()))
            scored_df = dataset.withColumn(
                "_fraud", self.fraud_probability(feature_columns)
            )
        else:
            indexed_df = materialize(
                dataset.withColumn("_row_no", F.monotonically_increasing_id())
            )
            scored_df = indexed_df.join(self._by_groups_of_trees(indexed_df), "_row_no")
        probabilities = array_to_vector(F.array(1 - F.col("_fraud"), "_fraud"))
        return scored_df.withColumn("probability", probabilities).drop(
            "_row_no", "_fraud"
        )

    def _all_votes(self) -> int:
        return VOTE_SCALE * len(self.getOrDefault(self.nodeCounts))

    def _walkable_trees(self) -> RDD:
        class_weights = self.getOrDefault(self.classWeights)
        return self.trees.rdd.map(lambda row: _unpack_tree(class_weights, row.nodes))

    def _by_groups_of_trees(self, rows: DataFrame) -> DataFrame:
        """Score materialized rows without shuffling trees, by crossing tree groups with blocks."""
        features_df = rows.select(
            "_row_no", F.lit(0).alias("_label"), *self.getInputCols()
        )
        num_tasks = max(math.ceil(rows.count() / ROWS_PER_BLOCK), 1)
        blocks = to_binned_blocks(
            features_df, self.getOrDefault(self.borders), num_tasks
        )
        group_size = max(NODES_PER_GROUP // max(self.getOrDefault(self.nodeCounts)), 1)
        # Each group emits a partial sum for every row, so coalesce trees from small files first.
        num_partitions = math.ceil(len(self.getOrDefault(self.nodeCounts)) / group_size)
        tree_groups = (
            self._walkable_trees()
            .coalesce(num_partitions)
            .mapPartitions(partial(_batch_trees, group_size))
        )
        partial_votes_df = rows.sparkSession.createDataFrame(
            tree_groups.cartesian(blocks).map(_compute_block_votes),
            "_row_no array<bigint>, votes array<bigint>",
            verifySchema=False,
        )
        return materialize(
            partial_votes_df.selectExpr("inline(arrays_zip(_row_no, votes))")
            .groupBy("_row_no")
            .agg((F.sum("votes") / self._all_votes()).alias("_fraud"))
        )


class _ForestWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.trees.write.parquet(f"{path}/trees")


class _ForestReader(DefaultParamsReader):
    def load(self, path: str) -> ForestModel:
        model = super().load(path)
        model.trees = self.sparkSession.read.parquet(f"{path}/trees")
        return model


def train_random_forest(
    train_df: DataFrame,
    counts: ClassCounts,
    settings: ModelSettings,
    features: Sequence[str],
    id_columns: Sequence[str],
) -> ForestModel:
    """Fit a forest with balanced class weights. The seed and ``id_columns`` determine sampling."""
    spark = train_df.sparkSession
    num_trees = settings.forest_trees
    max_depth = settings.forest_max_depth
    if (
        num_trees < 1
        or settings.forest_min_leaf_rows < 1
        or not 0 <= max_depth <= MAX_DEPTH
    ):
        raise ValueError(
            f"A forest needs a tree, a row per leaf and a depth of 0 to {MAX_DEPTH}."
        )
    grower = TreeGrower(
        np.random.default_rng(settings.seed % 2**64).integers(
            2**64, size=num_trees, dtype="u8"
        )
        | 1,
        len(features),
        (counts.rows / (2 * counts.legits), counts.rows / (2 * counts.frauds)),
        max_depth,
        settings.forest_min_leaf_rows,
        settings.forest_min_split_rows,
    )
    row_hash = random_bits(f"{settings.seed}:forest", *id_columns)
    bin_edges, blocks = build_training_blocks(train_df, counts.rows, row_hash, features)
    blocks = blocks.map(lambda block: (*block, *bundle_features(block[1])))
    blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    parallelism = spark.sparkContext.defaultParallelism
    num_files = min(
        num_trees,
        max(parallelism, math.ceil(num_trees * counts.rows / DRAWS_PER_TREE_FILE)),
    )
    path = scratch_path(spark, lasting=True)
    schema = "tree int, nodes binary, size bigint, gains array<double>"
    try:
        with scratch_scope(spark):
            fragments_df = grow_trees(
                spark, blocks, counts.rows, grower
            ).repartitionById(num_files, "tree")
            assembled_df = fragments_df.groupBy("tree").applyInArrow(
                lambda fragments: _assemble_tree(grower, fragments), schema
            )
            assembled_df.write.parquet(path, mode="append")
    finally:
        blocks.unpersist()
    trees_df = spark.read.schema(schema).parquet(path)
    _, node_counts, gains = zip(*sorted(trees_df.drop("nodes").collect()))
    return ForestModel(
        trees_df.select("tree", "nodes"),
        inputCols=list(features),
        borders=bin_edges,
        classWeights=list(grower.class_weights),
        importances=_normalise_by_sum(
            sum(_normalise_by_sum(np.array(tree_gains)) for tree_gains in gains)
        ).tolist(),
        nodeCounts=list(node_counts),
    )


def _normalise_by_sum(values: np.ndarray) -> np.ndarray:
    return values / (values.sum() or 1)


def _first_child_indices(nodes: np.ndarray) -> np.ndarray:
    """Return the index of each node's left child in a tree's sorted nodes, or -1 for a leaf."""
    is_split = nodes["axis"] >= 0
    return np.where(is_split, 2 * is_split.cumsum() - 1, -1)


def _assemble_tree(grower: TreeGrower, fragments: pa.Table) -> pa.Table:
    """Sort a tree's nodes, prune sibling leaves of the same class, and sum gains per feature."""
    nodes = np.frombuffer(b"".join(fragments["nodes"].to_pylist()), NODE_DTYPE)
    nodes = nodes.take(nodes["number"].argsort())
    left = _first_child_indices(nodes)
    split_features = nodes["axis"]
    keep_mask = np.ones(len(nodes), bool)
    predictions = (nodes["rows"] * grower.class_weights).argmax(axis=1)
    candidates = np.flatnonzero(
        (left >= 0) & (predictions[left] == predictions[left + 1])
    )
    while (
        is_prunable := (split_features[left[candidates]] < 0)
        & (split_features[left[candidates] + 1] < 0)
    ).any():
        new_leaves = candidates[is_prunable]
        candidates = candidates[~is_prunable]
        split_features[new_leaves] = -1
        keep_mask[left[new_leaves]] = keep_mask[left[new_leaves] + 1] = False
    impurity = grower.impurity(nodes["rows"])
    is_split = split_features >= 0
    impurity_decrease = (impurity - impurity[left] - impurity[left + 1])[is_split]
    return pa.table(
        {
            "tree": fragments["tree"][:1],
            "nodes": [nodes.compress(keep_mask).tobytes()],
            "size": [keep_mask.sum()],
            "gains": [
                np.bincount(
                    split_features[is_split], impurity_decrease, grower.width
                ).astype(float)
            ],
        }
    )


def _iter_node_batches(
    cuts: np.ndarray, class_weights: list[float], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        nodes = np.frombuffer(row["nodes"], NODE_DTYPE)
        node_ids = np.arange(len(nodes))
        int_columns = [
            np.full_like(node_ids, row["tree"]),
            node_ids,
            _first_child_indices(nodes),
            nodes["axis"],
        ]
        weighted_counts = (nodes["rows"] * class_weights).T
        yield pa.record_batch(
            [
                *np.array(int_columns, np.int32),
                cuts[nodes["axis"], nodes["bin"]],
                *weighted_counts,
            ],
            names=["tree", "id", "left", "axis", "cut", "legit", "fraud"],
        )


def _unpack_tree(class_weights: list[float], node_bytes: bytes) -> tuple:
    """Decode a tree into arrays of split features, binned thresholds, left children and votes.

    Values at or below the threshold go left. A leaf points to itself.
    """
    nodes = np.frombuffer(node_bytes, NODE_DTYPE)
    is_leaf, (legit_weight, fraud_weight) = (
        nodes["axis"] < 0,
        (nodes["rows"] * class_weights).T,
    )
    return (
        np.maximum(nodes["axis"], 0),
        np.where(is_leaf, 2 * NUM_BINS, 2 * nodes["bin"] + 1),
        np.where(is_leaf, np.arange(len(nodes)), _first_child_indices(nodes)),
        np.rint(
            fraud_weight / np.maximum(legit_weight + fraud_weight, 1e-300) * VOTE_SCALE
        ).astype(np.int64),
    )


def _sum_tree_votes(trees: Sequence[tuple], binned_features: np.ndarray) -> np.ndarray:
    """Return each row's fraud votes, summed over the given unpacked trees."""
    flat_bins = binned_features.T.ravel()
    total_votes = np.zeros(binned_features.shape[1], np.int64)
    for split_features, thresholds, left, votes in trees:
        active_rows = np.arange(len(total_votes))
        node_ids = np.zeros(len(total_votes), np.intp)
        while len(active_rows):
            row_offsets = active_rows * len(binned_features)
            # Filtering out finished rows costs more than a traversal step, so do it periodically.
            for _ in range(5):
                node_ids = take_unchecked(left, node_ids) + (
                    take_unchecked(
                        flat_bins,
                        row_offsets + take_unchecked(split_features, node_ids),
                    )
                    > take_unchecked(thresholds, node_ids)
                )
            is_leaf = take_unchecked(left, node_ids) == node_ids
            finished = np.flatnonzero(is_leaf)
            remaining = np.flatnonzero(~is_leaf)
            total_votes[take_unchecked(active_rows, finished)] += take_unchecked(
                votes, take_unchecked(node_ids, finished)
            )
            active_rows = take_unchecked(active_rows, remaining)
            node_ids = take_unchecked(node_ids, remaining)
    return total_votes


def _batch_trees(size: int, trees: Iterable[tuple]) -> Iterator[list[tuple]]:
    trees = iter(trees)
    while group := list(islice(trees, size)):
        yield group


def _compute_block_votes(pair: tuple) -> tuple[list[int], list[int]]:
    trees, (row_ids, binned_features) = pair
    return row_ids.tolist(), _sum_tree_votes(trees, binned_features).tolist()
