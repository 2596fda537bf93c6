"""Tests for the large-table random forest, using a small table forced through every code path."""

from contextlib import contextmanager

import numpy as np
import pytest
from pyspark import RDD

from payweir.functions.numeric import random_bits
from payweir.ml import classifiers, forest, tree_growth
from payweir.ml.bundles import bundle_features
from payweir.ml.scoring import with_fraud_probability
from payweir.ml.settings import ModelSettings
from payweir.ml.store import ModelStore
from payweir.sources.tables import create_local_dataframe

FEATURES = ["a", "b", "c", "flag", "unused"]
SETTINGS = ModelSettings(forest_trees=4, forest_max_depth=7)


@contextmanager
def as_if_large(subtree_rows: int):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(classifiers, "MAX_MLLIB_FOREST_ROWS", 0)
        patch.setattr(tree_growth, "MAX_SUBTREE_ROWS", subtree_rows)
        patch.setattr(tree_growth, "ROWS_PER_LOT", 200)
        patch.setattr(tree_growth, "LOTS_PER_TASK", 1)
        yield patch


@pytest.fixture(scope="module")
def examples():
    rng = np.random.default_rng(6)
    vectors = np.column_stack(
        [
            rng.normal(size=(600, 2)),
            rng.integers(0, 9, 600),
            rng.random(600) < 0.2,
            np.zeros(600),
        ]
    )
    return vectors, (
        vectors[:, 0] + vectors[:, 3] + rng.normal(0, 0.6, 600) > 1
    ).astype(int)


@pytest.fixture(scope="module")
def train(spark, examples):
    rows = [
        (i, int(label), *vector) for i, (vector, label) in enumerate(zip(*examples))
    ]
    feature_ddl = ", ".join(f"{name} double" for name in FEATURES)
    return create_local_dataframe(
        spark, rows, f"txn_id bigint, isfraud int, {feature_ddl}"
    )


@pytest.fixture(scope="module")
def grown(spark, train, tmp_path_factory) -> tuple[ModelStore, tree_growth.TreeGrower]:
    store = ModelStore(spark, str(tmp_path_factory.mktemp("forest")))
    calls = []

    def spy_grow_trees(*args):
        calls.append(args)
        return tree_growth.grow_trees(*args)

    with as_if_large(subtree_rows=150) as patch:
        patch.setattr(forest, "grow_trees", spy_grow_trees)
        store.save("forest", classifiers.fit_forest(train, SETTINGS, FEATURES))
    return store, calls[0][-1]


def probabilities(df, model) -> list[float]:
    return [
        row.fraud_prob for row in sorted(with_fraud_probability(df, model).collect())
    ]


def test_every_node_has_correct_counts_and_optimal_split(grown, train, examples):
    (store, grower), (vectors, labels) = grown, examples
    model = store.load("forest", FEATURES)
    bin_edges = model.stages[-1].getOrDefault("borders")
    nodes = {
        (tree, node.id): node for tree, node in store.tree_nodes("forest").collect()
    }
    row_keys = (
        train.orderBy("txn_id").select(random_bits("42:forest", "txn_id")).toArrow()[0]
    )
    votes = np.zeros(len(labels))
    gains = np.zeros((4, len(FEATURES)))

    def weighted_counts(sample_counts):
        return (
            np.bincount(labels, sample_counts) * len(labels) / (2 * np.bincount(labels))
        )

    def weighted_gini(*subsets):
        return sum(
            w.sum() * (1 - np.square(w / w.sum()).sum())
            for w in map(weighted_counts, subsets)
        )

    def split_samples(sample_counts, feature, threshold):
        return sample_counts * (vectors[:, feature] <= threshold), sample_counts * (
            vectors[:, feature] > threshold
        )

    def check_subtree(tree, node, heap_index, sample_counts):
        np.testing.assert_allclose(node.impurityStats, weighted_counts(sample_counts))
        assert (
            sample_counts.sum() >= (2 if node.leftChild < 0 else 5)
            and heap_index < 2**8
        )
        if node.leftChild < 0:
            return np.full(
                len(labels),
                weighted_counts(sample_counts)[1]
                / weighted_counts(sample_counts).sum(),
            )
        (feature_subset,) = grower.tried(
            np.array([(tree, heap_index, 0, 0, 0)], tree_growth.NODE_DTYPE)
        )
        candidate_splits = [
            split_samples(sample_counts, feature, threshold)
            for feature in feature_subset
            for threshold in bin_edges[feature]
        ]
        best_impurity = min(
            weighted_gini(*split)
            for split in candidate_splits
            if min(map(np.sum, split)) >= 2
        )
        feature, (threshold,) = node.split
        left, right = split_samples(sample_counts, feature, threshold)
        assert (
            len(set(feature_subset)) == 3
            and feature in feature_subset
            and weighted_gini(left, right) == pytest.approx(best_impurity)
        )
        gains[tree, feature] += weighted_gini(sample_counts) - best_impurity
        return np.where(
            vectors[:, feature] <= threshold,
            check_subtree(tree, nodes[tree, node.leftChild], 2 * heap_index, left),
            check_subtree(
                tree, nodes[tree, node.rightChild], 2 * heap_index + 1, right
            ),
        )

    for tree in range(4):
        sample_counts = grower.draws(row_keys.to_numpy().view(np.uint64), tree)
        assert (
            0.85 < sample_counts.mean() < 1.15
            and 0.3 < (sample_counts == 0).mean() < 0.44
        )
        votes += check_subtree(tree, nodes[tree, 0], 1, sample_counts)
    assert len(nodes) > 100
    np.testing.assert_allclose(probabilities(train, model), votes / 4, atol=1e-12)
    expected_importances = (gains / gains.sum(axis=1, keepdims=True)).mean(axis=0)
    np.testing.assert_allclose(
        model.stages[-1].featureImportances.toArray(), expected_importances
    )


def test_forest_is_independent_of_partitioning_and_subtree_size(grown, train):
    with as_if_large(subtree_rows=600):
        refitted_model = classifiers.fit_forest(
            train.repartition(5), SETTINGS, FEATURES
        )
    assert probabilities(train, refitted_model) == probabilities(
        train, grown[0].load("forest", FEATURES)
    )


def test_non_broadcast_scoring_matches_broadcast_scoring(grown, train, monkeypatch):
    model = grown[0].load("forest", FEATURES)
    df = train.union(train.where("txn_id < 3"))
    expected = sorted(with_fraud_probability(df, model).collect())
    monkeypatch.setattr(forest, "MAX_BROADCAST_NODES", 0)
    monkeypatch.setattr(forest, "NODES_PER_GROUP", 1)
    monkeypatch.setattr(forest, "ROWS_PER_BLOCK", 400)
    assert sorted(with_fraud_probability(df, model).collect()) == expected
    assert with_fraud_probability(df.limit(0), model).isEmpty()


def test_shuffle_is_cleaned_up_before_next_task_wave(spark, train):
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    shuffle_ids = []
    leaked_shuffle_ids = []
    original_partition_by = RDD.partitionBy

    def spy_partition_by(rdd, num_partitions, *args):
        partitioned_rdd = original_partition_by(rdd, num_partitions, *args)
        if args == (int,):
            leaked_shuffle_ids.extend(filter(tracker.containsShuffle, shuffle_ids))
            dependency = partitioned_rdd._jrdd.rdd().dependencies().head()
            while dependency.getClass().getSimpleName() != "ShuffleDependency":
                dependency = dependency.rdd().dependencies().head()
            shuffle_ids.append(dependency.shuffleId())
        return partitioned_rdd

    with as_if_large(subtree_rows=150) as patch:
        patch.setattr(RDD, "partitionBy", spy_partition_by)
        classifiers.fit_forest(train, SETTINGS, FEATURES)
    assert len(shuffle_ids) > 1 and not leaked_shuffle_ids


def test_paired_feature_histograms_produce_identical_trees(grown, train):
    with as_if_large(subtree_rows=150) as patch:
        patch.setattr(tree_growth, "ROWS_FOR_PAIRS", 0)
        refitted_model = classifiers.fit_forest(train, SETTINGS, FEATURES).stages[-1]
    assert sorted(refitted_model.nodes().collect()) == sorted(
        grown[0].tree_nodes("forest").collect()
    )


def test_split_bitmap_is_cached_across_trees():
    cells = np.arange(0, 22, 2, dtype=np.uint8)[None]
    root = np.array([(0, 1, 0, 3, 0)], tree_growth.NODE_DTYPE)
    children = np.array([(0, 2, -1, 0, 0), (0, 3, -1, 0, 0)], tree_growth.NODE_DTYPE)
    get_split_bitmap = tree_growth._make_split_bitmap_lookup(cells)
    for parity, expected in enumerate([[[0, 2], [4, 6, 8, 10]], [[1, 3], [5, 7, 9]]]):
        actual = tree_growth._iter_node_row_indices(
            get_split_bitmap, np.arange(11) % 2 == parity, root, children
        )
        assert [row_indices.tolist() for row_indices in actual] == expected
    assert get_split_bitmap.cache_info().misses == 1


def test_histogram_is_computed_only_for_smaller_of_two_large_siblings(
    spark, grown, monkeypatch
):
    rng = np.random.default_rng(7)
    counted_nodes = []
    original_flat_map = RDD.flatMap
    bins = rng.integers(0, 32, (len(FEATURES), 4000))
    cells = (2 * bins + (bins[:2].sum(axis=0) > rng.integers(20, 60, 4000))).astype(
        np.uint8
    )
    block = (
        rng.integers(2**64, size=4000, dtype=np.uint64),
        cells,
        *bundle_features(cells),
    )

    def spy_flat_map(rdd, func, *args):
        if getattr(func, "func", None) is tree_growth._compute_block_histograms:
            counted_nodes.extend(func.args[-1][["tree", "number"]].tolist())
        return original_flat_map(rdd, func, *args)

    monkeypatch.setattr(RDD, "flatMap", spy_flat_map)
    blocks_rdd = spark.sparkContext.parallelize([block])
    nodes = np.concatenate(tree_growth._grow_top_levels(blocks_rdd, grown[1], 500))
    row_counts = {(node["tree"], node["number"]): node["rows"].sum() for node in nodes}
    non_root_nodes = [
        (tree, heap_index) for tree, heap_index in counted_nodes if heap_index > 1
    ]
    assert len(non_root_nodes) > 20
    for tree, heap_index in non_root_nodes:
        assert (tree, heap_index ^ 1) not in counted_nodes and row_counts[
            tree, heap_index
        ] <= row_counts[tree, heap_index ^ 1]


def test_small_tree_partitions_are_scored_as_one_group(grown, train, monkeypatch):
    model = grown[0].load("forest", FEATURES)
    group_counts = []
    original_cartesian = RDD.cartesian
    expected = probabilities(train, model)
    model.stages[-1].trees = model.stages[-1].trees.repartitionById(4, "tree")

    def spy_cartesian(tree_groups_rdd, blocks_rdd):
        group_counts.append(tree_groups_rdd.count())
        return original_cartesian(tree_groups_rdd, blocks_rdd)

    monkeypatch.setattr(forest, "MAX_BROADCAST_NODES", 0)
    monkeypatch.setattr(RDD, "cartesian", spy_cartesian)
    assert probabilities(train, model) == expected and group_counts == [1]
