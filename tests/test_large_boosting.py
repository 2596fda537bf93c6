"""Tests for large-table gradient boosting, using a small table forced through every code path."""

import numpy as np
import pytest

from payweir import workspace
from payweir.ml import boosting, classifiers
from payweir.ml.bundles import bundle_features
from payweir.ml.scoring import with_fraud_probability
from payweir.ml.settings import ModelSettings
from payweir.ml.store import ModelStore
from payweir.sources.tables import create_local_dataframe

FEATURES = ["x", "y", "z"]
SETTINGS = ModelSettings(
    boosting_trees=3, weighted_boosting_trees=8, boosting_max_depth=3
)


@pytest.fixture(scope="module")
def train(spark):
    """Build low-cardinality training data so each value gets its own bin under any binning."""
    rng = np.random.default_rng(3)
    vectors = rng.integers(-5, 6, (900, 3)).astype(float)
    labels = (vectors[:, 0] * vectors[:, 1] + rng.normal(0, 6, 900) > 3) & (
        vectors[:, 2] > -3
    )
    rows = [(i, int(labels[i]), *vector) for i, vector in enumerate(vectors)]
    return create_local_dataframe(
        spark, rows, "txn_id bigint, isfraud int, x double, y double, z double"
    )


def probabilities(df, model) -> list[float]:
    return [
        row.fraud_prob for row in sorted(with_fraud_probability(df, model).collect())
    ]


def test_saved_model_matches_mllib_probabilities(spark, train, tmp_path, monkeypatch):
    expected = probabilities(
        train, classifiers.fit_weighted_boosting(train, 3, SETTINGS, FEATURES)
    )
    monkeypatch.setattr(classifiers, "MAX_MLLIB_BOOSTING_ROWS", 0)
    monkeypatch.setattr(boosting, "TREES_PER_UPDATE", 2)
    monkeypatch.setattr(workspace, "UPDATES_PER_SAVE", 2)
    store = ModelStore(spark, str(tmp_path))
    store.save(
        "boosting", classifiers.fit_weighted_boosting(train, 3, SETTINGS, FEATURES)
    )
    model = store.load("boosting", FEATURES)
    assert isinstance(model.stages[-1], boosting.BoostedModel)
    np.testing.assert_allclose(probabilities(train, model), expected, atol=1e-7)


def test_row_subsampling_is_independent_of_partitioning(train, monkeypatch):
    monkeypatch.setattr(classifiers, "MAX_MLLIB_BOOSTING_ROWS", 0)
    no_subsampling = ModelSettings(
        boosting_trees=3, boosting_max_depth=3, boosting_row_share=1.0
    )
    cases = [
        (train, SETTINGS),
        (train.repartition(5), SETTINGS),
        (train, no_subsampling),
    ]
    baseline, repartitioned, full_sample = (
        probabilities(train, classifiers.fit_boosting(df, settings, FEATURES))
        for df, settings in cases
    )
    assert baseline == repartitioned != full_sample


def test_speculative_splits_reduce_passes_without_changing_trees(train, monkeypatch):
    pass_counts, original_summed = [], boosting.summed

    def spy_summed(*args):
        pass_counts[-1] += 1
        return original_summed(*args)

    def fit_trees() -> list:
        pass_counts.append(0)
        model = classifiers.fit_weighted_boosting(train, 3, SETTINGS, FEATURES)
        return model.stages[-1].getOrDefault("trees")

    monkeypatch.setattr(classifiers, "MAX_MLLIB_BOOSTING_ROWS", 0)
    monkeypatch.setattr(boosting, "summed", spy_summed)
    baseline_trees = fit_trees()
    assert pass_counts[0] <= 10
    for sample_size in (30, 0):
        monkeypatch.setattr(boosting, "FORECAST_ROWS", sample_size)
        assert fit_trees() == baseline_trees
        assert pass_counts[0] < pass_counts[-1] <= 8 * 3


@pytest.mark.parametrize("rows", [50, 140_000])
def test_block_histograms_are_exact_across_tree_levels(rows):
    """Stress the packed accumulators: most rows are frauds in one bin with the maximum residual."""
    rng = np.random.default_rng(4)
    labels = rng.random(rows) < 0.99
    bins = rng.integers(0, 32, (3, rows)) * [[0], [1], [1]]
    margins = np.where(labels, -40, rng.normal(size=rows))
    block = (
        np.arange(rows, dtype=np.uint64),
        (2 * bins + labels).astype(np.uint8),
        margins,
    )
    scaled_residuals = np.rint(
        4 / (1 + np.exp(2 * (2 * labels - 1) * margins)) * boosting.RESIDUAL_SCALE
    )
    rare_path = (1, 7, 0), (2, 31, 1)
    node_masks = {
        (): bins[0] == 0,
        ((2, 9, 1),): bins[2] > 4,
        rare_path: (bins[1] <= 3) & (bins[2] > 15),
    }
    for paths in (list(node_masks), [rare_path]):
        for path, histogram in zip(
            paths, boosting._compute_block_histograms([], False, 1, 1.0, paths, block)
        ):
            for label, feature in np.ndindex(2, 3):
                mask = node_masks[path] & (labels == label)
                expected = [
                    np.bincount(bins[feature, mask], weights, 32)
                    for weights in (None, scaled_residuals[mask])
                ]
                np.testing.assert_array_equal(histogram[:, label, feature], expected)


def test_bundling_preserves_histograms_and_skips_per_feature_sums_for_large_nodes(
    monkeypatch,
):
    rng = np.random.default_rng(5)
    cells = (2 * rng.integers(0, 32, (5, 70_000)) + rng.integers(0, 2, 70_000)).astype(
        np.uint8
    )
    block = (
        rng.integers(2**64, size=70_000, dtype=np.uint64),
        cells,
        rng.normal(size=70_000),
    )
    paths_per_pass = [(), ((0, 31, 1),)], [((1, 7, 0),)]
    expected = [
        boosting._compute_block_histograms([], False, 3, 0.8, paths, block)
        for paths in paths_per_pass
    ]
    monkeypatch.delattr(boosting, "by_cell")
    for paths, histograms in zip(paths_per_pass, expected):
        actual = boosting._compute_block_histograms(
            [], False, 3, 0.8, paths, (*block, *bundle_features(cells))
        )
        np.testing.assert_array_equal(actual, histograms)
