"""Unit tests for oversampling, scaling, detectors and model storage on small synthetic data."""

from fractions import Fraction

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import Observation
from pyspark.sql import functions as F

from payweir.ml import classifiers, oversampling
from payweir.ml.dataset import summarise_splits, time_split, with_stratified_folds
from payweir.ml.isolation import IsolationForest, expected_path_length
from payweir.ml.oversampling import smote
from payweir.ml.scaling import QuartileScaler, QuartileScalerModel
from payweir.ml.scoring import with_fraud_probability
from payweir.ml.settings import ModelSettings
from payweir.ml.store import ModelStore, VersionedModelStore
from payweir.operators.features import MODEL_FEATURES
from payweir.sources.tables import create_local_dataframe
from tests.comparison import assert_same_table

XY = ["x", "y"]
TINY_FOREST_SETTINGS = ModelSettings(forest_trees=4, forest_max_depth=3)


def make_labelled_df(spark, vectors, labels, feature_names=XY):
    rows = [
        (i, int(label), *vector)
        for i, (vector, label) in enumerate(zip(vectors, labels))
    ]
    columns = ", ".join(f"{name} double" for name in feature_names)
    return create_local_dataframe(spark, rows, f"txn_id bigint, isfraud int, {columns}")


@pytest.fixture(scope="module")
def examples():
    """Return vectors of all model features and their labels; only the first feature is predictive."""
    rng = np.random.default_rng(5)
    labels = (np.arange(120) < 33).astype(int)
    scales = np.geomspace(1, 1e5, len(MODEL_FEATURES))
    vectors = rng.normal(size=(120, len(scales))) * scales
    vectors[:, 0] += 2 * labels
    return vectors, labels


@pytest.fixture(scope="module")
def train(spark, examples):
    return make_labelled_df(spark, *examples, MODEL_FEATURES)


def test_time_split_can_split_within_a_step_and_sorts_nulls_last(spark):
    rows = [(5, None), (2**62 + 1, 3), (2**62, 3), (-9, 3), (7, -1)]
    df = create_local_dataframe(spark, rows, "txn_id bigint, step int")
    train_df = df.where(time_split(df, Fraction(3, 5)) == "train")
    assert {row.txn_id for row in train_df.collect()} == {7, -9, 2**62}


@pytest.mark.parametrize(("rare_label", "rare_rows"), [(1, 30), (0, 3)])
def test_smote_interpolates_towards_nearest_neighbours(
    spark, monkeypatch, rare_label, rare_rows
):
    monkeypatch.setattr(oversampling, "COPIES_PER_LOT", 7)
    vectors = np.random.default_rng(1).normal(size=(330, 2)) * [1, 1000]
    vectors[1] = vectors[0]
    labels = np.where(np.arange(330) < rare_rows, rare_label, 1 - rare_label)
    df = make_labelled_df(spark, vectors, labels)
    balanced = smote(df, XY).toArrow()
    rows = balanced.to_pandas().sort_values(["txn_id", "copy_no"])
    originals = rows[rows.copy_no == 0]
    synthetic = rows[rows.copy_no > 0]

    assert rows.isfraud.value_counts().tolist() == [330 - rare_rows] * 2
    np.testing.assert_array_equal(originals[XY], vectors)
    assert (synthetic.copy_no == synthetic.groupby("txn_id").cumcount() + 1).all()
    assert synthetic.txn_id.nunique() == rare_rows and 0.4 < synthetic.gap.mean() < 0.6
    for row in synthetic.itertuples():
        parent = vectors[row.txn_id]
        neighbour = vectors[int(row.neighbour_id)]
        distances = np.sort(np.linalg.norm(vectors[:rare_rows] - parent, axis=1))
        assert row.txn_id != row.neighbour_id < rare_rows and 0 <= row.gap < 1
        assert (
            np.linalg.norm(neighbour - parent)
            <= distances[min(5, rare_rows - 1)] + 1e-9
        )
        np.testing.assert_allclose(
            [row.x, row.y], parent + row.gap * (neighbour - parent)
        )
    assert_same_table(smote(df.repartition(5), XY), balanced)


@pytest.mark.parametrize("labels", [[1, 0, 0, 0], [0, 0, 0, 0], [1, 1, 0, 0]])
def test_smote_adds_no_rows_when_minority_is_too_small_or_classes_are_balanced(
    spark, labels
):
    df = make_labelled_df(spark, np.eye(4, 2), labels)
    summary = summarise_splits(df.withColumn("split_name", F.lit("train")))
    assert smote(df, XY).count() == 4
    assert summary.where("split_name = 'balanced'").first().row_count == 4


def test_scaler_preserves_rare_flags_with_zero_iqr(spark):
    df = make_labelled_df(spark, [[1, 0], [2, 0], [4, 0], [10, 0], [20, 1]], [0] * 5)
    scaler = QuartileScaler(XY).fit(df)
    assert scaler.statistics() == [("x", 4, 8), ("y", 0, 1)]
    assert scaler.transform(df).collect()[-1] == (4, 0, 2, 1)


def test_logistic_model_minimises_regularised_weighted_log_loss(train, examples):
    scaler = QuartileScaler(MODEL_FEATURES).fit(train)
    model = classifiers.fit_logistic(train, scaler).stages[-1]
    (vectors, labels), (_, medians, ranges) = examples, zip(*scaler.statistics())
    scaled = (vectors - medians) / ranges
    coefficients = model.coefficients.toArray()
    probability = 1 / (1 + np.exp(-(scaled @ coefficients + model.intercept)))
    errors = (probability - labels) * len(labels) / (2 * np.bincount(labels)[labels])
    np.testing.assert_allclose(0.1 * errors @ scaled + coefficients, 0, atol=0.01)
    assert abs(0.1 * errors.sum()) < 0.01 and coefficients[0] > 0.5


def test_forest_is_unchanged_by_repartitioning_and_reloading(spark, train, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    store.save(
        "forest", classifiers.fit_forest(train.repartition(5), TINY_FOREST_SETTINGS)
    )
    assert_same_table(
        with_fraud_probability(train, store.load("forest")),
        with_fraud_probability(
            train, classifiers.fit_forest(train, TINY_FOREST_SETTINGS)
        ),
    )
    with pytest.raises(ValueError, match="was fitted on"):
        store.load("forest", MODEL_FEATURES[::-1])
    with pytest.raises(FileNotFoundError):
        store.load("absent")


def test_model_bundle_save_is_atomic(spark, tmp_path):
    def save_bundle(generation: float, fail_after: str | None = None) -> None:
        store = ModelStore(spark, str(tmp_path))
        scaler = QuartileScalerModel(
            inputCols=["x"], medians=[generation], ranges=[1.0]
        )
        with store.bundle():
            for name in ("forest", "isolation"):
                store.save(name, PipelineModel([scaler]))
                if name == fail_after:
                    raise InterruptedError

    def load_generations(store: ModelStore) -> set[float]:
        models = (store.load(name, ["x"]) for name in ("forest", "isolation"))
        return {model.stages[0].statistics()[0][1] for model in models}

    save_bundle(1.0)
    for fail_after in ("forest", "isolation"):
        with pytest.raises(InterruptedError):
            save_bundle(2.0, fail_after)
    (tmp_path / "manifest-2.json.0.draft").write_text('{"forest": ')
    open_store = ModelStore(spark, str(tmp_path))
    save_bundle(3.0)
    assert load_generations(open_store) == {1.0} and load_generations(
        ModelStore(spark, str(tmp_path))
    ) == {3.0}


def test_fitted_model_scores_in_session_with_observed_metrics(spark, examples):
    df = make_labelled_df(spark.newSession(), *examples, MODEL_FEATURES)
    observation = Observation()
    df.observe(observation, F.count("*").alias("rows")).collect()
    forest = classifiers.fit_forest(df, TINY_FOREST_SETTINGS)
    scored_df = with_fraud_probability(df.repartition(2), forest)
    assert len(scored_df.collect()) == observation.get["rows"]


def test_training_requires_both_classes(train):
    with pytest.raises(classifiers.MissingClassError, match="0 frauds"):
        classifiers.fit_boosting(train.where("isfraud = 0"))


def test_failed_version_write_keeps_previous_version_as_latest(spark, train, tmp_path):
    store = VersionedModelStore(spark, str(tmp_path))
    old_scaler, new_scaler = (
        QuartileScaler(MODEL_FEATURES).fit(df) for df in (train, train.limit(9))
    )
    store.add(PipelineModel([old_scaler]), spark.range(1))
    failing_metrics = spark.range(1).selectExpr("bigint(raise_error('stopped')) AS id")
    with pytest.raises(Exception, match="stopped"):
        store.add(PipelineModel([new_scaler]), failing_metrics)
    assert store.latest().stages[0].statistics() == old_scaler.statistics()
    assert store.add(PipelineModel([new_scaler]), spark.range(1)) == 1
    assert store.latest().stages[0].statistics() == new_scaler.statistics()


def test_stratified_folds_assign_each_class_round_robin(train):
    sizes = with_stratified_folds(train, 5, 42).groupBy("isfraud", "fold_no").count()
    assert [row[2] for row in sorted(sizes.collect())] == [
        18,
        18,
        17,
        17,
        17,
        7,
        7,
        7,
        6,
        6,
    ]


def make_isolation_forest(**params):
    return IsolationForest(inputCols=XY, idCols=["txn_id"], **params)


def test_isolation_forest_ranks_injected_outliers_first_and_is_deterministic(spark):
    vectors = np.random.default_rng(2).normal(size=(600, 2))
    vectors[:3] = [[9, 9], [-9, 8], [8, -9]]
    df = make_labelled_df(spark, vectors, [0] * 600)
    estimator = make_isolation_forest(numTrees=30, sampleRows=64, contamination=0.05)
    scored = estimator.fit(df).transform(df).toArrow()
    decisions = scored["decision"].to_numpy()
    assert set(np.argsort(decisions)[:3]) == {0, 1, 2}
    assert (decisions < 0).sum() == 30
    assert_same_table(estimator.fit(df.repartition(4)).transform(df), scored)


def test_isolation_scores_match_recomputed_path_lengths(spark):
    vectors = np.round(np.random.default_rng(4).exponential(size=(40, 2)))
    df = make_labelled_df(spark, vectors, [0] * 40)
    model = make_isolation_forest(numTrees=5).fit(df)

    def path_length(tree, vector, node=0, rows=vectors, depth=0):
        if depth == 6 or (rows == rows[0]).all():
            return depth + expected_path_length(len(rows))
        axis = tree["axes"][node]
        threshold = tree["cuts"][node]
        goes_right = vector[axis] > threshold
        child_rows = rows[(rows[:, axis] > threshold) == goes_right]
        assert len(child_rows) < len(rows)
        return path_length(
            tree, vector, 2 * node + 1 + goes_right, child_rows, depth + 1
        )

    trees = model.getOrDefault(model.trees)
    lengths = np.array(
        [[path_length(tree, vector) for tree in trees] for vector in vectors]
    )
    scores = -(
        2 ** (-lengths.mean(axis=1) / (2 * (np.log(39) + 0.5772156649) - 2 * 39 / 40))
    )
    decisions = model.transform(df).toArrow()["decision"]
    np.testing.assert_allclose(decisions, scores - np.quantile(scores, 0.1), atol=1e-9)


def test_isolation_forest_handles_single_row(spark):
    df = make_labelled_df(spark, [[1, 2]], [0])
    assert make_isolation_forest(numTrees=2).fit(df).transform(df).first().decision == 0
