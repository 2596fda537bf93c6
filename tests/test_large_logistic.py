"""Tests for large-table logistic regression, using a small table."""

import numpy as np

from payweir.ml import classifiers, logistic
from payweir.ml.scaling import QuartileScalerModel
from payweir.ml.scoring import with_fraud_probability
from payweir.ml.store import ModelStore
from payweir.sources.tables import create_local_dataframe

FEATURES = ["x", "long_tail", "unused"]


def test_converges_in_few_passes_with_long_tailed_feature(spark, tmp_path, monkeypatch):
    rng = np.random.default_rng(7)
    labels = (np.arange(400) < 90).astype(int)
    long_tail = rng.lognormal(8, 2, 400) * (rng.random(400) < 0.1 + 0.3 * labels)
    vectors = np.column_stack(
        [rng.normal(size=400) + 2 * labels, long_tail, np.zeros(400)]
    )
    rows = [(i, int(labels[i]), *vector) for i, vector in enumerate(vectors)]
    feature_ddl = ", ".join(f"{name} double" for name in FEATURES)
    train_df = create_local_dataframe(
        spark, rows, f"txn_id bigint, isfraud int, {feature_ddl}"
    ).repartition(3)
    evaluated_points = []
    original_minimum = logistic._minimum

    def spy_minimum(objective, *args):
        return original_minimum(
            lambda point: evaluated_points.append(point) or objective(point), *args
        )

    monkeypatch.setattr(classifiers, "MAX_MLLIB_LOGISTIC_ROWS", 0)
    monkeypatch.setattr(logistic, "_minimum", spy_minimum)
    scaler = QuartileScalerModel(
        inputCols=FEATURES, medians=[1, 0, 0], ranges=[2, 1, 1]
    )
    store = ModelStore(spark, str(tmp_path))
    store.save("logistic", classifiers.fit_logistic(train_df, scaler))
    model = store.load("logistic", FEATURES)

    classifier = model.stages[-1]
    scaled_vectors = (vectors - [1, 0, 0]) / [2, 1, 1]
    coefficients = classifier.coefficients.toArray()
    probabilities = 1 / (
        1 + np.exp(-(scaled_vectors @ coefficients + classifier.intercept))
    )
    weighted_residuals = (
        (probabilities - labels) * len(labels) / (2 * np.bincount(labels)[labels])
    )
    gradient = 0.1 * weighted_residuals @ scaled_vectors + coefficients
    np.testing.assert_allclose(
        gradient / np.maximum(scaled_vectors.std(axis=0), 1), 0, atol=1e-4
    )
    assert abs(0.1 * weighted_residuals.sum()) < 1e-4 and 0 < len(evaluated_points) < 20
    scored = sorted(with_fraud_probability(train_df, model).collect())
    np.testing.assert_allclose([row.fraud_prob for row in scored], probabilities)
