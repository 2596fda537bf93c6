"""End-to-end tests for the training and scoring jobs, evaluated on held-out payments.

Ensembles are smaller than the defaults, which only makes the quality thresholds harder to meet.
"""

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from payweir.ml.settings import ModelSettings
from payweir.ml.store import VersionedModelStore
from payweir.operators import features
from payweir.plans import models, sql
from payweir.sources.tables import read_table
from tests.comparison import pairwise_auc, run_sql

TREE_COUNTS = dict(
    forest_trees=20, boosting_trees=6, weighted_boosting_trees=6, isolation_trees=50
)
SMALL_MODEL_SETTINGS = ModelSettings(**TREE_COUNTS)


def run_reference_query(name, data_dir) -> pd.DataFrame:
    return run_sql(sql.load_statement(name), data_dir).to_pandas()


def assert_good_predictions(result, data_dir, **_):
    test_rows = run_reference_query("model_matrix", data_dir).query(
        "split_name == 'test'"
    )
    labels = sorted(zip(test_rows.txn_id, test_rows.isfraud))
    for _, rows in result.groupby(result.get("model_name", [0] * len(result))):
        assert sorted(zip(rows.txn_id, rows.isfraud)) == labels
        assert rows.fraud_prob.between(0, 1).all()
        assert (rows.predicted == (rows.fraud_prob > 0.5)).all()
        assert pairwise_auc(rows.isfraud, rows.fraud_prob) >= 0.95
        assert (rows.predicted == rows.isfraud).mean() >= 0.85
        assert rows.predicted[rows.isfraud == 0].mean() < 0.1


def assert_comparison_agrees_with_predictions(result, folder, **_):
    predictions = pd.read_parquet(folder / "test_predictions")
    probs_by_model = predictions.pivot(
        index="txn_id", columns="model_name", values="fraud_prob"
    )
    tree_probs = probs_by_model[["forest", "boosting", "weighted_boosting"]]
    np.testing.assert_allclose(probs_by_model.ensemble, tree_probs.mean(axis=1))
    assert (
        len(result) == 5
        and result.roc_auc[result.is_best].item() == result.roc_auc.max()
    )
    for model in result.itertuples():
        rows = predictions[predictions.model_name == model.model_name]
        assert model.roc_auc == pytest.approx(
            pairwise_auc(rows.isfraud, rows.fraud_prob)
        )
        assert model.recall == pytest.approx(rows.predicted[rows.isfraud == 1].mean())
        assert (
            model.roc_auc >= 0.95
            and model.accuracy >= 0.85
            and model.false_positive_rate < 0.1
        )


def assert_detectors_agree_with_scores(result, folder, data_dir, **_):
    scores = pd.read_parquet(folder / "detector_scores")
    result = result.set_index("detector")
    assert set(result.index) == {"isolation", "zscore", "iqr", "supervised"}
    for name, rows in scores.groupby("detector"):
        auc = pairwise_auc(rows.isfraud, rows.score)
        flags = rows.is_anomaly
        recomputed = (len(rows), flags.sum(), 100 * flags.mean(), auc)
        assert tuple(result.loc[name]) == pytest.approx(recomputed)
    for name in ("zscore", "iqr"):
        assert (
            result.flagged[name]
            == run_reference_query(f"{name}_anomalies", data_dir).is_anomaly.sum()
        )
    assert len(pd.read_parquet(folder / "score_densities")) == 2 * 2 * 40
    assert len(pd.read_parquet(folder / "isolation_report")) == 4


def assert_isolation_finds_fraud(result, **_):
    assert pairwise_auc(result.isfraud, result.anomaly_score) > 0.8
    assert (result.is_anomaly == (result.decision < 0)).all()
    assert result.anomaly_score.agg(["min", "max"]).tolist() == pytest.approx(
        [0, 1], abs=1e-6
    )


def assert_stable_folds(result, data_dir, **_):
    labels = run_reference_query("model_matrix", data_dir).isfraud
    assert (result.row_count.sum(), result.fraud_count.sum()) == (
        len(labels),
        labels.sum(),
    )
    assert result.mean_auc.unique() == pytest.approx([result.roc_auc.mean()])
    assert result.std_auc.unique() == pytest.approx([result.roc_auc.std(ddof=0)])
    assert len(result) == 5 and result.roc_auc.mean() >= 0.95


def assert_balance_features_rank_highest(result, **_):
    assert (
        result.importance.sum() == pytest.approx(1)
        and result.importance.is_monotonic_decreasing
    )
    assert result.feature[:5].isin(features.BALANCE_FEATURES).sum() >= 2
    assert result.scaled_importance.notna().tolist() == [True] * 15 + [False] * 16


def assert_both_versions_are_kept(result, folder, data_dir, spark):
    rows = run_reference_query("model_matrix", data_dir).merge(
        run_reference_query("verdict_label_merge", data_dir)
    )
    fraud_counts = rows.groupby("split_name")[["old_label", "new_label"]].sum()
    result = result.sort_values("model_version")
    assert result.train_frauds.tolist() == fraud_counts.loc["train"].tolist()
    assert (
        set(result.test_frauds) == {fraud_counts.new_label["test"]}
        and result.roc_auc.min() >= 0.9
    )
    assert (
        VersionedModelStore(spark, str(folder / "forest_versions")).metrics().count()
        == 2
    )


def assert_behaviour_scores_detect_fraud(result, folder, data_dir, **_):
    signals = run_reference_query("sender_history_signals", data_dir).merge(
        run_reference_query("device_location_changes", data_dir)
    )
    payments = (
        run_reference_query("scoped_feed", data_dir)
        .merge(signals)
        .sort_values(["ts", "payment_id"])
    )
    holdout = payments[4 * len(payments) // 5 :].set_index("payment_id").sort_index()
    result = result.set_index("payment_id").sort_index()
    shared_columns = result.columns.intersection(holdout.columns)
    pd.testing.assert_frame_equal(result[shared_columns], holdout[shared_columns])
    feed = run_reference_query("feed_payments", data_dir)
    lookback = pd.Timedelta(minutes=10)
    assert result.recent_count.tolist() == [
        (
            (feed.nameorig == row.nameorig) & feed.ts.between(row.ts - lookback, row.ts)
        ).sum()
        for row in holdout.itertuples()
    ]
    auc_by_model = (
        pd.read_parquet(folder / "behaviour_metrics").set_index("model_name").roc_auc
    )
    score_columns = {
        "logistic": "logistic_prob",
        "forest": "forest_prob",
        "isolation": "anomaly_score",
    }
    for name, column in score_columns.items():
        assert result[column].between(0, 1).all()
        assert (
            0.7
            < auc_by_model[name]
            == pytest.approx(pairwise_auc(result.isfraud, result[column]))
        )


def assert_classes_are_balanced(result, data_dir, **_):
    train = run_reference_query("model_matrix", data_dir).query("split_name == 'train'")
    assert sorted(result.txn_id[result.copy_no == 0]) == sorted(train.txn_id)
    assert result.isfraud.value_counts().tolist() == [(train.isfraud == 0).sum()] * 2
    assert result.neighbour_id.dropna().isin(train.txn_id[train.isfraud == 1]).all()


def read_csv_parts(folder) -> pd.DataFrame:
    return pd.concat(map(pd.read_csv, folder.glob("part-*.csv")))


def test_small_forest_recall_exceeds_90_percent_on_larger_sample(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    predictions = models.forest_fraud_model(
        spark, data_dir, settings=SMALL_MODEL_SETTINGS
    ).toPandas()
    false_positive_rate, recall = predictions.groupby("isfraud").predicted.mean()
    assert (
        predictions.isfraud.sum() >= 300 and recall > 0.9 and false_positive_rate < 0.1
    )


@pytest.mark.slow
def test_full_size_models_meet_quality_thresholds(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    for model in models.train_fraud_models(spark, data_dir).collect():
        assert model.test_frauds >= 300 and model.recall > 0.9, model
        assert (
            model.roc_auc >= 0.95
            and model.accuracy >= 0.85
            and model.false_positive_rate < 0.1
        )


@pytest.mark.slow
def test_full_size_behaviour_models_meet_auc_thresholds(spark, sample_dir):
    scores = models.behaviour_fraud_models(
        spark, str(Path(sample_dir).with_name("sf0.1"))
    ).toPandas()
    for column, min_auc in {
        "logistic_prob": 0.85,
        "forest_prob": 0.85,
        "anomaly_score": 0.7,
    }.items():
        assert pairwise_auc(scores.isfraud, scores[column]) >= min_auc
