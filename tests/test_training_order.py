"""Tests that each training step waits only for its own dependencies."""

from threading import Event

import pytest
from pyspark.ml import PipelineModel

from payweir.ml import classifiers, training
from payweir.ml.scaling import QuartileScaler, QuartileScalerModel
from payweir.ml.store import ModelStore
from payweir.ml.training import TrainingRun
from payweir.plans.models import retrain_on_verdicts


def test_boosting_starts_before_the_scaler_is_fitted(spark, tmp_path, monkeypatch):
    boosting_started, calls = Event(), []
    scaler = QuartileScalerModel(inputCols=["id"], medians=[0], ranges=[1])

    def fake_smote(train_df, *_):
        calls.append("smote")
        return train_df

    def fake_fit_scaler(*_):
        calls.append("scaler")
        assert boosting_started.wait(60)
        return scaler

    def fake_fit_boosting(*_):
        boosting_started.set()
        return PipelineModel([scaler])

    monkeypatch.setattr(training, "smote", fake_smote)
    monkeypatch.setattr(QuartileScaler, "_fit", fake_fit_scaler)
    monkeypatch.setattr(classifiers, "fit_boosting", fake_fit_boosting)
    monkeypatch.setattr(classifiers, "fit_logistic", lambda *_: PipelineModel([scaler]))
    run = TrainingRun(
        spark.range(3).selectExpr("id", "'train' AS split_name"), features=["id"]
    )
    model_names = ["scaler", "logistic", "boosting"]
    assert (
        list(run.fit_and_save(model_names, ModelStore(spark, str(tmp_path))))
        == model_names
    )
    assert calls == ["smote", "scaler"]
