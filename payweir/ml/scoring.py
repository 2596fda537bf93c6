"""Apply fitted models to feature tables."""

from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payweir.ml.dataset import model_input_exprs
from payweir.operators.evaluation import TREE_MODELS, mean_probability, predicted_class
from payweir.operators.risk import DEFAULT_POLICY, RiskPolicy


def get_feature_columns(model: PipelineModel) -> list[str]:
    """Return the model's input feature columns in training order."""
    return model.stages[0].getInputCols()


def _with_model_output(
    features_df: DataFrame, model: PipelineModel, output_column: Column
) -> DataFrame:
    """Append a model output, imputing and scaling copies so the input columns stay unchanged."""
    inputs_df = features_df.selectExpr(
        "struct(*) AS _row", *model_input_exprs(get_feature_columns(model))
    )
    return model.transform(inputs_df).select("_row.*", output_column)


def with_fraud_probability(
    features_df: DataFrame, classifier: PipelineModel, output_name: str = "fraud_prob"
) -> DataFrame:
    return _with_model_output(
        features_df,
        classifier,
        vector_to_array(F.col("probability"))[1].alias(output_name),
    )


def with_anomaly_decision(features_df: DataFrame, detector: PipelineModel) -> DataFrame:
    return _with_model_output(features_df, detector, F.col("decision"))


class SoftVote(Transformer, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Appends ``ensemble``, the mean of the base models' probability columns."""

    def __init__(self, inputCols: Sequence[str] = TREE_MODELS):
        super().__init__()
        self._set(inputCols=list(inputCols))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("ensemble", mean_probability(self.getInputCols()))


def predict_with_classifiers(
    features_df: DataFrame,
    classifiers: Mapping[str, PipelineModel],
    ensemble: SoftVote | None = None,
) -> DataFrame:
    """Return one prediction per payment and model, including any ensemble, in a single pass."""
    wide_df = features_df
    for name, classifier in classifiers.items():
        wide_df = with_fraud_probability(wide_df, classifier, name)
    if ensemble:
        wide_df = ensemble.transform(wide_df)
    model_names = wide_df.columns[len(features_df.columns) :]
    long_df = wide_df.unpivot(
        ["txn_id", "isfraud"], model_names, "model_name", "fraud_prob"
    )
    predicted = predicted_class("fraud_prob").alias("predicted")
    return long_df.select("model_name", "txn_id", "fraud_prob", predicted, "isfraud")


def score_payments(
    features_df: DataFrame,
    classifier: PipelineModel,
    detector: PipelineModel,
    policy: RiskPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Add a risk score and its explanation to each row of a feature table, without a shuffle."""
    return policy.apply(
        with_fraud_probability(with_anomaly_decision(features_df, detector), classifier)
    )
