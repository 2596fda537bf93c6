"""Evaluate the deployed classifiers using predictions logged by the scoring service."""

from pyspark.sql import DataFrame, SparkSession

from payweir.operators import evaluation
from payweir.sources.tables import read_table
from payweir.workspace import materialize


def _load_logged_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.get_logged_predictions(
        read_table(spark, data_dir, "model_calls"),
        read_table(spark, data_dir, "payment_feed"),
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's metrics and flag the model that ranks fraud best."""
    return evaluation.build_leaderboard(_load_logged_predictions(spark, data_dir)).drop(
        "false_positive_rate"
    )


def roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's ROC curve and mark its operating point."""
    return evaluation.roc_curves(_load_logged_predictions(spark, data_dir))


def precision_recall_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision-recall curves, which are more informative than ROC when fraud is rare."""
    return evaluation.precision_recall_curves(_load_logged_predictions(spark, data_dir))


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each classifier's true and false positives and negatives."""
    return evaluation.confusion_matrices(_load_logged_predictions(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's per-class and average precision, recall and F1."""
    return evaluation.classification_report(_load_logged_predictions(spark, data_dir))


def probability_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's predicted probability histograms to show class separation."""
    predictions_df = materialize(
        _load_logged_predictions(spark, data_dir).drop("payment_id")
    )
    return evaluation.probability_histograms(predictions_df)


def soft_vote_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the tree models' predictions into one per payment by soft voting."""
    return evaluation.compute_soft_vote(read_table(spark, data_dir, "model_calls"))
