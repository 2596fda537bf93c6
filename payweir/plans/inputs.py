"""Input stages shared across jobs."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from payweir.ml.dataset import model_matrix, time_split
from payweir.ml.deployment import RiskScorer
from payweir.ml.settings import ModelSettings
from payweir.ml.store import ModelStore
from payweir.ml.training import TrainingRun
from payweir.operators import features, risk
from payweir.operators.cleaning import get_in_scope_payments
from payweir.operators.risk import DEFAULT_POLICY, RiskPolicy
from payweir.sources.tables import read_table
from payweir.workspace import (
    run_concurrently,
    materialize,
    releasing_shuffles,
    scratch_path,
    scratch_scope,
)


def load_in_scope_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load clean transfers and cash-outs from the ledger."""
    return get_in_scope_payments(read_table(spark, data_dir, "ledger"))


def load_ledger_row_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load in-scope ledger payments with row-level features, which require no joins."""
    return features.with_row_features(load_in_scope_ledger(spark, data_dir))


def load_ledger_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load in-scope ledger payments with all features."""
    return features.engineer_features(
        materialize(load_in_scope_ledger(spark, data_dir))
    )


def materialise_features(payments_df: DataFrame, path: str | None = None) -> DataFrame:
    """Compute features for materialised payments and store them for repeated scans.

    Only the join output is written. Row-level features are cheaper to recompute than to write.
    """
    joined_df = materialize(features.with_account_features(payments_df), path=path)
    return features.with_row_features(joined_df).selectExpr(
        *payments_df.columns, *features.ALL_FEATURES
    )


def load_split_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ledger features with each payment's ``split_name`` ('train' or 'test')."""
    payments_df = materialize(load_in_scope_ledger(spark, data_dir))
    return features.engineer_features(payments_df).withColumn(
        "split_name", time_split(payments_df)
    )


def materialise_split_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise train/test features for repeated training scans, and delete intermediate data."""
    path = scratch_path(spark)
    with scratch_scope(spark), releasing_shuffles(spark):
        payments_df = materialize(load_in_scope_ledger(spark, data_dir))
        tasks = {
            "features": lambda: materialise_features(payments_df, path),
            "split": lambda: time_split(payments_df),
        }
        features_df, split_col = run_concurrently(spark, tasks).values()
    return features_df.withColumn("split_name", split_col)


def materialise_model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_matrix(materialise_split_features(spark, data_dir))


def load_or_train_risk_scorer(
    spark: SparkSession,
    data_dir: str,
    scorer_dir: str,
    settings: ModelSettings,
    policy: RiskPolicy,
) -> RiskScorer:
    """Load the scorer from ``scorer_dir``, or train one on the ledger and save it there."""
    if RiskScorer.exists(spark, scorer_dir):
        return RiskScorer.load(spark, scorer_dir, policy)
    return RiskScorer.train(
        materialise_split_features(spark, data_dir), scorer_dir, settings, policy
    )


def load_or_train_models(
    run: TrainingRun, model_names: Sequence[str], output_dir: str, model_dir: str | None
) -> dict[str, PipelineModel]:
    """Load models from ``model_dir`` if given, or train and save them under ``output_dir``."""
    spark = run.matrix.sparkSession
    if model_dir:
        return dict(
            zip(model_names, map(ModelStore(spark, model_dir).load, model_names))
        )
    return run.fit_and_save(model_names, ModelStore.under(spark, output_dir))


def load_scorable_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed's transfers and cash-outs, materialised for repeated scans during scoring."""
    return materialize(
        risk.get_scorable_feed_payments(read_table(spark, data_dir, "payment_feed"))
    )


def load_scored_feed(
    spark: SparkSession, data_dir: str, policy: RiskPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Load the feed's transfers and cash-outs with their features and risk scores."""
    model_calls_df = read_table(spark, data_dir, "model_calls")
    return risk.score_feed(load_scorable_feed(spark, data_dir), model_calls_df, policy)
