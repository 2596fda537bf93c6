"""Train, save and evaluate the fraud classifiers. Models are saved under ``output_dir/models``."""

from collections.abc import Mapping
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payweir.incremental.labels import LabelStore
from payweir.ml import classifiers, scoring
from payweir.ml.dataset import ClassCounts, feed_time_split, model_input_exprs
from payweir.ml.isolation import with_anomaly_score
from payweir.ml.settings import DEFAULT_SETTINGS, ModelSettings
from payweir.ml.store import ModelStore, VersionedModelStore
from payweir.ml.training import CLASSIFIERS, TrainingRun
from payweir.ml.validation import cross_validate_forest
from payweir.operators import evaluation
from payweir.operators.behaviour import BEHAVIOUR_FEATURES, compute_behaviour_features
from payweir.plans.inputs import load_or_train_models, materialise_model_matrix
from payweir.sources.files import publish_table, publish_tables
from payweir.sources.tables import read_table
from payweir.workspace import (
    materialize,
    resolve_output_dir,
    run_concurrently_as_list,
    scratch_scope,
)


def _predict_holdout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    settings: ModelSettings,
    *names: str,
) -> DataFrame:
    run = TrainingRun(materialise_model_matrix(spark, data_dir), settings)
    models = run.fit_and_save(names, ModelStore.under(spark, output_dir))
    return scoring.predict_with_classifiers(run.test, models)


def logistic_fraud_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train the logistic regression baseline and predict fraud probabilities on the holdout set."""
    predictions = _predict_holdout(spark, data_dir, output_dir, settings, "logistic")
    return predictions.drop("model_name")


def forest_fraud_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train the risk score's random forest and predict fraud probabilities on the holdout set."""
    predictions = _predict_holdout(spark, data_dir, output_dir, settings, "forest")
    return predictions.drop("model_name")


def boosted_fraud_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train boosted trees with and without class weights, and score the holdout set."""
    names = ("boosting", "weighted_boosting")
    return _predict_holdout(spark, data_dir, output_dir, settings, *names)


def publish_model_comparison(
    test_df: DataFrame, models: Mapping[str, PipelineModel], output_path: str
) -> tuple[DataFrame, DataFrame]:
    """Publish and return the predictions and the metrics of the classifiers and their ensemble."""
    base_models = {name: models[name] for name in CLASSIFIERS}
    ensemble = scoring.SoftVote()
    ModelStore.under(test_df.sparkSession, output_path).save(
        "ensemble", PipelineModel([ensemble])
    )
    predictions = publish_table(
        scoring.predict_with_classifiers(test_df, base_models, ensemble),
        output_path,
        "test_predictions",
    )
    comparison = (
        evaluation.build_leaderboard(predictions)
        .drop("average_precision")
        .withColumnsRenamed(
            {"prediction_count": "test_rows", "fraud_count": "test_frauds"}
        )
    )
    return predictions, publish_table(comparison, output_path, "model_comparison")


def train_fraud_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train and save all four classifiers; compare them and their ensemble on the holdout set."""
    output_path = resolve_output_dir(spark, output_dir)
    with scratch_scope(spark):
        run = TrainingRun(materialise_model_matrix(spark, data_dir), settings)
        models = run.fit_and_save(
            [*CLASSIFIERS, "scaler"], ModelStore.under(spark, output_path)
        )
        return publish_model_comparison(run.test, models, output_path)[1]


def publish_curves(
    predictions: DataFrame, comparison: DataFrame, output_path: str
) -> DataFrame:
    """Publish curves for all models and reports for the best one; return the threshold table."""
    best_predictions = predictions.join(
        comparison.where("is_best"), "model_name", "left_semi"
    )
    report_inputs = {
        evaluation.threshold_table: predictions,
        evaluation.roc_curves: predictions,
        evaluation.precision_recall_curves: predictions,
        evaluation.confusion_matrices: predictions,
        evaluation.classification_report: best_predictions,
        evaluation.probability_histograms: best_predictions,
    }
    builders = {
        report.__name__: partial(report, df) for report, df in report_inputs.items()
    }
    return publish_tables(predictions.sparkSession, builders, output_path)[
        "threshold_table"
    ]


def holdout_model_curves(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
    model_dir: str | None = None,
) -> DataFrame:
    """Evaluate each classifier on the holdout set at every decision threshold.

    The classifiers are loaded from ``model_dir`` if given; otherwise they are trained and saved.
    """
    output_path = resolve_output_dir(spark, output_dir)
    with scratch_scope(spark):
        run = TrainingRun(materialise_model_matrix(spark, data_dir), settings)
        models = load_or_train_models(run, CLASSIFIERS, output_path, model_dir)
        return publish_curves(
            *publish_model_comparison(run.test, models, output_path), output_path
        )


def behaviour_fraud_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train on sender behaviour features (no balances) and score the latest 20% of the feed."""
    output_path = resolve_output_dir(spark, output_dir)
    with scratch_scope(spark):
        features = materialize(
            compute_behaviour_features(read_table(spark, data_dir, "payment_feed"))
        )
        features = features.withColumn("split_name", feed_time_split(features))
        train_df = features.where("split_name = 'train'").selectExpr(
            "payment_id AS txn_id",
            "split_name",
            "isfraud",
            *model_input_exprs(BEHAVIOUR_FEATURES),
        )
        models = TrainingRun(train_df, settings, BEHAVIOUR_FEATURES).fit_and_save(
            ["logistic", "forest", "plain_isolation", "scaler"],
            ModelStore.under(spark, output_path),
        )
        test_df = scoring.with_anomaly_decision(
            features.where("split_name = 'test'"), models["plain_isolation"]
        )
        for name in ("logistic", "forest"):
            test_df = scoring.with_fraud_probability(
                test_df, models[name], f"{name}_prob"
            )
        score_columns = ("logistic_prob", "forest_prob", "anomaly_score")
        scores = with_anomaly_score(materialize(test_df)).select(
            "payment_id", *BEHAVIOUR_FEATURES, *score_columns, "isfraud"
        )
        scores = publish_table(scores, output_path, "behaviour_scores")
        publish_table(
            _compute_behaviour_metrics(scores), output_path, "behaviour_metrics"
        )
    return scores


def _compute_behaviour_metrics(scores: DataFrame) -> DataFrame:
    """Compute model metrics. The anomaly detector only ranks, so its threshold metrics are null."""
    stack_args = (
        "'logistic', logistic_prob, 'forest', forest_prob, 'isolation', anomaly_score"
    )
    unpivoted = scores.selectExpr(
        f"stack(3, {stack_args}) AS (model_name, fraud_prob)", "isfraud"
    )
    threshold_metrics = ("accuracy", "recall", "false_positive_rate")
    return evaluation.compute_model_metrics(unpivoted).selectExpr(
        "model_name",
        "roc_auc",
        *(
            f"if(model_name = 'isolation', null, {name}) AS {name}"
            for name in threshold_metrics
        ),
    )


def forest_cross_validation(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cross-validate the random forest on five stratified folds to check its stability."""
    return cross_validate_forest(
        materialise_model_matrix(spark, data_dir), settings=settings
    )


def forest_feature_importance(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train the random forest and rank its features by importance."""
    forest = TrainingRun(materialise_model_matrix(spark, data_dir), settings).fit(
        "forest"
    )
    return classifiers.feature_importance(spark, forest)


def retrain_on_verdicts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train forests on ledger labels and on analyst-corrected labels; evaluate both on the latter.

    Versions are stored with their metrics under ``forest_versions``. The forest trained on ledger
    labels is version 0, which is saved before retraining starts and never refitted. Each run adds
    one retrained version, so the latest version is the active model even if a run is interrupted.
    """
    output_path = resolve_output_dir(spark, output_dir)
    label_store = LabelStore(spark, f"{output_path}/label_store")
    label_store.add_payments(read_table(spark, data_dir, "ledger"))
    label_store.merge(read_table(spark, data_dir, "case_verdicts"))
    matrix = materialise_model_matrix(spark, data_dir)
    corrections = (
        label_store.read().where("label_changed").select("txn_id", "new_label")
    )
    corrected_matrix = materialize(
        matrix.join(corrections, "txn_id", "left")
        .withColumn("isfraud", F.coalesce("new_label", "isfraud"))
        .drop("new_label")
    )
    baseline_run = TrainingRun(matrix, settings)
    retraining_run = TrainingRun(corrected_matrix, settings)

    def evaluate_model(name: str, forest: PipelineModel, run: TrainingRun) -> DataFrame:
        metrics = evaluation.compute_model_metrics(
            scoring.predict_with_classifiers(retraining_run.test, {name: forest})
        )
        return materialize(
            metrics.selectExpr(
                "model_name AS model_version",
                f"{ClassCounts.of(run.train).frauds}L AS train_frauds",
                "prediction_count AS test_rows",
                "fraud_count AS test_frauds",
                "precision",
                "recall",
                "roc_auc",
            )
        )

    versions = VersionedModelStore(spark, f"{output_path}/forest_versions")

    def evaluate_baseline() -> DataFrame:
        baseline_model = versions.load(0) if versions else baseline_run.fit("forest")
        metrics = evaluate_model("previous", baseline_model, baseline_run)
        if not versions:
            versions.add(baseline_model, metrics)
        return metrics

    # Oversampling is a series of small jobs, so it can run concurrently with baseline training.
    baseline_metrics, _ = run_concurrently_as_list(
        spark, evaluate_baseline, lambda: retraining_run.balanced
    )
    retrained_model = retraining_run.fit("forest")
    retrained_metrics = evaluate_model("retrained", retrained_model, retraining_run)
    versions.add(retrained_model, retrained_metrics)
    return baseline_metrics.unionByName(retrained_metrics)
