"""Supervised fraud classifiers. Each is a ``PipelineModel`` that reads the feature columns."""

import math
from collections.abc import Sequence

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.util import HasTrainingSummary
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payweir.ml.boosting import MAX_BOOSTING_DEPTH, Boosting, train_boosted_trees
from payweir.ml.dataset import ClassCounts
from payweir.ml.forest import train_random_forest
from payweir.ml.logistic import fit_logistic_newton
from payweir.ml.scaling import QuartileScalerModel
from payweir.ml.scoring import get_feature_columns
from payweir.ml.settings import DEFAULT_SETTINGS, ModelSettings
from payweir.operators.features import MODEL_FEATURES
from payweir.sources.tables import create_local_dataframe
from payweir.workspace import checkpoint

MAX_ROWS_PER_TRAINING_TASK = 1_000_000
# Each row traverses hundreds of trees per pass, so even small datasets benefit from parallelism.
MIN_FOREST_TASKS = 8
# MLlib stores two values per row per tree and keeps all nodes on the driver.
MAX_MLLIB_FOREST_ROWS = 25_000
# MLlib's solver needs hundreds of passes over the data when features are long-tailed.
MAX_MLLIB_LOGISTIC_ROWS = 25_000
# MLlib's boosting has less startup overhead per pass than the Python one, but costs more per row.
MAX_MLLIB_BOOSTING_ROWS = 100_000


class MissingClassError(ValueError):
    """Raised when the training data does not contain both classes."""


def fit_logistic(
    train_df: DataFrame,
    scaler: QuartileScalerModel,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> PipelineModel:
    """Fit L2-regularised logistic regression on scaled features with balanced class weights."""
    counts = _require_both_classes(train_df)
    scaled_df = scaler.transform(train_df)
    features = scaler.getInputCols()
    if counts.rows > MAX_MLLIB_LOGISTIC_ROWS:
        model = fit_logistic_newton(
            scaled_df, counts.balancing_weight(), settings, features
        )
        return PipelineModel([scaler, model])
    # MLlib averages the loss, so the penalty has to be divided by the number of rows.
    estimator = LogisticRegression(
        regParam=1 / (settings.logistic_loss_weight * counts.rows),
        maxIter=settings.logistic_max_iterations,
        standardization=False,
    )
    num_partitions = _task_count(counts.rows, grain=25_000)
    model = _fit(
        estimator, scaled_df, counts.balancing_weight(), num_partitions, features
    )
    return PipelineModel([scaler, *model.stages])


def fit_forest(
    train_df: DataFrame,
    settings: ModelSettings = DEFAULT_SETTINGS,
    features: Sequence[str] = MODEL_FEATURES,
) -> PipelineModel:
    """Fit a random forest on unscaled features with balanced class weights."""
    counts = _require_both_classes(train_df)
    if counts.rows > MAX_MLLIB_FOREST_ROWS:
        id_columns = _get_id_columns(train_df) or ["isfraud", *features]
        return PipelineModel(
            [train_random_forest(train_df, counts, settings, features, id_columns)]
        )
    estimator = RandomForestClassifier(
        numTrees=settings.forest_trees,
        maxDepth=settings.forest_max_depth,
        minInstancesPerNode=settings.forest_min_leaf_rows,
        featureSubsetStrategy="sqrt",
        seed=settings.seed,
        # Cache each row's node ID to avoid traversing deep trees from the root on every pass.
        cacheNodeIds=True,
        checkpointInterval=settings.forest_max_depth + 5,
    )
    num_partitions = max(_task_count(counts.rows, grain=1500), MIN_FOREST_TASKS)
    return _fit(
        estimator, train_df, counts.balancing_weight(), num_partitions, features
    )


def fit_boosting(
    train_df: DataFrame,
    settings: ModelSettings = DEFAULT_SETTINGS,
    features: Sequence[str] = MODEL_FEATURES,
) -> PipelineModel:
    """Fit gradient-boosted trees, training each tree on a random subsample of the rows."""
    num_trees = settings.boosting_trees
    subsampling_rate = settings.boosting_row_share
    return _fit_boosted_trees(
        train_df, Boosting(num_trees, subsampling_rate, 1.0), settings, features
    )


def fit_weighted_boosting(
    train_df: DataFrame,
    fraud_weight: float,
    settings: ModelSettings = DEFAULT_SETTINGS,
    features: Sequence[str] = MODEL_FEATURES,
) -> PipelineModel:
    """Fit gradient-boosted trees with ``fraud_weight`` as the positive class weight."""
    boosting = Boosting(settings.weighted_boosting_trees, 1.0, float(fraud_weight))
    return _fit_boosted_trees(train_df, boosting, settings, features)


def _fit_boosted_trees(
    train_df: DataFrame,
    boosting: Boosting,
    settings: ModelSettings,
    features: Sequence[str],
) -> PipelineModel:
    counts = _require_both_classes(train_df)
    is_supported_depth = 1 <= settings.boosting_max_depth <= MAX_BOOSTING_DEPTH
    if counts.rows > MAX_MLLIB_BOOSTING_ROWS and is_supported_depth:
        id_columns = _get_id_columns(train_df) or ["isfraud", *features]
        model = train_boosted_trees(
            train_df, counts.rows, boosting, settings, features, id_columns
        )
        return PipelineModel([model])
    weight = F.when(F.col("isfraud") == 1, boosting.fraud_weight).otherwise(1.0)
    estimator = GBTClassifier(
        maxIter=boosting.trees,
        subsamplingRate=boosting.row_share,
        maxDepth=settings.boosting_max_depth,
        stepSize=settings.learning_rate,
        seed=settings.seed,
        # All trees built since the last checkpoint are serialised with every task.
        checkpointInterval=4,
    )
    return _fit(
        estimator, train_df, weight, _task_count(counts.rows, grain=6000), features
    )


def _require_both_classes(train_df: DataFrame) -> ClassCounts:
    counts = ClassCounts.of(train_df)
    if not all(counts):
        raise MissingClassError(
            f"Training needs both classes, but has {counts.frauds} frauds "
            f"and {counts.legits} legitimate payments."
        )
    return counts


def _get_id_columns(train_df: DataFrame) -> list[str]:
    return [name for name in ("txn_id", "copy_no") if name in train_df.columns]


def _task_count(rows: int, grain: int) -> int:
    """Return the number of tasks per training pass. ``grain`` rows are a light load for one task.

    Each task adds a partial aggregate to merge, so the count grows with the square root of the row
    count until tasks reach ``MAX_ROWS_PER_TRAINING_TASK``.
    """
    return math.ceil(max(math.sqrt(rows / grain), rows / MAX_ROWS_PER_TRAINING_TASK))


def _fit(
    estimator: Estimator,
    train_df: DataFrame,
    weight: Column,
    num_partitions: int,
    features: Sequence[str],
) -> PipelineModel:
    """Fit with deterministic partitioning and row order, so that a seed reproduces the model.

    MLlib's sampling depends on each row's partition and its position within that partition.
    """
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    id_columns = _get_id_columns(train_df)
    partitioned_df = train_df.repartition(
        num_partitions, *id_columns
    ).sortWithinPartitions(*id_columns)
    assembled_df = assembler.transform(partitioned_df).select(
        "features", F.col("isfraud").alias("label"), weight.alias("weight")
    )
    model = estimator.setWeightCol("weight").fit(checkpoint(assembled_df))
    if isinstance(model, HasTrainingSummary):
        # Drop the summary, which would be serialised with every scoring task. It references the
        # session, which Spark 4.1 cannot serialise once an Observation has been used in it.
        model._java_obj.setSummary(train_df.sparkSession._jvm.scala.Option.empty())
    return PipelineModel([assembler, model])


def feature_importance(
    spark: SparkSession, forest: PipelineModel, highlighted: int = 15
) -> DataFrame:
    """Rank features by impurity-based importance and min-max scale the top ``highlighted``."""
    importances = forest.stages[-1].featureImportances.toArray().tolist()
    ranked = sorted(
        zip(get_feature_columns(forest), importances),
        key=lambda pair: (-pair[1], pair[0]),
    )
    top_features = dict(ranked[:highlighted])
    low = min(top_features.values())
    high = max(top_features.values())
    rows = [
        (
            name,
            rank,
            importance,
            (importance - low) / (high - low + 1e-9) if name in top_features else None,
        )
        for rank, (name, importance) in enumerate(ranked, start=1)
    ]
    return create_local_dataframe(
        spark,
        rows,
        "feature string, feature_rank int, importance double, scaled_importance double",
    )
