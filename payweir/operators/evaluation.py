"""Exact classifier metrics and curves, for all models at once.

The input is a long-format table of predictions: ``model_name``, ``fraud_prob`` and the label
``isfraud``. Predictions are first counted per distinct probability; nothing is binned or sampled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payweir.functions.numeric import ratio_or_zero
from payweir.operators.cleaning import deduplicate_messages
from payweir.operators.rollups import Rollup, Selection, TimeWindows
from payweir.primitives.histograms import density_histogram
from payweir.primitives.joins import lookup
from payweir.primitives.ordered import with_running_aggregates, with_row_index
from payweir.workspace import materialize

DECISION_THRESHOLD = 0.5

# Tie-break order: the model listed first wins. Unlisted models come last, sorted by name.
MODEL_PREFERENCE = ("logistic", "forest", "boosting", "weighted_boosting")
TREE_MODELS = ("forest", "boosting", "weighted_boosting")

# An intermediate ROC point is redundant when the steps before and after it are equal.
_IS_ROC_CORNER = """all_frauds > 0 AND all_legits > 0 AND (
    thresholds_below IN (0, thresholds - 1) OR frauds != next_frauds OR legits != next_legits
)"""
_THRESHOLD_DISTANCE_KEY = f"struct(abs(threshold - {DECISION_THRESHOLD}), -threshold)"


def predicted_class(probability_column: str) -> Column:
    return (F.col(probability_column) > DECISION_THRESHOLD).cast("int")


def get_classifier_responses(calls: DataFrame) -> DataFrame:
    """Return the logged calls that have a probability, deduplicated by model and payment."""
    key = ["model_name", "payment_id"]
    return deduplicate_messages(
        calls.where("fraud_prob IS NOT NULL").select(*key, "fraud_prob"), key
    )


def get_logged_predictions(calls: DataFrame, feed: DataFrame) -> DataFrame:
    """Join the scoring service's logged responses to their payments' fraud labels."""
    labels = deduplicate_messages(feed.select("payment_id", "isfraud"), ["payment_id"])
    return get_classifier_responses(calls).join(labels, "payment_id")


def mean_probability(columns: Sequence[Column | str]) -> Column:
    """Average the non-null values, clamping to their range to guard against rounding error."""
    probs = F.array_compact(F.array(*columns))
    mean = F.try_divide(
        F.aggregate(probs, F.lit(0.0), lambda acc, x: acc + x), F.size(probs)
    )
    return F.greatest(F.least(mean, F.array_max(probs)), F.array_min(probs))


def compute_soft_vote(
    calls: DataFrame, model_names: Sequence[str] = TREE_MODELS
) -> DataFrame:
    """Average the logged probabilities for each payment scored by at least two of the models."""
    prob_aggs = [
        F.max(F.when(F.col("model_name") == name, F.col("fraud_prob"))).alias(name)
        for name in model_names
    ]
    return (
        calls.where(F.col("model_name").isin(*model_names))
        .groupBy("payment_id")
        .agg(*prob_aggs)
        .select(
            "payment_id",
            F.size(F.array_compact(F.array(*model_names))).alias("member_count"),
            mean_probability(model_names).alias("ensemble_prob"),
        )
        .where("member_count >= 2")
        .withColumn("predicted", predicted_class("ensemble_prob"))
    )


def _confusion_matrix_aggs(fraud_count: str, legit_count: str) -> list[Column]:
    """Build TP, FP, FN and TN aggregates from SQL expressions for each row's class counts."""
    is_flagged = f"fraud_prob > {DECISION_THRESHOLD}"
    return [
        F.expr(f"sum(if({is_flagged}, {fraud_count}, 0)) AS tp"),
        F.expr(f"sum(if({is_flagged}, {legit_count}, 0)) AS fp"),
        F.expr(f"sum(if({is_flagged}, 0, {fraud_count})) AS fn"),
        F.expr(f"sum(if({is_flagged}, 0, {legit_count})) AS tn"),
    ]


def _compute_confusion_counts(predictions: DataFrame) -> DataFrame:
    return predictions.groupBy("model_name").agg(
        *_confusion_matrix_aggs("isfraud", "1 - isfraud")
    )


def _class_metric_columns(tp: str, fp: str, fn: str) -> dict[str, Column]:
    return {
        "precision": ratio_or_zero(tp, F.expr(f"{tp} + {fp}")),
        "recall": ratio_or_zero(tp, F.expr(f"{tp} + {fn}")),
        "f1": ratio_or_zero(F.col(tp) * 2, F.expr(f"2 * {tp} + {fp} + {fn}")),
    }


def confusion_matrices(predictions: DataFrame) -> DataFrame:
    """Return four confusion matrix cells per model, with rates normalised by true class."""
    cells = _compute_confusion_counts(predictions).selectExpr(
        "model_name",
        """stack(4,
            0, 0, tn, tn + fp,
            0, 1, fp, tn + fp,
            1, 0, fn, fn + tp,
            1, 1, tp, fn + tp
        ) AS (isfraud, predicted, prediction_count, class_size)""",
    )
    class_rate = F.try_divide("prediction_count", "class_size")
    return cells.withColumn("class_rate", class_rate).drop("class_size")


def classification_report(predictions: DataFrame) -> DataFrame:
    """Compute per-class precision, recall and F1, with macro and support-weighted averages."""
    fraud_metrics = _class_metric_columns("tp", "fp", "fn")
    legit_metrics = _class_metric_columns("tn", "fn", "fp")
    fraud_count = F.expr("tp + fn")
    legit_count = F.expr("tn + fp")

    def build_row(
        name: str,
        fraud_weight: Column | int,
        legit_weight: Column | int,
        support: Column,
    ):
        total_weight = fraud_weight + legit_weight
        weighted_metrics = [
            (
                (fraud_metrics[key] * fraud_weight + legit_metrics[key] * legit_weight)
                / total_weight
            ).alias(key)
            for key in fraud_metrics
        ]
        return F.struct(
            F.lit(name).alias("report_line"),
            *weighted_metrics,
            support.alias("support"),
        )

    report_rows = F.array(
        build_row("legitimate", 0, 1, legit_count),
        build_row("fraud", 1, 0, fraud_count),
        build_row("macro", 1, 1, fraud_count + legit_count),
        build_row("weighted", fraud_count, legit_count, fraud_count + legit_count),
    )
    accuracy = F.expr("(tp + tn) / (tp + fp + fn + tn) AS accuracy")
    return _compute_confusion_counts(predictions).select(
        "model_name", F.inline(report_rows), accuracy
    )


def _count_by_threshold(predictions: DataFrame) -> DataFrame:
    """Count each class at, above and below every distinct ``fraud_prob``, per model."""
    fraud_count = F.col("frauds")
    legit_count = F.col("legits")
    class_counts = predictions.groupBy("model_name", "fraud_prob").agg(
        F.expr("count_if(isfraud = 1) AS frauds"),
        F.expr("count_if(isfraud = 0) AS legits"),
    )
    cumulative_counts = with_running_aggregates(
        class_counts,
        group=["model_name"],
        order=["fraud_prob"],
        sums={
            "frauds_below": fraud_count,
            "legits_below": legit_count,
            "thresholds_below": F.lit(1),
        },
        latest={"next_frauds": fraud_count, "next_legits": legit_count},
        totals={
            "all_frauds": fraud_count,
            "all_legits": legit_count,
            "thresholds": F.lit(1),
        },
    )
    return cumulative_counts.selectExpr(
        "*",
        "all_frauds - frauds_below AS frauds_flagged",
        "all_legits - legits_below AS legits_flagged",
        "frauds_flagged / (frauds_flagged + legits_flagged) AS threshold_precision",
    )


def compute_model_metrics(predictions: DataFrame) -> DataFrame:
    """Return one row per model with its counts, threshold metrics, ROC-AUC and average precision.

    ROC-AUC is the fraction of correctly ranked fraud-legitimate pairs, with ties counting half.
    Pairs are counted as decimals so that equally good models tie exactly at any data size.
    """
    doubled_concordant_pairs = (
        "cast(frauds AS decimal(18, 0)) * (2 * legits_below + legits)"
    )
    sums = (
        _count_by_threshold(predictions)
        .groupBy("model_name")
        .agg(
            *_confusion_matrix_aggs("frauds", "legits"),
            F.expr(f"sum({doubled_concordant_pairs}) AS half_wins"),
            F.expr("sum(frauds * threshold_precision) AS precision_sum"),
        )
    )
    return sums.select(
        "model_name",
        F.expr("tp + fp + fn + tn AS prediction_count"),
        F.expr("tp + fn AS fraud_count"),
        F.expr("(tp + tn) / prediction_count AS accuracy"),
        *(
            value.alias(name)
            for name, value in _class_metric_columns("tp", "fp", "fn").items()
        ),
        ratio_or_zero("fp", F.expr("fp + tn")).alias("false_positive_rate"),
        F.expr("try_divide(double(half_wins), 2D * (tp + fn) * (fp + tn)) AS roc_auc"),
        ratio_or_zero("precision_sum", F.expr("tp + fn")).alias("average_precision"),
    )


def build_leaderboard(
    predictions: DataFrame, preference: Sequence[str] = MODEL_PREFERENCE
) -> DataFrame:
    """Return :func:`compute_model_metrics` with ``is_best`` on the single top model by ROC-AUC."""
    metrics = materialize(compute_model_metrics(predictions))
    preference_rank = F.nullifzero(
        F.array_position(F.lit(list(preference)), F.col("model_name"))
    )
    best_model = (
        metrics.where("roc_auc IS NOT NULL")
        .orderBy(F.desc("roc_auc"), preference_rank.asc_nulls_last(), "model_name")
        .limit(1)
        .select("model_name")
    )
    return metrics.withColumn(
        "is_best", F.col("model_name").eqNullSafe(best_model.scalar())
    )


def _prepend_curve_origin(points: DataFrame, origin: dict[str, str]) -> DataFrame:
    """Insert point 0, with a null threshold, before each model's point 1 in a single pass."""
    values = {"point_no": "0", "threshold": "null", **origin}
    explode_sql = (
        "explode(if(point_no = 1, array(true, false), array(false))) AS is_origin"
    )
    return (
        points.selectExpr("*", explode_sql)
        .withColumns(
            {key: F.expr(f"if(is_origin, {sql}, {key})") for key, sql in values.items()}
        )
        .drop("is_origin")
    )


def roc_curves(predictions: DataFrame) -> DataFrame:
    """Compute the ROC curve of each model with both classes present, dropping redundant points.

    The remaining threshold nearest to the decision threshold is flagged as the operating point.
    """
    corners = materialize(
        _count_by_threshold(predictions)
        .where(_IS_ROC_CORNER)
        .selectExpr(
            "model_name",
            "fraud_prob AS threshold",
            "legits_flagged / all_legits AS fpr",
            "frauds_flagged / all_frauds AS tpr",
        )
    )
    operating_points = corners.groupBy("model_name").agg(
        F.expr(f"min_by(threshold, {_THRESHOLD_DISTANCE_KEY}) AS threshold"),
        F.lit(True).alias("is_nearest"),
    )
    points = (
        with_row_index(corners, ["model_name"], [F.desc("threshold")], "position")
        .join(operating_points, ["model_name", "threshold"], "left")
        .selectExpr(
            "model_name",
            "position + 1 AS point_no",
            "threshold",
            "fpr",
            "tpr",
            "is_nearest IS NOT NULL AS is_operating_point",
        )
    )
    return _prepend_curve_origin(
        points, {"fpr": "0", "tpr": "0", "is_operating_point": "false"}
    )


def precision_recall_curves(predictions: DataFrame) -> DataFrame:
    """Compute precision and recall at every threshold for models with at least one fraud label."""
    points = (
        _count_by_threshold(predictions)
        .where("all_frauds > 0")
        .selectExpr(
            "model_name",
            "thresholds - thresholds_below AS point_no",
            "fraud_prob AS threshold",
            "threshold_precision AS precision",
            "frauds_flagged / all_frauds AS recall",
            "all_frauds / (all_frauds + all_legits) AS baseline",
        )
    )
    return _prepend_curve_origin(points, {"precision": "1", "recall": "0"})


def threshold_table(predictions: DataFrame) -> DataFrame:
    """Compute each model's confusion counts at every threshold, plus a row that flags nothing.

    Boolean columns identify the points of :func:`roc_curves`, its operating point, and the point
    that matches the confusion matrix. Every row includes its model's ROC-AUC and average
    precision. The input is scanned twice.
    """
    counts = _count_by_threshold(predictions).selectExpr(
        "model_name",
        "thresholds - thresholds_below AS point_no",
        "fraud_prob AS threshold",
        "frauds_flagged",
        "legits_flagged",
        "all_frauds",
        "all_legits",
        f"{_IS_ROC_CORNER} AS on_roc_curve",
    )
    points = materialize(
        _prepend_curve_origin(counts, {"frauds_flagged": "0", "legits_flagged": "0"})
    )
    reference_points = (
        points.where("point_no > 0")
        .groupBy("model_name")
        .agg(
            F.expr(
                f"min_by(point_no, {_THRESHOLD_DISTANCE_KEY}) FILTER (WHERE on_roc_curve) AS operating_point"
            ),
            F.expr(f"count_if(threshold > {DECISION_THRESHOLD}) AS default_cut"),
        )
    )
    auc_metrics = compute_model_metrics(predictions).select(
        "model_name", "roc_auc", "average_precision"
    )
    model_summaries = materialize(reference_points.join(auc_metrics, "model_name"))
    return lookup(
        points, model_summaries, ["model_name"], spread_by="point_no"
    ).selectExpr(
        "model_name",
        "point_no",
        "threshold",
        "frauds_flagged AS true_positives",
        "legits_flagged AS false_positives",
        "all_frauds - frauds_flagged AS false_negatives",
        "all_legits - legits_flagged AS true_negatives",
        "try_divide(legits_flagged, all_legits) AS fpr",
        "try_divide(frauds_flagged, all_frauds) AS recall",
        "coalesce(try_divide(frauds_flagged, frauds_flagged + legits_flagged), 1) AS precision",
        "on_roc_curve",
        "point_no <=> operating_point AS is_operating_point",
        "point_no = default_cut AS is_default_cut",
        "roc_auc",
        "average_precision",
    )


def probability_histograms(predictions: DataFrame, bins: int = 50) -> DataFrame:
    """Compute a probability density histogram per model and class. The input is scanned twice."""
    return density_histogram(
        predictions,
        "fraud_prob",
        ["model_name", "isfraud"],
        bins,
        count_name="prediction_count",
    )


def model_confidence_rollup(window: str = "1 hour") -> Rollup:
    """Build a rollup of each classifier's mean predicted-class probability per window."""
    columns = ["payment_id", "called_at", "model_name", "fraud_prob"]
    key = ["model_name", "window_start"]
    return Rollup(
        Selection("model_calls", columns, F.col("fraud_prob").isNotNull()),
        keys=["model_name"],
        windows=TimeWindows(window, time="called_at"),
        measures={"confidence": "sum(greatest(fraud_prob, 1 - fraud_prob))"},
        report=[
            *key,
            "size AS call_count",
            "100 * (confidence / size) AS confidence_pct",
        ],
        result_key=key,
    )
