"""The 0-100 risk score: up to 50 points from a classifier, 20 from a detector and 30 from rules."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payweir.functions.clock import HOUR, time_bucket
from payweir.operators.cleaning import feed_payments, is_in_scope
from payweir.operators.features import engineer_features
from payweir.operators.rules import DEFAULT_RULES, Rule, with_rule_scores
from payweir.sources.schemas import MOVEMENT_COLUMNS

MODEL_POINTS = 50
ANOMALY_POINTS = 20
HIGH_RISK_THRESHOLD = 70
MEDIUM_RISK_THRESHOLD = 40

# Recommended action for each risk level, ordered from lowest to highest risk.
RECOMMENDED_ACTIONS = {"LOW": "allow", "MEDIUM": "authenticate", "HIGH": "hold"}

RISK_COLUMNS = (
    "risk_score",
    "risk_level",
    "ml_contribution",
    "anomaly_contribution",
    "rule_contribution",
    "ml_fraud_prob",
    "is_flagged",
    "risk_factors",
)


@dataclass(frozen=True)
class RiskPolicy:
    """Risk scoring configuration: the classifier, risk level thresholds and rules."""

    classifier: str = "forest"
    high: float = HIGH_RISK_THRESHOLD
    medium: float = MEDIUM_RISK_THRESHOLD
    rules: Sequence[Rule] = DEFAULT_RULES

    def apply(self, features: DataFrame) -> DataFrame:
        """Apply :func:`with_risk_scores`; ``fraud_prob`` must come from this policy's classifier."""
        return with_risk_scores(features, self.rules, self.high, self.medium)


DEFAULT_POLICY = RiskPolicy()


def with_risk_scores(
    features: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    high_threshold: float = HIGH_RISK_THRESHOLD,
    medium_threshold: float = MEDIUM_RISK_THRESHOLD,
) -> DataFrame:
    """Append :data:`RISK_COLUMNS` and ``recommended_action``.

    Besides the features that the rules read, the input needs a classifier's ``fraud_prob`` and an
    anomaly detector's ``decision``. A null in either contributes no points. Contributions are
    summed before rounding, and the risk level is derived from the rounded score.
    """
    inlier_score = "greatest(least(decision + 0.5, 1), 0)"
    actions = ", ".join(
        f"'{level}', '{action}'" for level, action in RECOMMENDED_ACTIONS.items()
    )
    scored = with_rule_scores(features, rules).selectExpr(
        "*",
        f"{MODEL_POINTS} * coalesce(fraud_prob, 0) AS _model_points",
        f"nvl2(decision, {ANOMALY_POINTS} * (1 - {inlier_score}), 0) AS _anomaly_points",
        "bround(least(_model_points + _anomaly_points + rule_contribution, 100), 2) AS risk_score",
        f"""CASE WHEN risk_score >= {high_threshold} THEN 'HIGH'
                 WHEN risk_score >= {medium_threshold} THEN 'MEDIUM'
                 ELSE 'LOW' END AS risk_level""",
        "bround(_model_points, 2) AS ml_contribution",
        "bround(_anomaly_points, 2) AS anomaly_contribution",
        "bround(coalesce(fraud_prob, 0), 4) AS ml_fraud_prob",
        "risk_level = 'HIGH' AS is_flagged",
        f"decode(risk_level, {actions}) AS recommended_action",
    )
    return scored.drop("_model_points", "_anomaly_points")


def get_scorable_feed_payments(feed: DataFrame) -> DataFrame:
    """Return the feed's valid transfers and cash-outs, with the columns needed for scoring."""
    return feed_payments(
        feed, *MOVEMENT_COLUMNS, "category", "bank_id", "isfraud", where=is_in_scope()
    )


def with_step(payments: DataFrame) -> DataFrame:
    """Append the ledger's ``step`` column to feed payments, as hours since the Unix epoch (UTC)."""
    return payments.withColumn("step", time_bucket("ts", HOUR).cast("int"))


def get_scoring_responses(calls: DataFrame, classifier: str) -> DataFrame:
    """Return the logged calls used in the risk score, as ``payment_id, fraud_prob, decision``."""
    model = F.col("model_name")
    return calls.where(model.isin(classifier, "isolation")).select(
        "payment_id",
        F.when(model == classifier, F.col("fraud_prob")).alias("fraud_prob"),
        F.when(model == "isolation", F.col("decision")).alias("decision"),
    )


def compute_feed_features(payments: DataFrame) -> DataFrame:
    """Compute features for the output of :func:`get_scorable_feed_payments`.

    Account statistics are aggregated from the input itself, which is scanned several times.
    """
    return engineer_features(with_step(payments), "payment_id")


def score_from_logged_responses(
    features: DataFrame, calls: DataFrame, policy: RiskPolicy
) -> DataFrame:
    """Score :func:`compute_feed_features` output using the scoring service's logged responses."""
    responses = (
        get_scoring_responses(calls, policy.classifier)
        .groupBy("payment_id")
        .agg(
            F.max("fraud_prob").alias("fraud_prob"), F.max("decision").alias("decision")
        )
    )
    return policy.apply(features.join(responses, "payment_id", "left"))


def score_feed(
    payments: DataFrame, calls: DataFrame, policy: RiskPolicy = DEFAULT_POLICY
) -> DataFrame:
    return score_from_logged_responses(compute_feed_features(payments), calls, policy)
