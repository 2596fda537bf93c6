"""Tune the risk policy's classifier and thresholds on labelled payments, and persist the result."""

from collections.abc import Sequence
from dataclasses import replace
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from payweir.operators import evaluation
from payweir.operators.risk import RiskPolicy, score_from_logged_responses
from payweir.operators.risk_reports import sweep_thresholds
from payweir.operators.rules import DEFAULT_RULES, Rule
from payweir.sources.files import publish_json
from payweir.sources.tables import create_local_dataframe

MEDIUM_RECALL_TARGET = Fraction(9, 10)

_POLICY_SCHEMA = "classifier string, high double, medium double"


def tune_policy(
    features: DataFrame, calls: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> RiskPolicy:
    """Tune a policy on stored feed features and their logged model responses.

    Selects the classifier with the highest ROC-AUC. The HIGH threshold is the integer score with
    the best F1, and MEDIUM is the highest with recall above 90%, capped at HIGH. Ties go to the
    higher threshold. Settings that cannot be determined from the data keep their defaults.
    """
    policy = RiskPolicy(rules=rules)
    fraud_count = features.where("isfraud = 1").count()
    if not fraud_count:
        return policy
    leaderboard = evaluation.build_leaderboard(
        evaluation.get_logged_predictions(calls, features)
    )
    if best_model := leaderboard.where("is_best").first():
        policy = replace(policy, classifier=best_model.model_name)
    sweep_rows = sweep_thresholds(
        score_from_logged_responses(features, calls, policy)
    ).collect()
    _, high_threshold = max(
        (Fraction(2 * row.caught_count, row.flagged_count + fraud_count), row.threshold)
        for row in sweep_rows
    )
    medium_candidates = (
        row.threshold
        for row in sweep_rows
        if row.caught_count > MEDIUM_RECALL_TARGET * fraud_count
    )
    return replace(
        policy,
        high=high_threshold,
        medium=min(high_threshold, max(medium_candidates, default=0)),
    )


def save_policy(spark: SparkSession, policy: RiskPolicy, directory: str) -> None:
    """Save the classifier and thresholds. Rules are code, so they are supplied again on load."""
    policy_df = create_local_dataframe(
        spark, [(policy.classifier, policy.high, policy.medium)], _POLICY_SCHEMA
    )
    publish_json(policy_df, directory, "risk_policy")


def load_policy(
    spark: SparkSession, directory: str, rules: Sequence[Rule] = DEFAULT_RULES
) -> RiskPolicy:
    return RiskPolicy(
        *spark.read.json(f"{directory}/risk_policy", _POLICY_SCHEMA).first(), rules
    )
