"""Tests for features, rules, mule scores and risk scores against hand-computed values."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from payweir.operators import cleaning, rules
from payweir.operators.features import ALL_FEATURES, MODEL_FEATURES, engineer_features
from payweir.operators.risk import with_risk_scores
from payweir.operators.rules import Rule
from payweir.sources.schemas import TABLE_SCHEMAS, SchemaError, to_ddl
from payweir.sources.tables import create_local_dataframe, read_table
from payweir.workspace import materialize
from tests import made_up

# Synthetic payments at threshold boundaries. Cleaning drops the last four.
EDGE_ROWS = [
    (1, 12, "TRANSFER", 100, "C101", 1000, 900, "C201", 500, 600, 0, 0),
    (2, 23, "TRANSFER", 5000, "C102", 5000, 0, "C202", 0, 0, 1, 0),
    (3, 5, "CASH_OUT", 250.5, "C103", 0, 0, "C203", 10, 10, 0, 0),
    (4, 6, "CASH_OUT", 200000, "C104", 400000, 200000, "C204", 1, 200001, 0, 0),
    (
        5,
        120,
        "TRANSFER",
        1000000.01,
        "C105",
        2000000.01,
        1e6,
        "C205",
        0,
        1000000.01,
        0,
        0,
    ),
    (6, 180, "TRANSFER", 900, "C101", 1000, 100, "C201", 600, 1500, 0, 0),
    (
        7,
        22,
        "CASH_OUT",
        1000.2,
        "C106",
        9000,
        7999.8,
        "C206",
        5000000.1,
        5001000.3,
        0,
        0,
    ),
    (8, 12, "TRANSFER", 100, "C101", 1000, 900, "C201", 500, 600, 0, 0),
    (9, 12, "TRANSFER", 0, "C107", 10, 10, "C207", 10, 10, 0, 0),
    (10, 12, "PAYMENT", 50, "C101", 100, 50, "M301", 0, 0, 0, 0),
    (11, 12, "TRANSFER", None, "C108", -5, 0, "C208", 0, 0, 0, 0),
]


@pytest.fixture(scope="module")
def ledger(spark):
    return create_local_dataframe(spark, EDGE_ROWS, to_ddl(TABLE_SCHEMAS["ledger"]))


@pytest.fixture(scope="module")
def features(ledger):
    return materialize(engineer_features(cleaning.get_in_scope_payments(ledger)))


def test_feature_lists():
    assert len(set(ALL_FEATURES)) == 33 and len(MODEL_FEATURES) == 31
    assert set(ALL_FEATURES) - set(MODEL_FEATURES) == {"week_number", "orig_max_amount"}


def test_features_at_threshold_boundaries(features):
    by_id = {row.txn_id: row for row in features.collect()}
    assert (by_id[1].orig_tx_count, by_id[1].orig_mean_amount) == (2, 500)
    assert by_id[1].orig_std_amount == pytest.approx(565.685425)
    assert (
        by_id[6].amount_z_score == -by_id[1].amount_z_score == pytest.approx(0.70710678)
    )
    assert by_id[3].balance_drain_ratio == 1
    assert [by_id[i].is_off_hours for i in (7, 2, 3, 4)] == [0, 1, 1, 0]
    assert (by_id[4].is_round_amount, by_id[4].is_large_tx, by_id[5].is_very_large) == (
        1,
        0,
        1,
    )
    assert (by_id[5].is_weekend, by_id[6].is_weekend, by_id[6].week_number) == (1, 0, 2)
    assert by_id[7].dest_balance_error == by_id[7].origin_balance_error == 0


def test_rule_points_and_risk_factors(features):
    scored = {row.txn_id: row for row in rules.with_rule_scores(features).collect()}
    assert [scored[i].rule_points for i in sorted(scored)] == [0, 73, 76, 3, 17, 0, 0]
    assert scored[2].rule_contribution == 30 and len(scored[2].risk_factors) == 7
    assert scored[1].risk_factors == []
    assert scored[5].risk_factors == [
        "Destination had zero balance",
        "Transaction in off-hours window",
        "Very large transaction (>₹1M)",
    ]


def test_rules_and_cap_are_configurable(features):
    custom_rules = [
        Rule(F.col("amount") > 800, 4, "big"),
        Rule("nullif(step, 180) > 100", 9, "late"),
    ]
    scored_df = rules.with_rule_scores(features, custom_rules, cap=10).where(
        "txn_id IN (5, 6)"
    )
    actual_df = scored_df.orderBy("txn_id").select(
        "rule_points", "rule_contribution", "risk_factors"
    )
    assert actual_df.collect() == [(13, 10, ["big", "late"]), (4, 4, ["big"])]
    no_rules_row = rules.with_rule_scores(features, []).first()
    assert (no_rules_row.rule_points, no_rules_row.risk_factors) == (0, [])


def test_missing_feature_defaults_to_zero(spark):
    df = create_local_dataframe(spark, [(1,)], "is_off_hours int")
    custom_rules = [
        Rule("abs(unheard_of) < 1", 2, "quiet", own_features=["unheard_of"]),
        Rule(F.col("also_absent") == 0, 1, "zero", own_features=["Also_Absent"]),
    ]
    scored_df = rules.with_rule_scores(df, [*rules.DEFAULT_RULES, *custom_rules])
    assert set(scored_df.columns) == {
        "is_off_hours",
        "rule_points",
        "rule_contribution",
        "risk_factors",
    }
    assert scored_df.first().risk_factors == [
        "Transaction in off-hours window",
        "quiet",
        "zero",
    ]


def test_misspelled_feature_raises(features):
    with pytest.raises(AnalysisException, match="is_weekand"):
        rules.with_rule_scores(
            features, [Rule("is_weekand = 0", 5, "On a working day")]
        )


@pytest.mark.parametrize(
    ("probability", "decision", "score", "level", "action"),
    [
        (0.6, 0.0, 70.0, "HIGH", "hold"),
        (0.59995, 0.0, 70.0, "HIGH", "hold"),
        (0.5998, 0.0, 69.99, "MEDIUM", "authenticate"),
        (0.0, 0.0, 40.0, "MEDIUM", "authenticate"),
        (1.0, -0.7, 100.0, "HIGH", "hold"),
        (0.0625, 0.7, 33.12, "LOW", "allow"),
        (None, None, 30.0, "LOW", "allow"),
    ],
)
def test_risk_score(spark, probability, decision, score, level, action):
    predictions_df = create_local_dataframe(
        spark, [(probability, decision)], "fraud_prob double, decision double"
    )
    row = with_risk_scores(predictions_df, [Rule("true", 73, "always")]).first()
    assert (row.risk_score, row.risk_level, row.recommended_action) == (
        score,
        level,
        action,
    )
    assert row.is_flagged == (level == "HIGH")


def test_cleaning_reports_every_schema_mismatch(ledger):
    invalid_df = ledger.drop("namedest").withColumn(
        "step", F.col("step").cast("string")
    )
    with pytest.raises(SchemaError, match="step is string.*namedest is missing"):
        cleaning.clean_payments(invalid_df)


def test_invalid_candidate_rules_are_reported(spark):
    valid_rule = {"feature": "orig_cv", "comparison": "gt", "threshold": 1.0}
    candidates = [
        {"rule_id": 1, **valid_rule},
        {"rule_id": 2, **valid_rule, "feature": "Orig_CV"},
        {"rule_id": 3, **valid_rule, "comparison": None, "threshold": None},
    ]
    errors_df = rules.validate_candidate_rules(
        made_up.make_df(spark, "candidate_rules", candidates)
    )
    assert errors_df.select("rule_id", "problem").collect() == [
        (2, "unknown_feature"),
        (3, "unknown_comparison"),
        (3, "missing_threshold"),
    ]
