"""Point-based fraud rules and backtesting for analyst-proposed rule sets."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from payweir.functions.numeric import percent_or_zero, ratio_or_zero
from payweir.operators.features import ALL_FEATURES
from payweir.sources.tables import create_local_dataframe
from payweir.workspace import materialize

RULE_CAP = 30
MAX_CANDIDATE_RULES = 100_000


@dataclass(frozen=True)
class Rule:
    """Adds ``points`` and ``reason`` to a payment when ``condition`` is true (not false or null).

    ``own_features`` lists custom features that the condition references and that may be missing
    from the input.
    """

    condition: str | Column
    points: int
    reason: str
    family: str = "other"
    own_features: Sequence[str] = ()

    def fires(self) -> Column:
        return (
            F.expr(self.condition)
            if isinstance(self.condition, str)
            else self.condition
        )


# Production rules. Their reasons are reported in this order.
DEFAULT_RULES = (
    Rule("is_account_drained = 1", 20, "Account completely drained", "balance"),
    Rule("dest_balance_unchanged = 1", 18, "Destination balance unchanged", "balance"),
    Rule("both_balances_wrong = 1", 15, "Both origin & dest balance errors", "balance"),
    Rule("balance_drain_ratio > 0.9", 10, ">90% of balance transferred", "balance"),
    Rule(
        "origin_balance_error > 100", 8, "Large origin balance discrepancy", "balance"
    ),
    Rule("zero_dest_before = 1", 7, "Destination had zero balance", "network"),
    Rule("is_high_freq_dest = 1", 8, "High-frequency destination account", "network"),
    Rule("abs(amount_z_score) > 3", 6, "Unusual amount for this sender", "amount"),
    Rule("is_off_hours = 1", 5, "Transaction in off-hours window", "time"),
    Rule("is_round_amount = 1", 3, "Suspiciously round amount", "amount"),
    Rule("is_very_large = 1", 5, "Very large transaction (>₹1M)", "amount"),
    Rule("both_zero_after = 1", 10, "Both balances zero post-transaction", "balance"),
)

# SQL templates for the supported comparisons between a feature value and a rule's threshold.
COMPARISONS = {"gt": "{} > {}", "lt": "{} < {}", "abs_gt": "abs({}) > {}"}


def with_rule_scores(
    features_df: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, cap: int = RULE_CAP
) -> DataFrame:
    """Append ``rule_points``, the capped ``rule_contribution`` and all fired ``risk_factors``.

    Built-in features and a rule's ``own_features`` default to 0 when missing from the input. Any
    other unknown column raises an error, so that a typo in a rule does not go unnoticed.
    """
    rule_conditions = [(rule, rule.fires()) for rule in rules]
    points = sum(
        (F.when(cond, rule.points).otherwise(0) for rule, cond in rule_conditions),
        F.lit(0),
    )
    reasons = F.array(
        *(F.when(cond, rule.reason) for rule, cond in rule_conditions)
    ).cast("array<string>")
    optional_cols = {
        *ALL_FEATURES,
        *(name.lower() for rule in rules for name in rule.own_features),
    }
    missing_cols = sorted(optional_cols.difference(map(str.lower, features_df.columns)))
    return (
        features_df.withColumns(dict.fromkeys(missing_cols, F.lit(0)))
        .withColumns({"rule_points": points, "risk_factors": F.array_compact(reasons)})
        .withColumn("rule_contribution", F.least("rule_points", F.lit(cap)))
        .drop(*missing_cols)
    )


def validate_candidate_rules(candidates_df: DataFrame) -> DataFrame:
    """Return one row per candidate rule and failed validation check, named in ``problem``."""
    checks = {
        "unknown_feature": F.col("feature").isin(*ALL_FEATURES),
        "unknown_comparison": F.col("comparison").isin(*COMPARISONS),
        "missing_threshold": F.col("threshold").isNotNull(),
    }
    errors = [
        F.when(is_valid, None).otherwise(name) for name, is_valid in checks.items()
    ]
    return candidates_df.withColumn(
        "problem", F.explode(F.array_compact(F.array(*errors)))
    )


def backtest_rule_sets(
    features_df: DataFrame,
    candidates_df: DataFrame,
    cap: int = RULE_CAP,
    max_inlined_rules: int = 200,
    max_rules: int = MAX_CANDIDATE_RULES,
) -> DataFrame:
    """Backtest each candidate rule set, flagging payments that score at least ``cap`` points.

    Rules are compiled to expressions, so payments are never shuffled. Each scan evaluates as many
    complete rule sets as fit within ``max_inlined_rules``, and at least one. Rules are collected
    to the driver, so exceeding ``max_rules`` raises a ``ValueError``.
    """
    rules = candidates_df.limit(max_rules + 1).collect()
    if len(rules) > max_rules:
        raise ValueError(
            f"There are over {max_rules} candidate rules; raise max_rules."
        )
    batches = list(_batch_rule_sets(rules, max_inlined_rules))
    features_df = materialize(features_df) if batches[1:] else features_df
    scores_df = reduce(
        DataFrame.union,
        (_score_rule_sets(features_df, batch) for batch in batches),
        create_local_dataframe(
            features_df.sparkSession, [], "isfraud int, rule_set string, points bigint"
        ),
    )
    outcomes_df = scores_df.groupBy("rule_set").agg(
        F.count("*").alias("payments"),
        F.expr("count_if(isfraud = 1) AS frauds"),
        F.sum(F.least("points", F.lit(cap))).alias("score_sum"),
        F.expr(f"count_if(points >= {cap}) AS flagged_count"),
        F.expr(f"count_if(points >= {cap} AND isfraud = 1) AS caught_count"),
    )
    rule_counts_df = candidates_df.groupBy("rule_set").agg(
        F.count("*").alias("rule_count")
    )
    return (
        rule_counts_df.join(outcomes_df, "rule_set", "left")
        .fillna(0)
        .select(
            "rule_set",
            "rule_count",
            ratio_or_zero("score_sum", "payments").alias("mean_score"),
            "flagged_count",
            "caught_count",
            ratio_or_zero("caught_count", "flagged_count").alias("precision"),
            ratio_or_zero("caught_count", "frauds").alias("recall"),
            percent_or_zero("flagged_count", "payments").alias("review_burden_pct"),
        )
    )


def _feature_value_sql(name: str | None) -> str:
    """Return SQL for a feature's value, defaulting to 0 if the feature is null or unknown."""
    return f"coalesce(double({name}), 0)" if name in ALL_FEATURES else "0D"


def _batch_rule_sets(
    rules: Sequence[Row], max_rules: int
) -> Iterator[dict[str, list[Row]]]:
    rules_by_set = defaultdict(list)
    for rule in rules:
        rules_by_set[rule.rule_set].append(rule)
    batch = {}
    for name, rule_set in rules_by_set.items():
        if batch and sum(map(len, [rule_set, *batch.values()])) > max_rules:
            yield batch
            batch = {}
        batch[name] = rule_set
    if batch:
        yield batch


def _score_rule_sets(
    features_df: DataFrame, rule_sets: dict[str, list[Row]]
) -> DataFrame:
    stack_args = [
        arg
        for name in rule_sets
        for arg in (F.lit(name), F.expr(_sum_points_sql(rule_sets[name])))
    ]
    return features_df.select(
        "isfraud",
        F.stack(F.lit(len(rule_sets)), *stack_args).alias("rule_set", "points"),
    )


def _sum_points_sql(rules: Sequence[Row]) -> str:
    """Build SQL that sums the points of fired rules, as a balanced tree to limit nesting depth."""
    if mid := len(rules) // 2:
        return f"({_sum_points_sql(rules[:mid])} + {_sum_points_sql(rules[mid:])})"
    (rule,) = rules
    if rule.comparison not in COMPARISONS or rule.threshold is None:
        return "0L"
    operands = _feature_value_sql(rule.feature), f"double('{rule.threshold!r}')"
    return f"if({COMPARISONS[rule.comparison].format(*operands)}, {rule.points}L, 0L)"
