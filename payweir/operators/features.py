"""The 33 fraud features: 23 row-level features and 10 aggregated from account history."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payweir.functions import money
from payweir.functions.clock import OFF_HOURS
from payweir.primitives.joins import lookup

BALANCE_TOLERANCE = 0.1
ROUND_AMOUNT_UNIT = 1000
LARGE_AMOUNT = 200_000
VERY_LARGE_AMOUNT = 1_000_000
HIGH_FREQ_RECEIVER_THRESHOLD = 5
MAX_Z_SCORE = 10


def _indicator_sql(condition: str) -> str:
    """Return SQL that evaluates to 1 if the condition is true, and 0 if it is false or null."""
    return f"if({condition}, 1, 0)"


# Features are SQL expressions, and each may reference the ones listed before it.

# Detect drained accounts and balances that do not reconcile. Errors are rounded to two decimal
# places so that floating-point noise on a correct entry becomes exactly 0.
BALANCE_FEATURES = {
    "balance_drain_ratio": "if(oldbalanceorg > 0, least(amount / oldbalanceorg, 1), 1)",
    "is_account_drained": _indicator_sql("newbalanceorig = 0"),
    "origin_balance_error": "rint(100 * abs(oldbalanceorg - amount - newbalanceorig)) / 100",
    "has_origin_error": _indicator_sql(f"origin_balance_error > {BALANCE_TOLERANCE}"),
    "dest_balance_error": "rint(100 * abs(oldbalancedest + amount - newbalancedest)) / 100",
    "has_dest_error": _indicator_sql(f"dest_balance_error > {BALANCE_TOLERANCE}"),
    "both_balances_wrong": "has_origin_error * has_dest_error",
    "dest_balance_unchanged": _indicator_sql("oldbalancedest = newbalancedest"),
    "zero_origin_before": _indicator_sql("oldbalanceorg = 0"),
    "zero_dest_before": _indicator_sql("oldbalancedest = 0"),
    "both_zero_after": _indicator_sql("newbalanceorig = 0 AND newbalancedest = 0"),
}

AMOUNT_FEATURES = {
    "log_amount": "log1p(amount)",
    "sqrt_amount": "sqrt(amount)",
    "is_round_amount": _indicator_sql(f"amount % {ROUND_AMOUNT_UNIT} = 0"),
    "is_large_tx": _indicator_sql(f"amount > {LARGE_AMOUNT}"),
    "is_very_large": _indicator_sql(f"amount > {VERY_LARGE_AMOUNT}"),
}

# A step is one hour. Days and weeks are relative to the start of the history, not the calendar.
TIME_FEATURES = {
    "hour_of_day": "pmod(step, 24)",
    "day_of_month": "int(floor(step / 24)) + 1",
    "week_number": "int(floor(step / 168)) + 1",
    "is_off_hours": _indicator_sql(f"hour_of_day IN {OFF_HOURS}"),
    "is_weekend": _indicator_sql("pmod(day_of_month, 7) IN (0, 6)"),
}

TYPE_FEATURES = {
    "is_transfer": _indicator_sql("txn_type = 'TRANSFER'"),
    "is_cash_out": _indicator_sql("txn_type = 'CASH_OUT'"),
}

# Default for each profile column, treating the current payment as the account's only one.
SENDER_PROFILE_DEFAULTS = {
    "orig_tx_count": "1",
    "orig_mean_amount": "amount",
    "orig_std_amount": "0",
    "orig_max_amount": "amount",
    "orig_total_sent": "amount",
}
RECEIVER_PROFILE_DEFAULTS = {"dest_unique_senders": "1", "dest_tx_count": "1"}

_Z_SCORE = "(amount - orig_mean_amount) / orig_std_amount"
_DERIVED_SENDER_FEATURES = {
    "amount_z_score": (
        f"if(orig_std_amount > 0, greatest(least({_Z_SCORE}, {MAX_Z_SCORE}), -{MAX_Z_SCORE}), 0)"
    ),
    "orig_cv": "if(orig_mean_amount > 0, orig_std_amount / orig_mean_amount, 0)",
}
_DERIVED_RECEIVER_FEATURES = {
    "is_high_freq_dest": _indicator_sql(
        f"dest_tx_count > {HIGH_FREQ_RECEIVER_THRESHOLD}"
    )
}

SENDER_FEATURES = (*SENDER_PROFILE_DEFAULTS, *_DERIVED_SENDER_FEATURES)
RECEIVER_FEATURES = (*RECEIVER_PROFILE_DEFAULTS, *_DERIVED_RECEIVER_FEATURES)
ALL_FEATURES = (
    *BALANCE_FEATURES,
    *AMOUNT_FEATURES,
    *TIME_FEATURES,
    *SENDER_FEATURES,
    *RECEIVER_FEATURES,
    *TYPE_FEATURES,
)

# The inputs of every model, in order: all features except week_number and orig_max_amount.
MODEL_FEATURES = (
    *BALANCE_FEATURES,
    *AMOUNT_FEATURES,
    "hour_of_day",
    "day_of_month",
    "is_off_hours",
    "is_weekend",
    "orig_tx_count",
    "orig_mean_amount",
    "orig_std_amount",
    "orig_cv",
    "amount_z_score",
    "orig_total_sent",
    *RECEIVER_FEATURES,
    *TYPE_FEATURES,
)


def with_feature_groups(df: DataFrame, *groups: Mapping[str, str]) -> DataFrame:
    """Append groups of features in one projection, replacing columns of the same names."""
    features = {name: sql for group in groups for name, sql in group.items()}
    return df.drop(*features).selectExpr(
        "*", *(f"{sql} AS {n}" for n, sql in features.items())
    )


def with_row_features(payments: DataFrame) -> DataFrame:
    """Append the row-level features. Supports batch and streaming DataFrames."""
    return with_feature_groups(
        payments, BALANCE_FEATURES, AMOUNT_FEATURES, TIME_FEATURES, TYPE_FEATURES
    )


def build_sender_profiles(payments: DataFrame) -> DataFrame:
    """Aggregate spending statistics per sender."""
    return (
        payments.where("nameorig IS NOT NULL")
        .groupBy("nameorig")
        .agg(
            F.count("amount").alias("orig_tx_count"),
            money.mean("amount").alias("orig_mean_amount"),
            F.coalesce(money.exact_stddev("amount"), F.lit(0.0)).alias(
                "orig_std_amount"
            ),
            F.max("amount").alias("orig_max_amount"),
            money.total("amount").alias("orig_total_sent"),
        )
    )


def build_receiver_profiles(payments: DataFrame) -> DataFrame:
    """Count payments and distinct senders per receiver.

    The distinct count shuffles by (receiver, sender) pair, which reduces skew from hot keys.
    """
    return (
        payments.where("namedest IS NOT NULL")
        .groupBy("namedest")
        .agg(
            F.count_distinct("nameorig").alias("dest_unique_senders"),
            F.count("*").alias("dest_tx_count"),
        )
    )


def with_sender_features(payments: DataFrame, id_column: str = "txn_id") -> DataFrame:
    """Append statistics over all of the sender's payments, including current and later ones."""
    joined = lookup(payments, build_sender_profiles(payments), ["nameorig"], id_column)
    return with_feature_groups(
        joined.fillna({"orig_std_amount": 0.0}), _DERIVED_SENDER_FEATURES
    )


def with_receiver_features(
    payments: DataFrame, id_column: str = "txn_id", history: DataFrame | None = None
) -> DataFrame:
    """Append the receiver's counts. ``history`` holds the same payments but is cheaper to scan."""
    history = payments if history is None else history
    joined = lookup(
        payments,
        build_receiver_profiles(history),
        ["namedest"],
        id_column,
        census=history,
    )
    return with_feature_groups(joined, _DERIVED_RECEIVER_FEATURES)


def with_account_features(payments: DataFrame, id_column: str = "txn_id") -> DataFrame:
    """Append the sender and receiver features. The input is scanned several times."""
    with_senders = with_sender_features(payments, id_column)
    return with_receiver_features(with_senders, id_column, history=payments)


def engineer_features(payments: DataFrame, id_column: str = "txn_id") -> DataFrame:
    """Append all 33 features to cleaned payments.

    Row-level features are added last so that the two account joins do not have to shuffle them.
    """
    features = with_row_features(with_account_features(payments, id_column))
    return features.selectExpr(*payments.columns, *ALL_FEATURES)


def with_stored_account_features(
    payments: DataFrame,
    sender_profiles: DataFrame,
    receiver_profiles: DataFrame,
    id_column: str = "txn_id",
) -> DataFrame:
    """Append account features from precomputed profiles to avoid leaking future data.

    Accounts without a profile get defaults derived from the current payment; ``sender_known`` and
    ``dest_known`` indicate whether a profile was found.
    """
    joined = lookup(payments, sender_profiles, ["nameorig"], id_column)
    joined = lookup(joined, receiver_profiles, ["namedest"], id_column, census=payments)
    return with_joined_profile_features(joined)


def with_joined_profile_features(joined: DataFrame) -> DataFrame:
    """Like :func:`with_stored_account_features`, for payments already joined to both profiles."""
    defaults = {**SENDER_PROFILE_DEFAULTS, **RECEIVER_PROFILE_DEFAULTS}
    filled = joined.selectExpr(
        f"* EXCEPT ({', '.join(defaults)})",
        "orig_tx_count IS NOT NULL AS sender_known",
        "dest_tx_count IS NOT NULL AS dest_known",
        *(
            f"coalesce({name}, {default}) AS {name}"
            for name, default in defaults.items()
        ),
    )
    return with_feature_groups(
        filled, _DERIVED_SENDER_FEATURES, _DERIVED_RECEIVER_FEATURES
    )
