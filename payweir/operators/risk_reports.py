"""Reports on risk-scored payments, covering fraud capture and review burden.

Reports that sort payments take ``order_cols``: the columns that define chronological order, ending
with a unique ID. The default is for the live feed; pass ``("step", "txn_id")`` for the ledger.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payweir.functions import money
from payweir.functions.clock import utc_date, format_utc_timestamp
from payweir.functions.numeric import percent_or_zero, percent_or_null, ratio_or_zero
from payweir.operators.mules import mule_profiles
from payweir.operators.risk import HIGH_RISK_THRESHOLD, RECOMMENDED_ACTIONS
from payweir.operators.rules import DEFAULT_RULES, Rule
from payweir.primitives.histograms import density_histogram
from payweir.primitives.joins import lookup
from payweir.primitives.ordered import rank_top_n, with_running_aggregates
from payweir.sources.schemas import MOVEMENT_COLUMNS
from payweir.sources.tables import create_local_dataframe

FEED_ARRIVAL_ORDER = ("ts", "payment_id")

# SQL filter for each view of the live feed panel.
FEED_VIEW_FILTERS = {
    "all": "true",
    "fraud": "isfraud = 1",
    "high": f"risk_score >= {HIGH_RISK_THRESHOLD}",
    "p2p": "category = 'P2P'",
}

# Maps each feed export column to its header in the exported file.
EXPORT_HEADERS = {
    "payment_id": "Transaction ID",
    "amount_inr": "Amount (INR)",
    "category": "Category",
    "bank_name": "Bank",
    "paid_at": "Timestamp",
    "risk_score": "Risk Score",
    "fraud_flag": "Fraud Flag",
}


def _payment_count_aggs() -> list[Column]:
    return [
        F.count("*").alias("payment_count"),
        F.expr("count_if(isfraud = 1) AS fraud_count"),
    ]


def format_risk_factors(risk_factors: Column | str) -> Column:
    """Format risk factors as a semicolon-separated string, or "N/A" if there are none."""
    return F.when(F.size(risk_factors) > 0, F.array_join(risk_factors, "; ")).otherwise(
        "N/A"
    )


def summarise_risk_levels(scored_df: DataFrame) -> DataFrame:
    """Return counts, fraud rate and mean contributions per risk level, including empty levels."""
    levels_df = create_local_dataframe(
        scored_df.sparkSession,
        [(level,) for level in RECOMMENDED_ACTIONS],
        "risk_level string",
    )
    level_stats_df = scored_df.groupBy("risk_level").agg(
        *_payment_count_aggs(),
        money.mean("ml_contribution").alias("mean_ml"),
        money.mean("anomaly_contribution").alias("mean_anomaly"),
        F.avg("rule_contribution").alias("mean_rule"),
    )
    global_window = Window.partitionBy()
    return (
        levels_df.join(level_stats_df, "risk_level", "left")
        .fillna(0, ["payment_count", "fraud_count"])
        .select(
            "risk_level",
            "payment_count",
            percent_or_zero(
                "payment_count", F.sum("payment_count").over(global_window)
            ).alias("share_pct"),
            "fraud_count",
            percent_or_null("fraud_count", "payment_count").alias("fraud_pct"),
            "mean_ml",
            "mean_anomaly",
            "mean_rule",
        )
    )


def summarise_hourly_risk(scored_df: DataFrame) -> DataFrame:
    return scored_df.groupBy("hour_of_day").agg(
        *_payment_count_aggs(), money.mean("risk_score").alias("mean_risk")
    )


def compute_risk_histogram(scored_df: DataFrame, bins: int = 50) -> DataFrame:
    """Compute a density histogram of risk scores from 0 to 100 for each class."""
    return density_histogram(
        scored_df, "risk_score", ["isfraud"], bins, (0, 100), "payment_count"
    )


def get_earliest_alerts(
    scored_df: DataFrame, limit: int = 5, order_cols: Sequence[str] = FEED_ARRIVAL_ORDER
) -> DataFrame:
    """Return the earliest flagged payments with their first three risk factors and outcome."""
    return rank_top_n(
        scored_df.where("is_flagged"), order_cols, limit, "alert_no"
    ).select(
        order_cols[-1],
        "alert_no",
        *order_cols[:-1],
        "risk_score",
        "ml_fraud_prob",
        "ml_contribution",
        "anomaly_contribution",
        "rule_contribution",
        format_risk_factors(F.slice("risk_factors", 1, 3)).alias("top_reasons"),
        F.expr("if(isfraud = 1, 'CONFIRMED FRAUD', 'False Positive') AS outcome"),
    )


def get_highest_risk_payments(
    scored_df: DataFrame,
    limit: int = 12,
    order_cols: Sequence[str] = FEED_ARRIVAL_ORDER,
) -> DataFrame:
    """Return the payments with the highest risk scores, breaking ties by earliest arrival."""
    return rank_top_n(
        scored_df, [F.desc("risk_score"), *order_cols], limit, "risk_rank"
    ).select(
        order_cols[-1],
        "risk_rank",
        *order_cols[:-1],
        "amount",
        "risk_score",
        "risk_level",
        "isfraud",
    )


def compute_capture_curve(
    scored_df: DataFrame, order_cols: Sequence[str] = FEED_ARRIVAL_ORDER
) -> DataFrame:
    """Compute the cumulative share of fraud captured when reviewing in descending risk order."""
    cumulative_df = with_running_aggregates(
        scored_df.select(*order_cols, "risk_score", "isfraud"),
        group=[],
        order=[F.desc("risk_score"), *order_cols],
        sums={"reviewed_before": F.lit(1), "caught_before": F.col("isfraud")},
        totals={"payments": F.lit(1), "frauds": F.col("isfraud")},
    )
    return cumulative_df.selectExpr(
        order_cols[-1],
        "reviewed_before + 1 AS review_rank",
        "risk_score",
        "caught_before + isfraud AS frauds_caught",
        "review_rank / payments AS reviewed_share",
        "frauds_caught / greatest(frauds, 1) AS caught_share",
    )


def compute_capture_rate(curve_df: DataFrame, num_quantiles: int = 10) -> DataFrame:
    """Return the percentage of fraud in a capture curve's first ``n // num_quantiles + 1`` rows."""
    cutoff_rank = curve_df.count() // num_quantiles + 1
    return curve_df.where(F.col("review_rank") == cutoff_rank).agg(
        F.expr("coalesce(100 * max(caught_share), 0) AS capture_pct")
    )


def summarise_effectiveness(scored_df: DataFrame) -> DataFrame:
    """Summarise review burden, precision and fraud capture at the HIGH risk level in one row."""
    counts_df = scored_df.agg(
        *_payment_count_aggs(),
        F.count_if("is_flagged").alias("high_count"),
        F.expr("count_if(is_flagged AND isfraud = 1) AS caught"),
    )
    return counts_df.select(
        "payment_count",
        "fraud_count",
        "high_count",
        percent_or_zero("high_count", "payment_count").alias("review_burden_pct"),
        ratio_or_zero("caught", "high_count").alias("high_precision"),
        percent_or_zero("caught", "fraud_count").alias("fraud_capture_pct"),
    )


def sweep_thresholds(scored_df: DataFrame) -> DataFrame:
    """Compute fraud capture and review burden at every integer threshold from 0 to 100.

    Payments are pre-aggregated by floored score, so the window functions process only 101 rows.
    """
    score_counts_df = scored_df.groupBy(
        F.expr("int(floor(risk_score)) AS threshold")
    ).agg(*_payment_count_aggs())
    thresholds_df = create_local_dataframe(
        scored_df.sparkSession, zip(range(101)), "threshold int"
    )
    cumulative_df = (
        thresholds_df.join(score_counts_df, "threshold", "left")
        .fillna(0)
        .selectExpr(
            "threshold",
            "sum(payment_count) OVER (ORDER BY threshold DESC) AS flagged_count",
            "sum(fraud_count) OVER (ORDER BY threshold DESC) AS caught_count",
            "sum(payment_count) OVER () AS payments",
            "sum(fraud_count) OVER () AS frauds",
        )
    )
    false_positives = F.expr("flagged_count - caught_count")
    legitimate_count = F.expr("payments - frauds")
    return cumulative_df.select(
        "threshold",
        "flagged_count",
        "caught_count",
        ratio_or_zero("caught_count", "flagged_count").alias("precision"),
        percent_or_zero("caught_count", "frauds").alias("fraud_capture_pct"),
        percent_or_zero("flagged_count", "payments").alias("review_burden_pct"),
        percent_or_zero(false_positives, legitimate_count).alias("false_positive_pct"),
    )


def build_flagged_drilldown(scored_df: DataFrame) -> DataFrame:
    """Return one row per flagged feed payment and risk factor, with the receiver's mule profile."""
    profile_cols = ["num_senders", "num_transactions", "total_received", "mule_score"]
    profiles_df = mule_profiles(scored_df.select(*MOVEMENT_COLUMNS, "isfraud"))
    detail_cols = ["ts", "nameorig", "namedest", "amount", "risk_score"]
    flagged_df = scored_df.where("is_flagged").select(
        "payment_id", "risk_factors", *detail_cols
    )
    return (
        lookup(
            flagged_df,
            profiles_df.select("namedest", *profile_cols),
            ["namedest"],
            "payment_id",
        )
        .selectExpr("*", "posexplode_outer(risk_factors) AS (position, reason)")
        .selectExpr(
            "payment_id",
            "coalesce(position + 1, 0) AS reason_no",
            "reason",
            *detail_cols,
            *profile_cols,
        )
    )


def compute_signal_breakdown(
    scored_df: DataFrame, escalated_df: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Compute the daily mean risk score and the strength of each risk signal, from 0 to 100.

    A rule family's signal is its mean points scored as a percentage of its maximum points. The
    velocity signal is the percentage of payments whose ``payment_id`` is in ``escalated_df``.
    """

    def build_signal_agg(family: str) -> Column:
        family_rules = [rule for rule in rules if rule.family == family]
        fired_points = sum(
            (F.count_if(rule.fires()) * rule.points for rule in family_rules), F.lit(0)
        )
        max_points = F.count("*") * sum(rule.points for rule in family_rules)
        return percent_or_zero(fired_points, max_points).alias(f"{family}_signal")

    velocity_flags_df = escalated_df.selectExpr("payment_id", "true AS is_too_fast")
    return (
        scored_df.join(velocity_flags_df, "payment_id", "left")
        .groupBy(utc_date("ts").alias("event_date"))
        .agg(
            F.count("*").alias("payment_count"),
            money.mean("risk_score").alias("mean_risk"),
            build_signal_agg("balance"),
            percent_or_zero(F.count("is_too_fast"), F.count("*")).alias(
                "velocity_signal"
            ),
            build_signal_agg("amount"),
            build_signal_agg("network"),
            build_signal_agg("time"),
        )
    )


def build_recent_feed_views(
    scored_df: DataFrame, feed_limit: int = 80, view_limit: int = 16
) -> DataFrame:
    """Rank the latest ``feed_limit`` payments per view, keeping each view's newest ``view_limit``."""
    display_cols = [
        "payment_id",
        "ts",
        "amount",
        "category",
        "bank_id",
        "risk_score",
        "risk_level",
    ]
    latest_df = (
        scored_df.select(*display_cols, "isfraud")
        .orderBy(*map(F.desc, FEED_ARRIVAL_ORDER))
        .limit(feed_limit)
    )
    views_sql = ", ".join(
        f"if({condition}, '{name}', null)"
        for name, condition in FEED_VIEW_FILTERS.items()
    )
    recency_window = Window.partitionBy("view_name").orderBy(
        *map(F.desc, FEED_ARRIVAL_ORDER)
    )
    return (
        latest_df.withColumn(
            "view_name", F.expr(f"explode(array_compact(array({views_sql})))")
        )
        .select(
            "view_name",
            F.row_number().over(recency_window).alias("row_no"),
            *latest_df.columns,
        )
        .where(F.col("row_no") <= view_limit)
    )


def build_feed_export(scored_df: DataFrame, banks: DataFrame) -> DataFrame:
    """Format the scored feed for dashboard export, rounding amounts and scores to integers."""
    return scored_df.join(banks, "bank_id", "left").select(
        "payment_id",
        F.round("amount").cast("bigint").alias("amount_inr"),
        F.expr("nullif(category, '') AS category"),
        "bank_name",
        format_utc_timestamp("ts").alias("paid_at"),
        F.round("risk_score").cast("int").alias("risk_score"),
        F.expr("if(isfraud = 1, 'FRAUD', 'CLEAN') AS fraud_flag"),
    )
