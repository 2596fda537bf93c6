"""Operations dashboard metrics: traffic, success rates, service health and bank uptime.

Aggregations over the raw feed or probes are rollups, so one definition serves both batch and
streaming. Panels that need a second step, such as a share of a total, take a rollup's result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payweir.functions import money
from payweir.functions.clock import utc_date, utc_hour
from payweir.functions.numeric import percent_or_zero, percent_or_null
from payweir.operators.rollups import Rollup, Selection, TimeWindows
from payweir.primitives.ordered import rank_top_n
from payweir.sources.tables import create_local_dataframe

NETWORK_CAPACITY_PER_SECOND = 5000
CATEGORIES = ("P2P", "Merchant", "Retail", "Utility", "Govt")
OTHER_CATEGORY = "Others"
STATUS_COUNT_COLUMNS = {
    "SUCCESS": "success_count",
    "FAILED": "failed_count",
    "PENDING": "pending_count",
}

# Maps each component kind to its latency thresholds in milliseconds and the grades they separate.
HEALTH_GRADES = {
    "service": ((40, 80), ("Healthy", "Degraded", "Down")),
    "node": ((30, 80), ("green", "amber", "red")),
}


def throughput_rollup(capacity: int = NETWORK_CAPACITY_PER_SECOND) -> Rollup:
    """Build a per-minute rollup of mean and peak payments per second, and peak utilisation."""
    return Rollup(
        Selection.payments(),
        keys=[],
        windows=TimeWindows("1 minute", resolution="1 second"),
        report=[
            "window_start",
            "size AS payment_count",
            "size / 60 AS mean_tps",
            "peak AS peak_tps",
            f"least(100, 100 * peak / {capacity}) AS capacity_pct",
            """CASE WHEN capacity_pct > 80 THEN 'red'
                    WHEN capacity_pct > 60 THEN 'amber'
                    ELSE 'green' END AS load_band""",
        ],
        result_key=["window_start"],
    )


def hourly_traffic_rollup(categories: Sequence[str] = CATEGORIES) -> Rollup:
    """Build a rollup of status counts and volume per hour and category, shared by four panels."""
    is_known_category = F.col("category").isin(*categories)
    category = F.when(is_known_category, F.col("category")).otherwise(OTHER_CATEGORY)
    status_counts = {
        name: f"count_if(pay_status = '{status}')"
        for status, name in STATUS_COUNT_COLUMNS.items()
    }
    return Rollup(
        Selection.payments("amount", "category", "pay_status"),
        keys=["category"],
        windows=TimeWindows("1 hour"),
        prepare=lambda payments: payments.withColumn("category", category),
        measures={**status_counts, "cents": F.sum(money.to_cents("amount"))},
        report=[
            "window_start AS hour_start",
            "category",
            "size AS payment_count",
            *status_counts,
            "cents / 100 AS total_amount",
        ],
        result_key=["hour_start", "category"],
    )


def status_by_hour_of_day(traffic: DataFrame) -> DataFrame:
    """Count payments by status for each of the 24 hours of the day."""
    hourly_counts = traffic.groupBy(utc_hour("hour_start").alias("hour_of_day")).agg(
        *(F.sum(name).alias(name) for name in STATUS_COUNT_COLUMNS.values()),
        F.expr(
            f"sum(payment_count - {' - '.join(STATUS_COUNT_COLUMNS.values())}) AS other_count"
        ),
    )
    hours = create_local_dataframe(
        traffic.sparkSession, zip(range(24)), "hour_of_day int"
    )
    return hours.join(hourly_counts, "hour_of_day", "left").fillna(0)


def daily_success_rate(traffic: DataFrame, baseline_days: int = 30) -> DataFrame:
    """Compare each day's success rate with the pooled rate of the preceding calendar days.

    Daily counts are exploded over the next ``baseline_days`` days to avoid an unpartitioned window.
    """
    daily_counts = traffic.groupBy(utc_date("hour_start").alias("day")).agg(
        F.sum("payment_count").alias("payments"),
        F.sum("success_count").alias("successes"),
    )
    baseline = percent_or_null(
        F.expr("sum(successes) FILTER (WHERE age > 0)"),
        F.expr("sum(payments) FILTER (WHERE age > 0)"),
    )
    return (
        daily_counts.withColumn("age", F.expr(f"explode(sequence(0, {baseline_days}))"))
        .groupBy(F.date_add("day", "age").alias("event_date"))
        .agg(
            F.expr("sum(payments) FILTER (WHERE age = 0) AS payment_count"),
            F.expr("sum(successes) FILTER (WHERE age = 0) AS success_count"),
            baseline.alias("baseline_pct"),
        )
        .where("payment_count > 0")
        .withColumn("success_pct", percent_or_zero("success_count", "payment_count"))
        .selectExpr(
            "* EXCEPT (baseline_pct)",
            "baseline_pct",
            "success_pct - baseline_pct AS change_points",
        )
    )


def monthly_volume(traffic: DataFrame) -> DataFrame:
    """Compute monthly volume and its year-over-year growth."""
    monthly_totals = traffic.groupBy(
        F.trunc(utc_date("hour_start"), "month").alias("month_start")
    ).agg(
        F.sum("payment_count").alias("payment_count"),
        money.total("total_amount").alias("total_amount"),
    )
    month_window = Window.partitionBy(F.month("month_start")).orderBy(
        F.year("month_start")
    )
    prior_year_window = month_window.rangeBetween(-1, -1)
    growth = percent_or_null(
        F.expr("total_amount - prior_year_amount"), "prior_year_amount"
    )
    with_prior_year = monthly_totals.withColumn(
        "prior_year_amount", F.max("total_amount").over(prior_year_window)
    )
    return with_prior_year.withColumn("growth_pct", growth)


def category_share(
    traffic: DataFrame, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Compute each category's percentage of all payments, rounded to one decimal place."""
    category_names = [*categories, OTHER_CATEGORY]
    all_categories = create_local_dataframe(
        traffic.sparkSession, zip(category_names), "category string"
    )
    counts = traffic.groupBy("category").agg(
        F.sum("payment_count").alias("payment_count")
    )
    global_window = Window.partitionBy()
    share = percent_or_zero("payment_count", F.sum("payment_count").over(global_window))
    filled = all_categories.join(counts, "category", "left").fillna(0)
    return filled.withColumn("share_pct", F.round(share, 1))


def account_payment_count_rollup() -> Rollup:
    """Build a rollup counting payments sent or received per account; self-payments count once."""
    parties = "explode(array(nameorig, nullif(namedest, nameorig))) AS account"
    return Rollup(
        Selection.payments("nameorig", "namedest"),
        keys=["account"],
        prepare=lambda payments: payments.selectExpr(parties).where(
            "account IS NOT NULL"
        ),
        report=["account", "size AS payment_count"],
        result_key=["account"],
    )


def rank_accounts_by_payment_count(counts: DataFrame, top_n: int = 7) -> DataFrame:
    """Rank the top accounts by payment count, giving each count as a percentage of the highest."""
    top_accounts = rank_top_n(
        counts, [F.desc("payment_count"), "account"], top_n, "account_rank"
    )
    leader_pct = percent_or_zero(
        "payment_count", F.max("payment_count").over(Window.partitionBy())
    )
    return top_accounts.select(
        "account", "account_rank", "payment_count", leader_pct.alias("leader_pct")
    )


def approx_sender_count_rollup(sketch_bits: int = 14) -> Rollup:
    """Build a rollup of each receiver's payment count and HyperLogLog distinct sender estimate.

    A sketch starts sparse and never exceeds ``2 ** sketch_bits`` registers, regardless of sender
    cardinality. The default has a standard error of 0.8%.
    """
    # Hash names first because the sketch ignores empty strings.
    sketch = f"hll_sketch_agg(nvl2(nameorig, xxhash64(nameorig), null), {sketch_bits})"
    estimate = "least(hll_sketch_estimate(senders), with_sender) AS sender_estimate"
    return Rollup(
        Selection.payments("nameorig", "namedest", where="namedest IS NOT NULL"),
        keys=["namedest"],
        measures={"senders": sketch, "with_sender": "count(nameorig)"},
        merged_by={"senders": F.hll_union_agg},
        report=["namedest", "size AS payment_count", estimate],
        result_key=["namedest"],
    )


def with_high_risk_flag(payments: DataFrame, scores: DataFrame) -> DataFrame:
    """Append ``is_flagged`` from stored risk scores; a payment without a score is not flagged."""
    flagged = scores.where("is_flagged").select("payment_id", "is_flagged")
    return payments.join(flagged, "payment_id", "left").fillna({"is_flagged": False})


def build_daily_fraud_report(payments: DataFrame) -> DataFrame:
    """Aggregate :func:`with_high_risk_flag` output into daily payment, fraud and flagged totals."""
    return payments.groupBy(utc_date("ts").alias("event_date")).agg(
        F.count("*").alias("payment_count"),
        money.total("amount").alias("total_amount"),
        F.expr("count_if(isfraud = 1) AS fraud_count"),
        money.total(F.expr("if(isfraud = 1, amount, null)")).alias("fraud_amount"),
        F.count_if("is_flagged").alias("flagged_count"),
    )


def component_health_rollup(window: str = "5 minutes") -> Rollup:
    """Build a rollup that grades every service and node by its mean latency in each window."""
    is_valid_probe = F.col("kind").isin(*HEALTH_GRADES) & F.expr(
        "component IS NOT NULL AND latency_ms IS NOT NULL"
    )
    grade_cases = " ".join(
        f"WHEN '{kind}' THEN array{grades}"
        f"[int(mean_latency_ms >= {warning_ms}) + int(mean_latency_ms >= {critical_ms})]"
        for kind, ((warning_ms, critical_ms), grades) in HEALTH_GRADES.items()
    )
    key = ["kind", "component", "window_start"]
    return Rollup(
        Selection.probes("kind", "component", "latency_ms", where=is_valid_probe),
        keys=["kind", "component"],
        windows=TimeWindows(window),
        measures={"total_ms": "sum(latency_ms)"},
        report=[
            *key,
            "size AS probe_count",
            "total_ms / size AS mean_latency_ms",
            f"CASE kind {grade_cases} END AS health",
        ],
        result_key=key,
    )


def bank_probe_count_rollup() -> Rollup:
    """Build a rollup of completed and passed health checks per bank, even without timing data."""
    is_completed_bank_probe = F.expr(
        "kind = 'bank' AND bank_id IS NOT NULL AND ok IS NOT NULL"
    )
    return Rollup(
        Selection(
            "probes", ["probe_id", "ts", "bank_id", "ok"], is_completed_bank_probe
        ),
        keys=["bank_id"],
        measures={"ok_count": "count_if(ok)"},
        report=["bank_id", "size AS probe_count", "ok_count"],
        result_key=["bank_id"],
    )


def bank_uptime(counts: DataFrame, banks: DataFrame) -> DataFrame:
    """Compute each bank's uptime: green from 99.9%, amber from 99.5%, using integer comparisons."""
    return (
        banks.join(counts, "bank_id", "left")
        .fillna(0, ["probe_count", "ok_count"])
        .withColumn("uptime_pct", percent_or_null("ok_count", "probe_count"))
        .selectExpr(
            "*",
            """CASE WHEN probe_count = 0 THEN null
                    WHEN 1000 * ok_count >= 999 * probe_count THEN 'green'
                    WHEN 1000 * ok_count >= 995 * probe_count THEN 'amber'
                    ELSE 'red' END AS uptime_band""",
        )
    )
