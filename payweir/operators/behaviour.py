"""Account behaviour signals from the raw payment feed: velocity, amounts, devices and locations.

These operators avoid window functions over all of a sender's payments because of data skew: a
single sender may account for a large share of the feed.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payweir.functions import money
from payweir.functions.clock import to_micros, time_bucket, utc_hour
from payweir.operators.cleaning import feed_payments, is_in_scope, is_valid_message
from payweir.primitives.joins import lookup, semi_join
from payweir.primitives.ordered import with_running_aggregates
from payweir.workspace import run_concurrently, materialize

VELOCITY_WINDOW = timedelta(minutes=10)
VELOCITY_LIMIT = 3

BEHAVIOUR_FEATURES = (
    "log_amount",
    "hour_of_day",
    "prior_count",
    "gap_seconds",
    "amount_ratio",
    "recent_count",
    "device_changed",
    "place_changed",
    "is_new_pair",
)

HAS_SENDER = "nameorig IS NOT NULL"
_EVENT_TIME_ORDER = ["ts", "payment_id"]


def detect_velocity_breaches(
    feed: DataFrame,
    max_payments: int = VELOCITY_LIMIT,
    span: timedelta = VELOCITY_WINDOW,
) -> DataFrame:
    """Return the :func:`recent_activity` rows where the sender exceeds ``max_payments``."""
    activity = recent_activity(
        _filter_breach_candidates(feed, max_payments, span), span
    )
    return activity.where(F.col("recent_count") > max_payments)


def recent_activity(feed: DataFrame, span: timedelta = VELOCITY_WINDOW) -> DataFrame:
    """For each payment, count and sum its sender's payments over a trailing window of ``span``.

    Both window bounds are inclusive. With time buckets of length ``span``, each window covers a
    prefix of one bucket and a suffix of the previous one. Forward and backward running totals per
    bucket give both parts in linear time, whereas a sliding frame would be quadratic. Totals are
    never subtracted, so a very large amount cannot cause precision loss in later windows.
    """
    payments = feed_payments(feed, "nameorig", "amount", where=HAS_SENDER)
    scan_events = payments.withColumn("own_slot", time_bucket("ts", span)).selectExpr(
        *payments.columns,
        f"""stack(4,
            own_slot, true, unix_micros(ts), false,
            own_slot, true, unix_micros(ts), true,
            own_slot, false, -unix_micros(ts), false,
            own_slot - 1, false, {to_micros(span)} - unix_micros(ts), true
        ) AS (slot, forwards, at, only_reads)""",
    )
    is_update = ~F.col("only_reads")
    running_totals = with_running_aggregates(
        scan_events,
        group=["nameorig", "slot", "forwards"],
        order=["at", "only_reads", "payment_id"],
        sums={
            "passed": is_update.cast("int"),
            "cents": F.when(is_update, money.to_cents("amount")),
        },
    )
    return (
        running_totals.where("only_reads")
        .groupBy("payment_id", "nameorig", "ts")
        .agg(
            F.sum("passed").alias("recent_count"),
            F.expr("sum(cents) / 100 AS recent_amount"),
        )
    )


def _filter_breach_candidates(
    feed: DataFrame, max_payments: int, span: timedelta
) -> DataFrame:
    """Prefilter to messages that could be part of a velocity breach; most senders have none.

    Any window falls within two adjacent time buckets of length ``span``. A breach can only occur
    in bucket pairs whose combined count exceeds the limit, so all messages in those pairs are kept.
    """
    messages = (
        feed.where(is_valid_message())
        .where(HAS_SENDER)
        .select(
            "payment_id",
            "ts",
            "nameorig",
            "amount",
            time_bucket("ts", span).alias("slot"),
        )
    )
    candidate_buckets = (
        messages.selectExpr("nameorig", "explode(array(slot - 1, slot)) AS first_slot")
        .groupBy("nameorig", "first_slot")
        .count()
        .where(F.col("count") > max_payments)
        .selectExpr("nameorig", "explode(array(first_slot, first_slot + 1)) AS slot")
        .distinct()
    )
    return semi_join(messages, candidate_buckets, spread_by="payment_id")


def detect_micro_payment_bursts(
    feed: DataFrame,
    max_amount: float = 100,
    max_gap: timedelta = VELOCITY_WINDOW,
    max_payments: int = VELOCITY_LIMIT,
) -> DataFrame:
    """Sessionise each sender's micro-payments and return sessions with more than ``max_payments``.

    Payments in the same time bucket of length ``max_gap`` always share a session. Sessionisation
    therefore needs only one row per sender and bucket, bounded by the time range at any volume.
    """
    is_micro_payment = F.expr(HAS_SENDER) & (F.col("amount") <= max_amount)
    payments = materialize(
        feed_payments(
            feed, "nameorig", "namedest", "amount", where=is_micro_payment
        ).withColumn("slot", time_bucket("ts", max_gap))
    )
    buckets = payments.groupBy("nameorig", "slot").agg(
        F.min("ts").alias("opens"),
        F.max("ts").alias("closes"),
        F.count("*").alias("size"),
    )
    sender_window = Window.partitionBy("nameorig").orderBy("slot")
    gap_micros = F.unix_micros("opens") - F.unix_micros(
        F.lag("closes").over(sender_window)
    )
    burst_buckets = (
        buckets.withColumn(
            "starts",
            F.when(gap_micros <= to_micros(max_gap), None).otherwise(F.col("opens")),
        )
        .withColumn("first_ts", F.max("starts").over(sender_window))
        .withColumn(
            "run_size", F.sum("size").over(Window.partitionBy("nameorig", "first_ts"))
        )
        .where(F.col("run_size") > max_payments)
        .select("nameorig", "slot", "first_ts")
    )
    return (
        lookup(payments, burst_buckets, ["nameorig", "slot"], spread_by="payment_id")
        .where("first_ts IS NOT NULL")
        .groupBy("nameorig", "first_ts")
        .agg(
            F.max("ts").alias("last_ts"),
            F.count("*").alias("payment_count"),
            money.total("amount").alias("total_amount"),
            F.count_distinct("namedest").alias("receiver_count"),
        )
    )


def sender_history_signals(feed: DataFrame, spike_deviations: float = 3) -> DataFrame:
    """Compare each payment's timing and amount with its sender's earlier payments only.

    The standard deviation is computed on offsets from the sender's first amount. This keeps it
    numerically stable at any magnitude, and exactly 0 when all amounts are equal.
    """
    payments = materialize(feed_payments(feed, "nameorig", "amount", where=HAS_SENDER))
    first_amounts = payments.groupBy("nameorig").agg(
        F.min_by("amount", F.struct(*_EVENT_TIME_ORDER)).alias("first_amount")
    )
    offset = money.to_cents(F.col("amount") - F.col("first_amount"))
    history = with_running_aggregates(
        lookup(payments, first_amounts, ["nameorig"], spread_by="payment_id"),
        group=["nameorig"],
        order=_EVENT_TIME_ORDER,
        sums={
            "prior_count": F.lit(1),
            "prior_cents": money.to_cents("amount"),
            "offsets": offset,
            "squares": offset * offset,
        },
        latest={"previous_ts": F.col("ts")},
    )
    variance = (
        "greatest(squares - offsets * offsets / prior_count, 0) / (prior_count - 1)"
    )
    spike_threshold = f"round(prior_mean + {spike_deviations} * prior_std, 2)"
    return history.selectExpr(
        "payment_id",
        "nameorig",
        "prior_count",
        "(unix_micros(ts) - unix_micros(previous_ts)) / 1e6 AS gap_seconds",
        "try_divide(prior_cents, 100 * prior_count) AS prior_mean",
        f"if(prior_count > 1, sqrt({variance}) / 100, null) AS prior_std",
        "try_divide(amount, prior_mean) AS amount_ratio",
        f"coalesce(prior_std > 0 AND amount > {spike_threshold}, false) AS is_spike",
    )


def _normalise_text(column: str) -> Column:
    """Trim and lowercase a string column, converting empty strings to null."""
    return F.nullif(F.lower(F.trim(column)), F.lit(""))


def device_location_changes(feed: DataFrame) -> DataFrame:
    """Flag changes from a sender's last known device or location, and new device-location pairs."""
    normalised = feed.withColumns(
        {"device": _normalise_text("device_info"), "town": _normalise_text("place")}
    )
    payments = materialize(
        feed_payments(normalised, "nameorig", "device", "town", where=HAS_SENDER)
    )
    first_uses = (
        payments.dropna(subset=["device", "town"])
        .groupBy("nameorig", "device", "town")
        .agg(F.min_by("payment_id", F.struct(*_EVENT_TIME_ORDER)).alias("payment_id"))
        .selectExpr("payment_id", "true AS is_first_use")
    )
    history = with_running_aggregates(
        payments,
        group=["nameorig"],
        order=_EVENT_TIME_ORDER,
        latest={"last_device": F.col("device"), "last_town": F.col("town")},
    )
    changes = history.selectExpr(
        "payment_id",
        "nameorig",
        "ts",
        "coalesce(device != last_device, false) AS device_changed",
        "coalesce(town != last_town, false) AS place_changed",
    )
    return changes.join(first_uses, "payment_id", "left").selectExpr(
        *changes.columns, "is_first_use IS NOT NULL AS is_new_pair"
    )


def compute_behaviour_features(feed: DataFrame) -> DataFrame:
    """Compute point-in-time features for transfers and cash-outs from the sender's payments of all types."""
    is_eligible = is_in_scope() & F.expr(HAS_SENDER)
    payments = feed_payments(feed, "amount", "isfraud", where=is_eligible).withColumns(
        {"log_amount": F.log1p("amount"), "hour_of_day": utc_hour("ts")}
    )
    operators = (sender_history_signals, recent_activity, device_location_changes)
    steps = {operator: partial(operator, feed) for operator in operators}
    for signals in run_concurrently(feed.sparkSession, steps).values():
        payments = payments.join(signals.drop("nameorig", "ts"), "payment_id")
    return payments.select("payment_id", "ts", *BEHAVIOUR_FEATURES, "isfraud")


def summarise_party_activity(feed: DataFrame) -> DataFrame:
    """Aggregate totals, counterparty count and active period by account and role (sender or receiver)."""
    payment_legs = feed_payments(feed, "nameorig", "namedest", "amount").selectExpr(
        "ts",
        "amount",
        """stack(2,
            'sender', nameorig, namedest,
            'receiver', namedest, nameorig
        ) AS (party_role, account, counterparty)""",
    )
    return (
        payment_legs.where("account IS NOT NULL")
        .groupBy("party_role", "account")
        .agg(
            F.count("*").alias("payment_count"),
            money.total("amount").alias("total_amount"),
            money.mean("amount").alias("mean_amount"),
            F.count_distinct("counterparty").alias("counterparty_count"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
