"""Layering detection: funds moved quickly between accounts to conceal their origin."""

from datetime import timedelta
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payweir.functions import money
from payweir.functions.clock import to_micros, time_bucket
from payweir.operators.cleaning import feed_payments, is_in_scope
from payweir.primitives.boxes import range_join_points
from payweir.primitives.graphs import find_reachable_nodes
from payweir.primitives.joins import lookup
from payweir.workspace import materialize

MAX_HOLD_TIME = timedelta(minutes=60)
MIN_PASS_THROUGH_PCT = 90


def get_money_movements(feed: DataFrame) -> DataFrame:
    """Return the feed's transfers and cash-outs, with the columns needed to trace funds."""
    return feed_payments(
        feed, "nameorig", "namedest", "amount", "isfraud", where=is_in_scope()
    )


def find_layering_pairs(
    movements: DataFrame,
    max_hold_time: timedelta = MAX_HOLD_TIME,
    min_pass_through_pct: int = MIN_PASS_THROUGH_PCT,
) -> DataFrame:
    """Pair each incoming payment with every later outgoing payment that forwards most of it.

    The outgoing payment must follow within ``max_hold_time`` and be between
    ``min_pass_through_pct`` and 100 percent of the incoming amount. The join keys are account,
    time bucket and log-scale amount bucket; :func:`range_join_points` subdivides dense buckets.
    """
    if not 0 < min_pass_through_pct <= 100:
        raise ValueError("min_passed_pct must lie in (0, 100]")
    log_bucket_width = max(log(100 / min_pass_through_pct), 0.001)

    def bucketize_amount(column: str) -> Column:
        return F.floor(F.log(column) / log_bucket_width)

    ts_bucket = time_bucket("ts", max_hold_time)
    incoming = (
        movements.where("namedest IS NOT NULL")
        .withColumn(
            "least_passed", money.percentage_rounded_up("amount", min_pass_through_pct)
        )
        .withColumn(
            "band",
            F.explode(
                F.sequence(bucketize_amount("least_passed"), bucketize_amount("amount"))
            ),
        )
        .withColumn("slot", F.explode(F.array(ts_bucket, ts_bucket + 1)))
        .selectExpr(
            "namedest AS account",
            "slot",
            "band",
            "payment_id AS box_id",
            "unix_micros(ts) + 1 AS at_from",
            f"unix_micros(ts) + {to_micros(max_hold_time)} AS at_to",
            "least_passed AS amount_from",
            "amount AS amount_to",
        )
    )
    outgoing = movements.where("nameorig IS NOT NULL").select(
        F.col("nameorig").alias("account"),
        ts_bucket.alias("slot"),
        bucketize_amount("amount").alias("band"),
        F.col("payment_id").alias("point_id"),
        F.unix_micros("ts").alias("at"),
        "amount",
    )
    pairs = range_join_points(
        incoming, outgoing, ["account", "slot", "band"], ["at", "amount"]
    )
    return pairs.selectExpr(
        "box_id AS in_payment_id",
        "point_id AS out_payment_id",
        "account",
        "amount_to AS in_amount",
        "amount AS out_amount",
        "(at - at_from + 1) / 1e6 AS held_seconds",
    )


def trace_fraud_funds(
    movements: DataFrame,
    max_hold_time: timedelta = MAX_HOLD_TIME,
    min_pass_through_pct: int = MIN_PASS_THROUGH_PCT,
) -> DataFrame:
    """Find every payment reachable from a known fraud through layering pairs, at any depth.

    ``hops`` is the shortest path length, and ``is_terminal`` flags payments with no outgoing edge.
    """
    pairs = find_layering_pairs(movements, max_hold_time, min_pass_through_pct)
    edges = materialize(pairs.selectExpr("in_payment_id AS a", "out_payment_id AS b"))
    fraud_sources = movements.where("isfraud = 1").selectExpr("payment_id AS source")
    forwarded_payments = edges.selectExpr(
        "a AS payment_id", "true AS is_passed_on"
    ).distinct()
    nodes = movements.join(forwarded_payments, "payment_id", "left").selectExpr(
        "payment_id", "namedest", "amount", "ts", "is_passed_on IS NULL AS is_terminal"
    )
    reachable = find_reachable_nodes(fraud_sources, edges).toDF(
        "source_payment_id", "payment_id", "hops"
    )
    return lookup(reachable, nodes, ["payment_id"], spread_by="source_payment_id")
