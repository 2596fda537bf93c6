"""Streaming velocity check on the payment feed."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payweir.functions.clock import time_bucket
from payweir.operators.behaviour import (
    HAS_SENDER,
    VELOCITY_LIMIT,
    VELOCITY_WINDOW,
    detect_velocity_breaches,
)
from payweir.operators.cleaning import feed_payments
from payweir.primitives.extents import build_range_predicate
from payweir.primitives.joins import semi_join
from payweir.sources.batch_tables import KeyedTable
from payweir.streaming.job import StreamJob
from payweir.workspace import materialize

SLOTS_PER_PARTITION = 1024

_HISTORY_SCHEMA = "payment_id bigint, ts timestamp, nameorig string, amount double, slot bigint, period bigint"
_ESCALATION_SCHEMA = "payment_id bigint, nameorig string, ts timestamp, recent_count bigint, recent_amount double"


def escalate_velocity_breaches(
    job: StreamJob,
    max_payments: int = VELOCITY_LIMIT,
    window_duration: timedelta = VELOCITY_WINDOW,
) -> KeyedTable:
    """Maintain a table of payments that exceed the per-sender limit within the velocity window.

    A late-arriving payment can push previously evaluated payments over the limit. History is
    bucketed into time slots of ``window_duration``, and each micro-batch re-evaluates only its
    senders' affected slots: the slot containing each payment and the following one.
    """
    history_table = job.partitioned_table(
        "sender_history", "period", "payment_id", _HISTORY_SCHEMA, "ts"
    )
    escalation_table = KeyedTable(
        job.spark, job.path("escalated_payments"), ["payment_id"], _ESCALATION_SCHEMA
    )
    slot = time_bucket("ts", window_duration)
    period = F.floor(F.col("slot") / SLOTS_PER_PARTITION)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        payments_df = feed_payments(batch_df, "nameorig", "amount", where=HAS_SENDER)
        incoming_df = materialize(
            payments_df.withColumn("slot", slot).withColumn("period", period)
        )
        history_table.insert_new(batch_id, incoming_df)
        # Evaluating a slot also requires the payments from the preceding slot.
        required_slots_df = _expand_sender_slots(incoming_df, -1, 1)
        affected_slots_df = _expand_sender_slots(incoming_df, 0, 1)
        slot_ids = [
            slot_id
            for (slot_id,) in required_slots_df.select("slot").distinct().collect()
        ]
        history_df = history_table.read(
            {slot_id // SLOTS_PER_PARTITION for slot_id in slot_ids}
        )
        slot_history_df = history_df.where(
            build_range_predicate("slot", zip(slot_ids, slot_ids))
        )
        sender_history_df = semi_join(slot_history_df, required_slots_df, "payment_id")
        breaches_df = detect_velocity_breaches(
            materialize(sender_history_df), max_payments, window_duration
        )
        updates_df = semi_join(
            breaches_df.withColumn("slot", slot), affected_slots_df, "payment_id"
        )
        escalation_table.upsert(batch_id, updates_df.drop("slot"))

    feed_df = job.source("payment_feed").select(
        "payment_id", "ts", "nameorig", "amount"
    )
    job.for_each_batch(
        "escalate_fast_senders",
        feed_df,
        process_batch,
        [history_table, escalation_table],
    )
    return escalation_table


def _expand_sender_slots(
    payments_df: DataFrame, start_offset: int, end_offset: int
) -> DataFrame:
    """Return distinct (sender, slot) pairs in the inclusive offset range around each payment."""
    slots_expr = (
        f"explode(sequence(slot + {start_offset}, slot + {end_offset})) AS slot"
    )
    return payments_df.selectExpr("nameorig", slots_expr).distinct()
