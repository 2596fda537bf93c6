"""Streaming mule watchlist with an exact distinct sender count per receiver."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payweir.functions import money
from payweir.operators.cleaning import is_in_scope
from payweir.operators.features import BALANCE_FEATURES, with_feature_groups
from payweir.operators.mules import SUSPECT_SCORE, mule_score
from payweir.operators.rollups import Rollup, Selection
from payweir.primitives.joins import lookup
from payweir.sources.layouts import SortLayout
from payweir.streaming.job import StreamJob
from payweir.streaming.live import LiveRollup
from payweir.workspace import materialize, run_concurrently_as_list

_PAIR = ["namedest", "nameorig"]
# The three bits that a sender sets in a receiver's 64-bit Bloom filter.
_SENDER_BLOOM_MASK_SQL = " | ".join(
    f"shiftleft(1L, hash(nameorig, {seed}) & 63)" for seed in range(3)
)


class LiveWatchlist(LiveRollup):
    """Maintain running totals per receiver and an index of distinct sender-receiver pairs.

    The totals include a Bloom filter of each receiver's senders. Most receivers have few senders,
    so the filter identifies most new pairs, and only possible duplicates need an index lookup.
    The index is bucketed by pair, so even a receiver with a third of all senders causes no skew.
    """

    def __init__(self, job: StreamJob, min_score: int = SUSPECT_SCORE):
        super().__init__(job, "mule_watchlist", _build_receiver_rollup(min_score))
        schema = "namedest string, nameorig string"
        self.pairs = self.state_table("pairs", _PAIR, schema, SortLayout(hashed=_PAIR))

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        pairs_df = batch_df.select(*_PAIR).dropna().distinct()
        stored_totals_df = self.totals.lookup(batch_df, ["namedest"], batch_id)
        if batch_id:
            stored_totals_df = materialize(stored_totals_df)
            existing_pairs_df = self.pairs.lookup(
                apply_sender_bloom_filter(pairs_df, stored_totals_df), _PAIR, batch_id
            )
            pairs_df = pairs_df.join(existing_pairs_df, _PAIR, "left_anti")
        pairs_df = materialize(pairs_df)
        events_df = batch_df.drop("nameorig").unionByName(
            pairs_df, allowMissingColumns=True
        )
        run_concurrently_as_list(
            batch_df.sparkSession,
            partial(self.pairs.upsert, batch_id, pairs_df),
            partial(
                self.settle, batch_id, self.report.totals(events_df), stored_totals_df
            ),
        )


def apply_sender_bloom_filter(pairs_df: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Return the pairs whose sender may be present in the receiver's Bloom filter."""
    joined_df = lookup(
        pairs_df,
        totals_df.select("namedest", "sender_filter"),
        ["namedest"],
        "nameorig",
    )
    return joined_df.where(
        f"(sender_filter | {_SENDER_BLOOM_MASK_SQL}) = sender_filter"
    ).select(*_PAIR)


def _build_receiver_rollup(min_score: int) -> Rollup:
    """Build a rollup over payments (with the sender dropped) and new sender-receiver pairs."""
    features = {
        name: BALANCE_FEATURES[name]
        for name in ("dest_balance_error", "dest_balance_unchanged")
    }
    columns = (*_PAIR, "amount", "oldbalancedest", "newbalancedest", "isfraud")
    return Rollup(
        Selection.payments(
            *columns, where=is_in_scope() & F.col("namedest").isNotNull()
        ),
        keys=["namedest"],
        prepare=lambda events_df: with_feature_groups(events_df, features),
        measures={
            "num_senders": "count(nameorig)",
            "sender_filter": f"bit_or(nvl2(nameorig, {_SENDER_BLOOM_MASK_SQL}, 0))",
            "num_transactions": "count(amount)",
            "cents": F.sum(money.to_cents("amount")),
            "max_amount": "max(amount)",
            "errors": "count(dest_balance_error)",
            "error_cents": F.sum(money.to_cents("dest_balance_error")),
            "balance_unchanged": "sum(dest_balance_unchanged)",
            "fraud_received": "count_if(isfraud = 1)",
            "last_ts": "max(ts)",
        },
        merged_by={"sender_filter": F.bit_or, "max_amount": F.max, "last_ts": F.max},
        report=[
            "namedest",
            "num_senders",
            "cents / 100 AS total_received",
            "num_transactions",
            "cents / (100 * num_transactions) AS mean_amount",
            "max_amount",
            "try_divide(error_cents, 100 * errors) AS balance_error_mean",
            "balance_unchanged",
            "fraud_received",
            mule_score().alias("mule_score"),
            "last_ts",
        ],
        result_key=["namedest"],
        holds=F.col("mule_score") >= min_score,
        may_lapse=True,
    )
