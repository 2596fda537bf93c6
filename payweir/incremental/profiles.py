"""Per-account sent and received statistics, updated without reprocessing historical payments."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payweir.functions import money
from payweir.primitives.joins import anti_join
from payweir.sources.batch_tables import AppendTable, KeyedTable
from payweir.sources.schemas import PAYMENT_FIELDS
from payweir.workspace import materialize, scratch_scope

# Additive metrics, which are summed across batches.
_SUM_COLUMN_TYPES = {
    "sent_count": "bigint",
    "sent_cents": "double",
    "received_count": "bigint",
    "received_cents": "double",
    "unique_senders": "bigint",
}
# sent_squares is the sum of squared deviations from the mean, with amounts in cents.
_ACCOUNTS_SCHEMA = (
    f"account string, {', '.join(map(' '.join, _SUM_COLUMN_TYPES.items()))}, "
    "sent_squares double, sent_min double, sent_max double"
)


class AccountProfileStore:
    """Stores per-account statistics, distinct sender-receiver pairs and a hash of each payment.

    Payment hashes are written last and act as the batch's commit marker. Uncommitted writes from
    an interrupted merge are ignored by readers and overwritten by the next merge.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.accounts = KeyedTable(
            spark, f"{base_dir}/accounts", ["account"], _ACCOUNTS_SCHEMA
        )
        self.pairs = AppendTable(
            spark, f"{base_dir}/pairs", "namedest string, nameorig string"
        )
        self.merged = AppendTable(
            spark, f"{base_dir}/merged_payments", "period string, digest binary"
        )

    def merge(self, period: str, payments: DataFrame) -> None:
        """Merge a period's cleaned payments, skipping those already merged for that period.

        Payments are matched by content hash, so one resent with a new ``txn_id`` is counted once.
        """
        digest = F.unhex(F.sha2(F.to_json(F.struct(*PAYMENT_FIELDS)), 256))
        incoming = payments.select(
            "nameorig", "namedest", "amount", digest.alias("digest")
        )
        already_merged = self.merged.read().where(F.col("period") == period)
        with scratch_scope(self.spark):
            new_payments = materialize(anti_join(incoming, already_merged, ["digest"]))
            if new_payments.isEmpty():
                return
            batch_id = self.merged.next_batch()
            pairs = new_payments.select("namedest", "nameorig").dropna().distinct()
            self.pairs.append(
                batch_id, anti_join(pairs, self.pairs.read(batch_id), pairs.columns)
            )
            batch_stats = materialize(
                _aggregate_batch_stats(new_payments, self.pairs.read_batch(batch_id))
            )
            stored_stats = self.accounts.read(
                batch_id, matching=batch_stats.select("account")
            )
            self.accounts.upsert(
                batch_id, _merge_account_stats(batch_stats, stored_stats)
            )
            self.merged.append(
                batch_id, new_payments.select(F.lit(period).alias("period"), "digest")
            )

    def read(self) -> DataFrame:
        stddev_sql = (
            "if(sent_count > 1, sqrt(sent_squares / (sent_count - 1)) / 100, null)"
        )
        return self.accounts.read(before=self.merged.next_batch()).selectExpr(
            "account",
            "sent_count",
            "sent_cents / 100 AS sent_total",
            "try_divide(sent_cents, 100 * sent_count) AS sent_mean",
            f"if(sent_min = sent_max, 0, {stddev_sql}) AS sent_std",
            "sent_max",
            "received_count",
            "received_cents / 100 AS received_total",
            "unique_senders",
        )


def _aggregate_batch_stats(payments: DataFrame, new_pairs: DataFrame) -> DataFrame:
    """Aggregate per-account statistics for a single batch."""
    payments = payments.withColumn("cents", money.to_cents("amount"))
    metric_dfs = [
        payments.selectExpr(
            "nameorig AS account", "1 AS sent_count", "cents AS sent_cents", "amount"
        ),
        payments.selectExpr(
            "namedest AS account", "1 AS received_count", "cents AS received_cents"
        ),
        new_pairs.selectExpr("namedest AS account", "1 AS unique_senders"),
    ]
    return (
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), metric_dfs)
        .where("account IS NOT NULL")
        .groupBy("account")
        .agg(
            *(
                F.expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in _SUM_COLUMN_TYPES
            ),
            F.expr(
                "coalesce(var_pop(sent_cents) * count(sent_cents), 0) AS sent_squares"
            ),
            F.min("amount").alias("sent_min"),
            F.max("amount").alias("sent_max"),
        )
    )


def _merge_account_stats(batch_stats: DataFrame, stored_stats: DataFrame) -> DataFrame:
    """Merge batch and stored statistics using parallel variance (Chan, Golub and LeVeque, 1979)."""
    mean_delta = "try_divide(new.sent_cents, new.sent_count) - try_divide(old.sent_cents, old.sent_count)"
    weight = "try_divide(double(new.sent_count) * old.sent_count, new.sent_count + old.sent_count)"
    adjusted_old_squares = (
        f"coalesce(old.sent_squares, 0) + coalesce(pow({mean_delta}, 2) * {weight}, 0)"
    )
    joined = batch_stats.alias("new").join(stored_stats.alias("old"), "account", "left")
    return joined.selectExpr(
        "account",
        *(
            f"new.{name} + coalesce(old.{name}, 0) AS {name}"
            for name in _SUM_COLUMN_TYPES
        ),
        f"new.sent_squares + {adjusted_old_squares} AS sent_squares",
        "least(new.sent_min, old.sent_min) AS sent_min",
        "greatest(new.sent_max, old.sent_max) AS sent_max",
    )
