"""Track the current status of each payment in the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payweir.operators.cleaning import feed_payments
from payweir.primitives.joins import anti_join, lookup
from payweir.sources.batch_tables import KeyedTable
from payweir.sources.schemas import TABLE_SCHEMAS, to_ddl
from payweir.workspace import materialize, scratch_scope

_PAYMENTS_SCHEMA = (
    "payment_id bigint, ts timestamp, amount double, first_status string, "
    "current_status string, status_at timestamp, update_count bigint"
)
_UPDATES_SCHEMA = f"{to_ddl(TABLE_SCHEMAS['status_updates'])}, outcome string"


class PaymentStatusStore:
    """Stores payments with their latest status, and a log of every update and its outcome.

    The status of each affected payment is recomputed from the log rather than from its previous
    value, so a merge interrupted between the two table writes can be recovered by rerunning it.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.payments = KeyedTable(
            spark, f"{base_dir}/payments", ["payment_id"], _PAYMENTS_SCHEMA
        )
        self.updates = KeyedTable(
            spark, f"{base_dir}/updates", ["update_id"], _UPDATES_SCHEMA
        )

    def add_payments(self, feed: DataFrame) -> None:
        """Insert valid payments from the feed, skipping any that already exist."""
        incoming = feed_payments(feed, "amount", "pay_status").selectExpr(
            "payment_id",
            "ts",
            "amount",
            "pay_status AS first_status",
            "pay_status AS current_status",
            "ts AS status_at",
            "0L AS update_count",
        )
        new_payments = anti_join(incoming, self.payments.read(), ["payment_id"])
        self.payments.upsert(self.payments.next_batch(), new_payments)

    def merge(self, updates: DataFrame) -> None:
        """Apply status updates, using the latest per payment and highest ``update_id`` on ties."""
        with scratch_scope(self.spark):
            payment_ids = materialize(updates.select("payment_id").distinct())
            affected_payments = materialize(self.payments.read(matching=payment_ids))
            self.updates.upsert(
                self.updates.next_batch(), _with_outcome(updates, affected_payments)
            )
            applied_updates = self.updates.read(matching=payment_ids).where(
                "outcome = 'applied'"
            )
            latest = applied_updates.groupBy("payment_id").agg(
                F.expr(
                    "max_by(pay_status, struct(changed_at, update_id)) AS current_status"
                ),
                F.max("changed_at").alias("status_at"),
                F.count("*").alias("update_count"),
            )
            updated_payments = affected_payments.drop(*latest.columns[1:]).join(
                latest, "payment_id"
            )
            self.payments.upsert(self.payments.next_batch(), updated_payments)

    def read(self) -> DataFrame:
        return self.payments.read()

    def set_aside(self) -> DataFrame:
        """Return rejected updates ('unusable' or 'unmatched'). Unmatched ones can be retried."""
        return self.updates.read().where("outcome != 'applied'")


def _with_outcome(updates: DataFrame, payments: DataFrame) -> DataFrame:
    known_ids = payments.selectExpr("payment_id", "true AS is_known")
    joined = lookup(
        updates.distinct(), known_ids, ["payment_id"], "update_id", census=updates
    )
    return joined.selectExpr(
        *TABLE_SCHEMAS["status_updates"],
        """CASE WHEN changed_at IS NULL OR pay_status IS NULL THEN 'unusable'
                WHEN is_known THEN 'applied'
                ELSE 'unmatched' END AS outcome""",
    )
