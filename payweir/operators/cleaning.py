"""Clean raw payment records by removing duplicates and invalid amounts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payweir.primitives.joins import lookup
from payweir.sources.schemas import (
    MONEY_COLUMNS,
    PAYMENT_FIELDS,
    TABLE_SCHEMAS,
    require_columns,
)

# The payment types in which fraud occurs. Features, models and risk scores cover only these.
SCOPED_TYPES = ("TRANSFER", "CASH_OUT")

# Spark treats NaN as greater than any number, so it must be excluded explicitly.
HAS_POSITIVE_AMOUNT = "amount > 0 AND NOT isnan(amount)"


def is_in_scope(txn_types: Sequence[str] = SCOPED_TYPES) -> Column:
    return F.col("txn_type").isin(*txn_types)


def nan_to_null(ledger: DataFrame) -> DataFrame:
    return ledger.withColumns(
        {name: F.expr(f"nanvl({name}, null)") for name in MONEY_COLUMNS}
    )


def deduplicate_payments(ledger: DataFrame) -> DataFrame:
    """Deduplicate on all payment fields, keeping the lowest ``txn_id`` and counting ``copies``."""
    require_columns(ledger, TABLE_SCHEMAS["ledger"])
    return (
        nan_to_null(ledger)
        .groupBy(*PAYMENT_FIELDS)
        .agg(F.min("txn_id").alias("txn_id"), F.count("*").alias("copies"))
        .selectExpr("txn_id", *PAYMENT_FIELDS, "copies")
    )


def with_scope_flag(
    payments: DataFrame, txn_types: Sequence[str] = SCOPED_TYPES
) -> DataFrame:
    """Add a non-null ``in_scope`` flag indicating whether the payment type is in ``txn_types``."""
    return payments.withColumn(
        "in_scope", F.coalesce(is_in_scope(txn_types), F.lit(False))
    )


def clean_payments(
    ledger: DataFrame, txn_types: Sequence[str] = SCOPED_TYPES
) -> DataFrame:
    """Return deduplicated payments with a positive amount. Other rows are filtered at the scan."""
    payments = deduplicate_payments(ledger.where(HAS_POSITIVE_AMOUNT))
    return with_scope_flag(payments.drop("copies"), txn_types)


def get_in_scope_payments(
    ledger: DataFrame, txn_types: Sequence[str] = SCOPED_TYPES
) -> DataFrame:
    """Return cleaned payments of the given types. Other rows are filtered at the scan."""
    return clean_payments(ledger.where(is_in_scope(txn_types)), txn_types).drop(
        "in_scope"
    )


def map_duplicate_ids(ledger: DataFrame) -> DataFrame:
    """Map each ``txn_id`` dropped by deduplication to the ``kept_txn_id`` that replaces it."""
    payments = nan_to_null(ledger.where(HAS_POSITIVE_AMOUNT)).select(
        "txn_id", F.struct(*PAYMENT_FIELDS).alias("payment")
    )
    duplicate_groups = (
        payments.groupBy("payment")
        .agg(F.min("txn_id").alias("kept_txn_id"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    return (
        lookup(payments, duplicate_groups, ["payment"], spread_by="txn_id")
        .where("txn_id != kept_txn_id")
        .select("txn_id", "kept_txn_id")
    )


def deduplicate_messages(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Remove exact duplicates from a batch or streaming DataFrame.

    Streaming state holds only the key, and is evicted if the key includes a watermarked event-time
    column. Batch input is grouped by all columns, which avoids a sort.
    """
    return df.dropDuplicates(list(key_columns)) if df.isStreaming else df.distinct()


def is_valid_message() -> Column:
    return F.expr("ts IS NOT NULL AND amount > 0")


def feed_payments(
    feed: DataFrame, *columns: str, where: Column | str = "true"
) -> DataFrame:
    """Return ``payment_id``, ``ts`` and ``columns`` for the live feed's valid, deduplicated payments.

    Passing the columns and filter here prunes unneeded data before the shuffle.
    """
    projected = (
        feed.where(is_valid_message())
        .where(where)
        .selectExpr("payment_id", "ts", *columns)
    )
    return deduplicate_messages(projected, ["payment_id", "ts"])
