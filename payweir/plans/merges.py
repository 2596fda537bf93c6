"""Incrementally update stored tables. Rerunning a job with the same ``output_dir`` resumes it."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payweir.incremental.labels import LabelStore
from payweir.incremental.profiles import AccountProfileStore
from payweir.incremental.statuses import PaymentStatusStore
from payweir.plans.inputs import load_in_scope_ledger
from payweir.sources.tables import read_table
from payweir.workspace import materialize, resolve_output_dir, scratch_scope


def _split_into_batches(
    df: DataFrame, id_column: str, batches: int
) -> Iterator[DataFrame]:
    """Split rows by ID hash into roughly equal batches to limit the work lost on failure."""
    bucket = F.pmod(F.xxhash64(id_column), F.lit(batches))
    return (df.where(bucket == batch_index) for batch_index in range(batches))


def payment_status_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Store the feed's payments and upsert status updates, keeping each payment's latest status."""
    store = PaymentStatusStore(spark, resolve_output_dir(spark, output_dir))
    store.add_payments(read_table(spark, data_dir, "payment_feed"))
    for batch_df in _split_into_batches(
        read_table(spark, data_dir, "status_updates"), "update_id", batches
    ):
        store.merge(batch_df)
    return store.read()


def verdict_label_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Store the ledger's labels and merge in analyst verdicts to correct them for retraining."""
    store = LabelStore(spark, resolve_output_dir(spark, output_dir))
    store.add_payments(read_table(spark, data_dir, "ledger"))
    verdicts_df = read_table(spark, data_dir, "case_verdicts")
    for batch_df in _split_into_batches(verdicts_df, "verdict_id", batches):
        store.merge(batch_df)
    return store.read()


def account_profile_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build account profiles incrementally, reading one weekly partition per merge.

    Reruns add only the payments that are new to each week, however late they arrive.
    """
    store = AccountProfileStore(spark, resolve_output_dir(spark, output_dir))
    week_name = F.expr("coalesce(concat('week_', floor(step / 168)), 'undated')")
    with scratch_scope(spark):
        payments_df = load_in_scope_ledger(spark, data_dir).withColumn(
            "week", week_name
        )
        partitioned_df = materialize(payments_df, partition_by=["week"])
        for (week,) in sorted(partitioned_df.select("week").distinct().collect()):
            store.merge(week, partitioned_df.where(F.col("week") == week))
    return store.read()
