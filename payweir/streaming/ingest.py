"""Exactly-once ingestion of the live feed and incoming payment files into tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payweir.functions import money
from payweir.functions.clock import utc_date
from payweir.operators.cleaning import is_valid_message
from payweir.sources import payment_csv
from payweir.sources.batch_tables import AppendTable, KeyedTable, PartitionedTable
from payweir.sources.schemas import TABLE_SCHEMAS, to_ddl
from payweir.sources.tables import build_file_stream_reader
from payweir.streaming.job import StreamJob
from payweir.workspace import resolve_hadoop_path, materialize

_FEED_SCHEMA = to_ddl(TABLE_SCHEMAS["payment_feed"])
_AUDIT_COUNT_COLUMNS = ("line_count", "accepted", "rejected", "skipped", "fraud_count")
_AUDIT_SCHEMA = (
    f"file_name string, {', '.join(f'{name} bigint' for name in _AUDIT_COUNT_COLUMNS)}, "
    "total_amount double, min_step int, max_step int"
)


def ingest_feed(job: StreamJob, late_after: str = "10 minutes") -> PartitionedTable:
    """Store valid payments by ``event_date``, and invalid messages with a reason in 'quarantine'.

    Redelivered messages are deduplicated against their target partition. This works however late
    the duplicate arrives and requires no streaming state.
    """
    payments_schema = f"{_FEED_SCHEMA}, event_date date, is_late boolean"
    quarantine_schema = f"{_FEED_SCHEMA}, reason string, received_date date"
    payments = job.partitioned_table(
        "payments", "event_date", "payment_id", payments_schema, "ts"
    )
    quarantine = job.partitioned_table(
        "quarantine", "received_date", "payment_id", quarantine_schema, "received_at"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        messages_df = materialize(batch_df.distinct())
        valid_df = messages_df.where(is_valid_message()).withColumns(
            {
                "event_date": utc_date("ts"),
                "is_late": F.expr(
                    f"unix_micros(received_at) > unix_micros(ts + INTERVAL {late_after})"
                ),
            }
        )
        invalid_df = messages_df.where(
            ~is_valid_message().eqNullSafe(True)
        ).withColumns(
            {
                "reason": F.expr("if(ts IS NULL, 'missing_ts', 'bad_amount')"),
                "received_date": utc_date("received_at"),
            }
        )
        payments.insert_new(batch_id, valid_df)
        quarantine.insert_new(batch_id, invalid_df)

    job.for_each_batch(
        "ingest_feed", job.source("payment_feed"), process_batch, [payments, quarantine]
    )
    return payments


def _relative_file_name(spark: SparkSession, landing_dir: str) -> Column:
    """Return the file path relative to ``landing_dir``. Parts in ``file_name=NAME/`` map to NAME."""
    filesystem, landing_path = resolve_hadoop_path(spark, landing_dir)
    prefix_pattern = rf"^[^/]*(?://[^/]*)?(?:/[^/]+){{{filesystem.makeQualified(landing_path).depth()}}}/"
    relative_path = F.regexp_replace("_metadata.file_path", prefix_pattern, "")
    parent_dir, file_name = (
        F.regexp_extract(relative_path, r"^(.*/|)file_name=([^/]+)/[^/]+$", n)
        for n in (1, 2)
    )

    def unescape(text: Column) -> Column:
        return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    # Spark escapes a partition value twice: in the directory name and again in the file URI.
    partitioned_file_name = F.concat(
        unescape(parent_dir), unescape(unescape(file_name))
    )
    return F.when(file_name != "", partitioned_file_name).otherwise(
        unescape(relative_path)
    )


def load_payment_files(job: StreamJob, landing_dir: str) -> KeyedTable:
    """Ingest CSV files arriving in ``landing_dir`` and return the audit table, one row per file.

    Accepted lines go to the 'payments' table and rejected lines to 'quarantine'.
    """
    reader = build_file_stream_reader(job.spark, job.options.files_per_batch)
    lines_df = reader.text(landing_dir, lineSep="\n", recursiveFileLookup=True).select(
        _relative_file_name(job.spark, landing_dir).alias("file_name"),
        F.col("value").alias("line_text"),
    )
    payments = AppendTable(job.spark, job.path("payments"))
    quarantine = AppendTable(job.spark, job.path("quarantine"))
    audit = KeyedTable(job.spark, job.path("file_audit"), ["file_name"], _AUDIT_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = materialize(payment_csv.parse_lines(batch_df))
        payments.append(batch_id, payment_csv.accepted(parsed_df, "file_name"))
        quarantine.append(batch_id, payment_csv.rejected(parsed_df, "file_name"))
        batch_audit_df = materialize(payment_csv.file_audit(parsed_df))
        previous_audit_df = audit.read(
            batch_id, matching=batch_audit_df.select("file_name")
        )
        audit.upsert(
            batch_id, _aggregate_audits(batch_audit_df.unionByName(previous_audit_df))
        )

    job.for_each_batch(
        "load_payment_files", lines_df, process_batch, [payments, quarantine, audit]
    )
    return audit


def _aggregate_audits(audits_df: DataFrame) -> DataFrame:
    return audits_df.groupBy("file_name").agg(
        *(F.sum(name).alias(name) for name in _AUDIT_COUNT_COLUMNS),
        money.total("total_amount").alias("total_amount"),
        F.min("min_step").alias("min_step"),
        F.max("max_step").alias("max_step"),
    )
