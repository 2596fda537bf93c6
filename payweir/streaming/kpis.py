"""KPIs for the live feed, by day and over trailing periods that end at the latest payment."""

from collections.abc import Mapping
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payweir.functions import money
from payweir.functions.clock import DAY, HOUR, to_micros, time_bucket
from payweir.operators.alerts import build_daily_report_alerts
from payweir.operators.cleaning import feed_payments
from payweir.operators.monitoring import build_daily_fraud_report, with_high_risk_flag
from payweir.operators.rollups import Selection
from payweir.primitives.extents import Extent
from payweir.sources.batch_tables import KeyedTable, SnapshotTable
from payweir.streaming.job import Panel, StreamJob
from payweir.workspace import materialize

PERIODS = {"24h": DAY, "7d": 7 * DAY}

_MEASURES = ("payment_count", "cents", "fraud_count", "high_risk_count")
_TOTALS_SCHEMA = (
    "hour bigint, at bigint, payment_count bigint, cents double, "
    "fraud_count bigint, high_risk_count bigint"
)
_KPI_SCHEMA = (
    "period_name string, as_of timestamp, payment_count bigint, total_amount double, "
    "fraud_count bigint, high_risk_count bigint"
)
_DAILY_REPORT_SCHEMA = (
    "event_date date, payment_count bigint, total_amount double, fraud_count bigint, "
    "fraud_amount double, flagged_count bigint"
)


def track_period_kpis(
    job: StreamJob, scores_df: DataFrame, periods: Mapping[str, timedelta] = PERIODS
) -> SnapshotTable:
    """Maintain one row per period with its total amount and payment, fraud and high-risk counts.

    High-risk flags come from ``scores_df``. A period can start mid-hour, so its KPIs combine
    running hourly totals with the individual payments in its first hour. This avoids
    re-aggregating the whole period in each batch.
    """
    recent_schema = f"payment_id bigint, ts timestamp, {_TOTALS_SCHEMA}, day bigint"
    recent_payments = job.partitioned_table(
        "recent_payments", "day", "payment_id", recent_schema, "ts"
    )
    hourly_totals = SnapshotTable(job.spark, job.path("hourly_totals"), _TOTALS_SCHEMA)
    kpis = SnapshotTable(job.spark, job.path("period_kpis"), _KPI_SCHEMA)
    agg_exprs = [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in _MEASURES]

    def compute_kpis(period_name: str, as_of: int) -> DataFrame:
        period_start = as_of - to_micros(periods[period_name])
        first_hour = period_start // to_micros(HOUR)
        first_day_df = recent_payments.read(partitions=[period_start // to_micros(DAY)])
        return (
            first_day_df.where(f"hour = {first_hour} AND at > {period_start}")
            .select(*hourly_totals.schema.names)
            .unionByName(hourly_totals.read().where(f"hour > {first_hour}"))
            .agg(F.lit(period_name).alias("period_name"), *agg_exprs)
            .selectExpr(
                "*",
                f"timestamp_micros({as_of}) AS as_of",
                "cents / 100 AS total_amount",
            )
            .select(*kpis.schema.names)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        cleaned_df = materialize(feed_payments(batch_df, "amount", "isfraud"))
        measures_df = materialize(
            _select_measures(_add_risk_flag(cleaned_df, scores_df))
        )
        previous_df = hourly_totals.read(batch_id)
        (as_of,) = (
            measures_df.select("at")
            .union(previous_df.select("at"))
            .agg(F.max("at"))
            .first()
        )
        if as_of is None:
            return
        in_lookback = F.col("at") > as_of - to_micros(max(periods.values()))
        inserted_df = recent_payments.insert_new(
            batch_id, measures_df.where(in_lookback)
        )
        by_hour = (
            previous_df.where(in_lookback)
            .unionByName(inserted_df.select(*previous_df.columns))
            .groupBy("hour")
        )
        hourly_totals.replace(
            batch_id, by_hour.agg(F.max("at").alias("at"), *agg_exprs)
        )
        kpis.replace(
            batch_id,
            reduce(DataFrame.union, (compute_kpis(name, as_of) for name in periods)),
        )

    payments_df = job.source("payment_feed").select(
        "payment_id", "ts", "amount", "isfraud"
    )
    job.for_each_batch(
        "track_period_kpis",
        payments_df,
        process_batch,
        [recent_payments, hourly_totals, kpis],
    )
    return kpis


def track_daily_report(job: StreamJob, scores_df: DataFrame) -> KeyedTable:
    """Maintain one report row per day, and one alert per day in 'report_alerts'."""
    report = KeyedTable(
        job.spark, job.path("daily_fraud_report"), ["event_date"], _DAILY_REPORT_SCHEMA
    )
    alerts_panel = Panel(
        job, "report_alerts", lambda: build_daily_report_alerts(report.read())
    )
    agg_exprs = [
        (money.total if name.endswith("amount") else F.sum)(name).alias(name)
        for name in report.schema.names[1:]
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_df = materialize(
            build_daily_fraud_report(_add_risk_flag(batch_df, scores_df))
        )
        previous_df = report.read(batch_id, matching=daily_df.select("event_date"))
        report.upsert(
            batch_id,
            daily_df.unionByName(previous_df).groupBy("event_date").agg(*agg_exprs),
        )

    selection = Selection.payments("amount", "isfraud")
    job.follow("daily_fraud_report", selection, process_batch, [report], [alerts_panel])
    return report


def _add_risk_flag(payments_df: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Add ``is_flagged`` to materialized payments, reading only the scores for the same hours."""
    range_filter = Extent(
        payments_df, ["ts", "payment_id"], time_bucket("ts", HOUR)
    ).covers()
    return with_high_risk_flag(payments_df, scores_df.where(range_filter))


def _select_measures(payments_df: DataFrame) -> DataFrame:
    return payments_df.select(
        "payment_id",
        "ts",
        time_bucket("ts", HOUR).alias("hour"),
        F.unix_micros("ts").alias("at"),
        F.expr("1L AS payment_count"),
        money.to_cents("amount").alias("cents"),
        F.expr("bigint(isfraud) AS fraud_count"),
        F.expr("bigint(is_flagged) AS high_risk_count"),
        time_bucket("ts", DAY).alias("day"),
    )
