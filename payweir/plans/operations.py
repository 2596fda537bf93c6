"""Batch reports on network traffic, bank health and account holder behaviour."""

from pyspark.sql import DataFrame, SparkSession

from payweir.operators import alerts, behaviour, monitoring
from payweir.operators.cleaning import feed_payments
from payweir.operators.mules import watchlist_history
from payweir.plans.inputs import load_scored_feed
from payweir.sources.files import publish_table
from payweir.sources.tables import read_table
from payweir.workspace import materialize, resolve_output_dir, scratch_scope


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payment_feed")


def daily_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's success rate with that of the preceding 30 days to detect drops."""
    return monitoring.daily_success_rate(
        monitoring.hourly_traffic_rollup().of(_read_feed(spark, data_dir))
    )


def monthly_volume_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth in monthly volume, which controls for seasonality."""
    return monitoring.monthly_volume(
        monitoring.hourly_traffic_rollup().of(_read_feed(spark, data_dir))
    )


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's share of all payments."""
    return monitoring.category_share(
        monitoring.hourly_traffic_rollup().of(_read_feed(spark, data_dir))
    )


def top_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top seven accounts ranked by payment count."""
    counts = monitoring.account_payment_count_rollup().of(_read_feed(spark, data_dir))
    return monitoring.rank_accounts_by_payment_count(counts)


def bank_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each bank's connection by its health check pass rate."""
    counts = monitoring.bank_probe_count_rollup().of(
        read_table(spark, data_dir, "probes")
    )
    return monitoring.bank_uptime(counts, read_table(spark, data_dir, "banks"))


def alert_queue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all payment and bank alerts, and return the latest 20 with the system status."""
    all_alerts = alerts.detect_all_alerts(
        _read_feed(spark, data_dir), read_table(spark, data_dir, "probes")
    )
    return alerts.build_alert_queue(
        publish_table(all_alerts, resolve_output_dir(spark, output_dir), "alerts")
    )


def operator_alert_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a combined log of alerts, daily reports and watchlist changes, with the status."""
    feed = _read_feed(spark, data_dir)
    with scratch_scope(spark):
        payments = feed_payments(feed, "amount", "isfraud")
        flagged_payments = monitoring.with_high_risk_flag(
            payments, load_scored_feed(spark, data_dir)
        )
        alert_sources = [
            alerts.detect_all_alerts(feed, read_table(spark, data_dir, "probes")),
            alerts.build_daily_report_alerts(
                monitoring.build_daily_fraud_report(flagged_payments)
            ),
            alerts.build_watchlist_alerts(watchlist_history(feed)),
        ]
        alert_log = alerts.build_alert_log(
            materialize(alerts.union_alerts(alert_sources))
        )
        return publish_table(
            alert_log, resolve_output_dir(spark, output_dir), "alert_log"
        )


def micro_payment_bursts(spark: SparkSession, data_dir: str, **limits) -> DataFrame:
    """Detect bursts of micro-payments, which fraudsters use to test stolen accounts."""
    return behaviour.detect_micro_payment_bursts(_read_feed(spark, data_dir), **limits)


def sender_history_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag payments far above the sender's past amounts, with the time since their last payment."""
    return behaviour.sender_history_signals(_read_feed(spark, data_dir))


def device_location_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag payments from an unfamiliar device or location, a sign of account takeover."""
    return behaviour.device_location_changes(_read_feed(spark, data_dir))


def party_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the payments sent by each user and received by each merchant or payee."""
    return behaviour.summarise_party_activity(_read_feed(spark, data_dir))
