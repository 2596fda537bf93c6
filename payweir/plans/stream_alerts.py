"""One streaming job per operational alert. Each returns its alert table.

Rerun a job with the same ``output_dir`` to resume it, or set a trigger interval in ``options`` to
keep it running. ``limits`` are forwarded to the detector in :mod:`payweir.operators.alerts`.
"""

from pyspark.sql import DataFrame, SparkSession

from payweir.operators import alerts
from payweir.streaming.job import AVAILABLE_NOW, StreamJob, StreamOptions
from payweir.streaming.live import create_live_table


def stream_large_transfer_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = AVAILABLE_NOW,
    **limits,
) -> DataFrame:
    """Alert on each large transfer into an empty account, the usual first step of a cash-out."""
    with StreamJob(spark, data_dir, output_dir, options) as job:
        table = create_live_table(
            job, "large_transfer_alerts", alerts.large_transfer_detector(**limits)
        ).start()
    return table.read()


def stream_fan_in_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = AVAILABLE_NOW,
    **limits,
) -> DataFrame:
    """Alert when many senders pay one account within 30 minutes and its balance is unchanged."""
    with StreamJob(spark, data_dir, output_dir, options) as job:
        table = create_live_table(
            job, "fan_in_alerts", alerts.fan_in_detector(**limits)
        ).start()
    return table.read()


def stream_structuring_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = AVAILABLE_NOW,
    **limits,
) -> DataFrame:
    """Alert when a sender splits funds into a rapid series of round-amount payments."""
    with StreamJob(spark, data_dir, output_dir, options) as job:
        table = create_live_table(
            job, "structuring_alerts", alerts.structuring_detector(**limits)
        ).start()
    return table.read()


def stream_channel_spike_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = AVAILABLE_NOW,
    **limits,
) -> DataFrame:
    """Warn when a payment type's per-second throughput approaches its channel's capacity."""
    with StreamJob(spark, data_dir, output_dir, options) as job:
        table = create_live_table(
            job, "channel_spike_alerts", alerts.channel_spike_detector(**limits)
        ).start()
    return table.read()


def stream_off_hours_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = AVAILABLE_NOW,
    **limits,
) -> DataFrame:
    """Warn when payment volume spikes at night, when traffic should be low."""
    with StreamJob(spark, data_dir, output_dir, options) as job:
        table = create_live_table(
            job, "off_hours_alerts", alerts.off_hours_burst_detector(**limits)
        ).start()
    return table.read()


def stream_bank_timeout_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = AVAILABLE_NOW,
    **limits,
) -> DataFrame:
    """Warn when a bank's connection times out repeatedly within a minute."""
    with StreamJob(spark, data_dir, output_dir, options) as job:
        table = create_live_table(
            job, "bank_timeout_alerts", alerts.timeout_burst_detector(**limits)
        ).start()
    return table.read()


def stream_bank_latency_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = AVAILABLE_NOW,
    **limits,
) -> DataFrame:
    """Warn if a bank's mean latency exceeds its limit; late fast probes can retract the warning."""
    with StreamJob(spark, data_dir, output_dir, options) as job:
        table = create_live_table(
            job, "bank_latency_alerts", alerts.latency_breach_detector(**limits)
        ).start()
    return table.read()
