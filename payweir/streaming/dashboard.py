"""The live operations dashboard. Each function starts a query and returns its output tables."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payweir.operators import alerts, monitoring
from payweir.sources.batch_tables import BatchTable, KeyedTable, SnapshotTable
from payweir.streaming.job import Panel, StreamJob
from payweir.streaming.live import LiveRollup, create_live_table
from payweir.workspace import materialize

# Panels derived from the hourly traffic rollup.
TRAFFIC_PANELS = {
    "stream_hourly_status_volume": monitoring.status_by_hour_of_day,
    "daily_success_rate": monitoring.daily_success_rate,
    "monthly_volume_yoy": monitoring.monthly_volume,
    "category_share": monitoring.category_share,
}

_TOP_ACCOUNTS_SCHEMA = (
    "account string, account_rank int, payment_count bigint, leader_pct double"
)


def start_rollup_panels(
    rollup: LiveRollup, transforms: Mapping[str, Callable[[DataFrame], DataFrame]]
) -> dict[str, Panel]:
    """Start a small streaming rollup and recompute its panels whenever it changes."""
    panels = {
        name: Panel(
            rollup.job, name, lambda transform=transform: transform(rollup.table.read())
        )
        for name, transform in transforms.items()
    }
    rollup.start(*panels.values())
    return panels


def start_throughput_rollup(job: StreamJob, **thresholds) -> KeyedTable:
    return LiveRollup(
        job, "stream_throughput", monitoring.throughput_rollup(**thresholds)
    ).start()


def start_traffic_panels(job: StreamJob, *panel_names: str) -> dict[str, Panel]:
    transforms = {name: TRAFFIC_PANELS[name] for name in panel_names or TRAFFIC_PANELS}
    return start_rollup_panels(
        LiveRollup(job, "hourly_traffic", monitoring.hourly_traffic_rollup()),
        transforms,
    )


class _TopAccountsTable(LiveRollup):
    """Re-ranks only the previous top accounts and updated accounts, since counts never decrease."""

    def __init__(self, job: StreamJob):
        super().__init__(job, "top_accounts", monitoring.account_payment_count_rollup())
        self.table = SnapshotTable(job.spark, self.table.path, _TOP_ACCOUNTS_SCHEMA)

    def publish(
        self, batch_id: int, results_df: DataFrame, keep_condition: Column | None = None
    ) -> None:
        candidates_df = results_df.unionByName(
            self.table.read(batch_id), allowMissingColumns=True
        )
        counts_df = candidates_df.groupBy("account").agg(
            F.max("payment_count").alias("payment_count")
        )
        self.table.replace(
            batch_id, monitoring.rank_accounts_by_payment_count(counts_df)
        )


def start_top_accounts(job: StreamJob) -> BatchTable:
    return _TopAccountsTable(job).start()


def start_service_health(job: StreamJob) -> KeyedTable:
    return LiveRollup(
        job, "stream_service_health", monitoring.component_health_rollup()
    ).start()


def start_bank_uptime(job: StreamJob, banks: DataFrame) -> Panel:
    rollup = LiveRollup(job, "bank_probe_counts", monitoring.bank_probe_count_rollup())
    transforms = {"bank_uptime": partial(monitoring.bank_uptime, banks=banks)}
    return start_rollup_panels(rollup, transforms)["bank_uptime"]


def start_alert_queue(job: StreamJob) -> Panel:
    """Stream each detector to its own table and maintain a queue of the latest alerts."""
    detectors = [
        create_live_table(job, *item) for item in alerts.get_default_detectors().items()
    ]
    tables = [detector.table for detector in detectors]
    queue_snapshot = SnapshotTable(
        job.spark, job.path("alert_queue"), "queue_no int, alert_ts timestamp"
    )

    def build_filtered_queue(condition: Column | str) -> DataFrame:
        return alerts.build_alert_queue(
            alerts.union_alerts(table.read(where=condition) for table in tables)
        )

    def build_latest_queue() -> DataFrame:
        """Rebuild the queue. Once full, read older alerts only if newer ones were retracted."""
        last_entry_df = queue_snapshot.read().where(
            F.col("queue_no") == alerts.ALERT_QUEUE_SIZE
        )
        for (cutoff_micros,) in last_entry_df.select(
            F.unix_micros("alert_ts")
        ).collect():
            recent_df = materialize(
                build_filtered_queue(
                    F.col("alert_ts") >= F.timestamp_micros(F.lit(cutoff_micros))
                )
            )
            if recent_df.count() == alerts.ALERT_QUEUE_SIZE:
                return recent_df
        return build_filtered_queue("true")

    queue_panel = Panel(job, "alert_queue", build_latest_queue)
    for detector in detectors:
        detector.start(queue_panel)
    return queue_panel


def start_all_panels(job: StreamJob, banks: DataFrame) -> dict[str, BatchTable]:
    with job.sharing_inputs():
        return {
            "stream_throughput": start_throughput_rollup(job),
            **start_traffic_panels(job),
            "top_accounts": start_top_accounts(job),
            "stream_service_health": start_service_health(job),
            "bank_uptime": start_bank_uptime(job, banks),
            "alert_queue": start_alert_queue(job),
        }
