"""Operational alerts over the raw payment feed and the raw probes.

A detector's ``of`` method returns the :data:`ALERT_COLUMNS` for a batch table, and
:func:`payweir.streaming.live.create_live_table` keeps them up to date for a stream. Windowed alerts
use the window end as ``alert_ts``, and overlapping windows each raise a separate alert.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payweir.functions.clock import OFF_HOURS, utc_hour, utc_midnight
from payweir.functions.numeric import as_column
from payweir.operators.features import LARGE_AMOUNT, ROUND_AMOUNT_UNIT
from payweir.operators.rollups import Rollup, Selection, TimeWindows
from payweir.primitives.ordered import rank_top_n, with_row_index
from payweir.workspace import materialize

ALERT_COLUMNS = ("alert_type", "severity", "entity", "alert_ts", "alert_value")
ALERT_KEY = ("entity", "alert_ts")
MAX_BANK_LATENCY_MS = 150
ALERT_QUEUE_SIZE = 20

_IS_BANK_PROBE = "kind = 'bank' AND bank_id IS NOT NULL"


def _build_alert_columns(
    alert_type: str,
    severity: str,
    entity: Column | str,
    alert_ts: Column | str,
    value_expr: str,
) -> list[Column]:
    return [
        F.lit(alert_type).alias("alert_type"),
        F.lit(severity).alias("severity"),
        as_column(entity).cast("string").alias("entity"),
        as_column(alert_ts).alias("alert_ts"),
        F.expr(value_expr).cast("double").alias("alert_value"),
    ]


@dataclass(frozen=True, eq=False)
class RowDetector:
    """Emits one alert for each selected row."""

    rows: Selection
    columns: Sequence[Column | str]

    def of(self, df: DataFrame) -> DataFrame:
        return self.rows.of(df).select(*self.columns)


@dataclass(frozen=True, eq=False)
class FanInDetector:
    """Emits an alert per receiver and window with at least ``min_senders`` distinct senders in ``rows``."""

    rows: Selection
    windows: TimeWindows
    min_senders: int

    def of(self, feed: DataFrame) -> DataFrame:
        window_index = F.explode(F.sequence(*self.windows.around("ts"))).alias("number")
        breaches = (
            feed.where(self.rows.where)
            .select("namedest", "nameorig", window_index)
            .groupBy("namedest", "number")
            .agg(F.count_distinct("nameorig").alias("size"))
            .where(F.col("size") >= self.min_senders)
        )
        return self.alerts(breaches)

    def alerts(self, breaches: DataFrame) -> DataFrame:
        """Build alerts from rows of receiver, window index (``number``) and sender count (``size``)."""
        window_end = self.windows.bounds(F.col("number"))["window_end"]
        return breaches.select(
            *_build_alert_columns(
                "fan_in_burst", "Critical", "namedest", window_end, "size"
            )
        )


Detector = Rollup | RowDetector | FanInDetector


def _build_burst_detector(
    selection: Selection,
    entity: str | None,
    windows: TimeWindows,
    min_count: int,
    *type_and_severity: str,
) -> Rollup:
    """Alert on windows in which an entity, or the whole network, has at least ``min_count`` rows."""
    return Rollup(
        selection,
        keys=[entity] if entity else [],
        windows=windows,
        report=_build_alert_columns(
            *type_and_severity, entity or F.lit("network"), "window_end", "size"
        ),
        result_key=ALERT_KEY,
        holds=F.col("alert_value") >= min_count,
    )


def large_transfer_detector(min_amount: float = LARGE_AMOUNT) -> RowDetector:
    """Detect transfers above ``min_amount`` into a zero-balance account, which is presumed to be new."""
    is_suspicious = F.expr("txn_type = 'TRANSFER' AND oldbalancedest = 0") & (
        F.col("amount") > min_amount
    )
    alert_columns = _build_alert_columns(
        "high_value_new_account", "Critical", "payment_id", "ts", "amount"
    )
    payments = Selection.payments("amount", "nameorig", "namedest", where=is_suspicious)
    return RowDetector(payments, [*alert_columns, "nameorig", "namedest"])


def fan_in_detector(
    min_senders: int = 12, window: str = "30 minutes", slide: str = "5 minutes"
) -> FanInDetector:
    """Detect many distinct senders paying one account whose balance does not change."""
    balance_unchanged = "oldbalancedest = newbalancedest AND nameorig IS NOT NULL AND namedest IS NOT NULL"
    payments = Selection.payments("namedest", "nameorig", where=balance_unchanged)
    return FanInDetector(payments, TimeWindows(window, slide), min_senders)


def channel_spike_detector(capacity: int = 20, max_load_pct: int = 80) -> Rollup:
    """Detect seconds in which a payment type exceeds ``max_load_pct`` of its per-second capacity."""
    payments = Selection.payments("txn_type", where="txn_type IS NOT NULL")
    min_count = capacity * max_load_pct // 100 + 1
    return _build_burst_detector(
        payments,
        "txn_type",
        TimeWindows("1 second"),
        min_count,
        "channel_spike",
        "Warning",
    )


def off_hours_burst_detector(
    min_payments: int = 47, window: str = "5 minutes", slide: str = "1 minute"
) -> Rollup:
    """Detect bursts of off-hours payments across the whole network."""
    off_hours_payments = Selection.payments(where=utc_hour("ts").isin(*OFF_HOURS))
    windows = TimeWindows(window, slide)
    return _build_burst_detector(
        off_hours_payments, None, windows, min_payments, "off_hours_burst", "Warning"
    )


def structuring_detector(
    min_payments: int = 9,
    window: str = "8 minutes",
    slide: str = "1 minute",
    unit: int = ROUND_AMOUNT_UNIT,
) -> Rollup:
    """Detect bursts of round amounts from one sender, which suggest a large sum being split up."""
    is_round = F.col("nameorig").isNotNull() & (F.col("amount") % unit == 0)
    payments = Selection.payments("nameorig", where=is_round)
    windows = TimeWindows(window, slide)
    return _build_burst_detector(
        payments, "nameorig", windows, min_payments, "structuring", "Critical"
    )


def latency_breach_detector(
    max_ms: float = MAX_BANK_LATENCY_MS, window: str = "5 minutes"
) -> Rollup:
    """Detect windows in which a bank's mean latency exceeds its SLA."""
    has_bank_latency = f"{_IS_BANK_PROBE} AND latency_ms IS NOT NULL"
    return Rollup(
        Selection.probes("bank_id", "latency_ms", where=has_bank_latency),
        keys=["bank_id"],
        windows=TimeWindows(window),
        measures={"total_ms": "sum(latency_ms)"},
        report=_build_alert_columns(
            "latency_breach", "Warning", "bank_id", "window_end", "total_ms / size"
        ),
        result_key=ALERT_KEY,
        holds=F.col("alert_value") > max_ms,
        may_lapse=True,
    )


def timeout_burst_detector(
    min_timeouts: int = 3, window: str = "60 seconds", slide: str = "10 seconds"
) -> Rollup:
    """Detect repeated timeouts on one bank's connection."""
    timeouts = Selection.probes("bank_id", where=f"{_IS_BANK_PROBE} AND timed_out")
    windows = TimeWindows(window, slide)
    return _build_burst_detector(
        timeouts, "bank_id", windows, min_timeouts, "timeout_burst", "Warning"
    )


def get_default_detectors() -> dict[str, Detector]:
    """Return all payment and bank detectors with default thresholds, keyed by alert table name."""
    return {
        "large_transfer_alerts": large_transfer_detector(),
        "fan_in_alerts": fan_in_detector(),
        "channel_spike_alerts": channel_spike_detector(),
        "off_hours_alerts": off_hours_burst_detector(),
        "structuring_alerts": structuring_detector(),
        "bank_latency_alerts": latency_breach_detector(),
        "bank_timeout_alerts": timeout_burst_detector(),
    }


def build_daily_report_alerts(report: DataFrame) -> DataFrame:
    """Build an informational alert with the flagged count at the end of each reported day."""
    end_of_day = utc_midnight(F.date_add("event_date", 1))
    return report.select(
        *_build_alert_columns(
            "daily_fraud_report", "Info", "event_date", end_of_day, "flagged_count"
        )
    )


def build_watchlist_alerts(history: DataFrame) -> DataFrame:
    """Build an informational alert with the mule watchlist's size at each review that changes it."""
    changes = (
        history.selectExpr(
            "stack(2, listed_at, 1, delisted_at, -1) AS (review, change)"
        )
        .where("review IS NOT NULL")
        .groupBy("review")
        .agg(F.sum("change").alias("change"))
    )
    # An unpartitioned window is safe here: there is at most one row per week.
    watchlist_sizes = changes.withColumn(
        "listed", F.sum("change").over(Window.orderBy("review"))
    )
    return watchlist_sizes.select(
        *_build_alert_columns(
            "mule_watchlist_updated", "Info", F.lit("watchlist"), "review", "listed"
        )
    )


def union_alerts(alerts: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, (df.select(*ALERT_COLUMNS) for df in alerts))


def detect_all_alerts(feed: DataFrame, probes: DataFrame) -> DataFrame:
    """Run all payment and bank detectors with default thresholds and union their alerts."""
    tables = {"payment_feed": feed, "probes": probes}
    return union_alerts(
        detector.of(tables[detector.rows.table])
        for detector in get_default_detectors().values()
    )


def build_alert_queue(
    alerts: DataFrame,
    queue_size: int = ALERT_QUEUE_SIZE,
    num_shown: int = 7,
    num_recent: int = 4,
) -> DataFrame:
    """Return the latest alerts. System status is critical if any of the latest ``num_recent`` is."""
    is_critical = F.expr(f"bool_or(queue_no <= {num_recent} AND severity = 'Critical')")
    status = F.when(is_critical.over(Window.partitionBy()), "critical").otherwise(
        "operational"
    )
    return rank_top_n(alerts, _newest_first_order(), queue_size, "queue_no").select(
        "queue_no",
        *ALERT_COLUMNS,
        (F.col("queue_no") <= num_shown).alias("is_shown"),
        status.alias("system_status"),
    )


def build_alert_log(
    alerts: DataFrame,
    queue_size: int = ALERT_QUEUE_SIZE,
    num_shown: int = 7,
    num_recent: int = 4,
) -> DataFrame:
    """Rank all alerts as in :func:`build_alert_queue`, adding the system status just after each."""
    indexed = materialize(
        with_row_index(alerts, [], _newest_first_order(), "newer_alerts")
    )
    affected_indices = f"explode(sequence(newer_alerts - {num_recent - 1}, newer_alerts)) AS newer_alerts"
    critical_indices = indexed.where("severity = 'Critical'").selectExpr(
        affected_indices, "'critical' AS status"
    )
    return indexed.join(critical_indices.distinct(), "newer_alerts", "left").selectExpr(
        "newer_alerts + 1 AS queue_no",
        *ALERT_COLUMNS,
        f"newer_alerts < {queue_size} AS in_queue",
        f"newer_alerts < {num_shown} AS is_shown",
        "coalesce(status, 'operational') AS system_status",
    )


def _newest_first_order() -> list[Column | str]:
    return [F.desc("alert_ts"), "alert_type", "entity"]
