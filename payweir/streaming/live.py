"""Result tables maintained incrementally by merging each micro-batch into stored aggregates.

Windows are never finalized, so late rows are always counted. Cost still scales with batch size:
each batch reads only the aggregates for its keys and time ranges, and upserts those that changed.
Spark's state store is not used.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from payweir.functions.numeric import as_expression
from payweir.operators.alerts import ALERT_KEY, Detector, FanInDetector, RowDetector
from payweir.operators.rollups import Rollup
from payweir.primitives import presence
from payweir.sources.batch_tables import KeyedTable
from payweir.sources.layouts import SortLayout
from payweir.streaming.job import Panel, StreamJob
from payweir.workspace import materialize, run_concurrently_as_list


class LiveTable(ABC):
    """Maintains a ``table`` equal to ``report.of`` applied to all rows received so far."""

    def __init__(self, job: StreamJob, name: str, report: Detector, key: Sequence[str]):
        self.job = job
        self.name = name
        self.report = report
        schema = report.of(job.no_rows(report.rows.table)).schema
        self.table = KeyedTable(job.spark, job.path(name), key, schema)
        self._state: list[KeyedTable] = []

    def start(self, *panels: Panel) -> KeyedTable:
        """Subscribe to the input stream and refresh the panels after each batch."""
        sinks = [self.table, *self._state]
        self.job.follow(self.name, self.report.rows, self.update, sinks, panels)
        return self.table

    @abstractmethod
    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch that has been deduplicated against earlier batches."""

    def state_table(
        self,
        table_name: str,
        key: Sequence[str],
        schema: StructType | str,
        layout: SortLayout,
    ) -> KeyedTable:
        path = self.job.state_path(self.name, table_name)
        self._state.append(KeyedTable(self.job.spark, path, key, schema, layout))
        return self._state[-1]

    def publish(
        self, batch_id: int, results_df: DataFrame, keep_condition: Column | None = None
    ) -> None:
        """Upsert results. A replayed batch is not rewritten, as it may have concurrent readers."""
        if self.table.next_batch() != batch_id + 1:
            self.table.upsert(batch_id, results_df, keep_condition)


class LiveRollup(LiveTable):
    """Stores one aggregate per key and pane, and retracts results that no longer qualify."""

    def __init__(self, job: StreamJob, name: str, rollup: Rollup):
        super().__init__(job, name, rollup, rollup.result_key)
        schema = rollup.totals(job.no_rows(rollup.rows.table)).schema
        layout = (
            SortLayout(ranged=["pane"])
            if rollup.windows
            else SortLayout(hashed=rollup.keys)
        )
        self.totals = self.state_table("totals", rollup.total_key, schema, layout)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        rollup = self.report
        deltas_df = self.report.totals(batch_df)
        # Re-aggregating an affected window also requires its other panes.
        margin = rollup.windows.length - rollup.windows.pane if rollup.windows else 0
        join_keys = rollup.keys if margin else rollup.total_key
        self.settle(
            batch_id,
            deltas_df,
            self.totals.lookup(deltas_df, join_keys, batch_id, margin),
        )

    def settle(self, batch_id: int, deltas_df: DataFrame, stored_df: DataFrame) -> None:
        rollup = self.report
        combined_df = deltas_df.withColumn("changes", F.lit(1)).unionByName(
            stored_df, allowMissingColumns=True
        )
        totals_df = materialize(rollup.merged(combined_df, rollup.total_key))
        results_df = rollup.reported(rollup.by_window(totals_df).where("changes > 0"))
        evaluated_df = results_df.withColumn("holds", as_expression(rollup.holds))
        evaluated_df = evaluated_df if rollup.may_lapse else evaluated_df.where("holds")
        run_concurrently_as_list(
            totals_df.sparkSession,
            partial(self.totals.upsert, batch_id, totals_df.where("changes > 0")),
            partial(self.publish, batch_id, evaluated_df, F.col("holds")),
        )


class LiveRowAlerts(LiveTable):
    def __init__(self, job: StreamJob, name: str, detector: RowDetector):
        super().__init__(job, name, detector, ALERT_KEY)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self.publish(batch_id, batch_df.select(*self.report.columns))


class LiveFanIn(LiveTable):
    """Stores merged ``intervals`` per receiver and sender, and sender count deltas in ``steps``."""

    _PAIR = ("namedest", "nameorig")

    def __init__(self, job: StreamJob, name: str, detector: FanInDetector):
        super().__init__(job, name, detector, ALERT_KEY)
        self.intervals = self.state_table(
            "intervals",
            [*self._PAIR, "epoch", "opens"],
            "namedest string, nameorig string, epoch bigint, opens bigint, closes bigint",
            SortLayout(["epoch"], self._PAIR),
        )
        self.steps = self.state_table(
            "steps",
            ["namedest", "epoch", "edge"],
            "namedest string, epoch bigint, edge bigint, step bigint",
            SortLayout(["epoch"], ["namedest"]),
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        new_intervals_df = presence.build_presence_intervals(
            batch_df, self._PAIR, *self.report.windows.around("ts")
        )
        stored_intervals_df = self.intervals.lookup(
            new_intervals_df, [*self._PAIR, "epoch"], batch_id
        )
        deltas_df = materialize(
            presence.compute_interval_deltas(
                new_intervals_df, stored_intervals_df, self._PAIR
            )
        )
        stored_steps_df = self.steps.lookup(deltas_df, ["namedest", "epoch"], batch_id)
        steps_df = materialize(
            presence.steps(deltas_df, ["namedest"])
            .withColumn("has_moved", F.lit(True))
            .unionByName(stored_steps_df, allowMissingColumns=True)
            .groupBy(self.steps.key)
            .agg(F.sum("step").alias("step"), F.bool_or("has_moved").alias("has_moved"))
        )
        # An interval with the same start as its replacement is overwritten, so needs no delete.
        interval_updates_df = deltas_df.where("weight > 0 OR opens != merged_opens")
        fan_in_windows_df = presence.find_windows_with_min_size(
            steps_df, ["namedest"], self.report.min_senders
        )
        run_concurrently_as_list(
            batch_df.sparkSession,
            partial(
                self.intervals.upsert,
                batch_id,
                interval_updates_df,
                F.col("weight") > 0,
            ),
            partial(
                self.steps.upsert,
                batch_id,
                steps_df.where("has_moved"),
                F.col("step") != 0,
            ),
            partial(self.publish, batch_id, self.report.alerts(fan_in_windows_df)),
        )


def create_live_table(job: StreamJob, name: str, report: Detector) -> LiveTable:
    """Create the live table for a rollup or other detector, without starting it."""
    table_classes = {
        Rollup: LiveRollup,
        RowDetector: LiveRowAlerts,
        FanInDetector: LiveFanIn,
    }
    return table_classes[type(report)](job, name, report)
