"""A group of streaming queries that start, stop and resume together."""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache, partial, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from payweir.operators.cleaning import deduplicate_messages
from payweir.operators.rollups import Selection
from payweir.sources.batch_tables import PartitionedTable, SnapshotTable, StoredTable
from payweir.sources.schemas import TABLE_SCHEMAS, to_ddl
from payweir.sources.tables import create_local_dataframe, read_table_stream
from payweir.streaming.seen import DEDUP_KEYS, SeenIds
from payweir.workspace import (
    materialize,
    resolve_output_dir,
    path_exists,
    run_concurrently_as_list,
    scratch_scope,
    get_shuffle_partitions,
)

_QUERY_SETTINGS = {
    # Keep state on executor disk rather than on the heap, and checkpoint only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Required for timestamp predicate pushdown when later batches read stored rows.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
_settings_lock = threading.Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Runtime options for a streaming job.

    ``interval``: the trigger interval, such as '30 seconds', for a job that runs until stopped.
    If unset, the job processes all available data and returns.

    ``lateness``: a watermark delay, such as '7 days'. If set, dashboards and alerts drop rows that
    arrive later than that, and retain only the ids within the watermark, in Spark's state store.
    It cannot be enabled or disabled when resuming from an existing output directory.

    ``files_per_batch``: the maximum number of input files per micro-batch.
    """

    interval: str | None = None
    lateness: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = StreamOptions()


class _Subscriber(NamedTuple):
    rows: Selection
    update: Callable[[DataFrame, int], None]
    writes: Sequence[StoredTable]
    panels: Sequence["Panel"]


class StreamJob:
    """Context manager that waits on exit for all queries started in the block to terminate.

    Tables and checkpoints share one output directory. Rerunning a job on the same directory
    resumes it, and fails if tables exist without their checkpoint. If one query fails, the others
    are stopped and its error is raised.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        options: StreamOptions = AVAILABLE_NOW,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.options = options
        self.folder = resolve_output_dir(spark, output_dir)
        self.queries: list[StreamingQuery] = []
        self.no_rows = cache(
            lambda table_name: create_local_dataframe(
                spark, [], to_ddl(TABLE_SCHEMAS[table_name])
            )
        )
        self._sharing: dict[str, list[_Subscriber]] | None = None

    def __enter__(self) -> "StreamJob":
        return self

    def __exit__(self, exc_type, *_) -> None:
        try:
            if not exc_type:
                self._await_queries()
        finally:
            self.stop()

    def _await_queries(self) -> None:
        active_queries = self.queries
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def state_path(self, query_name: str, table_name: str) -> str:
        """Return the path of a query's internal state table."""
        return self.path(f"state/{query_name}/{table_name}")

    def source(self, table_name: str) -> DataFrame:
        return read_table_stream(
            self.spark, self.data_dir, table_name, self.options.files_per_batch
        )

    def feed(self) -> DataFrame:
        return self.source("payment_feed")

    def follow(
        self,
        name: str,
        selection: Selection,
        process_batch: Callable[[DataFrame, int], None],
        sinks: Sequence[StoredTable],
        panels: Sequence["Panel"] = (),
    ) -> None:
        """Like :meth:`for_each_batch`, but deduplicate rows across the whole stream.

        ``process_batch`` may scan its input repeatedly, and ``panels`` are refreshed after it runs.
        """
        subscriber = _Subscriber(selection, process_batch, sinks, panels)
        if self._sharing is None:
            self._start_followers(name, selection.table, [subscriber])
        else:
            self._sharing.setdefault(selection.table, []).append(subscriber)

    @contextmanager
    def sharing_inputs(self) -> Iterator[None]:
        """Combine all :meth:`follow` calls in the block into one query per input table."""
        subscribers_by_table = self._sharing = {}
        try:
            yield
        finally:
            self._sharing = None
        for table_name, subscribers in subscribers_by_table.items():
            self._start_followers(f"shared_{table_name}", table_name, subscribers)

    def _start_followers(
        self, name: str, table_name: str, subscribers: Sequence[_Subscriber]
    ) -> None:
        subscribers_by_flag = {
            f"_wanted_{index}": sub for index, sub in enumerate(subscribers)
        }
        columns = dict.fromkeys(
            column for sub in subscribers for column in sub.rows.columns
        )
        stream_df = (
            self.source(table_name)
            .where(reduce(or_, (sub.rows.where for sub in subscribers)))
            .select(
                *columns,
                *(
                    sub.rows.where.alias(flag)
                    for flag, sub in subscribers_by_flag.items()
                ),
            )
        )
        dedup_key, seen_ids = DEDUP_KEYS[table_name], None
        if self.options.lateness and dedup_key.time:
            stream_df = stream_df.withWatermark(dedup_key.time, self.options.lateness)
            stream_df = deduplicate_messages(
                stream_df, [dedup_key.id, dedup_key.time, *dedup_key.scope]
            )
        else:
            seen_ids = SeenIds(self.spark, self.state_path(name, "seen_ids"), dedup_key)
        panels = dict.fromkeys(panel for sub in subscribers for panel in sub.panels)

        def dispatch_batch(batch_df: DataFrame, batch_id: int) -> None:
            new_df = materialize(
                seen_ids.unseen(batch_df, batch_id) if seen_ids else batch_df
            )
            tasks = [partial(seen_ids.record, new_df, batch_id)] if seen_ids else []
            for flag, sub in subscribers_by_flag.items():
                subscriber_df = new_df.where(flag).select(*sub.rows.columns)
                tasks.append(partial(sub.update, subscriber_df, batch_id))
            run_concurrently_as_list(new_df.sparkSession, *tasks)
            run_concurrently_as_list(self.spark, *(panel.refresh for panel in panels))

        sinks = [sink for sub in subscribers for sink in sub.writes]
        self.for_each_batch(
            name, stream_df, dispatch_batch, [seen_ids, *sinks] if seen_ids else sinks
        )

    def for_each_batch(
        self,
        name: str,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        sinks: Sequence[StoredTable] = (),
    ) -> None:
        """Start a query. After a failure, the last batch is replayed with the same batch id.

        ``sinks`` are the tables that ``process_batch`` writes to under those batch ids.
        """

        def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                process_batch(batch_df, batch_id)

        writer = stream_df.writeStream.outputMode("update").foreachBatch(
            process_with_cleanup
        )
        self._start(name, writer, sinks)

    def _start(
        self, name: str, writer: DataStreamWriter, sinks: Sequence[StoredTable]
    ) -> None:
        checkpoint_dir = self.path(f"_checkpoints/{name}")
        interval = self.options.interval
        metadata_path = f"{checkpoint_dir}/metadata"
        previous_query_id = None
        if path_exists(self.spark, metadata_path):
            previous_query_id = (
                self.spark.read.json(metadata_path, "id string").first().id
            )
        for sink in sinks:
            sink.claim(previous_query_id)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with _apply_default_settings(self.spark):
            query = (
                writer.option("checkpointLocation", checkpoint_dir)
                .trigger(**trigger)
                .start()
            )
        self.queries.append(query)
        for sink in sinks:
            sink.claim(query.id)

    def partitioned_table(
        self,
        name: str,
        partition_col: str,
        key_col: str,
        schema: str,
        time_col: str | None = None,
    ) -> PartitionedTable:
        return PartitionedTable(
            self.spark, self.path(name), partition_col, key_col, schema, time_col
        )


class Panel(SnapshotTable):
    """A small derived table that any of a job's queries may refresh."""

    def __init__(self, job: StreamJob, name: str, build: Callable[[], DataFrame]):
        super().__init__(job.spark, job.path(name), build().schema)
        self._build = build
        self._lock = threading.Lock()
        self._is_stale = False

    def refresh(self) -> None:
        """Rebuild the snapshot. Calls waiting on a running refresh are coalesced into one."""
        self._is_stale = True
        with self._lock:
            if not self._is_stale:
                return
            self._is_stale = False
            try:
                self.replace(self.next_batch(), self._build())
            except BaseException:
                self._is_stale = True
                raise


@contextmanager
def _apply_default_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A query copies them at startup."""
    with _settings_lock:
        shuffle_conf = {"spark.sql.shuffle.partitions": get_shuffle_partitions(spark)}
        defaults = _QUERY_SETTINGS | shuffle_conf
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
