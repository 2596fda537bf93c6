"""Parquet tables that a single writer updates in numbered batches.

Batch writes are idempotent: a retry never duplicates rows, and earlier batches stay readable in the
meantime. A table instance deletes the folders it wrote a grace period after they are superseded.
Folders from earlier job runs are kept, and ``superseded_folders`` lists them for a retention job.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from payweir.functions.clock import HOUR, time_bucket
from payweir.primitives.extents import Extent
from payweir.primitives.joins import anti_join, is_broadcastable, join_null_safe
from payweir.sources.compaction import (
    GRACE_BATCHES,
    Compactor,
    Run,
    list_runs,
    read_runs,
)
from payweir.sources.layouts import BUCKET_COLUMN, UNSORTED, SortLayout
from payweir.sources.tables import create_local_dataframe
from payweir.workspace import (
    resolve_hadoop_path,
    glob_paths,
    materialize,
    path_exists,
    get_shuffle_partitions,
)

# Fan-in of a keyed table's tiered compaction: each tier merges this many batches of the tier below.
# Readers depend on this value, so it must not change during the lifetime of a table.
MERGE_EVERY = 16


class CheckpointMismatchError(RuntimeError):
    """Raised when a streaming query tries to write to a table owned by a different query."""


def _as_struct(schema: StructType | str | None) -> StructType | None:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _with_batch_field(schema: StructType) -> StructType:
    return StructType([*schema, StructField("batch", LongType())])


class StoredTable:
    """Base class for file-based tables whose rows are tagged with a single writer's batch ids."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        self.spark = spark
        self.path = path
        self.schema = _as_struct(schema)

    def claim(self, writer_id: str | None) -> None:
        """Register ``writer_id`` as the table's owner, or raise if another writer owns it.

        Pass None for a writer that has no id yet. A stream that loses its checkpoint restarts at
        batch 0, so without this check its batches would be mistaken for retries.
        """
        marker_prefix = f"{self.path}/_writer-"
        owner_ids = {
            path.rpartition("/_writer-")[2]
            for path in glob_paths(self.spark, marker_prefix + "*")
        }
        if owner_ids - {writer_id}:
            raise CheckpointMismatchError(
                f"{self.path} was written by query {min(owner_ids - {writer_id})}. "
                "Restore its checkpoint, or start again in a new folder."
            )
        if writer_id and not owner_ids:
            filesystem, hadoop_path = resolve_hadoop_path(
                self.spark, marker_prefix + writer_id
            )
            filesystem.create(hadoop_path).close()


class BatchTable(StoredTable):
    """A table stored as ``path/batch=N`` folders, each committed by its ``_SUCCESS`` marker.

    With a ``schema``, the table can be read before its first batch. Otherwise the schema is
    inferred from the files.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        super().__init__(spark, path, schema)
        self._written: set[int] = set()

    def live_batches(self, before: int | None = None) -> list[int]:
        """Return the batch ids that make up the table, optionally as of just before a batch."""
        batch_ids = self._stored_batches()
        # A batch is retried until it succeeds, so only the latest can be incomplete.
        if batch_ids and not path_exists(
            self.spark, f"{self.path}/batch={batch_ids[-1]}/_SUCCESS"
        ):
            batch_ids.pop()
        return [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]

    def next_batch(self) -> int:
        return max(self.live_batches(), default=-1) + 1

    def read(self, before: int | None = None) -> DataFrame:
        return self._scan(self.live_batches(before), self.schema).drop("batch")

    def superseded_folders(self) -> list[str]:
        """Return the folders no longer needed to read the table or to retry its last batch."""
        latest_id = self.next_batch() - 1
        required_ids = {*self.live_batches(), *self.live_batches(latest_id)}
        superseded_ids = (
            n for n in self._stored_batches() if n < latest_id and n not in required_ids
        )
        return [f"{self.path}/batch={batch_id}" for batch_id in superseded_ids]

    def _stored_batches(self) -> list[int]:
        folders = glob_paths(self.spark, f"{self.path}/batch=*")
        return sorted(int(folder.rpartition("=")[2]) for folder in folders)

    def _write(
        self, batch_id: int, rows: DataFrame, layout: SortLayout = UNSORTED
    ) -> None:
        if batch_id < self.next_batch() - 1:
            raise ValueError(
                f"{self.path} is past batch {batch_id}. Was its checkpoint lost?"
            )
        writer = layout.writer(rows).mode("overwrite")
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.parquet(f"{self.path}/batch={batch_id}")

    def _retire_superseded(self, batch_id: int) -> None:
        """Record the write and delete this instance's superseded batches past the grace period."""
        self._written.add(batch_id)
        cutoff = batch_id - GRACE_BATCHES
        if old_ids := {
            written_id for written_id in self._written if written_id < cutoff
        }:
            for written_id in old_ids.difference(self.live_batches(cutoff)):
                filesystem, hadoop_path = resolve_hadoop_path(
                    self.spark, f"{self.path}/batch={written_id}"
                )
                filesystem.delete(hadoop_path, True)
                self._written.remove(written_id)

    def _scan(self, batch_ids: Sequence[int], schema: StructType | None) -> DataFrame:
        """Read the given batches, including the ``batch`` partition column."""
        if batch_ids:
            reader = (
                self.spark.read.schema(_with_batch_field(schema))
                if schema
                else self.spark.read
            )
            folders = [f"{self.path}/batch={batch_id}" for batch_id in batch_ids]
            return reader.option("basePath", self.path).parquet(*folders)
        if schema is None:
            raise FileNotFoundError(f"{self.path} has no complete batch yet.")
        return create_local_dataframe(self.spark, [], _with_batch_field(schema))


class AppendTable(BatchTable):
    """An append-only table. Small batches are compacted as described in :mod:`~.compaction`."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        super().__init__(spark, path, schema)
        self._stored_schema = self.schema and _with_batch_field(self.schema)
        self._compactor = Compactor(self._stored_schema)

    def append(self, batch_id: int, rows: DataFrame) -> None:
        previous_runs, _ = list_runs(self.spark, self.path)
        self._write(batch_id, rows)
        self._compactor.after_batch(
            rows.sparkSession, batch_id, self.path, previous_runs
        )

    def read(self, before: int | None = None) -> DataFrame:
        end_batch_id = (
            self.next_batch() if before is None else min(before, self.next_batch())
        )
        runs = [
            run
            for run in list_runs(self.spark, self.path)[0]
            if run.first < end_batch_id
        ]
        if not runs:
            return super().read(before)
        rows = read_runs(self.spark, runs, self.path, self._stored_schema)
        return rows.where(F.col("batch") < end_batch_id).drop("batch")

    def superseded_folders(self) -> list[str]:
        return [run.path for run in list_runs(self.spark, self.path)[1]]

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read one batch. It must be the latest, as earlier ones may have been compacted."""
        return self._scan([batch_id], self.schema).drop("batch")


class SnapshotTable(BatchTable):
    """A table that exposes only its latest batch, for small results that are fully recomputed."""

    def live_batches(self, before: int | None = None) -> list[int]:
        return super().live_batches(before)[-1:]

    def replace(self, batch_id: int, rows: DataFrame) -> None:
        self._write(batch_id, rows)
        self._retire_superseded(batch_id)


class KeyedTable(BatchTable):
    """A merge-on-read table that exposes the latest row for each key.

    A batch stores only its changes, so small batches are cheap. Tiered compaction keeps write
    amplification logarithmic. Each batch is written in the ``layout`` that :meth:`lookup` requires.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: StructType | str | None = None,
        layout: SortLayout = UNSORTED,
    ):
        super().__init__(spark, path, schema)
        self.key, self.layout = list(key), layout

    def live_batches(self, before: int | None = None) -> list[int]:
        live_ids = []
        for batch_id in reversed(super().live_batches(before)):
            if not live_ids or batch_id < _get_first_merged_batch(live_ids[-1]):
                live_ids.append(batch_id)
        return live_ids[::-1]

    def upsert(
        self, batch_id: int, rows: DataFrame, keep: Column | None = None
    ) -> None:
        """Upsert ``rows``, which must be unique by key. Rows that fail ``keep`` act as deletes."""
        keep_condition = F.lit(True) if keep is None else keep
        changes = rows.select(
            *(self.schema or rows.schema).names, keep_condition.alias("_kept")
        )
        first_merged_id = _get_first_merged_batch(batch_id)
        if first_merged_id < batch_id and (
            ids_to_merge := [
                n for n in self.live_batches(batch_id) if n >= first_merged_id
            ]
        ):
            changes = self._merged(ids_to_merge, materialize(changes))
        # A tombstone is needed only while an earlier batch may still contain its key.
        self._write(
            batch_id,
            changes if first_merged_id else changes.where("_kept"),
            self.layout,
        )
        self._retire_superseded(batch_id)

    def read(
        self,
        before: int | None = None,
        matching: DataFrame | None = None,
        where: Column | str = "true",
    ) -> DataFrame:
        """Read the current rows, filtered by ``where`` and semi-joined to ``matching``.

        Both filters may reference only columns that never change for a key.
        """
        return (
            self._latest(self.live_batches(before), matching, where)
            .where("_kept")
            .drop("_kept")
        )

    def lookup(
        self,
        lookup_keys: DataFrame,
        join_columns: Sequence[str],
        before: int | None = None,
        reach: int = 0,
    ) -> DataFrame:
        """Return the current rows near ``lookup_keys`` that match one of them on ``join_columns``.

        Reads only the pages selected by :meth:`SortLayout.near`. All lookup columns must be part of
        the table's key.
        """
        columns = dict.fromkeys(
            [*join_columns, *self.layout.ranged, *self.layout.hashed]
        )
        rows = self._versions_near(
            lookup_keys.select(*columns).distinct(), before, reach
        )
        if join_columns:
            rows = join_null_safe(
                rows,
                lookup_keys.select(*join_columns).distinct(),
                join_columns,
                "left_semi",
            )
        return self._newest(rows).where("_kept").select(*self.schema.names)

    def _versions(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read all row versions in the given batches, including superseded rows and tombstones."""
        metadata_fields = [
            StructField("_kept", BooleanType()),
            StructField(BUCKET_COLUMN, IntegerType()),
        ]
        return self._scan(
            batch_ids, self.schema and StructType([*self.schema, *metadata_fields])
        )

    def _versions_near(
        self, lookup_keys: DataFrame, before: int | None, reach: int = 0
    ) -> DataFrame:
        batch_ids = self.live_batches(before)
        rows = self._versions(batch_ids)
        return (
            self.layout.near(rows, lookup_keys, reach)
            if batch_ids
            else rows.drop(BUCKET_COLUMN)
        )

    def _newest(self, versions: DataFrame) -> DataFrame:
        latest_row = F.max_by(F.struct(*versions.drop("batch").columns), "batch").alias(
            "newest"
        )
        return versions.groupBy(*self.key).agg(latest_row).select("newest.*")

    def _merged(self, batch_ids: Sequence[int], changes: DataFrame) -> DataFrame:
        """Merge ``changes`` with the given earlier batches to produce a compacted batch."""
        return self._overlay(self._latest(batch_ids), changes)

    def _latest(
        self,
        batch_ids: Sequence[int],
        matching: DataFrame | None = None,
        where: Column | str = "true",
    ) -> DataFrame:
        """Return the latest row for each key in the given batches, including tombstones."""

        def scan_filtered(ids_to_scan: Sequence[int]) -> DataFrame:
            rows = self._versions(ids_to_scan).drop(BUCKET_COLUMN).where(where)
            return (
                rows
                if matching is None
                else rows.join(matching, matching.columns, "left_semi")
            )

        rows = scan_filtered(batch_ids[:1]).drop("batch")
        return (
            self._overlay(rows, self._newest(scan_filtered(batch_ids[1:])))
            if batch_ids[1:]
            else rows
        )

    def _overlay(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        """Apply ``changes`` to ``base``.

        The base is usually much larger than the changes, so it is anti-joined, not re-aggregated.
        """
        unchanged = join_null_safe(
            base, changes.select(*self.key), self.key, "left_anti"
        )
        return unchanged.unionByName(changes)


def _get_first_merged_batch(batch_id: int) -> int:
    """Return the id of the earliest batch whose changes are included in the given batch."""
    span = 1
    while batch_id and batch_id % (span * MERGE_EVERY) == 0:
        span *= MERGE_EVERY
    return 0 if batch_id == span > 1 else batch_id - span + 1


class PartitionedTable(StoredTable):
    """An insert-only table, deduplicated by key, with :mod:`~.compaction` runs in each partition.

    Duplicates of a row must have the same integer key, partition and, if configured, timestamp
    ``time``; none of these may be null. Deduplication then scans only the stored rows close to the
    batch's values in all three columns, regardless of how much history the table holds.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition: str,
        key: str,
        schema: StructType | str,
        time: str | None = None,
    ):
        super().__init__(spark, path, schema)
        self.partition, self.key = partition, key
        self._order = [time, key] if time else [key]
        self._hour = [time_bucket(time, HOUR)] if time else []
        data_schema = StructType(
            [field for field in self.schema if field.name != partition]
        )
        self._compactor = Compactor(_with_batch_field(data_schema), self._order)

    def insert_new(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Insert the rows whose keys are new. ``rows`` must be materialized and deduplicated.

        Returns the rows that no earlier batch inserted, so a retried batch gets the same result.
        """
        extent = Extent(rows, self._order, self.partition, *self._hour)
        if not extent.clusters:
            return rows
        partition_glob = self._folders({cluster[0] for cluster in extent.clusters})
        previous_runs, _ = list_runs(self.spark, partition_glob)
        existing_rows = self._scan(previous_runs).where(extent.covers())
        new_rows = anti_join(rows, existing_rows, [self.key])
        sort_columns = [self.partition, *self._order]
        # A small batch writes one file per table partition. Otherwise, range partitioning keeps the
        # file count low while still splitting large table partitions across tasks.
        num_partitions = get_shuffle_partitions(self.spark)
        repartitioned = (
            new_rows.coalesce(1)
            if is_broadcastable(rows)
            else new_rows.repartitionByRange(num_partitions, *sort_columns)
        )
        (
            repartitioned.sortWithinPartitions(*sort_columns)
            .withColumn("batch", F.lit(batch_id).cast("bigint"))
            .write.parquet(
                self.path, mode="append", partitionBy=[self.partition, "batch"]
            )
        )
        self._compactor.after_batch(
            rows.sparkSession, batch_id, partition_glob, previous_runs
        )
        return anti_join(
            rows, existing_rows.where(F.col("batch") < batch_id), [self.key]
        )

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        live_runs, _ = list_runs(self.spark, self._folders(partitions))
        return self._scan(live_runs).select(*self.schema.names)

    def live_folders(self) -> list[str]:
        """Return the plain Parquet folders that make up the table, for external readers."""
        return [run.path for run in list_runs(self.spark, self._folders())[0]]

    def superseded_folders(self) -> list[str]:
        return [run.path for run in list_runs(self.spark, self._folders())[1]]

    def _folders(self, partitions: Iterable | None = None) -> str:
        value_glob = (
            "*" if partitions is None else f"{{{','.join(map(str, partitions))}}}"
        )
        return f"{self.path}/{self.partition}={value_glob}"

    def _scan(self, runs: Sequence[Run]) -> DataFrame:
        schema = _with_batch_field(self.schema)
        if not runs:
            return create_local_dataframe(self.spark, [], schema)
        return read_runs(self.spark, runs, self.path, schema)
