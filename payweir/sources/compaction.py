"""Crash-safe compaction of the small files written by a streaming query.

A folder stores its rows in runs: ``batch=N`` for a single batch and ``merged=FIRST-LAST-ID`` for
several. A merged run is committed once Spark writes its ``_SUCCESS`` marker, and then supersedes
the runs it covers. Nothing is renamed or modified in place, so cleanup can be deferred.
"""

import math
import uuid
from collections.abc import Sequence
from functools import partial, reduce
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from payweir.workspace import resolve_hadoop_path, glob_paths, run_concurrently_as_list

# Minimum number of eligible runs for a merge. Runs that reach the target size are not rewritten.
RUNS_PER_MERGE = 8
TARGET_RUN_BYTES = 128 << 20
# Number of batches to retain a superseded folder for, in case it is still being read.
GRACE_BATCHES = 16

_MAX_CONCURRENT_MERGES = 16


class Run(NamedTuple):
    """A subfolder of ``home`` holding the rows of batches ``first`` to ``last`` inclusive."""

    home: str
    first: int
    last: int
    path: str

    @classmethod
    def at(cls, path: str) -> "Run":
        parent_path, _, name = path.rpartition("/")
        batch_ids = name.partition("=")[2].split("-")[:2]
        return cls(parent_path, int(batch_ids[0]), int(batch_ids[-1]), path)


def list_runs(spark: SparkSession, homes: str) -> tuple[list[Run], list[Run]]:
    """Return sorted lists of live and superseded runs in folders matching the glob ``homes``."""
    success_markers = glob_paths(spark, f"{homes}/merged=*/_SUCCESS")
    paths = glob_paths(spark, f"{homes}/batch=*") + [
        marker.rpartition("/")[0] for marker in success_markers
    ]
    live_runs, superseded_runs = [], []
    for run in sorted(map(Run.at, paths), key=lambda run: run._replace(last=-run.last)):
        is_superseded = (
            live_runs
            and live_runs[-1].home == run.home
            and run.first <= live_runs[-1].last
        )
        (superseded_runs if is_superseded else live_runs).append(run)
    return live_runs, superseded_runs


def read_runs(
    spark: SparkSession, runs: Sequence[Run], base: str, schema: StructType | None
) -> DataFrame:
    """Read one or more runs, including ``batch`` and any partition columns below ``base``."""

    def read_paths(paths: list[str]) -> DataFrame:
        reader = spark.read.schema(schema) if schema else spark.read
        return reader.option("basePath", base).parquet(*paths).drop("merged")

    batch_paths = [run.path for run in runs if run.first == run.last]
    merged_paths = [run.path for run in runs if run.first < run.last]
    return reduce(
        DataFrame.unionByName,
        map(read_paths, filter(None, (batch_paths, merged_paths))),
    )


def find_compaction_start(run_sizes: Sequence[int]) -> int | None:
    """Return the index of the first run to compact, or None if no compaction is needed.

    A run is eligible only once the later runs add up to at least its size. This keeps write
    amplification logarithmic, and the runs awaiting compaction decrease geometrically in size.
    """
    for start in range(len(run_sizes) - RUNS_PER_MERGE + 1):
        if (
            run_sizes[start] <= sum(run_sizes[start + 1 :])
            and max(run_sizes[start:]) < TARGET_RUN_BYTES
        ):
            return start
    return None


class Compactor:
    """Compacts a single-writer table, deleting only runs created by the current writer instance."""

    def __init__(self, schema: StructType | None, order: Sequence[str] = ("batch",)):
        self.schema, self.order = schema, order
        self._own: set[Run] = set()
        self._expiries: dict[Run, int] = {}

    def after_batch(
        self, spark: SparkSession, batch: int, homes: str, earlier: Sequence[Run]
    ) -> None:
        """Compact the folders that a batch wrote to and delete expired runs.

        ``earlier`` lists those folders' runs before the write. The batch's own runs are not
        compacted, since it may be retried.
        """
        live_runs, _ = list_runs(spark, homes)
        self._own.update(
            run for run in set(live_runs).difference(earlier) if run.first == batch
        )
        finalized_groups = groupby(
            (run for run in live_runs if run.last < batch), lambda run: run.home
        )
        runs_by_folder = [list(runs) for _, runs in finalized_groups]
        candidates = [runs for runs in runs_by_folder if len(runs) >= RUNS_PER_MERGE]
        for start in range(0, len(candidates), _MAX_CONCURRENT_MERGES):
            chunk = candidates[start : start + _MAX_CONCURRENT_MERGES]
            run_concurrently_as_list(
                spark, *(partial(self._merge, spark, runs, batch) for runs in chunk)
            )
        for run in [run for run, expiry in self._expiries.items() if expiry <= batch]:
            filesystem, hadoop_path = resolve_hadoop_path(spark, run.path)
            filesystem.delete(hadoop_path, True)
            del self._expiries[run]

    def _merge(self, spark: SparkSession, runs: Sequence[Run], batch: int) -> None:
        run_sizes = [_get_run_size_bytes(spark, run) for run in runs]
        if (start := find_compaction_start(run_sizes)) is None:
            return
        runs, num_files = runs[start:], max(
            math.ceil(sum(run_sizes[start:]) / TARGET_RUN_BYTES), 1
        )
        parent_path = runs[0].home
        path = (
            f"{parent_path}/merged={runs[0].first}-{runs[-1].last}-{uuid.uuid4().hex}"
        )
        rows = read_runs(spark, runs, parent_path, self.schema).repartitionByRange(
            num_files, *self.order
        )
        writer = rows.sortWithinPartitions(*self.order).write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            path
        )
        self._expiries.update(
            {run: batch + GRACE_BATCHES for run in runs if run in self._own}
        )
        self._own.difference_update(runs)
        self._own.add(Run.at(path))


def _get_run_size_bytes(spark: SparkSession, run: Run) -> int:
    filesystem, hadoop_path = resolve_hadoop_path(spark, run.path)
    return filesystem.getContentSummary(hadoop_path).getLength()
