"""Keep intermediate results on shared storage so that jobs survive executor loss."""

import pickle
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import RDD, StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")

UPDATES_PER_SAVE = 10

_scoped_scratch_paths: ContextVar[list[str] | None] = ContextVar(
    "scoped_scratch", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="payweir-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, defaulting to a unique path on shared storage."""
    return output_dir or f"{get_shared_dir(spark)}/payweir/output-{uuid.uuid4().hex}"


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``(FileSystem, Path)`` pair for a path on any Spark-supported storage."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    filesystem, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or []
    ]


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(filesystem.create(temp_path)) as stream:
        stream.write(text.encode())
    if filesystem.exists(hadoop_path) or not filesystem.rename(temp_path, hadoop_path):
        raise FileExistsError(f"Another writer has committed {path}.")


def read_text(spark: SparkSession, path: str) -> str:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles AQE won't resize: as configured, or one per core."""
    configured = spark.conf.get("spark.sql.shuffle.partitions", None)
    return int(configured or spark.sparkContext.defaultParallelism)


def scratch_path(spark: SparkSession, lasting: bool = False) -> str:
    """Create an empty scratch directory on shared storage and return its path.

    The directory is deleted when the enclosing :func:`scratch_scope` exits. If there is no active
    scope, or ``lasting`` is true, it is retained until the application exits.
    """
    path = f"{get_shared_dir(spark)}/payweir/scratch-{uuid.uuid4().hex}"
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)
    scoped_paths = _scoped_scratch_paths.get()
    if scoped_paths is None or lasting:
        filesystem.deleteOnExit(hadoop_path)
    else:
        scoped_paths.append(path)
    return path


def _remove_scratch(spark: SparkSession, paths: Iterable[str]) -> None:
    for path in paths:
        filesystem, hadoop_path = resolve_hadoop_path(spark, path)
        filesystem.delete(hadoop_path, True)


def materialize(
    df: DataFrame, partition_by: Sequence[str] = (), path: str | None = None
) -> DataFrame:
    """Write ``df`` to Parquet under a :func:`scratch_path` and return a DataFrame that reads it.

    Like ``checkpoint()``, this truncates lineage. It also enables column pruning in later scans
    and gives the optimizer accurate size statistics for join planning. Pass a ``path`` allocated
    before entering a :func:`scratch_scope` to retain the table after the scope exits.
    """
    spark = df.sparkSession
    path = path or scratch_path(spark)
    df.write.parquet(path, mode="append", partitionBy=list(partition_by))
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Create a reliable checkpoint. Use when partitioning and row order must be preserved."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables created in the block, e.g. during a micro-batch."""
    scoped_paths: list[str] = []
    token = _scoped_scratch_paths.set(scoped_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        _remove_scratch(spark, scoped_paths)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each query in the block as soon as the query completes.

    Spark otherwise retains them until garbage collection, so disk usage accumulates across steps.
    """
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    was_unset = spark.conf.get(config_key, None) is None
    if was_unset:
        spark.conf.set(config_key, "true")
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(config_key)


def run_stages(
    df: DataFrame, stages: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Run stages sequentially, materializing each output, and return the final result.

    Once a stage's output is written, its scratch tables and the previous output are deleted.
    A long pipeline therefore needs no more storage than its largest stage.
    """
    spark, previous_paths = df.sparkSession, []
    for stage in stages:
        path = scratch_path(spark)
        with scratch_scope(spark), releasing_shuffles(spark):
            result_df = stage(df)
            result_df.write.parquet(path, mode="append")
        _remove_scratch(spark, previous_paths)
        df = spark.read.schema(result_df.schema).parquet(path)
        previous_paths = [path]
    return df


class EvolvingRDD:
    """Context manager for a cached RDD that is updated iteratively.

    The RDD is periodically saved to shared storage to truncate its lineage. Unlike a checkpoint,
    each snapshot is compressed and is deleted as soon as the next one is complete.
    """

    def __init__(self, spark: SparkSession, records: RDD):
        self._spark = spark
        self._updates = 0
        self._saved = []
        self.current = records.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        self._cached = [self.current]

    def __enter__(self) -> "EvolvingRDD":
        return self

    def __exit__(self, *_) -> None:
        for records in self._cached:
            records.unpersist()
        _remove_scratch(self._spark, self._saved)

    def update(self, map_func: Callable) -> None:
        """Update the current RDD by applying ``map_func`` to each record."""
        records = self.current.map(map_func)
        self._updates += 1
        if self._updates % UPDATES_PER_SAVE == 0:
            path = scratch_path(self._spark)
            records = _materialize_rdd(records, f"{path}/records")
            _remove_scratch(self._spark, self._saved)
            self._saved = [path]
        self.current = records.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        self._cached.append(self.current)
        # The new RDD is evaluated lazily, so keep the previous one cached.
        if len(self._cached) > 2:
            self._cached.pop(0).unpersist()


def _materialize_rdd(records: RDD, path: str) -> RDD:
    def compress_record(record) -> tuple[bytes, int]:
        serialized = pickle.dumps(record)
        return pa.compress(serialized, "zstd", asbytes=True), len(serialized)

    records.map(compress_record).saveAsPickleFile(path, batchSize=1)
    saved_rdd = records.context.pickleFile(path, minPartitions=1)
    return saved_rdd.map(
        lambda compressed: pickle.loads(pa.decompress(*compressed, "zstd"))
    )


def run_concurrently(
    spark: SparkSession, steps: Mapping[Key, Callable[[], Result]]
) -> dict[Key, Result]:
    """Run independent Spark jobs concurrently so small jobs use cores left idle by large ones."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = {
            name: pool.submit(copy_context().run, inherit_properties(step))
            for name, step in steps.items()
        }
        return {name: future.result() for name, future in futures.items()}


def run_concurrently_as_list(
    spark: SparkSession, *steps: Callable[[], Result]
) -> list[Result]:
    """Run unnamed steps with :func:`run_concurrently` and return the results in argument order."""
    return list(run_concurrently(spark, dict(enumerate(steps))).values())
