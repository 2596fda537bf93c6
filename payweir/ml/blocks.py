"""Convert DataFrames to RDDs of NumPy blocks for iterative model training."""

import gc
import pickle
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_SUMS_AT_DRIVER = 64

_GC_FREEZE_THRESHOLD = 20_000


def prepare_worker(buffer_bytes: int = 0) -> None:
    """Reduce per-task garbage collection and memory allocation overhead in a Python worker."""
    # Workers run GC after every task, which takes longer than a training pass unless objects from
    # imported modules are frozen. Avoid counting frozen objects, as that would traverse them all.
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.freeze()
    # After freeing an array of this size, the C allocator retains smaller allocations for reuse.
    np.empty(buffer_bytes, np.uint8)


def to_block_rdd(
    df: DataFrame, build_block: Callable[..., tuple], num_partitions: int | None = None
) -> RDD:
    """Apply ``build_block(*columns)`` to each non-empty Arrow batch and optionally repartition."""

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            columns = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            )
            yield pa.record_batch({"block": [pickle.dumps(build_block(*columns))]})

    blocks_df = df.mapInArrow(serialize_batches, "block binary")
    if num_partitions:
        blocks_df = blocks_df.repartition(num_partitions)
    return blocks_df.rdd.map(lambda row: pickle.loads(row.block))


def summed(sums: RDD, add: Callable):
    """Reduce per-block ``sums`` with ``add``, using ``treeReduce`` if there are many partitions."""
    if sums.getNumPartitions() > MAX_SUMS_AT_DRIVER:
        return sums.treeReduce(add)
    return sums.reduce(add)
