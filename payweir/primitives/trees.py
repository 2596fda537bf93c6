"""Merge large partial results level by level, as ``treeReduce`` does for an RDD."""

import math
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FAN_IN = 16


def tree_merge(
    partials: DataFrame, keys: Sequence[str], merge_fn: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    """Reduce materialized ``partials``, with about one row per task and key, to one row per key.

    ``merge_fn`` combines rows with the same key into a single row with the same schema. It receives
    about ``FAN_IN`` rows per call, regardless of the number of tasks.
    """
    (max_partials_per_key,) = (
        partials.groupBy(*keys).count().agg(F.max("count")).first()
    )
    row_hash = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    merged = partials.withColumn("_branch", row_hash)
    num_branches = max_partials_per_key or 0

    def merge_branch(table: pa.Table) -> pa.Table:
        return merge_fn(table.drop_columns("_branch")).append_column(
            "_branch", table["_branch"][:1]
        )

    while num_branches > 1:
        num_branches = math.ceil(num_branches / FAN_IN)
        bucketed = merged.withColumn("_branch", F.pmod("_branch", F.lit(num_branches)))
        merged = bucketed.groupBy(*keys, "_branch").applyInArrow(
            merge_branch, bucketed.schema
        )
    return merged.drop("_branch")
