"""Bin features into one byte per value so that tree models can train on large tables.

A block holds one key per row and a ``cells`` matrix of shape (features, rows). Each cell is encoded
as ``2 * bin_index + label``.
"""

import math
import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
from pyspark import RDD, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payweir.ml.blocks import to_block_rdd

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NUM_BINS = 32
# Approximate sample size for computing bin edges, as in MLlib. Trees are trained on all rows.
BIN_EDGE_SAMPLE_ROWS = 10_000
ROWS_PER_BLOCK = 200_000
# Only use more tasks than cores when tasks would otherwise exceed this size.
MAX_ROWS_PER_TASK = 2_000_000


def build_training_blocks(
    train_df: DataFrame,
    num_rows: int,
    key: Column,
    features: Sequence[str],
    min_rows_per_task: int = 1,
) -> tuple[list[list[float]], RDD]:
    """Return each feature's bin edges and all rows as blocks, keyed by a random 64-bit ``key``.

    ``min_rows_per_task`` is the approximate number of rows needed to justify a separate task.
    """
    feature_cols = [F.col(name).cast("double") for name in features]
    keyed_df = train_df.select(key.alias("_key"), "isfraud", *feature_cols)
    sample = keyed_df.where(
        F.pmod("_key", F.lit(num_rows)) < BIN_EDGE_SAMPLE_ROWS
    ).toArrow()
    bin_edges = [_compute_bin_edges(column.to_numpy()) for column in sample.columns[2:]]
    num_cores = train_df.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(
        num_cores * math.ceil(num_rows / MAX_ROWS_PER_TASK / num_cores),
        math.ceil(num_rows / min_rows_per_task),
    )
    return bin_edges, to_binned_blocks(keyed_df, bin_edges, num_tasks)


def _compute_bin_edges(sample: np.ndarray) -> list[float]:
    """Return midpoints between distinct values, or those nearest the quantiles if too many."""
    values, counts = np.unique(sample[np.isfinite(sample)], return_counts=True)
    midpoints = (values[:-1] / 2 + values[1:] / 2).tolist()
    if len(values) <= NUM_BINS:
        return midpoints
    cumulative_counts = counts.cumsum().tolist()
    bin_edges = []
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        target_count = (len(bin_edges) + 1) * cumulative_counts[-1] / NUM_BINS
        if abs(current_count - target_count) < abs(next_count - target_count):
            bin_edges.append(midpoint)
    return bin_edges


def bin_features(
    columns: Iterable[np.ndarray], bin_edges: Sequence[list[float]]
) -> np.ndarray:
    """Return ``2 * bin_index`` for each value, as an array of shape (features, rows)."""
    bins = []
    for values, feature_edges in zip(columns, bin_edges):
        if np.isnan(values).any():
            raise ValueError("A tree model's features must not be null or NaN.")
        bins.append(np.searchsorted(feature_edges, values))
    return 2 * np.array(bins, np.uint8)


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Index the last axis with in-bounds ``indices``. Wrap mode is faster than bounds checking."""
    return values.take(indices, axis=-1, mode="wrap")


def to_binned_blocks(
    df: DataFrame, bin_edges: Sequence[list[float]], num_tasks: int
) -> RDD:
    """Convert rows of (key, label, features...) into an RDD of (keys, cells) blocks."""

    def pack_block(keys: np.ndarray, labels: np.ndarray, *columns: np.ndarray) -> tuple:
        if not np.isin(labels, (0, 1)).all():
            raise ValueError("Labels must be 0 or 1.")
        return keys.view(np.uint64), bin_features(columns, bin_edges) + labels.astype(
            np.uint8
        )

    return to_block_rdd(df, pack_block, num_tasks).mapPartitions(_coalesce_blocks)


def _coalesce_blocks(blocks: Iterable[tuple]) -> Iterator[tuple]:
    buffer, num_rows = [], 0
    for block in blocks:
        buffer.append(block)
        num_rows += len(block[0])
        if num_rows >= ROWS_PER_BLOCK:
            yield tuple(map(np.hstack, zip(*buffer)))
            buffer, num_rows = [], 0
    if buffer:
        yield tuple(map(np.hstack, zip(*buffer)))
