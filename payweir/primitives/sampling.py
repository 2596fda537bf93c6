"""Deterministic uniform sampling with an exact sample size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payweir.functions.numeric import random_bits
from payweir.primitives.quantiles import compute_order_statistics


def sample_rows(
    df: DataFrame, id_column: str, sample_size: int, seed: int = 42
) -> DataFrame:
    """Sample ``min(sample_size, n)`` rows without replacement, regardless of order or partitioning.

    Selects the rows with the lowest hashes of ``id_column``, which must be a unique bigint; the
    hash is collision-free on such ids. The threshold is computed from that column alone, so the
    full rows are only filtered and are never sorted, shuffled or collected in one task.
    """
    if sample_size <= 0:
        return df.limit(0)
    id_hash = random_bits(seed, id_column)
    threshold_rows = compute_order_statistics(
        df, [id_hash], lambda total: F.lit([sample_size - 1])
    )
    return df.where(id_hash <= threshold_rows[0].value) if threshold_rows else df
