"""Exact k nearest neighbours by Euclidean distance, without comparing all pairs.

The space is recursively partitioned into cells with a bounded number of points. Each query point
first searches its own cell to get an upper bound on the distance to its true neighbours, then
searches only the other cells within that radius. Split points affect performance, not the result.
"""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payweir.primitives.joins import lookup
from payweir.workspace import materialize, get_shuffle_partitions

# Pickle the search function by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELL_SIZE = 2048
CHILDREN_PER_CELL = 8
PAIRS_PER_BATCH = 1 << 17

_NEIGHBOUR_SORT_KEY = ("distance", "neighbour")


def find_nearest_neighbours(
    points: DataFrame, k: int, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return the ``k`` nearest neighbours of each point as ``(id, neighbour)`` rows.

    ``points`` must be materialized and have a unique ``id`` and a vector ``x``. Ties are broken by
    lowest id. Only the first ``k + 1`` duplicates of a vector can be neighbours, so the rest are
    excluded from the search and joined to that vector's result afterwards.
    """
    if cell_size <= k:
        raise ValueError("cell_size must exceed k")
    duplicate_rank = F.row_number().over(Window.partitionBy("x").orderBy("id"))
    candidates = points.withColumn("copy_no", duplicate_rank).where(
        F.col("copy_no") <= k + 1
    )
    indexed_points, splits_by_level = _partition_points(candidates, cell_size)

    # Query each distinct vector once: its k + 1 nearest points, including its own duplicates,
    # contain the neighbours of every duplicate.
    queries = indexed_points.where("copy_no = 1")
    neighbours = materialize(
        _search_neighbours_by_key(queries, indexed_points, ["cell"], k + 1)
    )
    if splits_by_level:
        probes = materialize(
            _find_candidate_cells(queries, neighbours, splits_by_level, k + 1)
        )
        neighbours = neighbours.unionByName(
            _search_salted_cells(probes, indexed_points, k + 1, cell_size)
        )
    nearest = (
        neighbours.withColumn(
            "rank",
            F.row_number().over(Window.partitionBy("id").orderBy(*_NEIGHBOUR_SORT_KEY)),
        )
        .where(F.col("rank") <= k + 1)
        .groupBy("id")
        .agg(
            F.sort_array(F.collect_list(F.struct(*_NEIGHBOUR_SORT_KEY))).alias(
                "nearest"
            )
        )
    )
    nearest_by_vector = queries.join(nearest, "id").selectExpr(
        "x", "nearest.neighbour AS nearest"
    )
    return lookup(points, nearest_by_vector, ["x"], spread_by="id").selectExpr(
        "id", f"explode(slice(array_remove(nearest, id), 1, {k})) AS neighbour"
    )


def _child_index_sql(value_sql: str) -> str:
    return f"size(filter(cuts, cut -> cut < {value_sql}))"


def _partition_points(
    points: DataFrame, cell_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the points with their assigned ``cell``, and the splits at each tree level.

    ``reach`` is the parent cell's diameter, a search radius guaranteed to contain enough points.
    """
    indexed_points = materialize(
        points.withColumns({"cell": F.lit(""), "reach": F.lit(math.inf)})
    )
    splits_by_level = []
    while (splits := _split_oversized_cells(indexed_points, cell_size)) is not None:
        splits_by_level.append(splits)
        indexed_points = materialize(
            lookup(indexed_points, splits, ["cell"], spread_by="id").selectExpr(
                *points.columns,
                f"nvl2(cuts, concat(cell, '/', {_child_index_sql('x[axis]')}), cell) AS cell",
                "coalesce(diameter, reach) AS reach",
            )
        )
    return indexed_points, splits_by_level


def _split_oversized_cells(
    indexed_points: DataFrame, cell_size: int
) -> DataFrame | None:
    """Compute quantile split points (``cuts``) on each oversized cell's highest-variance ``axis``.

    Returns None if no cell exceeds ``cell_size``.
    """
    if (
        indexed_points.groupBy("cell")
        .count()
        .where(F.col("count") > cell_size)
        .isEmpty()
    ):
        return None
    probabilities_sql = ", ".join(
        f"{i / CHILDREN_PER_CELL}D" for i in range(1, CHILDREN_PER_CELL)
    )
    split_axes = (
        indexed_points.selectExpr("cell", "posexplode(x) AS (axis, value)")
        .groupBy("cell", "axis")
        .agg(
            F.count("*").alias("size"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.var_pop("value").alias("variance"),
        )
        .where(f"size > {cell_size} AND high > low")
        .groupBy("cell")
        .agg(
            F.expr("max_by(struct(axis, high), variance) AS widest"),
            F.expr("sqrt(sum(pow(high - low, 2))) AS diameter"),
        )
        .select("cell", "widest.*", "diameter")
    )
    # Keeping every split point below the maximum guarantees at least two non-empty child cells.
    return materialize(
        lookup(indexed_points, materialize(split_axes), ["cell"], spread_by="id")
        .where("axis IS NOT NULL")
        .groupBy("cell", "axis", "diameter")
        .agg(
            F.expr(
                f"percentile_approx(x[axis], array({probabilities_sql}), 100) AS quantiles"
            ),
            F.expr("max(x[axis]) FILTER (WHERE x[axis] < high) AS runner_up"),
        )
        .selectExpr(
            "cell",
            "axis",
            "diameter",
            "array_distinct(transform(quantiles, q -> least(q, runner_up))) AS cuts",
        )
    )


def _find_candidate_cells(
    queries: DataFrame,
    local_neighbours: DataFrame,
    splits_by_level: list[DataFrame],
    k: int,
) -> DataFrame:
    """Traverse the tree to find every other cell that could hold a closer point for each query."""
    kth_distance_sql = f"if(count(*) = {k}, max(distance), null)"
    bounds = local_neighbours.groupBy("id").agg(F.expr(f"{kth_distance_sql} AS bound"))
    probes = queries.join(bounds, "id").selectExpr(
        "id",
        "x",
        "cell AS home",
        "coalesce(bound, reach) * (1 + 1e-9) AS radius",
        "'' AS cell",
    )
    children_sql = f"sequence({_child_index_sql('x[axis] - radius')}, {_child_index_sql('x[axis] + radius')})"
    for splits in splits_by_level:
        probes = (
            lookup(materialize(probes), splits, ["cell"], spread_by="id")
            .selectExpr(
                "*", f"explode_outer(nvl2(cuts, {children_sql}, null)) AS child"
            )
            .selectExpr(
                "id", "x", "home", "radius", "concat_ws('/', cell, child) AS cell"
            )
        )
    return probes.where("cell != home").select("id", "x", "cell")


def _search_salted_cells(
    probes: DataFrame, indexed_points: DataFrame, k: int, queries_per_salt: int
) -> DataFrame:
    """Search the candidate cells, salting hot cells to spread their queries across tasks."""
    salt_counts = materialize(
        probes.groupBy("cell").agg(
            F.ceil(F.count("*") / queries_per_salt).alias("shifts")
        )
    )
    queries = lookup(probes, salt_counts, ["cell"], spread_by="id")
    candidates = indexed_points.join(salt_counts, "cell")
    return _search_neighbours_by_key(
        queries.withColumn("shift", F.expr("pmod(hash(id), shifts)")),
        candidates.withColumn("shift", F.expr("explode(sequence(0, shifts - 1))")),
        ["cell", "shift"],
        k,
    )


def _search_neighbours_by_key(
    queries: DataFrame, candidates: DataFrame, key_columns: list[str], k: int
) -> DataFrame:
    """Return each query's ``k`` nearest candidates among those with the same key."""

    def group_by_key(points: DataFrame):
        # Cells are small but compute-heavy, so fix the partition count to prevent AQE coalescing.
        num_partitions = get_shuffle_partitions(points.sparkSession)
        columns = [*key_columns, "id", "x"]
        return (
            points.select(*columns)
            .toDF(*columns)
            .repartition(num_partitions, *key_columns)
            .groupBy(*key_columns)
        )

    return (
        group_by_key(queries)
        .cogroup(group_by_key(candidates))
        .applyInPandas(
            lambda left, right: _find_nearest_in_cell(left, right, k),
            "id bigint, neighbour bigint, distance double",
        )
    )


def _find_nearest_in_cell(
    queries: pd.DataFrame, candidates: pd.DataFrame, k: int
) -> pd.DataFrame:
    if queries.empty or candidates.empty:
        return pd.DataFrame()
    candidates = candidates.sort_values("id")
    query_vectors = np.stack(queries["x"])
    candidate_vectors = np.stack(candidates["x"])
    k = min(k, len(candidate_vectors))
    nearest_indices = []
    nearest_sq_distances = []
    for query_idx, candidate_idx in _iter_candidate_pairs(
        query_vectors, candidate_vectors, k
    ):
        # Square the differences directly to avoid catastrophic cancellation on large values.
        sq_distances = np.square(
            candidate_vectors[candidate_idx] - query_vectors[query_idx]
        ).sum(axis=1)
        query_offsets = np.unique(query_idx, return_index=True)[1]
        top_k = np.lexsort((candidate_idx, sq_distances, query_idx))[
            query_offsets[:, None] + np.arange(k)
        ]
        nearest_indices.append(candidate_idx[top_k])
        nearest_sq_distances.append(sq_distances[top_k])
    return pd.DataFrame(
        {
            "id": queries["id"].to_numpy().repeat(k),
            "neighbour": candidates["id"]
            .to_numpy()[np.vstack(nearest_indices)]
            .ravel(),
            "distance": np.sqrt(np.vstack(nearest_sq_distances)).ravel(),
        }
    )


def _iter_candidate_pairs(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all pairs that may be among a query's ``k`` nearest, ordered by query.

    Squared distances are estimated with a matrix product. A pair is pruned only if it is too far
    even under worst-case rounding error, so pairs whose estimate overflows are kept.
    """
    centre = np.median(candidates, axis=0)
    queries = queries - centre
    candidates = candidates - centre
    query_sq_norms = np.square(queries).sum(axis=1)
    candidate_sq_norms = np.square(candidates).sum(axis=1)
    relative_error = 8 * (candidates.shape[1] + 4) * np.finfo(float).eps
    batch_size = max(PAIRS_PER_BATCH // len(candidates), 1)
    for start in range(0, len(queries), batch_size):
        sq_norm_sums = (
            query_sq_norms[start : start + batch_size, None] + candidate_sq_norms
        )
        estimates = (
            sq_norm_sums - (2 * queries[start : start + batch_size]) @ candidates.T
        )
        error_bounds = sq_norm_sums * relative_error + np.finfo(float).tiny
        kth_upper_bound = np.partition(estimates + error_bounds, k - 1, axis=1)[
            :, k - 1, None
        ]
        query_idx, candidate_idx = np.nonzero(
            ~(estimates - error_bounds > kth_upper_bound)
        )
        yield start + query_idx, candidate_idx
