"""Maximum inner product search using one vantage-point tree per shard of vectors.

An extra coordinate maps a shard's vectors onto a sphere, where maximising the inner product is
equivalent to minimising the distance (Bachrach et al., 2014). Each tree recursively splits the
vectors at their median distance to a vantage point (Yianilos, 1993), and the triangle inequality
gives a lower bound on the distance from a query to a subtree.

Each tree is built once and checkpointed. A task holds one block of queries and streams a subset of
the trees from shared storage. Vectors, queries and results are therefore shuffled a fixed number of
times, and nothing is broadcast or collected.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payweir.llm.arrays import single_row_table
from payweir.llm.rows import first_per_key
from payweir.workspace import checkpoint, materialize

# Shard and query block sizes, measured in total vector components.
SHARD_COMPONENTS = 1 << 20
BLOCK_COMPONENTS = 1 << 18
LEAF_VECTORS = 256
MIN_SHARDS = 6
# Max tasks per query block. Each searches a subset of the trees and emits its local top k.
TASKS_PER_BLOCK = 16

_BLOCK_SCHEMA = "dimensions int, query_ids array<bigint>, queries array<double>"
_TREE_SCHEMA = (
    "dimensions int, ids array<bigint>, vectors array<double>, vantages array<double>, "
    "bounds array<double>"
)
_ROUNDING_TOLERANCE = 1e-6


def find_nearest_neighbours(
    queries: DataFrame, vectors: DataFrame, k: int = 20, pruning_factor: float = 2.0
) -> DataFrame:
    """Return the top ``k`` per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an ``embedding``. The score is the double-precision inner
    product, with ties broken by the smaller id. Self-matches are excluded, and a query gets fewer
    rows if there are fewer than ``k`` candidates. A subtree is pruned if it lies beyond
    ``1 / pruning_factor`` of the search radius: 1 is exact, and larger values are faster but may
    miss neighbours.

    Rows with a null id are dropped, as are vectors that are null, zero, or contain a null or
    non-finite component. Only vectors of the same dimension are compared. Rows are deduplicated by
    id, keeping the lexicographically smallest vector. Other columns are ignored, and empty input
    produces empty output.
    """
    if pruning_factor < 1 or k < 1:
        raise ValueError("k and pruning_factor must be at least 1.")
    trees = _pack_partitions(
        vectors, SHARD_COMPONENTS, MIN_SHARDS, _build_tree_row, _TREE_SCHEMA
    )
    blocks = _pack_partitions(
        queries, BLOCK_COMPONENTS, 1, _build_block_row, _BLOCK_SCHEMA
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best_by_block: dict[int, _Best] = {}
        for row in (row for batch in batches for row in batch.to_struct_array()):
            ids, components = (
                row[name].values.to_numpy() for name in ("query_ids", "queries")
            )
            if ids[0] not in best_by_block:
                best_by_block[ids[0]] = _Best(
                    ids.copy(), components.reshape(len(ids), -1).copy(), k
                )
            VantageTree.from_row(row).search(best_by_block[ids[0]], pruning_factor)
        for best in best_by_block.values():
            yield pa.record_batch(list(best.found()), ["query_id", "vec_id", "score"])

    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    # With this hint, each task reads its own trees and block, and neither side is shuffled.
    return (
        trees.coalesce(TASKS_PER_BLOCK)
        .join(blocks.hint("shuffle_replicate_nl"), "dimensions")
        .mapInArrow(search_partition, "query_id bigint, vec_id bigint, score double")
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .where(F.col("rank") <= k)
    )


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    valid_df = df.selectExpr(
        "bigint(vec_id) AS vec_id",
        "cast(embedding AS array<double>) AS embedding",
        "size(embedding) AS dimensions",
    ).where(
        "vec_id IS NOT NULL AND exists(embedding, x -> x != 0)"
        " AND forall(embedding, x -> abs(x) < double('infinity'))"
    )
    return first_per_key(valid_df, "vec_id", F.col("embedding"))


def _pack_partitions(
    df: DataFrame,
    target_components: int,
    min_partitions: int,
    pack_fn: Callable,
    schema: str,
) -> DataFrame:
    """Hash-partition valid vectors and checkpoint one packed row per partition and dimension."""
    valid_df = materialize(_select_valid_vectors(df))
    num_partitions = max(
        math.ceil(
            (valid_df.agg(F.sum("dimensions")).first()[0] or 0) / target_components
        ),
        min_partitions,
    )
    with_partition_id = valid_df.withColumn(
        "part", F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)).cast("int")
    )
    grouped = with_partition_id.repartitionById(num_partitions, "part").groupBy(
        "part", "dimensions"
    )
    return checkpoint(grouped.applyInArrow(pack_fn, schema))


def _build_tree_row(shard: pa.Table) -> pa.Table:
    arrays = VantageTree.of(*_to_id_and_vector_arrays(shard))._asdict()
    return single_row_table(
        dimensions=shard["dimensions"][0], **{n: a.ravel() for n, a in arrays.items()}
    )


def _build_block_row(block: pa.Table) -> pa.Table:
    ids, queries = _to_id_and_vector_arrays(block)
    return single_row_table(
        dimensions=block["dimensions"][0], query_ids=ids, queries=queries.ravel()
    )


def _to_id_and_vector_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.sort_by("vec_id")
    components = table["embedding"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), components.reshape(len(table), -1)


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.hypot.reduce(vectors, axis=1, initial=0)


def _distances(points: np.ndarray, vantage_point: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (points @ vantage_point), 0))


class VantageTree(NamedTuple):
    """Vantage-point tree for batched search of one shard, with vectors stored in leaf order.

    Node n splits its vectors by distance to ``vantages[n]`` into inner child 2n and outer child
    2n + 1. ``bounds`` holds each child's min and max distance to that point. The root is node 1.
    """

    ids: np.ndarray
    vectors: np.ndarray
    vantages: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> "VantageTree":
        norms = _l2_norms(vectors)
        extra_coordinate = np.sqrt(1 - (norms / norms.max()) ** 2)
        points = np.column_stack([vectors / norms.max(), extra_coordinate])
        num_leaves = 1 << ((len(ids) - 1) // LEAF_VECTORS).bit_length()
        vantages = np.zeros((num_leaves, points.shape[1]))
        bounds = np.zeros((2 * num_leaves, 2))
        rows_by_node = {1: np.arange(len(ids))}
        for node in range(1, num_leaves):
            rows = rows_by_node.pop(node)
            node_points = points[rows]
            # Pick the point farthest from the centroid, for the widest spread of distances.
            vantages[node] = node_points[
                np.argmin(node_points @ node_points.mean(axis=0))
            ]
            distances = _distances(node_points, vantages[node])
            halves = np.array_split(np.argsort(distances, kind="stable"), 2)
            for child, half in enumerate(halves, 2 * node):
                rows_by_node[child], bounds[child] = (
                    rows[half],
                    distances[half[[0, -1]]],
                )
        order = np.concatenate(list(rows_by_node.values()))
        return cls(ids[order], vectors[order], vantages, bounds)

    @classmethod
    def from_row(cls, row: pa.StructScalar) -> "VantageTree":
        ids, vectors, vantages, bounds = (
            row[name].values.to_numpy() for name in cls._fields
        )
        vectors = vectors.reshape(len(ids), -1)
        bounds = bounds.reshape(-1, 2)
        return cls(ids, vectors, vantages.reshape(len(bounds) // 2, -1), bounds)

    def search(self, best: "_Best", pruning_factor: float) -> None:
        """Update each query's top k in ``best`` from every leaf that cannot be pruned."""
        norms = _l2_norms(best.queries)
        points = np.column_stack([best.queries / norms[:, None], np.zeros(len(norms))])
        best.highest = norms * _l2_norms(self.vectors).max()

        def visit(
            node: int, rows: np.ndarray, active: np.ndarray, on_primary_path: np.ndarray
        ) -> None:
            """Search the leaf each query falls into, or the other leaves when ``backtracking``."""
            if node >= len(self.vantages):
                best.offer(
                    active[on_primary_path != backtracking],
                    self.ids[rows],
                    self.vectors[rows],
                )
                return
            distances = _distances(points[active], self.vantages[node])
            is_inner = distances <= self.bounds[2 * node, 1]
            halves = zip(np.array_split(rows, 2), (is_inner, ~is_inner))
            for child, (half, is_primary_child) in enumerate(halves, 2 * node):
                min_distance, max_distance = self.bounds[child]
                lower_bound = (
                    np.maximum(min_distance - distances, distances - max_distance)
                    - _ROUNDING_TOLERANCE
                )
                should_visit = (
                    lower_bound * pruning_factor <= best.radius(active)
                    if backtracking
                    else is_primary_child
                )
                if should_visit.any():
                    visit(
                        child,
                        half,
                        active[should_visit],
                        (on_primary_path & is_primary_child)[should_visit],
                    )

        # Search each query's own leaf first to tighten the search radius before pruning starts.
        for backtracking in (False, True):
            visit(
                1,
                np.arange(len(self.ids)),
                np.arange(len(points)),
                np.ones(len(points), bool),
            )


class _Best:
    """Running top ``k`` per query. ``highest`` holds score upper bounds for the current tree."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self.query_ids = query_ids
        self.queries = queries
        self.k = k
        self.scores = np.full((len(queries), k), -np.inf)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.highest = np.full(len(queries), np.inf)

    def radius(self, active: np.ndarray) -> np.ndarray:
        return np.sqrt(
            np.maximum(2 - 2 * self.scores[active, -1] / self.highest[active], 0)
        )

    def offer(self, active: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        approx_scores = self.queries[active] @ vectors.T
        thresholds = (
            self.scores[active, -1] - _ROUNDING_TOLERANCE * self.highest[active]
        )
        query_idx, vector_idx = np.nonzero(
            (approx_scores >= thresholds[:, None])
            & (self.query_ids[active, None] != ids)
        )
        # Matmul rounding depends on position. Sum in a fixed order so equal vectors tie exactly.
        query_idx, scores = active[query_idx], np.zeros(len(query_idx))
        for query_components, vector_components in zip(self.queries.T, vectors.T):
            scores += query_components[query_idx] * vector_components[vector_idx]

        updated_idx = np.unique(query_idx)
        query_idx = np.concatenate([np.repeat(updated_idx, self.k), query_idx])
        scores = np.concatenate([self.scores[updated_idx].ravel(), scores])
        ids = np.concatenate([self.ids[updated_idx].ravel(), ids[vector_idx]])
        order = np.lexsort((ids, -scores, query_idx))
        top_k_idx = order[
            np.searchsorted(query_idx[order], updated_idx)[:, None] + np.arange(self.k)
        ]
        self.scores[updated_idx], self.ids[updated_idx] = (
            scores[top_k_idx],
            ids[top_k_idx],
        )

    def found(self) -> tuple[np.ndarray, ...]:
        query_idx, rank_idx = np.nonzero(self.scores > -np.inf)
        return (
            self.query_ids[query_idx],
            self.ids[query_idx, rank_idx],
            self.scores[query_idx, rank_idx],
        )
