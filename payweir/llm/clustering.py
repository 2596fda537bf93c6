"""Lloyd's k-means in integer arithmetic, with an incrementally updated distance matrix.

The squared distance between a vector v and a centroid c is ``v.v - 2 v.c + c.c``. Each vector is
stored with its dot products against all centroids. When a centroid moves by d, the dot product
changes by ``v.d``, which only involves the non-zero components of d, so iterations get cheaper as
the centroids converge. Likewise, cluster sums are updated only for reassigned vectors.

All arithmetic is exact, so results do not depend on partitioning or task retries. Vectors are
never shuffled, and the driver holds only the centroids and cluster sums.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payweir.sources.tables import create_local_dataframe
from payweir.workspace import run_stages

# Up to this squared norm, all distances and dot products between vectors fit in 64 bits.
_MAX_SQUARED_LENGTH = 2**60
_MATRIX_SCHEMA = (
    "vec_id bigint, vector array<bigint>, dots array<bigint>, former_cluster int, "
    "cluster int, distance bigint"
)
_CENTROIDS_SCHEMA = "cluster int, centroid array<bigint>, size bigint, inertia bigint"


class Clustering(NamedTuple):
    """The result of k-means clustering.

    ``members`` contains each ``vec_id`` with its ``cluster`` and squared ``distance``.
    ``centroids`` contains each ``cluster`` with its ``centroid``, ``size`` and ``inertia`` (the
    sum of its members' squared distances, or null if that overflows 64 bits).
    """

    members: DataFrame
    centroids: DataFrame


def quantise(
    embeddings: DataFrame, dimensions: int = 64, scale: float = 64
) -> DataFrame:
    """Return each ``vec_id`` with its ``embedding`` as a ``vector`` of ``floor(scale * x)``.

    Embeddings that are null, have the wrong length, or contain a null or non-finite value are
    dropped.
    """
    values = F.col("embedding").cast("array<double>")
    is_finite = F.forall(values, lambda x: F.abs(x) < float("inf"))
    return embeddings.where((F.size(values) == dimensions) & is_finite).select(
        F.col("vec_id").cast("bigint"),
        F.transform(values, lambda x: F.floor(x * scale)).alias("vector"),
    )


def cluster_vectors(
    vectors: DataFrame, n_clusters: int = 16, iterations: int = 3, seed: int = 1
) -> Clustering:
    """Cluster rows with a ``vec_id`` and an integer ``vector``, as returned by :func:`quantise`.

    The initial centroids are the vectors with the smallest SHA-256 of ``seed:vec_id``, in hash
    order. Each iteration assigns every vector and updates each centroid to the floor of its
    members' mean; empty clusters keep their centroid. A final assignment step follows.

    Distance ties go to the lowest cluster id. Duplicate rows are all counted and returned, and
    initial centroids with the same id are ordered by vector. Null ids are preserved and sort last
    during initialisation. With fewer vectors than ``n_clusters``, there is one centroid per vector.
    Empty input produces empty output, and other columns are ignored. Vectors whose distances would
    overflow 64 bits raise an error; quantise them with a smaller scale.
    """
    if n_clusters < 1 or iterations < 0:
        raise ValueError(
            "Clustering needs at least one cluster, and no negative number of rounds."
        )
    vectors = vectors.select("vec_id", "vector")
    sample_hash = F.sha2(
        F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256
    )
    seeds = (
        vectors.orderBy(sample_hash.asc_nulls_last(), "vector")
        .limit(n_clusters)
        .collect()
    )
    state = _KMeansState(
        np.array([row.vector for row in seeds], np.int64, ndmin=2)[: len(seeds)]
    )
    matrix = run_stages(
        vectors, [state.first_assignment, *[state.next_assignment] * iterations]
    )

    stats_df = matrix.groupBy("cluster").agg(F.count("*"), F.try_sum("distance"))
    stats_by_cluster = {cluster: stats for cluster, *stats in stats_df.collect()}
    centroids = (
        (cluster, centroid, *stats_by_cluster.get(cluster, (0, 0)))
        for cluster, centroid in enumerate(state.centroids.tolist())
    )
    return Clustering(
        matrix.select("vec_id", "cluster", "distance"),
        create_local_dataframe(vectors.sparkSession, centroids, _CENTROIDS_SCHEMA),
    )


def update_dot_products(
    dots: np.ndarray, vectors: np.ndarray, deltas: np.ndarray
) -> np.ndarray:
    """Return updated dot products, using only the non-zero components of centroid ``deltas``."""
    dots = dots.copy()
    for centroid in np.flatnonzero(deltas.any(axis=1)):
        changed_dims = np.flatnonzero(deltas[centroid])
        dots[:, centroid] += vectors[:, changed_dims] @ deltas[centroid, changed_dims]
    return dots


class _KMeansState:
    """Centroids and per-cluster vector sums, with the member count as each sum's last component."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self._sums = np.zeros((len(centroids), centroids.shape[1] + 1), object)

    def first_assignment(self, vectors: DataFrame) -> DataFrame:
        """Assign clusters, treating centroids as deltas from the origin (zero dot products)."""
        zeros = F.array_repeat(F.lit(0).cast("bigint"), len(self.centroids))
        unassigned = vectors.withColumns({"dots": zeros, "cluster": F.lit(-1)})
        return _reassign_clusters(unassigned, self.centroids, self.centroids)

    def next_assignment(self, matrix: DataFrame) -> DataFrame:
        for cluster, dim, delta in _compute_cluster_deltas(
            matrix, self._sums.shape
        ).collect():
            self._sums[cluster, dim] += int(delta)
        non_empty = self._sums[:, -1] > 0
        previous_centroids, self.centroids = self.centroids, self.centroids.copy()
        self.centroids[non_empty] = (
            self._sums[non_empty, :-1] // self._sums[non_empty, -1:]
        )
        return _reassign_clusters(
            matrix, self.centroids, self.centroids - previous_centroids
        )


def _reassign_clusters(
    matrix: DataFrame, centroids: np.ndarray, deltas: np.ndarray
) -> DataFrame:
    def reassign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _lists_to_matrix(batch["vector"])
            if np.square(vectors, dtype=float).sum(axis=1).max() > _MAX_SQUARED_LENGTH:
                raise OverflowError(
                    "Distances would exceed 64 bits; use a smaller scale."
                )
            dots = update_dot_products(_lists_to_matrix(batch["dots"]), vectors, deltas)
            partial_distances = np.square(centroids).sum(axis=1) - 2 * dots
            offsets = np.arange(0, dots.size + 1, len(centroids), dtype=np.int32)
            yield pa.record_batch(
                {
                    "vec_id": batch["vec_id"],
                    "vector": batch["vector"],
                    "dots": pa.ListArray.from_arrays(offsets, dots.ravel()),
                    "former_cluster": batch["cluster"],
                    "cluster": partial_distances.argmin(axis=1).astype(np.int32),
                    "distance": np.square(vectors).sum(axis=1)
                    + partial_distances.min(axis=1),
                }
            )

    return matrix.select("vec_id", "vector", "dots", "cluster").mapInArrow(
        reassign, _MATRIX_SCHEMA
    )


def _compute_cluster_deltas(matrix: DataFrame, shape: tuple[int, int]) -> DataFrame:
    """Sum the deltas from reassigned vectors by ``cluster`` and component index (``place``)."""

    def sum_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra last row absorbs subtractions from cluster -1 (unassigned).
        deltas = np.zeros((shape[0] + 1, shape[1]), np.int64)
        for batch in batches:
            padded = np.pad(
                _lists_to_matrix(batch["vector"]), [(0, 0), (0, 1)], constant_values=1
            )
            np.add.at(deltas, batch["cluster"].to_numpy(), padded)
            np.subtract.at(deltas, batch["former_cluster"].to_numpy(), padded)
        clusters, dims = np.nonzero(deltas[:-1])
        columns = [clusters, dims, deltas[clusters, dims]]
        yield pa.record_batch(columns, ["cluster", "place", "change"])

    return (
        matrix.where("cluster != former_cluster")
        .select("vector", "former_cluster", "cluster")
        .mapInArrow(sum_deltas, "cluster bigint, place bigint, change bigint")
        .groupBy("cluster", "place")
        .agg(F.sum(F.col("change").cast("decimal(28, 0)")))
    )


def _lists_to_matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)
