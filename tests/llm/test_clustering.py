"""Test k-means on a stored distance matrix against a reference that recomputes every distance."""

import hashlib
import math
import random

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from payweir.llm import clustering, queries
from tests.comparison import assert_same_table
from tests.llm.made_up import make_documents_df, sort_rows, collect_sorted_rows

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_k_means(rows, dimensions, num_clusters, num_iterations):
    valid_rows = [
        (vec_id, [math.floor(64 * x) for x in values])
        for vec_id, values in rows
        if len(values or ()) == dimensions
        if all(x is not None and math.isfinite(x) for x in values)
    ]
    seeds = sorted(
        valid_rows, key=lambda row: (row[0] is None, sha256(f"1:{row[0]}"), row[1])
    )
    centroids = [vector for _, vector in seeds[:num_clusters]]

    def find_nearest_centroid(vector):
        distances = [
            sum((x - y) ** 2 for x, y in zip(vector, centroid))
            for centroid in centroids
        ]
        return distances.index(min(distances)), min(distances)

    for _ in range(num_iterations):
        assignments = [find_nearest_centroid(vector)[0] for _, vector in valid_rows]
        for cluster_id in set(assignments):
            members = [
                vector
                for (_, vector), assigned_id in zip(valid_rows, assignments)
                if assigned_id == cluster_id
            ]
            centroids[cluster_id] = [
                sum(values) // len(members) for values in zip(*members)
            ]
    return [
        (vec_id, *find_nearest_centroid(vector)) for vec_id, vector in valid_rows
    ], centroids


def assert_matches_reference(df, rows, dimensions, num_clusters, num_iterations):
    actual = clustering.cluster_vectors(
        clustering.quantise(df, dimensions), num_clusters, num_iterations
    )
    members, centroids = reference_k_means(
        rows, dimensions, num_clusters, num_iterations
    )
    assert collect_sorted_rows(actual.members) == sort_rows(members)
    distances = [
        [distance for _, cluster_id, distance in members if cluster_id == i]
        for i in range(len(centroids))
    ]
    assert sorted(actual.centroids.collect()) == [
        (i, centroids[i], len(cluster_distances), sum(cluster_distances))
        for i, cluster_distances in enumerate(distances)
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(None, [1.0]), (3, [2.0]), (4, [2.0])]]
)
def test_fewer_vectors_than_clusters(spark, rows):
    assert_matches_reference(
        make_documents_df(spark, rows, EMBEDDING_SCHEMA), rows, 1, 16, 2
    )


def test_dot_product_update_reads_only_changed_dimensions():
    vectors = np.array([[1, None, 3], [4, None, 6]], object)
    centroid_deltas = np.array([[2, 0, 0], [0, 0, 0], [-1, 0, 5]])
    dot_products = clustering.update_dot_products(
        np.full((2, 3), 10, object), vectors, centroid_deltas
    )
    assert dot_products.tolist() == [[12, 10, 24], [18, 10, 36]]


def test_distance_overflow_raises(spark):
    vectors = clustering.quantise(
        make_documents_df(spark, [(1, [1e12]), (2, [0.0])], EMBEDDING_SCHEMA), 1
    )
    with pytest.raises(Exception, match="exceed 64 bits"):
        clustering.cluster_vectors(vectors)


def test_job_matches_reference_k_means_and_sql_on_sample_data(spark, sample_dir):
    embeddings = pq.read_table(f"{sample_dir}/embeddings.parquet").to_pydict()
    members, centroids = reference_k_means(
        zip(embeddings["vec_id"], embeddings["embedding"]), 64, 16, 3
    )
    inertia = [
        sum(distance for _, cluster_id, distance in members if cluster_id == i)
        for i in range(16)
    ]
    digests = [sha256(",".join(map(str, centroid))) for centroid in centroids]
    result_df = queries.embedding_clusters(spark, sample_dir)
    assert result_df.schema.simpleString() == (
        "struct<vec_id:bigint,cluster:int,distance:bigint,cluster_inertia:bigint,inertia:bigint,"
        "centroid_sha256:string>"
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        (
            vec_id,
            cluster_id,
            distance,
            inertia[cluster_id],
            sum(inertia),
            digests[cluster_id],
        )
        for vec_id, cluster_id, distance in members
    )
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        assert_same_table(
            result_df, connection.sql(queries.EMBEDDING_CLUSTERS_SQL).to_arrow_table()
        )
