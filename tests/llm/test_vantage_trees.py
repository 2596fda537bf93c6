import re

import numpy as np
import pytest

from payweir.llm import queries, vantage_trees
from payweir.llm.vantage_trees import VantageTree, find_nearest_neighbours
from tests.llm.made_up import (
    make_documents_df,
    sort_rows,
    collect_sorted_rows,
    with_clashing_columns,
)


def make_embeddings_df(spark, rows):
    return with_clashing_columns(
        make_documents_df(spark, rows, "vec_id bigint, embedding array<double>")
    )


def brute_force_knn(
    ids: np.ndarray, vectors: np.ndarray, query_indices: np.ndarray, k: int
) -> list[tuple]:
    neighbours = []
    for query_index in query_indices:
        scores = np.cumsum(vectors * vectors[query_index], axis=1)[:, -1]
        top_k = [index for index in np.lexsort((ids, -scores)) if index != query_index][
            :k
        ]
        neighbours += [
            (int(ids[query_index]), rank, int(ids[index]), float(scores[index]))
            for rank, index in enumerate(top_k, 1)
        ]
    return sort_rows(neighbours)


def test_pruning_factor_one_is_exact_across_shards_blocks_and_ties(
    spark, monkeypatch, capsys
):
    overrides = dict(
        SHARD_COMPONENTS=700, BLOCK_COMPONENTS=150, LEAF_VECTORS=8, TASKS_PER_BLOCK=2
    )
    for name, value in overrides.items():
        monkeypatch.setattr(vantage_trees, name, value)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(900, 4)) * rng.uniform(0.1, 3, (900, 1))
    vectors[::3] = [3.3, -2.1, 0.7, 1.9]
    df = make_embeddings_df(spark, vectors.tolist())
    neighbours_df = find_nearest_neighbours(
        df.where("vec_id % 10 = 0"), df, k=7, pruning_factor=1
    )
    assert collect_sorted_rows(neighbours_df) == brute_force_knn(
        np.arange(900), vectors, np.arange(0, 900, 10), 7
    )
    neighbours_df.explain()
    exchanges = re.findall(r"\w*Exchange \w+\(\w+", capsys.readouterr().out)
    assert set(exchanges) == {"Exchange hashpartitioning(query_id"}


def test_larger_pruning_factor_scores_fewer_vectors(monkeypatch):
    monkeypatch.setattr(vantage_trees, "LEAF_VECTORS", 16)
    vectors = np.random.default_rng(2).normal(size=(2_000, 5))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    tree = VantageTree.of(np.arange(2_000), vectors)
    original_offer = vantage_trees._Best.offer
    scored_counts = []

    def counting_offer(top_k, active_queries, ids, leaf_vectors):
        scored_counts[-1] += len(active_queries) * len(ids)
        original_offer(top_k, active_queries, ids, leaf_vectors)

    monkeypatch.setattr(vantage_trees._Best, "offer", counting_offer)
    for pruning_factor in (1, 3):
        scored_counts.append(0)
        tree.search(vantage_trees._Best(np.arange(50), vectors[:50], 5), pruning_factor)
    assert (
        scored_counts[1] < scored_counts[0] / 1.5 and scored_counts[0] < 50 * 2_000 / 3
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors, 10),
        (None, [1.0, 1.0]),
        (4, [1.0, 2.0, 3.0]),
        (5, [-2.0]),
        (6, [-1.0]),
    ]
    rows += [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [2.0, 1.0]), (2, [9.0, 9.0])]
    df = make_embeddings_df(spark, rows)
    expected = [(1, 1, 2, 2.0), (2, 1, 1, 2.0), (5, 1, 6, 2.0), (6, 1, 5, 2.0)]
    assert collect_sorted_rows(find_nearest_neighbours(df, df)) == expected


def test_handles_empty_inputs_and_rejects_invalid_pruning_factor(spark):
    empty_df = make_embeddings_df(spark, [])
    single_row_df = make_embeddings_df(spark, [[1.0]])
    assert (
        collect_sorted_rows(find_nearest_neighbours(empty_df, single_row_df))
        == collect_sorted_rows(find_nearest_neighbours(single_row_df, empty_df))
        == []
    )
    with pytest.raises(ValueError):
        find_nearest_neighbours(single_row_df, single_row_df, pruning_factor=0.5)


def test_job_has_high_recall_on_sample_data(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(vantage_trees, "LEAF_VECTORS", 4)
    df = queries.read_table(spark, sample_dir, "embeddings")
    ids, vectors = map(np.array, zip(*collect_sorted_rows(df, "vec_id", "embedding")))
    exact_neighbours = brute_force_knn(ids, vectors, np.flatnonzero(ids % 20 == 0), 20)
    result = collect_sorted_rows(queries.similar_embeddings(spark, sample_dir))
    expected, actual = (
        {(query_id, *rest) for query_id, _, *rest in rows}
        for rows in (exact_neighbours, result)
    )
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )
