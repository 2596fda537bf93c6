"""Tests comparing the distributed primitives with naive single-machine implementations."""

import random
import re
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from payweir.operators.money_flow import find_layering_pairs
from payweir.primitives import boxes, extents, joins, quantiles, trees
from payweir.primitives.graphs import connected_components, find_reachable_nodes
from payweir.primitives.joins import anti_join, lookup
from payweir.primitives.neighbours import _iter_candidate_pairs, find_nearest_neighbours
from payweir.primitives.ordered import with_running_aggregates
from payweir.primitives.quantiles import compute_exact_quantiles
from payweir.primitives.sampling import sample_rows
from payweir.sources.tables import create_local_dataframe
from payweir.workspace import materialize
from tests.comparison import assert_same_table


def largest_task_share(df) -> float:
    sizes = (
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].value_counts()
    )
    counts = sizes.field("counts").to_pylist()
    return max(counts) / sum(counts)


@pytest.fixture
def many_tasks(strained_spark):
    original_partitions = strained_spark.conf.get("spark.sql.shuffle.partitions")
    strained_spark.conf.set("spark.sql.shuffle.partitions", "24")
    yield strained_spark
    strained_spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def test_lookup_avoids_skew_from_hot_and_null_keys(many_tasks):
    key_expr = "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN null ELSE id END AS key"
    df = many_tasks.range(6000).selectExpr("id", key_expr)
    lookup_df = df.where("key % 5 != 0").groupBy("key").count()
    joined_df = lookup(df, lookup_df, ["key"], "id")
    assert_same_table(
        joined_df, df.join(lookup_df, "key", "left").select("id", "key", "count")
    )
    assert largest_task_share(joined_df) < 0.1


def test_small_lookup_does_not_shuffle_large_table(spark, capsys):
    lookup_df = spark.range(3_000_000).selectExpr("id AS key", "-id AS value")
    df = create_local_dataframe(
        spark, [(1, 7), (2, 7), (3, -1), (4, None)], "id bigint, key bigint"
    )
    joined_df = lookup(df, lookup_df, ["key"], "id")
    unmatched_df = anti_join(df, lookup_df, ["key"])
    for result in (joined_df, unmatched_df):
        result.explain()
        assert re.search("BroadcastHashJoin .* LeftSemi", capsys.readouterr().out)
    assert sorted(joined_df.collect()) == [
        (1, 7, -7),
        (2, 7, -7),
        (3, -1, None),
        (4, None, None),
    ]
    assert {row.id for row in unmatched_df.collect()} == {3, 4}


def test_range_join_matches_brute_force(strained_spark, monkeypatch):
    monkeypatch.setattr(boxes, "MAX_CELL_POINTS", 12)
    monkeypatch.setattr(joins, "ROWS_PER_LIST", 5)
    rng = random.Random(4)

    def sample_coord():
        return rng.choice([7, rng.randrange(40)])

    points = [
        (i, min(i % 40, 2), sample_coord(), sample_coord() / 4) for i in range(400)
    ]
    spans = [
        (
            *sorted([sample_coord(), sample_coord()]),
            *sorted([sample_coord() / 4, sample_coord() / 4]),
        )
        for _ in range(150)
    ]
    rectangles = [(i, i % 4, *span) for i, span in enumerate(spans)]
    bounds_schema = "x_from int, x_to int, y_from double, y_to double"
    joined_df = boxes.range_join_points(
        create_local_dataframe(
            strained_spark, rectangles, f"box_id int, cell int, {bounds_schema}"
        ),
        create_local_dataframe(
            strained_spark, points, "point_id int, cell int, x int, y double"
        ),
        ["cell"],
        ["x", "y"],
    )
    assert sorted(joined_df.select("box_id", "point_id").collect()) == [
        (box_id, point_id)
        for box_id, box_cell, left, right, bottom, top in rectangles
        for point_id, point_cell, x, y in points
        if box_cell == point_cell and left <= x <= right and bottom <= y <= top
    ]


def make_hub_payments(spark, payments_per_direction: int, paid_out_after: int):
    """Build equal payments into one account, and as many out `paid_out_after` seconds later."""
    payments_df = spark.range(2 * payments_per_direction).selectExpr(
        "id AS payment_id",
        f"timestamp_millis(1800000 + id + id % 2 * {paid_out_after}000) AS ts",
        "if(id % 2 = 0, string(id), 'hub') AS nameorig",
        "if(id % 2 = 0, 'hub', string(id)) AS namedest",
        "500D AS amount",
    )
    return materialize(payments_df)


def test_layering_avoids_pairwise_comparison_for_hot_account_without_matches(
    many_tasks,
):
    # Comparing these ten billion pairs would take many minutes.
    assert (
        find_layering_pairs(
            make_hub_payments(many_tasks, 100_000, paid_out_after=-600)
        ).count()
        == 0
    )


def test_layering_distributes_hot_account_matches_across_tasks(many_tasks):
    pairs = find_layering_pairs(
        make_hub_payments(many_tasks, 600, paid_out_after=60)
    ).select("held_seconds")
    assert pairs.count() == 600**2 and largest_task_share(pairs) < 0.15


def test_extent_covers_rows_with_few_pushed_down_range_filters(
    spark, capsys, monkeypatch
):
    monkeypatch.setattr(extents, "MAX_RANGES", 3)
    df = materialize(spark.range(1000).selectExpr("id", "timestamp_seconds(id) AS ts"))
    extent = extents.Extent(
        df.where("id IN (5, 8, 400, 900, 915)"), ["id", "ts"], F.expr("id div 10")
    )
    covered_df = df.where(extent.covers())
    assert sorted(row.id for row in covered_df.collect()) == [
        5,
        6,
        7,
        8,
        400,
        *range(900, 916),
    ]
    covered_df.explain("formatted")
    assert re.search(r"PushedFilters: .*\(id,900\).*\(ts,", capsys.readouterr().out)
    assert df.where(extents.Extent(df.limit(0), ["id"]).covers()).isEmpty()


def test_running_aggregates_match_window_functions_without_hot_key_skew(many_tasks):
    df = many_tasks.range(6000).selectExpr(
        "id",
        "if(id % 2 = 0, 7, nullif(id % 41, 3)) AS key",
        "if(id % 700 < 5, id, null) AS rare",
    )
    actual = with_running_aggregates(
        df,
        ["key"],
        [F.desc("id")],
        sums={"before": F.col("rare")},
        latest={"previous": F.col("rare")},
        totals={"size": F.lit(1)},
    )
    window = "PARTITION BY key ORDER BY id DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    expected = df.selectExpr(
        "*",
        f"coalesce(sum(rare) OVER ({window}), 0) AS before",
        f"last(rare, true) OVER ({window}) AS previous",
        "count(*) OVER (PARTITION BY key) AS size",
    )
    assert_same_table(actual, expected)
    assert largest_task_share(actual) < 0.25


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(st.floats(-1e300, 1e300) | st.sampled_from([0.0, -0.0, 1.0]), min_size=1)
)
def test_quantiles_match_numpy(spark, values):
    probabilities = [0, 0.1, 0.25, 0.5, 1]
    df = create_local_dataframe(spark, zip([*values, None, float("nan")]), "x double")
    expected = pytest.approx(np.quantile(values, probabilities), rel=1e-9)
    assert compute_exact_quantiles(df, ["x"], probabilities) == {"x": expected}


def test_quantiles_converge_on_dense_values_over_multiple_passes(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "CELLS_PER_BRACKET", 8)
    values = [1000 + i * 1e-9 for i in range(1500)] + [1000.0000007] * 900
    df = create_local_dataframe(
        spark, [(value, None) for value in values], "x double, empty double"
    )
    assert compute_exact_quantiles(df, ["x", "empty"], [0.1, 0.5, 0.93]) == {
        "x": pytest.approx(np.quantile(values, [0.1, 0.5, 0.93]), abs=1e-12)
    }


def test_sample_is_exact_uniform_and_independent_of_partitioning(spark):
    def sample_ids(df, size, seed=42):
        return {row.id for row in sample_rows(df, "id", size, seed).collect()}

    df = spark.range(20_000)
    sample = sample_ids(df, 3000)
    assert len(sample) == 3000
    assert all(
        abs(count - 300) < 70 for count in Counter(i // 2000 for i in sample).values()
    )
    assert sample_ids(df.repartition(7), 3000) == sample
    assert 350 < len(sample_ids(df, 3000, seed=43) & sample) < 550
    assert (
        sample_ids(spark.range(5), 9) == sample_ids(spark.range(5), 5) == set(range(5))
    )
    assert sample_ids(df, 0) == set()


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = random.Random(1).sample(range(80), 80)
    links = [
        *pairwise(chain),
        *((leaf, 500) for leaf in range(100, 140)),
        (900, 900),
        (7000, 7001),
    ]
    members = defaultdict(set)
    components = connected_components(
        create_local_dataframe(spark, links, "a int, b int")
    )
    for node, component in components.collect():
        members[component].add(node)
    expected = [set(chain), {*range(100, 140), 500}, {7000, 7001}]
    assert sorted(members.values(), key=min) == expected
    assert all(label in nodes for label, nodes in members.items())


@pytest.mark.parametrize(
    "links",
    [
        [*pairwise(range(45)), (3, 11), (20, 22)],
        [(a, b) for a in range(24) for b in range(24) if b // 6 == a // 6 + 1],
        [
            (30, 30),
            *(
                (a, b)
                for a in range(15)
                for b in range(15)
                if b // 3 == (a // 3 + 1) % 5
            ),
        ],
        [],
    ],
    ids=["chain with shortcuts", "dense layers", "cycles", "no links"],
)
def test_reachability_matches_breadth_first_search(spark, links, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_LIST", 4)
    monkeypatch.setattr("payweir.primitives.graphs.STEPS_PER_PRUNING", 2)
    sources, expected = [0, 2, 30, 99], set()
    for source in sources:
        visited, frontier, hops = set(), {source}, 0
        while frontier := {b for a, b in links if a in frontier} - visited:
            visited, hops = visited | frontier, hops + 1
            expected |= {(source, node, hops) for node in frontier}
    actual = find_reachable_nodes(
        create_local_dataframe(spark, zip(sources), "source int"),
        create_local_dataframe(spark, links, "a int, b int"),
    )
    assert sorted(map(tuple, actual.collect())) == sorted(expected)


@pytest.mark.parametrize("cell_size", [40, 1000])
def test_neighbours_match_brute_force_with_duplicates_ties_and_outliers(
    spark, cell_size
):
    rng = np.random.default_rng(3)
    random_vectors = np.round(
        rng.lognormal(3, 2, (250, 4)) * (rng.random((250, 4)) < 0.6)
    )
    vectors = rng.permutation(
        np.vstack([random_vectors, np.full((130, 4), 20.0), [[1e7, 0, 0, 0]]])
    )
    sq_distances = np.square(vectors[:, None] - vectors[None]).sum(axis=2)
    np.fill_diagonal(sq_distances, np.inf)
    nearest = np.argsort(sq_distances, axis=1, kind="stable")[:, :5]
    points = create_local_dataframe(
        spark, enumerate(vectors.tolist()), "id bigint, x array<double>"
    )
    actual = find_nearest_neighbours(points, 5, cell_size).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (i, j) for i, row in enumerate(nearest) for j in row
    )


def test_candidate_pruning_keeps_true_neighbours_despite_rounding_error():
    rng = np.random.default_rng(4)
    # The last rows cluster far from the origin, where a matrix product is too imprecise to rank them.
    vectors = np.vstack(
        [rng.normal(size=(900, 5)), 1e9 + rng.normal(size=(30, 5)) / 100]
    )
    sq_distances = np.square(vectors[:, None] - vectors[None]).sum(axis=2)
    nearest = {
        (i, j) for i, row in enumerate(sq_distances.argsort(axis=1)[:, :6]) for j in row
    }
    candidates = {
        pair
        for pairs in _iter_candidate_pairs(vectors, vectors, 6)
        for pair in zip(*pairs)
    }
    assert nearest <= candidates and len(candidates) < 8 * len(vectors)


def test_tree_merge_aggregates_all_rows_with_bounded_fan_in(spark, monkeypatch):
    def merge_partials(rows: pa.Table) -> pa.Table:
        max_fan_in = max(len(rows), *rows["widest"].to_pylist())
        total = sum(rows["total"].to_pylist())
        return pa.table(
            {"key": rows["key"][:1], "total": [total], "widest": [max_fan_in]}
        )

    monkeypatch.setattr(trees, "FAN_IN", 4)
    partials = materialize(
        spark.range(200).selectExpr("id % 2 key", "id total", "0L widest")
    )
    merged = sorted(trees.tree_merge(partials, ["key"], merge_partials).collect())
    assert [row.total for row in merged] == [9_900, 10_000]
    assert max(row.widest for row in merged) < 16
