"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest

from payweir.operators import alerts, features
from payweir.primitives.bucketed import BucketedSet
from payweir.sources.tables import read_table
from payweir.workspace import materialize


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_shuffle_keys(plan: str) -> list[list[str]]:
    keys = re.findall(r"Arguments: hashpartitioning\((.*), \d+\)", plan)
    return [re.findall(r"(\w+)#\d+", key) for key in keys]


def test_bucketed_set_is_not_shuffled_and_cleans_up_catalog_tables(
    plan_of, strained_spark
):
    def make_paths(start: int, stop: int):
        df = strained_spark.range(start, stop).selectExpr(
            "id % 2 AS source", "id AS node"
        )
        return materialize(df)

    tables_before = strained_spark.catalog.listTables()
    with BucketedSet(make_paths(0, 50)) as visited:
        visited.add(make_paths(50, 100))
        unvisited_df = visited.lacking(make_paths(40, 103))
        assert extract_shuffle_keys(plan_of(unvisited_df)) == [["source", "node"]]
        assert "Bucketed: true" in plan_of(unvisited_df)
        assert sorted(row.node for row in unvisited_df.collect()) == [100, 101, 102]
        visited.retain(make_paths(0, 1).select("source"), spread_by="node")
        assert sorted(
            row.node for row in visited.lacking(make_paths(48, 52)).collect()
        ) == [49, 51]
    assert strained_spark.catalog.listTables() == tables_before
