"""Tests for readers, writers and stored tables. The malformed CSV lines are synthetic."""

import json
import random
import uuid
from datetime import date

import pytest
from pyspark.sql import functions as F
from payweir.plans import sql
from payweir.sources import batch_tables
from payweir.sources.batch_tables import AppendTable, KeyedTable, PartitionedTable
from payweir.sources.files import publish_csv, publish_json
from payweir.sources.tables import create_local_dataframe, read_table
from tests.comparison import assert_same_table

LINE = "7,TRANSFER,10.5,A,20,9.5,B,0,10.5,0,1"


def replace_field(index: int, value: str) -> str:
    fields = LINE.split(",")
    return ",".join([*fields[:index], value, *fields[index + 1 :]])


def read_part_lines(folder) -> list[list[str]]:
    return [
        part.read_text("utf-8").splitlines() for part in sorted(folder.glob("part-*"))
    ]


def test_csv_export_round_trips_any_text(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        ' a,"b" ',
        "\\",
        '\\"',
        "x\ny",
        "x\r\ny",
        "x\r",
        "#1",
        "null",
        "₹😀",
    ]
    rows = [
        (text, 0.1 * i, [text or "", "a, b"][: i % 3]) for i, text in enumerate(texts)
    ]
    df = create_local_dataframe(
        spark, rows, "text string, number double, reasons array<string>"
    )
    assert_same_table(publish_csv(df, str(tmp_path), "export"), df)


def test_json_summary_is_single_object_and_preserves_nulls(spark, tmp_path):
    publish_json(
        create_local_dataframe(spark, [(1, None)], "rows int, best string"),
        str(tmp_path),
        "out",
    )
    ((line,),) = read_part_lines(tmp_path / "out")
    assert json.loads(line) == {"rows": 1, "best": None}


def test_keyed_table_upserts_match_dict_across_full_snapshots(
    strained_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_tables, "MERGE_EVERY", 3)
    table = KeyedTable(strained_spark, str(tmp_path), ["key"], "key string, value int")
    keys_df = create_local_dataframe(strained_spark, zip("ab"), "key string")
    batches = [
        {"a": 1, None: 1, "": 0},
        {"a": 2, "b": 2},
        {"a": 3, "b": 0, None: 3},
        {},
        {"b": 5},
    ]
    expected = {}
    assert table.read().isEmpty()
    for batch_id, changes in enumerate(batches):
        changes_df = create_local_dataframe(
            strained_spark, changes.items(), table.schema
        )
        table.upsert(batch_id, changes_df, keep=F.col("value") > 0)
        assert set(table.read(before=batch_id).collect()) == set(expected.items())
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert sorted(table.read(matching=keys_df).collect()) == sorted(
            item for item in expected.items() if item[0]
        )
    assert table.live_batches() == [3, 4]
    assert dict(table.read().collect()) == {"a": 3, "b": 5, None: 3}


def test_keyed_table_compacts_in_tiers_and_deletes_only_its_own_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_tables, "MERGE_EVERY", 2)
    monkeypatch.setattr(batch_tables, "GRACE_BATCHES", 1)
    previous_writer, table = (
        KeyedTable(spark, str(tmp_path), ["key"], "key int, value int") for _ in "ab"
    )
    rng, expected = random.Random(3), {}
    for batch_id in range(8):
        changes = {rng.randrange(6): rng.randrange(3) for _ in range(3)}
        changes_df = create_local_dataframe(spark, changes.items(), table.schema)
        (table if batch_id else previous_writer).upsert(
            batch_id, changes_df, keep=F.col("value") > 0
        )
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert dict(table.read().collect()) == expected
    assert table.live_batches() == [4, 6, 7]
    assert {folder.name for folder in tmp_path.iterdir()} == {
        f"batch={n}" for n in (0, 4, 5, 6, 7)
    }


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(0, spark.range(2))
    failing_df = spark.range(9).selectExpr(
        "if(id = 8, raise_error('lost executor'), id) AS id"
    )
    with pytest.raises(Exception, match="lost executor"):
        table.append(1, failing_df)
    assert (table.read().count(), table.next_batch()) == (2, 1)
    for _ in range(2):
        table.append(1, spark.range(9))
    assert table.read().count() == 11
    with pytest.raises(ValueError, match="is past batch 0"):
        table.append(0, spark.range(2))


def test_partitioned_table_deduplicates_keys_after_partial_batch(spark, tmp_path):
    table = PartitionedTable(
        spark, str(tmp_path / "rows"), "day", "id", "id int, day date"
    )
    monday = date(2025, 3, 10)
    tuesday = date(2025, 3, 11)
    incoming_df = create_local_dataframe(
        spark, [(1, monday), (2, monday), (3, tuesday)], table.schema
    )
    table.insert_new(0, incoming_df.where("id = 1"))
    table.insert_new(1, incoming_df.where("id = 2"))
    assert_same_table(table.insert_new(1, incoming_df), incoming_df.where("id > 1"))
    assert_same_table(table.read(), incoming_df)
    assert table.read(partitions=[tuesday, date(2030, 1, 1)]).collect() == [
        (3, tuesday)
    ]
    assert table.read(partitions=[]).isEmpty()
