"""Tests that lookup and append costs scale with batch size, not the stored table's size or age."""

import random
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from payweir.operators import features
from payweir.primitives import extents, joins
from payweir.sources import batch_tables, compaction, layouts
from payweir.sources.batch_tables import AppendTable, KeyedTable, PartitionedTable
from payweir.sources.layouts import SortLayout
from payweir.sources.tables import create_local_dataframe
from payweir.streaming.seen import DEDUP_KEYS, SeenIds
from tests.made_up import make_df

MONDAY = date(2025, 3, 10)
TUESDAY = date(2025, 3, 11)


@pytest.fixture(scope="module")
def metered(spark):
    """Return a session with AQE disabled so scan row counts can be read from executed plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def count_scanned_rows(df) -> int:
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (
        scan
        for scan in map(leaves.apply, range(leaves.size()))
        if "parq" in scan.nodeName()
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def test_deduplication_skips_shuffle_only_for_small_batches(metered, tmp_path, capsys):
    seen_ids = SeenIds(metered, str(tmp_path), DEDUP_KEYS["ledger"])
    for count, is_shuffled in (
        (100, False),
        (joins.SINGLE_PARTITION_MAX_BYTES // 4, True),
    ):
        duplicated_df = metered.range(count).selectExpr(
            "id div 2 AS txn_id", "1 AS step"
        )
        unseen_df = seen_ids.unseen(duplicated_df, 0)
        unseen_df.explain()
        assert ("hashpartitioning" in capsys.readouterr().out) == is_shuffled
        assert unseen_df.count() == count // 2


@pytest.mark.parametrize(
    "layout", [SortLayout(ranged=["id"]), SortLayout(hashed=["id"])]
)
def test_keyed_lookup_prunes_pages_and_returns_latest_rows(
    layout, metered, tmp_path, monkeypatch
):
    table = KeyedTable(
        metered, str(tmp_path), ["id"], "id bigint, value bigint", layout
    )
    table.upsert(0, metered.range(100_000).selectExpr("id", "id AS value"))
    table.upsert(
        1, metered.range(500, 504).selectExpr("id", "-id AS value"), F.col("id") != 501
    )
    keys_df = metered.range(500, 700).union(metered.range(99_999, 100_005))
    expected = {i: -i if i < 504 else i for i in (500, *range(502, 700), 99_999)}
    actual = table.lookup(keys_df, ["id"])
    assert (
        count_scanned_rows(actual) <= 207 * layouts.PAGE_ROWS
        and dict(actual.collect()) == expected
    )
    monkeypatch.setattr(layouts, "MAX_PUSHED_KEYS", 9)
    monkeypatch.setattr(extents, "MAX_STRETCHES", 9)
    assert dict(table.lookup(keys_df, ["id"]).collect()) == expected


def test_seen_ids_keep_set_semantics_across_compactions(
    strained_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_tables, "MERGE_EVERY", 2)
    seen_ids = SeenIds(strained_spark, str(tmp_path), DEDUP_KEYS["ledger"])
    ids = [-(2**63), -65, -64, -1, 0, 1, 63, 64, 2**63 - 1, *range(100, 111)]
    rows = [(txn_id, (None, -30, 5, 9000)[txn_id % 4]) for txn_id in ids]
    rng, seen_rows = random.Random(1), set()
    for batch_id in range(4):
        batch_rows = rng.choices(rows, k=12)
        batch_df = create_local_dataframe(
            strained_spark, batch_rows, "txn_id bigint, step int"
        )
        assert sorted(seen_ids.unseen(batch_df, batch_id).collect()) == sorted(
            set(batch_rows) - seen_rows
        )
        seen_ids.record(batch_df, batch_id)
        seen_rows.update(batch_rows)
    assert [Path(folder).name for folder in seen_ids.superseded_folders()] == [
        "batch=0",
        "batch=1",
    ]


def test_seen_ids_use_less_than_one_byte_per_id(spark, tmp_path):
    probes = spark.range(0, 300_000, 3).selectExpr(
        "id AS probe_id", "timestamp_seconds(id) AS ts"
    )
    SeenIds(spark, str(tmp_path), DEDUP_KEYS["probes"]).record(probes, 0)
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 100_000


@pytest.mark.parametrize("largest", [1, 1000])
def test_compaction_bounds_run_count_and_write_amplification(largest):
    rng = random.Random(largest)
    run_sizes = []
    rewritten_bytes = 0
    for _ in range(5000):
        run_sizes.append(rng.randint(1, largest))
        if (start := compaction.find_compaction_start(run_sizes)) is not None:
            run_sizes[start:] = [sum(run_sizes[start:])]
            rewritten_bytes += run_sizes[-1]
        assert len(run_sizes) < 20
    assert rewritten_bytes < 10 * sum(run_sizes)
    assert (
        compaction.find_compaction_start([compaction.TARGET_RUN_BYTES] * 20 + [1] * 8)
        == 20
    )


@pytest.fixture
def eager_compaction(monkeypatch):
    monkeypatch.setattr(compaction, "RUNS_PER_MERGE", 3)
    monkeypatch.setattr(compaction, "GRACE_BATCHES", 1)


def test_append_table_compacts_and_deletes_only_its_own_runs(
    spark, tmp_path, eager_compaction
):
    previous_writer, table = (AppendTable(spark, str(tmp_path)) for _ in "ab")
    for batch_id in range(9):
        (table if batch_id else previous_writer).append(
            batch_id, spark.range(3 * batch_id, 3 * batch_id + 3, 1, 1)
        )
    assert sorted(table.read().toArrow()["id"].to_pylist()) == list(range(27))
    assert (table.read(before=2).count(), table.next_batch()) == (6, 9)
    assert len(table.read().inputFiles()) <= 3
    batch_folders = {folder.name for folder in tmp_path.glob("batch=*")}
    assert batch_folders == {"batch=0", "batch=7", "batch=8"}
    assert [Path(folder).name for folder in table.superseded_folders()] == ["batch=0"]


def test_interrupted_compaction_leaves_rows_unchanged(
    spark, tmp_path, eager_compaction
):
    def open_table() -> PartitionedTable:
        return PartitionedTable(spark, str(tmp_path), "day", "id", "id int, day date")

    def insert_batch(batch_id: int) -> list:
        """Insert a batch that also repeats all earlier batches' rows, and return the new rows."""
        batch_df = create_local_dataframe(
            spark, rows[: batch_id + 2], "id int, day date"
        )
        return open_table().insert_new(batch_id, batch_df).collect()

    rows = [(-1, TUESDAY), *((row_id, MONDAY) for row_id in range(5))]
    for batch_id in range(4):
        insert_batch(batch_id)
    (merged_folder,) = tmp_path.glob(f"day={MONDAY}/merged=0-2-*")
    assert sorted(open_table().read().collect()) == rows[:5]
    # Simulate a crash that leaves the compacted file partially written.
    (merged_folder / "_SUCCESS").unlink()
    next(merged_folder.glob("*.parquet")).write_bytes(b"PAR1")
    assert sorted(open_table().read().collect()) == rows[:5]
    assert insert_batch(3) == [rows[4]] and insert_batch(4) == [rows[5]]
    assert sorted(open_table().read().collect()) == rows
    assert (
        len(open_table().read([MONDAY]).inputFiles())
        == len(open_table().superseded_folders())
        == 3
    )
    assert spark.read.parquet(*open_table().live_folders()).count() == len(rows)


def test_only_large_batches_write_multiple_files_per_partition(
    spark, strained_spark, tmp_path
):
    for session, num_files in ((spark, 1), (strained_spark, 3)):
        table = PartitionedTable(
            session, f"{tmp_path}/{num_files}", "day", "id", "id bigint, day int"
        )
        table.insert_new(0, session.range(3000).selectExpr("id", "1 AS day"))
        assert (table.read().count(), len(table.read().inputFiles())) == (
            3000,
            num_files,
        )
