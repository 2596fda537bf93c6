from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from payweir import workspace
from payweir.workspace import (
    run_concurrently,
    run_stages,
    materialize,
    scratch_scope,
    get_shared_dir,
)


def get_table_dir(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_scratch_tables_use_shared_dir_and_are_deleted_on_scope_exit(spark):
    outer_dir = get_table_dir(materialize(spark.range(3)))
    with scratch_scope(spark):
        results = run_concurrently(
            spark, {"in a thread": lambda: materialize(spark.range(3))}
        )
        scoped_dir = get_table_dir(results["in a thread"])
        assert scoped_dir.exists()
    assert outer_dir.exists() and not scoped_dir.exists()
    assert outer_dir.is_relative_to(urlparse(get_shared_dir(spark)).path)


def test_run_stages_keeps_only_input_and_final_result(spark):
    input_df = materialize(spark.range(3))
    table_dirs = []

    def double_ids(df):
        doubled_df = materialize(df.selectExpr("2 * id AS id"))
        table_dirs.extend([get_table_dir(df), get_table_dir(doubled_df)])
        return doubled_df

    assert sorted(run_stages(input_df, [double_ids, double_ids]).collect()) == [
        (0,),
        (4,),
        (8,),
    ]
    assert [table_dir.exists() for table_dir in table_dirs] == [
        True,
        False,
        False,
        False,
    ]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_get_shared_dir_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_propagates_step_exception(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, {"fine": lambda: 1, "broken": lambda: 1 / 0})


def test_evolving_rdd_compresses_saved_records(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(workspace, "UPDATES_PER_SAVE", 1)
    monkeypatch.setattr(workspace, "scratch_path", lambda _: str(tmp_path / "saved"))
    with workspace.EvolvingRDD(
        spark, spark.sparkContext.parallelize([b"ab"], 1)
    ) as state:
        state.update(lambda record: record * 500_000)
        assert state.current.collect() == [b"ab" * 500_000]
        assert (
            0 < sum(file.stat().st_size for file in tmp_path.rglob("part-*")) < 100_000
        )
