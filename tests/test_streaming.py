"""Tests for how streaming jobs handle late data, duplicates and boundary values."""

import os
import random
import shutil
import time
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from payweir.operators import alerts
from payweir.plans import sql, stream_alerts
from payweir.streaming import dashboard
from payweir.streaming.job import StreamJob, StreamOptions
from payweir.streaming.live import create_live_table
from tests import made_up
from tests.made_up import NOON, make_payment, make_probe

DAY = 86_400


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that appends input rows, runs a job on them and returns its output."""

    def append_and_run(job, settings=None, **tables):
        data_dir = made_up.write_tables(tmp_path / "data", **tables)
        return (
            job(spark, data_dir, str(tmp_path / "out"), **(settings or {}))
            .toArrow()
            .to_pylist()
        )

    return append_and_run


def backdate(path) -> None:
    os.utime(path, (time.time() - 365 * DAY,) * 2)


def make_high_risk_model_calls(
    payment_id: int, classifier: str = "forest"
) -> list[dict]:
    call = {"payment_id": payment_id, "called_at": NOON}
    return [
        {**call, "model_name": classifier, "fraud_prob": 1.0},
        {**call, "model_name": "isolation", "decision": -0.5},
    ]


def test_alert_queue_refills_from_older_alerts_when_newer_ones_are_retracted(
    spark, tmp_path
):
    def append_and_run(probes):
        data_dir = made_up.write_tables(
            tmp_path / "data", payment_feed=[], probes=probes
        )
        with StreamJob(spark, data_dir, f"{tmp_path}/out") as job, job.sharing_inputs():
            queue = dashboard.start_alert_queue(job)
        assert [query.lastProgress.stateOperators for query in job.queries] == [[], []]
        return sorted(queue.read().toArrow()["alert_ts"].to_pylist())

    window_ends = [NOON + timedelta(minutes=5 * (i + 1)) for i in range(22)]
    assert (
        append_and_run(
            [make_probe(i, 300 * i, latency_ms=200.0) for i in range(22)] * 3
        )
        == window_ends[2:]
    )
    assert (
        append_and_run([make_probe(99, 300 * 21, latency_ms=100.0)])
        == window_ends[1:-1]
    )


def test_latency_alert_is_retracted_when_late_probes_lower_the_mean(deliver):
    job = stream_alerts.stream_bank_latency_alerts
    (alert,) = deliver(job, probes=[make_probe(1, 299, latency_ms=200.0)])
    assert alert["alert_ts"] == NOON + timedelta(minutes=5)
    assert deliver(job, probes=[make_probe(2, latency_ms=100.0)]) == []


def test_watermark_evicts_state_and_drops_only_older_rows(spark, tmp_path):
    def append_and_run(*payments):
        data_dir = made_up.write_tables(tmp_path / "data", payment_feed=list(payments))
        with StreamJob(
            spark, data_dir, f"{tmp_path}/out", StreamOptions(lateness="1 day")
        ) as job:
            rollup = dashboard.start_throughput_rollup(job)
            create_live_table(job, "fan_in", alerts.fan_in_detector(1)).start()
        states = [
            state
            for query in job.queries
            for state in query.lastProgress.stateOperators
        ]
        return rollup.read().count(), sum(state.numRowsTotal for state in states)

    unchanged_balance = {"newbalancedest": 500.0}
    _, state_rows_per_payment = append_and_run(make_payment(1, **unchanged_balance))
    assert append_and_run(make_payment(2, 10 * DAY, **unchanged_balance)) == (
        2,
        state_rows_per_payment,
    )
    assert append_and_run(make_payment(3, 9.5 * DAY), make_payment(4, 2 * DAY))[0] == 3


def test_job_with_trigger_interval_processes_new_files_until_stopped(spark, tmp_path):
    data_dir = made_up.write_tables(tmp_path / "data", payment_feed=[make_payment(1)])
    with StreamJob(
        spark, data_dir, f"{tmp_path}/out", StreamOptions(interval="1 second")
    ) as job:
        rollup = dashboard.start_throughput_rollup(job)
        made_up.write_tables(data_dir, payment_feed=[make_payment(2, 60)])
        deadline = time.monotonic() + 120
        while rollup.read().count() < 2 and time.monotonic() < deadline:
            time.sleep(0.2)
        job.stop()
    assert rollup.read().count() == 2


def test_query_failure_stops_all_queries_in_job(spark, tmp_path):
    data_dir = made_up.write_tables(tmp_path / "data", payment_feed=[make_payment(1)])
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        with StreamJob(
            spark, data_dir, f"{tmp_path}/out", StreamOptions("1 second")
        ) as job:
            dashboard.start_throughput_rollup(job)
            job.for_each_batch("broken", job.feed(), lambda batch_df, batch_id: 1 / 0)
    assert not any(query.isActive for query in job.queries)
