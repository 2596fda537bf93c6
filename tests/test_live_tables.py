"""Tests for live table state between micro-batches and for parity with batch results."""

import random
from datetime import timedelta

import pytest

from payweir.operators import alerts, monitoring
from payweir.operators.rollups import Rollup, Selection, TimeWindows
from payweir.sources.tables import create_local_dataframe, read_table
from payweir.streaming.job import StreamJob
from payweir.streaming.live import create_live_table
from payweir.streaming.watchlist import LiveWatchlist, apply_sender_bloom_filter
from tests import made_up
from tests.comparison import assert_same_table
from tests.made_up import NOON, make_payment

YEAR = 365 * 86_400
UNCHANGED_DEST_BALANCE = {"newbalancedest": 500.0}


@pytest.fixture
def follow(spark, tmp_path):
    """Return a helper that appends payments, restarts a live table and checks batch parity."""

    def run_and_compare(report, feed):
        data_dir = made_up.write_tables(tmp_path / "data", payment_feed=feed)
        with StreamJob(spark, data_dir, f"{tmp_path}/out") as job:
            live = create_live_table(job, "result", report)
            live.start()
        assert job.queries[0].lastProgress.stateOperators == []
        assert_same_table(
            live.table.read(), report.of(read_table(spark, data_dir, "payment_feed"))
        )
        return live

    return run_and_compare


def test_year_late_payment_is_deduplicated_on_redelivery(follow, spark, tmp_path):
    history = [make_payment(i, 3600 * i) for i in range(24 * 366)]
    follow(monitoring.throughput_rollup(), history)
    late_payment = make_payment(-1, 0.5)
    follow(monitoring.throughput_rollup(), [late_payment, history[0]])
    throughput_df = follow(
        monitoring.throughput_rollup(), [late_payment, late_payment]
    ).table.read()
    (peak_minute,) = throughput_df.where("payment_count > 1").collect()
    assert (peak_minute.payment_count, peak_minute.peak_tps) == (2, 2)
    for table in ("result", "state/result/totals", "state/result/seen_ids"):
        assert (
            spark.read.parquet(f"{tmp_path}/out/{table}").where("batch > 0").count()
            == 1
        )


def test_sliding_windows_store_only_pane_aggregates(follow):
    detector = alerts.structuring_detector(3, window="5 minutes", slide="2 minutes")
    follow(
        detector,
        [
            make_payment(1, 0, 1000.0),
            make_payment(2, 299, 2000.0),
            make_payment(3, YEAR, 1000.0),
        ],
    )
    live = follow(detector, [make_payment(4, 59, 1000.0), make_payment(5, 300, 1000.0)])
    (alert,) = live.table.read().toArrow().to_pylist()
    assert (alert["alert_ts"], alert["alert_value"]) == (NOON + timedelta(minutes=5), 3)
    assert sorted(live.totals.read().toArrow()["size"].to_pylist()) == [1, 1, 1, 2]
    with pytest.raises(ValueError, match="no longer than the window"):
        TimeWindows("1 minute", "2 minutes")


def test_custom_rollup_keeps_null_keys_and_retracts_stale_results(follow):
    failing_banks = Rollup(
        Selection.payments("bank_id", "pay_status"),
        keys=["bank_id"],
        windows=TimeWindows("1 hour", slide="10 minutes"),
        measures={"failed": "count_if(pay_status = 'FAILED')"},
        report=["bank_id", "window_end", "failed / size AS failure_rate"],
        result_key=["bank_id", "window_end"],
        holds="failure_rate > 0.5",
        may_lapse=True,
    )
    assert (
        follow(failing_banks, [make_payment(1, pay_status="FAILED")])
        .table.read()
        .count()
        == 6
    )
    assert follow(failing_banks, [make_payment(2, 1200)]).table.read().count() == 2


def test_late_payment_merges_two_intervals(follow):
    detector = alerts.fan_in_detector(1)
    initial_payments = [
        make_payment(1, 0, **UNCHANGED_DEST_BALANCE),
        make_payment(2, 3600, **UNCHANGED_DEST_BALANCE),
    ]
    assert follow(detector, initial_payments).intervals.read().count() == 2
    live = follow(detector, [make_payment(3, 1800, **UNCHANGED_DEST_BALANCE)])
    (interval,) = live.intervals.read().collect()
    assert interval.closes - interval.opens == 18 and live.steps.read().count() == 2


def test_fan_in_matches_batch_for_out_of_order_events_across_epochs(follow, tmp_path):
    rng = random.Random(5)
    detector = alerts.fan_in_detector(3, "70 seconds", "20 seconds")
    feed = [
        make_payment(
            i,
            rng.randrange(4000),
            nameorig=sender,
            namedest=rng.choice("XY"),
            **UNCHANGED_DEST_BALANCE,
        )
        for i, sender in enumerate(rng.choices("abcdef", k=600))
    ]
    follow(detector, feed[:250])
    follow(detector, feed[200:400])
    made_up.delete_last_commits(tmp_path / "out")
    assert follow(detector, feed[350:]).table.read().count() > 100


def test_hot_account_pair_is_stored_and_counted_once(spark, tmp_path):
    def process_payments(payment_ids):
        senders = ((i, f"C{i}" if i < 12 else "C0") for i in payment_ids)
        feed = [
            make_payment(i, nameorig=sender, **UNCHANGED_DEST_BALANCE)
            for i, sender in senders
        ]
        data_dir = made_up.write_tables(tmp_path / "data", payment_feed=feed)
        with StreamJob(spark, data_dir, f"{tmp_path}/out") as job, job.sharing_inputs():
            watchlist = LiveWatchlist(job)
            bursts = create_live_table(
                job, "bursts", alerts.fan_in_detector(1, window="5 minutes")
            )
            watchlist_table = watchlist.start()
            alerts_table = bursts.start()
        state_row_counts = (
            spark.read.parquet(watchlist.pairs.path).count(),
            bursts.intervals.read().count(),
        )
        sender_counts = (
            watchlist_table.read().first().num_senders,
            alerts_table.read().first().alert_value,
        )
        return {*state_row_counts, *sender_counts}, watchlist

    assert process_payments([*range(8), *range(100, 4000)])[0] == {8}
    counts, watchlist = process_payments([*range(4, 12), *range(3000, 6000)])
    assert counts == {12}
    candidates = [("B", f"C{i}") for i in range(1000)]
    pairs_df = create_local_dataframe(spark, candidates, watchlist.pairs.schema)
    possible_matches = set(
        apply_sender_bloom_filter(pairs_df, watchlist.totals.read()).collect()
    )
    assert possible_matches >= set(candidates[:12]) and len(possible_matches) < 200
