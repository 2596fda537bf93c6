import math
import statistics
from datetime import date, datetime, timedelta, timezone

import pytest

from payweir.functions import clock, money
from payweir.functions.numeric import random_fraction, two_sided_normal_tail
from payweir.sources.tables import create_local_dataframe


def test_normal_tail_matches_erfc(spark):
    z_scores = [0.0, 1e-9, 0.5, 1.96, 2.4999, 2.5, 3.0, 8.0, 20.0, 37.0]
    df = create_local_dataframe(spark, zip([*z_scores, 37.2, 1e6]), "z double")
    p_values = [row[0] for row in df.select(two_sided_normal_tail("z")).collect()]
    expected = [math.erfc(z / math.sqrt(2)) for z in z_scores]
    assert p_values == pytest.approx([*expected, 0, 0], rel=1e-11, abs=0)


def test_money_aggregates_avoid_floating_point_error(spark):
    groups = {
        "equal": [0.1] * 7,
        "close": [9_000_000_000.01, 9_000_000_000.02, 9_000_000_000.04],
        "huge": [0.01, 8e14],
        "single": [5.0],
    }
    rows = [(name, amount) for name, amounts in groups.items() for amount in amounts]
    stats_df = (
        create_local_dataframe(spark, rows, "name string, amount double")
        .groupBy("name")
        .agg(
            money.total("amount").alias("total"),
            money.mean("amount").alias("mean"),
            money.exact_stddev("amount").alias("std"),
        )
    )
    actual = {row.name: row for row in stats_df.collect()}
    assert (actual["equal"].total, actual["equal"].mean, actual["equal"].std) == (
        0.7,
        0.1,
        0.0,
    )
    assert actual["close"].std == pytest.approx(
        statistics.stdev([1, 2, 4]) / 100, rel=1e-14
    )
    assert actual["huge"].std == pytest.approx(statistics.stdev(groups["huge"]))
    assert actual["single"].std is None


def test_clock_ignores_session_timezone_and_handles_pre_epoch_timestamps(
    strained_spark,
):
    timestamps = ["2025-04-05T15:29:59.999999", "1969-12-31T23:59:59.500000"]
    rows = [
        (datetime.fromisoformat(text).replace(tzinfo=timezone.utc),)
        for text in timestamps
    ]
    actual_df = create_local_dataframe(strained_spark, rows, "ts timestamp").select(
        clock.utc_date("ts"), clock.utc_hour("ts"), clock.format_utc_timestamp("ts")
    )
    assert actual_df.collect() == [
        (date(2025, 4, 5), 15, "2025-04-05 15:29:59"),
        (date(1969, 12, 31), 23, "1969-12-31 23:59:59"),
    ]


def test_next_monday_is_strictly_after_input(strained_spark):
    monday = datetime(2025, 3, 10, tzinfo=timezone.utc)
    timestamps = [
        monday - timedelta(microseconds=1),
        monday,
        datetime(1969, 12, 28, tzinfo=timezone.utc),
    ]
    df = create_local_dataframe(strained_spark, zip(timestamps), "ts timestamp")
    assert df.select(clock.format_utc_timestamp(clock.next_monday("ts"))).collect() == [
        ("2025-03-10 00:00:00",),
        ("2025-03-17 00:00:00",),
        ("1969-12-29 00:00:00",),
    ]


def test_random_fractions_are_uniform_and_differ_by_seed(spark):
    samples_df = spark.range(50_000).select(
        random_fraction(1, "id").alias("a"), random_fraction(2, "id").alias("b")
    )
    summary_df = samples_df.selectExpr("min(a)", "max(a)", "avg(a)", "corr(a, b)")
    low, high, mean, correlation = summary_df.first()
    assert 0 <= low < 0.001 and 0.999 < high < 1
    assert mean == pytest.approx(0.5, abs=0.01)
    assert abs(correlation) < 0.02
