"""Exact distinct counts over sliding windows, computed from per-member presence intervals.

An event makes a member present in the half-open range of window numbers ``[opens, closes)``. After
merging each member's overlapping intervals, a window's distinct count is the number of intervals
that contain it. Intervals are split at epoch boundaries (every 64 windows), which limits each group
here to about a hundred rows regardless of data volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_EPOCH_BITS = 6


def build_presence_intervals(
    df: DataFrame, member_keys: Sequence[str], first_window: Column, last_window: Column
) -> DataFrame:
    """Build distinct, unmerged intervals covering ``first_window`` to ``last_window`` inclusive."""
    epochs_sql = (
        f"explode(sequence(low >> {_EPOCH_BITS}, high >> {_EPOCH_BITS})) AS epoch"
    )
    return (
        df.select(*member_keys, first_window.alias("low"), last_window.alias("high"))
        .selectExpr("*", epochs_sql)
        .selectExpr(
            *member_keys,
            "epoch",
            f"greatest(low, epoch << {_EPOCH_BITS}) AS opens",
            f"least(high + 1, (epoch + 1) << {_EPOCH_BITS}) AS closes",
        )
        .distinct()
    )


def compute_interval_deltas(
    new_intervals: DataFrame, stored_intervals: DataFrame, member_keys: Sequence[str]
) -> DataFrame:
    """Return the merged intervals with ``weight`` 1 and the stored intervals they replace with -1.

    ``merged_opens`` is the start of the merged interval that each row belongs to.
    """
    intervals = new_intervals.selectExpr("*", "false AS old").unionByName(
        stored_intervals.selectExpr("*", "true AS old")
    )
    member_window = Window.partitionBy(*member_keys, "epoch").orderBy(
        "opens", "closes", "old"
    )
    previous_max_end = F.max("closes").over(
        member_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    interval_start = F.when(previous_max_end >= F.col("opens"), None).otherwise(
        F.col("opens")
    )
    merged_sql = (
        "array(struct(min(opens) AS opens, max(closes) AS closes, 1L AS weight))"
    )
    retractions_sql = (
        "collect_list(if(old, struct(opens, closes, -1L AS weight), null))"
    )
    return (
        intervals.withColumn("fresh_start", interval_start)
        .withColumn("merged_opens", F.max("fresh_start").over(member_window))
        .groupBy(*member_keys, "epoch", "merged_opens")
        .agg(
            F.expr(f"concat({merged_sql}, {retractions_sql}) AS changes"),
            F.expr("every(old) AS old"),
        )
        .where("NOT old")
        .selectExpr(*member_keys, "epoch", "merged_opens", "inline(changes)")
    )


def steps(interval_deltas: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Convert weighted intervals to per-group count deltas (``step``) at window number ``edge``."""
    edges_sql = "stack(2, opens, weight, closes, -weight) AS (edge, step)"
    return interval_deltas.selectExpr(*group_keys, "epoch", edges_sql)


def find_windows_with_min_size(
    net_deltas: DataFrame, group_keys: Sequence[str], min_size: int
) -> DataFrame:
    """Return the ``number`` and ``size`` of non-empty windows with at least ``min_size`` members.

    ``net_deltas`` must have one row per group, epoch and edge.
    """
    group_window = Window.partitionBy(*group_keys, "epoch").orderBy("edge")
    window_columns = {
        "size": F.sum("step").over(group_window),
        "next_edge": F.lead("edge").over(group_window),
    }
    return (
        net_deltas.withColumns(window_columns)
        .where(F.col("size") >= max(min_size, 1))
        .selectExpr(
            *group_keys, "size", "explode(sequence(edge, next_edge - 1)) AS number"
        )
    )
