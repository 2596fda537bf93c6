"""Running totals, previous values and ranks over groups of any size.

A window function sorts each group in a single task. This module range-partitions the rows instead,
so a large group spans consecutive partitions. A window runs within each partition, and a small
carry table propagates the state across partition boundaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payweir.primitives.joins import join_null_safe
from payweir.workspace import materialize, get_shuffle_partitions

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def with_running_aggregates(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    sums: Mapping[str, Column] | None = None,
    latest: Mapping[str, Column] | None = None,
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running aggregates and totals for each group.

    ``order`` must be unique within a group. Each mapping goes from an output column name to the
    expression to aggregate:

    * ``sums``: the sum over the preceding rows, 0 for the first row;
    * ``latest``: the last non-null value among the preceding rows;
    * ``totals``: the sum over the whole group.
    """
    sums, latest, totals = sums or {}, latest or {}, totals or {}
    # Range boundaries are sampled, so materialize to give both reads the same partitioning.
    partitioned = materialize(
        df.withColumns({**sums, **latest, **totals})
        .repartitionByRange(*group, *order)
        .sortWithinPartitions(*group, *order)
        .withColumns(
            {"_slice": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    # Safe to broadcast: each boundary splits at most one group, so there are fewer than two rows
    # per shuffle partition.
    carry = F.broadcast(
        _compute_partition_carry(partitioned, group, sums, latest, totals)
    )
    segment_keys = ["_slice", *group]
    segment_window = f"PARTITION BY {', '.join(segment_keys)}"
    preceding_window = f"{segment_window} ORDER BY _row {_PRECEDING_ROWS_FRAME}"
    # Hashing the partition ids would give some tasks several partitions and others none.
    repartitioned = partitioned.repartitionById(
        get_shuffle_partitions(df.sparkSession), "_slice"
    )
    return join_null_safe(repartitioned, carry, segment_keys).selectExpr(
        *df.columns,
        *(
            f"coalesce(sum({name}) OVER ({preceding_window}), 0) + coalesce(_carried_{name}, 0) AS {name}"
            for name in sums
        ),
        *(
            f"coalesce(last({name}, true) OVER ({preceding_window}), _carried_{name}) AS {name}"
            for name in latest
        ),
        *(
            f"coalesce(_carried_{name}, sum({name}) OVER ({segment_window})) AS {name}"
            for name in totals
        ),
    )


def _compute_partition_carry(
    partitioned: DataFrame,
    group: Sequence[str],
    sums: Mapping[str, Column],
    latest: Mapping[str, Column],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Compute the state to carry into each partition for groups that span several partitions."""
    partial_aggregates = (
        _filter_boundary_groups(partitioned, group)
        .groupBy("_slice", *group)
        .agg(
            *(F.expr(f"sum({name}) AS {name}") for name in (*sums, *totals)),
            *(
                F.expr(f"max_by({name}, nvl2({name}, _row, null)) AS {name}")
                for name in latest
            ),
        )
    )
    group_window = f"PARTITION BY {', '.join(group)}" if group else ""
    preceding_window = f"{group_window} ORDER BY _slice {_PRECEDING_ROWS_FRAME}"
    return (
        partial_aggregates.selectExpr(
            "_slice",
            *group,
            f"count(*) OVER ({group_window}) AS _pieces",
            *(
                f"sum({name}) OVER ({preceding_window}) AS _carried_{name}"
                for name in sums
            ),
            *(
                f"last({name}, true) OVER ({preceding_window}) AS _carried_{name}"
                for name in latest
            ),
            *(
                f"sum({name}) OVER ({group_window}) AS _carried_{name}"
                for name in totals
            ),
        )
        .where("_pieces > 1")
        .drop("_pieces")
    )


def _filter_boundary_groups(partitioned: DataFrame, group: Sequence[str]) -> DataFrame:
    """Keep the rows of groups that start a partition, since only those can span a boundary."""
    if not group:
        return partitioned
    # The low 33 bits of monotonically_increasing_id() are the 0-based index within the partition.
    boundary_groups = partitioned.where(f"_row % {2**33} = 0").select(*group)
    return join_null_safe(partitioned, F.broadcast(boundary_groups), group, "left_semi")


def with_row_index(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    index_column: str,
) -> DataFrame:
    """Add a consecutive, 0-based row index within each group."""
    return with_running_aggregates(df, group, order, sums={index_column: F.lit(1)})


def rank_top_n(
    df: DataFrame, order: Sequence[Column | str], n: int, rank_column: str
) -> DataFrame:
    """Return the top ``n`` rows, ranked from 1. The limit is applied before the ranking window."""
    top_rows = df.orderBy(*order).limit(n)
    return top_rows.withColumn(rank_column, F.row_number().over(Window.orderBy(*order)))
