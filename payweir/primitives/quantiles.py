"""Exact order statistics and quantiles by iterative histogram refinement.

Spark's ``percentile`` collects every distinct value in one task. Here each pass counts the values
in a bounded number of buckets and keeps only the buckets that contain a target rank. Two or three
scans usually narrow those down to single values, and only bucket counts are shuffled.
"""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from payweir.sources.tables import create_local_dataframe

CELLS_PER_BRACKET = 4096

# Bounds are unknown on the first pass, so use 32 buckets per power of two on either side of zero.
_MAGNITUDE_BUCKET_SQL = (
    "if(value = 0, 0, signum(value) * (floor(log2(abs(double(value))) * 32) + 40000))"
)
# Each small integer gets its own bucket, so it is resolved in the first pass.
_INTEGER_BUCKET_SQL = (
    f"if(abs(double(value)) <= {CELLS_PER_BRACKET}, value, {_MAGNITUDE_BUCKET_SQL})"
)


def compute_order_statistics(
    df: DataFrame, series: Sequence[Column], get_ranks: Callable[[Column], Column]
) -> list[Row]:
    """Find the values at given ranks in each of a few expressions, all doubles or all bigints.

    Nulls and NaN are ignored. ``get_ranks`` maps a series' size to an array of 0-based target
    ranks. Each returned row holds the ``series`` index, that series' ``total`` value count, and a
    ``value`` that occupies ``size`` consecutive ranks starting at ``first_rank``.
    """

    def unpivot_series(indices: Iterable[int]) -> DataFrame:
        entries = (
            F.struct(F.lit(i).alias("series"), series[i].alias("value"))
            for i in indices
        )
        return df.select(F.inline(F.array(*entries))).where(
            "value IS NOT NULL AND NOT isnan(value)"
        )

    values = unpivot_series(range(len(series)))
    initial_bucket_sql = (
        _INTEGER_BUCKET_SQL
        if dict(values.dtypes)["value"] == "bigint"
        else _MAGNITUDE_BUCKET_SQL
    )
    bucketed_values = values.selectExpr(
        "*",
        "0L AS first_rank",
        "bigint(null) AS total",
        f"{initial_bucket_sql} AS cell",
    )
    resolved = []
    while True:
        buckets_df = _find_rank_buckets(bucketed_values, get_ranks)
        buckets = buckets_df.collect()
        resolved += [
            Row(**row.asDict(), value=row.low) for row in buckets if row.low == row.high
        ]
        unresolved = [row for row in buckets if row.low != row.high]
        if not unresolved:
            return resolved
        values = unpivot_series(sorted({row.series for row in unresolved}))
        bucketed_values = _refine_buckets(
            values,
            create_local_dataframe(df.sparkSession, unresolved, buckets_df.schema),
        )


def _find_rank_buckets(
    bucketed_values: DataFrame, get_ranks: Callable[[Column], Column]
) -> DataFrame:
    """Return the buckets that contain a target rank, at most one row per series and rank."""
    parent_window = Window.partitionBy("series", "first_rank")
    rank_offset = F.sum("size").over(parent_window.orderBy("low")) - F.col("size")
    first_rank = F.col("first_rank")
    last_rank = F.expr("first_rank + size - 1")
    return (
        bucketed_values.groupBy("series", "first_rank", "total", "cell")
        .agg(
            F.count("*").alias("size"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .withColumns(
            {
                "first_rank": first_rank + rank_offset,
                "total": F.coalesce("total", F.sum("size").over(parent_window)),
            }
        )
        .where(
            F.exists(
                get_ranks(F.col("total")),
                lambda rank: rank.between(first_rank, last_rank),
            )
        )
        .drop("cell")
    )


def _refine_buckets(values: DataFrame, buckets: DataFrame) -> DataFrame:
    """Assign each bucket's values to sub-buckets, one per value once the bucket is small enough."""
    join_condition = F.expr("series = bracket_series AND value BETWEEN low AND high")
    sub_bucket_sql = (
        f"floor(double(value - low) / double(high - low) * {CELLS_PER_BRACKET})"
    )
    return values.join(
        F.broadcast(buckets.withColumnRenamed("series", "bracket_series")),
        join_condition,
    ).withColumn(
        "cell", F.expr(f"if(size <= {CELLS_PER_BRACKET}, value, {sub_bucket_sql})")
    )


def compute_exact_quantiles(
    df: DataFrame,
    columns: Sequence[str] | Mapping[str, Column],
    probabilities: Sequence[float],
) -> dict[str, list[float]]:
    """Compute quantiles of named columns or expressions, interpolated linearly at ``p * (n - 1)``.

    Nulls and NaN are ignored, and columns with no values are omitted from the result.
    """
    names = list(columns)
    expressions = (
        columns.values() if isinstance(columns, Mapping) else map(F.col, names)
    )

    def get_ranks(total: Column) -> Column:
        positions = [(total - 1) * float(p) for p in probabilities]
        return F.array(*map(F.floor, positions), *map(F.ceil, positions))

    stats_by_column: dict[str, list[Row]] = {}
    for stat in compute_order_statistics(
        df, [expr.cast("double") for expr in expressions], get_ranks
    ):
        stats_by_column.setdefault(names[stat.series], []).append(stat)
    return {
        name: [_interpolate(stats_by_column[name], p) for p in probabilities]
        for name in names
        if name in stats_by_column
    }


def _interpolate(order_stats: Sequence[Row], probability: float) -> float:
    def get_value_at(rank: int) -> float:
        return next(
            stat.value
            for stat in order_stats
            if 0 <= rank - stat.first_rank < stat.size
        )

    position = (order_stats[0].total - 1) * float(probability)
    low = get_value_at(math.floor(position))
    high = get_value_at(math.ceil(position))
    return low + (high - low) * (position - math.floor(position))
