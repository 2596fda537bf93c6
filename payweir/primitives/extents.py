"""Data-skipping filters that prune a large Parquet table to the value ranges of a small batch."""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import chain, repeat
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RANGES = 16
MAX_STRETCHES = 4096


class Extent:
    """The min/max ranges of the given columns for each cluster of rows.

    The columns must be integers or timestamps. ``clustered_by`` must have low cardinality, such as
    calendar hours, since one row per value is collected to the driver. Clustering stops a few late
    rows from widening a range over everything in between. By default, the clusters are bins of the
    first column, widened until there are at most ``MAX_STRETCHES``.
    """

    def __init__(
        self, rows: DataFrame, columns: Sequence[str], *clustered_by: Column | str
    ):
        self._is_time = {
            name: dict(rows.dtypes)[name] == "timestamp" for name in columns
        }

        def to_long(name: str) -> Column:
            return (
                F.unix_micros(name)
                if self._is_time[name]
                else F.col(name).cast("bigint")
            )

        span_exprs = [
            F.array(F.min(to_long(c)), F.max(to_long(c))).alias(f"{c}_span")
            for c in columns
        ]
        if clustered_by:
            self.clusters = rows.groupBy(*clustered_by).agg(*span_exprs).collect()
            return
        # Timestamp bins start at 2^32 microseconds, a little over an hour.
        for shift_bits in range(32 if self._is_time[columns[0]] else 0, 64, 12):
            bins = rows.groupBy(F.shiftright(to_long(columns[0]), shift_bits))
            self.clusters = bins.agg(*span_exprs).take(MAX_STRETCHES + 1)
            if len(self.clusters) <= MAX_STRETCHES:
                return

    def covers(self, reach: int = 0) -> Column:
        """Build a predicate matching all input rows without nulls, for Parquet file/page pruning.

        ``reach`` pads the first column's ranges by that many units (microseconds for timestamps).
        """

        def build_column_predicate(name: str, margin: int) -> Column:
            spans = (cluster[f"{name}_span"] for cluster in self.clusters)
            padded_spans = (
                (low - margin, high + margin) for low, high in spans if low is not None
            )
            return build_range_predicate(name, padded_spans, self._is_time[name])

        return reduce(
            and_, map(build_column_predicate, self._is_time, chain([reach], repeat(0)))
        )


def build_range_predicate(
    name: str, spans: Iterable[Sequence[int]], is_time: bool = False
) -> Column:
    """Build a filter covering ``spans`` in up to ``MAX_RANGES`` ranges, skipping the widest gaps."""
    ranges: list[list[int]] = []
    for low, high in sorted(spans):
        if ranges and low <= ranges[-1][1] + 1:
            ranges[-1][1] = max(ranges[-1][1], high)
        else:
            ranges.append([low, high])
    if not ranges:
        return F.lit(False)
    gaps = [(left[1], right[0]) for left, right in zip(ranges, ranges[1:])]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
    )
    raw_bounds = [
        ranges[0][0],
        *(bound for gap in widest_gaps for bound in gap),
        ranges[-1][1],
    ]
    bounds = [
        F.timestamp_micros(F.lit(bound)) if is_time else bound for bound in raw_bounds
    ]
    return reduce(or_, map(F.col(name).between, bounds[::2], bounds[1::2]))
