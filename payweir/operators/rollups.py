"""Reports built from mergeable aggregates.

The same definition supports batch and streaming. A batch job aggregates once; a stream merges each
micro-batch's aggregates into the stored state (see :mod:`payweir.streaming.live`).
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payweir.functions.clock import to_micros, time_bucket
from payweir.functions.numeric import as_expression
from payweir.operators.cleaning import is_valid_message


@dataclass(frozen=True, eq=False)
class Selection:
    """An input table filtered by ``where`` and projected to its ID, time and other ``columns``."""

    table: str
    columns: Sequence[str]
    where: Column

    @classmethod
    def payments(cls, *columns: str, where: Column | str = "true") -> "Selection":
        """Select valid payments from the live feed."""
        predicate = is_valid_message() & as_expression(where)
        return cls("payment_feed", ("payment_id", "ts", *columns), predicate)

    @classmethod
    def probes(cls, *columns: str, where: Column | str = "true") -> "Selection":
        """Select health checks with a non-null timestamp."""
        predicate = F.col("ts").isNotNull() & as_expression(where)
        return cls("probes", ("probe_id", "ts", *columns), predicate)

    def of(self, df: DataFrame) -> DataFrame:
        """Apply the filter and projection, then deduplicate."""
        return df.where(self.where).select(*self.columns).distinct()


class TimeWindows:
    """Time windows of a given ``length``, e.g. '5 minutes', starting at each multiple of ``slide``.

    Window n starts n slides after the epoch. Rows are aggregated once into panes, which are then
    merged into windows. The pane duration is the GCD of ``length``, ``slide`` and ``resolution``.
    """

    def __init__(
        self,
        length: str,
        slide: str | None = None,
        resolution: str | None = None,
        time: str = "ts",
    ):
        durations = [
            to_micros(pd.Timedelta(duration or length))
            for duration in (length, slide, resolution)
        ]
        self.length, self.slide, self.pane, self.time = (
            *durations[:2],
            math.gcd(*durations),
            time,
        )
        if not 0 < self.slide <= self.length:
            raise ValueError(
                "The slide must be positive, and no longer than the window."
            )

    def pane_start(self) -> Column:
        pane_index = time_bucket(self.time, timedelta(microseconds=self.pane))
        return F.timestamp_micros(pane_index * self.pane)

    def around(self, time: str) -> tuple[Column, Column]:
        """Return the indices of the first and last windows that contain a timestamp."""
        slide = timedelta(microseconds=self.slide)
        lookback_start = F.timestamp_micros(F.unix_micros(time) - self.length)
        return time_bucket(lookback_start, slide) + 1, time_bucket(time, slide)

    def bounds(self, window_index: Column) -> dict[str, Column]:
        return {
            "window_start": F.timestamp_micros(window_index * self.slide),
            "window_end": F.timestamp_micros(window_index * self.slide + self.length),
        }


@dataclass(frozen=True, eq=False)
class Rollup:
    """An aggregation of ``rows`` by ``keys`` and ``windows``, projected to the ``report`` columns.

    The aggregates are ``size`` (the row count) and the ``measures``. Partial aggregates are summed
    unless ``merged_by`` overrides the merge function. ``prepare`` can derive columns beforehand.
    The result is filtered by the ``holds`` predicate and has one row per ``result_key``.
    ``may_lapse`` indicates that additional input can turn that predicate from true to false.
    """

    rows: Selection
    keys: Sequence[str]
    report: Sequence[Column | str]
    result_key: Sequence[str]
    windows: TimeWindows | None = None
    measures: Mapping[str, Column | str] = field(default_factory=dict)
    merged_by: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)
    prepare: Callable[[DataFrame], DataFrame] | None = None
    holds: Column | str = "true"
    may_lapse: bool = False

    def of(self, df: DataFrame) -> DataFrame:
        """Compute the rollup over a complete input table."""
        return self.reported(self.by_window(self.totals(self.rows.of(df)))).where(
            self.holds
        )

    @property
    def total_key(self) -> list[str]:
        return [*self.keys, "pane"] if self.windows else list(self.keys)

    def totals(self, df: DataFrame) -> DataFrame:
        """Aggregate already selected and deduplicated rows by :attr:`total_key`."""
        df = self.prepare(df) if self.prepare else df
        df = df.withColumn("pane", self.windows.pane_start()) if self.windows else df
        agg_exprs = (
            as_expression(measure).alias(name)
            for name, measure in self.measures.items()
        )
        return df.groupBy(self.total_key).agg(F.count("*").alias("size"), *agg_exprs)

    def merged(
        self, agg_df: DataFrame, key_cols: Sequence[str], *extra_aggs: Column
    ) -> DataFrame:
        """Merge partial aggregates by ``key_cols``, summing any columns not in ``merged_by``."""
        value_cols = (name for name in agg_df.columns if name not in key_cols)
        merge_exprs = (
            self.merged_by.get(name, F.sum)(name).alias(name) for name in value_cols
        )
        return agg_df.groupBy(*key_cols).agg(*extra_aggs, *merge_exprs)

    def by_window(self, agg_df: DataFrame) -> DataFrame:
        """Merge pane aggregates into window aggregates and add the window bounds.

        Multi-pane windows also get ``peak``, the row count of their largest pane.
        """
        if not self.windows:
            return agg_df
        first_index, last_index = self.windows.around("pane")
        if self.windows.pane == self.windows.length:
            return agg_df.withColumns(self.windows.bounds(last_index))
        exploded_df = agg_df.withColumn(
            "number", F.explode(F.sequence(first_index, last_index))
        ).drop("pane")
        windows_df = self.merged(
            exploded_df, [*self.keys, "number"], F.max("size").alias("peak")
        )
        return windows_df.withColumns(self.windows.bounds(F.col("number")))

    def reported(self, agg_df: DataFrame) -> DataFrame:
        return agg_df.select(*map(as_expression, self.report))
