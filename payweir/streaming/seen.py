"""Bitmap-based stream deduplication with unlimited retention, using a few bits per row."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payweir.functions.clock import DAY, time_bucket
from payweir.primitives.joins import to_single_partition_if_tiny
from payweir.sources.batch_tables import KeyedTable
from payweir.sources.layouts import SortLayout


class DedupKey(NamedTuple):
    """Rows with the same ``id`` and ``scope`` are duplicates, and so have the same ``time``.

    The ledger has no timestamp column, only an hourly ``step``.
    """

    id: str
    time: str | None
    scope: Sequence[str] = ()

    def day(self) -> Column:
        day_bucket = time_bucket(self.time, DAY) if self.time else F.expr("step div 24")
        return F.coalesce(day_bucket, F.lit(0))


DEDUP_KEYS = {
    "ledger": DedupKey("txn_id", None),
    "payment_feed": DedupKey("payment_id", "ts"),
    "model_calls": DedupKey("payment_id", "called_at", ["model_name"]),
    "probes": DedupKey("probe_id", "ts"),
}


class SeenIds(KeyedTable):
    """A sparse bitmap of ids per day that stores only non-zero 64-bit words.

    Each batch reads only the words around its day and id ranges, and writes only its own bits.
    """

    def __init__(self, spark: SparkSession, path: str, dedup_key: DedupKey):
        key_types = {
            "day": "bigint",
            "word": "bigint",
            **dict.fromkeys(dedup_key.scope, "string"),
        }
        schema = ", ".join(map(" ".join, [*key_types.items(), ("bits", "bigint")]))
        super().__init__(
            spark, path, key_types, schema, SortLayout(ranged=["day", "word"])
        )
        self._places = {
            "day": dedup_key.day(),
            "word": F.shiftright(dedup_key.id, 6),
            "bit": F.expr(f"shiftleft(1L, int({dedup_key.id} & 63))"),
        }

    def unseen(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Return the distinct rows that no earlier batch has recorded."""
        df = to_single_partition_if_tiny(df)
        distinct_df = df.distinct().withColumns(self._places)
        bitmap_df = self._versions_near(df.withColumns(self._places), batch_id).select(
            *self.key, "bits"
        )
        is_seen = [distinct_df[name] == bitmap_df[name] for name in self.key] + [
            F.expr("bit & bits != 0")
        ]
        return distinct_df.join(bitmap_df, is_seen, "left_anti").select(*df.columns)

    def record(self, df: DataFrame, batch_id: int) -> None:
        by_word = (
            to_single_partition_if_tiny(df).withColumns(self._places).groupBy(self.key)
        )
        self.upsert(batch_id, by_word.agg(F.bit_or("bit").alias("bits")))

    def _merged(self, batch_ids: Sequence[int], changes_df: DataFrame) -> DataFrame:
        versions_df = changes_df.unionByName(
            self._versions(batch_ids).select(*changes_df.columns)
        )
        return versions_df.groupBy(*self.key, "_kept").agg(
            F.bit_or("bits").alias("bits")
        )
