"""Sort layouts for data skipping, so lookup cost scales with the keys requested, not table size.

Tables are written sorted by key, with small Parquet pages. Lookup keys are pushed down to the
scan, and Parquet skips the files and pages whose min/max statistics exclude them.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from payweir.primitives.extents import Extent
from payweir.primitives.joins import is_broadcastable

BUCKET_COLUMN = "_bucket"
PAGE_ROWS = 128
# Above this many keys, a lookup uses a join instead of predicate pushdown.
MAX_PUSHED_KEYS = 8192
# Above this many rows, a lookup also uses a join rather than collect them to count distinct keys.
MAX_LOOKUP_ROWS = 65_536

# Parquet evaluates IN lists value by value up to this threshold, and longer ones by min/max only.
_IN_FILTER_THRESHOLD_CONF = "spark.sql.parquet.pushdown.inFilterThreshold"
_KEYS_PER_IN_FILTER = 128


@dataclass(frozen=True)
class SortLayout:
    """Sorts rows by the ``ranged`` columns, then by a hash of the ``hashed`` columns.

    Use ``ranged`` for timestamps and sequential ids, which are clustered within a batch. Use
    ``hashed`` for scattered keys such as accounts; the hash is stored in ``BUCKET_COLUMN``.
    """

    ranged: Sequence[str] = ()
    hashed: Sequence[str] = ()

    def writer(self, rows: DataFrame) -> DataFrameWriter:
        sort_cols = list(self.ranged)
        if self.hashed:
            rows = rows.withColumn(BUCKET_COLUMN, F.hash(*self.hashed))
            sort_cols = [*sort_cols, BUCKET_COLUMN]
        if not sort_cols:
            return rows.write
        rows = (
            rows.coalesce(1).sortWithinPartitions(sort_cols)
            if is_broadcastable(rows)
            else rows.sort(sort_cols)
        )
        # Disable dictionary encoding, since reading one page would load the whole dictionary.
        parquet_options = {
            "parquet.page.row.count.limit": PAGE_ROWS,
            "parquet.enable.dictionary": False,
        }
        return rows.write.options(**parquet_options)

    def near(
        self, stored_df: DataFrame, keys_df: DataFrame, reach: int = 0
    ) -> DataFrame:
        """Return the stored rows matching the lookup keys, usually with few false positives.

        ``reach`` also includes rows that differ by up to that amount in the first ranged column.
        """
        if self.ranged:
            stored_df = stored_df.where(Extent(keys_df, self.ranged).covers(reach))
        pruned_df = self.in_buckets_of(stored_df, keys_df) if self.hashed else None
        return stored_df.drop(BUCKET_COLUMN) if pruned_df is None else pruned_df

    def in_buckets_of(
        self, stored_df: DataFrame, keys_df: DataFrame
    ) -> DataFrame | None:
        """Return the stored rows in the keys' buckets, or None if a pushdown limit is exceeded."""
        hash_rows = keys_df.select(F.hash(*self.hashed)).take(MAX_LOOKUP_ROWS + 1)
        buckets = [str(bucket) for (bucket,) in sorted(set(hash_rows))]
        if len(hash_rows) > MAX_LOOKUP_ROWS or len(buckets) > MAX_PUSHED_KEYS:
            return None
        if stored_df.sparkSession.conf.get(_IN_FILTER_THRESHOLD_CONF, None) is None:
            stored_df.sparkSession.conf.set(
                _IN_FILTER_THRESHOLD_CONF, _KEYS_PER_IN_FILTER
            )
        predicates = [
            f"{BUCKET_COLUMN} IN ({', '.join(buckets[start : start + _KEYS_PER_IN_FILTER])})"
            for start in range(0, len(buckets), _KEYS_PER_IN_FILTER)
        ]
        return stored_df.where(" OR ".join(predicates) or "false").drop(BUCKET_COLUMN)


UNSORTED = SortLayout()
