"""A growing set of rows, bucketed so that membership checks never shuffle it."""

import uuid

from pyspark.sql import DataFrame

from payweir.primitives.joins import anti_join, semi_join
from payweir.workspace import scratch_path, get_shuffle_partitions


class BucketedSet:
    """A set of distinct rows without nulls, stored in a scratch table bucketed by all columns.

    A join on those columns shuffles only the other side. A skewed value in one column is
    distributed across all buckets by the other columns.

    Use it as a context manager. Spark only reads bucketing metadata from a catalog, so the table
    is registered in the session catalog until the block exits.
    """

    def __init__(self, rows: DataFrame):
        self._spark = rows.sparkSession
        self._columns = rows.columns
        self._buckets = get_shuffle_partitions(self._spark)
        self._name = self._create(rows)
        self.additions = 0

    def __enter__(self) -> "BucketedSet":
        return self

    def __exit__(self, *_) -> None:
        self._unlist()

    def lacking(self, rows: DataFrame) -> DataFrame:
        """Return the rows not in the set. ``rows`` must be materialized, with one row per key."""
        return anti_join(rows, self._spark.table(self._name), self._columns)

    def add(self, rows: DataFrame) -> None:
        """Append rows, which must not already be in the set. Each call adds one file per bucket."""
        self._by_bucket(rows).write.insertInto(self._name)
        self.additions += 1

    def retain(self, keys: DataFrame, spread_by: str) -> None:
        """Keep only the rows that match one of the distinct ``keys``, and compact the files."""
        table_name = self._create(
            semi_join(self._spark.table(self._name), keys, spread_by)
        )
        self._unlist()
        self._name, self.additions = table_name, 0

    def _create(self, rows: DataFrame) -> str:
        table_name = f"spark_catalog.default.payweir_set_{uuid.uuid4().hex}"
        writer = self._by_bucket(rows).write.bucketBy(self._buckets, *self._columns)
        writer.saveAsTable(table_name, format="parquet", path=scratch_path(self._spark))
        return table_name

    def _by_bucket(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self._columns).repartition(self._buckets, *self._columns)

    def _unlist(self) -> None:
        self._spark.sql(f"DROP TABLE {self._name}")
