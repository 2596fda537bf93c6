"""Skew-resistant joins that keep tasks small regardless of how many rows share a join key.

Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a
shuffle, which rules out the most common case here: a DataFrame joined with its own aggregate.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payweir.workspace import materialize, get_shuffle_partitions

ROWS_PER_LIST = 64
ROWS_PER_SALT = 20_000
MAX_SALTS = 65_536
MAX_HOT_KEYS = 10_000
CENSUS_ONE_IN = 100
# AQE would coalesce the shuffle output of a table this small into one partition anyway.
SINGLE_PARTITION_MAX_BYTES = 1 << 19


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    spread_by: str,
    census: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``table``, which has one row per join key, onto ``rows``.

    A table within the session's broadcast threshold is joined directly. Otherwise, each hot key is
    salted by ``spread_by``, an ID column that varies within the key, and the matching table row is
    replicated once per salt. Null keys match nothing and are salted in the same way.

    Hot keys are detected from a hash sample of ``census``: ``rows`` by default, or a cheaper
    DataFrame that has all its keys. The sample only affects task balance, never the result.
    """
    if is_broadcastable(table):
        joined = rows.join(table, list(on), "left")
    else:
        census = rows if census is None else census
        hot_keys = F.broadcast(_find_hot_keys(census, on, spread_by))
        salted_rows = join_null_safe(rows, hot_keys, on).selectExpr(
            "* EXCEPT (_salts)",
            f"pmod(hash({spread_by}), coalesce(_salts, 1)) AS _salt",
        )
        replicated_table = join_null_safe(
            _prefilter_by_join_keys(table, census, on), hot_keys, on
        ).selectExpr(
            "* EXCEPT (_salts)",
            "explode(sequence(0, coalesce(_salts, 1) - 1)) AS _salt",
        )
        joined = salted_rows.join(replicated_table, [*on, "_salt"], "left")
    return joined.selectExpr(
        *(f"`{name}`" for name in dict.fromkeys(rows.columns + table.columns))
    )


def semi_join(
    rows: DataFrame, keys: DataFrame, spread_by: str, census: DataFrame | None = None
) -> DataFrame:
    """Semi-join ``rows`` to the distinct ``keys`` on all key columns, using :func:`lookup`."""
    joined = lookup(
        rows, keys.selectExpr("*", "true AS _found"), keys.columns, spread_by, census
    )
    return joined.where("_found").drop("_found")


def anti_join(rows: DataFrame, table: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in the stored ``table``. Expects one row per join key."""
    return rows.join(
        _prefilter_by_join_keys(table.select(*on), rows, on), list(on), "left_anti"
    )


class Multimap:
    """A table with any number of rows per key, materialized for fan-out joins.

    Such a join can have tiny inputs and still produce billions of rows in one task. Each key's
    rows are therefore packed into short lists, and each probe row is replicated once per list. The
    work then scales with the number of shuffled rows, which :func:`lookup` balances.
    """

    def __init__(self, table: DataFrame, on: Sequence[str], spread_by: str):
        self.on = list(on)
        list_counts = table.groupBy(*on).agg(
            F.ceil(F.count("*") / ROWS_PER_LIST).alias("_lists")
        )
        self._long_keys = materialize(list_counts.where("_lists > 1"))
        self._has_long_keys = not self._long_keys.isEmpty()
        value_struct = F.struct(*(name for name in table.columns if name not in on))
        self._lists = materialize(
            lookup(table, self._long_keys, on, spread_by)
            .groupBy(
                *on,
                F.expr(f"pmod(xxhash64({spread_by}), coalesce(_lists, 1)) AS _list"),
            )
            .agg(F.collect_list(value_struct).alias("_values"))
        )

    def join(self, rows: DataFrame, spread_by: str) -> DataFrame:
        """Inner-join ``rows`` with the table. See :func:`lookup` for ``spread_by``."""
        if self._has_long_keys:
            replicated_rows = (
                lookup(rows, self._long_keys, self.on, spread_by)
                .repartition(
                    get_shuffle_partitions(rows.sparkSession), *self.on, spread_by
                )
                .withColumn(
                    "_list", F.expr("explode(sequence(0, coalesce(_lists, 1) - 1))")
                )
            )
        else:
            replicated_rows = rows.withColumn("_list", F.lit(0).cast("bigint"))
        joined = lookup(replicated_rows, self._lists, [*self.on, "_list"], spread_by)
        return joined.select(*rows.columns, F.inline("_values"))


def _prefilter_by_join_keys(
    table: DataFrame, rows: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter ``table`` to the join keys of ``rows`` at scan time, if the keys can be broadcast.

    Spark cannot broadcast the preserved side of a join, so looking up a small batch in a large
    table would otherwise shuffle the whole table.
    """
    keys = rows.select(*on).distinct()
    return table.join(keys, list(on), "left_semi") if is_broadcastable(keys) else table


def is_broadcastable(table: DataFrame) -> bool:
    """The planner's own test: is the estimated size within ``autoBroadcastJoinThreshold``?"""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimate_size_bytes(table) <= threshold


def to_single_partition_if_tiny(table: DataFrame) -> DataFrame:
    """Coalesce a table of up to ``SINGLE_PARTITION_MAX_BYTES`` so aggregations need no shuffle."""
    return (
        table.coalesce(1)
        if _estimate_size_bytes(table) <= SINGLE_PARTITION_MAX_BYTES
        else table
    )


def _estimate_size_bytes(table: DataFrame) -> int:
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _find_hot_keys(rows: DataFrame, on: Sequence[str], spread_by: str) -> DataFrame:
    """Return up to ``MAX_HOT_KEYS`` keys with salt counts; any past the cap has <0.01% of rows."""
    salt_count_sql = f"ceil(count(*) * {CENSUS_ONE_IN} / {ROWS_PER_SALT})"
    return (
        rows.where(f"xxhash64({spread_by}) % {CENSUS_ONE_IN} = 0")
        .groupBy(*on)
        .agg(F.expr(f"int(least({salt_count_sql}, {MAX_SALTS})) AS _salts"))
        .where("_salts > 1")
        .orderBy(F.desc("_salts"), *on)
        .limit(MAX_HOT_KEYS)
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on the named columns with null-safe equality, keeping the left side's key columns."""
    aliases = {name: f"_right_{name}" for name in on}
    condition = F.expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
