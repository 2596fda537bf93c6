"""Row keys and hash-based sampling for tables whose ids may be null or duplicated."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string and replace null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def valid_utf8_text(column: str = "text") -> Column:
    """Return :func:`text_or_empty` with invalid UTF-8 replaced, as Arrow string functions need."""
    return F.make_valid_utf8(text_or_empty(column))


def document_key() -> Column:
    """Build a null-safe join key from the id and text hash, since ids may be null or duplicated."""
    # Cast to the exact type of a materialized key to avoid an extra shuffle in joins.
    key = F.struct("doc_id", F.xxhash64(text_or_empty()))
    return key.cast("struct<doc_id: bigint, text_hash: bigint>")


def pack_rows(documents: DataFrame) -> DataFrame:
    """Pack each row into a ``key`` and a ``row`` struct to avoid column name collisions."""
    return documents.select(document_key().alias("key"), F.struct("*").alias("row"))


def with_text(row: Column, text: Column, schema: StructType) -> Column:
    """Replace the text of a packed row and update ``n_chars`` if present."""
    row = row.withField("text", text)
    if "n_chars" not in schema.names:
        return row
    return row.withField("n_chars", F.length(text).try_cast(schema["n_chars"].dataType))


def first_per_key(df: DataFrame, key: str, order: Column | None = None) -> DataFrame:
    """Keep the first row per key. Spark deduplicates within each task before the shuffle."""
    window = Window.partitionBy(key).orderBy(key if order is None else order)
    return (
        df.withColumn("_nth", F.row_number().over(window))
        .where("_nth = 1")
        .drop("_nth")
    )


def sample_training_rows(
    df: DataFrame,
    max_rows: int,
    key_column: str,
    per: Sequence[str] = (),
    order: Column | None = None,
) -> DataFrame:
    """Sample up to ``max_rows`` rows ``per`` group, keeping the first row for each sampled key.

    Hashes of ``key_column``, added as ``draw``, are split into ``max_rows`` buckets, and the
    minimum in each bucket is selected. The sample is independent of partitioning and, unlike
    ranking, does not move a whole group to a single task.
    """
    hashed = df.withColumn("draw", F.xxhash64(key_column))
    buckets = hashed.groupBy(*per, F.pmod("draw", F.lit(max_rows)).alias("slot"))
    min_hashes = F.broadcast(buckets.agg(F.min("draw").alias("draw")))
    sample = hashed.join(min_hashes, [*per, "draw"]).withColumn(
        "slot", F.struct(*per, "slot")
    )
    return first_per_key(sample, "slot", order).drop("slot")
