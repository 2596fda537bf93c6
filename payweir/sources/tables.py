"""Input table readers. Table ``name`` is the file or directory ``name.parquet`` in ``data_dir``."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from payweir.sources.schemas import TABLE_SCHEMAS, to_ddl, require_columns
from payweir.workspace import path_exists


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and validate it against its declared schema."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    require_columns(df, TABLE_SCHEMAS[name])
    return df.selectExpr(*TABLE_SCHEMAS[name])


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader that processes every file once, regardless of its age.

    By default Spark skips files a week older than the newest, which could drop backfilled files.
    """
    reader = spark.readStream.option("maxFileAge", "1000000d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream of its existing and newly arriving Parquet files."""
    if not path_exists(spark, f"{data_dir}/{name}.parquet"):
        raise FileNotFoundError(f"{data_dir} has no table {name}.")
    reader = build_file_stream_reader(spark, files_per_batch).schema(
        to_ddl(TABLE_SCHEMAS[name])
    )
    # A plain path must be a directory; a glob also matches a single-file table.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which has a known size and needs no workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
