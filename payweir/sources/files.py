"""Writers for published outputs: Parquet tables, CSV exports and JSON summaries.

Every writer overwrites any existing output of the same name and returns a DataFrame that reads it
back, so downstream steps and reported metrics are based on the published rows.
"""

import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from payweir.workspace import run_concurrently

# Fields may contain line breaks, so part files are not splittable. Limit their size instead.
CSV_PART_ROWS = 500_000

# RFC 4180 quoting, with values preserved exactly.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def publish_table(
    df: DataFrame, output_dir: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    path = f"{output_dir}/{name}"
    writer = df.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def publish_tables(
    spark: SparkSession,
    builders: Mapping[str, Callable[[], DataFrame]],
    output_dir: str,
) -> dict[str, DataFrame]:
    """Build and publish independent tables concurrently."""

    def build_and_publish(name: str) -> DataFrame:
        return publish_table(builders[name](), output_dir, name)

    return run_concurrently(
        spark, {name: partial(build_and_publish, name) for name in builders}
    )


def publish_csv(
    df: DataFrame, output_dir: str, name: str, headers: Mapping[str, str] | None = None
) -> DataFrame:
    """Write CSV part files with a header row and arrays as JSON. ``headers`` renames columns."""
    path = f"{output_dir}/{name}"
    array_fields = [
        field for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    csv_df = df.withColumns(
        {field.name: F.to_json(field.name) for field in array_fields}
    )
    csv_df = csv_df.withColumnsRenamed(dict(headers or {}))
    csv_df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=CSV_PART_ROWS).csv(
        path, mode="overwrite"
    )
    # Use a nullValue that never occurs, so only unquoted empty fields are null and "" is preserved.
    reader = df.sparkSession.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4()
    )
    written_df = reader.schema(csv_df.schema).csv(path).toDF(*df.columns)
    return written_df.withColumns(
        {field.name: F.from_json(field.name, field.dataType) for field in array_fields}
    )


def publish_json(summary_df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write a one-row summary as a single JSON object."""
    path = f"{output_dir}/{name}"
    summary_df.repartition(1).write.json(path, mode="overwrite", ignoreNullFields=False)
    return summary_df.sparkSession.read.schema(summary_df.schema).json(path)


def build_row_count_manifest(
    tables: Mapping[str, DataFrame], name_column: str
) -> DataFrame:
    """Return a manifest with the name and ``row_count`` of each table."""
    count_dfs = [
        df.agg(F.lit(name).alias(name_column), F.count("*").alias("row_count"))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, count_dfs)
