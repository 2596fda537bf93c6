"""Lookup tables built by tasks and memory-mapped by later tasks, without a collect to the driver."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payweir.workspace import scratch_path


def publish_shards(shards: DataFrame) -> list[str]:
    """Write each row as an Arrow file on shared storage and distribute the files to executors."""
    spark = shards.sparkSession
    # Executors that start later also fetch the files, so keep them until the application ends.
    output_dir = scratch_path(spark, lasting=True)
    # The text writer stores each file's single value byte for byte on any file system.
    (
        shards.mapInArrow(_serialize_rows, "content binary")
        .select(F.col("content").cast("string"))
        .write.option("maxRecordsPerFile", 1)
        .mode("append")
        .text(output_dir, compression="none")
    )
    paths = spark.read.text(output_dir).inputFiles()
    for path in paths:
        spark.sparkContext.addFile(path)
    return [path.rpartition("/")[2] for path in paths]


def memory_map_shards(file_names: Sequence[str]) -> list[pa.StructScalar]:
    """Load the published rows within a task. Their arrays are zero-copy views and use no heap."""
    mapped_files = (pa.memory_map(SparkFiles.get(name)) for name in file_names)
    batches = (
        pa.ipc.open_stream(file).read_next_batch()
        for file in mapped_files
        if file.size()
    )
    return [batch.to_struct_array()[0] for batch in batches]


def _serialize_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index in range(len(batch)):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema) as writer:
                writer.write_batch(batch.slice(row_index, 1))
            yield pa.record_batch({"content": [sink.getvalue().to_pybytes()]})
