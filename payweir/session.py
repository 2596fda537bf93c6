"""Build a Spark session with default settings tuned for the library's jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # In Spark 4.1 an aggregation over a union of co-partitioned inputs can skip a required shuffle
    # and split its groups. The library's own query plans avoid that pattern in any session.
    "spark.sql.unionOutputPartitioning": "false",
    # Unlike the legacy INT96 encoding, this lets readers skip row groups on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One analysis generates more classes than the default cache of 100 holds, and reuses many.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds classes to its session, and a per-session class loader slows code generation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column expression dominates planning of wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Any classic (non-Connect) session gives the same results."""
    builder = SparkSession.builder.appName("payweir")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
