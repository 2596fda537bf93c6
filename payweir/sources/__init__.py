"""Explicit schemas, readers and writers for Parquet, CSV, JSON, JDBC and incremental tables."""
