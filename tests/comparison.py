"""Helpers for comparing tables regardless of row order and running the library's SQL statements."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from payweir.sources.schemas import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a SQL statement in DuckDB against the input tables present in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def pairwise_auc(labels, scores) -> float:
    """Compute AUC as the fraction of correctly ranked fraud-legitimate pairs; ties count as 0.5."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (1 + np.sign(scores[labels == 1, None] - scores[labels == 0]).mean()) / 2


def as_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, order and types, and equal rows within float tolerance."""
    actual = as_arrow(actual)
    expected = as_arrow(expected)
    assert _schema_signature(actual) == _schema_signature(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        mismatched_columns = {
            name
            for name in expected_row
            if not _is_close(actual_row[name], expected_row[name])
        }
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ:\n   got {actual_row}\nwanted {expected_row}"


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        return (
            f"list of {data_type.value_type}"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> Iterable[dict]:
    """Sort by non-float columns first so that rounding errors cannot misalign compared rows."""
    sort_fields = [field for field in table.schema if not pa.types.is_list(field.type)]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist()


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
