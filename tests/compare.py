"""Helpers for comparing Spark results with DuckDB reference results over the same tables."""

import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa

from meterline.catalog import expected_sql

TOLERANCE = 1e-8


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB with each Parquet table in the data directory registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            source = f"{table_path}/**/*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{source}'"
            )
        return connection.sql(sql).to_arrow_table()


def compute_expected_table(data_dir: str, name: str) -> pa.Table:
    return run_sql(data_dir, expected_sql(name))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and JSON payload formatting."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        mismatched_columns = [
            name
            for name in row
            if not _values_match(name, row[name], expected_row[name])
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ:\n{row}\n{expected_row}"


def _sorted_rows(table: pa.Table) -> list[dict]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist()


def _values_match(column: str, actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=TOLERANCE, abs_tol=TOLERANCE / 100
        )
    if column == "msg_value" and isinstance(actual, str):
        return json.loads(actual) == json.loads(expected)
    return actual == expected
