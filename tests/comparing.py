"""Helpers for comparing query results with each other and with DuckDB reference queries."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from playlens.sources.tables import SCHEMAS, table_path


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return pa.table(connection.sql(sql))


def collect_sorted_rows(df: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, sorted by the scalar columns with floating-point columns last."""
    table = df.toArrow() if isinstance(df, DataFrame) else df
    scalar_indices = [
        i for i, dtype in enumerate(table.schema.types) if not pa.types.is_nested(dtype)
    ]
    sort_indices = sorted(
        scalar_indices, key=lambda i: pa.types.is_floating(table.schema.types[i])
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [(row[i] is None, row[i]) for i in sort_indices]
    )


def vectors_by_id(factors: DataFrame) -> dict[int, np.ndarray]:
    """Collect the ``features`` vectors into a dict keyed by the ID in the first column."""
    return {row[0]: np.array(row.features) for row in factors.collect()}


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return (
            left == right
            or len(left) == len(right)
            and all(map(_is_close, left, right))
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both inputs have the same rows in any order, within floating-point tolerance."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} != {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``actual`` has the same columns and rows as ``sql`` run against ``data_dir``."""
    expected = run_sql(data_dir, sql)
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)
