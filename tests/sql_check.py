"""Compare Spark results with reference SQL statements executed in DuckDB."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from panelkeeper.queries import sql
from tests.market import TABLE_SCHEMAS


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            path_pattern = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS FROM read_parquet('{path_pattern}')")
        return conn.sql(statement).to_arrow_table()


def select(data_dir: str, query: str) -> list[tuple]:
    """Run an ad hoc query that may reference the shared CTEs and return its sorted rows."""
    return _rows(run_sql(data_dir, sql.with_shared_ctes(query)))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and rounding in float sums."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_rows(actual), _rows(expected), strict=True):
        if actual_row != expected_row:
            approx_values = (
                pytest.approx(v, rel=1e-12) if isinstance(v, float) else v
                for v in expected_row
            )
            assert actual_row == tuple(approx_values)


def assert_matches_statement(actual: pa.Table, data_dir: str, name: str) -> None:
    assert_same_rows(actual, run_sql(data_dir, sql.load_statement(name)))


def _rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
