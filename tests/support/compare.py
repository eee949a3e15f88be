"""Helpers for comparing results as multisets of rows."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from walkmatch.plain_sql import load_statements
from walkmatch.schemas import TABLES


def to_row_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, with timezone-aware timestamps."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def _sort_key(row: tuple) -> tuple:
    row = [repr(v) if isinstance(v, dict) else v for v in row]
    exact_key = [(0,) if v is None or isinstance(v, float) else (1, v) for v in row]
    return exact_key, [f"{v + 0.0:.6e}" if isinstance(v, float) else "" for v in row]


def _values_equal(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: Iterable, tolerance: float = 1e-12
) -> None:
    """Assert that the rows match in any order, comparing doubles with relative ``tolerance``."""
    actual_rows = sorted(to_row_tuples(actual), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for a, b in zip(actual_rows, expected_rows):
        is_equal = len(a) == len(b) and all(
            _values_equal(x, y, tolerance) for x, y in zip(a, b)
        )
        assert (
            is_equal
        ), f"found {a}, wanted {b} (of {len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def run_sql(job_name: str, data_dir: str) -> pa.Table:
    """Run a job's reference SQL in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLES:
            path = Path(data_dir) / f"{table}.parquet"
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{source}')"
            )
        return connection.sql(load_statements()[job_name]).to_arrow_table()


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list<{data_type.value_type}>"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def assert_matches_sql(result: DataFrame, job_name: str, data_dir: str) -> None:
    """Assert that the result's columns, types and rows match the job's reference SQL output."""
    actual = result.toArrow()
    expected = run_sql(job_name, data_dir)
    assert _columns(actual) == _columns(
        expected
    ), f"{_columns(actual)} != {_columns(expected)}"
    assert_rows_equal(actual, to_row_tuples(expected))
