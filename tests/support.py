"""Test helpers for comparing DataFrames with expected rows or SQL and inspecting query plans."""

import json
import math
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

SPARK_EXCEPTIONS = (PySparkException, Py4JJavaError)

DUCKDB_TO_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "FLOAT": "float",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so floating-point error cannot reorder rows."""
    exact_keys = ["" if isinstance(value, float) else repr(value) for value in row]
    float_keys = [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)]
    return exact_keys, float_keys


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance / 1000
        )
    return left == right


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a list of tuples, preserving row order."""
    return [tuple(row) for row in df.collect()]


def assert_rows_equal(
    actual: DataFrame | list, expected: DataFrame | list, tolerance: float = 1e-9
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(data) if isinstance(data, DataFrame) else map(tuple, data),
            key=_sort_key,
        )
        for data in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}: {actual_rows[:10]}"
    for left, right in zip(actual_rows, expected_rows):
        rows_match = all(
            _values_match(a, b, tolerance) for a, b in zip(left, right, strict=True)
        )
        assert rows_match, f"{left} differs from {right}"


def query_duckdb(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run SQL in DuckDB, exposing each Parquet table in `data_dir` as a view named after its file."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
    return connection.sql(sql)


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the column names, types and rows of `df` match the DuckDB query result."""
    expected = query_duckdb(data_dir, sql)
    spark_types = [
        DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types
    ]
    expected_schema = list(zip(expected.columns, spark_types))
    assert df.dtypes == expected_schema, f"{df.dtypes} differs from {expected_schema}"
    assert_rows_equal(df, expected.fetchall())


def write_lines(path: str, *records: dict | str) -> None:
    """Write one record per line, serializing dicts as JSON and creating parent directories."""
    file = Path(path)
    file.parent.mkdir(parents=True, exist_ok=True)
    lines = (
        record if isinstance(record, str) else json.dumps(record) for record in records
    )
    file.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def get_file_mtimes(directory: str) -> dict[str, int]:
    """Map each file under `directory`, recursively, to its modification time in nanoseconds."""
    files = (path for path in Path(directory).rglob("*") if path.is_file())
    return {str(path): path.stat().st_mtime_ns for path in files}


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as text (the final adaptive plan if `df` has been collected)."""
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue().partition("== Initial Plan ==")[0]
