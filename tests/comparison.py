"""Compare query results as multisets of rows, with a tolerance for floating-point values."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from pagesift.sources.tables import SCHEMAS


def run_sql(tables_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(tables_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(query).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def read_output_lines(folder: Path | str) -> list[str]:
    """Read the lines of a completed text output in file name order, without using Spark."""
    assert Path(folder, "_SUCCESS").exists()
    return (
        b"".join(path.read_bytes() for path in sorted(Path(folder).glob("part-*")))
        .decode()
        .split("\n")[:-1]
    )


def assert_rows(
    result: DataFrame | pa.Table, expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    actual_rows = sorted(collect_rows(result), key=_non_float_sort_key)
    expected_rows = sorted(expected, key=_non_float_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert (
            rows_match
        ), f"{actual_row!r:.300} != {expected_row!r:.300} ({len(actual_rows)} rows, {len(expected_rows)} expected)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"unmatched rows: {(actual_rows[len(expected_rows) :] or expected_rows[len(actual_rows) :])!r:.600}"


def assert_matches_sql(result: DataFrame, tables_dir: str, query: str) -> None:
    actual = result.toArrow()
    expected = run_sql(tables_dir, query)
    assert _get_schema_string(actual) == _get_schema_string(
        expected
    ), f"{_get_schema_string(actual)} != {_get_schema_string(expected)}"
    assert_rows(actual, collect_rows(expected))


def _get_schema_string(table: pa.Table) -> str:
    return from_arrow_schema(table.schema).simpleString()


def _non_float_sort_key(row: tuple) -> list:
    return [(value is None, value) for value in row if not isinstance(value, float)]


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=1e-15)
    return actual == expected
