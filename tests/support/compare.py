"""Compare Spark results with DuckDB results or hand-written expected rows."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from erario.equivalent_sql import load_equivalent_sql
from erario.schemas import INPUT_SCHEMAS

REFERENCE_SQL = load_equivalent_sql()


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
    return connection


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls last, optionally selecting only `columns`."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> list[tuple]:
        rounded = (
            float(f"{value:.9g}") if isinstance(value, float) else value
            for value in row
        )
        return [(value is None, value) for value in rounded]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for doubles."""
    actual_rows = values(actual)
    expected_rows = _sort_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        if not all(
            _values_match(*pair) for pair in zip(row, expected_row, strict=True)
        ):
            assert row == expected_row, f"{row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(
    actual: DataFrame, query_name: str, data_dir: str | Path
) -> None:
    """Assert that columns and rows match the reference query run on the tables in `data_dir`."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(REFERENCE_SQL[query_name])
        assert actual.columns == expected.columns
        assert_same_rows(actual, expected.fetchall())
