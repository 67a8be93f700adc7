"""Helpers for comparing Spark results with expected rows or DuckDB query results."""

import csv
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from ordermill.schemas import TABLES


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect(config={"threads": 2})
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def _sort_key(row: Sequence) -> list:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return [non_float_values, [value for value in row if isinstance(value, float)]]


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sorted(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True),
        key=_sort_key,
    )


def read_csv_rows(export_dir: Path) -> list[list[str]]:
    """Return the header of a CSV export, followed by the rows of each part file in order."""
    parts = [
        list(csv.reader(part.read_text().splitlines()))
        for part in sorted(export_dir.glob("*.csv"))
    ]
    return [parts[0][0], *(row for part in parts for row in part[1:])]


def _same(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-11)
    return type(left) is type(right) and left == right


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that `df` contains exactly the expected rows, in any order, with matching value types."""
    actual_rows = collect_sorted_rows(df)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_same, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert_rows(df, expected.fetchall())
