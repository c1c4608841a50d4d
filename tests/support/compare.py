"""Helpers for comparing results as multisets, against each other or against reference SQL run in DuckDB."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, converting timestamps to naive UTC and arrays to tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return [
        _normalize_value(row)
        for row in zip(*[column.to_pylist() for column in columns])
    ]


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query over the Parquet datasets in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def assert_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, allowing for rounding error in floating-point sums."""
    actual_counts, expected_counts = (
        Counter(
            collect_rows(rows)
            if isinstance(rows, DataFrame)
            else map(_normalize_value, rows)
        )
        for rows in (actual, expected)
    )
    extra, missing = (
        sorted(diff.elements(), key=_order)
        for diff in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert len(extra) == len(missing) and all(
        map(_rows_approx_equal, extra, missing)
    ), (
        f"{len(extra)} unexpected rows, such as {extra[:3]}; "
        f"{len(missing)} missing rows, such as {missing[:3]}"
    )


def assert_matches_sql(result_df: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that the column names, column types and rows match the result of the SQL query."""
    actual = result_df.toArrow()
    expected = run_sql(data_dir, sql)
    assert _columns(actual) == _columns(expected)
    assert_rows(collect_rows(actual), collect_rows(expected))


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"array of {format_type(data_type.value_type)}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, format_type(field.type)) for field in table.schema]


def _normalize_value(value: object) -> object:
    if isinstance(value, dict):
        value = tuple(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return "NaN" if value != value else value


def _order(row: tuple) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def _rows_approx_equal(first: tuple, second: tuple) -> bool:
    return len(first) == len(second) and all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(first, second)
    )
