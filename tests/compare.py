"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from spintally.sources.tables import TABLES


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in `data_dir`."""
    conn = duckdb.connect(config={"threads": 2})
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(name)
    return conn


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, sorting on floats last so rounding errors do not affect the order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [value for value in row if not isinstance(value, float)]
        return repr(non_floats), [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def assert_rows_equal(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that both inputs have the same rows, including duplicates, in any order."""
    actual_rows = collect_sorted_rows(result)
    expected_rows = sort_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        is_equal = len(row) == len(expected_row) and all(
            map(_is_close, row, expected_row)
        )
        assert is_equal, f"found {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(
    result: DataFrame | pa.Table, sql: str, data_dir: str, estimated: str | None = None
) -> None:
    """Assert that `result` has the same column names, types and rows as the DuckDB query.

    `estimated` names an approximate count column. At least 99% of its values must be within
    15% or 2 of the exact count, whichever is larger.
    """
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    if estimated is None:
        assert_rows_equal(actual, collect_sorted_rows(expected))
        return
    exact_cols = [name for name in actual.column_names if name != estimated]
    assert_rows_equal(
        actual.select(exact_cols), collect_sorted_rows(expected.select(exact_cols))
    )
    sort_keys = [(name, "ascending") for name in exact_cols]
    estimates, exact_counts = (
        table.sort_by(sort_keys)[estimated].to_pylist() for table in (actual, expected)
    )
    num_outliers = sum(
        a != b and abs(a - b) > max(2, 0.15 * b)
        for a, b in zip(estimates, exact_counts)
    )
    assert num_outliers <= 0.01 * len(exact_counts)


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and wanted is not None:
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-12)
    return found == wanted
