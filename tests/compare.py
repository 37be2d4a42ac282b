"""Helpers for comparing query results as unordered multisets of rows."""

import io
import math
from collections import Counter
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from medalake import sql


def _normalize_value(value: object) -> object:
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _row_sort_key(row: tuple) -> tuple:
    """Return a sort key of strings, with floats rounded and placed last."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return (
        *exact_values,
        *(f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row),
    )


def collect_sorted_rows(result: DataFrame | pa.Table | list[tuple]) -> list[tuple]:
    """Collect rows in a deterministic order, with timestamps in UTC and NaN as a string."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(
        (tuple(map(_normalize_value, row)) for row in result), key=_row_sort_key
    )


def _approx_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, including duplicates, within a float tolerance."""
    actual, expected = collect_sorted_rows(actual), collect_sorted_rows(expected)
    if len(actual) == len(expected) and all(
        len(left) == len(right) and all(map(_approx_equal, left, right))
        for left, right in zip(actual, expected)
    ):
        return
    actual_counts = Counter(map(_row_sort_key, actual))
    expected_counts = Counter(map(_row_sort_key, expected))
    raise AssertionError(
        f"{len(actual)} rows where {len(expected)} were expected\n"
        f"unexpected: {list(actual_counts - expected_counts)[:5]}\nmissing: {list(expected_counts - actual_counts)[:5]}"
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over the tables of a dataset folder."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')"
            )
        return connection.sql(statement).to_arrow_table()


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def assert_matches_sql(result: DataFrame, query, data_dir: str) -> None:
    """Assert that the result's schema and rows match the query's reference SQL on the dataset."""
    actual = result.toArrow()
    expected = run_sql(sql.build_statement(query), data_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    if ("timestamp", "timestamp") in _get_column_types(actual):
        computed_at = actual["timestamp"].unique().to_pylist()
        assert len(computed_at) <= 1
        assert all(
            abs(datetime.now(UTC) - timestamp) < timedelta(hours=1)
            for timestamp in computed_at
        )
        actual = actual.drop_columns("timestamp")
        expected = expected.drop_columns("timestamp")
    assert_same_rows(actual, expected)
