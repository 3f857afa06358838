"""Compare results as multisets of rows."""

import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from timebraid.sources.dataset import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in a dataset directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, converting structs to tuples and timezone-aware timestamps to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        _normalize_value(row)
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def assert_same_rows(actual, expected) -> None:
    """Assert that rows are equal, ignoring row order and allowing for rounding error in floating-point sums."""
    actual, expected = (
        sorted(rows if isinstance(rows, list) else collect_rows(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert _is_close(
            got, wanted
        ), f"{got} != {wanted} ({len(actual)} rows, expected {len(expected)})"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def _normalize_value(value):
    if isinstance(value, dict | tuple):
        return tuple(
            map(_normalize_value, value.values() if isinstance(value, dict) else value)
        )
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc)
    return value


def _sort_key(row: tuple) -> tuple[str, str]:
    return repr([value for value in row if not isinstance(value, float)]), repr(row)


def _is_close(got, wanted) -> bool:
    if isinstance(got, tuple) and isinstance(wanted, tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
