"""Comparing results as bags of rows, and putting files where a stream will find them."""

from __future__ import annotations

import math
import os
from bisect import bisect_left, bisect_right
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def collect_sorted_rows(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """The rows of a result in a fixed order. Instants come back in UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(map(tuple, result), key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    """Both hold the same rows equally often; floats may differ by their order of summing."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for found, wanted in zip(actual, expected):
        assert len(found) == len(wanted) and all(
            map(_is_close, found, wanted)
        ), f"{found} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def connect_duckdb(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with each Parquet table of the folder as a view."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: Path | str) -> None:
    """A result has the names, types and rows that DuckDB gives for ``sql``."""
    with connect_duckdb(data_dir) as connection:
        found = actual.toArrow()
        wanted = connection.sql(sql).to_arrow_table()
    columns = [
        [(f.name, str(f.type)) for f in table.schema] for table in (found, wanted)
    ]
    assert columns[0] == columns[1], f"{columns[0]} != {columns[1]}"
    assert_same_rows(found, wanted)


def get_physical_plan(result: DataFrame) -> str:
    """The physical plan as text."""
    return result._jdf.queryExecution().executedPlan().toString()


def mean_scan_fraction(rows: DataFrame, file: str, column: str) -> float:
    """The share of rows in files whose range holds a value, averaged over the column's values."""
    values = sorted(
        value for (value,) in rows.select(column).dropna().distinct().collect()
    )
    files = rows.groupBy(file).agg(F.min(column), F.max(column), F.count("*")).collect()
    scanned = sum(
        n_rows * (bisect_right(values, high) - bisect_left(values, low))
        for _, low, high, n_rows in files
        if low is not None
    )
    return scanned / len(values) / sum(n_rows for *_, n_rows in files)


def utc(*fields: int) -> datetime:
    return datetime(*fields, tzinfo=UTC)


def land(folder: Path, name: str, lines: Iterable[str], second: int = 0) -> Path:
    """Write a text file that looks as if it had landed ``second`` seconds into March 2025."""
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + "\n" for line in lines).encode())
    landed = utc(2025, 3, 1).timestamp() + second
    os.utime(path, (landed, landed))
    return path


def _sort_key(row: tuple) -> tuple:
    exact = [_to_comparable(value) for value in row if not isinstance(value, float)]
    floats = [f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row]
    return exact, floats


def _to_comparable(value) -> str:
    if isinstance(value, datetime) and value.tzinfo:
        value = value.astimezone(UTC)
    return repr(value)


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
