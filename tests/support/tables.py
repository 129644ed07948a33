"""Helpers for writing, reading and comparing small tables without Spark."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tileloom.sources.tables import SCHEMAS

_DUCKDB_TYPES = {
    "TIMESTAMP": "TIMESTAMPTZ",
    "ARRAY<INT>": "INT[]",
    "ARRAY<STRUCT<lat: DOUBLE, lon: DOUBLE>>": "STRUCT(lat DOUBLE, lon DOUBLE)[]",
}


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from 2025-09-10 00:00 UTC."""
    return datetime(2025, 9, 10, tzinfo=timezone.utc) + timedelta(**offset)


@cache
def arrow_schema(name: str) -> pa.Schema:
    ddl = SCHEMAS[name]
    for spark_type, duckdb_type in _DUCKDB_TYPES.items():
        ddl = ddl.replace(spark_type, duckdb_type)
    with duckdb.connect() as conn:
        conn.execute(f"SET TimeZone = 'UTC'; CREATE TABLE t ({ddl})")
        return conn.sql("FROM t").to_arrow_table().schema


def write_rows(path: Path, name: str, rows: list[tuple]) -> None:
    schema = arrow_schema(name)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write every source table to `folder` and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


@cache
def rows_of(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return conn.sql(sql).to_arrow_table().to_pylist()


def collect_rows(rows: DataFrame | list[dict]) -> list[dict]:
    return rows.toArrow().to_pylist() if isinstance(rows, DataFrame) else list(rows)


def select_fields(row: dict, *names: str) -> dict:
    return {name: row[name] for name in names}


def stored_files(root: str) -> dict[str, Path]:
    """Return the files under an output root, keyed by store path, excluding tables, checkpoints and logs."""
    files = {
        f"/{path.relative_to(root)}": path
        for path in Path(root).rglob("*")
        if path.is_file()
    }
    return {
        name: path
        for name, path in files.items()
        if not name.startswith(("/tables/", "/checkpoints/", "/logs/"))
    }


@contextmanager
def history_unreadable(
    root: str, pattern: str = "*/commit=*/**/*.parquet"
) -> Iterator[None]:
    """Temporarily corrupt the existing table files so that reading them fails or returns the wrong bytes."""
    original_contents = {
        path: path.read_bytes() for path in Path(root, "tables").glob(pattern)
    }
    for path in original_contents:
        path.write_bytes(b"spoiled for the test")
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)


def assert_rows_equal(
    actual: DataFrame | list[dict],
    expected: DataFrame | list[dict],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats within `tolerance`."""

    def sort_rows(rows: DataFrame | list[dict]) -> list[dict]:
        return sorted(
            collect_rows(rows),
            key=lambda row: [_sort_key(row[name]) for name in sorted(row)],
        )

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected, strict=True):
        assert (
            row.keys() == expected_row.keys()
        ), f"columns {list(row)} instead of {list(expected_row)}"
        assert all(
            _close(row[name], expected_row[name], tolerance) for name in row
        ), f"{row}\ninstead of\n{expected_row}"


def _sort_key(value: object) -> str:
    if isinstance(value, datetime):
        return str(value.timestamp())
    return "" if isinstance(value, float) else str(value)


def _close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=tolerance)
    return actual == expected
