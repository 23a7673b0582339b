"""Helpers for building test tables and comparing results."""

from __future__ import annotations

import math
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pointrail.operators.points import filter_complete_points
from pointrail.plans.literals import create_local_df
from pointrail.sources.inputs import POSITIONS_SCHEMA, SCHEMAS, table_path

# Base timestamp for test data: 2024-01-01 00:00:00 UTC.
START_MS = 1_704_067_200_000


def at(offset_ms: float | None) -> datetime | None:
    """Return the timestamp ``offset_ms`` milliseconds after :data:`START_MS`."""
    start = datetime.fromtimestamp(START_MS // 1_000, UTC)
    return None if offset_ms is None else start + timedelta(milliseconds=offset_ms)


def create_points_df(spark, points, source_id=1, period_ms=100) -> DataFrame:
    """Create one source's points from (x, y) pairs ``period_ms`` apart, or (ms, x, y) triples."""
    timed_points = [
        p if len(p) == 3 else (i * period_ms, *p) for i, p in enumerate(points)
    ]
    records = [
        (i + 1, source_id, at(ms), x, y) for i, (ms, x, y) in enumerate(timed_points)
    ]
    return filter_complete_points(create_local_df(spark, records, POSITIONS_SCHEMA))


def write_parquet(path, table_rows, schema: str) -> None:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in table_rows]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, arrow_schema), path)


def write_tables(data_dir, **tables) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        write_parquet(table_path(data_dir, name), tables.get(name, []), schema)
    return str(data_dir)


def open_tables(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return connection


@contextmanager
def settings(spark, overrides: dict):
    """Override Spark session config for the duration of a ``with`` block."""
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def as_arrow(result) -> pa.Table:
    """Convert a Spark or DuckDB result to an Arrow table, casting all timestamps to UTC."""
    table = (
        result.toArrow() if isinstance(result, DataFrame) else result.to_arrow_table()
    )
    utc_timestamp_type = pa.timestamp("us", "UTC")
    types = [
        utc_timestamp_type if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def rows(result, *columns: str) -> list[tuple]:
    """Collect a result as sorted tuples, optionally selecting only ``columns``."""
    if isinstance(result, DataFrame | duckdb.DuckDBPyRelation):
        result = as_arrow(result)
    if isinstance(result, pa.Table):
        result = zip(
            *(result[name].to_pylist() for name in columns or result.column_names)
        )
    return sorted(map(tuple, result), key=_sort_key)


def assert_rows(actual, expected) -> None:
    """Assert that both results have the same rows, ignoring order and float rounding errors."""
    actual, expected = rows(actual), rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_same, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_same_table(actual, expected) -> None:
    """Assert that the schemas match, then compare the rows with :func:`assert_rows`."""
    actual = as_arrow(actual)
    expected = as_arrow(expected)
    assert actual.schema == expected.schema, f"{actual.schema}\n!=\n{expected.schema}"
    assert_rows(actual, expected)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float | int):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-8) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _sort_key(row: tuple) -> tuple:
    exact_key = [
        (v is None, 0 if v is None or isinstance(v, float) else v) for v in row
    ]
    return exact_key, [round(v, 5) for v in row if isinstance(v, float)]
