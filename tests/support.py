"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from forecourt import Lake
from forecourt.schemas import DELIVERY_SCHEMAS, STAGING_SCHEMAS, WAREHOUSE_SCHEMAS

TABLE_SCHEMAS = {**DELIVERY_SCHEMAS, **STAGING_SCHEMAS, **WAREHOUSE_SCHEMAS}
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

day = date.fromisoformat


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(columns: dict[str, str], rows: Iterable[Sequence]) -> pa.Table:
    schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in columns.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """A DataFrame shaped like the table called `schema`, or by columns such as `a int, b string`."""
    columns = TABLE_SCHEMAS.get(schema) or dict(
        column.split() for column in schema.split(",")
    )
    return spark.createDataFrame(make_arrow_table(columns, rows))


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all twelve tables to `folder` as Parquet; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, columns in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(columns, tables.pop(name, [])), folder / f"{name}.parquet"
        )
    assert not tables, f"unknown tables: {list(tables)}"
    return str(folder)


def read_latest_output(lake: Lake, name: str) -> DataFrame:
    return lake.spark.read.parquet(lake.latest_output(name))


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_sorted(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first and all timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(ARROW_TYPES["timestamp"])
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return sort_rows(zip(*(column.to_pylist() for column in columns)))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(value: object) -> tuple:
        if value is None:
            return (0,)
        return (2,) if value != value else (1, value)

    return sorted(map(tuple, rows), key=lambda row: [sort_key(value) for value in row])


def assert_close(
    actual: list[tuple], expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that pre-sorted `actual` rows match `expected`, with floats within a relative or absolute tolerance."""

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            both_nan = math.isnan(left) and math.isnan(right)
            return both_nan or math.isclose(
                left, right, rel_tol=tolerance, abs_tol=tolerance
            )
        return left == right

    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def count_scanned_rows(df: DataFrame, table_name: str) -> int:
    """Execute `df` and return the row count of the Parquet scan of `table_name`, before post-scan filters."""
    df.sparkSession.conf.set("spark.sql.adaptive.enabled", "false")
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    (scan,) = (
        scans.apply(i)
        for i in range(scans.size())
        if table_name in scans.apply(i).relation().inputFiles()[0]
    )
    return scan.metrics().apply("numOutputRows").value()


def get_file_mtimes(folder: str) -> dict[Path, int]:
    """Return the modification time in nanoseconds of every file under `folder`."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def write_files(folder: Path, contents_by_path: dict[str, str]) -> str:
    for relative_path, content in contents_by_path.items():
        (folder / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (folder / relative_path).write_bytes(content.encode())
    return str(folder)
