"""Test helpers for building small tables, comparing results with DuckDB, and inspecting job output."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfpulse.plans.registry import build_reference_sql
from shelfpulse.sources.frames import create_local_df
from shelfpulse.sources.schemas import SCHEMAS

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with a source table's schema, filling omitted columns with nulls."""
    rows = list(rows)
    unknown_columns = {column for row in rows for column in row} - set(
        SCHEMAS[table_name].names
    )
    assert not unknown_columns, f"{table_name} has no columns {unknown_columns}"
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name]))


def make_source_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def make_df(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    return create_local_df(spark, rows, StructType.fromDDL(ddl))


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write all source tables to ``data_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each source table in ``data_dir``."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        path = Path(data_dir, f"{table_name}.parquet")
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[dict]:
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(sql)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def fetch_expected_rows(data_dir: str, query_name: str) -> list[dict]:
    return fetch_sql_rows(data_dir, build_reference_sql(query_name))


def _sort_key(row: Sequence) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def _same_value(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-11)
    return left == right


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, including duplicates. Floats are compared with a small tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_same_value, row, expected_row)
        ), f"got {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB result of ``sql``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            SPARK_TYPES.get(str(data_type), str(data_type).lower())
            for data_type in expected.types
        ]
        assert df.dtypes == list(
            zip(expected.columns, types, strict=True)
        ), f"{df.dtypes} != {types}"
        assert_same_rows(df.collect(), expected.fetchall())


def collect_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect rows into a dict indexed by the key columns, asserting that the key is unique."""
    rows = df.collect()
    rows_by_key = {
        tuple(row[key] for key in keys) if len(keys) > 1 else row[keys[0]]: row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{keys} is not unique"
    return rows_by_key


def list_data_files(directory: str | Path) -> set[Path]:
    """List the Parquet files under ``directory``. Spark never reuses file names, so rewrites appear as new files."""
    files = set(Path(directory).rglob("part-*.parquet"))
    assert files, f"nothing was written to {directory}"
    return files


def read_rows_from_files(directory: str | Path) -> list[dict]:
    """Read the rows under ``directory`` with PyArrow instead of Spark, in file path order."""
    return [
        row
        for file in sorted(list_data_files(directory))
        for row in pq.ParquetFile(file).read().to_pylist()
    ]


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scanned_rows(df: DataFrame, directory: str) -> int:
    """Execute ``df`` and count the rows scanned from ``directory``. Adaptive query execution must be disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (
        scan
        for scan in map(leaves.apply, range(leaves.size()))
        if scan.nodeName().startswith("Scan parquet")
    )
    matches = [
        scan
        for scan in scans
        if scan.relation().location().rootPaths().head().toString().endswith(directory)
    ]
    assert matches, f"nothing scans {directory}"
    return sum(scan.metrics().apply("numOutputRows").value() for scan in matches)


def corrupt_file(path: Path) -> None:
    """Overwrite a file with zeros so any job that reads it fails, preserving its size and modification time."""
    original_stat = path.stat()
    path.write_bytes(bytes(original_stat.st_size))
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


@contextmanager
def stopped_at(
    owner: type, method: str, call: int = 1, after: bool = False
) -> Iterator[None]:
    """Simulate a process crash at, or just after, the given call to ``method`` and expect the block to raise."""
    original = getattr(owner, method)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError("stopped on purpose")

    with patch.object(owner, method, inject_failure), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield
