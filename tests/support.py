"""Helpers for writing test tables, running reference SQL against them and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from functools import cache
from pathlib import Path
from types import ModuleType

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from dwellflow.sources.schemas import TABLES
from dwellflow.sources.warehouse import StagedWrite, Warehouse

Rows = list[dict]

# Shortly before the Central European daylight saving time (DST) gap.
START = datetime(2025, 3, 30, 1, 30)


def at(seconds: float = 0, days: float = 0) -> datetime:
    """Return the timestamp at the given offset from the start of the test data."""
    return START + timedelta(days=days, seconds=seconds)


@cache
def arrow_schema(table: str) -> pa.Schema:
    columns = (
        TABLES[table]
        .replace("timestamp_ntz", "timestamp")
        .replace("<", "(")
        .replace(">", ")")
    )
    return duckdb.sql(f"SELECT unnest(NULL::struct({columns}))").to_arrow_table().schema


def write_file(data_dir: Path | str, table: str, rows: Iterable[dict]) -> None:
    """Append a Parquet part file to a table, filling missing columns with null."""
    table_path = Path(data_dir) / f"{table}.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    part_path = table_path / f"part-{len(list(table_path.iterdir())):03d}.parquet"
    pq.write_table(pa.Table.from_pylist(list(rows), arrow_schema(table)), part_path)


def write_tables(data_dir: Path | str, **tables: Iterable[dict]) -> str:
    """Write all input tables to a directory and return its path. Unspecified tables are empty."""
    for table in TABLES:
        write_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


def run_sql(data_dir: Path | str, sql: str) -> Rows:
    """Run a DuckDB query against the input tables in a directory."""
    with duckdb.connect() as conn:
        for table in [name for name in TABLES if name in sql]:
            path = Path(data_dir) / f"{table}.parquet"
            # Materialize a table instead of a view: DuckDB relies on Parquet statistics, which exclude NaN.
            conn.execute(
                f"CREATE TABLE {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return conn.sql(sql).to_arrow_table().to_pylist()


def collect_rows(df: DataFrame) -> Rows:
    return df.toArrow().to_pylist()


def by_key(result: DataFrame | Rows, *key_cols: str) -> dict:
    """Index rows by the key columns, asserting that the key is unique."""
    rows = collect_rows(result) if isinstance(result, DataFrame) else result
    indexed = {
        (
            row[key_cols[0]]
            if len(key_cols) == 1
            else tuple(row[name] for name in key_cols)
        ): row
        for row in rows
    }
    assert len(indexed) == len(rows), f"{key_cols} is not unique"
    return indexed


def assert_same_rows(
    actual: DataFrame | Rows, expected: DataFrame | Rows, tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a relative tolerance."""
    actual_rows, expected_rows = (
        _sorted(collect_rows(rows) if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert left.keys() == right.keys()
        assert all(
            _equal(left[name], right[name], tolerance) for name in left
        ), f"\ngot    {left}\nwanted {right}"
    assert len(actual_rows) == len(expected_rows)


def _sorted(rows: Rows) -> Rows:
    def sort_key(row: dict) -> tuple:
        values = [row[name] for name in sorted(row)]
        non_float_key = [
            "" if isinstance(value, float) else repr(value) for value in values
        ]
        return non_float_key, [
            f"{value + 0.0:.7e}" for value in values if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def _equal(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {name: spark.conf.get(name) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def large_data_paths(spark: SparkSession) -> Iterator[None]:
    """Force large-data code paths on small inputs: no partition coalescing, no broadcasts and low per-task limits."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with pytest.MonkeyPatch.context() as patch, settings(spark, overrides):
        patch.setattr("dwellflow.operators.sizing.BROADCAST_BYTES", -1)
        patch.setattr("dwellflow.operators.sizing.BROADCAST_FILE_BYTES", -1)
        patch.setattr("dwellflow.operators.quantiles.SORTABLE_ROWS", 20)
        patch.setattr("dwellflow.operators.ordering.SAMPLE_ONE_IN", 1)
        patch.setattr("dwellflow.operators.ordering.SAMPLES_PER_SLICE", 3)
        yield


@contextmanager
def stopped_at(table: str, *, after_writing: bool = False) -> Iterator[None]:
    """Inject a failure just before or after a write to the table is committed, and assert that the job raises it."""
    original_publish = Warehouse.publish

    def publish_or_fail(warehouse: Warehouse, staged_write: StagedWrite, kind: str):
        if staged_write.table != table:
            return original_publish(warehouse, staged_write, kind)
        if after_writing:
            original_publish(warehouse, staged_write, kind)
        raise RuntimeError("simulated stop")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated stop"
    ):
        patch.setattr(Warehouse, "publish", publish_or_fail)
        yield


def record_input_counts(
    patch: pytest.MonkeyPatch, module: ModuleType, function_name: str
) -> list[int]:
    """Patch a function to append the input row count of each call to the returned list."""
    counts = []
    original_func = getattr(module, function_name)

    def wrapper(df: DataFrame, *args, **kwargs):
        counts.append(df.count())
        return original_func(df, *args, **kwargs)

    patch.setattr(module, function_name, wrapper)
    return counts
