"""Helpers that build small tables and compare results."""

import math
import os
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from feedgauge.sources.schemas import Table

QUARTER_HOUR = timedelta(minutes=15)


def get_sample_dir(scale: str) -> str:
    """The folder of sample tables at a scale such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the samples sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_arrow_table(table: Table, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with ``table``'s schema; ``received_at`` defaults to event time, other fields to null."""
    rows_with_defaults = [
        {"received_at": row.get("time") or row.get("ts"), **row} for row in rows
    ]
    return pa.Table.from_pylist(
        rows_with_defaults, schema=to_arrow_schema(table.schema)
    )


def make_df(spark: SparkSession, table: Table, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def write_table(warehouse_dir: Path, table: Table, rows: Iterable[dict]) -> str:
    """Write the rows as a Parquet table in the warehouse directory and return its path."""
    path = warehouse_dir / f"{table.name}.parquet"
    pq.write_table(make_arrow_table(table, rows), path)
    return str(path)


def run_sql(warehouse_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the tables in a warehouse directory."""
    with duckdb.connect() as connection:
        for path in Path(warehouse_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, sorted by value for a deterministic order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Sequence[tuple]
) -> None:
    """Assert that the rows are equal as multisets, comparing doubles to nine significant digits."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = (
        _sort_rows(expected)
        if isinstance(expected, Sequence)
        else collect_sorted_rows(expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(result_df: DataFrame, warehouse_dir: str, sql: str) -> int:
    """Assert that the columns, types and rows match the SQL result, and return the row count.

    The ``body`` and ``picture`` columns, if present, must be non-null and are excluded from the comparison.
    """
    actual = result_df.toArrow()
    expected = run_sql(warehouse_dir, sql)
    for name in {"body", "picture"}.intersection(actual.column_names):
        assert actual[name].null_count == 0
        actual = actual.drop_columns(name)
    assert actual.column_names == expected.column_names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema} is not {expected.schema}"
    assert_same_rows(actual, expected)
    return actual.num_rows


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (
                (0, 0)
                if x is None
                else (1, float(f"{x:.6g}") if isinstance(x, float) else x)
            )
            for x in row
        ]

    return sorted(rows, key=sort_key)


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float | int):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-11)
    return one == other
