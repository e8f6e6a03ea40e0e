"""Test helpers for comparing results and running the reference SQL."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udf

from navforge.queries.sql import build_equivalent_sql

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


class Stop(Exception):
    """Simulates a job being killed mid-run."""


def stop(*_: object) -> None:
    raise Stop


class ReadCounter:
    """Counts the rows Spark reads from the watched DataFrames, across all scans."""

    def __init__(self, spark: SparkSession):
        self._count = spark.sparkContext.accumulator(0)

    @property
    def rows(self) -> int:
        return self._count.value

    def watch(self, df: DataFrame) -> DataFrame:
        accumulator = self._count
        return df.filter(
            udf(lambda: accumulator.add(1) or True, "boolean").asNondeterministic()()
        )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(records: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by non-float columns first, so that floating-point error does not determine the order."""
    records = [tuple(record) for record in records]
    float_indices = {
        index
        for record in records
        for index, value in enumerate(record)
        if isinstance(value, float)
    }

    def sort_key(record: tuple) -> list:
        column_order = sorted(range(len(record)), key=float_indices.__contains__)
        return [(record[index] is not None, record[index]) for index in column_order]

    return sorted(records, key=sort_key)


def assert_rows_equal(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match in any order, comparing floats within a relative ``tolerance``."""
    actual_rows, expected_rows = (
        rows(data) if isinstance(data, DataFrame) else sort_rows(data)
        for data in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        ), (left, right)
    assert len(actual_rows) == len(expected_rows), (
        actual_rows[len(expected_rows) :][:3],
        expected_rows[len(actual_rows) :][:3],
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def run_reference_sql(query_name: str, data_dir: str) -> duckdb.DuckDBPyConnection:
    """Execute a query's reference SQL and return the connection, ready to fetch results."""
    return connect_duckdb(data_dir).execute(build_equivalent_sql(query_name))


def get_sql_types(result: duckdb.DuckDBPyConnection) -> dict[str, str]:
    """Map each column of a SQL result to its Spark type name."""
    return {
        column: _SPARK_TYPES.get(str(dtype), str(dtype).lower())
        for column, dtype, *_ in result.description
    }


def assert_matches_sql(df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the reference SQL result."""
    result = run_reference_sql(query_name, data_dir)
    assert df.dtypes == list(get_sql_types(result).items())
    assert_rows_equal(df, result.fetchall())


def _is_close(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance / 1000)
    return left == right
