"""Helpers for comparing query results against their reference SQL definitions."""

import math
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tallyhouse.definitions import definition
from tallyhouse.schemas import BASE_TABLES, INPUT_TABLES

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def run_sql(data_dir: str, statement: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run SQL in DuckDB over the tables in ``data_dir``. Return the columns, with their Spark types, and the rows."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in BASE_TABLES | INPUT_TABLES:
        if (path := Path(data_dir, f"{name}.parquet")).exists():
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    schema_rows = connection.execute(f"DESCRIBE {statement}").fetchall()
    columns = [
        (name, _SPARK_TYPES.get(sql_type, sql_type.lower()))
        for name, sql_type, *_ in schema_rows
    ]
    return columns, connection.execute(statement).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples with timezone-aware timestamps."""
    table = df.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _non_float_values(row: tuple) -> tuple:
    return tuple(
        tuple(value) if isinstance(value, list) else value
        for value in row
        if type(value) is not float
    )


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a small tolerance."""
    actual, expected = list(actual), list(expected)
    actual_counts = Counter(map(_non_float_values, actual))
    expected_counts = Counter(map(_non_float_values, expected))
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{len(extra)} extra: {extra[:3]}; {len(missing)} missing: {missing[:3]}"
    expected_by_key = {_non_float_values(row): row for row in expected}
    for row in actual:
        for value, expected_value in zip(row, expected_by_key[_non_float_values(row)]):
            assert type(value) is not float or math.isclose(
                value, expected_value, rel_tol=1e-9, abs_tol=1e-9
            ), row


def assert_matches_definition(
    result_df: DataFrame, query_name: str, data_dir: str
) -> None:
    """Assert that the column names, types and rows match those of the query's SQL definition."""
    columns, expected = run_sql(data_dir, definition(query_name))
    assert result_df.dtypes == columns
    assert_same_rows(collect_rows(result_df), expected)


def assert_has_records(result_df: DataFrame, records: Iterable[dict]) -> None:
    """Assert that the rows equal ``records`` projected onto the result's columns. Missing fields count as null."""
    columns = result_df.columns
    assert_same_rows(
        collect_rows(result_df), [tuple(map(record.get, columns)) for record in records]
    )
