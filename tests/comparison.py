"""Compare Spark results with DuckDB reference queries over the same Parquet tables."""

from pathlib import Path

import duckdb
import pyarrow as pa
from numpy.testing import assert_allclose
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` matches the query's columns (in order), types and rows (in any order)."""
    connection = connect(data_dir)
    connection.register("actual", df.toArrow())
    connection.execute(f"CREATE TABLE expected AS {sql}")
    actual = connection.table("actual")
    expected = connection.table("expected")
    assert actual.columns == expected.columns
    assert actual.types == expected.types
    exact_sort_keys = [
        f'"{name}"'
        for name, dtype in zip(actual.columns, actual.types)
        if dtype != "DOUBLE"
    ]
    rounded_sort_keys = [
        f'"{name}"::FLOAT'
        for name in actual.columns
        if f'"{name}"' not in exact_sort_keys
    ]
    order_by = ", ".join(exact_sort_keys + rounded_sort_keys)
    actual_table, expected_table = (
        relation.order(order_by).to_arrow_table() for relation in (actual, expected)
    )
    assert actual_table.num_rows == expected_table.num_rows
    for name in actual_table.column_names:
        if pa.types.is_floating(actual_table[name].type):
            assert (
                actual_table[name].is_null().equals(expected_table[name].is_null())
            ), name
            assert_allclose(
                actual_table[name],
                expected_table[name],
                rtol=1e-10,
                atol=1e-9,
                err_msg=name,
            )
        else:
            assert actual_table[name].equals(expected_table[name]), name
