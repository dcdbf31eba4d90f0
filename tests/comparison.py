"""Helpers that compare a query's column names, types and values with its DuckDB reference SQL."""

import math
from collections.abc import Callable, Iterator
from inspect import isfunction
from types import ModuleType

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillworks.sources.schemas import INPUT_SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def get_query_sql_pairs(
    query_module: ModuleType, sql_module: ModuleType
) -> Iterator[tuple[Callable, str]]:
    """Yield ``(query, sql)`` for each public query that has a matching uppercase SQL constant."""
    for name, query in vars(query_module).items():
        defined_in_module = (
            isfunction(query) and query.__module__ == query_module.__name__
        )
        if (
            defined_in_module
            and not name.startswith("_")
            and hasattr(sql_module, name.upper())
        ):
            yield query, getattr(sql_module, name.upper())


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    assert_tables_equal(result.toArrow(), run_sql(data_dir, sql))


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding error."""
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert got == wanted or all(map(_close, got, wanted)), f"{got} != {wanted}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        if pa.types.is_list(dtype):
            return f"list of {format_type(dtype.value_type)}"
        return "timestamp" if pa.types.is_timestamp(dtype) and dtype.tz else str(dtype)

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = (
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    )
    rows = zip(*(column.to_pylist() for column in columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
