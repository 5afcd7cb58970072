"""Helpers for comparing Spark and DuckDB results over the same Parquet files."""

from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from waypost.sources.inputs import INPUT_COLUMNS
from waypost.statements import with_common_ctes


def duckdb_table(
    input_dir: str | Path, statement: str, tables: Iterable[str] = INPUT_COLUMNS
) -> pa.Table:
    """Run a self-contained SQL statement in DuckDB against the Parquet tables in ``input_dir``."""
    with duckdb.connect() as connection:
        for name in tables:
            path = Path(input_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return connection.sql(statement).to_arrow_table()


def _normalize_type(dtype: pa.DataType) -> pa.DataType:
    if pa.types.is_timestamp(dtype):
        return pa.timestamp("us")
    if pa.types.is_list(dtype) or pa.types.is_large_list(dtype):
        return pa.list_(_normalize_type(dtype.value_type))
    return (
        pa.string()
        if pa.types.is_large_string(dtype) or pa.types.is_string_view(dtype)
        else dtype
    )


def _normalize_table(table: pa.Table) -> pa.Table:
    return table.cast(
        pa.schema([(field.name, _normalize_type(field.type)) for field in table.schema])
    )


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in _normalize_table(table).columns))
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples, with timestamps as naive UTC datetimes."""
    return _to_tuples(df.toArrow())


def duckdb_rows(input_dir: str | Path, query: str) -> list[tuple]:
    """Run a query in DuckDB and return its rows as tuples. The query may reference the library's common CTEs."""
    return _to_tuples(duckdb_table(input_dir, with_common_ctes(query)))


def _sort_table(table: pa.Table) -> pa.Table:
    table = _normalize_table(table)
    sort_keys = pa.table(
        {
            name: (
                pc.binary_join(column, "\0")
                if pa.types.is_list(column.type)
                else column
            )
            for name, column in zip(table.column_names, table.columns)
            if not pa.types.is_floating(column.type)
        }
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_table(actual_table: pa.Table, expected_table: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order. Floats are compared within a tolerance."""
    actual = _sort_table(actual_table)
    expected = _sort_table(expected_table)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\ninstead of\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                1e-9,
                1e-12,
                err_msg=name,
            )
        elif not actual[name].equals(expected[name]):
            index = next(
                i
                for i, (a, b) in enumerate(zip(actual[name], expected[name]))
                if a != b
            )
            raise AssertionError(
                f"{actual.slice(index, 1).to_pylist()} instead of {expected.slice(index, 1).to_pylist()}"
            )
