"""Assertions that compare Spark results against the reference SQL run in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from stockwarden.crosscheck import get_reference_sql


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    conn = duckdb.connect()
    conn.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        conn.read_parquet(str(path)).create_view(path.stem)
    return conn


def assert_matches_sql(result_df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that `result_df` has the schema and rows of the reference SQL for `query_name`."""
    with connect(data_dir) as conn:
        assert_same_table(
            result_df.toArrow(),
            conn.sql(get_reference_sql(query_name)).to_arrow_table(),
        )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that the tables are equal, ignoring row order, with a small tolerance for floats."""
    actual = _normalize_types(actual)
    expected = _normalize_types(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, got.values(), wanted.values())
        ), f"{got} is not {wanted}"


def _normalize_types(table: pa.Table) -> pa.Table:
    types = (
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    )
    return table.cast(pa.schema(zip(table.column_names, types)))


def _sorted_rows(table: pa.Table) -> list[dict]:
    non_float_columns = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    return table.sort_by(
        [(name, "ascending") for name in non_float_columns]
    ).to_pylist()


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
