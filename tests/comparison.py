"""Helpers for comparing Spark results with DuckDB queries over the same Parquet files."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str, **arrow_tables: pa.Table) -> pa.Table:
    """Run `query` in DuckDB with a view for each table in `data_dir` and each named Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        for name, arrow_table in arrow_tables.items():
            connection.register(name, arrow_table)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(actual_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the schema and rows match the query result, ignoring row order and floating-point rounding."""
    assert_tables_equal(actual_df.toArrow(), run_sql(query, data_dir))


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert list(map(_type_name, actual.schema.types)) == list(
        map(_type_name, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_columns:
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-12, err_msg=name
            )
        elif not actual[name].equals(expected[name].cast(actual[name].type)):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                (actual_row, expected_row)
                for actual_row, expected_row in row_pairs
                if actual_row[name] != expected_row[name]
            )
            raise AssertionError(
                f"column {name} differs:\n  found    {actual_row}\n  expected {expected_row}"
            )


def _type_name(data_type: pa.DataType) -> str:
    """Return the type name without decimal precision, since Spark and DuckDB widen decimal sums differently."""
    return (
        f"decimal(*, {data_type.scale})"
        if pa.types.is_decimal(data_type)
        else str(data_type)
    )
