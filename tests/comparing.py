"""Helpers for comparing Spark results with reference SQL queries and with each other."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from startgate.queries import sql
from startgate.sources.inputs import INPUT_SCHEMAS


def run_named_sql(name: str, data_dir, **overrides: str | pa.Table) -> pa.Table:
    """Run a named query in DuckDB. Keyword arguments override inputs with Arrow tables or SQL over the ``given_`` views."""
    connection = duckdb.connect()
    for table in INPUT_SCHEMAS:
        path = Path(data_dir) / f"{table}.parquet"
        if path.exists():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW given_{table} AS SELECT * FROM '{file_pattern}'"
            )
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM given_{table}")
    for table, source in overrides.items():
        if isinstance(source, pa.Table):
            connection.register(f"other_{table}", source)
            source = f"SELECT * FROM other_{table}"
        connection.execute(f"CREATE OR REPLACE VIEW {table} AS {source}")
    return pa.table(connection.sql(sql.build_statement(name)))


def _to_sorted_table(data: DataFrame | pa.Table, columns: list[str]) -> pa.Table:
    table = (data.toArrow() if isinstance(data, DataFrame) else data).select(columns)
    sort_columns = [
        f.name
        for f in table.schema
        if not (pa.types.is_floating(f.type) or pa.types.is_nested(f.type))
    ]
    return table.sort_by([(name, "ascending") for name in sort_columns])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring order, with a floating-point tolerance of 1e-9."""
    columns = actual.schema.names
    assert sorted(columns) == sorted(expected.schema.names)
    actual = _to_sorted_table(actual, columns)
    expected = _to_sorted_table(expected, columns)
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for name in columns:
        left, right = actual[name], expected[name]
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(right.is_null()), name
            np.testing.assert_allclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            mismatches = [
                pair
                for pair in zip(left.to_pylist(), right.to_pylist())
                if pair[0] != pair[1]
            ]
            assert not mismatches, (name, mismatches[:3])
