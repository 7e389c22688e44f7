"""Helpers for comparing Spark results with DuckDB results and with each other."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from installcast.sources.tables import SCHEMAS, table_path


def run_sql(sql: str, tables_dir: str | None = None, **tables: pa.Table) -> pa.Table:
    """Run a DuckDB query against a directory of Parquet tables or Arrow tables passed by name."""
    with duckdb.connect() as connection:
        for name in SCHEMAS.keys() - tables.keys() if tables_dir else ():
            path = Path(table_path(tables_dir, name))
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Doubles are compared with a tolerance."""
    actual, expected = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_float64(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            pairs = zip(actual_col.to_pylist(), expected_col.to_pylist(), strict=True)
            mismatches = [pair for pair in pairs if repr(pair[0]) != repr(pair[1])]
            assert (
                not mismatches
            ), f"{name} differs in {len(mismatches)} rows, first {mismatches[0]}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            (
                f"list of {field.type.value_type}"
                if pa.types.is_list(field.type)
                else str(field.type)
            ),
        )
        for field in table.schema
    ]


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by non-double columns first, so that floating-point error rarely affects row order."""
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = {
        field.name: table[field.name]
        for field in scalar_fields
        if not pa.types.is_float64(field.type)
    }
    sort_keys |= {
        field.name: pc.round(table[field.name], 9)
        for field in scalar_fields
        if field.name not in sort_keys
    }
    sort_keys |= {
        f"{field.name} unrounded": table[field.name] for field in scalar_fields
    }
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )
