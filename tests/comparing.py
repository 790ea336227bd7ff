"""Helpers for comparing Spark results with DuckDB SQL run over the same tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from meterflow.sources.tables import SCHEMAS


def run_sql(sql: str, data_dir: Path | str) -> pa.Table:
    """Run ``sql`` in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            table_path = Path(data_dir, f"{name}.parquet")
            if table_path.exists():
                files = table_path / "*.parquet" if table_path.is_dir() else table_path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(sql))


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: Path | str) -> None:
    assert_same_table(actual_df.toArrow(), run_sql(sql, data_dir))


def assert_same_rows(actual_df: DataFrame, expected_df: DataFrame) -> None:
    assert_same_table(actual_df.toArrow(), expected_df.toArrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    actual, expected = _normalize_and_sort(actual), _normalize_and_sort(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            matches = np.isclose(
                actual_col.to_numpy(), expected_col.to_numpy(), rtol=1e-9, atol=1e-9
            )
        else:
            matches = pc.fill_null(pc.equal(actual_col, expected_col), False).to_numpy()
        mismatches = np.flatnonzero(
            ~(
                matches
                | pc.and_(actual_col.is_null(), expected_col.is_null()).to_numpy()
            )
        )
        assert not mismatches.size, (
            f"{name} differs in {mismatches.size} rows, first in\n"
            f"{actual.slice(mismatches[0], 1).to_pylist()}, expected\n{expected.slice(mismatches[0], 1).to_pylist()}"
        )


def _normalize_and_sort(table: pa.Table) -> pa.Table:
    """Cast timestamps to naive UTC, then sort by the non-float columns followed by the rounded float columns."""
    fields = [
        f.with_type(pa.timestamp("us")) if pa.types.is_timestamp(f.type) else f
        for f in table.schema
    ]
    table = table.cast(pa.schema(field.with_nullable(True) for field in fields))
    sort_keys = {
        f.name: table[f.name] for f in table.schema if not pa.types.is_floating(f.type)
    }
    sort_keys |= {
        f.name: pc.round(table[f.name], 7)
        for f in table.schema
        if pa.types.is_floating(f.type)
    }
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )
