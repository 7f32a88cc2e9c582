"""Helpers to collect results as Python objects, run SQL with DuckDB, and compare results ignoring row order."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from gangway import definitions
from gangway.schemas import TABLES


def run_sql(sql: str, input_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for name in TABLES:
            path = Path(input_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def run_sql_definition(name: str, input_dir: str) -> pa.Table:
    """Run one of the library's SQL definitions with DuckDB."""
    return run_sql(definitions.build_sql(name), input_dir)


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result if isinstance(result, pa.Table) else result.toArrow()


def to_records(result: DataFrame | pa.Table) -> list[dict]:
    return _to_arrow(result).to_pylist()


def to_sorted_tuples(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the given columns (all by default) as sorted tuples. Nulls sort first."""
    rows = (
        tuple(row.values())
        for row in to_records(result.select(list(columns)) if columns else result)
    )
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def to_mapping(result: DataFrame | pa.Table, key: str, value: str) -> dict:
    """Return a dict mapping the `key` column to the `value` column. Keys must be unique."""
    pairs = [tuple(row.values()) for row in to_records(result.select([key, value]))]
    assert len(dict(pairs)) == len(pairs), f"{key} is not unique"
    return dict(pairs)


def read_folder_text(folder: str) -> str:
    """Return the contents of all files under a folder as one string, with Parquet files decoded."""
    files = (path for path in Path(folder).rglob("*") if path.is_file())
    return "".join(
        str(
            pq.ParquetFile(path).read().to_pylist()
            if path.suffix == ".parquet"
            else path.read_bytes()
        )
        for path in files
    )


def _to_hashable(value):
    if isinstance(value, float):
        return f"{value:.10g}"
    if isinstance(value, dict):
        return tuple(map(_to_hashable, value.values()))
    return tuple(map(_to_hashable, value)) if isinstance(value, list) else value


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual, expected = _to_arrow(actual), _to_arrow(expected)
    assert (
        actual.schema.names == expected.schema.names
    ), f"{actual.schema.names} != {expected.schema.names}"
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert (
            pa.types.is_nested(actual_field.type)
            or actual_field.type == expected_field.type
        ), f"{actual_field} != {expected_field}"
    actual_counts, expected_counts = (
        Counter(map(_to_hashable, table.to_pylist())) for table in (actual, expected)
    )
    unexpected = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert not (
        unexpected or missing
    ), f"{len(unexpected)} surplus: {unexpected[:3]}; {len(missing)} missing: {missing[:3]}"
