"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from sectionqc.jobs import get_reference_sql
from sectionqc.schemas import TABLE_SCHEMAS

NAN, INF = math.nan, math.inf


def create_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input schema, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))


def create_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping] | None) -> str:
    """Write the input tables as Parquet files and return the directory path.

    Omitted tables are written empty; tables passed as None are skipped.
    """
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name in TABLE_SCHEMAS:
        rows = tables.get(table_name, [])
        if rows is not None:
            pq.write_table(
                create_arrow_table(table_name, rows), data_dir / f"{table_name}.parquet"
            )
    return str(data_dir)


def run_duckdb_query(sql: str, data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    # Parquet statistics exclude NaN, so DuckDB would wrongly infer that the data contains no NaNs.
    connection.execute("SET disabled_optimizers = 'statistics_propagation'")
    for table_name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{table_name}.parquet")
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table_name} AS FROM '{source}'")
    return connection.execute(sql)


def _sort_key(row: Sequence) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-13)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match, ignoring row order and floating-point rounding differences."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, records), key=_sort_key) for records in (rows, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, query_name: str, data_dir: str) -> None:
    expected = run_duckdb_query(get_reference_sql(query_name), data_dir)
    assert actual.columns == [column[0] for column in expected.description]
    assert_same_rows(actual, expected.fetchall())
