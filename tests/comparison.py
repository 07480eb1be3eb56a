"""Helpers for comparing Spark results with DuckDB reference queries over the same tables."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame

from stockcast.schemas import INPUT_TABLES, NUMBER


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Return the column names and rows of a DuckDB query over ``data_dir``, reading NaN and infinity as null."""
    with duckdb.connect() as connection:
        for name, schema in INPUT_TABLES.items():
            columns = [
                (
                    f"if(isfinite({column}), {column}, NULL) AS {column}"
                    if schema[column].dataType == NUMBER
                    else column
                )
                for column in schema.names
            ]
            connection.execute(
                f"CREATE VIEW {name} AS SELECT {', '.join(columns)} FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def _sort_key(row: Sequence) -> tuple:
    # Sort by exact values first, so that floating-point error cannot misalign the rows.
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [
        float(f"{value:.7g}") if isinstance(value, float) else 0.0 for value in row
    ]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_rows_equal(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that ``df`` contains exactly the expected rows, in any order and within floating-point tolerance."""
    actual_rows = sorted(map(tuple, df.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:5]}"
    mismatches = [
        pair for pair in zip(actual_rows, expected_rows) if not _values_equal(*pair)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; found and wanted: {mismatches[:3]}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns and rows as the DuckDB query result."""
    columns, rows = run_sql(sql, data_dir)
    assert df.columns == columns
    assert_rows_equal(df, rows)
