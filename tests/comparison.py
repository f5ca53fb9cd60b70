"""Helpers for comparing Spark DataFrames with each other and with DuckDB query results."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}

# Floating-point results compared with a tolerance. All other columns, including monetary ones, must match exactly.
UNROUNDED_COLUMNS = frozenset(
    "centrality confidence cumulative_share elasticity lift mean_gap month_growth retention return_rate share support "
    "year_growth country_share".split()
)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            f"{table_path}/*.parquet" if table_path.is_dir() else str(table_path)
        ).create_view(table_path.stem)
    return connection


def assert_matches_sql(
    actual_df: DataFrame,
    sql: str,
    data_dir: str,
    ordered: bool = False,
    approx_columns=UNROUNDED_COLUMNS,
) -> None:
    expected = connect(data_dir).sql(sql)
    assert actual_df.dtypes == [
        (name, _SPARK_TYPES[str(dtype)])
        for name, dtype in zip(expected.columns, expected.types)
    ]
    approx_mask = [name in approx_columns for name in actual_df.columns]

    def sort_key(row) -> str:
        return repr(
            [value for value, is_approx in zip(row, approx_mask) if not is_approx]
        )

    actual_rows = [tuple(row) for row in actual_df.collect()]
    expected_rows = expected.fetchall()
    if not ordered:
        actual_rows = sorted(actual_rows, key=sort_key)
        expected_rows = sorted(expected_rows, key=sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        for a, b, is_approx in zip(actual_row, expected_row, approx_mask):
            is_close = (
                is_approx
                and None not in (a, b)
                and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11)
            )
            assert a == b or is_close, f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sorted(
        (tuple(row) for row in df.select(*(columns or df.columns)).collect()), key=repr
    )


def assert_same_rows(actual_df: DataFrame, expected_df: DataFrame) -> None:
    assert sorted(actual_df.columns) == sorted(expected_df.columns)
    assert collect_sorted_rows(actual_df, *expected_df.columns) == collect_sorted_rows(
        expected_df
    )
