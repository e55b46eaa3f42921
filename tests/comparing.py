"""Compare Spark results with DuckDB's, and with each other, as multisets of rows."""

from __future__ import annotations

import json
import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.sql_statements import build_statement

JSON_COLUMNS = ("raw_json", "data")


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.execute(f"create view {file.stem} as select * from '{file}'")
        return pa.table(connection.sql(sql))


def get_reference_sql_rows(name: str, data_dir: str) -> list[dict]:
    """Run the named reference SQL statement and return its rows."""
    return run_sql(build_statement(name), data_dir).to_pylist()


def collect_rows(df: DataFrame, *columns: str) -> Counter:
    """Collect a DataFrame as a multiset of tuples, optionally selecting only the given columns."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def assert_matches_sql(spark, query, data_dir: str) -> None:
    assert_same_table(
        query(spark, data_dir).toArrow(), run_sql(build_statement(query), data_dir)
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring float rounding error and JSON whitespace and escaping."""
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    actual_keys, expected_keys = (
        Counter(key for key, _ in rows) for rows in (actual_rows, expected_rows)
    )
    extra = list(actual_keys - expected_keys)
    missing = list(expected_keys - actual_keys)
    assert not (
        extra or missing
    ), f"{len(extra)} extra: {extra[:3]}; {len(missing)} missing: {missing[:3]}"
    for (row, doubles), (_, expected_doubles) in zip(actual_rows, expected_rows):
        assert all(
            map(_is_close, doubles, expected_doubles)
        ), f"{row}: {doubles} instead of {expected_doubles}"


def _sorted_rows(table: pa.Table) -> list[tuple[tuple, tuple]]:
    exact_cols, double_cols = [], []
    for name, column in zip(table.column_names, table.columns):
        if name in JSON_COLUMNS:
            exact_cols.append(
                [
                    json.dumps(json.loads(text), sort_keys=True)
                    for text in column.to_pylist()
                ]
            )
        elif pa.types.is_floating(column.type):
            double_cols.append(column.to_pylist())
        else:
            exact_cols.append(column.cast(pa.string()).to_pylist())
    return sorted(
        zip(
            zip(*exact_cols),
            zip(*double_cols) if double_cols else [()] * table.num_rows,
        ),
        key=repr,
    )


def _is_close(actual: float | None, expected: float | None) -> bool:
    if actual is None or expected is None:
        return actual is expected
    return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
