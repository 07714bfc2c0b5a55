"""Compare Spark and DuckDB results as multisets of rows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from rollbook.schemas import TABLE_SCHEMAS

_SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def parametrize_jobs(*cases: tuple[Callable, str]) -> pytest.MarkDecorator:
    """Parametrize a test with each ``job`` and the SQL for its ``expected`` result."""
    return pytest.mark.parametrize(
        "job, expected", cases, ids=[job.__name__ for job, _ in cases]
    )


def get_query_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def query_duckdb(folder: str | Path, sql: str) -> pa.Table:
    """Run SQL over a folder's tables, each of which may be a single Parquet file or a directory."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(folder) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def query_duckdb_rows(folder: str | Path, sql: str) -> list[tuple]:
    return [tuple(row.values()) for row in query_duckdb(folder, sql).to_pylist()]


def collect_row_counts(result: DataFrame | pa.Table) -> Counter:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return Counter(map(_comparable, table.to_pylist()))


def assert_matches(result: DataFrame, folder: str | Path, sql: str) -> None:
    """Assert that columns, types and rows match the SQL result and the plan has no slow operators."""
    plan = get_query_plan(result)
    assert not [operator for operator in _SLOW_OPERATORS if operator in plan]
    actual = result.toArrow()
    expected = query_duckdb(folder, sql)
    assert _get_column_types(actual) == _get_column_types(expected)
    actual_counts = collect_row_counts(actual)
    expected_counts = collect_row_counts(expected)
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected, such as {unexpected[:2]!r:.600}; "
        f"{len(missing)} missing, such as {missing[:2]!r:.600}"
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (c.name, "list" if pa.types.is_list(c.type) else str(c.type))
        for c in table.schema
    ]


def _comparable(value: object) -> object:
    if isinstance(value, dict):
        return tuple(map(_comparable, value.values()))
    if isinstance(value, list):
        return tuple(map(_comparable, value))
    return round(value, 9) if isinstance(value, float) else value
