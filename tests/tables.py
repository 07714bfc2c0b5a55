"""Helpers for building small input tables and setting up tests."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from rollbook.deliveries.records import expected_headers
from rollbook.schemas import REPORT_SCHEMA, TABLE_SCHEMAS
from tests.compare import get_query_plan

at = datetime.fromisoformat


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write every input table into the folder, empty unless rows are given."""
    for table_name in TABLE_SCHEMAS:
        append_parquet_file(folder, table_name, tables.get(table_name, []))
    return str(folder)


def append_parquet_file(
    folder: Path | str, table_name: str, rows: Iterable[Sequence]
) -> None:
    """Append one Parquet file to a table."""
    schema = to_arrow_schema(TABLE_SCHEMAS[table_name])
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    file_index = len(list(table_dir.iterdir()))
    # Write to a hidden file, then rename it so a streaming reader never sees a partial file.
    pq.write_table(pa.Table.from_pylist(records, schema), table_dir / ".draft")
    (table_dir / ".draft").rename(table_dir / f"{file_index}.parquet")


def activity(
    activity_id: int, time: str | None = "2024-06-01 12:00", **values: object
) -> tuple:
    """Build an active, completed activity of a reported type; ``values`` overrides the defaults."""
    row = {
        "id": activity_id,
        "source_record_id": None,
        "activity_type_id": 35,
        "subject": "Visit",
        "activity_date_time": time and at(time),
        "status_id": 2,
        "details": None,
        "is_test": 0,
        "is_deleted": 0,
        "is_current_revision": 1,
    }
    return tuple((row | values).values())


def make_change_row(
    change_id: int, operation: str, time: str, row: tuple, changed_by: int | None = 1
) -> tuple:
    """Build an ``activity_change`` row with identical change and received timestamps."""
    values = [None] * 9 if operation == "delete" else row[1:]
    return (change_id, row[0], operation, at(time), at(time), changed_by, *values)


def record(**values: object) -> list:
    """Build the fields of a valid delivered report record; ``values`` overrides the defaults."""
    defaults = {
        "activity_id": 1,
        "activity_type_id": 35,
        "activity_date_time": "2024-06-01 12:00:00",
        "status_id": 2,
    }
    return [(defaults | values).get(column) for column in REPORT_SCHEMA.names]


def csv_text(
    *records: Sequence, header: Sequence[str] | None = None, ending: str = "\r\n"
) -> str:
    """Serialize records with Python's CSV writer, using the report's headers by default."""
    lines = []
    for fields in (expected_headers() if header is None else header, *records):
        line = io.StringIO()
        csv.writer(line).writerow(fields)
        lines.append(line.getvalue().removesuffix("\r\n") + ending)
    return "".join(lines)


class Stop(Exception):
    """Raised to simulate an application crash."""


def inject_failure(table: object, method_name: str) -> AbstractContextManager:
    """Patch a table method to raise ``Stop``, simulating a crash when it is called."""
    return mock.patch.object(table, method_name, side_effect=Stop)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the query plan of every DataFrame written as Parquet within the context."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_query_plan(writer._df))
        original_write(writer, path)

    with mock.patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans
