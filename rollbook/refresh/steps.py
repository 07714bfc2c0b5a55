"""Run individual refresh steps in isolation to diagnose failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from rollbook.defaults import END, PROBE_DAY, START
from rollbook.operators.pruning import load_reported_activities
from rollbook.operators.rules import check_counts
from rollbook.operators.shaping import with_headers
from rollbook.periods import Period
from rollbook.plans.roles import target_detail
from rollbook.refresh.export import validate_export_folder, export_report
from rollbook.refresh.sync import rehearsal_target, sync
from rollbook.schemas import DOWNSTREAM_SCHEMA
from rollbook.sources.csv_files import read_csv, write_csv
from rollbook.sources.stored import StoredTable
from rollbook.sources.tables import TableSource, Tables
from rollbook.workspace import new_scratch_path


def validate_non_empty(
    spark: SparkSession, data: TableSource, start: str = PROBE_DAY, end: str = PROBE_DAY
) -> DataFrame:
    """Check that the report has rows for the given date range."""
    activities = load_reported_activities(
        Tables.of(spark, data), Period.parse(start, end)
    )
    return check_counts(activities, row_count=count("*"))


def detail_csv_export(
    spark: SparkSession,
    data: TableSource,
    start: str = START,
    end: str = END,
    path: str | None = None,
) -> DataFrame:
    """Write the target detail as CSV using the source system's headers, and read it back."""
    path = path or new_scratch_path(spark, "detail-export")
    detail = with_headers(target_detail(spark, data, start, end))
    write_csv(detail, path)
    return read_csv(spark, path, detail.schema)


def validate_export(
    spark: SparkSession, data: TableSource, start: str = START, end: str = END
) -> DataFrame:
    """Export the report to a scratch folder, and check the files for a header and records."""
    path = new_scratch_path(spark, "export")
    export_report(spark, data, start, end, path)
    return validate_export_folder(spark, path)


def ensure_table(
    spark: SparkSession, data: TableSource, path: str | None = None
) -> DataFrame:
    """Return the stored downstream table, creating it from the last load if it does not exist."""
    target = StoredTable(
        spark, path or new_scratch_path(spark, "target"), DOWNSTREAM_SCHEMA
    )
    if not target.exists():
        target.replace(Tables.of(spark, data)["report_target"])
    return target.read()


def replace_table(
    spark: SparkSession, data: TableSource, start: str = START, end: str = END
) -> DataFrame:
    """Overwrite a copy of the downstream table with the report, rejecting only an empty report."""
    tables = Tables.of(spark, data)
    target = rehearsal_target(tables)
    sync(spark, tables, target, start, end, rules=())
    return target.read()
