"""CSV export of the report, and the scheduled pipeline that loads the target from that export."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from rollbook.defaults import END, START
from rollbook.errors import ValidationError
from rollbook.operators.rules import check_counts, require_passed
from rollbook.operators.shaping import select_downstream_columns, with_headers
from rollbook.periods import Period
from rollbook.plans.report import activity_report
from rollbook.refresh.sync import Target, rehearsal_target
from rollbook.schemas import HEADER_PREFIX, HEADERS, REPORT_SCHEMA, layout
from rollbook.sources.csv_files import read_csv, write_csv
from rollbook.sources.folders import Folder
from rollbook.sources.tables import TableSource, Tables
from rollbook.workspace import new_scratch_path

_log = logging.getLogger(__name__)

_EXPORTED, _HANDLED = "_EXPORTED", "_HANDLED"


def export_report(
    spark: SparkSession,
    data: TableSource,
    start: str,
    end: str,
    path: str,
    prefix: str = HEADER_PREFIX,
) -> None:
    """Write the report to a new folder of CSV files, using the source system's headers."""
    write_csv(with_headers(activity_report(spark, data, start, end), prefix), path)


def read_export(
    spark: SparkSession, path: str, prefix: str = HEADER_PREFIX
) -> DataFrame:
    """Read an exported report with its column types, keeping the CSV headers as column names."""
    schema = layout(
        **{prefix + HEADERS[field.name]: field.dataType for field in REPORT_SCHEMA}
    )
    return read_csv(spark, path, schema)


def validate_export_folder(spark: SparkSession, path: str) -> DataFrame:
    """Check that an export folder has nonzero ``header_fields`` and ``records`` counts."""
    raw_df = read_csv(spark, path)
    return check_counts(
        raw_df, header_fields=lit(len(raw_df.columns)), records=count("*")
    )


def refresh_via_csv(
    spark: SparkSession,
    data: TableSource,
    target: Target,
    start: str,
    end: str,
    export_root: str,
) -> int:
    """Export the report to ``export_root``, validate the files, and overwrite the target from them.

    Returns the number of rows loaded. An empty export raises ``ValidationError`` and leaves the
    target unchanged. A restart resumes from a completed export that has not been imported yet;
    a partial export is never read.
    """
    Period.parse(start, end)
    attempts_folder = Folder(spark, export_root) / f"{start}-{end}"
    latest_attempt = max(
        (int(name) for name in attempts_folder.names() if name.isdecimal()), default=0
    )
    export = attempts_folder / str(latest_attempt)
    if export.holds(_HANDLED) or not export.holds(_EXPORTED):
        export = attempts_folder / str(latest_attempt + 1)
        export_report(spark, data, start, end, export.path)
        export.publish_text(_EXPORTED, "")
    try:
        require_passed(validate_export_folder(spark, export.path))
    except ValidationError as error:
        export.publish_text(_HANDLED, f"refused: {error}\n")
        raise
    loaded_count = target.replace(
        select_downstream_columns(
            read_export(spark, export.path).toDF(*REPORT_SCHEMA.names)
        )
    )
    export.publish_text(_HANDLED, f"imported {loaded_count} rows\n")
    return loaded_count


def report_csv_export(
    spark: SparkSession,
    data: TableSource,
    start: str = START,
    end: str = END,
    path: str | None = None,
    prefix: str = HEADER_PREFIX,
) -> DataFrame:
    """Export the report as CSV, by default to a scratch folder, and read it back."""
    path = path or new_scratch_path(spark, "export")
    export_report(spark, data, start, end, path, prefix)
    return read_export(spark, path, prefix)


def csv_refresh(
    spark: SparkSession,
    data: TableSource,
    start: str = "20250201",
    end: str = "20250228",
) -> DataFrame:
    """Run the CSV refresh on a scratch copy of the downstream table and return that copy."""
    tables = Tables.of(spark, data)
    target = rehearsal_target(tables)
    try:
        refresh_via_csv(
            spark, tables, target, start, end, new_scratch_path(spark, "exports")
        )
    except ValidationError as error:
        _log.warning("the target keeps its rows: %s", error)
    return target.read()
