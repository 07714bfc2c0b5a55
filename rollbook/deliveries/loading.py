"""Load delivered report files into the typed staging table and quarantine invalid records."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from rollbook.deliveries.records import (
    delivered_files,
    is_accepted,
    is_record,
    judged_records,
)
from rollbook.operators.shaping import select_downstream_columns
from rollbook.refresh.sync import Target
from rollbook.schemas import DOWNSTREAM_SCHEMA, HEADER_PREFIX, INT, LONG, TEXT, layout
from rollbook.sources.csv_files import read_incoming_files
from rollbook.sources.stored import StoredTable
from rollbook.sources.tables import TableSource
from rollbook.workspace import materialize_with_metrics, new_scratch_path

# A row with record_no 0 is a file-level rejection. An oversized record is stored as a byte range
# instead of text, and can be read back with ``lines.read_byte_ranges``.
REJECTS_SCHEMA = layout(
    file_id=LONG,
    file_name=TEXT,
    record_no=INT,
    reason=TEXT,
    record_text=TEXT,
    byte_start=LONG,
    byte_end=LONG,
)


@dataclass(frozen=True)
class ImportSummary:
    loaded_records: int
    rejected_records: int
    rejected_files: int


def import_path(
    spark: SparkSession,
    path: str,
    staging: Target,
    rejects: StoredTable,
    prefix: str = HEADER_PREFIX,
) -> ImportSummary:
    """Import the CSV files at a path; see ``import_files``."""
    return import_files(read_incoming_files(spark, path), staging, rejects, prefix)


def import_files(
    files: DataFrame, staging: Target, rejects: StoredTable, prefix: str = HEADER_PREFIX
) -> ImportSummary:
    """Overwrite ``staging`` with accepted records, and ``rejects`` with the rest and their reasons.

    The staging table is created if missing. If no record is accepted, its rows are left unchanged.
    """
    is_rejected = col("reason").isNotNull()
    records, counts = materialize_with_metrics(
        judged_records(files, prefix),
        accepted=count_if(is_accepted()),
        rejected_records=count_if(is_rejected & is_record()),
        rejected_files=count_if(is_rejected & ~is_record()),
    )
    staging.ensure()
    rejects.replace(rejected_rows(records))
    loaded_count = staging.replace(accepted_rows(records)) if counts["accepted"] else 0
    return ImportSummary(
        loaded_count, counts["rejected_records"], counts["rejected_files"]
    )


def accepted_rows(records: DataFrame) -> DataFrame:
    return select_downstream_columns(records.where(is_accepted()))


def rejected_rows(records: DataFrame) -> DataFrame:
    return records.where(col("reason").isNotNull()).select(REJECTS_SCHEMA.names)


def csv_import(spark: SparkSession, data: TableSource) -> DataFrame:
    """Import every delivered file into a new scratch staging table, and return that table."""
    staging = StoredTable(spark, new_scratch_path(spark, "staging"), DOWNSTREAM_SCHEMA)
    rejects = StoredTable(spark, new_scratch_path(spark, "rejects"), REJECTS_SCHEMA)
    import_files(delivered_files(spark, data), staging, rejects)
    return staging.read()
