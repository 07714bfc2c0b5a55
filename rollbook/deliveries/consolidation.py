"""Deduplicate overlapping and resent exports to the latest record per office and activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct

from rollbook.deliveries.records import delivered_files, is_accepted, judged_records
from rollbook.operators.shaping import literal_rows
from rollbook.schemas import HEADER_PREFIX, INT, LONG, TEXT, TIME, layout
from rollbook.sources.stored import KeyedTable, StoredTable
from rollbook.sources.tables import TableSource
from rollbook.workspace import materialize, new_scratch_path

CONSOLIDATED_SCHEMA = layout(
    office=TEXT,
    activity_id=LONG,
    file_id=LONG,
    target_name=TEXT,
    activity_type_id=INT,
    subject=TEXT,
    activity_date_time=TIME,
    status_id=INT,
    deliveries=LONG,
    received_at=TIME,
    record_no=INT,
)
_KEY = ["office", "activity_id"]
_BATCH_SCHEMA = layout(batch=TEXT)


def consolidated_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, CONSOLIDATED_SCHEMA, _KEY)


def consolidate(
    files: DataFrame, table: KeyedTable, batch: str, prefix: str = HEADER_PREFIX
) -> None:
    """Upsert a batch's accepted records, keeping the last record of the latest file for each key.

    Batches may arrive in any order. ``batch`` is an idempotency key, so rerunning an interrupted
    batch does not double-count its deliveries.
    """
    # The table stores only its last batch ID, so log that ID before the next batch overwrites it.
    batch_log = StoredTable(table.spark, f"{table.path}/batches", _BATCH_SCHEMA)
    last_batch = table.marks().get("batch")
    if last_batch is not None:
        if (
            batch == last_batch
            or not batch_log.read().where(col("batch") == batch).isEmpty()
        ):
            return
        batch_log.append(literal_rows(table.spark, _BATCH_SCHEMA, [(last_batch,)]))
    valid_records = judged_records(files, prefix).where(
        is_accepted() & col("activity_id").isNotNull()
    )
    latest = _get_latest_records(valid_records.withColumn("deliveries", lit(1)))
    if table.exists():
        incoming = materialize(latest)
        latest = _get_latest_records(
            incoming.unionByName(table.read().join(incoming, _KEY, "left_semi"))
        )
    table.merge(latest, marks={"batch": batch})


def export_consolidation(spark: SparkSession, data: TableSource) -> DataFrame:
    """Consolidate every delivered file into a scratch table, and return its current records."""
    table = consolidated_table(spark, new_scratch_path(spark, "consolidated"))
    consolidate(delivered_files(spark, data), table, batch="all files")
    return table.read().drop("received_at", "record_no")


def _get_latest_records(records: DataFrame) -> DataFrame:
    values = struct(
        *[
            name
            for name in CONSOLIDATED_SCHEMA.names
            if name not in (*_KEY, "deliveries")
        ]
    )
    grouped = records.groupBy(_KEY).agg(
        max_by(values, struct("received_at", "file_id", "record_no")).alias("winner"),
        F.sum("deliveries").alias("deliveries"),
    )
    return grouped.select(*_KEY, "deliveries", "winner.*").select(
        CONSOLIDATED_SCHEMA.names
    )
