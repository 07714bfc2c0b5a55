"""Import CSV exports continuously, loading each file exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from rollbook.deliveries.cells import split_large_files
from rollbook.deliveries.loading import REJECTS_SCHEMA, accepted_rows, rejected_rows
from rollbook.deliveries.records import is_accepted, is_record, judged_records
from rollbook.schemas import DOWNSTREAM_SCHEMA, LONG, TIME, layout
from rollbook.sources.stored import StoredTable
from rollbook.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatch,
    TriggerConfig,
    read_stream,
    run_stream,
)
from rollbook.workspace import new_scratch_path

LEDGER_SCHEMA = layout(
    file_id=LONG, loaded_records=LONG, rejected_records=LONG, newest_date=TIME
)


def stream_csv_import(
    spark: SparkSession,
    folder: str,
    store: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append records from incoming files to ``staging`` or ``rejects``, and return the ``ledger``.

    The ledger has one row per file. It is written last, so any file it lists is fully processed.
    Large files are split into chunks for parallel parsing but are still loaded in a single batch.
    """
    store = store or new_scratch_path(spark, "file-import")
    staging_table = StoredTable(spark, f"{store}/staging", DOWNSTREAM_SCHEMA)
    rejects_table = StoredTable(spark, f"{store}/rejects", REJECTS_SCHEMA)
    ledger_table = StoredTable(spark, f"{store}/ledger", LEDGER_SCHEMA)

    def load_batch(batch: MicroBatch) -> None:
        ledger_entries = batch.rows.groupBy("file_id").agg(
            count_if(is_accepted()).alias("loaded_records"),
            count_if(is_record() & ~is_accepted()).alias("rejected_records"),
            F.max(when(is_accepted(), col("activity_date_time"))).alias("newest_date"),
        )
        batch.append(staging_table, accepted_rows(batch.rows))
        batch.append(rejects_table, rejected_rows(batch.rows))
        batch.append(ledger_table, ledger_entries)

    file_stream = read_stream(spark, folder, "export_file", pace)
    run_stream(
        file_stream,
        load_batch,
        store,
        pace,
        prepare=lambda files: judged_records(split_large_files(files)),
    )
    return ledger_table.read()
