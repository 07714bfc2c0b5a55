"""Cascade contact deletions to the stored tables and audit the removed rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, when

from rollbook.errors import ValidationError
from rollbook.operators.changes import is_delete, latest_changes
from rollbook.operators.skew import find_hot_keys, salted_join
from rollbook.schemas import CONTACT_ID_COLUMNS, TABLE_SCHEMAS
from rollbook.sources.snapshot import Snapshot
from rollbook.sources.tables import TableSource, Tables
from rollbook.workspace import run_concurrently, materialize, new_scratch_path


def erase_contacts(tables: Tables, changes: DataFrame, output: Snapshot) -> DataFrame:
    """Write the four personal data tables, excluding contacts whose latest change is a delete.

    ``tables`` may be read from ``output``. Returns one audit row per erased id, with counts of its
    deleted rows and orphaned activities. The data is not permanently deleted until each table's
    ``superseded_folders`` have been removed.
    """
    deletes = latest_changes(changes, "contact_id").where(is_delete())
    erased_ids = materialize(deletes.select("contact_id"))

    def erase_from_table(table_name: str) -> None:
        join_key = CONTACT_ID_COLUMNS[table_name]
        output_table = output.table(table_name)
        ids = erased_ids.toDF(join_key)
        hot_keys = find_hot_keys(tables[table_name], join_key)
        retained = salted_join(
            tables[table_name], ids, join_key, "left_anti", hot=hot_keys
        )
        output_table.replace(retained.select(TABLE_SCHEMAS[table_name].names))
        if not salted_join(
            output_table.read(), ids, join_key, "left_semi", hot=hot_keys
        ).isEmpty():
            raise ValidationError(f"an erased contact remains in {table_name}")

    run_concurrently(tables.spark, erase_from_table, CONTACT_ID_COLUMNS)
    return _build_erasure_audit(
        tables, erased_ids, output.table("activity_contact").read()
    )


def contact_erasure(spark: SparkSession, data: TableSource) -> DataFrame:
    """Apply the contact feed's deletes to scratch copies and return the erasure audit."""
    tables = Tables.of(spark, data)
    scratch_snapshot = Snapshot(spark, new_scratch_path(spark, "cleaned"))
    return erase_contacts(tables, tables["contact_change"], scratch_snapshot)


def _build_erasure_audit(
    before: Tables, erased_ids: DataFrame, remaining_links: DataFrame
) -> DataFrame:
    def count_rows_per_contact(table_name: str) -> DataFrame:
        contact_id = col(CONTACT_ID_COLUMNS[table_name]).alias("contact_id")
        return (
            before[table_name]
            .groupBy(contact_id)
            .agg(count("*").alias(f"{table_name}_rows"))
        )

    deleted_links = before.join_by_contact(before.links(), erased_ids, "left_semi")
    still_linked = remaining_links.select(
        "activity_id", lit(True).alias("linked")
    ).distinct()
    orphaned_id = when(col("linked").isNull(), col("activity_id"))
    link_counts = (
        before.join_by_activity(deleted_links, still_linked, "left")
        .groupBy("contact_id")
        .agg(
            count("*").alias("link_rows"),
            count_distinct(orphaned_id).alias("orphaned_activities"),
        )
    )
    counts = [
        count_rows_per_contact("contact"),
        count_rows_per_contact("email"),
        count_rows_per_contact("address"),
        link_counts,
    ]
    audit = reduce(
        lambda acc, df: acc.join(df, "contact_id", "left"), counts, erased_ids
    )
    return audit.fillna(0)
