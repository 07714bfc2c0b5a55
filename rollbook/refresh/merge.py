"""Apply the change feeds to stored tables, rewriting only the affected rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from rollbook.defaults import END, START
from rollbook.operators.changes import (
    after_changes,
    is_delete,
    latest_changes,
    latest_of,
    written_rows,
)
from rollbook.operators.pruning import prune_to_activities
from rollbook.operators.selection import filter_reported
from rollbook.operators.shaping import select_downstream_columns
from rollbook.operators.skew import salted_join
from rollbook.periods import Period
from rollbook.plans.report import (
    get_participants,
    build_period_report,
    build_report_rows,
    aggregate_role_lists,
)
from rollbook.schemas import (
    ACTIVITY_ATTRIBUTES,
    DOWNSTREAM_SCHEMA,
    REPORT_SCHEMA,
    ROLES,
    TABLE_SCHEMAS,
)
from rollbook.sources.stored import KeyedTable
from rollbook.sources.tables import TableSource, Tables
from rollbook.workspace import run_concurrently, materialize, new_scratch_path


def merge_change_feed(
    table: KeyedTable, changes: DataFrame, table_name: str = "activity"
) -> None:
    """Idempotently merge a change feed into a stored copy of ``activity`` or ``contact``.

    The copy does not track which change produced each row, so the feed must include the latest
    change for every record it references.
    """
    latest = materialize(latest_changes(changes, f"{table_name}_id"))
    deleted_ids = latest.where(is_delete()).select(col(f"{table_name}_id").alias("id"))
    table.merge(written_rows(latest, table_name), deleted_ids)


def get_report_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, REPORT_SCHEMA, ["activity_id"])


def update_report(tables: Tables, report: KeyedTable, period: Period) -> DataFrame:
    """Incrementally update a stored report from the activity and contact change feeds.

    Only activities that changed, or that are linked to a changed contact, are recomputed, and
    only rows that differ are written. Returns those activities with their ``row_state``:
    added, changed or removed.
    """
    activity_changes, contact_changes = run_concurrently(
        tables.spark,
        lambda name: materialize(latest_of(tables, name)),
        ["activity", "contact"],
    )
    updated_tables = tables.replacing(
        activity=after_changes(tables["activity"], activity_changes, "activity"),
        contact=after_changes(tables["contact"], contact_changes, "contact"),
    )
    affected_links = tables.join_by_contact(
        tables.links(*ROLES), contact_changes.select("contact_id"), "left_semi"
    )
    ids = activity_changes.select("activity_id").union(
        affected_links.select("activity_id")
    )
    affected_ids = materialize(ids.distinct())
    activities = filter_reported(updated_tables.activities, period).join(
        affected_ids, "activity_id", "left_semi"
    )
    before = report.read().join(affected_ids, "activity_id", "left_semi")
    diff = materialize(
        _diff_reports(before, build_report_rows(updated_tables, activities))
    )
    is_removed = col("row_state") == "removed"
    report.merge(diff.where(~is_removed).select("after.*"), diff.where(is_removed))
    return diff.select("activity_id", "row_state")


def activity_merge(spark: SparkSession, data: TableSource) -> DataFrame:
    """Merge the activity feed into a scratch copy of the activity table, and return that copy."""
    tables = Tables.of(spark, data)
    scratch_table = KeyedTable(
        spark, new_scratch_path(spark, "activity"), TABLE_SCHEMAS["activity"], ["id"]
    )
    scratch_table.replace(tables["activity"].select(TABLE_SCHEMAS["activity"].names))
    merge_change_feed(scratch_table, tables["activity_change"])
    return scratch_table.read()


def incremental_report(
    spark: SparkSession, data: TableSource, start: str = START, end: str = END
) -> DataFrame:
    """Store the report, apply both change feeds, and return it with a ``row_state`` column."""
    tables = Tables.of(spark, data)
    period = Period.parse(start, end)
    report = get_report_table(spark, new_scratch_path(spark, "report"))
    report.replace(build_period_report(tables, period))
    row_states = update_report(tables, report, period)
    with_state = (
        report.read()
        .join(row_states, "activity_id", "left")
        .fillna("same", "row_state")
    )
    return with_state.select(*REPORT_SCHEMA.names, "row_state")


def target_delta(
    spark: SparkSession, data: TableSource, start: str = START, end: str = END
) -> DataFrame:
    """Return downstream rows the activity feed would add or remove, with before and after counts.

    The table has no key, so an unchanged activity can produce the same row as a changed one. These
    duplicates must be counted too. Role lists are built only for the changed activities and their
    potential duplicates.
    """
    tables = Tables.of(spark, data)
    period = Period.parse(start, end)
    candidates = materialize(_get_changed_and_matching_activities(tables, period))
    ids = candidates.select("activity_id").distinct()
    role_lists = aggregate_role_lists(
        get_participants(prune_to_activities(tables, ids), ids)
    )
    return (
        select_downstream_columns(
            candidates.join(role_lists, "activity_id", "left"), "before", "after"
        )
        .groupBy(DOWNSTREAM_SCHEMA.names)
        .agg(
            F.sum("before").alias("copies_before"), F.sum("after").alias("copies_after")
        )
        .where(col("copies_before") != col("copies_after"))
    )


def _get_changed_and_matching_activities(tables: Tables, period: Period) -> DataFrame:
    """Return both versions of changed activities, plus unchanged ones of the same time and type."""

    def with_counts(df: DataFrame, before_count: int, after_count: int) -> DataFrame:
        count_columns = lit(before_count).alias("before"), lit(after_count).alias(
            "after"
        )
        return df.select("activity_id", *ACTIVITY_ATTRIBUTES, *count_columns)

    latest = materialize(latest_of(tables, "activity"))
    existing = filter_reported(tables.activities, period)
    upserts = filter_reported(latest.where(~is_delete()), period)
    superseded = existing.join(latest, "activity_id", "left_semi")
    changed = with_counts(superseded, 1, 0).union(with_counts(upserts, 0, 1))
    join_keys = ["activity_date_time", "activity_type_id"]
    matching = salted_join(
        existing, changed.select(join_keys).distinct(), join_keys, "left_semi"
    )
    return changed.union(
        with_counts(matching.join(latest, "activity_id", "left_anti"), 1, 1)
    )


def _diff_reports(before: DataFrame, after: DataFrame) -> DataFrame:
    old = before.select("activity_id", struct(*REPORT_SCHEMA.names).alias("before"))
    new = after.select("activity_id", struct(*REPORT_SCHEMA.names).alias("after"))
    row_state = (
        when(col("before").isNull(), "added")
        .when(col("after").isNull(), "removed")
        .otherwise("changed")
    )
    diff = old.join(new, "activity_id", "full").where(~old.before.eqNullSafe(new.after))
    return diff.select("activity_id", row_state.alias("row_state"), "after")
