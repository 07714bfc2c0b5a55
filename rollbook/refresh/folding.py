"""Merge each cluster of duplicate contacts into one record, and show how the report changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    min_by,
    struct,
    trim,
    when,
)

from rollbook.audits.duplicates import link_contacts_by_identifier
from rollbook.errors import ValidationError
from rollbook.operators.forests import components
from rollbook.operators.selection import filter_reported
from rollbook.operators.skew import salted_join
from rollbook.plans.report import LISTS, get_participants, aggregate_role_lists
from rollbook.schemas import LONG, CONTACT_ID_COLUMNS, ROLES, TABLE_SCHEMAS, layout
from rollbook.sources.snapshot import Snapshot
from rollbook.sources.stored import StoredTable
from rollbook.sources.tables import TableSource, Tables
from rollbook.workspace import run_concurrently, materialize, new_scratch_path

SURVIVOR_MAP_SCHEMA = layout(removed_id=LONG, survivor_id=LONG)


def get_survivor_map_table(snapshot: Snapshot) -> StoredTable:
    """Return the table that maps each contact id removed by a merge to its survivor id."""
    return StoredTable(
        snapshot.spark, f"{snapshot.path}/contact_survivor", SURVIVOR_MAP_SCHEMA
    )


def merge_contacts(tables: Tables, output: Snapshot) -> DataFrame:
    """Write the four personal data tables with each duplicate cluster merged into its smallest id.

    The survivor gets the first non-blank name and all links, emails and addresses. The first
    member with a primary email keeps it as primary and the others' are demoted; the same applies
    to addresses. ``output`` must not be the source of ``tables``, so that reruns are idempotent.

    Returns the role lists that the merge changed, for reported activities of any date.
    """
    edges = link_contacts_by_identifier(tables).select("contact_id", "first_id")
    members = components(edges).toDF("contact_id", "survivor_id")
    duplicates = members.where(col("contact_id") != col("survivor_id"))
    merged_tables = {
        "contact": _merge_contact_records(tables, members, duplicates),
        "activity_contact": _reassign_links(tables, members),
        "email": _reassign_contact_details(tables, members, "email", "email"),
        "address": _reassign_contact_details(
            tables, members, "address", "street_address"
        ),
    }

    def write_and_validate(table_name: str) -> None:
        join_key = CONTACT_ID_COLUMNS[table_name]
        output_table = output.table(table_name)
        output_table.replace(
            merged_tables[table_name].select(TABLE_SCHEMAS[table_name].names)
        )
        unmerged = salted_join(
            output_table.read(),
            duplicates.toDF(join_key, "survivor_id"),
            join_key,
            "left_semi",
        )
        if not unmerged.isEmpty():
            raise ValidationError(f"a removed contact remains in {table_name}")

    run_concurrently(tables.spark, write_and_validate, merged_tables)
    get_survivor_map_table(output).replace(duplicates.toDF(*SURVIVOR_MAP_SCHEMA.names))
    after = tables.replacing(
        **{name: output.table(name).read() for name in merged_tables}
    )
    return _get_changed_lists(tables, after, members)


def contact_merge(spark: SparkSession, data: TableSource) -> DataFrame:
    """Merge all duplicate contacts in scratch copies and return the changed role lists."""
    return merge_contacts(
        Tables.of(spark, data), Snapshot(spark, new_scratch_path(spark, "merged"))
    )


def _is_not_blank(column: str) -> Column:
    return trim(column) != ""


def _merge_contact_records(
    tables: Tables, members: DataFrame, duplicates: DataFrame
) -> DataFrame:
    survivor_names = (
        tables.contacts.where(_is_not_blank("sort_name"))
        .join(members, "contact_id")
        .groupBy(col("survivor_id").alias("id"))
        .agg(min_by("sort_name", "contact_id").alias("first_name"))
    )
    deduplicated = tables.contacts.join(duplicates, "contact_id", "left_anti").toDF(
        *TABLE_SCHEMAS["contact"].names
    )
    with_names = deduplicated.join(survivor_names, "id", "left")
    return with_names.withColumn("sort_name", coalesce("first_name", "sort_name"))


def _reassign_links(tables: Tables, members: DataFrame) -> DataFrame:
    """Reassign links to survivors and deduplicate them. Other contacts keep any duplicate links."""
    links = tables.join_by_contact(tables.links(), members, "left")
    reassigned = links.dropna(subset="survivor_id").withColumn(
        "contact_id", col("survivor_id")
    )
    return links.where(col("survivor_id").isNull()).union(reassigned.distinct())


def _reassign_contact_details(
    tables: Tables, members: DataFrame, table_name: str, value_column: str
) -> DataFrame:
    is_primary = col("is_primary") == 1
    hot_keys = tables.hot_owners(table_name)
    valid_primaries = tables[table_name].where(is_primary & _is_not_blank(value_column))
    primary_owners = (
        salted_join(valid_primaries, members, "contact_id", hot=hot_keys)
        .groupBy("survivor_id")
        .agg(F.min("contact_id").alias("keeper_id"))
    )
    members_with_owner = salted_join(members, primary_owners, "survivor_id", "left")
    should_demote = is_primary & (col("contact_id") != col("keeper_id"))
    return salted_join(
        tables[table_name], members_with_owner, "contact_id", "left", hot=hot_keys
    ).withColumns(
        {
            "is_primary": when(should_demote, 0).otherwise(col("is_primary")),
            "contact_id": coalesce("survivor_id", "contact_id"),
        }
    )


def _get_changed_lists(before: Tables, after: Tables, members: DataFrame) -> DataFrame:
    """Diff the role lists, building them only for activities linked to a cluster member."""
    links = before.join_by_contact(
        before.links(*ROLES), members.select("contact_id"), "left_semi"
    )
    reported_ids = filter_reported(before.activities).select("activity_id")
    affected_ids = materialize(
        reported_ids.join(links.select("activity_id").distinct(), "activity_id")
    )
    old, new = (
        aggregate_role_lists(get_participants(tables, affected_ids))
        for tables in (before, after)
    )
    comparisons = [
        struct(
            lit(name).alias("list_name"),
            col(f"old.{name}").alias("list_before"),
            col(f"new.{name}").alias("list_after"),
        )
        for name in LISTS
    ]
    joined = old.alias("old").join(new.alias("new"), "activity_id")
    role_lists = joined.select("activity_id", inline(array(*comparisons)))
    return role_lists.where(~col("list_before").eqNullSafe(col("list_after")))
