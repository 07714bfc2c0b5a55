"""The activity report: one row per activity, with participant lists for each role."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from rollbook.defaults import END, REPORTED_TYPES, START
from rollbook.functions.lists import (
    SEPARATOR,
    format_distinct_list,
    item_count_exceeding,
)
from rollbook.operators.participants import (
    get_distinct_emails,
    get_activity_links,
    filter_primary,
)
from rollbook.operators.pruning import load_period, prune_to_activities
from rollbook.operators.ranking import top_per_group
from rollbook.operators.selection import filter_reported
from rollbook.operators.spellings import canonical_column_name, with_canonical_spelling
from rollbook.periods import Period
from rollbook.schemas import ASSIGNEE, REPORT_SCHEMA, ROLES, SOURCE, TARGET
from rollbook.sources.tables import LISTED_TABLES, TableSource, ReadScope, Tables

# Maps each list column in the report to its role and the input column it aggregates.
LISTS = {
    "assignee_name": (ASSIGNEE, "sort_name"),
    "target_name": (TARGET, "sort_name"),
    "source_id": (SOURCE, "contact_id"),
    "assignee_id": (ASSIGNEE, "contact_id"),
    "target_id": (TARGET, "contact_id"),
    "source_email": (SOURCE, "email"),
    "target_email": (TARGET, "email"),
}


def activity_report(
    spark: SparkSession,
    data: TableSource,
    start: str = START,
    end: str = END,
    types: Sequence[int] = REPORTED_TYPES,
    collation: str | None = None,
) -> DataFrame:
    """Return live activities of the given types and dates, with assignees, targets and sources.

    A list holds the distinct names, ids or primary emails of the existing contacts in one role,
    and is null if there are none. Lists are sorted independently, so they do not align by position;
    ``nested_report`` keeps each contact's values together. Activities without contacts are
    included. Strings are compared exactly unless a Spark ``collation`` is specified.
    """
    return build_period_report(
        Tables.of(spark, data), Period.parse(start, end), types, collation
    )


def nested_report(
    spark: SparkSession, data: TableSource, start: str = START, end: str = END
) -> DataFrame:
    """Return reported activities with an array of participant structs (role, id, name, emails)."""
    tables, activities = load_period(spark, data, start, end, LISTED_TABLES)
    contacts = tables.contacts.join(
        get_distinct_emails(tables), "contact_id", "left"
    ).withColumn("emails", coalesce("emails", array()))
    links = get_activity_links(tables, activities.select("activity_id"), *ROLES)
    participant = struct("record_type_id", "contact_id", "sort_name", "emails")
    participants_by_activity = (
        tables.join_by_contact(links, contacts)
        .groupBy("activity_id")
        .agg(sort_array(collect_set(participant)).alias("participants"))
    )
    return activities.join(participants_by_activity, "activity_id", "left").select(
        "activity_id",
        "activity_type_id",
        "activity_date_time",
        "status_id",
        coalesce("participants", array()).alias("participants"),
    )


def build_period_report(
    tables: Tables,
    period: Period | None = None,
    types: Sequence[int] = REPORTED_TYPES,
    collation: str | None = None,
) -> DataFrame:
    """Build the report for a period, or all dated activities, from a consistent source snapshot."""
    tables = tables.steady(ReadScope.of_report(LISTED_TABLES, period, types))
    return build_report_rows(
        tables, filter_reported(tables.activities, period, types), collation
    )


def build_report_rows(
    tables: Tables, activities: DataFrame, collation: str | None = None
) -> DataFrame:
    """Build one report row for each of the given activities.

    All roles are aggregated in one pass, so the cost per activity is the sum of the role sizes
    rather than their product. Large text columns are joined last and shuffled at most once.
    """
    role_lists = aggregate_role_lists(
        get_participants(prune_to_activities(tables, activities), activities, collation)
    )
    return activities.join(role_lists, "activity_id", "left").select(
        REPORT_SCHEMA.names
    )


def get_participants(
    tables: Tables, activities: DataFrame, collation: str | None = None
) -> DataFrame:
    """Join the activities' links to existing contacts' names and distinct primary emails."""
    links = get_activity_links(tables, activities.select("activity_id"), *ROLES)
    return tables.join_by_contact(links, get_names_and_emails(tables, collation))


def get_names_and_emails(tables: Tables, collation: str | None = None) -> DataFrame:
    """Return one row per contact and distinct primary email, with a null email if there is none.

    If ``collation`` is set, add canonical spelling columns for the name and email.
    """
    names = with_canonical_spelling(tables.contacts, "sort_name", collation)
    emails = with_canonical_spelling(
        filter_primary(tables["email"]), "email", collation
    )
    return names.join(emails.distinct(), "contact_id", "left")


def aggregate_role_lists(participants: DataFrame) -> DataFrame:
    """Aggregate the output of ``get_participants`` into seven list columns per activity.

    Values are deduplicated before the shuffle, so a task holds little more than its output row.
    """

    def get_value_columns(column: str) -> list[str]:
        return [
            name
            for name in (column, canonical_column_name(column))
            if name in participants.columns
        ]

    def collect_role_values(role: int) -> Column:
        role_columns = [
            column for list_role, column in LISTS.values() if list_role == role
        ]
        values = struct(
            *[name for column in role_columns for name in get_value_columns(column)]
        )
        return collect_set(when(col("record_type_id") == role, values)).alias(
            f"role_{role}"
        )

    def build_list_column(name: str) -> Column:
        role, column = LISTS[name]
        values, *canonical_values = (
            col(f"role_{role}.{field}") for field in get_value_columns(column)
        )
        return format_distinct_list(values, SEPARATOR, *canonical_values).alias(name)

    values_by_role = participants.groupBy("activity_id").agg(
        *map(collect_role_values, ROLES)
    )
    return values_by_role.select("activity_id", *map(build_list_column, LISTS))


def list_items(participants: DataFrame, *keys: str) -> DataFrame:
    """Return the lists in long format, for jobs that only need their sizes or prefixes.

    There is one row per key, ``list_name`` and distinct ``item``. Sorting by ``number`` (null in
    text lists) and then by ``item`` reproduces the report order.
    """
    entries = [
        struct(
            lit(name).alias("list_name"),
            (list_item_value(name) if is_id_list(name) else lit(None))
            .cast("long")
            .alias("number"),
            list_item_value(name).cast("string").alias("item"),
        )
        for name in LISTS
    ]
    items = participants.select(*keys, inline(array(*entries)))
    return items.where(col("item").isNotNull()).distinct()


def collect_leading_items(
    items: DataFrame, keys: Sequence[str], limit_bytes: int
) -> DataFrame:
    """Collect a sorted ``items`` array per list, keeping any that could start within the limit."""
    top_items = top_per_group(
        items, keys, ["number", "item"], item_count_exceeding(limit_bytes)
    )
    sorted_items = sort_array(collect_list(struct("rank_no", "item")))
    return top_items.groupBy(*keys).agg(sorted_items["item"].alias("items"))


def list_item_value(list_name: str) -> Column:
    """Return a ``get_participants`` row's value for the list, or null if its role differs."""
    role, column = LISTS[list_name]
    return when(col("record_type_id") == role, col(column))


def is_id_list(list_name: str) -> bool:
    return LISTS[list_name][1] == "contact_id"
