"""Join activities to their participants and contact details.

The link table is by far the largest, so contact attributes are joined to contacts first.
The links are then shuffled only once by activity and once by contact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, sort_array

from rollbook.functions.text import postal_area
from rollbook.operators.selection import filter_by_period, live
from rollbook.operators.skew import NO_HOT_KEYS, HotKeys, grid_join
from rollbook.schemas import TARGET
from rollbook.sources.tables import Tables
from rollbook.workspace import materialize_with_metrics

_MAX_SMALL_ACTIVITY_PARTICIPANTS = 4


def get_activity_links(tables: Tables, activities: DataFrame, *roles: int) -> DataFrame:
    """Join activities to their links in the given roles.

    Duplicate links and links to nonexistent contacts are preserved.
    """
    return tables.join_by_activity(tables.links(*roles), activities)


def drop_orphan_links(tables: Tables, links: DataFrame) -> DataFrame:
    """Drop links that reference a nonexistent contact."""
    # Ids are unique, so an inner join is safe. Spark would push a semi join below the join that filters the links.
    matched_links = tables.join_by_contact(links, tables.contacts.select("contact_id"))
    return matched_links.select(links.columns)


def participants(tables: Tables, activities: DataFrame, *roles: int) -> DataFrame:
    """Return one row per activity, role and existing contact, with the activity's columns."""
    return drop_orphan_links(
        tables, get_activity_links(tables, activities, *roles)
    ).distinct()


def touches(tables: Tables, *columns: str, only: Column | None = None) -> DataFrame:
    """Return one row per existing target contact of each live activity that has a date.

    Includes ``activity_id``, ``contact_id``, ``activity_date_time`` and the given activity columns.
    ``only`` is an optional additional filter on the activities.
    """
    activities = filter_by_period(live(tables.activities))
    filtered_df = activities if only is None else activities.where(only)
    projected_df = filtered_df.select("activity_id", "activity_date_time", *columns)
    return participants(tables, projected_df, TARGET).drop("record_type_id")


def find_high_fanout_activities(role_participants: DataFrame) -> DataFrame | None:
    """Return the ids of activities above the participant threshold for one role, or None.

    Joining this role to another yields only a few rows per link, except for these activities.
    """
    counts = (
        role_participants.groupBy("activity_id")
        .count()
        .where(col("count") > _MAX_SMALL_ACTIVITY_PARTICIPANTS)
    )
    high_fanout_ids, metrics = materialize_with_metrics(
        counts.select("activity_id"), activities=count("*")
    )
    return high_fanout_ids if metrics["activities"] else None


def filter_primary(df: DataFrame) -> DataFrame:
    """Return the primary ``email`` or ``address`` rows with a non-null contact id."""
    has_contact_id = col("contact_id").isNotNull()
    return df.where((col("is_primary") == 1) & has_contact_id).drop("is_primary")


def get_contact_details(tables: Tables, *table_names: str) -> tuple[DataFrame, HotKeys]:
    """Left-join contacts to their primary rows in the given tables (``email``, ``address``).

    Contacts with no primary row get nulls, and those with several get multiple rows. Also returns
    the hot contact ids that the next join must salt.
    """
    details, hot_keys = tables.contacts, NO_HOT_KEYS
    for name in table_names:
        primary_df = filter_primary(tables[name])
        table_hot_keys = tables.hot_owners(name)
        details = grid_join(
            details,
            primary_df,
            "contact_id",
            "left",
            hot_left=hot_keys,
            hot_right=table_hot_keys,
        )
        hot_keys |= table_hot_keys
    return details, hot_keys


def contact_rows(tables: Tables, links: DataFrame, *table_names: str) -> DataFrame:
    """Join links to all matching rows from ``get_contact_details``, dropping orphan links."""
    details, hot_keys = get_contact_details(tables, *table_names)
    return grid_join(
        links,
        details,
        "contact_id",
        hot_left=tables.hot("contact_id"),
        hot_right=hot_keys,
    )


def get_distinct_emails(tables: Tables) -> DataFrame:
    """Collect each contact id's distinct non-null primary emails into a sorted ``emails`` array."""
    emails = sort_array(collect_set("email")).alias("emails")
    return filter_primary(tables["email"]).groupBy("contact_id").agg(emails)


def with_preferred_email(
    tables: Tables, contacts: DataFrame, output_column: str
) -> DataFrame:
    """Add each contact's first non-empty primary email in sort order, or null if there is none."""
    non_empty_emails = filter_primary(tables["email"]).where(col("email") != "")
    preferred_emails = non_empty_emails.groupBy("contact_id").agg(
        F.min("email").alias(output_column)
    )
    return contacts.join(preferred_emails, "contact_id", "left")


def get_postal_areas(tables: Tables) -> DataFrame:
    """Return the distinct pairs of contact id and postal ``area`` from primary addresses."""
    contact_areas = filter_primary(tables["address"]).select(
        "contact_id", postal_area("postal_code").alias("area")
    )
    return contact_areas.where(col("area").isNotNull()).distinct()
