"""Integrity issues in the link, email and address tables that drop, blank or fan out report rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from rollbook.operators.ranking import row_count
from rollbook.operators.selection import is_live, live
from rollbook.sources.tables import TableSource, Tables


def link_integrity(spark: SparkSession, data: TableSource) -> DataFrame:
    """For each role, count duplicate links, orphan links and live activities without that role.

    Unknown roles are included. An activity-contact pair counts in ``sound_pairs`` if both exist.
    """
    tables = Tables.of(spark, data)
    pairs = (
        tables.links().groupBy("record_type_id", "activity_id", "contact_id").count()
    )
    activities = tables.activities.select(
        "activity_id", is_live().eqNullSafe(True).alias("live")
    )
    contacts = tables.contacts.select("contact_id", lit(True).alias("known"))
    with_activity = tables.join_by_activity(pairs, activities, "left")
    joined = tables.join_by_contact(with_activity, contacts, "left")
    has_activity = col("live").isNotNull()
    has_contact = col("known").isNotNull()
    live_with_role = count_distinct(when(has_contact & col("live"), col("activity_id")))

    def count_links_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    per_role = joined.groupBy("record_type_id").agg(
        F.sum("count").alias("links"),
        F.sum(col("count") - 1).alias("repeated_links"),
        count_links_where(~has_activity).alias("missing_activity"),
        count_links_where(~has_contact).alias("missing_contact"),
        count_if(has_activity & has_contact).alias("sound_pairs"),
        live_with_role.alias("served"),
    )
    live_count = row_count(live(tables.activities)).scalar()
    return per_role.withColumn("live_without_role", live_count - col("served")).drop(
        "served"
    )


def primary_conflicts(spark: SparkSession, data: TableSource) -> DataFrame:
    """Find contacts whose emails or addresses lack a unique primary; count affected activities."""
    tables = Tables.of(spark, data)

    def count_per_contact(table_name: str) -> DataFrame:
        return (
            tables[table_name]
            .groupBy("contact_id", lit(table_name).alias("kind"))
            .agg(
                count("*").alias("all_rows"),
                count_if(col("is_primary") == 1).alias("primary_rows"),
            )
        )

    conflicts = (
        count_per_contact("email")
        .union(count_per_contact("address"))
        .where(col("primary_rows") != 1)
        .join(tables.contacts, "contact_id", "left_semi")
    )
    affected_counts = (
        tables.join_by_contact(
            tables.links(), conflicts.select("contact_id"), "left_semi"
        )
        .groupBy("contact_id")
        .agg(count_distinct("activity_id").alias("affected"))
    )
    problem = when(col("primary_rows") == 0, "no_primary").otherwise(
        "several_primaries"
    )
    return conflicts.join(affected_counts, "contact_id", "left").select(
        "contact_id",
        "kind",
        problem.alias("problem"),
        "all_rows",
        "primary_rows",
        coalesce("affected", lit(0)).alias("affected_activities"),
    )
