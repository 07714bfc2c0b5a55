"""Duplicate detection for activities and contacts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit, size

from rollbook.functions.lists import set_digest
from rollbook.functions.text import match_key
from rollbook.operators.forests import components
from rollbook.operators.participants import (
    get_postal_areas,
    drop_orphan_links,
    filter_primary,
)
from rollbook.operators.selection import filter_by_period, live
from rollbook.operators.similarity import find_pairs_within_two_edits
from rollbook.operators.skew import with_group_totals
from rollbook.schemas import TARGET
from rollbook.sources.tables import TableSource, Tables
from rollbook.workspace import materialize

# An email shared by more than this many contacts is treated as a placeholder.
MAX_CONTACTS_PER_EMAIL = 10


def double_entries(spark: SparkSession, data: TableSource) -> DataFrame:
    """Find duplicate live activities with the same type, time, subject and set of targets.

    Subjects are trimmed and compared case-insensitively. Sets of targets are compared by digest.
    """
    tables = Tables.of(spark, data)
    activities = filter_by_period(live(tables.activities)).where(
        col("activity_type_id").isNotNull()
    )
    target_sets = (
        drop_orphan_links(tables, tables.links(TARGET))
        .distinct()
        .groupBy("activity_id")
        .agg(set_digest("contact_id").alias("targets"))
    )
    key_cols = ["activity_type_id", "activity_date_time", "subject", "targets"]
    normalized = activities.withColumn(
        "subject", coalesce(match_key("subject"), lit(""))
    )
    grouped = with_group_totals(
        materialize(
            normalized.join(target_sets, "activity_id").select("activity_id", *key_cols)
        ),
        key_cols,
        F.min("activity_id").alias("first_id"),
        count("*").alias("group_size"),
    )
    return grouped.where(col("group_size") > 1).select(
        "activity_id", "first_id", "group_size"
    )


def similar_contacts(spark: SparkSession, data: TableSource) -> DataFrame:
    """Find contact pairs in the same postal area whose names are within edit distance 2.

    Names are trimmed and compared case-insensitively. The smaller id comes first.
    """
    tables = Tables.of(spark, data)
    names = tables.contacts.select(
        "contact_id", match_key("sort_name").alias("name")
    ).dropna()
    names_with_area = tables.join_by_owner(get_postal_areas(tables), names, "address")
    pairs = find_pairs_within_two_edits(
        names_with_area.select("contact_id", "area", "name")
    )
    return pairs.withColumnRenamed("id", "contact_id")


def duplicate_contact_clusters(spark: SparkSession, data: TableSource) -> DataFrame:
    """Cluster all contacts into connected components based on shared identifiers.

    A cluster's id is its smallest contact id. See ``link_contacts_by_identifier`` for match rules.
    """
    tables = Tables.of(spark, data)
    edges = link_contacts_by_identifier(tables).select("contact_id", "first_id")
    clusters = components(edges).toDF("contact_id", "cluster_id")
    with_sizes = with_group_totals(
        clusters, "cluster_id", count("*").alias("cluster_size")
    )
    return tables.contacts.join(with_sizes, "contact_id", "left").select(
        "contact_id",
        coalesce("cluster_id", "contact_id").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def link_contacts_by_identifier(tables: Tables) -> DataFrame:
    """Link each contact to the smallest contact id (``first_id``) with the same identifier.

    An identifier is a non-placeholder email, or a name together with a primary street address and
    postal code. One edge per contact connects a group without generating all its pairs.
    """
    emails = (
        tables["email"].select("contact_id", match_key("email").alias("email")).dropna()
    )
    addresses = filter_primary(tables["address"]).select(
        "contact_id",
        match_key("street_address").alias("street"),
        match_key("postal_code").alias("postal_code"),
    )
    names = tables.contacts.select("contact_id", match_key("sort_name").alias("name"))
    by_email = tables.join_by_owner(emails, names.select("contact_id"), "email")
    by_address = tables.join_by_owner(addresses.dropna(), names.dropna(), "address")
    identifiers = by_email.select(
        "contact_id", array("email").alias("identifier")
    ).union(by_address.select("contact_id", array("name", "street", "postal_code")))
    grouped = with_group_totals(
        materialize(identifiers.distinct()),
        "identifier",
        F.min("contact_id").alias("first_id"),
        count("*").alias("holders"),
    )
    is_email = size("identifier") == 1
    is_placeholder = is_email & (col("holders") > MAX_CONTACTS_PER_EMAIL)
    edges = grouped.where(~is_placeholder & (col("contact_id") != col("first_id")))
    return edges.select("contact_id", "first_id", is_email.alias("by_email"))
