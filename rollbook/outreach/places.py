"""Location reports for the targets of reported activities: area coverage and household lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from rollbook.defaults import END, START
from rollbook.functions.lists import distinct_list
from rollbook.functions.text import match_key
from rollbook.operators.participants import (
    get_postal_areas,
    get_activity_links,
    filter_primary,
)
from rollbook.operators.pruning import load_period
from rollbook.operators.skew import NO_HOT_KEYS, grid_join, find_hot_keys
from rollbook.periods import Period
from rollbook.schemas import TARGET
from rollbook.sources.tables import ALL_SOURCE_TABLES, TableSource, ReadScope, Tables
from rollbook.workspace import materialize


def area_coverage(
    spark: SparkSession, data: TableSource, start: str = START, end: str = END
) -> DataFrame:
    """Count the contacts in each postal area and how many of them the reported activities reached.

    A contact counts in every area where they have a primary address, or in the null area if none.
    """
    scope = ReadScope.of_report(ALL_SOURCE_TABLES, Period.parse(start, end))
    tables = Tables.of(spark, data).steady(scope)
    hot_keys = find_hot_keys(tables["address"], "contact_id")
    contact_ids = tables.contacts.select("contact_id")
    contact_areas = grid_join(
        contact_ids,
        get_postal_areas(tables),
        "contact_id",
        "left",
        hot_left=NO_HOT_KEYS,
        hot_right=hot_keys,
    )
    area_links = _join_contact_locations(
        tables,
        _get_target_links(*load_period(spark, tables, start, end)),
        contact_areas,
    )
    reached_contact_id = when(col("activity_id").isNotNull(), col("contact_id"))
    return (
        contact_areas.unionByName(area_links, allowMissingColumns=True)
        .groupBy("area")
        .agg(
            count_if(col("activity_id").isNull()).alias("contacts"),
            count_distinct(reached_contact_id).alias("reached"),
            count_distinct("activity_id").alias("activities"),
        )
        .withColumn("reached_share", col("reached") / col("contacts"))
    )


def household_mailing_list(
    spark: SparkSession, data: TableSource, start: str = START, end: str = END
) -> DataFrame:
    """Return one row per household among the targets of the reported activities.

    Households are keyed by primary street address and postal code, trimmed and case-insensitive.
    """
    tables, activities = load_period(spark, data, start, end)
    household_keys = ["street_key", "postal_key"]
    links = _get_target_links(tables, activities)
    target_contacts = tables.contacts.join(
        links.select("contact_id").distinct(), "contact_id"
    )
    addresses = (
        filter_primary(tables["address"])
        .groupBy(
            "contact_id",
            match_key("street_address").alias("street_key"),
            match_key("postal_code").alias("postal_key"),
        )
        .agg(F.min("city").alias("city"))
        .dropna(subset=household_keys)
    )
    members = materialize(tables.join_by_owner(addresses, target_contacts, "address"))
    member_stats = members.groupBy(household_keys).agg(
        F.min("city").alias("city"),
        count("*").alias("members"),
        distinct_list(col("sort_name")).alias("member_names"),
    )
    household_links = _join_contact_locations(
        tables, links, members.select("contact_id", *household_keys)
    )
    activity_stats = household_links.groupBy(household_keys).agg(
        count_distinct("activity_id").alias("activities"),
        F.max("activity_date_time").alias("last_date"),
    )
    return member_stats.join(activity_stats, household_keys)


def _get_target_links(tables: Tables, activities: DataFrame) -> DataFrame:
    return get_activity_links(
        tables, activities.select("activity_id", "activity_date_time"), TARGET
    )


def _join_contact_locations(
    tables: Tables, links: DataFrame, locations: DataFrame
) -> DataFrame:
    """Join each activity link to all of its contact's locations."""
    return grid_join(
        links,
        locations,
        "contact_id",
        hot_left=tables.hot("contact_id"),
        hot_right=find_hot_keys(tables["address"], "contact_id"),
    )
