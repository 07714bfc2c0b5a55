"""Audits of the downstream table: contract validation, list truncation and list contents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    concat_ws,
    count,
    explode,
    lit,
    octet_length,
    struct,
)

from rollbook.defaults import LIST_LIMIT_BYTES
from rollbook.functions.lists import SEPARATOR, join_list, list_length, split_list
from rollbook.functions.text import truncate_to_bytes
from rollbook.operators.rules import check_rows, require_passed
from rollbook.operators.selection import filter_reported
from rollbook.plans.report import collect_leading_items, list_items, get_participants
from rollbook.sources.tables import TableSource, Tables
from rollbook.workspace import materialize

_DOWNSTREAM_LISTS = [
    "assignee_name_act",
    "target_name_act",
    "source_email_act",
    "target_email_act",
]


def validate_contract(spark: SparkSession, data: TableSource) -> DataFrame:
    """Validate the downstream table's schema, required values and lengths, one row per check."""
    return check_rows(Tables.of(spark, data).as_stored("report_target"))


def enforce_contract(df: DataFrame) -> None:
    """Raise an error listing every failed check if the rows violate the table contract."""
    require_passed(check_rows(df))


def list_truncation(
    spark: SparkSession, data: TableSource, limit_bytes: int = LIST_LIMIT_BYTES
) -> DataFrame:
    """Find report lists the source database would silently truncate, and count the values kept.

    Sizes are summed over the items, so only each list's leading items are concatenated.
    """
    tables = Tables.of(spark, data)
    # An activity's total value size is an upper bound for its lists, which prunes most activities.
    values = concat_ws("", "sort_name", "email", col("contact_id").cast("string"))
    candidates = (
        get_participants(tables, filter_reported(tables.activities))
        .groupBy("activity_id")
        .agg(list_length(octet_length(values)).alias("at_most"))
        .where(col("at_most") > limit_bytes)
    )
    items = materialize(list_items(get_participants(tables, candidates), "activity_id"))
    key_cols = ["activity_id", "list_name"]
    sizes = items.groupBy(key_cols).agg(
        count("*").alias("total_values"),
        list_length(octet_length("item")).alias("total_bytes"),
    )
    return (
        sizes.where(col("total_bytes") > limit_bytes)
        .join(collect_leading_items(items, key_cols, limit_bytes), key_cols)
        .withColumn("kept_values", _count_items_within_limit(col("items"), limit_bytes))
        .withColumn("cut_text", truncate_to_bytes(join_list(col("items")), limit_bytes))
        .drop("items")
    )


def list_unpack(spark: SparkSession, data: TableSource) -> DataFrame:
    """Explode the downstream lists into names and emails, with activity counts and date ranges."""
    return (
        Tables.of(spark, data)["report_target"]
        .unpivot("activity_date_act", _DOWNSTREAM_LISTS, "list_name", "list")
        .withColumn("item", explode(array_distinct(split_list(col("list")))))
        .groupBy("list_name", "item")
        .agg(
            count("*").alias("activities"),
            F.min("activity_date_act").alias("first_date"),
            F.max("activity_date_act").alias("last_date"),
        )
    )


def _count_items_within_limit(items: Column, limit_bytes: int) -> Column:
    def make_state(used_bytes: Column, item_count: Column) -> Column:
        return struct(
            used_bytes.cast("long").alias("used"),
            item_count.cast("long").alias("fitting"),
        )

    def add_item(acc: Column, item: Column) -> Column:
        used_bytes = acc.used + len(SEPARATOR) + octet_length(item)
        return make_state(
            used_bytes, acc.fitting + (used_bytes <= limit_bytes).cast("int")
        )

    return aggregate(items, make_state(lit(-len(SEPARATOR)), lit(0)), add_item).fitting
