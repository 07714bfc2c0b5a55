"""Data profiling: report column lengths and heavy-hitter contacts by share of links."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    inline,
    length,
    percentile_approx,
)

from rollbook.functions.lists import list_length
from rollbook.operators.selection import filter_reported
from rollbook.operators.shaping import literal_rows
from rollbook.plans.report import LISTS, list_items, get_participants
from rollbook.schemas import ROLES, TEXT, layout
from rollbook.sources.tables import TableSource, Tables

_PLAIN_TEXT_COLUMNS = ("subject", "details")
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_width_profile(spark: SparkSession, data: TableSource) -> DataFrame:
    """Profile the lengths of the report's nine text columns over all dates, to size a target table.

    Counts and the maximum are exact; quantiles have a relative rank error of at most 1/10,000.
    List lengths are computed from item lengths to avoid building the lists.
    """
    tables = Tables.of(spark, data)
    activities = filter_reported(tables.activities)
    list_lengths = (
        list_items(get_participants(tables, activities), "activity_id")
        .groupBy("activity_id", col("list_name").alias("column_name"))
        .agg(list_length(length("item")).alias("length"))
        .drop("activity_id")
    )
    text_lengths = activities.select(
        *[length(column).alias(column) for column in _PLAIN_TEXT_COLUMNS]
    )
    quantiles = percentile_approx("length", list(_QUANTILES.values()), 10_000)
    profile = (
        list_lengths.unionByName(
            text_lengths.unpivot([], None, "column_name", "length")
        )
        .groupBy("column_name")
        .agg(
            count("length").alias("filled"),
            count_if(col("length") > 255).alias("over_255"),
            F.max("length").alias("max_length"),
            *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
        )
    )
    columns = literal_rows(
        spark, layout(column_name=TEXT), zip([*LISTS, *_PLAIN_TEXT_COLUMNS])
    )
    return columns.join(profile, "column_name", "left").fillna(
        0, ["filled", "over_255"]
    )


def approx_heavy_contacts(
    spark: SparkSession, data: TableSource, share: float = 0.002
) -> DataFrame:
    """Find contacts, such as shared accounts, that have at least ``share`` of a role's links.

    The result includes every such contact and none with less than half that share. Each task keeps
    a fixed-size frequent-items sketch, so the links themselves are not shuffled.
    """
    # The sketch's error is at most 3.5 * rows / max_items_tracked, set here to a fifth of the share.
    max_items_tracked = math.ceil(3.5 * 5 / share)
    cutoff = 0.75 * share
    top_k = expr(
        f"approx_top_k(contact_id, {math.ceil(2 / share)}, {max_items_tracked})"
    )
    return (
        Tables.of(spark, data)
        .links(*ROLES)
        .groupBy("record_type_id")
        .agg(count("*").alias("role_links"), top_k.alias("top"))
        .select("record_type_id", "role_links", inline("top"))
        .where(col("count") >= cutoff * col("role_links"))
        .select(
            "record_type_id",
            col("item").alias("contact_id"),
            "role_links",
            col("count").alias("estimated_links"),
        )
    )
