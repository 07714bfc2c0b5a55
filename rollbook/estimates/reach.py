"""Approximate distinct counts of contacts reached, using mergeable HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    date_add,
    explode,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    sequence,
)
from pyspark.sql.types import BinaryType

from rollbook.functions.dates import day_literal, day_of, build_date_spine, month_of
from rollbook.operators.participants import drop_orphan_links, get_activity_links
from rollbook.operators.selection import filter_by_period, live
from rollbook.periods import Period
from rollbook.schemas import DAY, TARGET, layout
from rollbook.sources.stored import StoredTable
from rollbook.sources.tables import TableSource, Tables
from rollbook.workspace import new_scratch_path

DAILY_REACH_SCHEMA = layout(activity_day=DAY, people=BinaryType())

# 2^14 registers: at most 16 kB per sketch, and a standard error of 0.8%.
_HLL_PRECISION = 14


def approx_reach(spark: SparkSession, data: TableSource) -> DataFrame:
    """Estimate distinct contacts reached by month and activity type, with subtotals and a total.

    ``rolled_up`` is the grouping ID: 2 if the month is rolled up, plus 1 if the type is.
    ``activities`` is the exact count of activities that reached at least one contact; ``reach`` is
    an estimate.
    """
    tables = Tables.of(spark, data)
    group_cols = ["month_start", "activity_type_id"]
    target_links = _get_target_links(
        tables, month_of().alias("month_start"), col("activity_type_id")
    )
    sketches = target_links.groupBy(group_cols).agg(
        hll_sketch_agg("contact_id", _HLL_PRECISION).alias("people")
    )
    # Aggregate separately: combined with a distinct count, Spark would build a sketch per activity.
    counts = target_links.groupBy(group_cols).agg(
        count_distinct("activity_id").alias("activities")
    )
    return (
        sketches.unionByName(counts, allowMissingColumns=True)
        .cube(group_cols)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("activities").alias("activities"),
            hll_sketch_estimate(hll_union_agg("people")).alias("reach"),
        )
        .select("rolled_up", *group_cols, "activities", "reach")
    )


def approx_rolling_reach(
    spark: SparkSession,
    data: TableSource,
    start: str = "20220101",
    end: str = "20250331",
    days: int = 90,
    path: str | None = None,
) -> DataFrame:
    """Write daily sketches (to a scratch path by default) and estimate each day's rolling reach."""
    period = Period.parse(start, end)
    sketch_table = StoredTable(
        spark, path or new_scratch_path(spark, "daily-reach"), DAILY_REACH_SCHEMA
    )
    sketch_table.replace(daily_reach(Tables.of(spark, data)))
    return rolling_reach(sketch_table.read(), period, days)


def daily_reach(tables: Tables) -> DataFrame:
    """Build one bounded-size HLL sketch of the contacts reached on each day."""
    by_day = _get_target_links(tables, day_of().alias("activity_day")).groupBy(
        "activity_day"
    )
    return by_day.agg(hll_sketch_agg("contact_id", _HLL_PRECISION).alias("people"))


def rolling_reach(daily_sketches: DataFrame, period: Period, days: int) -> DataFrame:
    """Estimate reach over the trailing window of ``days`` days ending on each day of the period."""
    end_days = sequence("activity_day", date_add("activity_day", days - 1))
    reach_by_window = (
        daily_sketches.select(explode(end_days).alias("end_day"), "people")
        .where(
            col("end_day").between(day_literal(period.first), day_literal(period.last))
        )
        .groupBy("end_day")
        .agg(hll_sketch_estimate(hll_union_agg("people")).alias("reach"))
    )
    return (
        build_date_spine(daily_sketches.sparkSession, period, "end_day")
        .join(reach_by_window, "end_day", "left")
        .fillna(0)
    )


def _get_target_links(tables: Tables, *activity_cols: Column) -> DataFrame:
    """Return target links to existing contacts. Duplicates are kept, since sketches ignore them."""
    activities = filter_by_period(live(tables.activities)).select(
        "activity_id", *activity_cols
    )
    return drop_orphan_links(tables, get_activity_links(tables, activities, TARGET))
