"""Row count checks for the report: smoke checks, exclusion reasons and volume anomalies."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    percentile,
    struct,
    weekday,
    when,
)

from rollbook.defaults import END, PROBE_DAY, REPORTED_TYPES, START
from rollbook.errors import ValidationError
from rollbook.functions.dates import day_literal, build_date_spine
from rollbook.operators.pruning import load_reported_activities
from rollbook.operators.selection import is_within, count_per_day
from rollbook.periods import Period
from rollbook.sources.tables import TableSource, Tables

SMOKE_CHECK_PERIODS = (
    (PROBE_DAY, PROBE_DAY),
    ("20230601", "20230601"),
    (START, END),
    ("20190101", "20191231"),
)


def require_report_rows(
    spark: SparkSession, data: TableSource, start: str = PROBE_DAY, end: str = PROBE_DAY
) -> None:
    """Raise if the report is empty for the date range. The scan stops at the first matching row."""
    period = Period.parse(start, end)
    if load_reported_activities(Tables.of(spark, data), period).isEmpty():
        raise ValidationError(f"the report has no rows for {period}")


def source_smoke_check(
    spark: SparkSession,
    data: TableSource,
    probes: Sequence[tuple[str, str]] = SMOKE_CHECK_PERIODS,
) -> DataFrame:
    """Count report rows for each date range in a single scan. An empty range fails the check."""

    def summarize_period(period: Period) -> Column:
        return struct(
            day_literal(period.first).alias("start_day"),
            day_literal(period.last).alias("end_day"),
            count_if(is_within(period)).alias("report_rows"),
        )

    periods = [Period.parse(*date_range) for date_range in probes]
    span = Period(
        min(period.first for period in periods), max(period.last for period in periods)
    )
    return (
        load_reported_activities(Tables.of(spark, data), span)
        .agg(array(*map(summarize_period, periods)).alias("probes"))
        .select(inline("probes"))
        .withColumn("passed", col("report_rows") > 0)
    )


def selection_funnel(
    spark: SparkSession,
    data: TableSource,
    start: str = START,
    end: str = END,
    types: Sequence[int] = REPORTED_TYPES,
) -> DataFrame:
    """Count all activities by type and by the first rule that excludes them from the report."""
    rules = {
        "test": col("is_test") == 0,
        "deleted": col("is_deleted") == 0,
        "old_revision": col("is_current_revision") == 1,
        "no_date": col("activity_date_time").isNotNull(),
        "outside_window": is_within(Period.parse(start, end)),
        "other_type": col("activity_type_id").isin(list(types)),
    }
    failures = [
        when(~condition.eqNullSafe(True), reason) for reason, condition in rules.items()
    ]
    reason = coalesce(*failures, lit("selected")).alias("reason")
    grouped = Tables.of(spark, data).activities.groupBy("activity_type_id", reason)
    return grouped.agg(count("*").alias("activities"))


def volume_anomalies(
    spark: SparkSession,
    data: TableSource,
    start: str = "20220201",
    end: str = "20250331",
    weeks: int = 8,
    factor: float = 3,
) -> DataFrame:
    """Flag days on which the report's volume drops or spikes, which a non-empty check misses.

    A day's baseline is the median count for the same weekday over the preceding ``weeks`` weeks.
    The day is low or high if its count differs from the baseline by more than the given factor.
    """
    period = Period.parse(start, end)
    with_lookback = Period(period.first - timedelta(weeks=weeks), period.last)
    daily_counts = count_per_day(
        load_reported_activities(Tables.of(spark, data), with_lookback)
    )
    date_spine = build_date_spine(spark, with_lookback, "activity_day")
    window = Window.partitionBy(weekday("activity_day")).orderBy("activity_day")
    activities = col("activities")
    baseline = col("baseline")
    status = (
        when(baseline == 0, "unknown")
        .when(activities * factor < baseline, "low")
        .when(activities > baseline * factor, "high")
        .otherwise("normal")
    )
    return (
        date_spine.join(daily_counts, "activity_day", "left")
        .fillna(0)
        .withColumn(
            "baseline", percentile(activities, 0.5).over(window.rowsBetween(-weeks, -1))
        )
        .where(col("activity_day") >= day_literal(period.first))
        .withColumn("verdict", status)
    )
