"""Activity filters. Each compares raw columns with literals to allow predicate pushdown."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if

from rollbook.defaults import REPORTED_TYPES
from rollbook.functions.dates import day_literal, day_of, time_literal
from rollbook.periods import Period
from rollbook.sources.tables import DAY_COLUMN


def is_live() -> Column:
    """Match current revisions that are neither tests nor deleted. Null flags do not match."""
    return (
        (col("is_test") == 0)
        & (col("is_deleted") == 0)
        & (col("is_current_revision") == 1)
    )


def is_within(period: Period) -> Column:
    """Match timestamps from the start of the period through the end of its last second."""
    period_end = datetime.combine(period.last, time.max)
    return col("activity_date_time").between(
        time_literal(period.first), time_literal(period_end)
    )


def is_before(day: date) -> Column:
    return col("activity_date_time") < time_literal(day)


def live(activities: DataFrame) -> DataFrame:
    return activities.where(is_live())


def filter_by_period(activities: DataFrame, period: Period | None = None) -> DataFrame:
    """Return the activities within the period, or all dated activities if no period is given."""
    if period is None:
        return activities.where(col("activity_date_time").isNotNull())
    if DAY_COLUMN in activities.columns:
        day_filter = col(DAY_COLUMN).between(
            day_literal(period.first), day_literal(period.last)
        )
        activities = activities.where(day_filter)
    return activities.where(is_within(period))


def filter_by_types(
    activities: DataFrame, type_ids: Sequence[int] = REPORTED_TYPES
) -> DataFrame:
    return activities.where(col("activity_type_id").isin(list(type_ids)))


def filter_reported(
    activities: DataFrame,
    period: Period | None = None,
    type_ids: Sequence[int] = REPORTED_TYPES,
) -> DataFrame:
    """Return the live activities of the given types within the reporting period."""
    return filter_by_types(filter_by_period(live(activities), period), type_ids)


def count_per_day(activities: DataFrame, *keys: str, **conditions: Column) -> DataFrame:
    """Count ``activities`` by ``activity_day`` and ``keys``, with an extra count per condition."""
    return activities.groupBy(day_of().alias("activity_day"), *keys).agg(
        count("*").alias("activities"),
        *[count_if(condition).alias(name) for name, condition in conditions.items()],
    )
