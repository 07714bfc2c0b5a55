"""Forecast daily activity volume for staff planning and refresh sizing."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    explode,
    greatest,
    last_day,
    lit,
    month,
    percentile,
    sequence,
    trunc,
    try_divide,
    weekday,
    when,
)

from rollbook.defaults import REPORTED_TYPES
from rollbook.functions.dates import day_literal, build_date_spine
from rollbook.operators.selection import count_per_day, filter_reported
from rollbook.periods import Period
from rollbook.sources.tables import TableSource, Tables
from rollbook.workspace import materialize

# Pseudo-count added to observed and expected totals to shrink weekday and month factors toward 1.
_SHRINKAGE = 10


def volume_forecast(
    spark: SparkSession,
    data: TableSource,
    start: str = "20250101",
    end: str = "20250331",
    types: Sequence[int] = REPORTED_TYPES,
    half_life_days: float = 730,
) -> DataFrame:
    """Return the ``forecast`` and ``actual`` count for each activity type and day in the period.

    The forecast is the type's linear trend times weekday and month-of-year seasonal factors. It is
    fitted on days before the period, from every month with any activity. Weights halve every
    ``half_life_days``, so decades-old placeholder dates do not distort the fit. Spikes are capped
    first. All windows run over daily totals, so their size is bounded by the date range.
    """
    period = Period.parse(start, end)
    activities = filter_reported(
        Tables.of(spark, data).activities, Period(date.min, period.last), types
    )
    counts = materialize(count_per_day(activities, "activity_type_id"))
    day = col("activity_day")
    actual = col("actual")
    forecast = col("forecast")
    month_days = explode(sequence(trunc(day, "month"), last_day(day)))
    daily_series = (
        build_date_spine(spark, period, "activity_day")
        .union(counts.select(month_days))
        .distinct()
        .withColumn("activity_type_id", explode(lit(list(types))))
        .join(counts, ["activity_day", "activity_type_id"], "left")
        .withColumn("actual", coalesce("activities", lit(0)))
    )

    type_window = Window.partitionBy("activity_type_id")
    day_offset = datediff(day, day_literal(period.first)).cast("double")
    type_has_started = day >= F.min(when(actual > 0, day)).over(type_window)
    observed = col("seen")
    outlier_cap = percentile("seen", 0.99).over(type_window) + 1
    return (
        daily_series.withColumn(
            "seen", when((day_offset < 0) & type_has_started, actual)
        )
        .withColumn(
            "seen", when(observed > outlier_cap, outlier_cap).otherwise(observed)
        )
        .withColumn(
            "weight",
            when(observed.isNotNull(), F.pow(2.0, day_offset / half_life_days)),
        )
        .withColumn("forecast", greatest(_linear_trend(day_offset), lit(0.0)))
        .withColumn(
            "forecast", forecast * _seasonal_factor("activity_type_id", weekday(day))
        )
        .withColumn("forecast", forecast * _seasonal_factor(month(day)))
        .where(day.between(day_literal(period.first), day_literal(period.last)))
        .select("activity_type_id", "activity_day", "actual", "forecast")
    )


def _linear_trend(time: Column) -> Column:
    """Fit a weighted least-squares line to each type's history and evaluate it at ``time``."""

    def weighted_mean(value: Column) -> Column:
        type_window = Window.partitionBy("activity_type_id")
        weight = col("weight")
        return try_divide(
            F.sum(weight * value).over(type_window), F.sum(weight).over(type_window)
        )

    observed = col("seen")
    # Add 1 to the variance so that the slope is zero when there is only one day of history.
    variance = (
        weighted_mean(time * time) - weighted_mean(time) * weighted_mean(time) + 1
    )
    slope = (
        weighted_mean(time * observed) - weighted_mean(time) * weighted_mean(observed)
    ) / variance
    return weighted_mean(observed) + slope * (time - weighted_mean(time))


def _seasonal_factor(*partition_cols: Column | str) -> Column:
    """Return the smoothed, weighted ratio of past counts to the current forecast in each group."""
    observed, expected = (
        F.sum(col("weight") * col(name)).over(Window.partitionBy(*partition_cols))
        for name in ("seen", "forecast")
    )
    return coalesce((observed + _SHRINKAGE) / (expected + _SHRINKAGE), lit(1.0))
