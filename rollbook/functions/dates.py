"""Timezone-naive date and timestamp expressions.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert their input using the session time
zone, which shifts timestamps that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_add,
    hour,
    lit,
    make_dt_interval,
    trunc,
    try_make_timestamp_ntz,
    when,
)

from rollbook.periods import Period

# \z rather than $, which would also match before a trailing line feed.
_EIGHT_DIGITS = r"\A[0-9]{8}\z"
# Reject year 0 and second 60 here, because Spark would accept them.
_COMPACT_TIME = r"\A(?!0000)[0-9]{12}[0-5][0-9]\z"
_FORMATTED_TIME = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"
# Position and length of year, month, day, hour, minute and second in YYYYMMDDhhmmss.
_COMPACT_PARTS = ((1, 4), (5, 2), (7, 2), (9, 2), (11, 2), (13, 2))


def day_literal(day: date) -> Column:
    return lit(day.isoformat()).cast("date")


def time_literal(timestamp: date | datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. ``F.lit`` would read a datetime in the system time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def is_eight_digits(text: Column) -> Column:
    return coalesce(text.rlike(_EIGHT_DIGITS), lit(False))


def parse_compact_timestamp(text: Column) -> Column:
    """Parse YYYYMMDDhhmmss, returning null unless it is a valid timestamp of 14 ASCII digits."""
    parts = [
        text.substr(position, length).try_cast("int")
        for position, length in _COMPACT_PARTS
    ]
    return when(text.rlike(_COMPACT_TIME), try_make_timestamp_ntz(*parts))


def parse_export_timestamp(text: Column) -> Column:
    """Parse either export format (compact or ``yyyy-MM-dd HH:mm:ss``), returning null if invalid."""
    parsed = when(text.rlike(_FORMATTED_TIME), text.try_cast("timestamp_ntz"))
    return parsed.otherwise(parse_compact_timestamp(text))


def start_of_day(date_str: Column) -> Column:
    """Return 00:00:00 on a YYYYMMDD date, or null if the date is invalid."""
    return parse_compact_timestamp(concat(date_str, lit("000000")))


def end_of_day(date_str: Column) -> Column:
    """Return 23:59:59 on a YYYYMMDD date, or null if the date is invalid."""
    return parse_compact_timestamp(concat(date_str, lit("235959")))


def day_of(timestamp_col: str = "activity_date_time") -> Column:
    return col(timestamp_col).cast("date")


def week_of(timestamp_col: str = "activity_date_time") -> Column:
    """Return the Monday on or before the timestamp."""
    return trunc(day_of(timestamp_col), "week")


def month_of(timestamp_col: str = "activity_date_time") -> Column:
    return trunc(day_of(timestamp_col), "month")


def floor_to_minutes(timestamp_col: str, minutes: int) -> Column:
    """Round a timestamp down to a multiple of ``minutes``, which must divide 60 evenly."""
    minute = F.minute(timestamp_col) - F.minute(timestamp_col) % minutes
    since_midnight = make_dt_interval(hours=hour(timestamp_col), mins=minute)
    return day_of(timestamp_col).cast("timestamp_ntz") + since_midnight


def duration(*, days: int = 0, minutes: int = 0) -> Column:
    return make_dt_interval(days=lit(days), mins=lit(minutes))


def interval_to_seconds(interval: Column) -> Column:
    """Convert an interval, such as a timestamp difference, to exact decimal seconds."""
    return interval.cast("decimal(24,6)")


def build_date_spine(spark: SparkSession, period: Period, date_col: str) -> DataFrame:
    """Build one row per day of the period, so that days without data appear in results."""
    day = date_add(day_literal(period.first), col("id").cast("int"))
    return spark.range(period.days, numPartitions=1).select(day.alias(date_col))
