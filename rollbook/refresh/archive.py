"""Backfill and partial refresh of the report history, partitioned by month."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_set, count, dayofmonth, length, lit

from rollbook.defaults import END, START
from rollbook.errors import InvalidPeriodError
from rollbook.functions.dates import day_literal, build_date_spine, month_of
from rollbook.operators.changes import after_changes, latest_of
from rollbook.operators.selection import is_within, filter_reported
from rollbook.periods import Period, month_end
from rollbook.plans.report import LISTS, build_period_report, build_report_rows
from rollbook.schemas import REPORT_SCHEMA
from rollbook.sources.stored import MonthPartitionedTable
from rollbook.sources.tables import LISTED_TABLES, TableSource, ReadScope, Tables
from rollbook.workspace import (
    materialize_with_metrics,
    new_scratch_path,
    short_lived_scratch,
)


def backfill(
    tables: Tables,
    archive: MonthPartitionedTable,
    period: Period,
    months_per_batch: int = 24,
) -> list[date]:
    """Write the period's missing monthly partitions to the archive, and return those months.

    Each batch scans the links once and commits its months atomically, including empty ones. An
    interrupted run loses only the current batch; smaller batches lose less work but scan the links
    more often.
    """
    if period.first.day != 1 or period.last != month_end(period.last):
        raise InvalidPeriodError(f"{period} does not consist of whole months")
    missing_months = sorted(set(period.months()) - set(archive.months()))
    for offset in range(0, len(missing_months), months_per_batch):
        months = missing_months[offset : offset + months_per_batch]
        batch_period = Period(months[0], month_end(months[-1]))
        with short_lived_scratch(tables.spark):
            snapshot = tables.steady(ReadScope.of_report(LISTED_TABLES, batch_period))
            period_activities = filter_reported(snapshot.activities, batch_period)
            activities = period_activities.where(
                month_of().isin(*map(day_literal, months))
            )
            archive.replace_months(build_report_rows(snapshot, activities), months)
    return missing_months


def refresh_window(
    tables: Tables, history: MonthPartitionedTable, period: Period
) -> int:
    """Overwrite the period's history with recomputed rows, and return their count.

    If an activity's date has moved into the period, its old row is deleted. Only affected monthly
    partitions are rewritten. If the recomputed report is empty, the history is left unchanged.
    """
    new_rows, metrics = materialize_with_metrics(
        build_period_report(tables, period), rows=count("*")
    )
    if not metrics["rows"]:
        return 0
    stale_rows = (
        history.read()
        .where(~is_within(period))
        .join(new_rows, "activity_id", "left_semi")
    )
    stale_months = stale_rows.agg(collect_set(month_of())).first()[0]
    months = sorted({*period.months(), *stale_months})
    retained_rows = (
        history.read(months)
        .where(~is_within(period))
        .join(new_rows, "activity_id", "left_anti")
    )
    history.replace_months(new_rows.unionByName(retained_rows), months)
    return metrics["rows"]


def describe_months(archive: MonthPartitionedTable, period: Period) -> DataFrame:
    """Count activities, activities with targets, and list characters per month of the period."""
    list_chars = sum(coalesce(length(name).cast("long"), lit(0)) for name in LISTS)
    monthly_stats = (
        archive.read(period.months())
        .groupBy(month_of().alias("month_start"))
        .agg(
            count("*").alias("activities"),
            count("target_id").alias("with_targets"),
            F.sum(list_chars).alias("list_chars"),
        )
    )
    months = build_date_spine(archive.spark, period, "month_start").where(
        dayofmonth("month_start") == 1
    )
    return months.join(monthly_stats, "month_start", "left").fillna(0)


def monthly_backfill(
    spark: SparkSession,
    data: TableSource,
    start: str = "20220101",
    pause_after: str = "20231231",
    end: str = "20250331",
) -> DataFrame:
    """Dry-run a backfill that pauses and resumes, and return the archive's monthly statistics."""
    tables = Tables.of(spark, data)
    period = Period.parse(start, end)
    archive = MonthPartitionedTable(
        spark, new_scratch_path(spark, "archive"), REPORT_SCHEMA
    )
    backfill(tables, archive, Period.parse(start, pause_after))
    backfill(tables, archive, period)
    return describe_months(archive, period)


def window_refresh(
    spark: SparkSession, data: TableSource, start: str = START, end: str = END
) -> DataFrame:
    """Write the full history, refresh one period from the updated source, and return all rows."""
    tables = Tables.of(spark, data)
    period = Period.parse(start, end)
    history = MonthPartitionedTable(
        spark, new_scratch_path(spark, "history"), REPORT_SCHEMA
    )
    history.replace(build_period_report(tables))
    updated_activities = after_changes(
        tables["activity"], latest_of(tables, "activity"), "activity"
    )
    refresh_window(tables.replacing(activity=updated_activities), history, period)
    return history.read()
