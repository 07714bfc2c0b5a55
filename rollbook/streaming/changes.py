"""Streaming jobs over the activity change feed: report upserts and feed lag monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor

from rollbook.defaults import END, START
from rollbook.functions.dates import duration, floor_to_minutes, interval_to_seconds
from rollbook.operators.changes import is_delete, latest_changes
from rollbook.operators.selection import filter_reported
from rollbook.periods import Period
from rollbook.plans.report import build_period_report, build_report_rows
from rollbook.refresh.merge import get_report_table
from rollbook.schemas import LONG, TIME, layout
from rollbook.sources.stored import KeyedTable
from rollbook.sources.tables import Tables
from rollbook.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatch,
    TriggerConfig,
    read_stream,
    run_stream,
    get_dedup_table,
)
from rollbook.workspace import new_scratch_path

FEED_LAG_SCHEMA = layout(
    hour_start=TIME, deliveries=LONG, changes=LONG, late_changes=LONG, max_lag_ms=LONG
)


def stream_report_upsert(
    spark: SparkSession,
    folder: str,
    store: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    start: str = START,
    end: str = END,
) -> DataFrame:
    """Upsert the change feed into a stored report, as an alternative to a scheduled full refresh.

    The streaming state holds the latest change for each changed activity, including deletes, so a
    late-arriving change can neither overwrite a newer one nor restore a deleted row.
    """
    store = store or new_scratch_path(spark, "live-report")
    period = Period.parse(start, end)
    report_table = get_report_table(spark, f"{store}/report")
    if not report_table.exists():
        report_table.replace(
            build_period_report(Tables.from_parquet(spark, folder), period)
        )

    def upsert(batch: MicroBatch) -> None:
        reported_activities = filter_reported(batch.rows.where(~is_delete()), period)
        report_table.merge(
            build_report_rows(Tables.from_parquet(spark, folder), reported_activities),
            removed=batch.rows,
        )

    latest = latest_changes(
        read_stream(spark, folder, "activity_change", pace), "activity_id"
    )
    run_stream(latest, upsert, store, pace, "update")
    return report_table.read()


def stream_feed_lag(
    spark: SparkSession,
    folder: str,
    store: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Track deliveries, distinct changes, late changes and maximum lag per event-time hour.

    A change is late if it was received more than an hour after it was made.
    """
    store = store or new_scratch_path(spark, "feed-lag")
    table = KeyedTable(spark, f"{store}/hours", FEED_LAG_SCHEMA, ["hour_start"])
    feed = read_stream(spark, folder, "activity_change", pace)
    deliveries = feed.select("change_id", "changed_at", "received_at")
    hour = floor_to_minutes("changed_at", 60).alias("hour_start")
    lag = col("received_at") - col("changed_at")

    def accumulate_metrics(batch: MicroBatch) -> None:
        new_changes = batch.first_arrivals(
            get_dedup_table(deliveries, store), "change_id"
        )
        lag_metrics = new_changes.groupBy(hour).agg(
            count("*").alias("changes"),
            count_if(lag > duration(minutes=60)).alias("late_changes"),
            floor(interval_to_seconds(F.max(lag)) * 1000)
            .cast("long")
            .alias("max_lag_ms"),
        )
        delivery_counts = batch.rows.groupBy(hour).agg(count("*").alias("deliveries"))
        batch.accumulate(
            table,
            delivery_counts.unionByName(lag_metrics, allowMissingColumns=True),
            *[
                F.sum(name).alias(name)
                for name in ("deliveries", "changes", "late_changes")
            ],
            F.max("max_lag_ms").alias("max_lag_ms"),
        )

    run_stream(deliveries, accumulate_metrics, store, pace)
    return table.read()
